"""Tokenization of full texts on executors, using a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stowline.llm.arrays import to_list_array
from stowline.llm.words import split_words

_DEFAULT_VOCABULARY = "word_bpe_49k.json"
_MAX_VOCABULARY_BYTES = 256 * 2**20
_TEXTS_PER_CALL = 256
_CACHE_BYTES = 32 * 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def distribute_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer's JSON file and return a function that tasks call to get the encoder.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    if os.path.getsize(path) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer's vocabulary")
    with open(path, encoding="utf-8") as file:
        broadcast = spark.sparkContext.broadcast({"vocabulary": file.read()})

    def get_encoder() -> Encoder:
        # Workers reuse a broadcast value across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["vocabulary"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A vocabulary that has an end-of-word suffix and discards whitespace encodes each word
    independently. In that case the ids of the first words seen are cached, which is several
    times faster.
    """

    def __init__(self, vocabulary: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        spaced_ids, word_ids = self._encode_each([" a\t\n\v\f\r a ", "a"]).to_pylist()
        self._by_word = bool(suffix) and spaced_ids == word_ids + word_ids
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        if self._by_word:
            token_to_id = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
            self._ends_word[
                [n for token, n in token_to_id.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text. Null texts produce an empty list."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary.cast(pa.string())).take(words.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(matches) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        non_alpha_ids = self._encode_each(words.filter(~is_alpha).to_pylist())
        alpha_batches = batched(words.filter(is_alpha).to_pylist(), _TEXTS_PER_CALL)
        ids = pa.concat_arrays(
            [non_alpha_ids, *map(self._encode_joined, alpha_batches)]
        )
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _encode_joined(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode alphabetic words as a single text, then split the ids at end-of-word tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return to_list_array(ids, np.concatenate([[0], end_offsets]))

    def _encode_each(self, texts: list[str] | tuple[str, ...]) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in batched(texts, _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)
