"""Word shingle sets: hashed for candidate generation, and exact for verification.

A text with fewer words than the shingle width yields a single shingle of all its words.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stowline.llm.arrays import (
    counts_to_offsets,
    run_boundaries,
    run_indices,
    positions_within_runs,
)
from stowline.llm.words import split_words

_CELLS_PER_BATCH = 2**21


def tokenize_for_shingling(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words. Return the words and each text's start offset."""
    return split_words(pc.ascii_lower(pa.chunked_array(texts).combine_chunks()))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_shingle_sets(
    words: pa.Array, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    columns, starts, counts = _windows(
        word_hashes[encoded.indices.to_numpy()], offsets, width
    )
    hashes = np.zeros_like(columns[0])
    for column in columns:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
    hashes = splitmix64_mix(hashes)
    sets = [
        _deduplicate_sorted(hashes[start : start + n])
        for start, n in zip(starts, counts, strict=True)
    ]
    return np.concatenate(sets), np.array(list(map(len, sets)))


def count_exact_overlaps(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set sizes and the ``left`` by ``right`` matrix of intersection sizes.

    Shingles are compared by their words, not by hashes. Entries pairing a text with itself are not valid.
    """
    shingle_ids, text_indices = _assign_shingle_ids(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    doc_freqs = np.diff(run_boundaries(shingle_ids))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = run_indices(doc_freqs)
    batch_size = _CELLS_PER_BATCH // len(texts)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise(run_boundaries(columns // batch_size)):
        incidence = np.zeros(
            (len(texts), columns[end - 1] % batch_size + 1), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] % batch_size] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, overlaps


def _assign_shingle_ids(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs as two arrays, sorted by shingle id."""
    words, offsets = tokenize_for_shingling(texts)
    encoded = words.dictionary_encode()
    base = len(encoded.dictionary) + 1
    columns, starts, counts = _windows(encoded.indices.to_numpy() + 1, offsets, width)
    positions = np.repeat(starts, counts) + positions_within_runs(counts)
    ids = np.zeros(len(positions), np.int64)
    upper_bound = 1
    digits = [(column[positions], base) for column in columns] + [
        (run_indices(counts), len(texts))
    ]
    for digit, radix in digits:
        if upper_bound * radix >= 2**63:
            ids, upper_bound = np.unique(ids, return_inverse=True)[1], len(ids)
        ids = ids * radix + digit
        upper_bound = upper_bound * radix
    return np.divmod(_deduplicate_sorted(ids), len(texts))


def _windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return one array per sliding-window position, plus each text's window offset and count."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.pad(np.insert(values, np.repeat(offsets[1:], padding), 0), (0, width))
    columns = [padded[shift : len(padded) - width + shift] for shift in range(width)]
    return (
        columns,
        counts_to_offsets(lengths + padding)[:-1],
        np.maximum(lengths + padding - width + 1, 0),
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_boundaries(values)[:-1]]
