"""Feature extraction and token graph construction for the PII tagging CRF.

Plain lowercase words are never tagged as PII and serve only as context. All other words are tokens
in the graph. Chain edges connect adjacent tokens. Skip edges connect identical or similar tokens in
a document: numbers with the same last four digits, or a name and an email address derived from it.

Skip edges link each mention to the nearest *anchor* on either side: a mention that matches a
pattern or follows a cue word. This keeps the edge count linear in the number of mentions, stops
evidence from decaying across intermediate mentions, and means repetition alone is not evidence.
"""

import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.arrays import counts_to_offsets, run_indices
from stowline.llm.personal_patterns import PATTERN_KINDS, Span, pattern_spans
from stowline.llm.skip_chain import TokenGraph
from stowline.llm.words import WORD_PATTERN, split_words

LABELS = ("none", *PATTERN_KINDS, "name")
CHAIN, REPEATED, SIMILAR = EDGE_KINDS = range(3)
# A value-to-id mapping for each attribute and for cue words.
Vocabularies = Mapping[str, Mapping[str, int]]

_PUNCTUATION = string.punctuation.replace("+", "").replace("*", "") + "«»‘’“”„¿¡…"
# Maps each attribute to the word offsets, relative to the token, at which it is extracted.
_FEATURE_TEMPLATES = {
    "cue": (-3, -2, -1),
    "word": (-1, 0, 1),
    "shape": (-1, 0, 1),
    "form": (0,),
    "ending": (-1, 0),
}
_SHAPE_RULES = (
    (r"\p{Ll}+", "a"),
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"[0-9]", "0"),
)
_TOKEN_PATTERN = r"^\p{Lu}|[0-9@]|\pL[._]\pL"
_GIVEN_FAMILY_PATTERN = r"^(?P<given>\pL{2,})[._](?P<family>\pL{2,})[0-9]*(?:@|$)"
_MIN_OCCURRENCES = 5
_CUE_RATIO = 0.1


class Tokens:
    """The tokens of a batch of texts, along with each text's pattern-matched spans."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.to_pylist()
        self.pattern_spans = [pattern_spans(text) for text in self._texts]
        words, self._offsets = split_words(texts)
        encoded = words.dictionary_encode()
        trimmed_words = pc.utf8_trim(encoded.dictionary, _PUNCTUATION)
        is_token = pc.match_substring_regex(trimmed_words, _TOKEN_PATTERN)
        self._types = encoded.indices.to_numpy()
        self._places = np.flatnonzero(
            is_token.to_numpy(zero_copy_only=False)[self._types]
        )
        self.text_of = np.searchsorted(self._offsets, self._places, side="right") - 1

        shapes = self._cores = pc.if_else(is_token, trimmed_words, None)
        for pattern, symbol in _SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        last_chars = pc.utf8_slice_codeunits(encoded.dictionary, -1)
        self._values = {
            "word": pc.utf8_lower(trimmed_words),
            "shape": shapes.fill_null(""),
            "form": _coarse_shape(shapes),
            "ending": pc.if_else(pc.utf8_is_alnum(last_chars), "", last_chars),
        }
        self._bounds: dict[int, np.ndarray] = {}
        self.pattern_labels = self.labels(self.pattern_spans)

    def vocabularies(self, labels: np.ndarray) -> Vocabularies:
        """Build vocabularies of cue words and of attribute values frequent enough to learn from.

        A cue is a word that precedes the same label in a large enough fraction of its occurrences.
        It maps to that label's id.
        """
        vocabs, counts = {}, {}
        for name, values in self._values.items():
            counts[name] = Counter(values.take(self._types).to_pylist())
            frequent_values = (
                value
                for value, count in counts[name].items()
                if count >= _MIN_OCCURRENCES
            )
            vocabs[name] = {
                value: value_id for value_id, value in enumerate(frequent_values, 1)
            }
        previous_words = (
            self._values["word"].take(self._types[self._places - 1]).to_pylist()
        )
        vocabs["cue"] = {
            word: label
            for (word, label), count in Counter(
                zip(previous_words, labels.tolist(), strict=True)
            ).items()
            if word
            and label
            and count >= _MIN_OCCURRENCES + _CUE_RATIO * counts["word"][word]
        }
        return vocabs

    def graph(self, vocabularies: Vocabularies) -> TokenGraph:
        template_features = {
            name: self._observe(name, vocabularies[name]) for name in _FEATURE_TEMPLATES
        }
        is_anchor = (self.pattern_labels > 0) | template_features["cue"].any(axis=0)
        skip_src, skip_dst, skip_kinds = self._skip_edges(is_anchor)
        anchor_flags = is_anchor + 2 * np.isin(np.arange(len(is_anchor)), skip_dst)
        token_features = [self.pattern_labels, self._also_in_lower_case(), anchor_flags]
        chain_src = np.flatnonzero(self.follows()) - 1
        return TokenGraph(
            np.vstack([*token_features, *template_features.values()])
            + feature_offsets(vocabularies)[:-1, None],
            np.concatenate([chain_src, skip_src]),
            np.concatenate([chain_src + 1, skip_dst]),
            np.concatenate([np.full(len(chain_src), CHAIN), skip_kinds]),
        )

    def follows(self) -> np.ndarray:
        """Return a mask of tokens that directly follow the previous token in the same text."""
        return (np.diff(self._places, prepend=-2) == 1) & (
            np.diff(self.text_of, prepend=-1) == 0
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each token's label id, given the spans of each text."""
        word_labels = np.zeros(len(self._types), np.int8)
        for text_idx, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                starts, ends = self._word_bounds(text_idx)
                overlapping_words = slice(
                    np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
                )
                word_labels[self._offsets[text_idx] :][overlapping_words] = (
                    LABELS.index(kind)
                )
        return word_labels[self._places]

    def extent(self, first_token: int, last_token: int) -> tuple[int, int]:
        """Return the start and end offsets of a token range, excluding surrounding punctuation."""
        text_idx = self.text_of[first_token]
        starts, ends = self._word_bounds(text_idx)
        start = int(starts[self._places[first_token] - self._offsets[text_idx]])
        span_text = self._texts[text_idx][
            start : ends[self._places[last_token] - self._offsets[text_idx]]
        ]
        span_text = span_text.rstrip(_PUNCTUATION)
        strip_chars = (
            _PUNCTUATION.replace("(", "") if ")" in span_text else _PUNCTUATION
        )
        return start + len(span_text) - len(span_text.lstrip(strip_chars)), start + len(
            span_text
        )

    def _word_bounds(self, text_idx: int) -> np.ndarray:
        if text_idx not in self._bounds:
            bounds = [
                word.span() for word in re.finditer(WORD_PATTERN, self._texts[text_idx])
            ]
            self._bounds[text_idx] = np.array(bounds).T.copy()
        return self._bounds[text_idx]

    def _observe(self, attribute: str, vocabulary: Mapping[str, int]) -> np.ndarray:
        """Return the attribute's value id at each template offset, or 0 if unknown or missing."""
        values = self._values["word" if attribute == "cue" else attribute]
        vocab_idx = (
            pc.index_in(values, pa.array(list(vocabulary), values.type))
            .fill_null(-1)
            .to_numpy()
        )
        value_ids = np.array([*vocabulary.values(), 0])[vocab_idx]
        positions = self._places + np.array(_FEATURE_TEMPLATES[attribute])[:, None]
        text_starts = self._offsets[self.text_of]
        text_ends = self._offsets[self.text_of + 1]
        return (
            value_ids[self._types.take(positions, mode="clip")]
            * (text_starts <= positions)
            * (positions < text_ends)
        )

    def _also_in_lower_case(self) -> np.ndarray:
        """Flag tokens that also occur in lowercase in the same text, so are unlikely to be names."""
        word_ids = self._values["word"].dictionary_encode().indices.to_numpy()
        word_keys = run_indices(np.diff(self._offsets)) << 32 | word_ids[self._types]
        non_token_keys = np.append(np.sort(np.delete(word_keys, self._places)), -1)
        token_keys = word_keys[self._places]
        return (
            non_token_keys[np.searchsorted(non_token_keys[:-1], token_keys)]
            == token_keys
        )

    def _skip_edges(
        self, is_anchor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalized_words = pc.utf8_lower(self._cores)
        type_ids = self._types[self._places]
        keys = (
            pa.concat_arrays(_similarity_keys(normalized_words))
            .dictionary_encode()
            .indices
        )
        keys = keys.fill_null(-1).to_numpy().reshape(2, -1).T[type_ids]
        token_idx, key_idx = np.nonzero(keys >= 0)
        mention_keys = self.text_of[token_idx] << 32 | keys[token_idx, key_idx]
        order = np.argsort(mention_keys, kind="stable")
        token_idx, mention_keys = token_idx[order], mention_keys[order]
        anchor_idx = np.flatnonzero(is_anchor[token_idx])
        mention_idx = np.arange(len(token_idx))
        # Every mention links to the previous anchor, but only non-anchors link to the next one,
        # which avoids duplicate edges.
        prev_anchor = np.searchsorted(anchor_idx, mention_idx) - 1
        next_anchor = np.searchsorted(anchor_idx, mention_idx)
        endpoints = np.append(anchor_idx, -1)[
            np.concatenate([prev_anchor, next_anchor])
        ], np.tile(mention_idx, 2)
        has_same_key = (endpoints[0] >= 0) & (
            mention_keys[endpoints[0]] == mention_keys[endpoints[1]]
        )
        src, dst = (token_idx[endpoint[has_same_key]] for endpoint in endpoints)
        is_nonadjacent = np.abs(self._places[src] - self._places[dst]) > 1
        src = src[is_nonadjacent]
        dst = dst[is_nonadjacent]
        word_ids = (
            normalized_words.dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()[type_ids]
        )
        return src, dst, np.where(word_ids[src] == word_ids[dst], REPEATED, SIMILAR)


def feature_offsets(vocabularies: Vocabularies) -> np.ndarray:
    """Return the first feature id of each template, followed by the total number of features."""
    max_ids = {
        name: max(vocabulary.values(), default=0)
        for name, vocabulary in vocabularies.items()
    }
    sizes = [
        max_ids[name] + 1
        for name, word_offsets in _FEATURE_TEMPLATES.items()
        for _ in word_offsets
    ]
    return counts_to_offsets([len(LABELS), 2, 4, *sizes])


def _coarse_shape(shapes: pa.Array) -> pa.Array:
    """Map word shapes to coarse categories, as a fallback feature for unseen shapes."""
    is_word = pc.match_substring_regex(shapes, r"^[Aa'’-]+$")
    word_or_code = pc.if_else(is_word, "word", "code")
    return pc.if_else(
        pc.match_substring(shapes, "0"), "number", word_or_code
    ).fill_null("")


def _similarity_keys(words: pa.Array) -> list[pa.Array]:
    """Return up to two keys per token. Tokens that share a key are considered similar."""
    name_parts = pc.extract_regex(words, _GIVEN_FAMILY_PATTERN)
    numeric = pc.if_else(pc.match_substring_regex(words, r"[0-9]{4}$"), words, None)
    local_part = pc.list_element(pc.split_pattern(words, "@", max_splits=1), 0)
    given, family = (
        pc.struct_field(name_parts, field) for field in ("given", "family")
    )
    return [
        pc.coalesce(given, pc.utf8_slice_codeunits(numeric, -4), local_part),
        family,
    ]
