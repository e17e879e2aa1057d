"""PII detection using regex patterns and a skip-chain conditional random field (CRF).

The patterns match well-formed email and IP addresses, card numbers and international phone numbers.
The CRF adds PII that depends on context, such as a name after a title or a local number after
"phone". Skip edges propagate that evidence to other mentions in the document, at any distance.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowline.llm import skip_chain
from stowline.llm.arrays import (
    configure_arrow_batch_size,
    run_boundaries,
    iter_text_slices,
)
from stowline.llm.personal_examples import LabeledExample
from stowline.llm.personal_features import (
    EDGE_KINDS,
    LABELS,
    Tokens,
    Vocabularies,
    feature_offsets,
)
from stowline.llm.personal_patterns import Span
from stowline.llm.words import sanitize_text

MAX_TRAINING_CHARS = 20_000_000
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class Tagger(NamedTuple):
    vocabularies: Vocabularies
    potentials: skip_chain.Potentials


def fit_tagger(examples: Sequence[LabeledExample]) -> Tagger:
    """Train a tagger on labelled examples. ``MAX_TRAINING_CHARS`` bounds input and model size."""
    if sum(len(example.text) for example in examples) > MAX_TRAINING_CHARS:
        raise ValueError(
            f"Give a sample of at most {MAX_TRAINING_CHARS:,} characters to train on"
        )
    tokens = Tokens(pa.array([example.text for example in examples], pa.string()))
    labels = tokens.labels([example.spans for example in examples])
    vocabularies = tokens.vocabularies(labels)
    initial_potentials = skip_chain.Potentials(
        np.zeros((len(LABELS), feature_offsets(vocabularies)[-1]), np.float32),
        np.zeros((len(EDGE_KINDS), len(LABELS), len(LABELS)), np.float32),
    )
    return Tagger(
        vocabularies,
        skip_chain.train(tokens.graph(vocabularies), labels, initial_potentials),
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_confidence: float = 0.8
) -> DataFrame:
    """Detect PII, returning ``doc_id``, ``spans`` and ``pattern_spans`` for each input row.

    Each span has a ``kind``, ``start`` and ``end``. Spans are sorted by kind (email, ip, card,
    phone, name), then by start. Offsets are in code points, with an exclusive end. ``spans``
    includes all ``pattern_spans``, plus runs of other words to which the CRF assigns the same label
    with a probability of at least ``min_confidence``.

    A null or empty text has no spans, and a long text is tagged as a single graph without chunking.
    Null and duplicate ids pass through, and duplicate rows get identical spans. Other columns are
    ignored, and empty input produces no rows.
    """

    def tag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in iter_text_slices(batches):
            tokens = Tokens(batch["text"])
            span_columns = tag(tokens, tagger, min_confidence), tokens.pattern_spans
            columns = [
                batch["doc_id"],
                *(pa.array(spans, pa.list_(span_type)) for spans in span_columns),
            ]
            yield pa.record_batch(columns, ["doc_id", "spans", "pattern_spans"])

    configure_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        tag_partition,
        f"doc_id long, spans {_SPANS_SCHEMA}, pattern_spans {_SPANS_SCHEMA}",
    )


def tag(
    tokens: Tokens, tagger: Tagger, min_confidence: float = 0.8
) -> list[list[Span]]:
    """Return the pattern-matched and CRF-predicted spans for each text in ``tokens``."""
    marginals = skip_chain.compute_marginals(
        tokens.graph(tagger.vocabularies), tagger.potentials
    )
    is_accepted = (marginals.max(axis=0) >= min_confidence) & (
        tokens.pattern_labels == 0
    )
    labels = marginals.argmax(axis=0) * is_accepted
    tagged_idx = np.flatnonzero(labels)
    mention_ids = np.cumsum(~tokens.follows() | (np.diff(labels, prepend=0) != 0))[
        tagged_idx
    ]
    spans = [list(text_spans) for text_spans in tokens.pattern_spans]
    for start, end in pairwise(run_boundaries(mention_ids)):
        first_token = tagged_idx[start]
        last_token = tagged_idx[end - 1]
        span = Span(
            LABELS[labels[first_token]], *tokens.extent(first_token, last_token)
        )
        spans[tokens.text_of[first_token]].append(span)
    return [
        sorted(text_spans, key=lambda x: (LABELS.index(x.kind), x.start))
        for text_spans in spans
    ]
