"""Exact token statistics for a corpus, computed from a histogram of document lengths in tokens.

Texts are tokenized once. The histogram has at most sqrt(2 x tokens) + 1 rows because its lengths
are distinct. Its suffix sums give totals, quantiles and truncation figures for any context limit.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, lead, lit, when

from stowline.llm.arrays import configure_arrow_batch_size, iter_text_slices
from stowline.llm.tokens import distribute_encoder
from stowline.llm.words import sanitize_text
from stowline.sources.scratch import materialize


def length_histogram(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return one row per distinct token count of ``text``, with suffix sums.

    - ``length``, ``documents``: the token count and the number of documents that have it
    - ``documents_at_least``, ``tokens_at_least``: totals over documents of at least this length
    - ``total_documents``, ``total_tokens``: totals over the corpus
    - ``quantile``: the fraction of documents of at most this length
    - ``truncated_tokens``: the tokens remaining if every document is truncated to ``length``
    - ``shorter_length``: the next smaller length, or -1

    All rows are counted, including duplicates, and only ``text`` is read. Null or empty texts have
    length 0, and long texts are tokenized in full. Empty input produces no rows.
    """
    get_encoder = distribute_encoder(docs.sparkSession, vocabulary_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            lengths = (
                get_encoder()
                .encode(batch["text"])
                .value_lengths()
                .to_numpy()
                .astype(np.int64)
            )
            distinct_lengths, doc_counts = np.unique(lengths, return_counts=True)
            yield pa.record_batch({"length": distinct_lengths, "documents": doc_counts})

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_lengths, "length long, documents long")
    counts = partial_counts.groupBy("length").agg(F.sum("documents").alias("documents"))
    return materialize(_with_suffix_sums(counts), "length-histogram")


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, for each ``share``, the smallest ``length`` covering that fraction of documents."""
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("Shares must lie between 0 and 1")
    # Use decimals to avoid floating-point error: 7% of 100 documents must be exactly 7.
    requested = lit([Decimal(str(q)) for q in quantiles]).cast("array<decimal(13,12)>")
    total = col("total_documents")
    shorter_count = total - col("documents_at_least")
    rank_range = (shorter_count + 1, shorter_count + col("documents"))
    matched = F.filter(
        requested, lambda x: greatest(ceil(x * total), lit(1)).between(*rank_range)
    )
    return histogram.select(
        explode(matched.cast("array<double>")).alias("share"), "length"
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative")
    length = col("length")
    limit = col("context_limit")
    is_longest = col("documents_at_least") == col("documents")
    matched_limits = F.filter(
        lit(list(limits)).cast("array<long>"),
        lambda x: (x >= col("shorter_length")) & ((x < length) | is_longest),
    )
    documents_cut = when(limit < length, col("documents_at_least")).otherwise(0)
    tokens_lost = when(
        limit < length, col("tokens_at_least") - limit * documents_cut
    ).otherwise(0)
    return histogram.withColumn("context_limit", explode(matched_limits)).select(
        limit,
        documents_cut.alias("documents_cut"),
        (col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    length = col("length")
    documents = col("documents")
    desc_window = Window.orderBy(length.desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summed = counts.withColumns(
        {
            "documents_at_least": F.sum(documents).over(desc_window),
            "tokens_at_least": F.sum(length * documents).over(desc_window),
            "total_documents": F.sum(documents).over(full_window),
            "total_tokens": F.sum(length * documents).over(full_window),
            "shorter_length": lead(length, 1, -1).over(desc_window),
        }
    )
    documents_at_most = summed.total_documents - summed.documents_at_least + documents
    excess_tokens = summed.tokens_at_least - length * summed.documents_at_least
    return summed.withColumns(
        {
            "quantile": documents_at_most / summed.total_documents,
            "truncated_tokens": summed.total_tokens - excess_tokens,
        }
    )
