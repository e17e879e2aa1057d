"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size, both in words. Each document is emitted
floor(rate) times, plus once more if a uniform hash of its id is below the rate's fractional part.
A few long documents can cause a large sampling error, so each source uses the best of several seeds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stowline.llm.sampling import uniform_hash
from stowline.llm.words import sanitize_text, word_count
from stowline.operators.joins import join_skewed
from stowline.operators.numbering import number_rows
from stowline.operators.sizing import broadcast_if_small, local_frame
from stowline.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence cycled
    over the sources in code point order, nulls last. The total word budget is ``volume`` times the
    corpus size. Each source is capped at ``max_repeats`` times its own size, and any excess is
    redistributed to the others.

    Each source tries ``trials`` seeds and uses the one that comes closest to its target. This
    barely affects a document's sampling probability, unless it makes up a large part of its source.
    With one trial, documents are sampled independently.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    trials: int = 64

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its figures may be negative"
            )
        if self.trials < 1:
            raise ValueError("A recipe needs at least one trial")


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per input row, with the number of times it appears in the mix.

    The columns are ``doc_id``, ``source``, the ``size`` in words, the source's ``source_size``,
    ``target`` and ``rate``, and the number of ``copies``.

    Null is treated as a regular source. A null or empty text has size 0, and a source without words
    has rate 0. Long texts are counted in full. Duplicate rows are all counted and are sampled
    identically. A row with a null id is sampled by the hash of its text. Other columns are not
    read, and empty input returns no rows.
    """
    doc_sizes = _materialize_document_sizes(docs)
    planned_docs = _with_copy_counts(
        doc_sizes, _plan_sources(doc_sizes, config), config
    )
    return planned_docs.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row according to ``plan_mix``, keeping all columns regardless of name."""
    planned_docs = _with_copy_counts(
        _with_document_stats(docs),
        _plan_sources(_materialize_document_sizes(docs), config),
        config,
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return planned_docs.select("row", exploded_copies).select("row.*")


def _with_document_stats(docs: DataFrame) -> DataFrame:
    sampling_key = when(isnull("doc_id"), xxhash64(sanitize_text())).otherwise(
        xxhash64("doc_id")
    )
    doc_stats = docs.select(
        struct("*").alias("row"),
        "doc_id",
        col("source").cast("string"),
        word_count(sanitize_text()).alias("size"),
        sampling_key.alias("identity"),
    )
    return _with_source_key(doc_stats)


def _materialize_document_sizes(docs: DataFrame) -> DataFrame:
    return materialize(_with_document_stats(docs).drop("row"), "document-sizes")


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key for the source, in which nulls sort last."""
    return df.withColumn("source_key", coalesce(concat(lit("0"), "source"), lit("1")))


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target and rate, and the ``trial`` closest to the target."""
    totals = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted_sources = materialize(
        _with_weights(materialize(totals, "sources"), config), "source-weights"
    )
    rates = _with_sampling_rates(weighted_sources, config)
    exploded_trials = explode(sequence(lit(1), lit(config.trials)))
    doc_trials = _join_source_plan(doc_sizes, rates).withColumn(
        "trial", exploded_trials
    )
    abs_error = F.abs(F.sum(col("size") * _copy_count(config)) - F.max("target")).alias(
        "miss"
    )
    trial_errors = doc_trials.groupBy("source_key", "trial").agg(abs_error)
    best_trials = trial_errors.groupBy("source_key").agg(
        F.min(struct("miss", "trial")).trial.alias("trial")
    )
    return materialize(rates.join(best_trials, "source_key"), "source-plans")


def _join_source_plan(doc_stats: DataFrame, source_plans: DataFrame) -> DataFrame:
    return join_skewed(doc_stats, broadcast_if_small(source_plans), "source_key")


def _with_copy_counts(
    doc_stats: DataFrame, source_plans: DataFrame, config: MixConfig
) -> DataFrame:
    return _join_source_plan(doc_stats, source_plans).withColumn(
        "copies", _copy_count(config)
    )


def _copy_count(config: MixConfig) -> Column:
    base_copies = floor("rate")
    has_extra_copy = (
        uniform_hash(config.seed, "trial", "identity") < col("rate") - base_copies
    )
    return base_copies + has_extra_copy.cast("long")


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        schema = "source string, weight double"
        weights_df = _with_source_key(
            local_frame(sources.sparkSession, config.weights.items(), schema)
        )
        return sources.join(weights_df.drop("source"), "source_key", "left").fillna(
            0, "weight"
        )
    weight_index = (col("place") % len(config.weights)).cast("int")
    weight = lit([float(weight) for weight in config.weights])[weight_index]
    return number_rows(sources, "source_key", "place", after=-1).withColumn(
        "weight", weight
    )


def _with_sampling_rates(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target and sampling rate by water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= cap
        remaining_budget = F.sum(size) * config.volume - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(words_per_weight * weight, cap)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "source_key", size, target.alias("target"), rate.alias("rate")
    )
