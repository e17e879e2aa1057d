"""Pairwise ranking model for choosing among the warehouses that accept a product.

The forest predicts the warehouse that its own features describe. This model instead pairs the chosen
warehouse with each unchosen candidate and fits a logistic regression on their feature differences.
A receipt's features count only receipts from earlier days, which avoids target leakage.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    struct,
)

from stowline.functions import capacity
from stowline.functions.categories import category_key
from stowline.functions.numbers import null_to_zero
from stowline.model.store import latest_version
from stowline.operators import pairs, placement
from stowline.operators.concurrency import run_concurrently
from stowline.operators.joins import join_skewed
from stowline.operators.sizing import (
    broadcast_if_small,
    collect_at_most,
    local_frame,
    task_count,
)
from stowline.sources.commits import CommitLog
from stowline.sources.files import read_parquet
from stowline.sources.schemas import DOUBLE, LONG, PAIR_KEYS, TEXT, schema_of
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables

_ARTIFACT_KIND = "ranker"
_CATEGORY_KEYS = ["category", "warehouse_id"]
_PRODUCT_DAY_KEYS = ["product_id", "received_on"]
_PART_SCHEMAS = {
    "weights": schema_of(feature=TEXT, weight=DOUBLE),
    "product_choices": schema_of(
        product_id=LONG, warehouse_id=LONG, product_choices=LONG
    ),
    "category_choices": schema_of(
        category=TEXT, warehouse_id=LONG, category_choices=LONG
    ),
}
# Task completion order affects the last digits of the weights. Rounding makes them reproducible.
_WEIGHT_DIGITS = 4


class NoExamplesError(ValueError):
    """Raised when no dated receipt was placed in a warehouse that accepts its product."""


@dataclass(frozen=True)
class ChoiceRanker:
    """Feature weights, plus each warehouse's placement counts by product and by category."""

    weights: dict[str, float]
    product_choices: DataFrame
    category_choices: DataFrame

    @classmethod
    def fit(cls, tables: Tables, cutoff_date: datetime.date) -> ChoiceRanker:
        """Train on all receipts before ``cutoff_date`` whose warehouse accepts their product."""
        history = pairs.drop_null_ids(
            tables.receipts.where(col("received_on") < cutoff_date)
        )
        pair_counts = history.groupBy(*PAIR_KEYS, "received_on").count()
        warehouse_counts = map_from_entries(
            collect_list(struct("warehouse_id", "count"))
        )
        product_days = pair_counts.groupBy(*_PRODUCT_DAY_KEYS).agg(
            warehouse_counts.alias("chosen")
        )
        candidates = materialize(_build_candidates(tables, history), "candidates")
        daily_candidates = _build_daily_candidates(
            materialize(product_days, "days"), candidates
        )
        choices = materialize(
            daily_candidates.select(*_PRODUCT_DAY_KEYS, *_CATEGORY_KEYS, "chosen"),
            "choices",
        )
        positives = choices.where("chosen > 0")
        if positives.isEmpty():
            raise NoExamplesError(
                f"There are no placements before {cutoff_date} to learn from"
            )

        daily_counts = choices.groupBy(*_CATEGORY_KEYS, "received_on").agg(
            F.sum("chosen").alias("chosen")
        )
        daily_counts = daily_counts.withColumn(
            "category_choices", _prior_choice_count(_CATEGORY_KEYS)
        ).drop("chosen")
        daily_counts = broadcast_if_small(materialize(daily_counts, "daily-choices"))
        daily_candidates = daily_candidates.withColumn(
            "product_choices", _prior_choice_count(PAIR_KEYS)
        )
        return cls(
            _fit_weights(
                join_skewed(
                    daily_candidates, daily_counts, [*_CATEGORY_KEYS, "received_on"]
                )
            ),
            positives.groupBy(*PAIR_KEYS).agg(F.sum("chosen").alias("product_choices")),
            positives.groupBy(*_CATEGORY_KEYS).agg(
                F.sum("chosen").alias("category_choices")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ChoiceRanker:
        version = latest_version(spark, model_dir, _ARTIFACT_KIND)
        parts = [
            read_parquet(spark, schema, version.part(name))
            for name, schema in _PART_SCHEMAS.items()
        ]
        return cls(
            dict(collect_at_most(parts[0], len(_feature_columns()), "weights")),
            *parts[1:],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Atomically publish this ranker as the version that ``load`` returns."""
        commit_log = CommitLog(spark, model_dir)
        version = commit_log.draft(_ARTIFACT_KIND)
        weights_df = local_frame(
            spark, self.weights.items(), _PART_SCHEMAS["weights"]
        ).coalesce(1)
        parts = zip(
            _PART_SCHEMAS,
            (weights_df, self.product_choices, self.category_choices),
            strict=True,
        )
        run_concurrently(spark, *(partial(version.write, *part) for part in parts))
        commit_log.publish(version)

    def rank(self, receipts: DataFrame, tables: Tables) -> DataFrame:
        """Return one row per receipt and warehouse with capacity, with ``score`` and ``choice`` rank."""
        candidates = _build_candidates(tables, receipts).join(
            self.product_choices, PAIR_KEYS, "left"
        )
        candidates = join_skewed(
            candidates, self.category_choices, _CATEGORY_KEYS, "left"
        )
        score = sum(
            self.weights[name] * feature for name, feature in _feature_columns().items()
        )
        offers = placement.build_offers(candidates.withColumn("score", score), "score")
        eligible_offers = posexplode(placement.offers_with_capacity()).alias(
            "place", "offer"
        )
        ranked = placement.join_receipts_by_product(receipts, offers).select(
            "*", eligible_offers
        )
        choice = (col("place") + 1).alias("choice")
        return ranked.select(
            *receipts.columns, "offer.warehouse_id", "offer.score", choice
        )


def _build_candidates(tables: Tables, receipts: DataFrame) -> DataFrame:
    candidates = placement.build_candidates(
        tables, receipts, pairs.sales_facts(tables.sales_history)
    )
    return candidates.withColumn("category", category_key(col("category")))


def _build_daily_candidates(
    product_days: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per product, day and accepting warehouse, regardless of receipt count.

    The output is much larger than either input. Partitioning the inputs by product lets the later
    window by pair and aggregation by day run without shuffling it.
    """
    num_partitions = task_count(product_days, candidates)
    product_days, candidates = (
        df.repartition(num_partitions, "product_id")
        for df in (product_days, candidates)
    )
    chosen_count = null_to_zero(col("chosen")[col("warehouse_id")])
    return product_days.join(candidates, "product_id").withColumn(
        "chosen", chosen_count
    )


def _prior_choice_count(group_keys: list[str]) -> Column:
    """Count how often a group was chosen on earlier days. Assumes one row per group and day."""
    window = Window.partitionBy(*group_keys).orderBy("received_on")
    return F.sum("chosen").over(window) - col("chosen")


def _feature_columns() -> dict[str, Column]:
    def log_scale(column: Column | str) -> Column:
        return log1p(greatest(column, lit(0.0)))

    count_columns = [
        "product_choices",
        "category_choices",
        "max_units",
        "stock",
        "units_sold",
    ]
    return {
        **{name: log_scale(name) for name in count_columns},
        "room": log_scale(capacity.available_capacity(col("max_units"), col("stock"))),
        "has_capacity": (col("max_units") > 0).cast("double"),
    }


def _fit_weights(candidates: DataFrame) -> dict[str, float]:
    features = _feature_columns()
    candidate = struct(
        "warehouse_id", "chosen", *(x.alias(name) for name, x in features.items())
    )
    product_days = candidates.groupBy(*_PRODUCT_DAY_KEYS).agg(
        collect_list(candidate).alias("options")
    )
    comparisons = (
        product_days.withColumn(
            "winner", explode(F.filter("options", lambda x: x.chosen > 0))
        )
        .select("winner", explode("options").alias("loser"))
        .where("winner.warehouse_id != loser.warehouse_id")
    )
    # Order each comparison by warehouse ID; with the winner always first, there would be only one label.
    winner, loser = col("winner"), col("loser")
    label = (winner.warehouse_id < loser.warehouse_id).cast("double")
    difference = array(
        *((2 * label - 1) * (winner[name] - loser[name]) for name in features)
    )
    training_df = comparisons.select(
        label.alias("label"),
        winner.chosen.alias("weight"),
        difference.alias("difference"),
    )
    training_df = materialize(training_df, "contests")
    if training_df.isEmpty():
        return dict.fromkeys(features, 0.0)
    regression = LogisticRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-3
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("difference"))
    )
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    return dict(zip(features, weights, strict=True))
