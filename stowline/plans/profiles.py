"""Training data profiling: sales inflation, drift, label leakage and approximate statistics."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from stowline.functions.numbers import (
    to_exact_decimal,
    to_long_or_null,
    null_to_zero,
    total,
)
from stowline.model.features import (
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    build_pending_candidate_rows,
    build_training_rows,
)
from stowline.operators import pairs
from stowline.operators.history import filter_known_pairs
from stowline.operators.warehouses import fill_missing_warehouses
from stowline.sources.scratch import materialize
from stowline.sources.tables import Source, Tables

QUANTILE_PERCENTS = [5, 25, 50, 75, 95, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Tracking this many products keeps the count error below 0.1% of the warehouse's sales. The
# threshold then retains every product above 1% of sales, and none below 0.5%.
TRACKED_SELLERS = 4_000
TOP_SELLER_SHARE = 0.0075


def training_sales_skew(spark: SparkSession, source: Source) -> DataFrame:
    """Measure training/serving skew per warehouse: inflated training sales versus plain totals."""
    tables = Tables.open(spark, source)
    pair_totals = pairs.aggregate_pair_facts(
        pairs.sales_facts(tables.sales_history), pairs.receipt_facts(tables.receipts)
    )
    plain_units = col("units_sold")
    inflated_units = plain_units * col("receipt_count")
    return (
        filter_known_pairs(pair_totals.where(col("receipt_count") > 0), tables)
        .groupBy("warehouse_id")
        .agg(
            count("*").alias("pair_count"),
            count_if(inflated_units != plain_units).alias("inflated_pairs"),
            to_long_or_null(F.sum(plain_units)).alias("plain_units"),
            to_long_or_null(F.sum(inflated_units)).alias("training_units"),
            F.max("receipt_count").alias("max_receipts"),
            try_divide(F.sum(inflated_units).cast("double"), F.sum(plain_units)).alias(
                "inflation"
            ),
        )
    )


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drift between the training and scoring rows, per warehouse and feature."""
    tables = Tables.open(spark, source)
    group_keys = ["warehouse_id", *TEXT_FEATURES]
    sums = [
        F.sum(null_to_zero(name).cast("double")).alias(name)
        for name in NUMERIC_FEATURES
    ]
    minimums = [
        F.min(null_to_zero(name)).alias(f"low_{name}") for name in NUMERIC_FEATURES
    ]
    maximums = [
        F.max(null_to_zero(name)).alias(f"high_{name}") for name in NUMERIC_FEATURES
    ]
    row_count = count("*").alias("rows")
    training = (
        build_training_rows(tables)
        .groupBy(*group_keys)
        .agg(row_count, *sums, *minimums, *maximums)
    )
    training = materialize(training, "training-profile")

    training_ranges = training.agg(
        *(
            array(F.min(f"low_{n}"), F.max(f"high_{n}")).alias(n)
            for n in NUMERIC_FEATURES
        )
    ).first()
    in_range_counts = [
        count_if(col(n).between(*training_ranges[n])).alias(f"seen_{n}")
        for n in NUMERIC_FEATURES
    ]
    scoring = (
        build_pending_candidate_rows(tables)
        .groupBy(*group_keys)
        .agg(row_count, *sums, *in_range_counts)
    )
    for name in TEXT_FEATURES:
        vocabulary = training.select(name, lit(1).alias("known")).distinct()
        scoring = scoring.join(vocabulary, name, "left").select(
            *scoring.columns, (col("rows") * col("known")).alias(f"seen_{name}")
        )

    features = [*NUMERIC_FEATURES, *TEXT_FEATURES]
    means = struct(
        *((F.sum(name) / F.sum("rows")).alias(name) for name in NUMERIC_FEATURES)
    )
    scoring = scoring.groupBy("warehouse_id").agg(
        F.sum("rows").alias("scoring_rows"),
        means.alias("scoring"),
        struct(*(total(f"seen_{name}").alias(name) for name in features)).alias("seen"),
    )
    training = training.groupBy("warehouse_id").agg(
        F.sum("rows").alias("training_rows"), means.alias("training")
    )
    drift_rows = inline(array(*map(_drift_struct, features)))
    return scoring.join(training, "warehouse_id", "left").select(
        "warehouse_id", drift_rows
    )


def label_leak_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure label leakage as majority-class lookup accuracy, per feature and for all combined."""
    tables = Tables.open(spark, source)
    # Category lists can be long, so use the lowest warehouse id with each list as a surrogate key.
    list_id = (
        F.min("warehouse_id")
        .over(Window.partitionBy("accepted_categories"))
        .cast("string")
    )
    training_rows = build_training_rows(
        tables.replace(
            warehouses=tables.warehouses.withColumn("accepted_categories", list_id)
        )
    ).fillna(0, NUMERIC_FEATURES)

    features = [*NUMERIC_FEATURES, *TEXT_FEATURES]
    grouping_sets = [
        *([name, "warehouse_id"] for name in features),
        [*features, "warehouse_id"],
    ]
    grouped_feature = coalesce(*(when(grouping(name) == 0, name) for name in features))
    feature_name = when(grouping_id() == 0, "all").otherwise(grouped_feature)
    per_value = (
        training_rows.groupingSets(grouping_sets, *features, "warehouse_id")
        .agg(feature_name.alias("feature_name"), count("*").alias("rows"))
        .groupBy("feature_name", *features)
        .agg(F.sum("rows").alias("rows"), F.max("rows").alias("majority"))
    )
    return per_value.groupBy("feature_name").agg(
        count("*").alias("value_count"),
        total(when(col("majority") < col("rows"), col("rows"))).alias("mixed_rows"),
        F.sum("majority").alias("majority_rows"),
        (F.sum("majority") / F.sum("rows")).alias("lookup_accuracy"),
    )


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of the numeric features per warehouse, to detect outliers."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantile_exprs = [
        percentile_approx(
            to_exact_decimal(null_to_zero(name)), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in NUMERIC_FEATURES
    ]
    exploded_quantiles = explode(map_from_arrays(lit(QUANTILE_PERCENTS), "quantiles"))
    return (
        build_training_rows(Tables.open(spark, source))
        .groupBy("warehouse_id")
        .agg(count("*").alias("row_count"), *quantile_exprs)
        .unpivot(
            ["warehouse_id", "row_count"], NUMERIC_FEATURES, "feature_name", "quantiles"
        )
        .select("*", exploded_quantiles.alias("pct", "quantile_value"))
        .select("warehouse_id", "feature_name", "pct", "row_count", "quantile_value")
        .withColumn("quantile_value", to_long_or_null(col("quantile_value")))
    )


def approx_distinct_products(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct products sold and received per warehouse using HyperLogLog."""
    tables = Tables.open(spark, source)

    def build_sketches(facts: DataFrame, is_sale: bool) -> DataFrame:
        return facts.groupBy("warehouse_id", lit(is_sale).alias("is_sale")).agg(
            count("*").alias("rows"),
            hll_sketch_agg("product_id", DISTINCT_SKETCH_BITS).alias("products"),
        )

    def estimate_distinct(condition: Column) -> Column:
        sketch = hll_union_agg(when(condition, col("products")))
        # Union the sketch with itself: an unmerged sketch's estimate depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    is_sold = col("is_sale")
    is_received = ~col("is_sale")
    estimates = (
        build_sketches(tables.sales_history, True)
        .union(build_sketches(tables.receipts, False))
        .groupBy("warehouse_id")
        .agg(
            F.sum(when(is_sold, col("rows"))).alias("sale_rows"),
            F.sum(when(is_received, col("rows"))).alias("receipt_rows"),
            estimate_distinct(is_sold).alias("sold_products"),
            estimate_distinct(is_received).alias("received_products"),
            estimate_distinct(is_sold | is_received).alias("either_products"),
        )
    )
    return fill_missing_warehouses(estimates, tables.warehouses)


def approx_top_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Find products with about 1% or more of a warehouse's sales rows, using a top-k sketch."""
    max_top_sellers = math.ceil(2 / TOP_SELLER_SHARE)
    top_products = expr(
        f"approx_top_k(product_id, {max_top_sellers}, {TRACKED_SELLERS})"
    )
    return (
        pairs.drop_null_ids(Tables.open(spark, source).sales_history)
        .groupBy("warehouse_id")
        .agg(top_products.alias("leaders"), count("*").alias("warehouse_rows"))
        .select(
            "warehouse_id",
            inline("leaders").alias("product_id", "estimated_rows"),
            "warehouse_rows",
        )
        .where(col("estimated_rows") >= col("warehouse_rows") * TOP_SELLER_SHARE)
    )


def _drift_struct(name: str) -> Column:
    def get_mean(dataset_name: str) -> Column:
        value = (
            col(dataset_name)[name]
            if name in NUMERIC_FEATURES
            else lit(None).cast("double")
        )
        return value.alias(f"{dataset_name}_mean")

    return struct(
        lit(name).alias("feature_name"),
        "scoring_rows",
        null_to_zero("training_rows").alias("training_rows"),
        (col("scoring_rows") - col("seen")[name]).alias("unseen_rows"),
        get_mean("scoring"),
        get_mean("training"),
    )
