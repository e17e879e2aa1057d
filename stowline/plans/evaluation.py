"""Random forest evaluation: test set metrics, model variant comparisons and backtests."""

import datetime
from dataclasses import replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from stowline.functions.numbers import null_to_zero, safe_divide, total
from stowline.jobs.rank import train_and_rank
from stowline.model.dataset import TrainingDataset
from stowline.model.features import build_feasible_candidate_rows
from stowline.model.forest import PlacementModel
from stowline.model.labels import TEST, TRAIN
from stowline.model.metrics import class_report, confusion_counts, is_correct
from stowline.operators import pairs, placement
from stowline.operators.concurrency import run_concurrently
from stowline.operators.history import filter_known_pairs, score_by_history
from stowline.operators.sizing import local_frame
from stowline.plans.trial import save_and_reload_model
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.scratch import materialize, create_scratch_dir
from stowline.sources.tables import Source, Tables

# Time-based split: train on receipts before this date and evaluate on those from it onward.
CUT_OFF = datetime.date(2024, 9, 1)
DEPTHS = [4, 8, 12]
ACCURACY_TOLERANCE = Fraction(1, 100)


def forest_class_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return test set precision, recall and F1 per warehouse, along with their averages."""
    return class_report(
        _held_out_confusion(TrainingDataset.prepare(Tables.open(spark, source)))
    )


def forest_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full test set confusion matrix, flagging identical accepted category lists."""
    tables = Tables.open(spark, source)
    dataset = TrainingDataset.prepare(tables)
    label_pairs = dataset.labels.frame(spark).withColumn(
        "predicted_warehouse_id", explode(dataset.labels.warehouse_ids())
    )
    category_lists = tables.warehouses.select("warehouse_id", "accepted_categories")
    return (
        label_pairs.join(
            _held_out_confusion(dataset),
            ["warehouse_id", "predicted_warehouse_id"],
            "left",
        )
        .join(category_lists, "warehouse_id")
        .join(
            category_lists.toDF("predicted_warehouse_id", "predicted_list"),
            "predicted_warehouse_id",
        )
        .select(
            "warehouse_id",
            "predicted_warehouse_id",
            null_to_zero("row_count").alias("row_count"),
            col("test_rows").alias("support"),
            col("accepted_categories")
            .eqNullSafe(col("predicted_list"))
            .alias("same_list"),
        )
    )


def forest_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure calibration as test accuracy per 10% bucket of predicted probability."""
    dataset = TrainingDataset.prepare(Tables.open(spark, source))
    bucket = least(floor(col("probability") * 10), lit(9)).cast("int") * 10
    return (
        PlacementModel.fit(dataset)
        .predict(dataset.side(TEST))
        .groupBy(bucket.alias("from_percent"))
        .agg(
            count("*").alias("row_count"),
            avg("probability").alias("mean_probability"),
            avg(is_correct().cast("int")).alias("accuracy"),
        )
    )


def forest_depth_search(spark: SparkSession, source: Source) -> DataFrame:
    """Compare tree depths and select the smallest within one point of the best test accuracy."""
    dataset = TrainingDataset.prepare(Tables.open(spark, source))
    train_rows = dataset.labels.train_rows
    test_rows = dataset.labels.test_rows

    def count_correct(model: PlacementModel) -> tuple[int, int]:
        count_exprs = (
            count_if(is_correct() & (col("split") == split)) for split in (TRAIN, TEST)
        )
        return model.predict(dataset.with_split()).agg(*count_exprs).first()

    models = PlacementModel.fit_depths(dataset, DEPTHS)
    correct_counts = run_concurrently(
        spark, *(partial(count_correct, model) for model in models)
    )
    results = dict(zip(DEPTHS, correct_counts, strict=True))
    threshold = (
        max(test_correct for _, test_correct in results.values())
        - ACCURACY_TOLERANCE * test_rows
    )
    selected_depth = min(
        depth
        for depth, (_, test_correct) in results.items()
        if test_correct >= threshold
    )
    counts = local_frame(
        spark,
        [
            (depth, train_rows, test_rows, *correct)
            for depth, correct in results.items()
        ],
        "max_depth int, train_rows long, test_rows long, train_correct long, test_correct long",
    )
    return counts.withColumns(
        {
            "test_accuracy": safe_divide("test_correct", "test_rows"),
            "selected": col("max_depth") == selected_depth,
        }
    )


def forest_feature_ablation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare recall and accuracy across three feature sets.

    The variants are the standard features, uninflated sales, and no ``accepted_categories``.
    """
    tables = Tables.open(spark, source)
    standard, plain_sales = run_concurrently(
        spark,
        lambda: TrainingDataset.prepare(tables),
        lambda: TrainingDataset.prepare(tables, plain_sales=True),
    )
    no_category_list = replace(
        standard, preprocessor=standard.preprocessor.without("accepted_categories")
    )
    variants = {
        "standard": standard,
        "plain_sales": plain_sales,
        "no_list": no_category_list,
    }
    classes = standard.labels.frame(spark)

    def evaluate_variant(variant: str) -> DataFrame:
        true_positives = (
            _held_out_confusion(variants[variant])
            .groupBy("warehouse_id")
            .agg(total(when(is_correct(), col("row_count"))).alias("correct"))
        )
        return classes.join(true_positives, "warehouse_id", "left").select(
            lit(variant).alias("variant"),
            "warehouse_id",
            col("test_rows").alias("support"),
            null_to_zero("correct").alias("correct"),
        )

    variant_window = Window.partitionBy("variant")
    per_variant = run_concurrently(
        spark, *(partial(evaluate_variant, variant) for variant in variants)
    )
    return pairs.union_by_name(*per_variant).withColumns(
        {
            "recall_score": safe_divide("correct", "support"),
            "accuracy": safe_divide(
                F.sum("correct").over(variant_window),
                F.sum("support").over(variant_window),
            ),
        }
    )


def placement_backtest(
    spark: SparkSession, source: Source, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Train on receipts before ``cut_off`` and compare suggested and actual placements from then on."""
    tables = Tables.open(spark, source)
    model = PlacementModel.fit(TrainingDataset.prepare(_tables_before(tables, cut_off)))
    test_receipts = _placed_since(tables, cut_off)
    return _backtest_placements(
        test_receipts,
        tables,
        model.score(build_feasible_candidate_rows(tables, test_receipts)),
    )


def scorer_comparison(
    spark: SparkSession, source: Source, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Compare backtest agreement for the forest, the history baseline and a constant score.

    Unlike test set accuracy, this does not leak the target warehouse to the forest.
    """
    tables = Tables.open(spark, source)
    train_tables = _tables_before(tables, cut_off)
    test_receipts = _placed_since(tables, cut_off)
    scores_by_scorer = {
        "forest": PlacementModel.fit(TrainingDataset.prepare(train_tables)).score(
            build_feasible_candidate_rows(tables, test_receipts)
        ),
        "history": score_by_history(train_tables, test_receipts),
        "lowest_id": placement.build_candidates(tables, test_receipts).withColumn(
            "score", lit(0.0)
        ),
    }
    backtests = (
        _backtest_placements(test_receipts, tables, scored).withColumn(
            "scorer", lit(name)
        )
        for name, scored in scores_by_scorer.items()
    )
    return (
        pairs.union_by_name(*backtests)
        .groupBy("scorer")
        .agg(
            count("*").alias("receipt_count"),
            count_if("actual_allowed").alias("allowed_count"),
            count_if("agrees").alias("agree_count"),
        )
        .withColumn("agreement", safe_divide("agree_count", "allowed_count"))
    )


def train_choice_ranker(
    spark: SparkSession, source: Source, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Rank warehouses with capacity for post-cutoff and pending receipts, without label leakage."""
    return train_and_rank(
        Tables.open(spark, source), create_scratch_dir(spark, "model"), cut_off
    )


def retrain_impact(
    spark: SparkSession, source: Source, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Compare placements of pending receipts under a pre-cutoff model and a retrained model."""
    tables = Tables.open(spark, source)
    models = run_concurrently(
        spark,
        lambda: PlacementModel.fit(
            TrainingDataset.prepare(_tables_before(tables, cut_off))
        ),
        lambda: PlacementModel.fit(TrainingDataset.prepare(tables)),
    )
    model_dir = create_scratch_dir(spark, "model")
    old_model, new_model = (
        save_and_reload_model(tables, model, model_dir) for model in models
    )
    pending = placement.filter_pending(tables.receipts)
    scored = new_model.score(
        old_model.score(build_feasible_candidate_rows(tables, pending), "old"), "new"
    )

    def select_best_by(score_field: str) -> Column:
        def to_sort_key(offer: Column) -> Column:
            score = offer[score_field]
            warehouse_id = offer["warehouse_id"]
            return struct(
                (-score).alias("rank"), warehouse_id.alias("id"), score.alias("score")
            )

        return array_min(transform("fitting", to_sort_key))

    return (
        placement.join_receipts_by_product(
            pending, placement.build_offers(scored, "old", "new")
        )
        .where(col("quantity") <= array_max("offers.room"))
        .withColumn("fitting", placement.offers_with_capacity())
        .withColumns({"old": select_best_by("old"), "new": select_best_by("new")})
        .select(
            "receipt_id",
            size("fitting").cast("long").alias("fit_count"),
            col("old.id").alias("old_warehouse_id"),
            col("old.score").alias("old_score"),
            col("new.id").alias("new_warehouse_id"),
            col("new.score").alias("new_score"),
            (col("old.id") != col("new.id")).alias("moved"),
        )
    )


def history_baseline_report(
    spark: SparkSession, source: Source, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Evaluate a baseline that predicts each category's most frequent pre-cutoff warehouse."""
    tables = Tables.open(spark, source)
    per_pair = tables.receipts.groupBy(*PAIR_KEYS).agg(
        count_if(col("received_on") < cut_off).alias("earlier"),
        count_if(col("received_on") >= cut_off).alias("row_count"),
    )
    counts = (
        filter_known_pairs(per_pair, tables)
        .groupBy("category", "warehouse_id")
        .agg(F.sum("earlier").alias("earlier"), F.sum("row_count").alias("row_count"))
    )
    counts = materialize(counts, "category-counts")

    has_history = col("earlier") > 0
    sort_key = when(has_history, struct(-col("earlier"), "warehouse_id"))
    most_frequent = min_by("warehouse_id", sort_key)
    per_warehouse = counts.groupBy("warehouse_id").agg(
        F.sum("earlier").alias("earlier")
    )
    global_mode = lit(per_warehouse.agg(most_frequent).first()[0])
    prediction = coalesce(
        most_frequent.over(Window.partitionBy("category")), global_mode
    )
    predictions = counts.withColumn("predicted_warehouse_id", prediction)
    return class_report(
        predictions.where((col("row_count") > 0) & global_mode.isNotNull())
    )


def _held_out_confusion(dataset: TrainingDataset) -> DataFrame:
    return confusion_counts(PlacementModel.fit(dataset).predict(dataset.side(TEST)))


def _tables_before(tables: Tables, cut_off: datetime.date) -> Tables:
    return tables.replace(receipts=tables.receipts.where(col("received_on") < cut_off))


def _placed_since(tables: Tables, cut_off: datetime.date) -> DataFrame:
    placed_receipts = tables.receipts.where(col("received_on") >= cut_off).dropna(
        subset="warehouse_id"
    )
    return placed_receipts.withColumnRenamed("warehouse_id", "actual_warehouse_id")


def _backtest_placements(
    placed_receipts: DataFrame, tables: Tables, scored: DataFrame
) -> DataFrame:
    """Treat placed receipts as pending and compare the suggested warehouse with the actual one."""
    actual_id = col("actual_warehouse_id")
    receipt_offers = placement.with_offers(
        placed_receipts, tables, placement.build_offers(scored, "score")
    )
    is_allowed = array_contains(
        placement.offers_with_capacity()["warehouse_id"], actual_id
    )
    return placement.select_best_offer(receipt_offers).select(
        "receipt_id",
        actual_id,
        "status",
        coalesce(is_allowed, lit(False)).alias("actual_allowed"),
        col("warehouse_id").alias("suggested_warehouse_id"),
        actual_id.eqNullSafe(col("warehouse_id")).alias("agrees"),
    )
