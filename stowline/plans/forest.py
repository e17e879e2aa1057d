"""Random forest training and candidate scoring. Each query trains its own model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, posexplode

from stowline.jobs.train import TOP_FEATURES, train
from stowline.model.dataset import TrainingDataset
from stowline.model.features import build_candidate_rows, build_pending_candidate_rows
from stowline.model.forest import PlacementModel, most_probable_label_index
from stowline.model.labels import TRAIN
from stowline.operators import placement
from stowline.operators.reservation import reserve_capacity
from stowline.operators.sizing import local_frame
from stowline.plans.trial import save_and_reload_model
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.scratch import create_scratch_dir
from stowline.sources.tables import Source, Tables


def train_model(spark: SparkSession, source: Source) -> DataFrame:
    """Run the training job and return each row's train/test split and prediction."""
    result = train(Tables.open(spark, source), create_scratch_dir(spark, "model"))
    predictions = result.model.predict(result.data.side(TRAIN)).union(result.tested)
    return result.data.labels.attach(predictions, "label_index").select(
        *PAIR_KEYS, "label_index", "split", "predicted_warehouse_id", "probability"
    )


def suggest_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """Score each pending receipt's accepting warehouses and flag the best one with capacity."""
    tables = Tables.open(spark, source)
    model = save_and_reload_model(
        tables, PlacementModel.fit(TrainingDataset.prepare(tables))
    )
    offers = placement.build_offers(
        model.score(build_pending_candidate_rows(tables)), "score"
    )
    return (
        placement.join_receipts_by_product(
            placement.filter_pending(tables.receipts), offers
        )
        .withColumn("best", get(placement.offers_with_capacity(), 0)["warehouse_id"])
        .select("receipt_id", "product_id", "quantity", "best", inline("offers"))
        .select(
            "receipt_id",
            "warehouse_id",
            "product_id",
            (col("quantity") <= col("room")).alias("fits"),
            "score",
            col("warehouse_id").eqNullSafe(col("best")).alias("chosen"),
        )
    )


def forest_assign_with_reservation(spark: SparkSession, source: Source) -> DataFrame:
    """Assign pending receipts by forest score in booking order, reserving capacity for each."""
    tables = Tables.open(spark, source)
    scored = PlacementModel.fit(TrainingDataset.prepare(tables)).score(
        build_pending_candidate_rows(tables)
    )
    return reserve_capacity(placement.filter_pending(tables.receipts), tables, scored)


def forest_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each candidate's predicted probability for every warehouse class in the model."""
    tables = Tables.open(spark, source)
    model = PlacementModel.fit(TrainingDataset.prepare(tables))
    class_probabilities = posexplode("probabilities")
    return (
        model.with_probabilities(build_pending_candidate_rows(tables))
        .withColumn("best_index", most_probable_label_index())
        .select(
            *PAIR_KEYS,
            "best_index",
            class_probabilities.alias("label_index", "probability"),
        )
        .select(
            *PAIR_KEYS,
            model.labels.decode(col("label_index")).alias("class_warehouse_id"),
            "label_index",
            "probability",
            (col("label_index") == col("best_index")).alias("predicted"),
        )
    )


def saved_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score the whole catalogue with the model before and after a save/load round trip."""
    tables = Tables.open(spark, source)
    fitted_model = PlacementModel.fit(TrainingDataset.prepare(tables))
    loaded_model = save_and_reload_model(tables, fitted_model)
    scored = fitted_model.score(
        loaded_model.score(build_candidate_rows(tables, None)), "fresh_score"
    )
    return loaded_model.labels.attach(scored, "label_index").select(
        *PAIR_KEYS,
        col("label_index").isNotNull().alias("known_class"),
        "score",
        "fresh_score",
    )


def feature_importances(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the forest's features by importance and flag the top ten."""
    model = PlacementModel.fit(TrainingDataset.prepare(Tables.open(spark, source)))
    ranking = [
        (
            feature.feature_index,
            feature.feature_name,
            importance,
            rank,
            rank <= TOP_FEATURES,
        )
        for rank, (feature, importance) in enumerate(model.importances(), start=1)
    ]
    return local_frame(
        spark,
        ranking,
        "feature_index int, feature_name string, importance double, "
        "importance_rank int, top_ten boolean",
    )
