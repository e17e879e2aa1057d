"""Versioned model persistence.

Each save publishes a new version containing the forest, preprocessor and labels, and each load
reads the latest one. Saves are therefore atomic, and a load never mixes artifacts across versions.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from stowline.model.forest import PlacementModel
from stowline.model.labels import LABEL_SCHEMA, LabelDictionary
from stowline.model.mllib import Forest
from stowline.model.preprocessor import FEATURE_SCHEMA, Preprocessor
from stowline.operators.concurrency import run_concurrently
from stowline.sources.commits import Commit, CommitLog
from stowline.sources.files import read_parquet

FOREST = "forest"
PREPROCESSOR = "preprocessor"
LABELS = "labels"
_ARTIFACT_KIND = "model"


class ModelUnavailableError(RuntimeError):
    """Raised when there is no saved model, or one of its artifacts is missing or corrupt."""


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, path: str
) -> None:
    preprocessor.frame(spark).coalesce(1).write.parquet(path)


def load_preprocessor(spark: SparkSession, path: str) -> Preprocessor:
    return Preprocessor.from_frame(read_parquet(spark, FEATURE_SCHEMA, path))


def save_model(spark: SparkSession, model: PlacementModel, model_dir: str) -> None:
    """Atomically publish ``model`` as the version that ``load_model`` returns."""
    if model.forest is None:
        raise ValueError("A model that had nothing to train on cannot be saved")
    commit_log = CommitLog(spark, model_dir)
    version = commit_log.draft(_ARTIFACT_KIND)
    run_concurrently(
        spark,
        lambda: model.forest.write().session(spark).save(version.part(FOREST)),
        lambda: save_preprocessor(
            spark, model.preprocessor, version.part(PREPROCESSOR)
        ),
        lambda: model.labels.frame(spark)
        .coalesce(1)
        .write.parquet(version.part(LABELS)),
    )
    commit_log.publish(version)


def latest_version(spark: SparkSession, model_dir: str, kind: str) -> Commit:
    versions = [
        commit for commit in CommitLog(spark, model_dir).commits if commit.kind == kind
    ]
    if not versions:
        raise ModelUnavailableError(
            f"No {kind} has been saved in {model_dir}; train one first"
        )
    return versions[-1]


def load_model(spark: SparkSession, model_dir: str) -> PlacementModel:
    """Load the latest model, raising ``ModelUnavailableError`` if it is missing or invalid."""
    version = latest_version(spark, model_dir, _ARTIFACT_KIND)
    try:
        labels_df = read_parquet(spark, LABEL_SCHEMA, version.part(LABELS))
        forest, preprocessor, labels = run_concurrently(
            spark,
            lambda: Forest.read_from(spark, version.part(FOREST)),
            lambda: load_preprocessor(spark, version.part(PREPROCESSOR)),
            lambda: LabelDictionary.from_frame(labels_df),
        )
    except (PySparkException, Py4JJavaError) as error:
        raise ModelUnavailableError(
            f"The model in {version.folder} cannot be read"
        ) from error
    forest_shape = (forest.numFeatures, forest.numClasses)
    if not labels.entries or forest_shape != (
        preprocessor.width,
        max(len(labels.entries), 2),
    ):
        raise ModelUnavailableError(
            f"The pieces in {version.folder} do not belong together"
        )
    return PlacementModel(forest, preprocessor, labels)
