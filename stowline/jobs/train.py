"""Training job: fit the forest on past placements, evaluate it on held-out rows, and save it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from stowline.model.dataset import TrainingDataset
from stowline.model.forest import DEFAULT_SETTINGS, ForestSettings, PlacementModel
from stowline.model.labels import MAX_CLASSES, TEST
from stowline.model.metrics import WEIGHTED, class_report, confusion_counts
from stowline.model.store import save_model
from stowline.operators.sizing import collect_at_most
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables

log = logging.getLogger(__name__)

TOP_FEATURES = 10


@dataclass(frozen=True)
class TrainResult:
    """The dataset, fitted model, test predictions, and classification report keyed by label."""

    data: TrainingDataset
    model: PlacementModel
    tested: DataFrame
    report: dict[str, Row]

    @property
    def accuracy(self) -> float | None:
        return self.report[WEIGHTED].recall_score if self.report else None


def train(
    tables: Tables,
    model_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    plain_sales: bool = False,
) -> TrainResult:
    """Fit on an 80% training split and overwrite the saved model, unless there are no rows."""
    dataset = TrainingDataset.prepare(tables, plain_sales, settings.seed)
    labels = dataset.labels
    log.info(
        "%d train rows, %d test rows, %d features, %d classes",
        labels.train_rows,
        labels.test_rows,
        dataset.preprocessor.width,
        len(labels.entries),
    )
    model = PlacementModel.fit(dataset, settings)
    predictions = model.predict(dataset.side(TEST))
    if model.forest is None:
        log.warning("There is nothing to train on; no model was saved")
        return TrainResult(dataset, model, predictions, {})

    predictions = materialize(predictions, "predictions")
    report = class_report(confusion_counts(predictions))
    report_rows = collect_at_most(report, MAX_CLASSES + 2, "report lines")
    result = TrainResult(
        dataset, model, predictions, {row.label: row for row in report_rows}
    )
    save_model(tables.spark, model, model_dir)
    _log_model_metrics(result)
    log.info("Saved the model in %s", model_dir)
    return result


def _log_model_metrics(result: TrainResult) -> None:
    log.info("Test accuracy: %.4f", result.accuracy)
    for label in sorted(
        result.report, key=lambda label: (label.isalpha(), len(label), label)
    ):
        log.info(
            "%(label)8s: precision %(precision_score).3f, recall %(recall_score).3f, "
            "F1 %(f1_score).3f, support %(support)d",
            result.report[label].asDict(),
        )
    for feature, importance in result.model.importances()[:TOP_FEATURES]:
        log.info("Importance %.4f: %r", importance, feature.feature_name)
