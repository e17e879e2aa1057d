"""Random forest classifier that predicts a product's warehouse."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    rint,
)

from stowline.model.dataset import TrainingDataset
from stowline.model.features import NUMERIC_FEATURES, TEXT_FEATURES
from stowline.model.growing import grow_forests
from stowline.model.histograms import BinningGrid
from stowline.model.labels import SEED, TRAIN, LabelDictionary
from stowline.model.mllib import Forest, ForestClassifier
from stowline.model.preprocessor import (
    ENCODED_COLUMNS,
    INDEX_COLUMNS,
    SCALED_COLUMNS,
    Feature,
    Preprocessor,
)
from stowline.model.voting import TreeEnsemble
from stowline.operators.sizing import task_count

# Bootstrapping is seeded per partition, so the count must depend on the data, not the cluster.
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8

_INPUT_COLUMNS = [*NUMERIC_FEATURES, *TEXT_FEATURES]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    The default depth is the one that ``forest_depth_search`` selects on the sample tables.
    Each level costs at least one more pass over the training rows; MLlib allows up to 30.
    """

    trees: int = 200
    max_depth: int = 12
    seed: int = SEED


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class PlacementModel:
    """A fitted forest with its preprocessor and label dictionary.

    If the training set was empty, ``forest`` is ``None``: predictions are null and scores are 0.
    """

    forest: Forest | None
    preprocessor: Preprocessor
    labels: LabelDictionary

    @classmethod
    def fit(
        cls, data: TrainingDataset, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> PlacementModel:
        """Fit on the train split with balanced class weights. The result is deterministic."""
        return cls.fit_depths(data, [settings.max_depth], settings)[0]

    @classmethod
    def fit_depths(
        cls,
        data: TrainingDataset,
        depths: Sequence[int],
        settings: ForestSettings = DEFAULT_SETTINGS,
    ) -> list[PlacementModel]:
        """Fit one model per ``max_depth``, as ``fit`` would, computing shared work only once."""
        if data.labels.train_rows == 0:
            return [cls(None, data.preprocessor, data.labels) for _ in depths]
        classifier = _classifier(settings)
        weights = _class_weights(data.labels)
        # Persist because the rows are read several times before they are binned.
        train_df = _repartition_deterministically(data).persist()
        try:
            thresholds = classifier.split_thresholds(
                _to_mllib_rows(train_df, data), len(weights)
            )
            grid = BinningGrid(
                list(map(np.array, thresholds)),
                _feature_column_indices(data.preprocessor),
                weights,
            )
            node_dfs = grow_forests(classifier, train_df, grid, depths)
        finally:
            train_df.unpersist()
        forests = (
            classifier.setMaxDepth(depth).model_of(
                nodes, data.preprocessor.width, len(weights)
            )
            for depth, nodes in zip(depths, node_dfs, strict=True)
        )
        return [cls(forest, data.preprocessor, data.labels) for forest in forests]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array to feature rows, with one element per label index."""
        if self.forest is None:
            return df.withColumn("probabilities", lit(None).cast("array<double>"))
        # Repartition even large inputs: inference costs far more than the row size suggests.
        encoded = self.preprocessor.encode(df).repartition(task_count(df), "product_id")
        probabilities = F.slice(
            self._voters.probabilities(), 1, len(self.labels.entries)
        )
        return encoded.select(*df.columns, probabilities.alias("probabilities"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable class, ``predicted_warehouse_id``, and its ``probability``."""
        return self.with_probabilities(df).select(
            *df.columns,
            self.labels.decode(most_probable_label_index()).alias(
                "predicted_warehouse_id"
            ),
            array_max("probabilities").alias("probability"),
        )

    def score(self, candidates: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability of each candidate's warehouse, or 0 if it is not a known class."""
        scored = self.with_probabilities(self.labels.attach(candidates, "label_index"))
        probability = coalesce(get("probabilities", "label_index"), lit(0.0))
        return scored.select(*candidates.columns, probability.alias(name))

    def importances(self) -> list[tuple[Feature, float]]:
        """Return the features with their impurity-based importances, in descending order."""
        if self.forest is None:
            return [(feature, 0.0) for feature in self.preprocessor.features]
        scores = self.forest.featureImportances.toArray().tolist()
        feature_scores = zip(self.preprocessor.features, scores, strict=True)
        return sorted(feature_scores, key=lambda pair: -pair[1])

    @cached_property
    def _voters(self) -> TreeEnsemble:
        return TreeEnsemble.of(
            self.forest.nodes(), _feature_column_indices(self.preprocessor)
        )


def most_probable_label_index() -> Column:
    """Return the argmax of a row's ``probabilities``, breaking ties by lowest label index."""
    return array_position("probabilities", array_max("probabilities")) - 1


def _classifier(settings: ForestSettings) -> ForestClassifier:
    return ForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        rawPredictionCol="",
        predictionCol="",
    )


def _feature_column_indices(preprocessor: Preprocessor) -> np.ndarray:
    """Return the index of the encoded column that holds each feature."""
    return np.array(
        [_INPUT_COLUMNS.index(feature.source) for feature in preprocessor.features]
    )


def _weight_quantization_step(labels: LabelDictionary) -> float:
    """Return a power-of-two scale at which rounded weights sum exactly, in any task order."""
    return 2.0 ** (48 - labels.train_rows.bit_length())


def _class_weights(labels: LabelDictionary) -> np.ndarray:
    """Return the sample weight per label index, padded to MLlib's minimum of two classes."""
    weights = np.zeros(max(len(labels.entries), 2))
    weights[: len(labels.entries)] = [label.weight or 0.0 for label in labels.entries]
    return np.rint(
        weights * _weight_quantization_step(labels)
    ) / _weight_quantization_step(labels)


def _repartition_deterministically(data: TrainingDataset) -> DataFrame:
    """Return the encoded train split, partitioned and sorted by row content alone."""
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(data.labels.train_rows / _ROWS_PER_PARTITION)
    )
    return (
        data.labels.attach(
            data.preprocessor.encode(data.side(TRAIN)), "label_index", "weight"
        )
        .repartition(num_partitions, "product_id", "label_index")
        .select("label_index", "weight", *ENCODED_COLUMNS)
        # Similar rows reach the same tree nodes and are much faster to count when adjacent.
        .sortWithinPartitions("label_index", *INDEX_COLUMNS.values(), *SCALED_COLUMNS)
    )


def _to_mllib_rows(train_df: DataFrame, data: TrainingDataset) -> DataFrame:
    """Convert rows to MLlib's input schema: ``label``, ``weight`` and ``features``."""
    scale = _weight_quantization_step(data.labels)
    # Declaring the sizes in metadata saves MLlib a scan and lets it accept over 100 classes.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(data.labels.entries), 2)}
    }
    features_metadata = {"ml_attr": {"num_attrs": data.preprocessor.width}}
    return train_df.select(
        col("label_index").cast("double").alias("label", metadata=label_metadata),
        (rint(col("weight") * scale) / scale).alias("weight"),
        data.preprocessor.vector().alias("features", metadata=features_metadata),
    )
