"""The training dataset, with the preprocessor and train/test split fitted before any classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.model.features import build_training_rows
from stowline.model.labels import SEED, LabelDictionary, StratifiedSplit
from stowline.model.preprocessor import Preprocessor
from stowline.operators.concurrency import run_concurrently
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables


@dataclass(frozen=True)
class TrainingDataset:
    """Training rows with their preprocessor and split. The preprocessor is fit on test rows too."""

    rows: DataFrame
    preprocessor: Preprocessor
    split: StratifiedSplit

    @classmethod
    def prepare(
        cls, tables: Tables, plain_sales: bool = False, seed: int = SEED
    ) -> TrainingDataset:
        rows = materialize(build_training_rows(tables, plain_sales), "training-rows")
        fitted = run_concurrently(
            tables.spark,
            lambda: Preprocessor.fit(rows),
            lambda: StratifiedSplit.fit(rows, seed),
        )
        return cls(rows, *fitted)

    @property
    def labels(self) -> LabelDictionary:
        return self.split.labels

    def with_split(self) -> DataFrame:
        return self.split.apply(self.rows)

    def side(self, split_name: str) -> DataFrame:
        """Return the rows of the ``train`` or ``test`` split."""
        return self.with_split().where(col("split") == split_name)
