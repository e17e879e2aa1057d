"""A single interface to the input tables that decouples operators from storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowline.sources.files import read_parquet
from stowline.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


class Tables:
    """Input tables by name. Each is loaded lazily, so only the tables that are used must exist."""

    products: DataFrame
    warehouses: DataFrame
    warehouse_lists: DataFrame
    capacities: DataFrame
    inventory: DataFrame
    sales_history: DataFrame
    receipts: DataFrame
    assignment_updates: DataFrame
    receipt_files: DataFrame
    receipt_texts: DataFrame

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Open tables stored at ``<data_dir>/<name>.parquet``, each a file or a directory."""

        def read_table(name: str) -> DataFrame:
            return read_parquet(spark, SCHEMAS[name], table_path(data_dir, name))

        return cls(spark, read_table)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tables:
        """Open a directory's tables, or return an existing instance (e.g. ledger-backed) as is."""
        return source if isinstance(source, Tables) else cls.parquet(spark, source)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy in which the given DataFrames override the tables of the same name."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


Source = str | Tables
