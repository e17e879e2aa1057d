"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema, treating the paths as literals rather than globs."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folders_holding(spark: SparkSession, parent: str, file_name: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    fs, pattern = resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def create_empty_file(spark: SparkSession, path: str, exist_ok: bool = False) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, exist_ok).close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
