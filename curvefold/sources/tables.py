"""Reading the engine's Parquet tables and station datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.codebook import STATION_ORDER


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat or array-valued Parquet dataset."""
    return spark.read.parquet(path)


def read_station_datasets(
    spark: SparkSession, root: str, stations: Iterable[str] = STATION_ORDER
) -> dict[str, DataFrame]:
    """Read one light-curve dataset per station from a ``station=<code>`` layout.

    Each dataset is the partition of that station, so Spark reads only its
    files. The ``station`` column is kept on every dataset.
    """
    base = spark.read.option("basePath", root).parquet(root)
    return {code: base.where(F.col("station") == code) for code in stations}
