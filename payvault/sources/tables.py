"""Parquet tables of the pipeline, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``.

    The scan is lazy: column pruning and pushed filters of the consuming
    query reach the Parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))
