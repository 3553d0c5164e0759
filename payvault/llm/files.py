"""Single files that the operators read, on any file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def read_file(spark: SparkSession, path: str) -> bytes:
    """Content of one small file, such as a tokenizer, from any store or the submitting machine."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])
