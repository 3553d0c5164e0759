"""Cleans and encodes a document corpus for training language models.

``STAGES`` lists the steps.  Each takes ``(spark, docs, data_dir)`` and returns what
it kept; all but the last return the columns of ``docs`` unchanged.  ``run`` writes
the result of every stage as Parquet below the session's work folder and reads it
back for the next one, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payvault.llm import decontaminate, exact_dedup, near_dedup, pieces, toxicity
from payvault.llm.files import read_file
from payvault.session import run_dir
from payvault.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from ``labels``, does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_model(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with the bytes each covers, see :mod:`payvault.llm.pieces`."""
    return pieces.encode_pieces(docs, read_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded documents."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
