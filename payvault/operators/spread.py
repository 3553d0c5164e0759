"""Groupings whose tasks hold a bounded number of rows, however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a task that groups by a key which nearly every row has for itself, about.
TASK_ROWS = 250_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as its rows need; small tables stay as they are.

    A grouping by a nearly unique key holds a group for each row.  Spark sizes its tasks by compressed bytes, so one
    task may get tens of millions of short keys.  A following ``groupBy`` that includes ``keys`` keeps this dealing.
    """
    rows = df.count()
    return df.repartition(-(-rows // TASK_ROWS), *keys) if rows > TASK_ROWS else df
