"""Columns that are computed once per row, however many filters and columns use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, kept: list[str], columns: list[Column]) -> DataFrame:
    """``kept`` columns of ``df`` and the named new ``columns``.

    Spark moves filters below a projection and copies its expressions into them, so a filter on parsed
    fields would parse every row again.  It doesn't move them below an exploded array, here of one element.
    """
    return df.select(*kept, F.explode(F.array(F.struct(*columns))).alias("_new")).select(*kept, "_new.*")
