"""Exchange rates as of a day.

Rates arrive as a daily feed per ordered currency pair.  A fact dated ``d``
uses the newest rate of its currency dated on or before ``d``.  Spark has no
as-of join, so the feed is turned into one effective rate per pair and day
and expanded to a dense (day, currency) table; facts then take their rate
with a plain equi-join.  The dense table depends only on the rate feed (at
most 1000 three-digit codes times the days covered), never on the volume of
facts, and it is broadcast only after its size has been counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvault.functions.temporal import utc_date
from payvault.model import RATE_TYPE, REPORTING_CURRENCY
from payvault.session import broadcast_if_small


def effective_rates(currencies: DataFrame) -> DataFrame:
    """One rate per (currency_code, currency_code_with, UTC date of date_update).

    The rate with the latest date_update of that day wins, ties to the
    highest rate.  Columns: currency_code, currency_code_with, rate_date,
    rate, date_update.
    """
    newest = F.max(F.struct("date_update", "currency_with_div")).alias("newest")
    return (
        currencies.select(
            "currency_code",
            "currency_code_with",
            "currency_with_div",
            "date_update",
            utc_date("date_update").alias("rate_date"),
        )
        .groupBy("currency_code", "currency_code_with", "rate_date")
        .agg(newest)
        .select(
            "currency_code",
            "currency_code_with",
            "rate_date",
            F.col("newest.currency_with_div").alias("rate"),
            F.col("newest.date_update").alias("date_update"),
        )
    )


def validity_intervals(currencies: DataFrame) -> DataFrame:
    """Effective rates as intervals [valid_from, valid_to) per pair.

    valid_to is the pair's next rated day, null for the last one.  The window
    is partitioned by pair over the rate feed only, whose size does not grow
    with payment volume.
    """
    pair = Window.partitionBy("currency_code", "currency_code_with").orderBy("valid_from")
    return (
        effective_rates(currencies)
        .select("currency_code", "currency_code_with", F.col("rate_date").alias("valid_from"), "rate")
        .withColumn("valid_to", F.lead("valid_from").over(pair))
        .select("currency_code", "currency_code_with", "valid_from", "valid_to", "rate")
    )


def daily_rates_to(currencies: DataFrame, base: str = REPORTING_CURRENCY) -> tuple[DataFrame, dt.date | None]:
    """Dense as-of rates into ``base``: one row per (rate_day, currency_from).

    Each currency gets a row for every day from its first rate up to the
    last day on which any rate into ``base`` exists; that last day is
    returned too.  A fact dated after it uses the rate of that last day,
    which is exactly the newest rate on or before the fact's day.
    """
    to_base = currencies.where(F.col("currency_code_with") == F.lit(base))
    intervals = validity_intervals(to_base)
    last_row = intervals.agg(F.max("valid_from").alias("last")).collect()
    last_day = last_row[0]["last"] if last_row else None
    if last_day is None:
        return intervals.select(
            F.col("valid_from").alias("rate_day"), F.col("currency_code").alias("currency_from"), "rate"
        ).limit(0), None
    end = F.coalesce(F.date_sub("valid_to", 1), F.lit(last_day))
    daily = intervals.select(
        F.explode(F.sequence("valid_from", end)).alias("rate_day"),
        F.col("currency_code").alias("currency_from"),
        F.col("rate").cast(RATE_TYPE).alias("rate"),
    )
    return daily, last_day


def with_asof_rate(
    facts: DataFrame,
    day: str | Column,
    currency: str | Column,
    currencies: DataFrame,
    base: str = REPORTING_CURRENCY,
    rate_col: str = "rate",
) -> DataFrame:
    """Add ``rate_col``: the as-of rate of ``currency`` into ``base`` on ``day``.

    1 for the base currency itself, null when the currency has no rate on or
    before the day.  ``day`` is a date column and ``currency`` a
    three-character code column of ``facts``.
    """
    day_c = F.col(day) if isinstance(day, str) else day
    cur_c = F.col(currency) if isinstance(currency, str) else currency
    daily, last_day = daily_rates_to(currencies, base)
    lookup_day = day_c if last_day is None else F.least(day_c, F.lit(last_day))
    keyed = facts.withColumn("_rate_day", lookup_day).withColumn("_rate_cur", cur_c)
    lookup = broadcast_if_small(
        daily.withColumnRenamed("rate_day", "_rate_day").withColumnRenamed("currency_from", "_rate_cur").withColumnRenamed("rate", "_rate")
    )
    joined = keyed.join(lookup, on=["_rate_day", "_rate_cur"], how="left")
    rate = F.when(F.col("_rate_cur") == F.lit(base), F.lit(1).cast(RATE_TYPE)).otherwise(F.col("_rate"))
    return joined.withColumn(rate_col, rate).drop("_rate_day", "_rate_cur", "_rate")
