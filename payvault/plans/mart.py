"""Daily global metrics mart.

For day ``d`` and currency ``c``: Done rows have status exactly 'done', Pos
rows are Done rows with a positive amount.  The mart holds the Pos turnover
converted into the reporting currency, the number of Done rows, the number
of distinct senders among Pos rows and their ratio.  Each currency is
converted at its own rate as of the day (the default), or - under the
single-rate policy - at one rate for all currencies.

Plan shape: one scan of the Done rows, one aggregation by (day, currency)
with map-side partial aggregation (count distinct goes through Spark's
expand-and-dedup path, so a hot sender collapses on the map side), and only
then the rate join, on a table of days times currencies.  Transactions are
never joined to the rate history row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.functions.money import convert, ratio
from payvault.functions.temporal import on_any_utc_day, utc_date
from payvault.model import RATE_TYPE, REPORTING_CURRENCY, STATUS_DONE
from payvault.operators.asof import with_asof_rate
from payvault.session import cut_lineage, run_dir, use_utc
from payvault.sources.tables import read_table
from payvault.sources.writers import overwrite_days, written_days

MART_COLUMNS = [
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]


MART_SCHEMA = (
    "currency_from string, amount_total bigint, cnt_transactions bigint, "
    "avg_transactions_per_account double, cnt_accounts_make_transactions bigint, date_update date"
)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart table written by :func:`write_mart` (an emptied table reads as no rows)."""
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_COLUMNS)


def done_rows(transactions: DataFrame) -> DataFrame:
    """Done rows with their UTC day and three-character currency."""
    return transactions.where(F.col("status") == F.lit(STATUS_DONE)).select(
        utc_date("transaction_dt").alias("date_update"),
        currency_code3("currency_code").alias("currency_from"),
        "amount",
        "account_number_from",
    )


def day_currency_groups(transactions: DataFrame) -> DataFrame:
    """Aggregate Done rows by (date_update, currency_from).

    Columns: pos_amount (sum of positive amounts), pos_rows,
    cnt_transactions (all Done rows) and cnt_accounts (distinct senders of
    positive rows).  Every row counts, repeats included.
    """
    pos = F.col("amount") > 0
    return done_rows(transactions).groupBy("date_update", "currency_from").agg(
        F.sum(F.when(pos, F.col("amount"))).alias("pos_amount"),
        F.count(F.when(pos, F.lit(1))).alias("pos_rows"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_distinct(F.when(pos, F.col("account_number_from"))).alias("cnt_accounts"),
    )


def _mart_row(groups: DataFrame, rate) -> DataFrame:
    return groups.select(
        "date_update",
        "currency_from",
        convert("pos_amount", rate).alias("amount_total"),
        F.col("cnt_transactions").cast("long").alias("cnt_transactions"),
        ratio("cnt_transactions", "cnt_accounts").alias("avg_transactions_per_account"),
        F.col("cnt_accounts").cast("long").alias("cnt_accounts_make_transactions"),
    )


def global_metrics(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """The mart with each currency at its own as-of rate (1 for ``base``).

    Groups without a positive Done row, or whose currency has no rate on or
    before the day, give no row.
    """
    return groups_to_mart(day_currency_groups(transactions), currencies, base)


def groups_to_mart(groups: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """The mart rows of groups shaped like :func:`day_currency_groups`, at as-of rates."""
    positive = groups.where(F.col("pos_rows") > 0)
    rated = with_asof_rate(positive, "date_update", "currency_from", currencies, base).where(F.col("rate").isNotNull())
    return _mart_row(rated, F.col("rate"))


def global_metrics_single_rate(
    transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY
) -> DataFrame:
    """The mart under the single-rate policy: one rate for all currencies.

    A rate row from ``c`` into ``base`` is eligible when its date is on or
    before the last day on which ``c`` has a Done row.  The eligible row with
    the latest date_update (ties: highest rate) gives the single rate; only
    currencies with an eligible row are reported.  ``base`` itself is
    reported only if the feed has a base-to-base rate.
    """
    spark = transactions.sparkSession
    groups = cut_lineage(day_currency_groups(transactions))
    last_done = groups.groupBy("currency_from").agg(F.max("date_update").alias("last_done"))
    eligible = (
        currencies.where(F.col("currency_code_with") == F.lit(base))
        .join(last_done, currencies["currency_code"] == last_done["currency_from"])
        .where(utc_date("date_update") <= F.col("last_done"))
        .select("currency_code", "currency_with_div", "date_update")
    )
    rated = eligible.select(F.col("currency_code").alias("currency_from")).distinct()
    best = eligible.agg(F.max(F.struct("date_update", "currency_with_div")).alias("best")).collect()[0]["best"]
    if best is None:
        return spark.createDataFrame([], _mart_row(groups, F.lit(1).cast(RATE_TYPE)).schema)
    rate = F.lit(best["currency_with_div"]).cast(RATE_TYPE)
    kept = groups.where(F.col("pos_rows") > 0).join(rated, "currency_from", "left_semi")
    return _mart_row(kept, rate)


def write_mart(mart: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Overwrite the mart's day partitions at ``path``; listed days without rows are cleared."""
    overwrite_days(mart.select(*MART_COLUMNS), path, "date_update", days, sort_cols=["currency_from"])


def refresh_mart(
    transactions: DataFrame,
    currencies: DataFrame,
    path: str,
    days: list[dt.date] | None = None,
    base: str = REPORTING_CURRENCY,
) -> DataFrame:
    """Recompute the mart for ``days`` (all days when None) and overwrite them at ``path``."""
    tx = transactions
    if days is not None:
        tx = tx.where(on_any_utc_day("transaction_dt", days))
    else:
        # A full rebuild answers for every day that the table holds.
        days = written_days(tx.sparkSession, path, "date_update")
    mart = cut_lineage(global_metrics(tx, currencies, base))
    write_mart(mart, path, days)
    return mart


def daily_turnover(transactions: DataFrame) -> DataFrame:
    """Settled (done, positive) turnover per day and currency in minor units."""
    return (
        done_rows(transactions)
        .where(F.col("amount") > 0)
        .groupBy("date_update", "currency_from")
        .agg(
            F.sum("amount").alias("amount_total"),
            F.count(F.lit(1)).alias("cnt_rows"),
            F.count_distinct("account_number_from").alias("cnt_accounts"),
        )
    )


def global_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart over all staged data, write it partitioned by day, return it."""
    use_utc(spark)
    tx = read_table(spark, data_dir, "stg_transactions")
    cur = read_table(spark, data_dir, "stg_currencies")
    path = run_dir(spark, "dm_global_metrics")
    refresh_mart(tx, cur, path)
    return read_mart(spark, path)


def global_metrics_single_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return global_metrics_single_rate(
        read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies")
    )


def daily_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_turnover(read_table(spark, data_dir, "stg_transactions"))
