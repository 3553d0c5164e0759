"""Rate-feed jobs: validity intervals, a current-rates table, gaps and consistency.

The rate feed is one row per currency pair and day; it does not grow with
payment volume, so these plans shuffle little.  Where they meet transaction
data they first reduce it to its distinct currencies and days.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.functions.temporal import utc_date
from payvault.model import RATE_TYPE, REPORTING_CURRENCY
from payvault.operators.asof import effective_rates, validity_intervals
from payvault.session import cut_lineage, run_dir, use_utc
from payvault.sources.tables import read_table
from payvault.sources.writers import path_exists

CURRENT_RATE_COLUMNS = ["currency_code", "currency_code_with", "rate", "date_update", "updated_id"]


def newest_rates(rows: DataFrame) -> DataFrame:
    """One row per pair: newest date_update, ties to the highest rate, then highest id.

    ``rows`` has currency_code, currency_code_with, rate, date_update and
    updated_id.  The choice is a maximum, so it is associative and
    commutative: merging batches in any order or split gives the same table,
    and merging the same rows again changes nothing.
    """
    best = F.max(F.struct("date_update", "rate", "updated_id")).alias("best")
    return rows.groupBy("currency_code", "currency_code_with").agg(best).select(
        "currency_code",
        "currency_code_with",
        F.col("best.rate").cast(RATE_TYPE).alias("rate"),
        F.col("best.date_update").alias("date_update"),
        F.col("best.updated_id").alias("updated_id"),
    )


def staged_as_current(currencies: DataFrame) -> DataFrame:
    return currencies.select(
        "currency_code",
        "currency_code_with",
        F.col("currency_with_div").alias("rate"),
        "date_update",
        F.col("id").alias("updated_id"),
    )


def merge_rates(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of staged rates into the current-rates table."""
    return newest_rates(current.select(*CURRENT_RATE_COLUMNS).unionByName(staged_as_current(batch)))


def upsert_rates_table(spark: SparkSession, table_dir: str, batch: DataFrame, version: int) -> str:
    """Merge ``batch`` into the newest version under ``table_dir`` and write version ``version``.

    Each merge writes a new version folder; readers take the highest one,
    so a failed merge never leaves a half-written current table.
    """
    previous = f"{table_dir}/v{version - 1:08d}"
    if version > 0 and path_exists(spark, previous):
        current = spark.read.parquet(previous)
    else:
        current = staged_as_current(batch).limit(0)
    target = f"{table_dir}/v{version:08d}"
    merge_rates(current, batch).coalesce(1).write.mode("overwrite").parquet(target)
    return target


def rate_upsert_job(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the staged rates in id order, in ``batches`` id ranges, into an empty table."""
    use_utc(spark)
    cur = read_table(spark, data_dir, "stg_currencies")
    bounds = cur.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()[0]
    table_dir = run_dir(spark, "current_rates")
    if bounds["lo"] is None:
        return staged_as_current(cur)
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) // batches + 1
    target = None
    for i in range(batches):
        part = cur.where((F.col("id") >= lo + i * step) & (F.col("id") < lo + (i + 1) * step))
        target = upsert_rates_table(spark, table_dir, part, i)
    return spark.read.parquet(target).select(*CURRENT_RATE_COLUMNS)


def rate_validity_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return validity_intervals(read_table(spark, data_dir, "stg_currencies"))


def rate_inverse_consistency(currencies: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days where rate(a, b) times rate(b, a) strays from 1 by more than ``tolerance``."""
    eff = effective_rates(currencies)
    fwd = eff.where(F.col("currency_code") < F.col("currency_code_with")).select(
        F.col("rate_date").alias("date_update"),
        F.col("currency_code").alias("currency_a"),
        F.col("currency_code_with").alias("currency_b"),
        F.col("rate").alias("rate_ab"),
    )
    back = eff.where(F.col("currency_code") > F.col("currency_code_with")).select(
        F.col("rate_date").alias("date_update"),
        F.col("currency_code_with").alias("currency_a"),
        F.col("currency_code").alias("currency_b"),
        F.col("rate").alias("rate_ba"),
    )
    product = F.col("rate_ab") * F.col("rate_ba")
    return (
        fwd.join(back, ["date_update", "currency_a", "currency_b"])
        .where(F.abs(product - F.lit(1)) > F.lit(tolerance))
        .select("date_update", "currency_a", "currency_b", product.cast("double").alias("product"))
    )


def rate_inverse_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rate_inverse_consistency(read_table(spark, data_dir, "stg_currencies"))


def rate_gap_report(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Per traded currency and calendar day: did a rate into ``base`` arrive, and how old is the usable one.

    Transactions are first reduced to their distinct currencies and the
    first and last day; the report is then a small currencies-by-days grid.
    """
    traded = (
        transactions.select(currency_code3("currency_code").alias("currency_code"), utc_date("transaction_dt").alias("d"))
        .groupBy("currency_code")
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .where(F.col("currency_code") != F.lit(base))
    )
    traded = cut_lineage(traded)
    span = traded.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()[0]
    if span["lo"] is None:
        span = {"lo": None, "hi": None}
    grid = traded.select(
        "currency_code", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("date_update")
    )
    rated_days = (
        currencies.where(F.col("currency_code_with") == F.lit(base))
        .select("currency_code", utc_date("date_update").alias("date_update"))
        .distinct()
    )
    # Union-and-fill: rate days sort before grid days of the same date, and
    # the running maximum of rate days gives the newest usable rate day.
    events = grid.select("currency_code", "date_update", F.lit(1).alias("grid"), F.lit(None).cast("date").alias("rated")).unionByName(
        rated_days.select("currency_code", "date_update", F.lit(0).alias("grid"), F.col("date_update").alias("rated"))
    )
    w = Window.partitionBy("currency_code").orderBy("date_update", "grid").rowsBetween(Window.unboundedPreceding, 0)
    filled = events.withColumn("last_rated", F.max("rated").over(w)).where(F.col("grid") == 1)
    return filled.select(
        "currency_code",
        "date_update",
        (F.col("last_rated") == F.col("date_update")).alias("has_rate"),
        F.datediff("date_update", "last_rated").cast("int").alias("days_since_rate"),
    ).fillna(False, subset=["has_rate"])


def rate_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rate_gap_report(read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies"))

