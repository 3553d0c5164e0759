"""Scheduled and catch-up runs: staging, then vault, then mart, in dependency order.

* :func:`vault_daily_load` - the daily vault job applied to each event day in
  ascending order.
* :func:`backfill` - a date range in one set-based pass, equal to loading the
  days one by one in order.
* :func:`daily_run` - one logical day end to end: incremental staging of the
  day's messages, the vault for every event day they touch, the mart for
  the affected days, and the staging ledger saved last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.temporal import as_date, on_utc_days, utc_date
from payvault.model import CURRENCY, TRANSACTION
from payvault.plans import mart, staging, vault
from payvault.session import run_dir, use_utc
from payvault.sources.tables import read_table
from payvault.sources.writers import day_list


def vault_daily_load(
    spark: SparkSession, transactions: DataFrame, currencies: DataFrame, vault_dir: str, days: list[dt.date] | None = None
) -> DataFrame:
    """Run the daily vault job for each day (all event days by default), in order; return row counts."""
    for day in sorted(days if days is not None else vault.event_days(transactions, currencies)):
        vault.load_day(spark, transactions, currencies, vault_dir, day)
    return vault.vault_counts(spark, vault_dir)


def vault_daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring an empty vault up to date, then run the daily job for the newest day.

    All days before the newest are caught up with the set-based load, which
    inserts exactly what loading them one by one would; the newest day then
    goes through the daily job.  Rerunning a day inserts nothing.
    """
    use_utc(spark)
    tx = read_table(spark, data_dir, "stg_transactions")
    cur = read_table(spark, data_dir, "stg_currencies")
    vault_dir = run_dir(spark, "vault")
    days = vault.event_days(tx, cur)
    if not days:
        return vault.vault_counts(spark, vault_dir)
    if len(days) > 1:
        vault.load_range(spark, tx, cur, vault_dir, days[0], days[-2])
    vault.load_day(spark, tx, cur, vault_dir, days[-1])
    return vault.vault_counts(spark, vault_dir)


def backfill(
    spark: SparkSession,
    transactions: DataFrame,
    currencies: DataFrame,
    warehouse: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Vault and mart for days first..last inclusive in one pass; returns the mart rows of the range.

    Defaults to the first and last UTC transaction days.  Rates dated before
    ``first`` still count for the mart.  Keys already in the vault (from
    earlier daily loads) are not inserted again, and the mart's days are
    overwritten, so repeating the backfill changes nothing.
    """
    if first is None or last is None:
        lo, hi = transactions.agg(F.min("transaction_dt"), F.max("transaction_dt")).collect()[0]
        if lo is None:
            return spark.createDataFrame([], mart.MART_SCHEMA).select(*mart.MART_COLUMNS)
        first = first or spark.range(1).select(utc_date(F.lit(lo))).collect()[0][0]
        last = last or spark.range(1).select(utc_date(F.lit(hi))).collect()[0][0]
    first, last = as_date(first), as_date(last)
    vault.load_range(spark, transactions, currencies, f"{warehouse}/vault", first, last)
    in_range = transactions.where(on_utc_days("transaction_dt", first, last))
    mart.refresh_mart(in_range, currencies, f"{warehouse}/mart", days=day_list(first, last))
    return mart.read_mart(spark, f"{warehouse}/mart").where(F.col("date_update").between(first, last))


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    tx = read_table(spark, data_dir, "stg_transactions")
    cur = read_table(spark, data_dir, "stg_currencies")
    return backfill(spark, tx, cur, run_dir(spark, "backfill"))


def as_stg_transactions(staged: DataFrame, *further: str) -> DataFrame:
    """Newly staged rows in the layout of the staging table (landing id as row id), and ``further`` columns."""
    return staged.select(
        F.col("landing_id").alias("id"),
        "operation_id",
        "account_number_from",
        "account_number_to",
        F.col("currency_code").cast("long").alias("currency_code"),
        "country",
        "status",
        "transaction_type",
        "amount",
        "transaction_dt",
        *further,
    )


def as_stg_currencies(staged: DataFrame, *further: str) -> DataFrame:
    return staged.select(
        F.col("landing_id").alias("id"), "currency_code_with", "currency_code", "currency_with_div", "date_update", *further
    )


def daily_run(
    spark: SparkSession,
    landing: DataFrame,
    progress: DataFrame,
    stg_transactions: DataFrame,
    stg_currencies: DataFrame,
    day: dt.date,
    warehouse: str,
) -> tuple[DataFrame, DataFrame]:
    """One logical day end to end; returns (mart rows of ``day``, saved ledger).

    1. Stage the messages sent on ``day`` above the saved positions.
    2. Load the vault for every event day among the newly staged rows, and
       ``day`` itself, in order, over staging as it now stands.
    3. Recompute the mart for those days, and for all later days when a
       newly staged rate is dated earlier.
    4. Save the raised ledger, last: a crash before this point reruns the
       whole day, and every step above is safe to repeat.
    """
    day = as_date(day)
    # A retry starts from the same positions and so replaces its own rows; a later run starts further on and adds to them.
    keys = [f"{object_type}-{day.isoformat()}" for object_type in (TRANSACTION, CURRENCY)]
    saved = {r[0]: r[1] for r in staging.saved_positions(progress).where(F.col("workflow_key").isin(keys)).collect()}
    run_id = "-".join([day.isoformat(), *(str(saved.get(key, 0)) for key in keys)])
    landing_day = landing.where(on_utc_days("sent_dttm", day))
    stage_dir = f"{warehouse}/staging"
    _, ledger = staging.run_incremental_stage(landing_day, progress, stage_dir, run_id, save_ledger=False)
    run_path = f"{stage_dir}/messages/run_id={run_id}"
    new_tx = as_stg_transactions(staging.read_staged(spark, run_path, TRANSACTION))
    new_cur = as_stg_currencies(staging.read_staged(spark, run_path, CURRENCY))
    # Staging as it now stands: the given tables and what this and all earlier runs have staged.
    all_tx = as_stg_transactions(staging.read_staged(spark, f"{stage_dir}/messages", TRANSACTION))
    all_cur = as_stg_currencies(staging.read_staged(spark, f"{stage_dir}/messages", CURRENCY))
    tx_after = stg_transactions.unionByName(all_tx)
    cur_after = stg_currencies.unionByName(all_cur)

    touched = set(vault.event_days(new_tx, new_cur)) | {day}
    vault.load_days(spark, tx_after, cur_after, f"{warehouse}/vault", touched)

    refresh = set(touched)
    earliest_rate = new_cur.agg(F.min(utc_date("date_update"))).collect()[0][0]
    if earliest_rate is not None:
        later = tx_after.where(F.col("transaction_dt") >= F.lit(dt.datetime.combine(earliest_rate, dt.time(), dt.timezone.utc)))
        refresh |= {r[0] for r in later.select(utc_date("transaction_dt")).distinct().collect()}
    mart.refresh_mart(tx_after, cur_after, f"{warehouse}/mart", days=sorted(refresh))

    saved = staging.save_ledger_table(ledger, f"{stage_dir}/ledger/run_id={run_id}")
    result = mart.read_mart(spark, f"{warehouse}/mart").where(F.col("date_update") == F.lit(day))
    return result, saved


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest event day of staging as the logical day, against the given landing and ledger."""
    use_utc(spark)
    tx = read_table(spark, data_dir, "stg_transactions")
    day = tx.agg(F.max(utc_date("transaction_dt"))).collect()[0][0]
    result, _ = daily_run(
        spark,
        read_table(spark, data_dir, "landing_messages"),
        read_table(spark, data_dir, "load_progress"),
        tx,
        read_table(spark, data_dir, "stg_currencies"),
        day,
        run_dir(spark, "daily_run"),
    )
    return result
