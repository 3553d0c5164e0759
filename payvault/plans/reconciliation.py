"""Reconciliation of the vault with staging: two derivations of the same turnover, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.functions.temporal import utc_date
from payvault.model import STATUS_DONE
from payvault.plans import vault
from payvault.plans.reports import staging_dedup
from payvault.session import run_dir, use_utc
from payvault.sources.tables import read_table

# The vault tables that tell turnover: amounts, currencies and the times at which operations were settled.
TURNOVER_TABLES = ("h_transactions", "h_currencies", "l_transaction_currency", "s_transaction_status")


def staged_turnover(transactions: DataFrame) -> DataFrame:
    """Settled turnover per day and currency with repeats, and the part that comes from repeats alone."""
    settled = transactions.where((F.col("status") == F.lit(STATUS_DONE)) & (F.col("amount") > 0))
    return (
        staging_dedup(settled)
        .groupBy(utc_date("transaction_dt").alias("date_update"), currency_code3("currency_code").alias("currency_from"))
        .agg(
            F.sum(F.col("amount") * F.col("repeats")).alias("staging_amount"),
            F.sum(F.col("amount") * (F.col("repeats") - 1)).alias("repeated_amount"),
        )
    )


def vault_turnover(tables: dict[str, DataFrame]) -> DataFrame:
    """Settled turnover per day and currency from the vault: each 'done' status brings its operation's hub amount."""
    settled = tables["s_transaction_status"].where(F.col("status") == F.lit(STATUS_DONE)).select("hk_h_transaction", "status_dt")
    amounts = tables["h_transactions"].where(F.col("amount") > 0).select(
        F.col("hk_transaction_pk").alias("hk_h_transaction"), "amount"
    )
    links = tables["l_transaction_currency"].select(F.col("hk_transaction_id").alias("hk_h_transaction"), "hk_currency_id")
    codes = tables["h_currencies"].select(
        F.col("hk_currency_pk").alias("hk_currency_id"), F.col("currency_code").alias("currency_from")
    )
    # Summed per currency key first, so the hub of currencies meets a small table.
    sums = (
        settled.join(amounts, "hk_h_transaction")
        .join(links, "hk_h_transaction")
        .groupBy(utc_date("status_dt").alias("date_update"), "hk_currency_id")
        .agg(F.sum("amount").alias("vault_amount"))
    )
    return sums.join(codes, "hk_currency_id").select("date_update", "currency_from", "vault_amount")


def vault_reconciliation(transactions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Staged turnover against the vault's, per day and currency, and what repeats don't explain.

    ``tables`` are the vault's by name, see ``TURNOVER_TABLES``.  A difference remains where an operation changed its
    amount, currency or parties between its events, or where the vault misses rows.
    """
    both = staged_turnover(transactions).join(vault_turnover(tables), ["date_update", "currency_from"], "full_outer")
    staging, in_vault, repeated = (
        F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("staging_amount", "vault_amount", "repeated_amount")
    )
    return both.select(
        "date_update",
        "currency_from",
        staging.alias("staging_amount"),
        in_vault.alias("vault_amount"),
        repeated.alias("repeated_amount"),
        (staging - in_vault - repeated).alias("unexplained_amount"),
    )


def vault_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault's turnover tables from staging and compare them with it."""
    use_utc(spark)
    tx, cur = read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies")
    vault_dir = run_dir(spark, "vault")
    vault.load_rows(spark, vault.vault_rows(tx, cur), vault_dir, TURNOVER_TABLES)
    return vault_reconciliation(tx, {name: vault.read_vault(spark, vault_dir, name) for name in TURNOVER_TABLES})
