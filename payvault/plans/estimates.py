"""Approximate statistics and graph structure over staged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.functions.temporal import utc_date
from payvault.model import STATUS_DONE, STATUS_QUEUED
from payvault.operators.components import connected_components
from payvault.operators.sketches import heavy_hitters
from payvault.session import use_utc
from payvault.sources.tables import read_table

# Relative standard error of the distinct-count sketch: 1% keeps estimates
# within 5% of the truth with a wide margin.
DISTINCT_RSD = 0.01
# Quantile summaries with rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "stg_transactions")


def _settled(tx: DataFrame) -> DataFrame:
    return tx.where((F.col("status") == F.lit(STATUS_DONE)) & (F.col("amount") > 0))


def approx_daily_active_accounts(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct senders of settled rows per day and currency (groups are exact)."""
    return (
        _settled(transactions)
        .groupBy(utc_date("transaction_dt").alias("date_update"), currency_code3("currency_code").alias("currency_from"))
        .agg(F.approx_count_distinct("account_number_from", rsd).cast("double").alias("approx_accounts"))
    )


def approx_daily_active_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_accounts(_tx(spark, data_dir))


def heavy_hitter_senders(transactions: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Senders with a large share of all rows, from frequent-items sketches in one pass.

    Estimates are off by at most 0.04 points, so reporting those >= 0.75%
    catches every sender at 1% or more and no sender below 0.5%.
    """
    return heavy_hitters(transactions.select(F.col("account_number_from").alias("account_number")), "account_number", report_share)


def heavy_hitter_senders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_senders(_tx(spark, data_dir))


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of settled positive amounts per currency, with exact counts."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return (
        _settled(transactions)
        .groupBy(currency_code3("currency_code").alias("currency_from"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "currency_from",
            "n",
            F.col("q")[0].cast("long").alias("q25"),
            F.col("q")[1].cast("long").alias("q50"),
            F.col("q")[2].cast("long").alias("q75"),
        )
    )


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(_tx(spark, data_dir))


def settlement_latencies(transactions: DataFrame) -> DataFrame:
    """Per operation: seconds from its earliest queued row to its earliest done row (kept when >= 0)."""
    rel = transactions.where(F.col("status").isin(STATUS_QUEUED, STATUS_DONE))
    is_q = F.col("status") == F.lit(STATUS_QUEUED)
    is_d = F.col("status") == F.lit(STATUS_DONE)
    per_op = rel.groupBy("operation_id").agg(
        F.min(F.when(is_q, F.col("transaction_dt"))).alias("queued"),
        F.min(F.when(is_d, F.struct("transaction_dt", currency_code3("currency_code").alias("c")))).alias("done"),
    )
    latency = F.unix_seconds("done.transaction_dt") - F.unix_seconds("queued")
    return per_op.where(F.col("queued").isNotNull() & F.col("done").isNotNull()).select(
        "operation_id", F.col("done.c").alias("currency_from"), latency.alias("latency")
    ).where(F.col("latency") >= 0)


def settlement_latency_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (
        settlement_latencies(transactions)
        .groupBy("currency_from")
        .agg(F.count(F.lit(1)).alias("operations"), q.alias("q"))
        .select(
            "currency_from",
            "operations",
            F.col("q")[0].cast("double").alias("p50_s"),
            F.col("q")[1].cast("double").alias("p90_s"),
            F.col("q")[2].cast("double").alias("p99_s"),
        )
    )


def settlement_latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement_latency_quantiles(_tx(spark, data_dir))


def transfer_network_components(transactions: DataFrame) -> DataFrame:
    """Accounts joined by settled transfers, labelled by the smallest account of their group."""
    done = transactions.where(F.col("status") == F.lit(STATUS_DONE)).select(
        F.col("account_number_from").alias("src"), F.col("account_number_to").alias("dst")
    )
    labels = connected_components(done)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("account_number"), "component", "component_size")


def transfer_network_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfer_network_components(_tx(spark, data_dir))
