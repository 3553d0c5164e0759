"""Account statements: every settled transfer and chargeback with the running balance.

A running balance needs the entries of an account in order, yet one account may hold
a tenth of all entries.  Such accounts are cut into blocks of time: each block is summed
on its own, and the sums of the blocks before it are added afterwards.  The other accounts
form one block each.  So no task ever orders more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.model import STATUS_CHARGEBACK, STATUS_DONE
from payvault.plans.reports import staging_dedup
from payvault.session import use_utc
from payvault.sources.tables import read_table

# An account is cut into blocks if it holds more than this share of all entries; at most 1 / share accounts do.
HOT_SHARE = 0.0005
BLOCK_SECONDS = 3600


def hot_accounts(transactions: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Accounts in more than ``share`` of all entries: fewer than 1 / ``share`` rows, whatever the volume."""
    counts = transactions.select(
        F.explode(F.array("account_number_from", "account_number_to")).alias("account_number")
    ).groupBy("account_number").agg(F.count(F.lit(1)).alias("entries"))
    return counts.where(F.col("entries") > 2 * transactions.count() * share).select("account_number")


def statement_entries(transactions: DataFrame) -> DataFrame:
    """Two entries for each settled or charged back row: one for the sender, one for the receiver."""
    into_sender = F.when(F.col("status") == F.lit(STATUS_DONE), -F.col("amount")).otherwise(F.col("amount"))
    sides = F.array(
        F.struct(F.col("account_number_from").alias("account_number"), F.lit("sent").alias("side"), into_sender.alias("change")),
        F.struct(F.col("account_number_to").alias("account_number"), F.lit("received").alias("side"), (-into_sender).alias("change")),
    )
    return transactions.select(
        "id", "status", "transaction_dt", currency_code3("currency_code").alias("currency_code"), F.explode(sides).alias("e")
    ).select("e.account_number", "currency_code", "id", "e.side", "status", "transaction_dt", "e.change")


def account_statement(
    transactions: DataFrame, hot_share: float = HOT_SHARE, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Each account's entries per currency, numbered in order, with the balance after each.

    Rows staged more than once count once.  Entries are ordered by transaction_dt, then id, then 'sent' before
    'received'.  Balances start from 0.
    """
    moved = transactions.where(F.col("status").isin(STATUS_DONE, STATUS_CHARGEBACK))
    hot = F.broadcast(hot_accounts(moved, hot_share).withColumn("hot", F.lit(True)))
    block = F.when(F.col("hot"), F.floor(F.unix_seconds("transaction_dt") / block_seconds)).otherwise(F.lit(0))
    entries = statement_entries(staging_dedup(moved)).join(hot, "account_number", "left").withColumn("block", block)

    keys = ["account_number", "currency_code"]
    in_block = Window.partitionBy(*keys, "block").orderBy("transaction_dt", "id", F.desc("side"))
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = entries.select(
        "*", F.row_number().over(in_block).cast("long").alias("n"), F.sum("change").over(so_far).alias("sum")
    )
    # One row per hot account, currency and block; how many depends on the time that the data span, not on their volume.
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        entries.where("hot")
        .groupBy(*keys, "block")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("sum"))
        .select(*keys, "block", F.sum("n").over(before).alias("n_before"), F.sum("sum").over(before).alias("sum_before"))
    )
    return numbered.join(carried, [*keys, "block"], "left").select(
        *keys,
        (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("entry_no"),
        "id",
        "side",
        "status",
        "transaction_dt",
        "change",
        (F.col("sum") + F.coalesce("sum_before", F.lit(0))).alias("balance"),
    )


def account_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of all accounts over everything staged."""
    use_utc(spark)
    return account_statement(read_table(spark, data_dir, "stg_transactions"))
