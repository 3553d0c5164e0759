"""Figures around the turnover mart: roll-ups for the dashboard, and turnover without a rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.money import divide_rounded
from payvault.model import REPORTING_CURRENCY
from payvault.operators.asof import with_asof_rate
from payvault.plans.mart import daily_turnover, done_rows, groups_to_mart
from payvault.session import run_dir, stored, use_utc
from payvault.sources.tables import read_table

ALL_CURRENCIES = "ALL"
GRAINS = ("day", "week", "month")


def sender_days(transactions: DataFrame) -> DataFrame:
    """Done rows summed per day, currency and sender; a sender's rows are added up before they are shuffled."""
    positive = F.col("amount") > 0
    return done_rows(transactions).groupBy("date_update", "currency_from", "account_number_from").agg(
        F.sum(F.when(positive, F.col("amount"))).alias("pos_amount"),
        F.count(F.when(positive, F.lit(1))).alias("pos_rows"),
        F.count(F.lit(1)).alias("cnt_transactions"),
    )


def _periods(currency: Column) -> Column:
    """The periods and currencies that a day's row counts for: three grains, each for its currency and for all."""
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(grain).alias("grain"),
                    F.trunc("date_update", grain).alias("period_start") if grain != "day" else F.col("date_update").alias("period_start"),
                    code.alias("currency_from"),
                )
                for grain in GRAINS
                for code in (currency, F.lit(ALL_CURRENCIES))
            ]
        )
    )


def turnover_rollup(transactions: DataFrame, currencies: DataFrame, work: str, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Converted turnover, transactions and active senders per day, week and month, by currency and for all ('ALL').

    Weeks start on Monday.  Amounts and counts add up the daily mart; senders are counted exactly, once per period.
    The facts are read once: their sums per day, currency and sender are written to the new folder ``work``, and
    both the mart and the sender counts come from there.
    """
    senders = stored(sender_days(transactions), f"{work}/sender_days")
    is_active = (F.col("pos_rows") > 0) & F.col("account_number_from").isNotNull()
    groups = senders.groupBy("date_update", "currency_from").agg(
        F.sum("pos_amount").alias("pos_amount"),
        F.sum("pos_rows").alias("pos_rows"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
        F.count(F.when(is_active, F.lit(1))).alias("cnt_accounts"),
    )
    mart = stored(groups_to_mart(groups, currencies, base), f"{work}/mart")
    period = ["grain", "period_start", "currency_from"]
    sums = (
        mart.select("amount_total", "cnt_transactions", _periods(F.col("currency_from")).alias("p"))
        .groupBy("p")
        .agg(F.sum("amount_total").alias("amount_total"), F.sum("cnt_transactions").alias("cnt_transactions"))
        .select("p.*", "amount_total", "cnt_transactions")
    )
    # The sender is part of the first key, so neither a busy month nor a busy sender gathers in one task.
    active = (
        senders.where(is_active)
        .join(mart.select("date_update", "currency_from"), ["date_update", "currency_from"], "left_semi")
        .select("account_number_from", _periods(F.col("currency_from")).alias("p"))
        .select("account_number_from", "p.*")
        .distinct()
        .groupBy(*period)
        .agg(F.count(F.lit(1)).alias("active_senders"))
    )
    return sums.join(active, period, "left").select(
        *period, "amount_total", "cnt_transactions", F.coalesce("active_senders", F.lit(0)).alias("active_senders")
    )


def turnover_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's table over everything staged."""
    use_utc(spark)
    return turnover_rollup(
        read_table(spark, data_dir, "stg_transactions"),
        read_table(spark, data_dir, "stg_currencies"),
        run_dir(spark, "turnover_rollup"),
    )


def unrated_turnover(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Settled turnover of days and currencies that have no rate into ``base``, converted by the opposite rate.

    The opposite rate leads from ``base`` to the currency, so amounts are divided by it.  Without one the converted
    amount is null.  These rows and those of the mart exclude each other and together cover all settled turnover.
    """
    settled = daily_turnover(transactions).select("date_update", "currency_from", F.col("amount_total").alias("amount_native"))
    unrated = with_asof_rate(settled, "date_update", "currency_from", currencies, base).where(F.col("rate").isNull()).drop("rate")
    opposite = currencies.where(F.col("currency_code") == F.lit(base)).select(
        F.col("currency_code_with").alias("currency_code"),
        F.lit(base).alias("currency_code_with"),
        "currency_with_div",
        "date_update",
    )
    rated = with_asof_rate(unrated, "date_update", "currency_from", opposite, base, "opposite_rate")
    return rated.select(
        "date_update",
        "currency_from",
        "amount_native",
        "opposite_rate",
        divide_rounded("amount_native", "opposite_rate").alias("amount_total"),
    )


def unrated_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mart leaves out for want of a rate, over everything staged."""
    use_utc(spark)
    return unrated_turnover(read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies"))
