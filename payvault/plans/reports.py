"""Reports over staged transactions: activity, conversion, status flow, cohorts.

Plans aggregate before they join: facts are reduced to (key, day, currency)
partial sums with map-side combining, and only those partial sums meet the
as-of rate table.  Conversions are exact decimal products, summed and then
rounded once.  Hot accounts are handled by partial aggregation (they collapse
to one row per task before any shuffle) and, for the sliding-window alert, by
splitting each account's timeline into time buckets.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.functions.money import exact_value, ratio, round_half_away
from payvault.functions.temporal import utc_date
from payvault.model import (
    REPORTING_CURRENCY,
    STATUS_CHARGEBACK,
    STATUS_DONE,
    STATUS_IN_PROGRESS,
    STATUS_QUEUED,
)
from payvault.operators.asof import with_asof_rate
from payvault.operators.sequence import consecutive_pairs
from payvault.plans.mart import global_metrics
from payvault.session import cut_lineage, use_utc
from payvault.sources.tables import read_table

TX_COLUMNS = [
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies")


def _done(tx: DataFrame) -> Column:
    return F.col("status") == F.lit(STATUS_DONE)


def _keyed(tx: DataFrame, *cols) -> DataFrame:
    return tx.select(
        utc_date("transaction_dt").alias("date_update"),
        currency_code3("currency_code").alias("currency_from"),
        *cols,
    )


# --- row-level rate lookup ---------------------------------------------------------


def rate_asof_lookup(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Every staged row with the as-of rate of its currency into ``base`` (null if none)."""
    keyed = _keyed(transactions, "id")
    return with_asof_rate(keyed, "date_update", "currency_from", currencies, base).select("id", "currency_from", "rate")


def rate_asof_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_asof_lookup(*_tables(spark, data_dir))


# --- per-account value in the reporting currency -----------------------------------


def _role_rows(done: DataFrame) -> DataFrame:
    """One row per (account, role) of each Done row: role 's' sent, 'r' received."""
    roles = F.array(
        F.struct(F.col("account_number_from").alias("account_number"), F.lit("s").alias("role")),
        F.struct(F.col("account_number_to").alias("account_number"), F.lit("r").alias("role")),
    )
    return done.select("date_update", "currency_from", "amount", F.explode(roles).alias("p")).select(
        "p.account_number", "p.role", "date_update", "currency_from", "amount"
    )


def _account_partials(transactions: DataFrame, currencies: DataFrame, base: str) -> DataFrame:
    """Per (account, day, currency): row counts and positive sums by role, with the as-of rate."""
    done = _keyed(transactions.where(_done(transactions)), "account_number_from", "account_number_to", "amount")
    pos = F.col("amount") > 0
    is_s = F.col("role") == "s"
    is_r = F.col("role") == "r"
    partial = (
        _role_rows(done)
        .groupBy("account_number", "date_update", "currency_from")
        .agg(
            F.count(F.when(is_s, 1)).alias("sent_rows"),
            F.count(F.when(is_r, 1)).alias("received_rows"),
            F.sum(F.when(is_s & pos, F.col("amount"))).alias("sent_pos"),
            F.sum(F.when(is_r & pos, F.col("amount"))).alias("received_pos"),
        )
    )
    return with_asof_rate(partial, "date_update", "currency_from", currencies, base)


def account_daily_activity(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Per account and day: Done rows sent and received, and their positive value in ``base``."""
    p = _account_partials(transactions, currencies, base)
    zero = F.lit(0).cast("decimal(38,8)")
    return (
        p.groupBy("account_number", "date_update")
        .agg(
            F.sum("sent_rows").alias("sent_rows"),
            F.sum("received_rows").alias("received_rows"),
            F.sum(exact_value("sent_pos", "rate")).alias("sent_value"),
            F.sum(exact_value("received_pos", "rate")).alias("received_value"),
        )
        .select(
            "account_number",
            "date_update",
            F.col("sent_rows").cast("long").alias("sent_rows"),
            F.col("received_rows").cast("long").alias("received_rows"),
            round_half_away(F.coalesce("sent_value", zero)).alias("sent_amount_420"),
            round_half_away(F.coalesce("received_value", zero)).alias("received_amount_420"),
        )
    )


def account_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_daily_activity(*_tables(spark, data_dir))


def top_senders_daily(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts sending the most value per day (ties: smaller account).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per day.
    """
    w = Window.partitionBy("date_update").orderBy(F.desc("sent_amount_420"), F.asc("account_number"))
    return (
        activity.where(F.col("sent_amount_420") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date_update", F.col("rank").cast("int"), "account_number", "sent_amount_420", "sent_rows")
    )


def top_senders_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_senders_daily(account_daily_activity(*_tables(spark, data_dir)))


def net_position_by_account(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Whole-period value received minus sent per account, in ``base`` at as-of rates."""
    p = _account_partials(transactions, currencies, base).where(F.col("rate").isNotNull())
    p = p.where(F.col("sent_pos").isNotNull() | F.col("received_pos").isNotNull())
    zero = F.lit(0).cast("decimal(38,8)")
    agg = p.groupBy("account_number").agg(
        F.sum(exact_value("sent_pos", "rate")).alias("sent_value"),
        F.sum(exact_value("received_pos", "rate")).alias("received_value"),
    )
    sent = round_half_away(F.coalesce("sent_value", zero))
    received = round_half_away(F.coalesce("received_value", zero))
    return agg.select(
        "account_number",
        sent.alias("sent_420"),
        received.alias("received_420"),
        (received - sent).alias("net_420"),
    )


def net_position_by_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_position_by_account(*_tables(spark, data_dir))


# --- turnover breakdowns -------------------------------------------------------------

# Unicode white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalise_country(c) -> Column:
    """Trim white space at both ends and lower-case; nothing else changes."""
    col = F.col(c) if isinstance(c, str) else c
    # The two letters whose lower case depends on their place or takes two characters.
    return F.lower(F.translate(F.regexp_replace(col, _EDGE_SPACE, ""), "\u03a3\u0130", "\u03c3i"))


def turnover_by_country(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    pos = transactions.where(_done(transactions) & (F.col("amount") > 0))
    partial = (
        _keyed(pos, normalise_country("country").alias("country"), "amount")
        .groupBy("date_update", "country", "currency_from")
        .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("cnt_rows"))
    )
    rated = with_asof_rate(partial, "date_update", "currency_from", currencies, base).where(F.col("rate").isNotNull())
    return rated.groupBy("date_update", "country").agg(
        round_half_away(F.sum(exact_value("amount_sum", "rate"))).alias("amount_total_420"),
        F.sum("cnt_rows").cast("long").alias("cnt_rows"),
    )


def turnover_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover_by_country(*_tables(spark, data_dir))


def _type_groups(transactions: DataFrame) -> DataFrame:
    """All rows by (day, currency, type): positive Done sums and counts."""
    pos = _done(transactions) & (F.col("amount") > 0)
    return (
        _keyed(transactions, "transaction_type", "amount", pos.alias("pos"))
        .groupBy("date_update", "currency_from", "transaction_type")
        .agg(
            F.sum(F.when(F.col("pos"), F.col("amount"))).alias("amount_sum"),
            F.count(F.when(F.col("pos"), 1)).alias("cnt_rows"),
        )
    )


def _turnover_by_type_from(groups: DataFrame, currencies: DataFrame, base: str) -> DataFrame:
    rated = with_asof_rate(groups.where(F.col("cnt_rows") > 0), "date_update", "currency_from", currencies, base)
    return rated.where(F.col("rate").isNotNull()).select(
        "date_update",
        "currency_from",
        "transaction_type",
        round_half_away(exact_value("amount_sum", "rate")).alias("amount_total"),
        F.col("cnt_rows").cast("long").alias("cnt_rows"),
    )


def turnover_by_type(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    pos = transactions.where(_done(transactions) & (F.col("amount") > 0))
    return _turnover_by_type_from(_type_groups(pos), currencies, base)


def turnover_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover_by_type(*_tables(spark, data_dir))


def turnover_change_drivers(transactions: DataFrame, currencies: DataFrame, base: str = REPORTING_CURRENCY) -> DataFrame:
    """Day-over-day change of converted turnover per (currency, type) and its share of the day's change.

    One scan aggregates all rows by (day, currency, type); the days present
    and the turnover table both come from that small aggregate.
    """
    groups = cut_lineage(_type_groups(transactions))
    days = groups.select("date_update").distinct()
    first = days.agg(F.min("date_update")).collect()[0][0]
    days = days.where(F.col("date_update") > F.lit(first)) if first is not None else days
    v = _turnover_by_type_from(groups, currencies, base).select(
        "date_update", "currency_from", "transaction_type", F.col("amount_total").alias("v")
    )
    prev = v.select(
        F.date_add("date_update", 1).alias("date_update"), "currency_from", "transaction_type", F.col("v").alias("v_prev")
    )
    both = v.join(prev, ["date_update", "currency_from", "transaction_type"], "full_outer").join(
        days, "date_update", "left_semi"
    )
    turnover = F.coalesce("v", F.lit(0)).cast("long")
    delta = (turnover - F.coalesce("v_prev", F.lit(0))).cast("long")
    day_total = F.sum("delta").over(Window.partitionBy("date_update"))
    return (
        both.select("date_update", "currency_from", "transaction_type", turnover.alias("turnover"), delta.alias("delta"))
        .withColumn("share", F.when(day_total != 0, F.col("delta") / day_total))
    )


def turnover_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover_change_drivers(*_tables(spark, data_dir))


def rolling_7day_turnover(mart: DataFrame) -> DataFrame:
    """Trailing seven calendar days (d-6..d) of the mart per currency."""
    w = Window.partitionBy("currency_from").orderBy(F.unix_date("date_update")).rangeBetween(-6, 0)
    return mart.select(
        "date_update",
        "currency_from",
        F.sum("amount_total").over(w).cast("long").alias("amount_7d"),
        F.sum("cnt_transactions").over(w).cast("long").alias("cnt_transactions_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def rolling_7day_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_turnover(global_metrics(*_tables(spark, data_dir)))


def turnover_anomalies(mart: DataFrame, days: int = 14, min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Mart rows more than ``threshold`` population standard deviations from the previous ``days`` days."""
    w = Window.partitionBy("currency_from").orderBy(F.unix_date("date_update")).rangeBetween(-days, -1)
    x = F.col("amount_total").cast("double")
    hist = mart.select(
        "date_update",
        "currency_from",
        "amount_total",
        F.count(x).over(w).alias("n"),
        F.avg(x).over(w).alias("mean_14d"),
        F.stddev_pop(x).over(w).alias("std_14d"),
    )
    z = (F.col("amount_total") - F.col("mean_14d")) / F.col("std_14d")
    return (
        hist.where((F.col("n") >= min_history) & (F.col("std_14d") > 0))
        .withColumn("z", z)
        .where(F.abs("z") > threshold)
        .select("date_update", "currency_from", "amount_total", "mean_14d", "std_14d", "z")
    )


def turnover_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover_anomalies(global_metrics(*_tables(spark, data_dir)))


# --- operations and statuses -----------------------------------------------------------


def chargeback_rate(transactions: DataFrame) -> DataFrame:
    """Share of operations settled per (day, currency) that have a chargeback at any time.

    One shuffle by operation: each operation keeps the distinct (day,
    currency) pairs it settled on (bounded by days times currencies) and
    whether it was charged back; then a tiny aggregation by (day, currency).
    """
    rel = transactions.where(F.col("status").isin(STATUS_DONE, STATUS_CHARGEBACK))
    keyed = _keyed(rel, "operation_id", "status")
    per_op = keyed.groupBy("operation_id").agg(
        F.collect_set(F.when(_done(keyed), F.struct("date_update", "currency_from"))).alias("settled"),
        F.max((F.col("status") == F.lit(STATUS_CHARGEBACK)).cast("int")).alias("cb"),
    )
    return (
        per_op.select(F.explode("settled").alias("k"), "cb")
        .groupBy("k.date_update", "k.currency_from")
        .agg(F.count(F.lit(1)).alias("done_ops"), F.sum("cb").cast("long").alias("charged_back"))
        .select("date_update", "currency_from", "done_ops", "charged_back", ratio("charged_back", "done_ops").alias("rate"))
    )


def chargeback_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargeback_rate(_tables(spark, data_dir)[0])


def operation_latest_status(transactions: DataFrame) -> DataFrame:
    """Latest status per operation (ties: greatest status text), first time and counts.

    One shuffle by operation with map-side partial aggregation.  Distinct
    statuses are counted from a per-operation set: statuses come from a
    handful of values, so the set stays that small however many rows an
    operation has, and it avoids the second full shuffle an exact distinct
    count would plan.
    """
    latest = F.max(F.struct("transaction_dt", "status")).alias("latest")
    return (
        transactions.groupBy("operation_id")
        .agg(
            latest,
            F.min("transaction_dt").alias("first_dt"),
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set("status")).cast("long").alias("n_statuses"),
        )
        .select(
            "operation_id",
            F.col("latest.status").alias("status"),
            F.col("latest.transaction_dt").alias("status_dt"),
            "first_dt",
            "n_rows",
            "n_statuses",
        )
    )


def operation_latest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_latest_status(_tables(spark, data_dir)[0])


def stuck_operations(transactions: DataFrame, min_age_seconds: int = 3600) -> DataFrame:
    """Operations whose latest status is queued or in progress more than an hour before the data ends."""
    end = transactions.agg(F.max("transaction_dt")).collect()[0][0]
    if end is None:
        return operation_latest_status(transactions).select(
            "operation_id", "status", "status_dt", F.lit(0).cast("long").alias("age_seconds")
        )
    latest = F.max(F.struct("transaction_dt", "status")).alias("latest")
    per_op = transactions.groupBy("operation_id").agg(latest)
    age = F.lit(int(end.timestamp())) - F.unix_seconds("latest.transaction_dt")
    return per_op.where(
        F.col("latest.status").isin(STATUS_QUEUED, STATUS_IN_PROGRESS) & (age > min_age_seconds)
    ).select(
        "operation_id",
        F.col("latest.status").alias("status"),
        F.col("latest.transaction_dt").alias("status_dt"),
        age.cast("long").alias("age_seconds"),
    )


def stuck_operations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stuck_operations(_tables(spark, data_dir)[0])


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Consecutive status pairs per operation, counted per day with the lower median gap.

    Rows equal apart from id count once.  Events are hash-partitioned by
    (operation, day) - one shuffle that serves both the deduplication and
    the pairing - and pairs crossing midnight are joined from a per-(operation,
    day) table of first and last events, so no operation is ever gathered
    into a single task.
    """
    ev = (
        transactions.select(*TX_COLUMNS)
        .withColumn("d", utc_date("transaction_dt"))
        .repartition("operation_id", "d")
        .distinct()
    )
    pairs = consecutive_pairs(ev, "operation_id", "d", ["transaction_dt", "status"], ["transaction_dt", "status"])
    gap = F.unix_seconds("transaction_dt") - F.unix_seconds("prev_transaction_dt")
    return (
        pairs.select(
            F.col("d").alias("date_update"),
            F.col("prev_status").alias("from_status"),
            F.col("status").alias("to_status"),
            gap.alias("gap"),
        )
        .groupBy("date_update", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").alias("median_seconds"))
        .select("date_update", "from_status", "to_status", "transitions", F.col("median_seconds").cast("long"))
    )


def status_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions(_tables(spark, data_dir)[0])


def amount_revision_report(transactions: DataFrame) -> DataFrame:
    """Operations whose amount, currency or parties differ between their events.

    An operation changed where a column's smallest and largest value differ.
    Distinct values, which cost a copy of every row per counted column, are
    counted only for those few operations.
    """
    counted = {
        "n_amounts": "amount",
        "n_currencies": "currency_code",
        "n_senders": "account_number_from",
        "n_receivers": "account_number_to",
    }
    event = F.struct("transaction_dt", "amount")
    differs = reduce(or_, [F.min(c) != F.max(c) for c in counted.values()])
    per_op = transactions.groupBy(F.col("operation_id").alias("changed_id")).agg(
        F.min(event)["amount"].alias("first_amount"), F.max(event)["amount"].alias("last_amount"), differs.alias("differs")
    )
    changed = per_op.where("differs").drop("differs")
    same_id = F.col("operation_id").eqNullSafe(F.col("changed_id"))
    return (
        transactions.select("operation_id", *counted.values())
        .join(changed, same_id)
        .groupBy("operation_id", "first_amount", "last_amount")
        .agg(*[F.count_distinct(c).alias(n) for n, c in counted.items()])
        .select("operation_id", *counted, "first_amount", "last_amount")
    )


def amount_revision_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_revision_report(_tables(spark, data_dir)[0])


def sender_cohorts(transactions: DataFrame) -> DataFrame:
    """Senders by first settling day, and how many settle again k days later.

    Active (account, day) pairs are deduplicated first, so an account's
    window holds at most one row per day however many rows it sends.
    """
    active = (
        transactions.where(_done(transactions) & (F.col("amount") > 0))
        .select("account_number_from", utc_date("transaction_dt").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("account_number_from")
    with_cohort = active.withColumn("cohort_date", F.min("d").over(w))
    sizes = with_cohort.where(F.col("d") == F.col("cohort_date")).groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    counts = (
        with_cohort.select("cohort_date", F.datediff("d", "cohort_date").alias("day_offset"))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "cohort_date").select(
        "cohort_date", F.col("day_offset").cast("int"), "cohort_size", "active"
    )


def sender_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sender_cohorts(_tables(spark, data_dir)[0])


def burst_senders(transactions: DataFrame, min_ops: int = 20, span_seconds: int = 600) -> DataFrame:
    """Accounts queueing at least ``min_ops`` operations within some ``span_seconds`` span.

    A sliding count over one account's timeline would put a hot account in
    a single task.  Instead the timeline is cut into buckets of
    ``span_seconds``: each queue time is counted in its own bucket and also
    copied into the previous bucket, so a window starting in bucket b sees
    every time in [t, t + span) within partition (account, b).  Partitions
    are bounded by two spans of one account's activity.
    """
    queued = (
        transactions.where(F.col("status") == F.lit(STATUS_QUEUED))
        .groupBy("account_number_from", "operation_id")
        .agg(F.min("transaction_dt").alias("t"))
        .select(F.col("account_number_from").alias("account_number"), F.unix_micros("t").alias("t_us"))
    )
    span_us = span_seconds * 1_000_000
    bucket = F.floor(F.col("t_us") / span_us)
    copies = queued.select(
        "account_number",
        "t_us",
        F.explode(F.array(F.struct(bucket.alias("b"), F.lit(True).alias("own")), F.struct((bucket - 1).alias("b"), F.lit(False).alias("own")))).alias("c"),
    ).select("account_number", "t_us", "c.b", "c.own")
    w = Window.partitionBy("account_number", "b").orderBy("t_us").rangeBetween(0, span_us - 1)
    counted = copies.withColumn("cnt", F.count(F.lit(1)).over(w)).where(F.col("own"))
    best = F.max(F.struct(F.col("cnt"), F.negative("t_us").alias("neg_t"))).alias("best")
    return (
        counted.groupBy("account_number")
        .agg(best)
        .where(F.col("best.cnt") >= min_ops)
        .select(
            "account_number",
            F.col("best.cnt").cast("long").alias("peak"),
            F.timestamp_micros(F.negative("best.neg_t")).alias("peak_start"),
        )
    )


def burst_senders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return burst_senders(_tables(spark, data_dir)[0])


def staging_dedup(transactions: DataFrame) -> DataFrame:
    """Keep the lowest id of each group of rows equal in every column but id."""
    return transactions.groupBy(*TX_COLUMNS).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("repeats")).select(
        "id", *TX_COLUMNS, "repeats"
    )


def staging_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_dedup(_tables(spark, data_dir)[0])


def status_as_of_day(transactions: DataFrame) -> DataFrame:
    """Each operation's status at the end of every day from its first event to the last day of data."""
    last = transactions.agg(F.max("transaction_dt")).collect()[0][0]
    per_day = (
        transactions.select("operation_id", "status", "transaction_dt", utc_date("transaction_dt").alias("d"))
        .groupBy("operation_id", "d")
        .agg(F.max(F.struct("transaction_dt", "status")).alias("latest"))
    )
    if last is None:
        return per_day.select("operation_id", F.col("d").alias("day"), "latest.status", F.col("latest.transaction_dt").alias("status_dt"))
    last_day = transactions.sparkSession.range(1).select(utc_date(F.lit(last)).alias("x")).collect()[0][0]
    w = Window.partitionBy("operation_id").orderBy("d")
    until = F.coalesce(F.date_sub(F.lead("d").over(w), 1), F.lit(last_day))
    return per_day.withColumn("until", until).select(
        "operation_id",
        F.explode(F.sequence("d", "until")).alias("day"),
        F.col("latest.status").alias("status"),
        F.col("latest.transaction_dt").alias("status_dt"),
    )


def status_as_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_as_of_day(_tables(spark, data_dir)[0])


def mart_refresh_affected_days(
    transactions: DataFrame,
    currencies: DataFrame,
    new_after_tx_id: int,
    new_after_rate_id: int,
    base: str = REPORTING_CURRENCY,
) -> DataFrame:
    """Mart groups changed by transactions with id > P or rates into ``base`` with id > Q."""
    keys = _keyed(transactions, "id")
    new_tx = keys.where(F.col("id") > new_after_tx_id).select("date_update", "currency_from")
    first_new_rate = (
        currencies.where((F.col("id") > new_after_rate_id) & (F.col("currency_code_with") == F.lit(base)))
        .groupBy(F.col("currency_code").alias("currency_from"))
        .agg(F.min(utc_date("date_update")).alias("from_day"))
    )
    by_rate = (
        keys.select("date_update", "currency_from")
        .distinct()
        .join(first_new_rate, "currency_from")
        .where(F.col("date_update") >= F.col("from_day"))
        .select("date_update", "currency_from")
    )
    return new_tx.unionByName(by_rate).distinct()


def mart_refresh_affected_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the upper half of each table's ids as newly staged."""
    tx, cur = _tables(spark, data_dir)
    p = tx.agg(F.max("id")).collect()[0][0] or 0
    q = cur.agg(F.max("id")).collect()[0][0] or 0
    return mart_refresh_affected_days(tx, cur, p // 2, q // 2)
