"""Data Vault: hubs, links and satellites loaded from staged transactions and rates.

Every table is insert-only.  Hash keys are lower-case hex MD5 of the
business key's text (128 bits, so collisions are negligible at any volume).
Audit columns come from the logical load day, never from the clock:
``load_dt`` is midnight UTC of the event day being loaded and ``load_src``
is a constant.

Two equivalent ways to load:

* :func:`load_day` - the daily job: one event day's staging rows, anti-joined
  against what the tables hold, appended.  Days load in ascending order.
* :func:`vault_rows` - set-based: for each key its first event day over a
  whole range, in one pass.  Loading days one by one in order inserts
  exactly these rows, so backfills use this form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3, hash_key
from payvault.functions.temporal import on_any_utc_day, on_utc_days, utc_date, utc_midnight
from payvault.model import LOAD_SRC, VAULT_TABLES
from payvault.operators.insert_only import append_new, existing
from payvault.operators.spread import spread
from payvault.session import run_dir, use_utc
from payvault.sources.tables import read_table

TABLE_KEYS = {
    "h_accounts": ["account_number"],
    "h_countries": ["country_name"],
    "h_transactions": ["operation_id"],
    "h_currencies": ["currency_code"],
    "l_transaction_account": ["hk_transaction_id"],
    "l_transaction_country": ["hk_transaction_id"],
    "l_transaction_currency": ["hk_transaction_id"],
    "s_transaction_status": ["hk_h_transaction", "status", "status_dt"],
    "s_currency_div": ["hk_h_currency", "hk_h_currency_with", "div", "date_update"],
}

SATELLITES = ("s_transaction_status", "s_currency_div")

# Sources feeding the currency hub: both sides of the rate feed and the
# transactions' own codes.  ("rates_from",) alone gives the narrower hub
# that loses rates and links of other codes.
ALL_CURRENCY_SOURCES = ("rates_from", "rates_to", "transactions")


def _audit(day_col: Column) -> list[Column]:
    return [utc_midnight(day_col).alias("load_dt"), F.lit(LOAD_SRC).alias("load_src")]


def _run_order(rows: DataFrame) -> list[str]:
    """Rows with a ``sent_date`` were staged by runs of these days; a key then comes from the first run that shows it."""
    return ["sent_date"] if "sent_date" in rows.columns else []


def _first_day(rows: DataFrame) -> Column:
    """The day ``d`` on which a key is loaded: its earliest, or the earliest within the first run that shows it."""
    run = _run_order(rows)
    return (F.min(F.struct(*run, "d"))["d"] if run else F.min("d")).alias("d")


def hub_accounts(transactions: DataFrame) -> DataFrame:
    """One row per account seen on either side, first seen on its earliest day."""
    sides = transactions.select(
        *_run_order(transactions),
        utc_date("transaction_dt").alias("d"),
        F.explode(F.array("account_number_from", "account_number_to")).alias("account_number"),
    )
    first = sides.groupBy("account_number").agg(_first_day(sides))
    return first.select(hash_key("account_number").alias("hk_account_pk"), "account_number", *_audit(F.col("d")))


def hub_countries(transactions: DataFrame) -> DataFrame:
    """One row per distinct country text (exact: case, spaces and code points matter)."""
    seen = transactions.select(*_run_order(transactions), F.col("country").alias("country_name"), utc_date("transaction_dt").alias("d"))
    first = seen.groupBy("country_name").agg(_first_day(seen))
    return first.select(hash_key("country_name").alias("hk_country_pk"), "country_name", *_audit(F.col("d")))


def per_operation(transactions: DataFrame) -> DataFrame:
    """One row per operation holding everything the transaction hub and the three links need.

    A single shuffle of the transactions by operation, with map-side partial
    aggregation; the hub and links are projections of this (much smaller)
    table.  Each struct is the operation's earliest row by transaction_dt,
    ties broken by the struct's later fields.
    """
    run = _run_order(transactions)
    return transactions.groupBy("operation_id").agg(
        F.min(F.struct(*run, "transaction_dt", "amount", "transaction_type")).alias("first_event"),
        F.min(
            F.struct(*run, "transaction_dt", hash_key("account_number_from").alias("t0"), hash_key("account_number_to").alias("t1"))
        ).alias("accounts"),
        F.min(F.struct(*run, "transaction_dt", hash_key("country").alias("t0"))).alias("country"),
        F.min(F.struct(*run, "transaction_dt", hash_key(currency_code3("currency_code")).alias("t0"))).alias("currency"),
    )


def hub_transactions(transactions: DataFrame, ops: DataFrame | None = None) -> DataFrame:
    """One row per operation with amount, type and time of its first event.

    The first event is the smallest (transaction_dt, amount, transaction_type);
    repeated staging rows change nothing.
    """
    ops = ops if ops is not None else per_operation(transactions)
    return ops.select(
        hash_key("operation_id").alias("hk_transaction_pk"),
        "operation_id",
        F.col("first_event.amount").alias("amount"),
        F.col("first_event.transaction_type").alias("transaction_type"),
        F.col("first_event.transaction_dt").alias("transaction_dt"),
        *_audit(utc_date("first_event.transaction_dt")),
    )


def currency_sightings(
    transactions: DataFrame, currencies: DataFrame, sources: Iterable[str] = ALL_CURRENCY_SOURCES
) -> DataFrame:
    """(currency_code, d): every three-character code with a day on which a source shows it."""
    parts = []
    src = set(sources)
    tx_run, rate_run = _run_order(transactions), _run_order(currencies)
    if "rates_from" in src:
        parts.append(currencies.select(*rate_run, F.col("currency_code"), utc_date("date_update").alias("d")))
    if "rates_to" in src:
        parts.append(currencies.select(*rate_run, F.col("currency_code_with").alias("currency_code"), utc_date("date_update").alias("d")))
    if "transactions" in src:
        parts.append(transactions.select(*tx_run, currency_code3("currency_code").alias("currency_code"), utc_date("transaction_dt").alias("d")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hub_currencies(
    transactions: DataFrame, currencies: DataFrame, sources: Iterable[str] = ALL_CURRENCY_SOURCES
) -> DataFrame:
    """One row per currency code from the configured sources, first seen on its earliest day."""
    seen = currency_sightings(transactions, currencies, sources)
    first = seen.groupBy("currency_code").agg(_first_day(seen))
    return first.select(hash_key("currency_code").alias("hk_currency_pk"), "currency_code", *_audit(F.col("d")))


def _link(ops: DataFrame, part: str, pk: str, cols: dict[str, str]) -> DataFrame:
    hk_tx = hash_key("operation_id")
    return ops.select(
        hash_key(hk_tx).alias(pk),
        hk_tx.alias("hk_transaction_id"),
        *[F.col(f"{part}.{src}").alias(dst) for dst, src in cols.items()],
        *_audit(utc_date(f"{part}.transaction_dt")),
    )


def link_transaction_account(transactions: DataFrame, ops: DataFrame | None = None) -> DataFrame:
    """Operation to sender and receiver hub keys, from its earliest row (ties: smallest key pair)."""
    ops = ops if ops is not None else per_operation(transactions)
    return _link(ops, "accounts", "hk_l_transaction_account_pk", {"hk_account_from_id": "t0", "hk_account_to_id": "t1"})


def link_transaction_country(transactions: DataFrame, ops: DataFrame | None = None) -> DataFrame:
    """Operation to country hub key, from its earliest row (ties: smallest key)."""
    ops = ops if ops is not None else per_operation(transactions)
    return _link(ops, "country", "hk_l_transaction_country_pk", {"hk_country_id": "t0"})


def link_transaction_currency(
    transactions: DataFrame, currency_hub: DataFrame | None = None, ops: DataFrame | None = None
) -> DataFrame:
    """Operation to currency hub key, from its earliest row (ties: smallest key).

    With ``currency_hub`` given, operations whose currency the hub lacks get
    no link (the hub is one row per code, at most 1000 rows).
    """
    ops = ops if ops is not None else per_operation(transactions)
    out = _link(ops, "currency", "hk_l_transaction_currency_pk", {"hk_currency_id": "t0"})
    if currency_hub is not None:
        keys = currency_hub.select(F.col("hk_currency_pk").alias("hk_currency_id"))
        out = out.join(keys, "hk_currency_id", "left_semi")
    return out


def sat_transaction_status(transactions: DataFrame) -> DataFrame:
    """Status history: one row per distinct (operation, status, time)."""
    ev = transactions.select("operation_id", "status", "transaction_dt").distinct()
    return ev.select(
        hash_key("operation_id").alias("hk_h_transaction"),
        "status",
        F.col("transaction_dt").alias("status_dt"),
        *_audit(utc_date("transaction_dt")),
    )


def sat_currency_rates(currencies: DataFrame, currency_hub: DataFrame | None = None) -> DataFrame:
    """Rate history under both currency hub keys: one row per distinct rate row.

    With ``currency_hub`` given, rates whose codes the hub lacks are dropped,
    as inner joins to the hub would do.
    """
    ev = currencies.select("currency_code", "currency_code_with", "currency_with_div", "date_update").distinct()
    out = ev.select(
        hash_key("currency_code").alias("hk_h_currency"),
        hash_key("currency_code_with").alias("hk_h_currency_with"),
        F.col("currency_with_div").alias("div"),
        "date_update",
        *_audit(utc_date("date_update")),
    )
    if currency_hub is not None:
        keys = currency_hub.select("hk_currency_pk")
        for side in ("hk_h_currency", "hk_h_currency_with"):
            out = out.join(keys.withColumnRenamed("hk_currency_pk", side), side, "left_semi")
    return out


def vault_rows(
    transactions: DataFrame,
    currencies: DataFrame,
    currency_sources: Iterable[str] = ALL_CURRENCY_SOURCES,
    ops: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """All nine vault tables for the given staging rows, each key at its first day.

    ``ops`` is :func:`per_operation` of the transactions; loads pass it
    persisted, so the hub and links share one shuffle.
    """
    ops = ops if ops is not None else per_operation(transactions)
    h_cur = hub_currencies(transactions, currencies, currency_sources)
    narrow = set(currency_sources) != set(ALL_CURRENCY_SOURCES)
    return {
        "h_accounts": hub_accounts(transactions),
        "h_countries": hub_countries(transactions),
        "h_transactions": hub_transactions(transactions, ops),
        "h_currencies": h_cur,
        "l_transaction_account": link_transaction_account(transactions, ops),
        "l_transaction_country": link_transaction_country(transactions, ops),
        "l_transaction_currency": link_transaction_currency(transactions, h_cur if narrow else None, ops),
        "s_transaction_status": sat_transaction_status(transactions),
        "s_currency_div": sat_currency_rates(currencies, h_cur if narrow else None),
    }


def _load(
    spark: SparkSession,
    tx: DataFrame,
    cur: DataFrame,
    vault_dir: str,
    currency_sources: Iterable[str],
    days: tuple[dt.date, dt.date] | None = None,
) -> None:
    """Load the vault from the staging rows of ``days``, sharing one per-operation aggregate across hub and links."""
    one_day = days is not None and days[0] == days[1]
    events = tx if one_day else spread(tx, "operation_id")
    ops = per_operation(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = vault_rows(tx, cur, currency_sources, ops) | {"s_transaction_status": sat_transaction_status(events)}
        load_rows(spark, rows, vault_dir, days=days)
    finally:
        ops.unpersist()


def load_rows(
    spark: SparkSession,
    rows: dict[str, DataFrame],
    vault_dir: str,
    names: Iterable[str] = VAULT_TABLES,
    days: tuple[dt.date, dt.date] | None = None,
) -> None:
    """Append new-key rows to each table under ``vault_dir``: hubs first, then links and satellites.

    A satellite's key holds its event's time, and rows are loaded under the day of their event.  So rows of ``days``
    (first and last) can only repeat what was loaded under these days, and older history isn't read.
    """
    for name in names:
        same_days = on_utc_days("load_dt", *days) if days and name in SATELLITES else None
        append_new(spark, rows[name], f"{vault_dir}/{name}", TABLE_KEYS[name], among=same_days)


def built(spark: SparkSession, transactions: DataFrame, currencies: DataFrame, vault_dir: str) -> dict[str, DataFrame]:
    """The whole vault of these staging rows, written once below ``vault_dir``, by table name."""
    _load(spark, transactions, currencies, vault_dir, ALL_CURRENCY_SOURCES)
    return {name: read_vault(spark, vault_dir, name) for name in VAULT_TABLES}


def load_day(
    spark: SparkSession,
    transactions: DataFrame,
    currencies: DataFrame,
    vault_dir: str,
    day: dt.date,
    currency_sources: Iterable[str] = ALL_CURRENCY_SOURCES,
) -> None:
    """The daily vault job for one UTC event day; a rerun of the day inserts nothing."""
    tx = transactions.where(on_utc_days("transaction_dt", day))
    cur = currencies.where(on_utc_days("date_update", day))
    _load(spark, tx, cur, vault_dir, currency_sources, (day, day))


def load_days(
    spark: SparkSession,
    transactions: DataFrame,
    currencies: DataFrame,
    vault_dir: str,
    days: Iterable[dt.date],
    currency_sources: Iterable[str] = ALL_CURRENCY_SOURCES,
) -> None:
    """Load several event days at once, exactly as loading them one by one in ascending order.

    Day by day, a key is inserted on the first of these days that shows it
    (unless the vault already holds it) with that day's first event; the
    set-based load of all their rows picks the same row per key.
    """
    wanted = sorted(set(days))
    if not wanted:
        return
    tx = transactions.where(on_any_utc_day("transaction_dt", wanted))
    cur = currencies.where(on_any_utc_day("date_update", wanted))
    _load(spark, tx, cur, vault_dir, currency_sources, (wanted[0], wanted[-1]))


def load_range(
    spark: SparkSession,
    transactions: DataFrame,
    currencies: DataFrame,
    vault_dir: str,
    first: dt.date,
    last: dt.date,
    currency_sources: Iterable[str] = ALL_CURRENCY_SOURCES,
) -> None:
    """Backfill days first..last in one set-based pass (each key at its first day in the range)."""
    tx = transactions.where(on_utc_days("transaction_dt", first, last))
    cur = currencies.where(on_utc_days("date_update", first, last))
    _load(spark, tx, cur, vault_dir, currency_sources, (first, last))


VAULT_SCHEMAS = {
    "h_accounts": "hk_account_pk string, account_number bigint, load_dt timestamp, load_src string",
    "h_countries": "hk_country_pk string, country_name string, load_dt timestamp, load_src string",
    "h_transactions": "hk_transaction_pk string, operation_id string, amount bigint, transaction_type string, "
    "transaction_dt timestamp, load_dt timestamp, load_src string",
    "h_currencies": "hk_currency_pk string, currency_code string, load_dt timestamp, load_src string",
    "l_transaction_account": "hk_l_transaction_account_pk string, hk_transaction_id string, hk_account_from_id string, "
    "hk_account_to_id string, load_dt timestamp, load_src string",
    "l_transaction_country": "hk_l_transaction_country_pk string, hk_transaction_id string, hk_country_id string, "
    "load_dt timestamp, load_src string",
    "l_transaction_currency": "hk_l_transaction_currency_pk string, hk_transaction_id string, hk_currency_id string, "
    "load_dt timestamp, load_src string",
    "s_transaction_status": "hk_h_transaction string, status string, status_dt timestamp, load_dt timestamp, load_src string",
    "s_currency_div": "hk_h_currency string, hk_h_currency_with string, div decimal(18,8), date_update timestamp, "
    "load_dt timestamp, load_src string",
}


def read_vault(spark: SparkSession, vault_dir: str, name: str) -> DataFrame:
    """A vault table by name, as its bucketed catalog table (no rows if never written)."""
    like = spark.createDataFrame([], VAULT_SCHEMAS[name])
    return existing(spark, f"{vault_dir}/{name}", like, TABLE_KEYS[name])


def vault_counts(spark: SparkSession, vault_dir: str) -> DataFrame:
    """Row count of each vault table, in one job over the nine tables."""
    counts = [
        read_vault(spark, vault_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in VAULT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def event_days(transactions: DataFrame, currencies: DataFrame) -> list[dt.date]:
    """Distinct UTC event days of both staging tables (a small aggregate, collected)."""
    days = transactions.select(utc_date("transaction_dt").alias("d")).unionByName(
        currencies.select(utc_date("date_update").alias("d"))
    )
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def _staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions, dealt for groupings by operation."""
    return spread(_staging(spark, data_dir)[0], "operation_id")


def load_table(rows: DataFrame, vault_dir: str, name: str) -> DataFrame:
    """Insert the rows with new keys into one vault table and return the table as it then stands."""
    append_new(rows.sparkSession, rows, f"{vault_dir}/{name}", TABLE_KEYS[name])
    return read_vault(rows.sparkSession, vault_dir, name)


def hub_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(hub_accounts(_staging(spark, data_dir)[0]), run_dir(spark, "vault"), "h_accounts")


def hub_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(hub_countries(_staging(spark, data_dir)[0]), run_dir(spark, "vault"), "h_countries")


def hub_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(hub_transactions(_events(spark, data_dir)), run_dir(spark, "vault"), "h_transactions")


def hub_currencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(hub_currencies(*_staging(spark, data_dir)), run_dir(spark, "vault"), "h_currencies")


def link_transaction_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(link_transaction_account(_events(spark, data_dir)), run_dir(spark, "vault"), "l_transaction_account")


def link_transaction_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(link_transaction_country(_events(spark, data_dir)), run_dir(spark, "vault"), "l_transaction_country")


def link_transaction_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(link_transaction_currency(_events(spark, data_dir)), run_dir(spark, "vault"), "l_transaction_currency")


def sat_transaction_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(sat_transaction_status(_events(spark, data_dir)), run_dir(spark, "vault"), "s_transaction_status")


def sat_currency_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(sat_currency_rates(_staging(spark, data_dir)[1]), run_dir(spark, "vault"), "s_currency_div")
