"""Storage layout and file interchange: compaction, clustering, CSV, ids and paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.csv_text import join_fields, split_line
from payvault.functions.keys import currency_code3
from payvault.functions.temporal import as_date, on_utc_days, utc_date
from payvault.functions.validation import as_code, as_long, as_rate, as_uuid
from payvault.functions.temporal import parse_whole_seconds
from payvault.model import (
    BAD_VALUE,
    CURRENCY_FIELDS,
    MALFORMED_RECORD,
    MAX_COUNTRY_STAGING,
    TOO_LONG,
    TRANSACTION,
    TRANSACTION_FIELDS,
)
from payvault.operators.ordering import with_positions
from payvault.session import run_dir, use_utc
from payvault.sources.tables import read_table

# Rows in a bucket of a clustered table: some hundred megabytes.
BUCKET_ROWS = 5_000_000

# --- calendar compaction -------------------------------------------------------------


def calendar_grain(d: Column, as_of: dt.date, active_months: int = 1, active_years: int = 1) -> tuple[Column, Column]:
    """(partition_start, grain) of a date: year, month or day by its age relative to ``as_of``."""
    months = F.lit(as_of.year * 12 + as_of.month) - (F.year(d) * 12 + F.month(d))
    years = F.lit(as_of.year) - F.year(d)
    grain = F.when(years >= active_years, F.lit("year")).when(months >= active_months, F.lit("month")).otherwise(F.lit("day"))
    start = (
        F.when(grain == "year", F.trunc(d, "year")).when(grain == "month", F.trunc(d, "month")).otherwise(d)
    )
    return start, grain


def compact_by_calendar(
    df: DataFrame, date_col: Column, path: str, as_of: dt.date, active_months: int = 1, active_years: int = 1
) -> DataFrame:
    """Rewrite ``df`` into year, month and day partitions at a new location ``path``.

    One write: rows are shuffled by their target partition, so every
    partition is written exactly once, by one task.  Returns the per-
    partition row counts of the written table.
    """
    start, grain = calendar_grain(date_col, as_of, active_months, active_years)
    tagged = df.withColumn("partition_start", start).withColumn("grain", grain)
    tagged.hint("rebalance", "grain", "partition_start").write.mode("errorifexists").partitionBy("grain", "partition_start").parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.groupBy("partition_start", "grain").agg(F.count(F.lit(1)).alias("rows"))


def calendar_compaction(
    spark: SparkSession,
    transactions: DataFrame,
    currencies: DataFrame,
    out_dir: str,
    as_of: dt.date,
    active_months: int = 1,
    active_years: int = 1,
) -> DataFrame:
    tx = compact_by_calendar(transactions, utc_date("transaction_dt"), f"{out_dir}/stg_transactions", as_of, active_months, active_years)
    cur = compact_by_calendar(currencies, utc_date("date_update"), f"{out_dir}/stg_currencies", as_of, active_months, active_years)
    return tx.select(F.lit("stg_transactions").alias("table_name"), "partition_start", "grain", "rows").unionByName(
        cur.select(F.lit("stg_currencies").alias("table_name"), "partition_start", "grain", "rows")
    )


def calendar_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact staging as of its last transaction day, with one active month and one active year."""
    use_utc(spark)
    tx = read_table(spark, data_dir, "stg_transactions")
    cur = read_table(spark, data_dir, "stg_currencies")
    last = tx.agg(F.max(utc_date("transaction_dt"))).collect()[0][0] or dt.date(1970, 1, 1)
    return calendar_compaction(spark, tx, cur, run_dir(spark, "compaction"), last)


# --- clustered (bucketed, sorted) write ----------------------------------------------


def clustered_write(df: DataFrame, table_name: str, path: str, buckets: int = 16) -> DataFrame:
    """Write ``df`` bucketed by id into ``buckets`` buckets, sorted by (id, transaction_dt) in each file.

    Bucketing makes later joins and aggregations on id shuffle-free; the
    sort lets Parquet row-group statistics skip data on id and time ranges.
    Rows are shuffled into the buckets first, so each bucket is one file, not
    one per task.  The table is registered in the session catalog at ``path``
    and read back.
    """
    (
        df.repartition(buckets, "id")
        .write.mode("errorifexists")
        .bucketBy(buckets, "id")
        .sortBy("id", "transaction_dt")
        .option("path", path)
        .saveAsTable(table_name)
    )
    return df.sparkSession.table(table_name)


def clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all staged transactions, in at least 16 buckets of about ``BUCKET_ROWS`` rows."""
    use_utc(spark)
    tx = read_table(spark, data_dir, "stg_transactions")
    path = run_dir(spark, "clustered")
    name = "stg_transactions_clustered_" + path.rsplit("/", 1)[-1][:12]
    return clustered_write(tx, name, path, max(16, tx.count() // BUCKET_ROWS)).select(*tx.columns)


# --- CSV export and bulk load ----------------------------------------------------------


def csv_lines(transactions: DataFrame) -> DataFrame:
    """(id, line): each staged row as a headerless CSV line in the bulk loader's field order."""
    fields = {
        "amount": F.col("amount").cast("string"),
        "status": F.col("status"),
        "country": F.col("country"),
        "operation_id": F.col("operation_id"),
        "currency_code": currency_code3("currency_code"),
        "transaction_dt": F.date_format("transaction_dt", "yyyy-MM-dd HH:mm:ss"),
        "transaction_type": F.col("transaction_type"),
        "account_number_to": F.col("account_number_to").cast("string"),
        "account_number_from": F.col("account_number_from").cast("string"),
    }
    return transactions.select("id", join_fields([fields[f] for f in TRANSACTION_FIELDS]).alias("line"))


def export_csv(transactions: DataFrame, path: str) -> DataFrame:
    """Write the lines as UTF-8 text files without header; return (id, line)."""
    lines = csv_lines(transactions)
    lines.select("line").write.mode("errorifexists").text(path)
    return lines


def csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return export_csv(read_table(spark, data_dir, "stg_transactions"), run_dir(spark, "csv_export"))


def _typed_from_fields(fields: Column, names: tuple[str, ...], transaction: bool) -> tuple[dict[str, Column], Column]:
    v = {n: fields.getItem(i) for i, n in enumerate(names)}
    if transaction:
        typed = {
            "operation_id": as_uuid(v["operation_id"]),
            "account_number_from": as_long(v["account_number_from"]),
            "account_number_to": as_long(v["account_number_to"]),
            "currency_code": as_code(v["currency_code"]),
            "country": v["country"],
            "status": v["status"],
            "transaction_type": v["transaction_type"],
            "amount": as_long(v["amount"]),
            "transaction_dt": parse_whole_seconds(v["transaction_dt"]),
        }
    else:
        typed = {
            "currency_code": as_code(v["currency_code"]),
            "currency_code_with": as_code(v["currency_code_with"]),
            "currency_with_div": as_rate(v["currency_with_div"]),
            "date_update": parse_whole_seconds(v["date_update"]),
        }
    bad = F.lit(False)
    for n in names:
        bad = bad | (v[n] == "")
    for c in typed.values():
        bad = bad | c.isNull()
    reason = F.when(fields.isNull() | (F.size(fields) != len(names)), F.lit(MALFORMED_RECORD)).when(bad, F.lit(BAD_VALUE))
    if transaction:
        reason = reason.when(F.length(v["country"]) > MAX_COUNTRY_STAGING, F.lit(TOO_LONG))
    return typed, reason


def bulk_load(lines: DataFrame, kind: str = TRANSACTION) -> tuple[DataFrame, DataFrame]:
    """Parse (file, line_no, line) rows into (loaded typed rows, rejects with reason).

    Lines with the wrong field count are 'malformed_record'; values failing
    the staging rules are 'bad_value'; countries over 300 characters
    'too_long'.  Parsing is a projection of built-in string functions.
    """
    transaction = kind == TRANSACTION
    names = TRANSACTION_FIELDS if transaction else CURRENCY_FIELDS
    fields = split_line("line")
    typed, reason = _typed_from_fields(F.col("_f"), names, transaction)
    parsed = lines.select("file", "line_no", "line", fields.alias("_f")).select(
        "file", "line_no", "line", reason.alias("reason"), *[c.alias(n) for n, c in typed.items()]
    )
    order = (
        ["operation_id", "account_number_from", "account_number_to", "currency_code", "country", "status",
         "transaction_type", "amount", "transaction_dt"]
        if transaction
        else ["currency_code", "currency_code_with", "currency_with_div", "date_update"]
    )
    loaded = parsed.where(F.col("reason").isNull()).select("file", "line_no", *order)
    rejects = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return loaded, rejects


def load_copy_files(copy_lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Load transaction and rate files; write loaded rows and rejects per kind; return them read back."""
    out = {}
    for prefix, kind, name in (("transactions/", TRANSACTION, "transactions"), ("currencies/", "CURRENCY", "currencies")):
        loaded, rejects = bulk_load(copy_lines.where(F.col("file").startswith(prefix)), kind)
        loaded.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        rejects.write.mode("errorifexists").parquet(f"{out_dir}/{name}_rej")
        out[name] = copy_lines.sparkSession.read.parquet(f"{out_dir}/{name}")
        out[f"{name}_rej"] = copy_lines.sparkSession.read.parquet(f"{out_dir}/{name}_rej")
    return out


def csv_bulk_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_copy_files(read_table(spark, data_dir, "copy_lines"), run_dir(spark, "bulk_load"))["transactions"]


# --- surrogate ids and paging -----------------------------------------------------------


def surrogate_ids(landing: DataFrame, start: int = 0) -> DataFrame:
    """New ids start+1, start+2, ... in (sent_dttm, object_id, id) order, the same on every run."""
    return with_positions(landing.select("id", "sent_dttm", "object_id"), ["sent_dttm", "object_id", "id"], start, "new_id").select(
        "id", "new_id"
    )


def surrogate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return surrogate_ids(read_table(spark, data_dir, "landing_messages"))


def ordered_page(landing: DataFrame, day: dt.date, object_type: str, offset: int = 0, size: int = 100_000) -> DataFrame:
    """Rows offset+1..offset+size of a sent day's messages of one type, in id order, with their position.

    The day and type filters reach the Parquet scan.  A distributed ranking of
    the day's ids alone finds the page's id range; only rows in that range
    are then read whole and numbered.
    """
    slice_ = landing.where(on_utc_days("sent_dttm", day) & (F.col("object_type") == F.lit(object_type)))
    in_page = (F.col("pos") > offset) & (F.col("pos") <= offset + size)
    ids = with_positions(slice_.select("id"), ["id"])
    first, last = ids.where(in_page).agg(F.min("id"), F.max("id")).first()
    # An empty page has no range, and no row lies between nulls.
    rows = slice_.where(F.col("id").between(F.lit(first), F.lit(last))).select("id", "object_id", "sent_dttm", "payload")
    earlier = ids.where(F.col("id") < F.lit(first)).count()
    return with_positions(rows, ["id"], earlier).where(in_page).select("pos", "id", "object_id", "sent_dttm", "payload")


def ordered_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the first sent day's TRANSACTION messages."""
    use_utc(spark)
    landing = read_table(spark, data_dir, "landing_messages")
    first = landing.where(F.col("object_type") == F.lit(TRANSACTION)).agg(F.min(utc_date("sent_dttm"))).collect()[0][0]
    return ordered_page(landing, as_date(first or dt.date(1970, 1, 1)), TRANSACTION)
