"""Streams derived from the landing stream: staging, turnover, volume, sessions, rates.

Each query deduplicates the topic as the landing stream does and then
applies the batch rules of staging.  None drops data for lateness, so
aggregates are exact once the topic has been read; their state is bounded
by the number of groups (days x currencies, hours x types, pairs), except
for status sessions, whose state holds every operation's sessions.

Small aggregate results are kept as versioned tables: each micro-batch
writes the complete current result (or merges its updates into the
previous version) as a new version; readers take the newest.  A replayed
batch rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payvault.functions.temporal import utc_date
from payvault.functions.validation import checked_columns, currency_values, reason_of, transaction_values
from payvault.model import CURRENCY, CURRENCY_FIELDS, STATUS_DONE, TRANSACTION, TRANSACTION_FIELDS
from payvault.plans.rates import newest_rates
from payvault.session import run_dir, use_utc
from payvault.sources.tables import table_path
from payvault.sources.topic import read_topic_dump_stream
from payvault.sources.writers import list_dirs, path_exists
from payvault.streaming.landing import landed_messages, use_rocksdb_state

STAGED_STREAM_COLUMNS = [
    "object_id",
    "sent_dttm",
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


def checked_transactions(landed: DataFrame) -> DataFrame:
    """TRANSACTION envelopes with typed columns and a reject reason (null when valid)."""
    names = list(transaction_values(F.col("payload")).keys())
    checked = landed.where(F.col("object_type") == F.lit(TRANSACTION)).select(
        "object_id", "sent_dttm", F.to_json("payload").alias("payload_json"),
        *checked_columns(F.col("payload"), TRANSACTION_FIELDS, transaction_values),
    )
    return checked.select("object_id", "sent_dttm", "payload_json", reason_of(names, "country").alias("reason"), *names)


def checked_currencies(landed: DataFrame) -> DataFrame:
    names = list(currency_values(F.col("payload")).keys())
    checked = landed.where(F.col("object_type") == F.lit(CURRENCY)).select(
        "object_id", "sent_dttm", *checked_columns(F.col("payload"), CURRENCY_FIELDS, currency_values)
    )
    return checked.select("object_id", "sent_dttm", reason_of(names, None).alias("reason"), *names)


def staged_transactions(landed: DataFrame) -> DataFrame:
    return checked_transactions(landed).where(F.col("reason").isNull()).select(*STAGED_STREAM_COLUMNS)


class VersionedTable:
    """A small table kept as numbered versions under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/v{batch_id:012d}"

    def latest_before(self, spark: SparkSession, batch_id: int | None = None) -> str | None:
        versions = [v for v in list_dirs(spark, self.path) if v.startswith("v")]
        if batch_id is not None:
            versions = [v for v in versions if int(v[1:]) < batch_id]
        return f"{self.path}/{versions[-1]}" if versions else None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        latest = self.latest_before(spark)
        if latest is None or not path_exists(spark, latest):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(latest)

    def replace(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` writer for complete-mode results; adaptive execution joins small parts into one file."""
        batch.hint("rebalance").write.mode("overwrite").parquet(self.version_path(batch_id))


def _start(df: DataFrame, sink, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    use_rocksdb_state(df.sparkSession)
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "15 seconds"}))
        .start()
    )


# --- settled turnover per event day -----------------------------------------------------

TURNOVER_SCHEMA = "date_update date, currency_code string, amount_total bigint, cnt_rows bigint"


def daily_turnover_stream(records: DataFrame) -> DataFrame:
    settled = staged_transactions(landed_messages(records)).where(
        (F.col("status") == F.lit(STATUS_DONE)) & (F.col("amount") > 0)
    )
    return settled.groupBy(utc_date("transaction_dt").alias("date_update"), "currency_code").agg(
        F.sum("amount").alias("amount_total"), F.count(F.lit(1)).alias("cnt_rows")
    )


def start_daily_turnover(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(daily_turnover_stream(records), VersionedTable(out).replace, checkpoint, "complete", trigger)


# --- hourly volume by send time ---------------------------------------------------------

VOLUME_SCHEMA = "window_start timestamp, object_type string, messages bigint"


def hourly_volume_stream(records: DataFrame) -> DataFrame:
    """Landed messages per one-hour tumbling window of sent_dttm (UTC hours) and type."""
    return (
        landed_messages(records)
        .groupBy(F.window("sent_dttm", "1 hour"), "object_type")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("window.start").alias("window_start"), "object_type", "messages")
    )


def start_hourly_volume(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(hourly_volume_stream(records), VersionedTable(out).replace, checkpoint, "complete", trigger)


# --- status sessions ----------------------------------------------------------------------

SESSION_SCHEMA = "operation_id string, session_start timestamp, session_end timestamp, events bigint, last_status string"


# Session windows merge events that are exactly the gap apart, but ten minutes of quiet end a session.
JUST_UNDER_TEN_MINUTES = "9 minutes 59 seconds 999 milliseconds 999 microseconds"


def status_sessions_stream(records: DataFrame, gap: str = JUST_UNDER_TEN_MINUTES) -> DataFrame:
    """Each operation's staged events grouped into sessions; events more than ``gap`` apart are in different ones."""
    staged = staged_transactions(landed_messages(records))
    return (
        staged.groupBy("operation_id", F.session_window("transaction_dt", gap).alias("s"))
        .agg(
            F.min("transaction_dt").alias("session_start"),
            F.max("transaction_dt").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.max(F.struct("transaction_dt", "status")).alias("last"),
        )
        .select("operation_id", "session_start", "session_end", "events", F.col("last.status").alias("last_status"))
    )


def start_status_sessions(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(status_sessions_stream(records), VersionedTable(out).replace, checkpoint, "complete", trigger)


# --- continuous staging -------------------------------------------------------------------

STAGED_STREAM_SCHEMA = (
    "object_id string, sent_dttm timestamp, operation_id string, account_number_from bigint, account_number_to bigint, "
    "currency_code string, country string, status string, transaction_type string, amount bigint, "
    "transaction_dt timestamp, batch_id bigint"
)


class StagingSink:
    """Writes each micro-batch's accepted rows and rejects, by batch, replay-safe."""

    def __init__(self, out: str):
        self.staged = f"{out}/transactions"
        self.rejects = f"{out}/transactions_rej"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            tagged.where(F.col("reason").isNull()).select(*STAGED_STREAM_COLUMNS, "batch_id").write.mode(
                "overwrite"
            ).partitionBy("batch_id").parquet(self.staged)
            tagged.where(F.col("reason").isNotNull()).select(
                "object_id", "sent_dttm", "reason", F.col("payload_json").alias("payload"), "batch_id"
            ).write.mode("overwrite").partitionBy("batch_id").parquet(self.rejects)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            batch.unpersist()


def start_staging_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(checked_transactions(landed_messages(records)), StagingSink(out), checkpoint, "append", trigger)


# --- newest rate per pair -------------------------------------------------------------------

CURRENT_RATES_SCHEMA = "currency_code string, currency_code_with string, rate decimal(18,8), date_update timestamp"


def latest_rates_stream(records: DataFrame) -> DataFrame:
    valid = checked_currencies(landed_messages(records)).where(F.col("reason").isNull())
    return valid.groupBy("currency_code", "currency_code_with").agg(
        F.max(F.struct("date_update", F.col("currency_with_div").alias("rate"))).alias("best")
    ).select("currency_code", "currency_code_with", F.col("best.rate").alias("rate"), F.col("best.date_update").alias("date_update"))


class RatesUpsertSink:
    """Merges each batch's updated pairs into the current-rates table (newest wins)."""

    def __init__(self, out: str):
        self.table = VersionedTable(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self.table.latest_before(spark, batch_id)
        current = spark.read.schema(CURRENT_RATES_SCHEMA).parquet(prev) if prev else spark.createDataFrame([], CURRENT_RATES_SCHEMA)
        rows = current.unionByName(batch.select("currency_code", "currency_code_with", "rate", "date_update")).withColumn(
            "updated_id", F.lit(0).cast("long")
        )
        merged = newest_rates(rows).drop("updated_id")
        merged.hint("rebalance").write.mode("overwrite").parquet(self.table.version_path(batch_id))


def start_latest_rates(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(latest_rates_stream(records), RatesUpsertSink(out), checkpoint, "update", trigger)


# --- jobs ------------------------------------------------------------------------------------


def _run(spark: SparkSession, data_dir: str, name: str, starter) -> str:
    use_utc(spark)
    work = run_dir(spark, name)
    records = read_topic_dump_stream(spark, table_path(data_dir, "topic_records"))
    q = starter(records, f"{work}/out", f"{work}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return f"{work}/out"


def stream_daily_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream_daily_turnover", start_daily_turnover)
    return VersionedTable(out).read(spark, TURNOVER_SCHEMA)


def stream_hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream_hourly_volume", start_hourly_volume)
    return VersionedTable(out).read(spark, VOLUME_SCHEMA)


def stream_status_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream_status_sessions", start_status_sessions)
    return VersionedTable(out).read(spark, SESSION_SCHEMA)


def stream_to_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream_to_staging", start_staging_stream)
    path = f"{out}/transactions"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STAGED_STREAM_SCHEMA).select(*STAGED_STREAM_COLUMNS)
    return spark.read.schema(STAGED_STREAM_SCHEMA).parquet(path).select(*STAGED_STREAM_COLUMNS)


def stream_latest_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream_latest_rates", start_latest_rates)
    return VersionedTable(out).read(spark, CURRENT_RATES_SCHEMA)
