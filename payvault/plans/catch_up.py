"""Scheduled runs over landed messages, one logical day after the other.

Each run stages the messages sent on its day, adds them to what earlier runs have staged,
loads their keys into the vault and recomputes the mart days that they can change.  The
positions that it has reached are saved last.  Everything that a run needs to know stands in
its folder, so the runs may stop after any day, or break off within one, and go on later.

Runs overlap.  Messages of one day are staged without regard to other days, so coming days are staged while
a day's keys and mart rows are written.  The vault, the mart and the positions still take the days in order.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.temporal import on_any_utc_day, on_utc_days, utc_date
from payvault.model import CURRENCY, TRANSACTION
from payvault.plans import mart, staging, vault
from payvault.plans.loads import as_stg_currencies, as_stg_transactions
from payvault.session import delete_folder, run_dir, use_utc
from payvault.sources.tables import read_table
from payvault.sources.writers import list_dirs, overwrite_days, path_exists

# Days that are staged at the same time, ahead of the day whose mart rows are written.
STAGED_AHEAD = 3
# Days whose keys enter the vault in one load.
LOADED_TOGETHER = 10


def saved_ledger(spark: SparkSession, stage_dir: str, day: dt.date | None = None) -> DataFrame:
    """The positions that all finished runs have saved (for ``day`` only, if given), in the layout of load_progress."""
    path = f"{stage_dir}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "workflow_key string, workflow_settings string")
    ledger = spark.read.schema(staging.LEDGER_SCHEMA).parquet(path)
    if day is not None:
        ledger = ledger.where(F.col("workflow_key").endswith(day.isoformat()))
    return ledger.groupBy("workflow_key").agg(
        F.to_json(F.struct(F.max("last_loaded_offset").alias("last_loaded_offset"))).alias("workflow_settings")
    )


# Per message type: the position saved before a run and the one that the run reaches.
Positions = dict[str, tuple[int, int]]


@dataclass
class StagedDay:
    """What a run has staged: its id, the positions it reached, and the days of the staged events by type."""

    run_id: str
    positions: Positions
    event_days: dict[str, list[dt.date]]


def pending_positions(landing: DataFrame, progress: DataFrame) -> dict[dt.date, Positions]:
    """Days on which messages above the saved positions were sent, in order; found from ids and times alone."""
    saved = {row[0]: row[1] for row in staging.saved_positions(progress).collect()}
    days: dict[dt.date, Positions] = {}
    for key, position in sorted(staging.progress_upsert(landing, progress).collect(), key=lambda row: row[0][-10:]):
        if position > saved.get(key, 0):
            days.setdefault(dt.date.fromisoformat(key[-10:]), {})[key[:-11]] = saved.get(key, 0), position
    return days


def pending_days(landing: DataFrame, progress: DataFrame) -> list[dt.date]:
    return list(pending_positions(landing, progress))


def stage_day(spark: SparkSession, of_day: DataFrame, day: dt.date, positions: Positions, stage_dir: str) -> StagedDay:
    """Stage the new messages of one sent day; a run that broke off starts from the same positions and replaces its rows."""
    run_id = "-".join([day.isoformat(), *(f"{t}-{positions[t][0]}" for t in sorted(positions))])
    path = f"{stage_dir}/messages/run_id={run_id}"
    staging.write_staging(staging.classified_between(of_day, positions), path)
    types = (TRANSACTION, CURRENCY)
    events = {t: staging.read_staged(spark, path, t).select(F.lit(t), "event_date") for t in types}
    found = events[TRANSACTION].union(events[CURRENCY]).distinct().collect()
    return StagedDay(run_id, positions, {t: sorted(event_day for name, event_day in found if name == t) for t in types})


def load_vault(spark: SparkSession, runs: list[StagedDay], warehouse: str) -> None:
    """Load the keys of the rows of successive runs, exactly as loading one run after the other.

    Earlier runs have loaded those of all earlier rows.
    """
    folders = [f"run_id={run.run_id}" for run in runs]
    new_tx, new_cur = (staging.read_staged(spark, f"{warehouse}/staging/messages", t, folders) for t in (TRANSACTION, CURRENCY))
    rows = vault.vault_rows(as_stg_transactions(new_tx, "sent_date"), as_stg_currencies(new_cur, "sent_date"))
    with ThreadPoolExecutor(len(rows)) as pool:
        list(pool.map(lambda name: vault.load_rows(spark, rows, f"{warehouse}/vault", [name]), rows))


def changed_mart(staged_tx: DataFrame, rates: DataFrame, days: list[dt.date], first_rate: dt.date | None) -> DataFrame:
    """The mart rows of ``days`` and, if new rates begin at ``first_rate``, of all days from there on."""
    affected = F.col("event_date").isin(days) if days else F.lit(False)
    if first_rate is not None:
        affected = affected | (F.col("event_date") >= F.lit(first_rate))
    return mart.global_metrics(as_stg_transactions(staged_tx.where(affected)), rates)


def publish_mart(spark: SparkSession, run: StagedDay, warehouse: str) -> None:
    """Recompute the mart days that the run can change, over all that it and earlier runs staged; overwrite those that differ."""
    stage_dir, mart_dir = f"{warehouse}/staging", f"{warehouse}/mart"
    # Days staged ahead have no saved positions yet.
    runs = {*list_dirs(spark, f"{stage_dir}/ledger"), f"run_id={run.run_id}"}
    staged_tx, staged_cur = (staging.read_staged(spark, f"{stage_dir}/messages", t, sorted(runs)) for t in (TRANSACTION, CURRENCY))
    first_rate = min(run.event_days[CURRENCY], default=None)
    rebuilt = changed_mart(staged_tx, as_stg_currencies(staged_cur), run.event_days[TRANSACTION], first_rate).persist()
    # Rows never leave the mart, so days that differ are those with a row that the table doesn't hold yet.
    published = mart.read_mart(spark, mart_dir) if path_exists(spark, mart_dir) else rebuilt.limit(0)
    changed = [r[0] for r in rebuilt.exceptAll(published).select("date_update").distinct().collect()]
    if changed:
        overwrite_days(rebuilt.where(F.col("date_update").isin(changed)), mart_dir, "date_update", sort_cols=["currency_from"])
    rebuilt.unpersist()


def save_positions(spark: SparkSession, run: StagedDay, day: dt.date, stage_dir: str) -> None:
    rows = [
        F.struct(F.lit(f"{t}-{day.isoformat()}").alias("workflow_key"), F.lit(last).cast("long").alias("last_loaded_offset"))
        for t, (_, last) in run.positions.items()
    ]
    ledger = spark.range(1).select(F.inline(F.array(*rows)))
    ledger.coalesce(1).write.mode("overwrite").parquet(f"{stage_dir}/ledger/run_id={run.run_id}")


def run_days(spark: SparkSession, messages: dict[dt.date, DataFrame], pending: dict[dt.date, Positions], warehouse: str) -> None:
    """Logical days in order: staging, then the vault and the mart, then the saved positions."""
    stage_dir, days = f"{warehouse}/staging", list(pending)

    def load_next(staged: list[Future], before: Future | None) -> None:
        # A load that failed fails all later ones, so keys never enter the vault out of order.
        if before:
            before.result()
        load_vault(spark, [run.result() for run in staged], warehouse)

    with ThreadPoolExecutor(STAGED_AHEAD) as stagers, ThreadPoolExecutor(1) as loaders:
        staged = [stagers.submit(stage_day, spark, messages[day], day, pending[day], stage_dir) for day in days]
        loaded: list[Future] = []
        for start in range(0, len(days), LOADED_TOGETHER):
            loaded.append(loaders.submit(load_next, staged[start : start + LOADED_TOGETHER], loaded[-1] if loaded else None))
        try:
            for number, day in enumerate(days):
                run = staged[number].result()
                loaded[number // LOADED_TOGETHER].result()
                publish_mart(spark, run, warehouse)
                save_positions(spark, run, day, stage_dir)
        finally:
            for future in [*staged, *loaded]:
                future.cancel()


def run_day(spark: SparkSession, landing: DataFrame, day: dt.date, warehouse: str) -> None:
    """One logical day; nothing happens if all its messages are staged."""
    of_day = landing.where(on_utc_days("sent_dttm", day))
    run_days(spark, {day: of_day}, pending_positions(of_day, saved_ledger(spark, f"{warehouse}/staging", day)), warehouse)


def catch_up(spark: SparkSession, landing: DataFrame, warehouse: str, until: dt.date | None = None) -> DataFrame:
    """Run every day with messages not staged yet, in order, up to ``until``; return the mart as it then stands."""
    pending = pending_positions(landing, saved_ledger(spark, f"{warehouse}/staging"))
    pending = {day: positions for day, positions in pending.items() if until is None or day <= until}
    if pending:
        # The messages are divided by day once, so that no run reads those of other days.
        folder = run_dir(spark, "messages_by_day")
        by_day = landing.where(on_any_utc_day("sent_dttm", list(pending))).withColumn("_day", utc_date("sent_dttm"))
        by_day.hint("rebalance", "_day").write.partitionBy("_day").parquet(folder)
        messages = {day: spark.read.schema(landing.schema).parquet(f"{folder}/_day={day.isoformat()}") for day in pending}
        run_days(spark, messages, pending, warehouse)
        delete_folder(spark, folder)
    path = f"{warehouse}/mart"
    return mart.read_mart(spark, path) if path_exists(spark, path) else spark.createDataFrame([], mart.MART_SCHEMA).select(*mart.MART_COLUMNS)


def catch_up_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scheduled days over the landed messages, from empty tables."""
    use_utc(spark)
    return catch_up(spark, read_table(spark, data_dir, "landing_messages"), run_dir(spark, "catch_up"))
