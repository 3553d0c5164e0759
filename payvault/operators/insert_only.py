"""Insert-only loading: append only rows whose key the target does not hold yet.

Targets are Parquet tables bucketed by their key columns and registered in
the session catalog.  The anti join against a bucketed target needs no
exchange on the target side: only the (small) candidate rows are shuffled
into the target's buckets, so a daily load does not re-shuffle a hub that
has grown over years.  Appends are pre-partitioned by the same hash, which
writes one file per bucket per load.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession

from payvault.sources.writers import list_dirs, make_dir


# Session setting that fixes the bucket count of newly registered tables.
BUCKETS_SETTING = "payvault.vault.buckets"


def default_buckets(spark: SparkSession) -> int:
    """Buckets for a new table: ``payvault.vault.buckets`` if set, else the shuffle parallelism.

    A cluster sized for its data sets ``spark.sql.shuffle.partitions`` to
    match, and the candidate side of a load is then shuffled into exactly
    as many partitions as the target has buckets.  The count is fixed when
    a table is first written, and every later session reads it from there.
    """
    configured = spark.conf.get(BUCKETS_SETTING, None)
    return max(1, int(configured or spark.conf.get("spark.sql.shuffle.partitions")))


def new_keys_only(candidates: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``candidates`` whose ``keys`` are absent from ``target``.

    A left anti join (never NOT IN, which Spark plans as a null-aware
    broadcast join): large targets are joined bucket by bucket, not broadcast.
    """
    return candidates.join(target.select(*keys), keys, "left_anti")


# Bucket counts of the tables this process registered, by catalog name.
_BUCKETS: dict[str, int] = {}


def catalog_name(path: str) -> str:
    return "payvault_b_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def bucketed_table(spark: SparkSession, path: str, like: DataFrame, keys: list[str], buckets: int | None = None) -> str:
    """Register the Parquet folder ``path`` as a table bucketed by ``keys``; return its name."""
    name = catalog_name(path)
    if not spark.catalog.tableExists(name):
        # The count that the files were written with stands beside them, as the name of a folder.
        stored = [d.removeprefix("buckets=") for d in list_dirs(spark, f"{path}.layout")]
        buckets = int(stored[0]) if stored else buckets or default_buckets(spark)
        if not stored:
            make_dir(spark, f"{path}.layout/buckets={buckets}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
        cols = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet CLUSTERED BY ({cols}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        _BUCKETS[name] = buckets
    return name


def bucket_count(spark: SparkSession, name: str) -> int:
    if name not in _BUCKETS:
        spec = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").collect()
        _BUCKETS[name] = int(spec[0]["data_type"]) if spec else default_buckets(spark)
    return _BUCKETS[name]


def existing(spark: SparkSession, path: str, like: DataFrame, keys: list[str], buckets: int | None = None) -> DataFrame:
    """The bucketed table at ``path`` with ``like``'s columns (no rows if nothing was written yet)."""
    return spark.table(bucketed_table(spark, path, like, keys, buckets)).select(*like.columns)


def append_new(
    spark: SparkSession,
    candidates: DataFrame,
    path: str,
    keys: list[str],
    buckets: int | None = None,
    among: Column | None = None,
) -> None:
    """Append rows with new keys to the bucketed table at ``path``.

    ``among`` may restrict the rows of the table that can hold a candidate's key; it reaches the scan.

    A committed append is visible atomically; rerunning the same load finds
    its keys present and appends nothing, so a retried day is harmless.
    """
    name = bucketed_table(spark, path, candidates, keys, buckets)
    target = spark.table(name)
    n = bucket_count(spark, name)
    fresh = new_keys_only(candidates, target if among is None else target.where(among), keys)
    fresh.repartition(n, *keys).select(*target.columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
