"""Table writers: partitioned overwrite of days, insert-only appends, layout.

Tables are Parquet folders.  Day-partitioned tables are written with
dynamic partition overwrite, so a rerun of a day replaces exactly that
day's files and a failed task attempt is simply rewritten.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create an empty folder on any file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def _catalog_name(path: str) -> str:
    return "payvault_t_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def register_table(spark: SparkSession, path: str, schema_df: DataFrame, partition_cols: list[str]) -> str:
    """Register the Parquet folder ``path`` as an external catalog table and return its name."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        cols = [c for c in schema_df.columns if c not in partition_cols] + list(partition_cols)
        ddl = ", ".join(f"`{c}` {schema_df.schema[c].dataType.simpleString()}" for c in cols)
        parts = ", ".join(f"`{c}`" for c in partition_cols)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")
    return name


def overwrite_days(
    df: DataFrame,
    path: str,
    day_col: str,
    days: Iterable[dt.date] | None = None,
    sort_cols: list[str] | None = None,
) -> None:
    """Replace whole day partitions of the table at ``path`` with ``df``'s rows.

    Days present in ``df`` are rewritten; each of ``days`` (the days a run
    is responsible for) that has no row in ``df`` is overwritten with
    nothing, which clears it.  Other days are untouched.  Rows are
    clustered by day before writing (a rebalance, which adaptive execution
    splits when one day holds far more rows than the others), so each day
    gets few, large files.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c != day_col] + [day_col]
    out = df.select(*cols).hint("rebalance", day_col)
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out.write.mode("overwrite").partitionBy(day_col).parquet(path)
        # Only days that hold files need clearing, however long the range is.
        missing = set(days or []) & set(written_days(spark, path, day_col))
        if missing:
            missing -= {r[0] for r in df.select(day_col).distinct().collect()}
        if missing:
            # A day with no rows left is overwritten with nothing through the
            # catalog: Spark's static-partition overwrite clears exactly it.
            name = register_table(spark, path, df, [day_col])
            empty_view = f"{name}_nothing"
            spark.createDataFrame([], df.select(*cols[:-1]).schema).createOrReplaceTempView(empty_view)
            for day in sorted(missing):
                spark.sql(
                    f"INSERT OVERWRITE {name} PARTITION (`{day_col}` = DATE'{day.isoformat()}') "
                    f"SELECT * FROM {empty_view}"
                )
            spark.catalog.refreshTable(name)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def written_days(spark: SparkSession, path: str, day_col: str) -> list[dt.date]:
    """Days that have a partition in the table at ``path``."""
    names = [name.partition("=") for name in list_dirs(spark, path)]
    return [dt.date.fromisoformat(value) for column, _, value in names if column == day_col and value[:1].isdigit()]


def day_list(first: dt.date, last: dt.date) -> list[dt.date]:
    n = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(n + 1)]
