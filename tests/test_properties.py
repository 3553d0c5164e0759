import datetime as dt
import random

from pyspark.sql import functions as F

from payvault.plans import layout, reports
from tests.compare import assert_same_rows, spark_rows


def _awkward_text(rnd: random.Random) -> str:
    alphabet = ['a', 'Z', ' ', ',', '"', '""', '\r', '\n', 'ä', 'ß', '́', ';', "'", '\t']
    return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12)))


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up staged rows whose text fields hold separators, quotes and line breaks.
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        rows.append(
            (
                i,
                f"00000000-0000-4000-8000-{i:012d}",
                rnd.randint(-10**12, 10**12),
                rnd.randint(0, 10**9),
                rnd.randint(0, 999),
                _awkward_text(rnd),
                _awkward_text(rnd),
                _awkward_text(rnd),
                rnd.randint(-10**15, 10**15),
                dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rnd.randint(0, 10**7)),
            )
        )
    tx = spark.createDataFrame(
        rows,
        "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, "
        "country string, status string, transaction_type string, amount long, transaction_dt timestamp",
    )
    lines = layout.csv_lines(tx).select(F.lit("transactions/t.csv").alias("file"), F.col("id").alias("line_no"), "line")
    loaded, rejects = layout.bulk_load(lines)
    assert rejects.count() == 0
    expected = tx.select(
        F.col("id").alias("line_no"), "operation_id", "account_number_from", "account_number_to",
        F.lpad(F.col("currency_code").cast("string"), 3, "0").alias("currency_code"), "country", "status",
        "transaction_type", "amount", "transaction_dt",
    )
    assert_same_rows(spark_rows(loaded.drop("file")), spark_rows(expected), "round trip")


def test_staging_dedup_is_idempotent(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    once = reports.staging_dedup(tx)
    twice = reports.staging_dedup(once.drop("repeats"))
    assert once.count() == twice.count()
    assert twice.where("repeats > 1").count() == 0
