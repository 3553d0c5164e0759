"""Jobs run again: later messages, other session settings, fewer days and long ranges. All rows are made up."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from payvault.functions.csv_text import split_line
from payvault.functions.temporal import parse_whole_seconds
from payvault.functions.validation import as_code, as_long, as_rate, as_uuid
from payvault.operators.insert_only import catalog_name
from payvault.plans import mart, vault
from payvault.sources.writers import day_list

TX = "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, country string, status string, transaction_type string, amount long, transaction_dt timestamp"
CUR = "id long, currency_code_with string, currency_code string, currency_with_div decimal(18,8), date_update timestamp"
LANDING = "id long, object_id string, object_type string, sent_dttm timestamp, payload string"
PROGRESS = "id long, workflow_key string, workflow_settings string"


def at(day, hour=12):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def event(number, day, amount=100, currency=420):
    return (number, str(uuid.UUID(int=number)), 7 + number, 9, currency, "x", "done", "transfer", amount, at(day))


def message(number, sent, happened, amount):
    operation = str(uuid.UUID(int=number))
    payload = {
        "amount": str(amount), "status": "done", "country": "x", "operation_id": operation, "currency_code": "420",
        "transaction_dt": f"{happened:%Y-%m-%d %H:%M:%S}", "transaction_type": "transfer", "account_number_to": "9", "account_number_from": "7",
    }
    return (number, operation, "TRANSACTION", sent, json.dumps(payload))


def test_vault_days_insert_nothing_twice_under_other_settings(spark, tmp_path):
    tx = spark.createDataFrame([event(i, 1 + i % 2) for i in range(40)], TX)
    cur = spark.createDataFrame([], CUR)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        vault.load_day(spark, tx, cur, str(tmp_path), dt.date(2025, 3, 1))
        counts = sorted(map(tuple, vault.vault_counts(spark, str(tmp_path)).collect()))
        # As a new session would: the tables are not registered, and the setting differs.
        for name in vault.VAULT_TABLES:
            spark.sql(f"DROP TABLE {catalog_name(f'{tmp_path}/{name}')}")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        vault.load_day(spark, tx, cur, str(tmp_path), dt.date(2025, 3, 1))
        assert sorted(map(tuple, vault.vault_counts(spark, str(tmp_path)).collect())) == counts
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_rebuild_clears_days_that_vanished(spark, tmp_path):
    cur = spark.createDataFrame([], CUR)
    tx = spark.createDataFrame([event(i, 1 + i) for i in range(5)], TX)
    mart.refresh_mart(tx, cur, f"{tmp_path}/mart")
    mart.refresh_mart(tx.where("id < 2"), cur, f"{tmp_path}/mart")
    assert {r["date_update"].day for r in mart.read_mart(spark, f"{tmp_path}/mart").collect()} == {1, 2}


def test_ten_years_with_few_days(spark, tmp_path):
    tx = spark.createDataFrame([event(1, 1), event(2, 9)], TX)
    days = day_list(dt.date(2016, 1, 1), dt.date(2025, 12, 31))
    mart.refresh_mart(tx, spark.createDataFrame([], CUR), f"{tmp_path}/mart", days=days[::2] + [dt.date(2025, 3, 1), dt.date(2025, 3, 9)])
    assert mart.read_mart(spark, f"{tmp_path}/mart").count() == 2


@pytest.mark.parametrize(
    ("rule", "text"),
    [(as_long, "42"), (as_code, "42"), (as_rate, "1.5"), (as_uuid, str(uuid.UUID(int=5))), (parse_whole_seconds, "2025-03-01 10:00:00")],
)
def test_a_trailing_newline_is_not_part_of_a_value(spark, rule, text):
    row = spark.createDataFrame([(text, text + "\n")], "a string, b string").select(rule(F.col("a")), rule(F.col("b"))).first()
    assert row[0] is not None and row[1] is None


def test_csv_lines_of_any_length(spark):
    lines = {
        '"' + "x" * 1_000_000 + '"': 1, '"' + '""' * 100_000 + '"': 1, "," * 100_000: 100_001,
        '"open' + "x" * 100_000: None, '"a"b': None, 'a"b,c': 2, '"a,""b""",c': 2, "": 1,
    }
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select(F.size(split_line("line")).alias("n"), F.expr("line")).collect()
    assert {r.line: None if r.n in (-1, None) else r.n for r in rows} == lines
