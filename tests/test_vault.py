import datetime as dt

import pytest
from pyspark.sql import functions as F

from payvault.operators import insert_only
from payvault.plans import loads, reference_sql, vault
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck
from tests.test_mart import _golden

VAULT_JOBS = {
    "hub_accounts": vault.hub_accounts_job,
    "hub_countries": vault.hub_countries_job,
    "hub_transactions": vault.hub_transactions_job,
    "hub_currencies": vault.hub_currencies_job,
    "link_transaction_account": vault.link_transaction_account_job,
    "link_transaction_country": vault.link_transaction_country_job,
    "link_transaction_currency": vault.link_transaction_currency_job,
    "sat_transaction_status": vault.sat_transaction_status_job,
    "sat_currency_rates": vault.sat_currency_rates_job,
}


@pytest.mark.parametrize("name", sorted(VAULT_JOBS))
def test_vault_table_matches_reference_sql(spark, sf01, name):
    assert_matches_sql(VAULT_JOBS[name](spark, sf01), duck(sf01), reference_sql(name), name)


def test_golden_vault_counts(spark, tmp_path):
    tx, cur = _golden(spark)
    counts = dict(spark_rows(loads.vault_daily_load(spark, tx, cur, str(tmp_path / "v"))))
    assert counts == {
        "h_accounts": 9, "h_countries": 5, "h_transactions": 7, "h_currencies": 5,
        "l_transaction_account": 7, "l_transaction_country": 7, "l_transaction_currency": 7,
        "s_transaction_status": 9, "s_currency_div": 5,
    }
    narrow = vault.vault_rows(tx, cur, currency_sources=("rates_from",))
    assert narrow["h_currencies"].count() == 3
    assert narrow["l_transaction_currency"].count() == 5
    assert narrow["s_currency_div"].count() == 0


def test_daily_loads_equal_backfill_and_reruns_add_nothing(spark, sf001, tmp_path):
    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    cur = spark.read.parquet(f"{sf001}/stg_currencies.parquet")
    days = vault.event_days(tx, cur)[:6]
    tx = tx.where(F.col("transaction_dt") < F.lit(dt.datetime.combine(days[-1], dt.time(23, 59, 59), dt.timezone.utc)))
    cur = cur.where(F.col("date_update") < F.lit(dt.datetime.combine(days[-1], dt.time(23, 59, 59), dt.timezone.utc)))
    daily_dir = str(tmp_path / "daily")
    before = dict(spark_rows(loads.vault_daily_load(spark, tx, cur, daily_dir, days)))
    vault.load_day(spark, tx, cur, daily_dir, days[len(days) // 2])
    assert dict(spark_rows(vault.vault_counts(spark, daily_dir))) == before
    picked = str(tmp_path / "picked")
    vault.load_days(spark, tx, cur, picked, [days[1], days[3], days[4]])
    one_by_one = str(tmp_path / "one_by_one")
    for d in (days[1], days[3], days[4]):
        vault.load_day(spark, tx, cur, one_by_one, d)
    for name in vault.TABLE_KEYS:
        assert_same_rows(
            spark_rows(vault.read_vault(spark, picked, name)), spark_rows(vault.read_vault(spark, one_by_one, name)), name
        )
    wh = str(tmp_path / "bf")
    loads.backfill(spark, tx, cur, wh, days[0], days[-1])
    loads.backfill(spark, tx, cur, wh, days[0], days[-1])
    for name in vault.TABLE_KEYS:
        assert_same_rows(
            spark_rows(vault.read_vault(spark, daily_dir, name)), spark_rows(vault.read_vault(spark, f"{wh}/vault", name)), name
        )
    # Whole-history definitions equal the day-by-day result.
    rows = vault.vault_rows(tx, cur)
    for name, df in rows.items():
        assert_same_rows(spark_rows(df.select(*vault.read_vault(spark, daily_dir, name).columns)),
                         spark_rows(vault.read_vault(spark, daily_dir, name)), name)


def test_backfill_matches_reference_sql(spark, sf01):
    assert_matches_sql(loads.backfill_job(spark, sf01), duck(sf01), reference_sql("backfill"), "backfill")


def test_a_daily_load_reads_only_its_own_days_of_the_satellites(spark, sf001, tmp_path, monkeypatch):
    tx, cur = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("stg_transactions", "stg_currencies"))
    plans = {}

    def seen(candidates, target, keys):
        plans[tuple(keys)] = target._jdf.queryExecution().executedPlan().toString()
        return candidates.join(target.select(*keys), keys, "left_anti")

    monkeypatch.setattr(insert_only, "new_keys_only", seen)
    vault.load_day(spark, tx, cur, str(tmp_path), dt.date(2025, 3, 3))
    rows = vault.read_vault(spark, str(tmp_path), "s_transaction_status").count()
    vault.load_day(spark, tx, cur, str(tmp_path), dt.date(2025, 3, 3))
    assert rows == vault.read_vault(spark, str(tmp_path), "s_transaction_status").count() > 0
    for name in vault.SATELLITES:
        assert "GreaterThanOrEqual(load_dt,2025-03-03" in plans[tuple(vault.TABLE_KEYS[name])]
