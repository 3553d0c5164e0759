"""Physical-plan properties that matter at scale."""

import datetime as dt

import pytest

from payvault.functions.temporal import on_utc_days
from payvault.plans import estimates, mart, reports, vault


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    cur = spark.read.parquet(f"{sf001}/stg_currencies.parquet")
    landing = spark.read.parquet(f"{sf001}/landing_messages.parquet")
    return tx, cur, landing


def test_scans_read_only_needed_columns(tables):
    tx, cur, _ = tables
    plan = _plan(mart.daily_turnover(tx))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "country" not in read and "operation_id" not in read


def test_no_single_partition_exchange_over_facts(tables):
    tx, cur, _ = tables
    for df in (
        mart.global_metrics(tx, cur),
        reports.account_daily_activity(tx, cur),
        reports.status_transitions(tx),
        reports.sender_cohorts(tx),
        reports.burst_senders(tx),
        estimates.approx_daily_active_accounts(tx),
    ):
        assert "SinglePartition" not in _plan(df)


def test_daily_vault_load_shuffles_only_candidates(spark, tables, tmp_path):
    from payvault.operators.insert_only import new_keys_only

    tx, cur, _ = tables
    target = str(tmp_path / "vault")
    vault.load_range(spark, tx, cur, target, dt.date(2025, 3, 1), dt.date(2025, 3, 3))
    hub = vault.read_vault(spark, target, "h_transactions")
    day = vault.hub_transactions(tx.where(on_utc_days("transaction_dt", dt.date(2025, 3, 4))))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(new_keys_only(day, hub, ["operation_id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in plan
