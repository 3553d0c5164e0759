import pytest
from pyspark.sql import functions as F

from payvault.plans import checks, layout, reference_sql, vault
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import duck

LAYOUT_JOBS = {
    "check_columns": checks.check_columns_job,
    "check_unique": checks.check_unique_job,
    "calendar_compaction": layout.calendar_compaction_job,
    "clustered_write": layout.clustered_write_job,
    "csv_export": layout.csv_export_job,
    "csv_bulk_load": layout.csv_bulk_load_job,
    "surrogate_ids": layout.surrogate_ids_job,
    "ordered_page": layout.ordered_page_job,
}


@pytest.mark.parametrize("name", sorted(LAYOUT_JOBS))
def test_layout_matches_reference_sql(spark, sf01, name):
    assert_matches_sql(LAYOUT_JOBS[name](spark, sf01), duck(sf01), reference_sql(name), name)


@pytest.mark.parametrize("name", ["csv_bulk_load", "check_columns", "surrogate_ids"])
def test_layout_on_odd_rows(spark, odd, name):
    assert_matches_sql(LAYOUT_JOBS[name](spark, odd), duck(odd), reference_sql(name), name)


def test_checks_find_planted_violations(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    cur = spark.read.parquet(f"{sf001}/stg_currencies.parquet")
    rows = vault.vault_rows(tx, cur)
    assert checks.check_references(rows).count() == 0
    assert checks.check_unique(rows, checks.VAULT_KEYS).count() == 0
    victim = rows["h_accounts"].orderBy("account_number").first()["hk_account_pk"]
    broken = dict(rows)
    broken["h_accounts"] = rows["h_accounts"].where(F.col("hk_account_pk") != victim)
    found = checks.check_references(broken).collect()
    assert found and all(r["key_value"] == victim for r in found)
    planted = {"stg_transactions": tx.unionByName(tx.limit(1))}
    dup = checks.check_unique(planted, (("stg_transactions", "id"),)).collect()
    assert len(dup) == 1 and dup[0]["n"] == 2


def test_unique_check_bounds_the_keys_of_a_task(spark):
    ids = spark.range(2_000_000).unionByName(spark.range(5, 7)).unionByName(spark.range(5, 6))
    found = checks.check_unique({"stg_transactions": ids}, (("stg_transactions", "id"),))
    assert sorted((row["key_value"], row["n"]) for row in found.collect()) == [("5", 3), ("6", 2)]
    assert checks.repeated_keys(ids, "stg_transactions", "id").rdd.getNumPartitions() == 9


def test_csv_round_trip(spark, sf01):
    tx = spark.read.parquet(f"{sf01}/stg_transactions.parquet")
    lines = layout.csv_lines(tx).select(F.lit("transactions/x.csv").alias("file"), F.col("id").alias("line_no"), "line")
    loaded, rejects = layout.bulk_load(lines)
    short = tx.where(F.length("country") <= 300)
    assert rejects.where("reason <> 'too_long'").count() == 0
    expected = short.select(
        F.col("id").alias("line_no"), "operation_id", "account_number_from", "account_number_to",
        F.lpad(F.col("currency_code").cast("string"), 3, "0").alias("currency_code"), "country", "status",
        "transaction_type", "amount", "transaction_dt",
    )
    got = loaded.drop("file")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_positions_do_not_depend_on_partitioning(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/landing_messages.parquet")
    a = spark_rows(layout.surrogate_ids(landing.repartition(7), start=10))
    b = spark_rows(layout.surrogate_ids(landing.coalesce(1), start=10))
    assert sorted(a) == sorted(b)
    ids = sorted(r[1] for r in a)
    assert ids == list(range(11, 11 + len(ids)))


def test_calendar_tiers_and_row_conservation(spark, sf001, tmp_path):
    import datetime as dt

    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    cur = spark.read.parquet(f"{sf001}/stg_currencies.parquet")
    for i, (as_of, grains) in enumerate(
        [(dt.date(2025, 3, 31), {"day", "month"}), (dt.date(2025, 12, 31), {"month"}), (dt.date(2026, 1, 1), {"year"})]
    ):
        out = layout.calendar_compaction(spark, tx, cur, str(tmp_path / f"c{i}"), as_of)
        rows = out.collect()
        assert {r["grain"] for r in rows} == grains
        sizes = {t: sum(r["rows"] for r in rows if r["table_name"] == t) for t in ("stg_transactions", "stg_currencies")}
        assert sizes == {"stg_transactions": tx.count(), "stg_currencies": cur.count()}
        for r in rows:
            if r["grain"] == "year":
                assert (r["partition_start"].month, r["partition_start"].day) == (1, 1)
            if r["grain"] == "month":
                assert r["partition_start"].day == 1
