import datetime as dt

import pytest

from payvault.plans import mart
from tests.compare import assert_same_rows


def _golden(spark):
    """Hand-computed case: seven operations on 2024-01-02 and a chargeback on 01-03."""
    def ts(day, hms):
        return dt.datetime.fromisoformat(f"2024-01-{day:02d} {hms}+00:00")

    def op(letter):
        return f"00000000-0000-4000-8000-00000000000{letter}"

    rows = [
        (1, op("a"), 1, 7, 430, "russia", "queued", "transfer_incoming", 1000, ts(2, "10:00:00")),
        (2, op("a"), 1, 7, 430, "russia", "done", "transfer_incoming", 1000, ts(2, "10:00:24")),
        (3, op("b"), 1, 8, 430, "russia", "done", "transfer_incoming", 501, ts(2, "11:00:00")),
        (4, op("c"), 2, 1, 430, "russia", "done", "transfer_incoming", -300, ts(2, "12:00:00")),
        (5, op("d"), 3, 7, 470, "turkey", "done", "transfer_incoming", 2000, ts(2, "13:00:00")),
        (6, op("e"), 4, 9, 420, "usa", "done", "transfer_incoming", 700, ts(2, "14:00:00")),
        (7, op("f"), 5, 9, 450, "china", "done", "transfer_incoming", 900, ts(2, "15:00:00")),
        (8, op("g"), 6, 9, 460, "england", "done", "transfer_incoming", -50, ts(2, "16:00:00")),
        (9, op("a"), 1, 7, 430, "russia", "chargeback", "transfer_incoming", 1000, ts(3, "09:00:00")),
    ]
    tx = spark.createDataFrame(
        rows,
        "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, "
        "country string, status string, transaction_type string, amount long, transaction_dt timestamp",
    )
    from decimal import Decimal

    rates = [
        (1, "420", "430", Decimal("0.40"), ts(1, "00:00:00")),
        (2, "420", "430", Decimal("0.50"), ts(2, "00:00:00")),
        (3, "420", "430", Decimal("0.90"), ts(3, "00:00:00")),
        (4, "420", "460", Decimal("1.10"), ts(1, "00:00:00")),
        (5, "420", "470", Decimal("1.25"), ts(1, "00:00:00")),
    ]
    cur = spark.createDataFrame(
        rates, "id long, currency_code_with string, currency_code string, currency_with_div decimal(18,8), date_update timestamp"
    )
    return tx, cur


def test_golden_case_both_rate_policies(spark):
    tx, cur = _golden(spark)
    d = dt.date(2024, 1, 2)
    assert_same_rows(
        [tuple(r) for r in mart.global_metrics(tx, cur).collect()],
        [(d, "420", 700, 1, 1.0, 1), (d, "430", 751, 3, 3.0, 1), (d, "470", 2500, 1, 1.0, 1)],
        "as-of rates",
    )
    assert_same_rows(
        [tuple(r) for r in mart.global_metrics_single_rate(tx, cur).collect()],
        [(d, "430", 751, 3, 3.0, 1), (d, "470", 1000, 1, 1.0, 1)],
        "single rate",
    )


def test_mart_rerun_overwrites_and_clears_days(spark, tmp_path):
    tx, cur = _golden(spark)
    path = str(tmp_path / "mart")
    d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    mart.refresh_mart(tx, cur, path)
    mart.refresh_mart(tx, cur, path, days=[d2])
    assert mart.read_mart(spark, path).count() == 3
    # Day 2 loses its rows: a rerun of that day must clear the partition.
    mart.refresh_mart(tx.where("status <> 'done'"), cur, path, days=[d2, d3])
    assert mart.read_mart(spark, path).count() == 0
