"""Statements, roll-ups, restatements, reconciliation and scheduled runs against hand-worked and plainer results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payvault.plans import catch_up, dashboard, reconciliation, statements, vault
from tests.compare import assert_same_rows, spark_rows

TX = (
    "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, "
    "country string, status string, transaction_type string, amount long, transaction_dt timestamp"
)
RATES = "id long, currency_code_with string, currency_code string, currency_with_div decimal(18,8), date_update timestamp"


def at(day: int, hour: int = 12, month: int = 3) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def payments(spark, rows):
    """Rows of (id, operation, sender, receiver, currency, status, amount, time)."""
    return spark.createDataFrame([(i, op, a, b, c, "x", s, "t", n, t) for i, op, a, b, c, s, n, t in rows], TX)


def rates(spark, rows):
    """Rows of (from, to, rate, time)."""
    return spark.createDataFrame([(i, to, c, Decimal(r), t) for i, (c, to, r, t) in enumerate(rows)], RATES)


def plain_statement(rows):
    """Every statement by a loop over all entries in order; ``rows`` without repeats."""
    entries = []
    for i, _, sender, receiver, currency, status, amount, when in rows:
        if status in ("done", "chargeback"):
            sign = 1 if status == "done" else -1
            entries.append((sender, f"{currency:03d}", when, i, 0, "sent", status, -sign * amount))
            entries.append((receiver, f"{currency:03d}", when, i, 1, "received", status, sign * amount))
    out, state = [], {}
    for account, currency, when, i, _, side, status, change in sorted(entries):
        n, balance = state.get((account, currency), (0, 0))
        state[account, currency] = (n + 1, balance + change)
        out.append((account, currency, n + 1, i, side, status, when, change, balance + change))
    return out


@pytest.mark.parametrize("hot_share", [0.05, 1.0])
def test_statement_equals_a_loop_over_all_entries(spark, hot_share):
    rng = random.Random(5)
    rows = [
        (i, f"op{i}", rng.choice([1, 1, 1, *range(2, 30)]), rng.choice([1, 7, 8, 9]), rng.choice([42, 420]),
         rng.choice(["done", "done", "chargeback", "queued"]), rng.randint(-50, 500), at(rng.randint(1, 3), rng.randint(0, 23)))
        for i in range(400)
    ]
    repeated = [(i + 1000, *row[1:]) for i, row in enumerate(rows[:50])]
    got = statements.account_statement(payments(spark, rows + repeated), hot_share)
    assert_same_rows(spark_rows(got), plain_statement(rows))


def test_statement_cuts_busy_accounts_into_blocks(spark):
    rows = [(i, f"op{i}", 1, i + 10, 420, "done", 5, at(1 + i % 20)) for i in range(100)]
    tx = payments(spark, rows)
    assert [r[0] for r in statements.hot_accounts(tx, 0.1).collect()] == [1]
    plan = statements.account_statement(tx, 0.1)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [row_number()" in plan and all(
        "block" in line for line in plan.splitlines() if "Window [row_number()" in line
    )
    assert statements.account_statement(tx.limit(0)).count() == 0


def test_rollup_counts_a_sender_of_two_currencies_once(spark, tmp_path):
    tx = payments(spark, [
        (1, "a", 1, 9, 420, "done", 100, at(3)),
        (2, "b", 1, 9, 430, "done", 200, at(3)),
        (3, "c", 2, 9, 430, "done", 50, at(4)),
        (4, "d", 1, 9, 430, "done", -7, at(4)),
        (5, "e", 3, 9, 999, "done", 70, at(4)),  # no rate, so not in the mart
        (6, "f", 1, 9, 420, "done", 1, at(1, month=4)),
    ])
    got = dashboard.turnover_rollup(tx, rates(spark, [("430", "420", "0.5", at(1))]), str(tmp_path / "roll"))
    d = dt.date
    assert_same_rows(spark_rows(got), [
        ("day", d(2025, 3, 3), "420", 100, 1, 1), ("day", d(2025, 3, 3), "430", 100, 1, 1), ("day", d(2025, 3, 3), "ALL", 200, 2, 1),
        ("day", d(2025, 3, 4), "430", 25, 2, 1), ("day", d(2025, 3, 4), "ALL", 25, 2, 1),
        ("day", d(2025, 4, 1), "420", 1, 1, 1), ("day", d(2025, 4, 1), "ALL", 1, 1, 1),
        ("week", d(2025, 3, 3), "420", 100, 1, 1), ("week", d(2025, 3, 3), "430", 125, 3, 2), ("week", d(2025, 3, 3), "ALL", 225, 4, 2),
        ("week", d(2025, 3, 31), "420", 1, 1, 1), ("week", d(2025, 3, 31), "ALL", 1, 1, 1),
        ("month", d(2025, 3, 1), "420", 100, 1, 1), ("month", d(2025, 3, 1), "430", 125, 3, 2), ("month", d(2025, 3, 1), "ALL", 225, 4, 2),
        ("month", d(2025, 4, 1), "420", 1, 1, 1), ("month", d(2025, 4, 1), "ALL", 1, 1, 1),
    ])


def test_unrated_turnover_divides_by_the_opposite_rate_and_rounds_once(spark):
    tx = payments(spark, [
        (1, "a", 1, 9, 494, "done", 5, at(3)),
        (2, "b", 1, 9, 494, "done", 10, at(5)),
        (3, "c", 1, 9, 430, "done", 8, at(5)),
        (4, "d", 1, 9, 500, "done", 8, at(5)),
        (5, "e", 1, 9, 501, "done", 8, at(5)),
        (6, "f", 1, 9, 502, "done", 3, at(5)),
    ])
    cur = rates(spark, [
        ("420", "494", "4", at(4)), ("420", "494", "3.99", at(4)), ("430", "420", "2", at(1)), ("420", "501", "0", at(1)),
        ("420", "502", "2.00000001", at(1)),
    ])
    d = dt.date(2025, 3, 5)
    # 10 / 4 = 2.5 gives 3; 3 / 2.00000001 lies just below 1.5, which rounding to eight decimals first would lift to 2.
    assert_same_rows(spark_rows(dashboard.unrated_turnover(tx, cur)), [
        (dt.date(2025, 3, 3), "494", 5, None, None), (d, "494", 10, Decimal(4), 3), (d, "500", 8, None, None),
        (d, "501", 8, Decimal(0), None), (d, "502", 3, Decimal("2.00000001"), 1),
    ])


def test_reconciliation_shows_repeats_and_changed_amounts_in_their_columns(spark):
    tx = payments(spark, [
        (1, "a", 1, 9, 420, "queued", 100, at(3, 1)), (2, "a", 1, 9, 420, "done", 100, at(3, 2)),
        (3, "a", 1, 9, 420, "done", 100, at(3, 2)),  # staged twice
        (4, "b", 1, 9, 430, "queued", 60, at(3, 1)), (5, "b", 1, 9, 430, "done", 70, at(3, 2)),  # amount changed by 10
        (6, "c", 1, 9, 440, "done", 5, at(4)),
    ])
    tables = vault.vault_rows(tx, rates(spark, []))
    day = dt.date(2025, 3, 3)
    got = reconciliation.vault_reconciliation(tx, tables)
    assert_same_rows(spark_rows(got), [
        (day, "420", 200, 100, 100, 0), (day, "430", 70, 60, 0, 10), (dt.date(2025, 3, 4), "440", 5, 5, 0, 0),
    ])
    # A difference planted in the vault: it has lost an operation's settlement.
    tables["s_transaction_status"] = tables["s_transaction_status"].where(F.col("status_dt") < F.lit(at(4)))
    lost = reconciliation.vault_reconciliation(tx, tables).where("currency_from = '440'")
    assert_same_rows(spark_rows(lost), [(dt.date(2025, 3, 4), "440", 5, 0, 0, 5)])


def test_keys_of_several_runs_enter_the_vault_in_one_load(spark, sf001, tmp_path, monkeypatch):
    landing = spark.read.parquet(f"{sf001}/landing_messages.parquet").where("sent_dttm >= '2025-03-01' and sent_dttm < '2025-03-04'")
    # A made-up late message: the operation's earliest event arrives a day after its other events.
    late = landing.where("object_type = 'TRANSACTION' and sent_dttm < '2025-03-02'").orderBy("id").limit(1).select(
        F.lit(10**9).cast("long").alias("id"),
        F.lit("late").alias("object_id"),
        "object_type",
        F.lit("2025-03-02 12:00:00").cast("timestamp").alias("sent_dttm"),
        F.regexp_replace("payload", "2025-03-0[0-9]", "2025-02-20").alias("payload"),
    )
    landing = landing.unionByName(late)
    together, single = str(tmp_path / "together"), str(tmp_path / "single")
    loads, load_rows = [], vault.load_rows
    monkeypatch.setattr(vault, "load_rows", lambda *args, **more: loads.append(args) or load_rows(*args, **more))
    catch_up.catch_up(spark, landing, together)
    assert len(loads) == len(vault.TABLE_KEYS)
    for day in (1, 2, 3):
        catch_up.run_day(spark, landing, dt.date(2025, 3, day), single)
    assert len(loads) == 4 * len(vault.TABLE_KEYS)
    for name in vault.TABLE_KEYS:
        assert_same_rows(*(spark_rows(vault.read_vault(spark, f"{folder}/vault", name)) for folder in (together, single)))
