import math

import pytest
from pyspark.sql import functions as F

from payvault.plans import estimates


@pytest.fixture(scope="module")
def tx(spark, sf01):
    return spark.read.parquet(f"{sf01}/stg_transactions.parquet")


def test_approx_active_accounts_within_bounds(spark, tx):
    approx = {(r[0], r[1]): r[2] for r in estimates.approx_daily_active_accounts(tx).collect()}
    exact_df = (
        tx.where("status = 'done' AND amount > 0")
        .groupBy(F.to_date("transaction_dt").alias("d"), F.lpad(F.col("currency_code").cast("string"), 3, "0").alias("c"))
        .agg(F.count_distinct("account_number_from").alias("n"))
    )
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(approx[k] - n) <= tol, (k, approx[k], n)


def test_heavy_hitters_meet_guarantees(spark, tx):
    total = tx.count()
    exact = {r[0]: r[1] / total for r in tx.groupBy("account_number_from").count().collect()}
    got = {r[0]: r[1] for r in estimates.heavy_hitter_senders(tx).collect()}
    for acc, share in exact.items():
        if share >= 0.01:
            assert acc in got
    for acc, est in got.items():
        assert exact[acc] >= 0.005
        assert abs(est - exact[acc]) <= 0.001


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_amount_quantiles_ranks(spark, tx):
    rows = estimates.approx_amount_quantiles(tx).collect()
    settled = tx.where("status = 'done' AND amount > 0").select(
        F.lpad(F.col("currency_code").cast("string"), 3, "0").alias("c"), "amount"
    ).collect()
    by_c = {}
    for c, a in settled:
        by_c.setdefault(c, []).append(a)
    assert {r["currency_from"] for r in rows} == set(by_c)
    for r in rows:
        vals = by_c[r["currency_from"]]
        assert r["n"] == len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, r[name], p), (r["currency_from"], name)


def test_latency_quantiles_ranks(spark, tx):
    lat = estimates.settlement_latencies(tx).collect()
    by_c = {}
    for _, c, v in lat:
        by_c.setdefault(c, []).append(v)
    for r in estimates.settlement_latency_quantiles(tx).collect():
        vals = by_c[r["currency_from"]]
        assert r["operations"] == len(vals)
        for p, name in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            assert _rank_ok(vals, r[name], p)


def test_components_equal_union_find(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    edges = tx.where("status = 'done'").select("account_number_from", "account_number_to").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, r in comp.items():
        smallest[r] = min(smallest.get(r, n), n)
    expected = {n: smallest[comp[n]] for n in nodes}
    got = {r[0]: r[1] for r in estimates.transfer_network_components(tx).collect()}
    assert got == expected
    # A made-up chain, longer than any real one, converges too.
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "src long, dst long")
    from payvault.operators.components import connected_components

    assert {r[1] for r in connected_components(chain).collect()} == {1}
