import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from payvault.plans import learning, mart


def _made_up_operations(spark, n=4000, seed=7):
    """Made-up settled operations where c2b_partner_outgoing is mostly charged back."""
    rnd = random.Random(seed)
    types = ["sbp_incoming", "transfer_outgoing", "c2b_partner_outgoing"]
    rows = []
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    for i in range(n):
        t = types[i % 3]
        when = base + dt.timedelta(minutes=13 * i)
        op = f"00000000-0000-4000-8000-{i:012d}"
        rows.append((i * 3, op, 1, 2, 420, "x", "done", t, 100 + i % 50, when))
        risky = rnd.random() < (0.6 if t == "c2b_partner_outgoing" else 0.02)
        if risky:
            rows.append((i * 3 + 1, op, 1, 2, 420, "x", "chargeback", t, 100 + i % 50, when + dt.timedelta(days=1)))
    return spark.createDataFrame(
        rows,
        "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, "
        "country string, status string, transaction_type string, amount long, transaction_dt timestamp",
    )


def test_risk_model_separates_held_out_operations(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = learning.chargeback_risk(_made_up_operations(spark), score_days=10)
    assert scored.count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(scored)
    assert auc > 0.8
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0


def test_risk_model_scores_every_new_operation(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/stg_transactions.parquet")
    scored = learning.chargeback_risk(tx)
    ops = learning.settled_operations(tx)
    last = ops.agg(F.max("settled_date")).collect()[0][0]
    expected = ops.where(F.col("settled_date") >= F.lit(last - dt.timedelta(days=6))).count()
    assert scored.count() == expected


def test_forecast_equals_least_squares(spark, sf01):
    tx = spark.read.parquet(f"{sf01}/stg_transactions.parquet")
    cur = spark.read.parquet(f"{sf01}/stg_currencies.parquet")
    m = mart.global_metrics(tx, cur).cache()
    got = {r["currency_from"]: r for r in learning.trend_forecast(m).collect()}
    rows = m.select("currency_from", "date_update", "amount_total").collect()
    by_c = {}
    for c, d, y in rows:
        by_c.setdefault(c, []).append((d, y))
    for c, pts in by_c.items():
        last = max(d for d, _ in pts)
        pts = [(d, y) for d, y in pts if d > last - dt.timedelta(days=14)]
        xs = np.array([(d - dt.date(1970, 1, 1)).days for d, _ in pts], dtype=float)
        ys = np.array([y for _, y in pts], dtype=float)
        if len(pts) >= 3:
            b, a = np.polyfit(xs, ys, 1)
            want = max(round(a + b * (xs.max() + 1)), 0)
        else:
            want = max(round(ys.mean()), 0)
        assert abs(got[c]["forecast_amount_420"] - want) <= 1, c
        assert got[c]["forecast_date"] == last + dt.timedelta(days=1)
