"""Reports stay exact when one sender holds a third of all rows."""

import datetime as dt
import random

import pytest

from payvault.plans import estimates

HOT = 9_999_999


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001, tmp_path_factory):
    """Made-up staged transactions: a third of the rows come from one sender, in bursts."""
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    rid = 0
    for op in range(3000):
        hot = op % 3 == 0
        sender = HOT if hot else rnd.randint(1, 400)
        start = base + dt.timedelta(seconds=(op * 7 if hot else rnd.randint(0, 20 * 86400)))
        code = rnd.choice([420, 433, 447, 452])
        for k, status in enumerate(["queued", "in_progress", rnd.choice(["done", "done", "blocked"])]):
            rid += 1
            rows.append((rid, f"00000000-0000-4000-8000-{op:012d}", sender, rnd.randint(1, 50), code, "kestmark",
                         status, "sbp_incoming", rnd.randint(-50, 5000), start + dt.timedelta(seconds=12 * k)))
    out = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(
        rows,
        "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, "
        "country string, status string, transaction_type string, amount long, transaction_dt timestamp",
    ).repartition(4).write.parquet(f"{out}/stg_transactions.parquet")
    spark.read.parquet(f"{sf001}/stg_currencies.parquet").write.parquet(f"{out}/stg_currencies.parquet")
    return out


def test_hot_sender_is_the_heavy_hitter(spark, skewed_dir):
    tx = spark.read.parquet(f"{skewed_dir}/stg_transactions.parquet")
    got = {r[0]: r[1] for r in estimates.heavy_hitter_senders(tx).collect()}
    assert abs(got[HOT] - 1 / 3) <= 0.001
