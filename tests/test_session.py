"""Settings that the library makes for a session."""

import pyarrow as pa
import pytest

from payvault.llm.toxicity import ToxicityModel, drop_toxic
from payvault.session import TEXTS_PER_BATCH

KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def batch_setting(spark):
    before = spark.conf.get(KEY)
    yield
    spark.conf.set(KEY, before)


@pytest.mark.parametrize(("setting", "most"), [("10000", TEXTS_PER_BATCH), ("0", TEXTS_PER_BATCH), ("70", 70)])
def test_texts_reach_python_in_small_batches(spark, batch_setting, setting, most):
    spark.conf.set(KEY, setting)
    docs = spark.range(3000).selectExpr("id as doc_id", "'a plain text' as text").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    kept = drop_toxic(docs, ToxicityModel())
    assert kept.count() == 3000
    found = [row["n"] for row in docs.mapInArrow(sizes, "n long").collect()]
    assert max(found) == most and sum(found) == 3000
