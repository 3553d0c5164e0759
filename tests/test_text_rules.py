"""Text rules of payloads and countries, by hand-written cases made up for the tests."""

from pyspark.sql import functions as F
from payvault.functions.validation import as_rate, payload_map
from payvault.plans.reports import normalise_country


def test_numbers_in_payloads_keep_their_literal_text(spark):
    cases = {
        '{"a": 1.10, "b":1e3,"c":-5}': {"a": "1.10", "b": "1e3", "c": "-5"},
        '{"t":"12:30, 4","q":"say \\"5\\", 6","n":7}': {"t": "12:30, 4", "q": 'say "5", 6', "n": "7"},
        '{"n":1.50,"o":{"x":2},"z":null}': {"n": "1.50", "o": '{"x":2}', "z": None},
        "{}": {},
        '{"a":01}': None,
        '"7"': None,
    }
    long = '{"text":"' + '\\"1' * 200_000 + '","n":2.0}'
    rows = spark.createDataFrame([(t,) for t in [*cases, long]], "text string").select(payload_map("text").alias("m")).collect()
    assert [r.m for r in rows[:-1]] == list(cases.values())
    assert rows[-1].m["n"] == "2.0"


def test_a_rate_with_an_exponent_is_no_rate(spark):
    rows = spark.createDataFrame([('{"r":1e1}',), ('{"r":1.5}',)], "text string")
    assert [r.ok for r in rows.select(as_rate(payload_map("text")["r"]).isNotNull().alias("ok")).collect()] == [False, True]


def test_countries_are_lower_cased_letter_by_letter(spark):
    rows = spark.createDataFrame([(" İZMİR ",), ("ΛΑΟΣ",)], "country string")
    assert [r[0] for r in rows.select(normalise_country(F.col("country"))).collect()] == ["izmir", "λαοσ"]
