"""Learned and extrapolated views: chargeback risk scores and next-day turnover forecasts.

Both run on Spark: the risk model is a Spark ML pipeline (distributed
feature indexing and L-BFGS logistic regression), the forecast a per-
currency least-squares line computed from sums, so neither collects facts
to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.keys import currency_code3
from payvault.functions.temporal import utc_date
from payvault.model import STATUS_CHARGEBACK, STATUS_DONE
from payvault.plans.mart import global_metrics
from payvault.plans.reports import normalise_country
from payvault.session import run_dir, stored, use_utc
from payvault.sources.tables import read_table

CATEGORICAL = ["currency_from", "transaction_type"]
NUMERIC = ["log_amount", "hour", "weekday"]


def settled_operations(transactions: DataFrame) -> DataFrame:
    """One row per operation with a done row: features of its first done row and its label.

    label is 1 when the operation has a chargeback row at any time.
    """
    first_done = F.min(
        F.when(
            F.col("status") == F.lit(STATUS_DONE),
            F.struct(
                "transaction_dt",
                currency_code3("currency_code").alias("currency_from"),
                "transaction_type",
                normalise_country("country").alias("country_key"),
                "amount",
            ),
        )
    ).alias("d")
    per_op = transactions.where(F.col("status").isin(STATUS_DONE, STATUS_CHARGEBACK)).groupBy("operation_id").agg(
        first_done, F.max((F.col("status") == F.lit(STATUS_CHARGEBACK)).cast("double")).alias("label")
    )
    return per_op.where(F.col("d").isNotNull()).select(
        "operation_id",
        utc_date("d.transaction_dt").alias("settled_date"),
        "d.currency_from",
        "d.transaction_type",
        "d.country_key",
        F.col("d.amount").alias("amount"),
        F.log1p(F.abs(F.col("d.amount").cast("double"))).alias("log_amount"),
        F.hour("d.transaction_dt").cast("double").alias("hour"),
        F.dayofweek("d.transaction_dt").cast("double").alias("weekday"),
        "label",
    )


def risk_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    # Countries are free text: hashing them needs no list of all values on the driver.
    country = FeatureHasher(inputCols=["country_key"], outputCol="country_v", numFeatures=1024)
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["country_v"] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, country, vec, lr])


def _weighted(ops: DataFrame) -> DataFrame:
    """Balance the rare positive class: each class carries half the total weight."""
    rate = ops.agg(F.avg("label")).collect()[0][0] or 0.0
    if rate in (0.0, 1.0):
        return ops.withColumn("weight", F.lit(1.0))
    return ops.withColumn("weight", F.when(F.col("label") == 1, 0.5 / rate).otherwise(0.5 / (1 - rate)))


def train_risk_model(training_ops: DataFrame) -> PipelineModel:
    return risk_pipeline().fit(_weighted(training_ops))


def score(model: PipelineModel, ops: DataFrame) -> DataFrame:
    scored = model.transform(ops.withColumn("weight", F.lit(1.0)))
    return scored.select(
        "operation_id",
        "settled_date",
        "currency_from",
        "transaction_type",
        "amount",
        vector_to_array("probability")[1].alias("risk_score"),
        "label",
    )


def chargeback_risk(transactions: DataFrame, score_days: int = 7) -> DataFrame:
    """Train on operations settled before the last ``score_days`` days, score the rest.

    Returns one row per operation settled in the scoring window with its
    risk score (probability of a chargeback) and the label known so far.
    """
    # Written once, as training and scoring read it many times.
    ops = stored(settled_operations(transactions), run_dir(transactions.sparkSession, "settled_operations"))
    last = ops.agg(F.max("settled_date")).collect()[0][0]
    if last is None:
        return score_schema_empty(ops)
    cutoff = last - dt.timedelta(days=score_days - 1)
    train = ops.where(F.col("settled_date") < F.lit(cutoff))
    new = ops.where(F.col("settled_date") >= F.lit(cutoff))
    if train.limit(1).count() == 0:
        return score_schema_empty(ops)
    return score(train_risk_model(train), new)


def score_schema_empty(ops: DataFrame) -> DataFrame:
    return ops.select(
        "operation_id", "settled_date", "currency_from", "transaction_type", "amount",
        F.lit(0.0).alias("risk_score"), "label",
    ).limit(0)


def chargeback_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return chargeback_risk(read_table(spark, data_dir, "stg_transactions"))


def trend_forecast(mart: DataFrame, window_days: int = 14) -> DataFrame:
    """Next-day converted turnover per currency from a least-squares line over its last days.

    For each currency, the mart rows of the ``window_days`` days up to its
    last day give the line y = a + b x (x in days); the forecast is the line
    at the next day, never below zero.  With fewer than three points the
    forecast is their mean.  Sums per currency are all it needs.
    """
    x = F.unix_date("date_update").cast("double")
    last = mart.groupBy("currency_from").agg(F.max("date_update").alias("last_day"))
    hist = mart.join(last, "currency_from").where(
        F.col("date_update") > F.date_sub("last_day", window_days)
    )
    y = F.col("amount_total").cast("double")
    s = hist.groupBy("currency_from", "last_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    nxt = F.date_add("last_day", 1)
    line = intercept + slope * F.unix_date(nxt).cast("double")
    mean = F.col("sy") / F.col("n")
    use_line = (F.col("n") >= 3) & (denom != 0)
    value = F.when(use_line, line).otherwise(mean)
    return s.select(
        "currency_from",
        nxt.alias("forecast_date"),
        F.greatest(F.round(value, 0), F.lit(0.0)).cast("long").alias("forecast_amount_420"),
        F.col("n").cast("int").alias("history_days"),
        F.when(use_line, F.lit("linear_trend")).otherwise(F.lit("mean")).alias("method"),
    )


def turnover_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return trend_forecast(global_metrics(read_table(spark, data_dir, "stg_transactions"), read_table(spark, data_dir, "stg_currencies")))
