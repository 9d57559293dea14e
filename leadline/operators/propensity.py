"""Answer propensity: which dialer calls are likely to be answered.

Features are answer rates learned from the training calls per phone, hour and
optionally weekday, campaign, list name and call type, each smoothed towards
the overall rate.  Two ways to combine them:

* ``naive_bayes`` (default): the prior log-odds plus each feature's log-odds
  lift, in one pass (two aggregates and two joins, no iterations).
* ``logistic``: a Spark ML logistic regression over the encoded features, with
  leave-one-out rates on the training rows so no call sees its own label.

The outcome label of the scored call itself is never used, because it is only
known after the call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ts_literal
from ..functions.text import digits_only, last_chars
from . import reports as RP

CATEGORICAL = ["phone", "hour", "weekday", "campaign_id", "tablename", "call_type"]
NAIVE_BAYES_FEATURES = ["phone", "hour"]
SMOOTHING = 20.0


def call_features(calls: DataFrame) -> DataFrame:
    d = RP.distinct_calls(calls)
    return d.select(
        "call_id", "start_agent_date",
        F.when(F.col("wrap_seconds") > 0, 1.0).otherwise(0.0).alias("label"),
        last_chars(digits_only("phone_number"), 11).alias("phone"),
        F.hour("start_agent_date").alias("hour"), F.weekday("start_agent_date").alias("weekday"),
        "campaign_id", "tablename", "call_type")


def _encode(train: DataFrame, score: DataFrame, prior: float,
            features=tuple(CATEGORICAL)) -> tuple[DataFrame, DataFrame]:
    for f in features:
        stats = train.groupBy(f).agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
        stats = stats.withColumnRenamed(f, "_k")
        col = f"r_{f}"

        def join(df, loo):
            j = df.join(stats, df[f].eqNullSafe(stats["_k"]), "left")
            s = F.coalesce(F.col("_s"), F.lit(0.0)) - (F.col("label") if loo else F.lit(0.0))
            n = F.coalesce(F.col("_n"), F.lit(0)) - (F.lit(1) if loo else F.lit(0))
            rate = (s + F.lit(prior * SMOOTHING)) / (n + F.lit(SMOOTHING))
            p = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
            j = j.withColumn(col, F.log(p / (F.lit(1.0) - p)))
            if f == "phone":
                j = j.withColumn("phone_calls", F.log1p(n.cast("double")))
            return j.drop("_k", "_s", "_n")

        train, score = join(train, True), join(score, False)
    return train, score


def _naive_bayes(train: DataFrame, score: DataFrame, features) -> DataFrame:
    # The training prior is one number, learned like any model parameter.
    positives, n = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    prior = F.lit(float(positives or 0.0) / n if n else 0.5)
    out = score
    logit_prior = F.log(prior / (F.lit(1.0) - prior))
    total = logit_prior
    for f in features:
        per = train.groupBy(f).agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
        per = per.withColumnRenamed(f, f"_k_{f}")
        out = out.join(per, out[f].eqNullSafe(per[f"_k_{f}"]), "left")
        rate = ((F.coalesce(F.col("_s"), F.lit(0.0)) + prior * SMOOTHING)
                / (F.coalesce(F.col("_n"), F.lit(0)) + F.lit(SMOOTHING)))
        p = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
        out = out.withColumn(f"_lift_{f}", F.log(p / (F.lit(1.0) - p)) - logit_prior).drop(
            f"_k_{f}", "_s", "_n")
        total = total + F.col(f"_lift_{f}")
    return out.select("call_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).alias("score"))


def answer_propensity(calls: DataFrame, cutoff: dt.date, method: str = "naive_bayes",
                      features=None) -> DataFrame:
    """Train on calls before ``cutoff``; return ``call_id, score`` for every call from it on."""
    start = ts_literal(cutoff)
    train = call_features(calls.filter(F.col("start_agent_date") < start))
    score = call_features(calls.filter(F.col("start_agent_date") >= start))
    if method == "naive_bayes":
        return _naive_bayes(train, score, list(features or NAIVE_BAYES_FEATURES))
    if method != "logistic":
        raise ValueError(f"unknown method {method!r}")
    features = list(features or CATEGORICAL)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    train, score = _encode(train, score, float(prior), features)
    inputs = [f"r_{f}" for f in features] + (["phone_calls"] if "phone" in features else [])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(maxIter=25, tol=1e-4, regParam=0.01, featuresCol="features",
                               labelCol="label").fit(assembler.transform(train))
    scored = model.transform(assembler.transform(score))
    return scored.select("call_id", vector_to_array("probability")[1].alias("score"))
