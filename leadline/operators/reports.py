"""Dialer reports: hourly attempts, answer rates, outcome shares and monthly outcomes.

Classifying list names is a regex chain, so it runs after a first aggregation
over the raw grouping columns: the rules see one row per distinct combination
instead of one per call.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.dates import month_label, ts_literal, weekday_pt, weekday_week_label
from ..functions.text import percent_half_even

REPORT_CAMPAIGNS = (1025, 1553, 1605, 1690, 1299)


def hourly_summary(calls: DataFrame, since: dt.date,
                   campaigns: Sequence[int] = REPORT_CAMPAIGNS) -> DataFrame:
    """Attempts and answered calls by list area, list type, campaign, list, outcome, day and hour."""
    recent = calls.filter(F.col("campaign_id").isin(list(campaigns))
                          & (F.col("start_agent_date") >= ts_literal(since)))
    raw_keys = ["campaign", "campaign_id", "tablename", "disposition_nivel_1", "data", "hour"]
    pre = (recent.withColumn("data", F.to_date("start_agent_date"))
           .withColumn("hour", F.hour("start_agent_date"))
           .groupBy(*raw_keys)
           .agg(F.count(F.lit(1)).alias("tentativas"),
                F.count_if(F.col("wrap_seconds") > 0).alias("atendidas")))
    classified = (pre.withColumn("area", R.list_area("tablename"))
                  .withColumn("base_type", R.list_type("campaign", "tablename")))
    keys = ["area", "base_type", "campaign_id", "tablename", "disposition_nivel_1", "data", "hour"]
    out = classified.groupBy(*keys).agg(F.sum("tentativas").alias("tentativas"),
                                        F.sum("atendidas").alias("atendidas"))
    return out.select("area", "base_type", "campaign_id", "tablename", "disposition_nivel_1",
                      "data", "hour", weekday_week_label("data").alias("day_week"),
                      F.col("tentativas").cast("bigint").alias("tentativas"),
                      F.col("atendidas").cast("bigint").alias("atendidas"))


def answer_rate(summary: DataFrame, keys: Sequence[str] = ("area", "base_type"),
                min_attempts: int | None = None) -> DataFrame:
    """Attempts, answered calls and ``tx`` (percent answered) per key; null keys are left out."""
    keys = list(keys)
    nonnull = summary
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    out = nonnull.groupBy(*keys).agg(F.sum("tentativas").cast("bigint").alias("tentativas"),
                                     F.sum("atendidas").cast("bigint").alias("atendidas"))
    if min_attempts is not None:
        out = out.filter(F.col("tentativas") > min_attempts)
    return out.withColumn("tx", percent_half_even("atendidas", "tentativas"))


def outcome_share(summary: DataFrame, day: dt.date) -> DataFrame:
    """For one day: answered calls per outcome, the day's total and each outcome's share."""
    per = (summary.filter((F.col("data") == F.lit(day)) & F.col("disposition_nivel_1").isNotNull())
           .groupBy("data", "disposition_nivel_1")
           .agg(F.sum("atendidas").cast("bigint").alias("quantidade")))
    # The day's total: one aggregate row per day, joined back on the day.
    total = per.groupBy("data").agg(F.sum("quantidade").cast("bigint").alias("total"))
    with_total = per.join(total, "data").drop("data")
    return with_total.select("disposition_nivel_1", "quantidade", "total",
                             percent_half_even("quantidade", "total").alias("representativada"))


def monthly_outcomes(calls: DataFrame, since: dt.date,
                     campaigns: Sequence[int] = REPORT_CAMPAIGNS) -> DataFrame:
    """Calls per outcome and ``MM/YYYY`` month with the month's total over all outcomes."""
    recent = calls.filter(F.col("campaign_id").isin(list(campaigns))
                          & (F.col("start_agent_date") >= ts_literal(since))
                          & F.col("disposition_nivel_1").isNotNull())
    counts = (recent.groupBy("disposition_nivel_1", month_label("start_agent_date").alias("data"))
              .agg(F.count(F.lit(1)).alias("quantidade")))
    total = F.sum("quantidade").over(Window.partitionBy("data")).cast("bigint")
    return counts.withColumn("total_mes", total)


def outcome_counts(calls: DataFrame, since: dt.date, grain: str = "month",
                   campaigns: Sequence[int] = REPORT_CAMPAIGNS) -> DataFrame:
    """Calls per outcome and call type, labelled ``MM/YYYY``.

    ``grain='timestamp'`` also groups by the raw start time, as the original
    export did (one row per instant); ``'month'`` groups by the month label only.
    """
    recent = calls.filter(F.col("campaign_id").isin(list(campaigns))
                          & (F.col("start_agent_date") >= ts_literal(since)))
    keys = [F.col("disposition_nivel_1"), F.col("call_type"), month_label("start_agent_date").alias("data")]
    if grain == "timestamp":
        keys.append(F.col("start_agent_date"))
    elif grain != "month":
        raise ValueError(f"unknown grain {grain!r}")
    return recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("quantidade"))


def weekday_hour_rate(summary: DataFrame) -> DataFrame:
    """Answer rate by Portuguese weekday and hour of day."""
    per = summary.withColumn("weekday", weekday_pt("data"))
    out = per.groupBy("weekday", "hour").agg(F.sum("tentativas").cast("bigint").alias("tentativas"),
                                             F.sum("atendidas").cast("bigint").alias("atendidas"))
    return out.withColumn("tx", percent_half_even("atendidas", "tentativas"))


def list_classification(calls: DataFrame) -> DataFrame:
    """Every (campaign, list name) pair with its call count, area and list type."""
    pairs = calls.groupBy("campaign", "tablename").agg(F.count(F.lit(1)).alias("call_count"))
    return pairs.select("campaign", "tablename", "call_count",
                        R.list_area("tablename").alias("area"),
                        R.list_type("campaign", "tablename").alias("base_type"))


def heavy_hitters(calls: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` dialed numbers with the most distinct calls (a top-k report)."""
    per = calls.groupBy("phone_number").agg(F.count_distinct("call_id").alias("calls"))
    top = per.orderBy(F.desc("calls"), F.asc_nulls_last("phone_number")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("calls"), F.asc_nulls_last("phone_number")))
    return top.select(rank.cast("int").alias("rank"), "phone_number", "calls")


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per ``call_id`` (repeated export rows are exact copies)."""
    return calls.dropDuplicates(["call_id"])


def campaign_monthly_reach(calls: DataFrame) -> DataFrame:
    """Per campaign and month: calls, distinct numbers, answered calls and answer rate."""
    d = distinct_calls(calls).withColumn("month", F.trunc(F.to_date("start_agent_date"), "month"))
    out = d.groupBy("campaign_id", "month").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("phone_number").alias("phones"),
        F.count_if(F.col("wrap_seconds") > 0).alias("answered"))
    return out.withColumn("answer_rate", F.col("answered") / F.col("calls"))
