"""Approximate aggregates for dashboards over the whole call history.

``approx_count_distinct`` is a HyperLogLog++ sketch and ``percentile_approx``
a Greenwald-Khanna summary; both merge partial states map-side, so memory per
group stays fixed however many calls a campaign has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1 % keeps every
# estimate well inside a 5 % error bound.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_phones(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null dialed numbers per campaign."""
    return calls.groupBy("campaign_id").agg(
        F.approx_count_distinct("phone_number", rsd).cast("double").alias("est_phones"))


def approx_wrap_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile wrap-up seconds of answered calls per campaign."""
    answered = calls.filter(F.col("wrap_seconds") > 0)
    q = F.percentile_approx("wrap_seconds", [0.5, 0.9, 0.99], accuracy)
    out = answered.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_answered"), q.alias("_q"))
    return out.select("campaign_id", "n_answered",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
