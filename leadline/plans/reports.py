"""Dialer report jobs: hourly summary, answer rates, outcome shares, monthly outcomes, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as RP
from ..sources.tables import Tables

DIALER_REPORT_SINCE = dt.date(2026, 5, 1)
OUTCOME_REPORT_SINCE = dt.date(2025, 4, 1)
OUTCOME_SHARE_DAY = dt.date(2026, 5, 13)


def _summary(spark, tables_dir, since=DIALER_REPORT_SINCE):
    return RP.hourly_summary(Tables(spark, tables_dir).dialer_calls, since)


def dialer_hourly_summary(spark: SparkSession, tables_dir: str,
                          since: dt.date = DIALER_REPORT_SINCE) -> DataFrame:
    """Attempts and answered calls by list area and type, campaign, list, outcome, day and hour."""
    return _summary(spark, tables_dir, since)


def dialer_answer_rate(spark: SparkSession, tables_dir: str,
                       since: dt.date = DIALER_REPORT_SINCE) -> DataFrame:
    """Answer rate by list area and list type."""
    return RP.answer_rate(_summary(spark, tables_dir, since))


def dialer_outcome_share(spark: SparkSession, tables_dir: str,
                         day: dt.date = OUTCOME_SHARE_DAY) -> DataFrame:
    """Answered calls per outcome on one day and each outcome's share."""
    return RP.outcome_share(_summary(spark, tables_dir), day)


def monthly_outcome_report(spark: SparkSession, tables_dir: str,
                           since: dt.date = OUTCOME_REPORT_SINCE) -> DataFrame:
    """Monthly outcome counts with each month's total."""
    return RP.monthly_outcomes(Tables(spark, tables_dir).dialer_calls, since)


def answer_rate_by_weekday_hour(spark: SparkSession, tables_dir: str,
                                since: dt.date = DIALER_REPORT_SINCE) -> DataFrame:
    """Answer rate by Portuguese weekday and hour of day."""
    return RP.weekday_hour_rate(_summary(spark, tables_dir, since))


def list_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area and list type of every campaign and mailing-list name."""
    return RP.list_classification(Tables(spark, tables_dir).dialer_calls)


def heavy_hitter_phones(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The dialed numbers with the most distinct calls."""
    return RP.heavy_hitters(Tables(spark, tables_dir).dialer_calls, n)


def campaign_monthly_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, distinct numbers, answered calls and answer rate per campaign and month."""
    return RP.campaign_monthly_reach(Tables(spark, tables_dir).dialer_calls)


MONTHLY_OUTCOME_REPORT_SQL = """
WITH a AS (SELECT disposition_nivel_1, strftime(start_agent_date, '%m/%Y') AS data, count(*) AS quantidade
           FROM dialer_calls
           WHERE campaign_id IN (1025, 1553, 1605, 1690, 1299)
             AND start_agent_date >= TIMESTAMP '2025-04-01 00:00:00'
             AND disposition_nivel_1 IS NOT NULL
           GROUP BY 1, 2)
SELECT *, CAST(sum(quantidade) OVER (PARTITION BY data) AS BIGINT) AS total_mes FROM a
"""

HEAVY_HITTER_PHONES_SQL = """
WITH p AS (SELECT phone_number, count(DISTINCT call_id) AS calls FROM dialer_calls GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY calls DESC, phone_number ASC NULLS LAST) AS INTEGER) AS rank,
         phone_number, calls FROM p) WHERE rank <= 20
"""

CAMPAIGN_MONTHLY_REACH_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS r FROM dialer_calls)
           WHERE r = 1)
SELECT campaign_id, CAST(date_trunc('month', start_agent_date) AS DATE) AS month, count(*) AS calls,
       count(DISTINCT phone_number) AS phones, count(*) FILTER (WHERE wrap_seconds > 0) AS answered,
       count(*) FILTER (WHERE wrap_seconds > 0) / count(*) AS answer_rate
FROM d GROUP BY 1, 2
"""
