"""Cross-source profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import leads as L
from ..operators import profiles as PF
from ..sources.tables import Tables
from .leads import _STD


def contact_history_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per normalised phone: calls, chats, purchases and their latest times."""
    t = Tables(spark, tables_dir)
    return PF.contact_history(t.dialer_calls, t.chat_tickets, t.purchases, t.buyers)


def best_hour_to_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each often-called phone, the hour with the best answer record."""
    return PF.best_hour(Tables(spark, tables_dir).dialer_calls)


def call_to_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each production purchase credited to the latest answered call in the 30 days before it."""
    t = Tables(spark, tables_dir)
    return PF.attribute_purchases(t.purchases, t.buyers, t.dialer_calls)


def attempts_until_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many phones answer at their first, second or n-th call."""
    return PF.attempts_until_answer(Tables(spark, tables_dir).dialer_calls)


def template_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message template: tickets, contacted phones and those that bought within 30 days."""
    t = Tables(spark, tables_dir)
    return PF.template_conversion(t.chat_tickets, t.purchases, t.buyers)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many standardised leads each source already knows, per list."""
    t = Tables(spark, tables_dir)
    leads = L.standardize_contacts(t.lead_sheets)
    return PF.audience_overlap(leads, t.buyers, t.applicants, t.subscribers, t.dialer_calls)


_KEY = "nullif(right(regexp_replace({c}, '[^0-9]', '', 'g'), 11), '')"

CONTACT_HISTORY_360_SQL = f"""
WITH c AS (SELECT {_KEY.format(c='phone_number')} AS phone, count(DISTINCT call_id) AS calls,
                  count(DISTINCT CASE WHEN wrap_seconds > 0 THEN call_id END) AS answered_calls,
                  max(start_agent_date) AS last_call_at FROM dialer_calls GROUP BY 1),
t AS (SELECT {_KEY.format(c='phonenumber_clean')} AS phone, count(DISTINCT ticket_id) AS chats,
             max(started_date) AS last_chat_at FROM chat_tickets GROUP BY 1),
p AS (SELECT {_KEY.format(c='b.celular')} AS phone, count(DISTINCT p.compraid) AS purchases,
             max(p.datahora) AS last_purchase_at
      FROM purchases p JOIN buyers b ON b.clienteid = p.clienteid GROUP BY 1),
k AS (SELECT phone FROM c UNION SELECT phone FROM t UNION SELECT phone FROM p)
SELECT k.phone, coalesce(c.calls, 0) AS calls, coalesce(c.answered_calls, 0) AS answered_calls,
       c.last_call_at, coalesce(t.chats, 0) AS chats, t.last_chat_at,
       coalesce(p.purchases, 0) AS purchases, p.last_purchase_at
FROM k LEFT JOIN c ON c.phone = k.phone LEFT JOIN t ON t.phone = k.phone LEFT JOIN p ON p.phone = k.phone
WHERE k.phone IS NOT NULL
"""

BEST_HOUR_TO_CALL_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS r FROM dialer_calls)
           WHERE r = 1),
h AS (SELECT {_KEY.format(c='phone_number')} AS phone, hour(start_agent_date) AS hour,
             count(*) AS hour_calls, count(*) FILTER (WHERE wrap_seconds > 0) AS hour_answered
      FROM d GROUP BY 1, 2),
r AS (SELECT *, sum(hour_calls) OVER (PARTITION BY phone) AS total_calls,
             row_number() OVER (PARTITION BY phone ORDER BY hour_answered / hour_calls DESC,
                                hour_calls DESC, hour ASC) AS rk FROM h WHERE phone IS NOT NULL)
SELECT phone, CAST(hour AS INTEGER) AS best_hour, hour_calls, hour_answered,
       CAST(total_calls AS BIGINT) AS total_calls
FROM r WHERE rk = 1 AND total_calls >= 5
"""

CALL_TO_PURCHASE_ATTRIBUTION_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS r FROM dialer_calls)
           WHERE r = 1 AND wrap_seconds > 0),
c AS (SELECT call_id, campaign_id, start_agent_date, {_KEY.format(c='phone_number')} AS phone FROM d),
p AS (SELECT p.compraid, p.datahora, {_KEY.format(c='b.celular')} AS phone
      FROM purchases p JOIN buyers b ON b.clienteid = p.clienteid WHERE p.ambiente = 'P'),
m AS (SELECT p.compraid, p.datahora, c.call_id, c.campaign_id, c.start_agent_date,
             row_number() OVER (PARTITION BY p.compraid ORDER BY c.start_agent_date DESC, c.call_id DESC) AS rk
      FROM p JOIN c ON c.phone = p.phone
      WHERE c.start_agent_date >= p.datahora - INTERVAL 30 DAY AND c.start_agent_date < p.datahora)
SELECT compraid, call_id, campaign_id,
       CAST(floor(epoch(datahora - start_agent_date) / 86400) AS INTEGER) AS days_before
FROM m WHERE rk = 1
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH {_STD},
kb AS (SELECT DISTINCT {_KEY.format(c='celular')} AS phone FROM buyers),
ka AS (SELECT DISTINCT {_KEY.format(c='phone')} AS phone FROM applicants),
ks AS (SELECT DISTINCT {_KEY.format(c='ddd || phone')} AS phone FROM subscribers),
kc AS (SELECT DISTINCT {_KEY.format(c='phone_number')} AS phone FROM dialer_calls)
SELECT list_type, count(*) AS leads,
  count(*) FILTER (WHERE phone IN (SELECT phone FROM kb WHERE phone IS NOT NULL)) AS in_buyers,
  count(*) FILTER (WHERE phone IN (SELECT phone FROM ka WHERE phone IS NOT NULL)) AS in_applicants,
  count(*) FILTER (WHERE phone IN (SELECT phone FROM ks WHERE phone IS NOT NULL)) AS in_subscribers,
  count(*) FILTER (WHERE phone IN (SELECT phone FROM kc WHERE phone IS NOT NULL)) AS in_calls
FROM std GROUP BY list_type
"""
