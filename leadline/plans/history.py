"""Contact-history jobs: block lists, last contact status, call caps, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..sources.tables import Tables
from . import AS_OF


def dialer_block_list(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Phones the dialer must stop calling."""
    return H.dialer_block_list(Tables(spark, tables_dir).dialer_calls, as_of)


def chat_block_list(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Phones messaging must stop contacting."""
    return H.chat_block_list(Tables(spark, tables_dir).chat_tickets, as_of)


def last_call_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Newest answered call per dialed number with its cooldown and return status."""
    return H.last_call_status(Tables(spark, tables_dir).dialer_calls, as_of)


def last_chat_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Newest conversation per chat contact with its cooldown and return status."""
    return H.last_chat_status(Tables(spark, tables_dir).chat_tickets, as_of)


def call_cap_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Recent call counts per dialed number and outcome."""
    return H.call_cap_counts(Tables(spark, tables_dir).dialer_calls, as_of)


def call_cap_by_phone(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Recent calls per phone whatever their outcome, the count that the call cap limits."""
    return H.call_cap_by_phone(H.call_cap_counts(Tables(spark, tables_dir).dialer_calls, as_of))


def recent_call_outcomes_pivot(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Outcomes and end times of each phone's ten newest recent calls, side by side."""
    return H.recent_call_outcomes_pivot(Tables(spark, tables_dir).dialer_calls, as_of)


def recent_chat_tags_pivot(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Tags and close times of each chat phone's ten newest recent tickets."""
    return H.recent_chat_tags_pivot(Tables(spark, tables_dir).chat_tickets, as_of)


def applicant_call_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Last month's call count and newest outcome per normalised phone."""
    return H.applicant_call_summary(Tables(spark, tables_dir).dialer_calls, as_of)


def call_cooldown_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every call outcome label against the cooldown rules."""
    return H.call_cooldown_rules(Tables(spark, tables_dir).dialer_calls)


def chat_cooldown_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every chat tags value against both chat rule lists."""
    return H.chat_cooldown_rules(Tables(spark, tables_dir).chat_tickets)


_RECENT_CALLS = """
    SELECT *, row_number() OVER (PARTITION BY phone_number
                                 ORDER BY start_agent_date DESC, call_id DESC) AS rn
    FROM dialer_calls
    WHERE campaign_id IN (1025, 1553, 1605, 1690)
      AND start_agent_date >= TIMESTAMP '2026-01-01 00:00:00'
"""
_RECENT_TICKETS = """
    SELECT *, right(phonenumber_clean, 11) AS phone_number,
           row_number() OVER (PARTITION BY right(phonenumber_clean, 11)
                              ORDER BY started_date DESC, ticket_id DESC) AS rn
    FROM chat_tickets
    WHERE ticket_router IN ('secadativo', 'secadativo2', 'secadreceptivo')
      AND started_date >= TIMESTAMP '2026-01-01 00:00:00'
"""

DIALER_BLOCK_LIST_SQL = f"""
WITH top AS (SELECT * FROM ({_RECENT_CALLS}) WHERE rn <= 10)
SELECT phone_number,
       count(*) FILTER (WHERE coalesce(regexp_matches(disposition_nivel_1,
            'BadNumber|Badline_qtd|CancelDial|NoAnswer', 'i'), false)) AS fail_count,
       bool_or(coalesce(regexp_matches(disposition_nivel_1,
            'acionar|improdutivo caixa postal nao atende|hsm|afinidade|desconhece|improdutivo numero errado|recusa',
            'i'), false)) AS refused,
       max(start_agent_date) AS last_call_at
FROM top GROUP BY phone_number
HAVING bool_or(coalesce(regexp_matches(disposition_nivel_1,
            'acionar|improdutivo caixa postal nao atende|hsm|afinidade|desconhece|improdutivo numero errado|recusa',
            'i'), false))
    OR count(*) FILTER (WHERE coalesce(regexp_matches(disposition_nivel_1,
            'BadNumber|Badline_qtd|CancelDial|NoAnswer', 'i'), false)) >= 7
"""

CHAT_BLOCK_LIST_SQL = f"""
WITH top AS (SELECT * FROM ({_RECENT_TICKETS}) WHERE rn <= 10),
flags AS (
  SELECT phone_number, started_date,
         coalesce(regexp_matches(tag, 'automatica|relacionado|cae', 'i'), false) AS is_fail,
         coalesce(regexp_matches(tag, 'recusa|acionar|interesse|errado', 'i'), false) AS is_refusal
  FROM top)
SELECT phone_number, count(*) FILTER (WHERE is_fail) AS fail_count, bool_or(is_refusal) AS refused,
       max(started_date) AS last_ticket_at
FROM flags GROUP BY phone_number
HAVING bool_or(is_refusal) OR count(*) FILTER (WHERE is_fail) >= 7
"""


CALL_CAP_COUNTS_SQL = """
SELECT phone_number, disposition_nivel_1, count(*) AS total_calls
FROM dialer_calls
WHERE campaign_id IN (1025, 1299, 1553, 1605)
  AND start_agent_date >= TIMESTAMP '2026-05-01 00:00:00'
GROUP BY phone_number, disposition_nivel_1
"""

_PIVOT_COLS = ",\n       ".join(
    [f"max(CASE WHEN rn = {i} THEN {{label}} END) AS tag{i}" for i in range(1, 11)]
    + [f"max(CASE WHEN rn = {i} THEN {{end}} END) AS data_tag{i}" for i in range(1, 11)])

RECENT_CALL_OUTCOMES_PIVOT_SQL = f"""
SELECT phone_number,
       {_PIVOT_COLS.format(label='disposition_nivel_1', end='end_agent_date')}
FROM ({_RECENT_CALLS}) WHERE rn <= 10 GROUP BY phone_number
"""

RECENT_CHAT_TAGS_PIVOT_SQL = f"""
SELECT phone_number,
       {_PIVOT_COLS.format(label='tag', end='closed_date')}
FROM ({_RECENT_TICKETS}) WHERE rn <= 10 GROUP BY phone_number
"""

APPLICANT_CALL_SUMMARY_SQL = """
WITH c AS (
  SELECT right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 11) AS telefone, *
  FROM dialer_calls WHERE start_agent_date >= TIMESTAMP '2026-06-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY telefone
                                   ORDER BY start_agent_date DESC, call_id DESC) AS rn FROM c),
n AS (SELECT telefone, count(*) AS qtd_call FROM c GROUP BY telefone)
SELECT n.telefone, n.qtd_call,
       CASE WHEN regexp_matches(r.disposition_nivel_1,
            'matricula|recusa|nao acionar|sem interesse|inadimplente|ja e aluno|telefone incorreto|sem afinidade', 'i')
            THEN 'Não_acionar' ELSE r.disposition_nivel_1 END AS last_tab
FROM n JOIN r ON n.telefone IS NOT DISTINCT FROM r.telefone AND r.rn = 1
"""
