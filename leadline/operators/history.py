"""Contact-history rules over dialer calls and chat tickets.

Per-phone top-k uses ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit``: each map task keeps at most ``k`` rows per phone before the
shuffle, so a placeholder number holding a large share of all calls cannot
overload one reducer.  "Latest row per key" is an aggregate of ``max(struct)``
with map-side partial aggregation, for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.dates import br_date_text, months_back, ts_literal
from ..functions.text import chat_contact_phone, digits_only, last_chars

BLOCK_CAMPAIGNS = (1025, 1553, 1605, 1690)
CAP_CAMPAIGNS = (1025, 1299, 1553, 1605)
CHAT_ROUTERS = ("secadativo", "secadativo2", "secadreceptivo")
HISTORY_MONTHS = 6
CAP_MONTHS = 2
BLOCK_DEPTH = 10
BLOCK_FAILURES = 7


def _since(as_of, months: int) -> Column:
    return ts_literal(months_back(as_of, months))


def recent_calls(calls: DataFrame, as_of, campaigns: Sequence[int] = BLOCK_CAMPAIGNS,
                 months: int = HISTORY_MONTHS, normalize_keys: bool = False) -> DataFrame:
    """Calls of the given campaigns started within ``months`` before ``as_of``.

    ``normalize_keys`` replaces the dialed number as stored by its last 11
    digits, so prefixed and formatted numbers of one person share a key.
    """
    out = calls.filter(F.col("campaign_id").isin(list(campaigns))
                       & (F.col("start_agent_date") >= _since(as_of, months)))
    if normalize_keys:
        out = out.withColumn("phone_number", last_chars(digits_only("phone_number"), 11))
    return out


def recent_tickets(tickets: DataFrame, as_of, routers: Sequence[str] = CHAT_ROUTERS,
                   months: int = HISTORY_MONTHS) -> DataFrame:
    """Tickets of the given routers (exact names) started within ``months`` before ``as_of``."""
    return (tickets.filter(F.col("ticket_router").isin(list(routers))
                           & (F.col("started_date") >= _since(as_of, months)))
            .withColumn("phone_number", last_chars("phonenumber_clean", 11)))


def last_n_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                   n: int, rank_col: str = "rn") -> DataFrame:
    """Rows ranked 1..n per key (1 = first in ``order``); ``order`` must be unique per key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Newest row per key by the ``order`` columns (descending), as one partial aggregate.

    Ordering columns must be non-null and unique per key; ``values`` are carried
    from the winning row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordered = [c for c in order]
    carried = [c for c in values if c not in ordered and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in ordered + carried])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ordered + carried])


def _block_list(events: DataFrame, ts: str, event_id: str, label: str,
                failure: str, refusal: str, last_col: str) -> DataFrame:
    top = last_n_per_key(events, "phone_number", [F.desc(ts), F.desc(event_id)], BLOCK_DEPTH)
    is_fail = F.coalesce(R.matches(label, failure), F.lit(False))
    is_refusal = F.coalesce(R.matches(label, refusal), F.lit(False))
    agg = top.groupBy("phone_number").agg(
        F.count_if(is_fail).alias("fail_count"),
        F.bool_or(is_refusal).alias("refused"),
        F.max(ts).alias(last_col))
    return agg.filter(F.col("refused") | (F.col("fail_count") >= BLOCK_FAILURES))


def dialer_block_list(calls: DataFrame, as_of, normalize_keys: bool = False) -> DataFrame:
    """Phones with a refusal, or at least seven failures, among their ten newest recent calls."""
    recent = recent_calls(calls, as_of, normalize_keys=normalize_keys).select(
        "phone_number", "call_id", "start_agent_date", "disposition_nivel_1")
    return _block_list(recent, "start_agent_date", "call_id", "disposition_nivel_1",
                       R.CALL_FAILURE, R.CALL_REFUSAL, "last_call_at")


def chat_block_list(tickets: DataFrame, as_of) -> DataFrame:
    """Chat phones with a refusal tag, or at least seven failure tags, among their ten newest tickets."""
    recent = recent_tickets(tickets, as_of).select(
        "phone_number", "ticket_id", "started_date", "tag")
    return _block_list(recent, "started_date", "ticket_id", "tag",
                       R.CHAT_FAILURE, R.CHAT_REFUSAL, "last_ticket_at")


def last_call_status(calls: DataFrame, as_of, normalize_keys: bool = False) -> DataFrame:
    """Newest answered recent call per dialed number, with cooldown days and return status."""
    answered = recent_calls(calls, as_of, normalize_keys=normalize_keys).filter(F.col("wrap_seconds") > 0)
    latest = latest_per_key(answered, "phone_number", ["start_agent_date", "call_id"],
                            ["customer_id", "disposition_nivel_1"])
    label = F.col("disposition_nivel_1")
    return latest.select(
        "phone_number",
        last_chars("phone_number", 11).alias("phone"),
        "customer_id",
        "disposition_nivel_1",
        br_date_text("start_agent_date").alias("data_olos"),
        R.call_cooldown_days(label).alias("retorno_em_dias"),
        R.call_return_status(label).alias("status_retorno"))


def last_chat_status(tickets: DataFrame, as_of, literal_rules: bool = True) -> DataFrame:
    """Newest recent conversation per contact of the messaging accounts, with its tag rules."""
    since = _since(as_of, HISTORY_MONTHS)
    recent = tickets.filter(R.matches("account_id", "secad")
                            & (F.col("attendance_started_at") >= since))
    latest = latest_per_key(recent, "contact_id", ["attendance_started_at", "ticket_id"], ["tags"])
    return chat_status_columns(latest, literal_rules)


def chat_status_columns(latest: DataFrame, literal_rules: bool = True) -> DataFrame:
    tags = F.col("tags")
    return latest.select(
        "contact_id",
        chat_contact_phone("contact_id").alias("contact_id_trimmed"),
        F.to_date("attendance_started_at").alias("data_blip"),
        "tags",
        R.chat_cooldown_days(tags, literal_rules).alias("retorno_em_dias"),
        R.chat_return_status(tags).alias("status_retorno"))


def call_cap_counts(calls: DataFrame, as_of, campaigns: Sequence[int] = CAP_CAMPAIGNS,
                    months: int = CAP_MONTHS, grain: str = "phone_outcome",
                    normalize_keys: bool = False) -> DataFrame:
    """Recent calls per (dialed number, outcome), the grain the call cap sums over.

    ``grain='phone'`` counts per number only, so a join to leads never
    multiplies them; ``normalize_keys`` keys on the last 11 digits instead of
    the number as stored.
    """
    recent = recent_calls(calls, as_of, campaigns, months, normalize_keys)
    keys = ["phone_number", "disposition_nivel_1"] if grain == "phone_outcome" else ["phone_number"]
    if grain not in ("phone_outcome", "phone"):
        raise ValueError(f"unknown grain {grain!r}")
    return recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_calls"))


def call_cap_by_phone(cap_counts: DataFrame) -> DataFrame:
    """Recent calls per phone digits, and how many rows the phone has in ``cap_counts``."""
    return (cap_counts.groupBy(digits_only("phone_number").alias("phone"))
            .agg(F.sum("total_calls").alias("total_calls"), F.count(F.lit(1)).alias("outcome_rows"))
            .filter("phone <> ''"))


def pivot_last_n(events: DataFrame, ts: str, event_id: str, label: str, end_ts: str,
                 n: int = BLOCK_DEPTH) -> DataFrame:
    """Per phone, labels and end times of its ``n`` newest events side by side."""
    top = last_n_per_key(events, "phone_number", [F.desc(ts), F.desc(event_id)], n)
    tags = [F.max(F.when(F.col("rn") == i, F.col(label))).alias(f"tag{i}") for i in range(1, n + 1)]
    ends = [F.max(F.when(F.col("rn") == i, F.col(end_ts))).alias(f"data_tag{i}")
            for i in range(1, n + 1)]
    return top.groupBy("phone_number").agg(*tags, *ends)


def recent_call_outcomes_pivot(calls: DataFrame, as_of) -> DataFrame:
    recent = recent_calls(calls, as_of).select(
        "phone_number", "call_id", "start_agent_date", "end_agent_date", "disposition_nivel_1")
    return pivot_last_n(recent, "start_agent_date", "call_id", "disposition_nivel_1",
                        "end_agent_date")


def recent_chat_tags_pivot(tickets: DataFrame, as_of) -> DataFrame:
    recent = recent_tickets(tickets, as_of).select(
        "phone_number", "ticket_id", "started_date", "closed_date", "tag")
    return pivot_last_n(recent, "started_date", "ticket_id", "tag", "closed_date")


def applicant_call_summary(calls: DataFrame, as_of, months: int = 1) -> DataFrame:
    """Per normalised phone: last month's calls of every campaign and the newest outcome."""
    recent = calls.filter(F.col("start_agent_date") >= _since(as_of, months)).select(
        last_chars(digits_only("phone_number"), 11).alias("telefone"),
        "call_id", "start_agent_date", "disposition_nivel_1")
    newest = F.max_by("disposition_nivel_1", F.struct("start_agent_date", "call_id"))
    out = recent.groupBy("telefone").agg(F.count(F.lit(1)).alias("qtd_call"),
                                         newest.alias("last_tab"))
    return out.select("telefone", "qtd_call", R.mark_do_not_contact("last_tab").alias("last_tab"))


def call_cooldown_rules(calls: DataFrame) -> DataFrame:
    """Every outcome label with its call count, waiting days and return status."""
    counts = calls.groupBy("disposition_nivel_1").agg(F.count(F.lit(1)).alias("call_count"))
    label = F.col("disposition_nivel_1")
    return counts.select("disposition_nivel_1", "call_count",
                         R.call_cooldown_days(label).alias("retorno_em_dias"),
                         R.call_return_status(label).alias("status_retorno"))


def chat_cooldown_rules(tickets: DataFrame) -> DataFrame:
    """Every tags value with its waiting days under both rule lists and its return status."""
    counts = tickets.groupBy("tags").agg(F.count(F.lit(1)).alias("ticket_count"))
    tags = F.col("tags")
    return counts.select("tags", "ticket_count",
                         R.chat_cooldown_days(tags, literal=True).alias("retorno_literal"),
                         R.chat_cooldown_days(tags, literal=False).alias("retorno_corrigido"),
                         R.chat_return_status(tags).alias("status_retorno"))
