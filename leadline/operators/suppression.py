"""Suppression of leads that must not be contacted.

Every suppression source is reduced to a distinct key set first (an aggregate),
so joining it to the leads never multiplies rows.  ``flag_*`` functions add a
boolean per lead (left join to the distinct keys); :func:`suppress` removes the
leads found in any of several same-key sources with a single anti join, instead
of one shuffle per source.  Join strategy is left to adaptive execution, which
broadcasts a key set only when its measured size is below the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_literal
from ..functions.text import digits_only, last_chars, strip_whitespace
from ..functions.rules import CALL_NEVER_RETURN_LABEL, RETURN_LABEL


def key_set(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Distinct non-null, non-empty values of ``key``."""
    k = df.select(key.alias(name))
    return k.filter(F.col(name).isNotNull() & (F.col(name) != "")).distinct()


def blacklist_numbers(phone_lists: DataFrame, normalize_keys: bool = True) -> DataFrame:
    """Digits of every blacklist entry (``normalize_keys=False`` matches the raw text, as the
    notebook does after normalising only a copy)."""
    bl = phone_lists.filter(F.col("list_kind") == "blacklist")
    return key_set(bl, digits_only("telefone") if normalize_keys else F.col("telefone"), "phone")


def running_numbers(phone_lists: DataFrame) -> DataFrame:
    """Phones already loaded in dialer mailings; lock (``~``) and hidden (``.``) files ignored."""
    run = phone_lists.filter((F.col("list_kind") == "running")
                             & ~F.col("source_file").startswith(".")
                             & ~F.col("source_file").startswith("~"))
    no_float = F.regexp_replace("telefone", r"\.0$", "")
    return key_set(run, digits_only(no_float), "phone")


def digit_keys(df: DataFrame, column: str, name: str = "phone") -> DataFrame:
    return key_set(df, digits_only(column), name)


def flag(leads: DataFrame, keys: DataFrame, lead_key: str, flag_name: str,
         key_col: str | None = None) -> DataFrame:
    """Add ``flag_name``: whether the lead's key is among ``keys`` (false for a null key)."""
    key_col = key_col or keys.columns[0]
    marks = keys.select(F.col(key_col).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = leads.join(marks, leads[lead_key] == marks["_k"], "left")
    return joined.withColumn(flag_name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")


def suppress(leads: DataFrame, lead_key: str, sources: Sequence[DataFrame]) -> DataFrame:
    """Remove leads whose key occurs in any source (one anti join over the union)."""
    if not sources:
        return leads
    keys = None
    for s in sources:
        one = s.select(F.col(s.columns[0]).alias("_k"))
        keys = one if keys is None else keys.unionByName(one)
    keys = keys.filter(F.col("_k").isNotNull()).distinct()
    return leads.join(keys, leads[lead_key] == keys["_k"], "left_anti")


def call_totals(cap_counts: DataFrame) -> DataFrame:
    """Recent calls per phone digits, summed over outcomes."""
    return (cap_counts.groupBy(digits_only("phone_number").alias("phone"))
            .agg(F.sum("total_calls").alias("total_calls")))


def apply_call_cap(leads: DataFrame, cap_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Add ``total_calls`` (0 when never called) and ``over_limit`` (more than ``limit`` calls)."""
    totals = call_totals(cap_counts).withColumnRenamed("phone", "_cap_phone")
    joined = leads.join(totals, leads["phone"] == totals["_cap_phone"], "left").drop("_cap_phone")
    total = F.coalesce(F.col("total_calls"), F.lit(0)).cast("bigint")
    return joined.withColumn("total_calls", total).withColumn("over_limit", total > limit)


def over_cap_phones(cap_counts: DataFrame, limit: int = 10) -> DataFrame:
    return call_totals(cap_counts).filter(F.col("total_calls") > limit).select("phone")


def _allows(day: Column, as_of) -> Column:
    allows = ((F.datediff(date_literal(as_of), day) > F.col("retorno_em_dias"))
              & (F.col("status_retorno") == RETURN_LABEL))
    return F.coalesce(allows, F.lit(False))


def _cooldown_key_day(kind: str) -> tuple[Column, Column]:
    if kind == "olos":
        return last_chars(digits_only("phone"), 11), F.to_date(F.col("data_olos"), "dd/MM/yyyy")
    if kind == "blip":
        return digits_only("contact_id_trimmed"), F.col("data_blip")
    raise ValueError(kind)


def cooldown_rows(status: DataFrame, kind: str, as_of) -> DataFrame:
    """``(phone, _src, _allows)`` rows of a last-contact status table, for combined flag joins."""
    key, day = _cooldown_key_day(kind)
    return status.select(key.alias("phone"), F.lit(kind).alias("_src"), _allows(day, as_of).alias("_allows"))


def _eligibility(leads: DataFrame, status: DataFrame, kind: str, as_of) -> DataFrame:
    key, day = _cooldown_key_day(kind)
    per_key = status.select(key.alias("_ek"), _allows(day, as_of).alias("_allows"))
    agg = per_key.groupBy("_ek").agg(F.count(F.lit(1)).alias("_matched"),
                                     F.bool_and("_allows").alias("_all_allow"))
    joined = leads.join(agg, leads["phone"] == agg["_ek"], "left")
    return (joined.withColumn("matched_rows", F.coalesce(F.col("_matched"), F.lit(0)).cast("bigint"))
            .withColumn("eligible", F.coalesce(F.col("_all_allow"), F.lit(True)))
            .drop("_ek", "_matched", "_all_allow"))


def call_cooldown(leads: DataFrame, last_call: DataFrame, as_of) -> DataFrame:
    """Eligible when every matching last answered call's waiting period has passed and it may return."""
    return _eligibility(leads, last_call, "olos", as_of)


def chat_cooldown(leads: DataFrame, last_chat: DataFrame, as_of) -> DataFrame:
    """Eligible when every matching last conversation's waiting period has passed and it may return."""
    return _eligibility(leads, last_chat, "blip", as_of)


def never_return_keys(last_call: DataFrame, label: str = CALL_NEVER_RETURN_LABEL) -> DataFrame:
    """``email;phone`` keys of last answered calls marked never to return."""
    blocked = last_call.filter(F.col("status_retorno") == label)
    key = F.concat(F.lower(strip_whitespace("customer_id")), F.lit(";"), digits_only("phone"))
    return key_set(blocked, key, "copy")


def buyer_copy_keys(recent: DataFrame) -> DataFrame:
    return key_set(recent, F.concat(F.col("email"), F.lit(";"), F.col("celular")), "copy")


def buyer_phone_keys(recent: DataFrame) -> DataFrame:
    return key_set(recent, digits_only("celular"), "phone")


def never_return_chat_keys(last_chat: DataFrame, label: str = CALL_NEVER_RETURN_LABEL) -> DataFrame:
    """Phones of last conversations carrying ``label``.

    The cleaning script tests the call label, which the chat rules never emit,
    so by default nobody is removed; pass the chat label to apply the rule.
    """
    blocked = last_chat.filter(F.col("status_retorno") == label)
    return key_set(blocked, digits_only("contact_id_trimmed"), "phone")


def suppress_last_chat(leads: DataFrame, last_chat: DataFrame,
                       label: str = CALL_NEVER_RETURN_LABEL) -> DataFrame:
    return suppress(leads, "phone", [never_return_chat_keys(last_chat, label)])
