"""Lead-cleaning jobs: standardisation, profiling, suppression flags, batches and layouts."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.text import fold_accents, is_mobile
from ..operators import batching as B
from ..operators import history as H
from ..operators import layouts as LY
from ..operators import leads as L
from ..operators import purchases as P
from ..operators import suppression as S
from ..session import saved_table
from ..sources import files as FS
from ..sources.publishing import publication
from ..sources.tables import TABLE_COLUMNS as _TC
from ..sources.tables import Tables
from . import AS_OF
from .presets import NOTEBOOK, SCRIPT, CleaningPreset
from .history import CALL_CAP_COUNTS_SQL as _CAP
from .history import CHAT_BLOCK_LIST_SQL as _CBL
from .history import DIALER_BLOCK_LIST_SQL as _DBL

BATCH_ROWS = 500
CALL_LIMIT = 10
CLEAN_AREA, CLEAN_TYPE = "Enfermagem", "Inativo"
NURSING_PROGRAMS = ("PROENF-URG", "PROENF/APS", "PROENF/SMN", "PROENF/TI")
FLAG_AREA, FLAG_TYPE = "Fisioterapia", "Inativo"


def _standardized(t: Tables) -> DataFrame:
    return L.standardize_contacts(t.lead_sheets)


def standardize_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised leads with a valid mobile, one per list type and phone."""
    return _standardized(Tables(spark, tables_dir))


def profile_contact_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, nulls, blanks and duplicates of the delivered ``copy`` key per list."""
    return L.profile_key(Tables(spark, tables_dir).lead_sheets, "copy", ["list_type"])


def dedup_sorted_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per delivered ``copy`` in key order, numbered within each list."""
    leads = Tables(spark, tables_dir).lead_sheets
    kept = L.first_per_key(leads, ["list_type", "copy"], ["row_id"], ["row_id"])
    numbered = B.number_rows(kept, L.delivered_copy_order(), ["list_type"], "rn", None)
    return numbered.select("list_type", "row_id", "copy", "rn")


def duplicate_lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead rows repeating an earlier row's content under a new row id."""
    return L.duplicate_rows(Tables(spark, tables_dir).lead_sheets, "row_id")


def filter_segment(spark: SparkSession, tables_dir: str, area: str = CLEAN_AREA,
                   list_type: str = CLEAN_TYPE) -> DataFrame:
    """Lapsed leads of one professional area and list type (case-insensitive names)."""
    leads = Tables(spark, tables_dir).lead_sheets.filter(F.col("list_type") == "inativa")
    return L.filter_segment(leads, area=area, list_type=list_type).select("row_id")


def running_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phones already loaded in dialer mailings."""
    return S.running_numbers(Tables(spark, tables_dir).phone_lists)


def suppress_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised leads flagged when their phone is blacklisted."""
    t = Tables(spark, tables_dir)
    flagged = S.flag(_standardized(t), S.blacklist_numbers(t.phone_lists), "phone", "in_blacklist")
    return flagged.select("row_id", "phone", "in_blacklist")


def suppress_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised leads flagged when their phone is already in a dialer mailing."""
    t = Tables(spark, tables_dir)
    flagged = S.flag(_standardized(t), S.running_numbers(t.phone_lists), "phone", "running")
    return flagged.select("row_id", "phone", "running")


def _recent_purchases(t: Tables, as_of) -> DataFrame:
    """Recent purchases as the suppression rules need them (buyers only, no allocated values)."""
    return P.recent_purchases(t.purchases, t.purchase_items, t.product_catalog, t.buyers, as_of,
                              with_values=False)


def suppress_recent_buyers(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Standardised leads flagged as recent buyers by e-mail;phone and by phone alone."""
    t = Tables(spark, tables_dir)
    recent = _recent_purchases(t, as_of)
    leads = _standardized(t)
    flagged = S.flag(leads, S.buyer_copy_keys(recent), "copy", "by_copy")
    flagged = S.flag(flagged, S.buyer_phone_keys(recent), "phone", "by_phone")
    return flagged.select("row_id", "copy", "by_copy", "by_phone")


def apply_call_cap(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                   limit: int = CALL_LIMIT) -> DataFrame:
    """Standardised leads with their recent call total and whether it exceeds the cap."""
    t = Tables(spark, tables_dir)
    capped = S.apply_call_cap(_standardized(t), H.call_cap_counts(t.dialer_calls, as_of), limit)
    return capped.select("row_id", "phone", "total_calls", "over_limit")


def call_cooldown_eligibility(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Whether each standardised lead's last answered call allows calling again."""
    t = Tables(spark, tables_dir)
    out = S.call_cooldown(_standardized(t), H.last_call_status(t.dialer_calls, as_of), as_of)
    return out.select("row_id", "phone", "matched_rows", "eligible")


def chat_cooldown_eligibility(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Whether each standardised lead's last conversation allows messaging again."""
    t = Tables(spark, tables_dir)
    out = S.chat_cooldown(_standardized(t), H.last_chat_status(t.chat_tickets, as_of), as_of)
    return out.select("row_id", "phone", "matched_rows", "eligible")


def suppress_last_call(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Standardised leads whose last answered call, matched on e-mail and phone, said never return."""
    t = Tables(spark, tables_dir)
    keys = S.never_return_keys(H.last_call_status(t.dialer_calls, as_of))
    flagged = S.flag(_standardized(t), keys, "copy", "never_return")
    return flagged.select("row_id", "copy", "never_return")


def suppress_last_chat(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                       blocked_label: str = NOTEBOOK.chat_block_label) -> DataFrame:
    """Standardised leads with a last conversation whose status is ``blocked_label``."""
    t = Tables(spark, tables_dir)
    keys = S.never_return_chat_keys(H.last_chat_status(t.chat_tickets, as_of), blocked_label)
    return S.flag(_standardized(t), keys, "phone", "never_return").select("row_id", "phone", "never_return")


def cart_recovery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per professional area: abandoned carts, those bought after all, and their revenue."""
    t = Tables(spark, tables_dir)
    return P.cart_recovery(t.lead_sheets.filter(F.col("list_type") == "carrinho"), t.purchases)


def _phone_sources(t: Tables, as_of, preset: CleaningPreset = SCRIPT) -> dict[str, DataFrame]:
    dialer = H.dialer_block_list(t.dialer_calls, as_of, preset.call_keys_normalized)
    return {
        "blacklist": S.blacklist_numbers(t.phone_lists, preset.blacklist_normalized),
        "running": S.running_numbers(t.phone_lists),
        "dialer": S.digit_keys(dialer, "phone_number"),
        "chat": S.digit_keys(H.chat_block_list(t.chat_tickets, as_of), "phone_number"),
    }


def unified_suppression_list(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One deduplicated do-not-dial list with the sources that name each phone."""
    t = Tables(spark, tables_dir)
    sources = _phone_sources(t, as_of)
    tagged = None
    for name, keys in sources.items():
        one = keys.select(F.col("phone"), F.lit(name).alias("_src"))
        tagged = one if tagged is None else tagged.unionByName(one)
    flags = [F.bool_or(F.col("_src") == name).alias(name) for name in sources]
    out = tagged.groupBy("phone").agg(*flags)
    count = sum((F.col(n).cast("int") for n in sources), F.lit(0))
    return out.withColumn("source_count", count.cast("int"))


def _split_input(t: Tables, list_type: str | None = None) -> DataFrame:
    std = _standardized(t)
    return std if list_type is None else std.filter(F.col("list_type") == list_type)


def split_by_size(spark: SparkSession, tables_dir: str, size: int = BATCH_ROWS) -> DataFrame:
    """Lapsed standardised leads cut into batches of at most ``size`` rows by phone order."""
    leads = _split_input(Tables(spark, tables_dir), "inativa")
    out = B.split_by_size(leads, size, [F.col("phone"), F.col("row_id")])
    return out.select("row_id", "rn", "part", "part_rows")


def split_into_parts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each list cut into ``k`` near-equal parts of ``ceil(N / k)`` rows."""
    leads = _split_input(Tables(spark, tables_dir))
    out = B.split_into_parts(leads, k, [F.col("phone"), F.col("row_id")], ["list_type"])
    return out.select("row_id", "list_type", "part", "part_rows")


def split_by_target(spark: SparkSession, tables_dir: str, target: int = 400) -> DataFrame:
    """Each list cut into ``max(1, N div target)`` parts."""
    leads = _split_input(Tables(spark, tables_dir))
    out = B.split_by_target(leads, target, [F.col("phone"), F.col("row_id")], ["list_type"])
    return out.select("row_id", "list_type", "part", "part_rows")


def dialable_today(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                   size: int = BATCH_ROWS) -> DataFrame:
    """Lapsed leads not blacklisted nor on the dialer block list, in batches of ``size``."""
    t = Tables(spark, tables_dir)
    leads = _split_input(t, "inativa")
    dialer = S.digit_keys(H.dialer_block_list(t.dialer_calls, as_of), "phone_number")
    kept = S.suppress(leads, "phone", [S.blacklist_numbers(t.phone_lists), dialer])
    out = B.split_by_size(kept, size, [F.col("phone"), F.col("row_id")])
    return out.select("row_id", "phone", "rn", "part", "part_rows")


# ---------------------------------------------------------------------------
# Script lead cleaning
# ---------------------------------------------------------------------------
PROGRAM_COLUMN = {"inativa": "product", "ativa": "program", "carrinho": "programa"}


def _list_rows(t: Tables, kind: str) -> DataFrame:
    """The columns that cleaning reads, of one list.  A cart's area comes from its program."""
    area = R.cart_program_area(fold_accents("programa")) if kind == "carrinho" else F.col("area")
    return t.lead_sheets.filter(F.col("list_type") == kind).select(
        "row_id", "list_type", "copy", "email", "phone_1", F.col("phone"), "celular", "type",
        area.alias("area"), F.col(PROGRAM_COLUMN[kind]).alias("program"))


def _clean_stages(t: Tables, preset: CleaningPreset = SCRIPT,
                  kind: str = "inativa") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Input rows of one list, after copy dedup, after standardisation (script rules)."""
    leads = _list_rows(t, kind)
    step1 = L.dedup_delivered_copy(leads, per_list=False)
    std = L.standardize(step1, strip_55=preset.country_code).filter(is_mobile("phone"))
    values = ["row_id", "email", "std_copy", "area", "type", "program", "copy"]
    step2 = L.first_per_key(std, ["phone"], L.delivered_copy_order(), values)
    return leads, step1, step2


def _phone_blocks(t: Tables, as_of, limit: int, preset: CleaningPreset = SCRIPT) -> list[DataFrame]:
    sources = _phone_sources(t, as_of, preset)
    counts = H.call_cap_counts(t.dialer_calls, as_of, grain=preset.call_cap_grain,
                               normalize_keys=preset.call_keys_normalized)
    over = S.over_cap_phones(counts, limit)
    return [sources["blacklist"], sources["running"], sources["dialer"], sources["chat"], over]


def _copy_blocks(t: Tables, as_of, preset: CleaningPreset = SCRIPT) -> list[DataFrame]:
    last = H.last_call_status(t.dialer_calls, as_of, preset.call_keys_normalized)
    return [S.buyer_copy_keys(_recent_purchases(t, as_of)), S.never_return_keys(last)]


def batch_file_name(area: str, list_type: str, run_date: dt.date):
    stem = f"_1605_{area}_{list_type}_{run_date.strftime('%d%m%Y')}_V"
    return F.concat(F.lit(stem), F.col("part_rows").cast("string"), F.lit("_pt"),
                    F.col("part").cast("string"), F.lit(".csv"))


def clean_leads(spark: SparkSession, tables_dir: str, as_of=AS_OF, area: str = CLEAN_AREA,
                list_type: str = CLEAN_TYPE, limit: int = CALL_LIMIT,
                size: int = BATCH_ROWS, preset: CleaningPreset = SCRIPT) -> DataFrame:
    """Script lead cleaning: lapsed leads of one segment, every suppression applied, in batches."""
    return clean_list(Tables(spark, tables_dir), "inativa", (area, list_type), as_of, area, list_type,
                      None, limit, size, preset).drop("area")


def clean_list(t: Tables, kind: str, label: tuple[str, str], as_of=AS_OF, area=None, list_type=None,
               program=None, limit: int = CALL_LIMIT, size: int = BATCH_ROWS,
               preset: CleaningPreset = SCRIPT) -> DataFrame:
    """Clean one list (``inativa``, ``ativa`` or ``carrinho``) by the script's rules, in batches.

    ``area``, ``list_type`` and ``program`` each keep one value or a list of values; None keeps
    every row.  ``label`` names area and type in the file names.
    """
    _, _, step2 = _clean_stages(t, preset, kind)
    seg = L.filter_segment(step2, area=area, list_type=list_type, program=program)
    kept = S.suppress(seg, "phone", _phone_blocks(t, as_of, limit, preset))
    kept = S.suppress(kept, "std_copy", _copy_blocks(t, as_of, preset))
    batches = B.split_by_size(kept, size, L.delivered_copy_order())
    return batches.select("row_id", "email", "phone", F.col("std_copy").alias("copy"), "area", "rn",
                          "part", "part_rows", batch_file_name(*label, as_of).alias("file_name"))


def clean_active_leads(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                       programs=NURSING_PROGRAMS) -> DataFrame:
    """Active customers of the chosen programs, every suppression applied, in batches."""
    return clean_list(Tables(spark, tables_dir), "ativa", (CLEAN_AREA, "Ativa"), as_of,
                      program=programs).drop("area")


def clean_cart_leads(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """All abandoned carts with their professional area, every suppression applied, in batches."""
    return clean_list(Tables(spark, tables_dir), "carrinho", ("Geral", "Carrinho"), as_of)


FUNNEL_STEPS = ["input", "dedup_copy", "standardize", "segment", "blacklist", "running",
                "dialer_block", "chat_block", "call_cap", "recent_buyers", "last_call"]


def suppression_funnel_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                              area: str = CLEAN_AREA, list_type: str = CLEAN_TYPE,
                              limit: int = CALL_LIMIT, preset: CleaningPreset = SCRIPT) -> DataFrame:
    """Rows left after each step of the script lead cleaning."""
    t = Tables(spark, tables_dir)
    leads, step1, step2 = _clean_stages(t, preset)
    flagged = step2.withColumn("segment", F.coalesce(
        (F.upper("area") == area.upper()) & (F.upper("type") == list_type.upper()), F.lit(False)))
    for name, keys in zip(FUNNEL_STEPS[4:9], _phone_blocks(t, as_of, limit, preset)):
        flagged = S.flag(flagged, keys, "phone", f"_{name}")
    for name, keys in zip(FUNNEL_STEPS[9:], _copy_blocks(t, as_of, preset)):
        flagged = S.flag(flagged, keys, "std_copy", f"_{name}")
    alive = F.col("segment")
    counts = [F.count(F.lit(1)).alias("standardize"), F.count_if(alive).alias("segment")]
    for name in FUNNEL_STEPS[4:]:
        alive = alive & ~F.col(f"_{name}")
        counts.append(F.count_if(alive).alias(name))
    # Three one-row counts stacked and folded into one row (no join needed).
    stacked = (leads.agg(F.count(F.lit(1)).alias("input"))
               .unionByName(step1.agg(F.count(F.lit(1)).alias("dedup_copy")), allowMissingColumns=True)
               .unionByName(flagged.agg(*counts), allowMissingColumns=True))
    wide = stacked.agg(*[F.max(c).alias(c) for c in FUNNEL_STEPS])
    long = wide.unpivot([], FUNNEL_STEPS, "step_name", "rows_left")
    numbers = F.create_map(*[F.lit(x) for i, n in enumerate(FUNNEL_STEPS, 1) for x in (n, i)])
    return long.select(F.element_at(numbers, F.col("step_name")).cast("int").alias("step_no"),
                       "step_name", F.col("rows_left").cast("bigint").alias("rows_left"))


# ---------------------------------------------------------------------------
# Notebook lead cleaning: one audit row per candidate with every flag.
# ---------------------------------------------------------------------------
def flag_leads(spark: SparkSession, tables_dir: str, as_of=AS_OF, area: str = FLAG_AREA,
               list_type: str = FLAG_TYPE, limit: int = CALL_LIMIT,
               preset: CleaningPreset = NOTEBOOK) -> DataFrame:
    """Notebook lead cleaning: every suppression flag and the final keep decision per lead."""
    t = Tables(spark, tables_dir)
    step1 = L.dedup_delivered_copy(_list_rows(t, "inativa"), per_list=False)
    seg = L.filter_segment(step1, area=area, list_type=list_type)
    std = L.standardize(seg, strip_55=preset.country_code)
    cands = L.first_per_key(std, ["std_copy"], ["row_id"], ["row_id", "phone"])
    cands = cands.select("row_id", "phone", F.col("std_copy").alias("copy"))

    # Every phone-keyed fact in one table, so the leads take a single join.
    sources = _phone_sources(t, as_of, preset)
    facts = [sources["running"].select("phone", F.lit("rod_atual").alias("_src")),
             sources["blacklist"].select("phone", F.lit("na_blacklist").alias("_src")),
             sources["dialer"].select("phone", F.lit("no_leadscore_olos").alias("_src")),
             sources["chat"].select("phone", F.lit("no_leadscore_blip").alias("_src")),
             S.over_cap_phones(H.call_cap_counts(t.dialer_calls, as_of, grain=preset.call_cap_grain,
                                                 normalize_keys=preset.call_keys_normalized), limit)
             .select("phone", F.lit("acima_limite").alias("_src")),
             S.buyer_phone_keys(_recent_purchases(t, as_of))
             .select("phone", F.lit("ultima_compra").alias("_src"))]
    tagged = None
    for f in facts:
        f = f.withColumn("_allows", F.lit(None).cast("boolean"))
        tagged = f if tagged is None else tagged.unionByName(f)
    olos = S.cooldown_rows(H.last_call_status(t.dialer_calls, as_of, preset.call_keys_normalized),
                           "olos", as_of)
    blip = S.cooldown_rows(H.last_chat_status(t.chat_tickets, as_of, preset.chat_rules == "literal"),
                           "blip", as_of)
    tagged = tagged.unionByName(olos).unionByName(blip)
    names = ["rod_atual", "na_blacklist", "no_leadscore_olos", "no_leadscore_blip",
             "acima_limite", "ultima_compra"]
    aggs = [F.bool_or(F.col("_src") == n).alias(n) for n in names]
    aggs += [F.bool_and(F.when(F.col("_src") == "olos", F.col("_allows"))).alias("last_conct_olos"),
             F.bool_and(F.when(F.col("_src") == "blip", F.col("_allows"))).alias("last_conct_blip")]
    per_phone = tagged.groupBy(F.col("phone").alias("_fp")).agg(*aggs)
    joined = cands.join(per_phone, cands["phone"] == per_phone["_fp"], "left").drop("_fp")
    for n in names:
        joined = joined.withColumn(n, F.coalesce(F.col(n), F.lit(False)))
    for n in ["last_conct_olos", "last_conct_blip"]:
        joined = joined.withColumn(n, F.coalesce(F.col(n), F.lit(True)))
    joined = joined.withColumn("is_movel", F.coalesce(is_mobile("phone"), F.lit(False)))
    keep = F.col("is_movel") & F.col("last_conct_olos") & F.col("last_conct_blip")
    for n in names:
        keep = keep & ~F.col(n)
    return joined.select("row_id", "phone", "copy", "is_movel", *names[:4], "acima_limite",
                         "ultima_compra", "last_conct_olos", "last_conct_blip",
                         keep.alias("manter_contato"))


# ---------------------------------------------------------------------------
# Layouts
# ---------------------------------------------------------------------------
def _with_sheet_columns(t: Tables, list_types: list[str]) -> DataFrame:
    std = _standardized(t).filter(F.col("list_type").isin(list_types))
    sheet = t.lead_sheets.drop("email", "phone", "list_type", "copy")
    return std.join(sheet, "row_id", "inner")


def lapsed_dialer_layout(spark: SparkSession, tables_dir: str, run_date=AS_OF) -> DataFrame:
    """Standardised lapsed leads in the dialer's 25-column import layout."""
    rows = _with_sheet_columns(Tables(spark, tables_dir), ["inativa"])
    return LY.dialer_layout(rows, "inativa", run_date)


def active_cart_dialer_layout(spark: SparkSession, tables_dir: str, run_date=AS_OF) -> DataFrame:
    """Standardised active and abandoned-cart leads in the dialer's 25-column layout."""
    rows = _with_sheet_columns(Tables(spark, tables_dir), ["ativa", "carrinho"])
    return LY.dialer_layout_mixed(rows, run_date)


def lead_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered lead file: rows, valid mobiles, blank e-mails and repeated keys."""
    return L.file_quality(Tables(spark, tables_dir).lead_sheets)


def cart_program_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Professional area of each abandoned-cart lead from its program name."""
    cart = Tables(spark, tables_dir).lead_sheets.filter(F.col("list_type") == "carrinho")
    return L.cart_program_area(cart)


# ---------------------------------------------------------------------------
# DuckDB statements of the lead jobs, over the same tables.
# ---------------------------------------------------------------------------

_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


_MOBILE = "regexp_matches({p}, '^[0-9]{{2}}9[0-9]{{8}}$')"

_STD = f"""
std_base AS (
  SELECT *, CASE list_type WHEN 'inativa' THEN phone_1 WHEN 'ativa' THEN phone
                           WHEN 'carrinho' THEN celular END AS raw_phone
  FROM lead_sheets),
std_valid AS (
  SELECT list_type, row_id, lower({_strip('email')}) AS email_n,
         regexp_replace({_digits('raw_phone')}, '^55', '') AS phone_n
  FROM std_base
  WHERE email IS NOT NULL AND {_strip('email')} <> ''
    AND raw_phone IS NOT NULL AND {_strip('raw_phone')} <> ''),
std AS (
  SELECT list_type, row_id, email_n AS email, phone_n AS phone, email_n || ';' || phone_n AS copy
  FROM (SELECT *, row_number() OVER (PARTITION BY list_type, phone_n ORDER BY row_id) AS r
        FROM std_valid WHERE {_MOBILE.format(p='phone_n')}) WHERE r = 1)"""

_BLACKLIST = f"""bl AS (SELECT DISTINCT {_digits('telefone')} AS phone FROM phone_lists
               WHERE list_kind = 'blacklist' AND telefone IS NOT NULL
                 AND {_digits('telefone')} <> '')"""
_RUNNING_EXPR = _digits("regexp_replace(telefone, '\\.0$', '')")
_RUNNING = f"""run AS (SELECT DISTINCT {_RUNNING_EXPR} AS phone FROM phone_lists
                WHERE list_kind = 'running' AND NOT starts_with(source_file, '.')
                  AND NOT starts_with(source_file, '~') AND telefone IS NOT NULL
                  AND {_RUNNING_EXPR} <> '')"""
_DIALER = f"""dbl AS (SELECT DISTINCT {_digits('phone_number')} AS phone FROM ({_DBL})
                WHERE {_digits('phone_number')} <> '')"""
_CHAT = f"""cbl AS (SELECT DISTINCT {_digits('phone_number')} AS phone FROM ({_CBL})
                WHERE {_digits('phone_number')} <> '')"""
_OVER_CAP = f"""cap_tot AS (SELECT {_digits('phone_number')} AS phone, sum(total_calls) AS t
                     FROM ({_CAP}) GROUP BY 1)"""

STANDARDIZE_CONTACTS_SQL = f"WITH {_STD} SELECT list_type, row_id, email, phone, copy FROM std"

PROFILE_CONTACT_KEY_SQL = f"""
SELECT list_type, count(*) AS total_rows, count(*) FILTER (WHERE copy IS NULL) AS null_count,
       count(*) FILTER (WHERE copy IS NOT NULL AND {_strip('copy')} = '') AS blank_count,
       count(*) - count(DISTINCT copy) - max(CASE WHEN copy IS NULL THEN 1 ELSE 0 END) AS duplicate_count
FROM lead_sheets GROUP BY list_type
"""

DEDUP_SORTED_COPY_SQL = """
WITH k AS (SELECT list_type, copy, min(row_id) AS row_id FROM lead_sheets GROUP BY list_type, copy)
SELECT list_type, row_id, copy,
       row_number() OVER (PARTITION BY list_type ORDER BY copy ASC NULLS LAST, row_id) AS rn
FROM k
"""

_CONTENT = ", ".join(f'"{c}"' for c in _TC["lead_sheets"] if c != "row_id")
DUPLICATE_LEAD_ROWS_SQL = f"""
SELECT row_id, first_row_id FROM (
  SELECT row_id, min(row_id) OVER (PARTITION BY {_CONTENT}) AS first_row_id FROM lead_sheets)
WHERE row_id <> first_row_id
"""

FILTER_SEGMENT_SQL = """
SELECT row_id FROM lead_sheets
WHERE list_type = 'inativa' AND upper(area) = 'ENFERMAGEM' AND upper(type) = 'INATIVO'
"""

RUNNING_PHONES_SQL = f"WITH {_RUNNING} SELECT phone FROM run"

SUPPRESS_BLACKLIST_SQL = f"""
WITH {_STD}, {_BLACKLIST}
SELECT row_id, phone, EXISTS (SELECT 1 FROM bl WHERE bl.phone = std.phone) AS in_blacklist FROM std
"""

SUPPRESS_RUNNING_SQL = f"""
WITH {_STD}, {_RUNNING}
SELECT row_id, phone, EXISTS (SELECT 1 FROM run WHERE run.phone = std.phone) AS running FROM std
"""


APPLY_CALL_CAP_SQL = f"""
WITH {_STD}, {_OVER_CAP}
SELECT s.row_id, s.phone, CAST(coalesce(c.t, 0) AS BIGINT) AS total_calls,
       coalesce(c.t, 0) > 10 AS over_limit
FROM std s LEFT JOIN cap_tot c ON c.phone = s.phone
"""


UNIFIED_SUPPRESSION_LIST_SQL = f"""
WITH {_BLACKLIST}, {_RUNNING}, {_DIALER}, {_CHAT},
u AS (SELECT phone, 'blacklist' AS src FROM bl UNION ALL SELECT phone, 'running' FROM run
      UNION ALL SELECT phone, 'dialer' FROM dbl UNION ALL SELECT phone, 'chat' FROM cbl),
f AS (SELECT phone, bool_or(src = 'blacklist') AS blacklist, bool_or(src = 'running') AS running,
             bool_or(src = 'dialer') AS dialer, bool_or(src = 'chat') AS chat
      FROM u GROUP BY phone)
SELECT *, CAST(blacklist AS INTEGER) + CAST(running AS INTEGER) + CAST(dialer AS INTEGER)
          + CAST(chat AS INTEGER) AS source_count FROM f
"""


def _parts_sql(size_expr: str) -> str:
    return f"""CAST((rn - 1) // ({size_expr}) + 1 AS INTEGER) AS part,
       CAST(least({size_expr}, n - ((rn - 1) // ({size_expr})) * ({size_expr})) AS BIGINT) AS part_rows"""


SPLIT_BY_SIZE_SQL = f"""
WITH {_STD},
s AS (SELECT row_id, row_number() OVER (ORDER BY phone, row_id) AS rn FROM std WHERE list_type = 'inativa'),
c AS (SELECT count(*) AS n FROM s)
SELECT row_id, rn, {_parts_sql('500')} FROM s, c
"""

SPLIT_INTO_PARTS_SQL = f"""
WITH {_STD},
s AS (SELECT row_id, list_type, row_number() OVER (PARTITION BY list_type ORDER BY phone, row_id) AS rn,
             count(*) OVER (PARTITION BY list_type) AS n FROM std)
SELECT row_id, list_type, {_parts_sql('CAST(ceil(n / 10) AS BIGINT)')} FROM s
"""

SPLIT_BY_TARGET_SQL = f"""
WITH {_STD},
s AS (SELECT row_id, list_type, row_number() OVER (PARTITION BY list_type ORDER BY phone, row_id) AS rn,
             count(*) OVER (PARTITION BY list_type) AS n FROM std)
SELECT row_id, list_type,
       {_parts_sql('CAST(ceil(n / greatest(1, n // 400)) AS BIGINT)')} FROM s
"""

DIALABLE_TODAY_SQL = f"""
WITH {_STD}, {_BLACKLIST}, {_DIALER},
k AS (SELECT * FROM std WHERE list_type = 'inativa'
        AND phone NOT IN (SELECT phone FROM bl) AND phone NOT IN (SELECT phone FROM dbl)),
s AS (SELECT row_id, phone, row_number() OVER (ORDER BY phone, row_id) AS rn FROM k),
c AS (SELECT count(*) AS n FROM s)
SELECT row_id, phone, rn, {_parts_sql('500')} FROM s, c
"""


_LAYOUT_NULL = "CAST(NULL AS VARCHAR)"

LAPSED_DIALER_LAYOUT_SQL = f"""
WITH {_STD}
SELECT s.row_id, l.client_id AS Id_do_cliente_, l.name AS Nome, l.cpf AS CPF, s.email AS E_mail,
  s.phone AS Fone_1, l.phone_2 AS Fone_2, {_LAYOUT_NULL} AS Fone_3, {_LAYOUT_NULL} AS Fone_4,
  l.type AS ORIGEM, l.type || ' ' || l.product AS ORIGEM_DO_LEAD2, l.area AS PROFISSAO,
  {_LAYOUT_NULL} AS ESPECIALIDADE, {_LAYOUT_NULL} AS LEAD_SCORING, l.product AS PRODUTO,
  l.cancellation_date AS A_LTIMO_REGISTRO, l.address AS LOGRADOURO, {_LAYOUT_NULL} AS BAIRRO,
  l.city AS CIDADE, l.state AS UF, {_LAYOUT_NULL} AS CEP, {_LAYOUT_NULL} AS DATA_NASCIMENTO,
  {_LAYOUT_NULL} AS DADOS_DO_PAGAMENTO, l.kind AS MOTIVO_DE_CANCELAMENTO,
  DATE '2026-07-01' AS DATA_IMPORTA__O, {_LAYOUT_NULL} AS URL_2
FROM std s JOIN lead_sheets l ON l.row_id = s.row_id WHERE s.list_type = 'inativa'
"""

ACTIVE_CART_DIALER_LAYOUT_SQL = f"""
WITH {_STD}
SELECT s.row_id, s.list_type,
  CASE s.list_type WHEN 'ativa' THEN l.program ELSE l.requestid END AS Id_do_cliente_,
  CASE s.list_type WHEN 'ativa' THEN l.name ELSE l.nome END AS Nome,
  CASE s.list_type WHEN 'ativa' THEN l.cpf END AS CPF,
  s.email AS E_mail, s.phone AS Fone_1,
  CASE s.list_type WHEN 'ativa' THEN l.phone_alt END AS Fone_2,
  {_LAYOUT_NULL} AS Fone_3, {_LAYOUT_NULL} AS Fone_4,
  CASE s.list_type WHEN 'ativa' THEN 'BASE ATIVA' ELSE 'Carrinho Abandonado' END AS ORIGEM,
  CASE s.list_type WHEN 'ativa' THEN 'BASE ATIVA ' || l.program ELSE l.programa END AS ORIGEM_DO_LEAD2,
  CASE s.list_type WHEN 'ativa' THEN l.area END AS PROFISSAO,
  CASE s.list_type WHEN 'ativa' THEN l.expertise END AS ESPECIALIDADE,
  {_LAYOUT_NULL} AS LEAD_SCORING,
  CASE s.list_type WHEN 'ativa' THEN l.program ELSE l.programa END AS PRODUTO,
  CASE s.list_type WHEN 'carrinho' THEN l.data END AS A_LTIMO_REGISTRO,
  CASE s.list_type WHEN 'ativa' THEN l.address END AS LOGRADOURO, {_LAYOUT_NULL} AS BAIRRO,
  CASE s.list_type WHEN 'ativa' THEN l.city END AS CIDADE, {_LAYOUT_NULL} AS UF,
  {_LAYOUT_NULL} AS CEP,
  CASE s.list_type WHEN 'ativa' THEN l.birth_date END AS DATA_NASCIMENTO,
  CASE s.list_type WHEN 'ativa' THEN l.payment_type END AS DADOS_DO_PAGAMENTO,
  CASE s.list_type WHEN 'ativa' THEN l.invoice_type END AS MOTIVO_DE_CANCELAMENTO,
  DATE '2026-07-01' AS DATA_IMPORTA__O,
  CASE s.list_type WHEN 'ativa' THEN l.end_date
                   ELSE s.phone || ';' || l.nome || ';' || l.produtos END AS URL_2
FROM std s JOIN lead_sheets l ON l.row_id = s.row_id WHERE s.list_type IN ('ativa', 'carrinho')
"""

LEAD_FILE_QUALITY_SQL = f"""
WITH b AS (
  SELECT *, CASE list_type WHEN 'inativa' THEN phone_1 WHEN 'ativa' THEN phone
                           WHEN 'carrinho' THEN celular END AS raw_phone
  FROM lead_sheets)
SELECT source_file, list_type, count(*) AS rows,
  count(*) FILTER (WHERE coalesce({_MOBILE.format(p="regexp_replace(" + _digits('raw_phone') + ", '^55', '')")}, false))
    AS valid_mobiles,
  count(*) FILTER (WHERE email IS NULL OR {_strip('email')} = '') AS blank_emails,
  count(*) - count(DISTINCT copy) - max(CASE WHEN copy IS NULL THEN 1 ELSE 0 END) AS repeated_keys
FROM b GROUP BY source_file, list_type
"""

CART_PROGRAM_AREA_SQL = """
WITH f AS (SELECT row_id, CASE WHEN programa IS NULL THEN 'NONE'
                  ELSE upper(regexp_replace(strip_accents(programa), '[^\\x00-\\x7F]', '', 'g')) END AS p
           FROM lead_sheets WHERE list_type = 'carrinho')
SELECT row_id, CASE
  WHEN regexp_matches(p, 'PRONEUROPSI|PROAPSI|PROCOGNITIVA|PROPSICO') THEN 'Psicologia'
  WHEN regexp_matches(p, 'PROPSICOMED|PROPSIQ') THEN 'Psiquiatria'
  WHEN regexp_matches(p, 'PROEMPED|PRONEUROPED|PROPED|PRORN|PROTIPED') THEN 'Pediatria'
  WHEN regexp_matches(p, 'PROENF/APS|PROENF/SMN|PROENF/TI|PROENF-URG') THEN 'Enfermagem'
  WHEN regexp_matches(p, 'PROFISIO/TRAUMA|PROFISIO/TO\\+|PROFISIO/TIA|PROFISIO/PED|PROFISIO/NEURO|PROFISIO/ESP|PROFISIO/CARDIO') THEN 'Fisioterapia'
  WHEN regexp_matches(p, 'PROPALIATIVO') THEN 'Multi'
  WHEN regexp_matches(p, 'PRONUTRI') THEN 'Nutrição'
  WHEN regexp_matches(p, 'PROMEVET') THEN 'Veterinária'
  WHEN regexp_matches(p, 'PROACI|PROAGO|PROAMI|PROANESTESIA|PROATO|PROCARDIOL|PROCLIM|PROENDOCRINO|PROENDOGASTRO|PROGER|PROMEDE|PROMEF|PRONEURO|PRO-ORL|PRORAD|PROTERAPEUTICA|PROURGEM') THEN 'Medicina'
  ELSE 'Não identificado' END AS area
FROM f
"""


# ---------------------------------------------------------------------------
# Runs that write files
# ---------------------------------------------------------------------------
class CleaningRun(NamedTuple):
    """What a cleaning run leaves: how unique the delivered key was, the kept leads, and the files with their rows."""

    profile: DataFrame
    leads: DataFrame
    manifest: DataFrame


def run_cleaning(spark: SparkSession, tables_dir: str, out_dir: str, kind: str, label: tuple[str, str], as_of=AS_OF,
                 **options) -> CleaningRun:
    """Clean one list and publish its parts in ``out_dir`` as Latin-1 ``;`` files in the dialer's layout.

    ``options`` are those of :func:`clean_list`.  A suppression source that is missing or
    unreadable fails the run, and ``out_dir`` keeps the files of the run before.
    """
    t = Tables(spark, tables_dir)
    profile = L.profile_key(t.lead_sheets.filter(F.col("list_type") == kind), "copy", ["list_type"])
    leads = saved_table(clean_list(t, kind, label, as_of, **options))
    sheet = t.lead_sheets.drop("email", "phone", "list_type", "copy")
    rows = leads.select("row_id", "email", "phone", "rn", "file_name").join(sheet, "row_id")
    laid = rows.select("file_name", "rn", *LY.dialer_layout_columns(kind, as_of))
    laid = laid.withColumn("DATA_IMPORTA__O", F.date_format("DATA_IMPORTA__O", "dd/MM/yyyy"))
    return CleaningRun(profile, leads, FS.write_named_files(laid, out_dir, "file_name", LY.DIALER_COLUMNS, ["rn"]))


def run_clean_leads(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF,
                    area: str = CLEAN_AREA, list_type: str = CLEAN_TYPE,
                    limit: int = CALL_LIMIT, size: int = BATCH_ROWS) -> tuple[DataFrame, DataFrame]:
    """Clean and publish the lapsed leads of one segment; return the key profile and the manifest."""
    run = run_cleaning(spark, tables_dir, out_dir, "inativa", (area, list_type), as_of, area=area,
                       list_type=list_type, limit=limit, size=size)
    return run.profile, run.manifest


#: Checks of the flag table in the order in which they thin out the leads, with the value that stays.
FLAG_CHECKS = {"is_movel": True, "rod_atual": False, "na_blacklist": False, "no_leadscore_olos": False,
               "no_leadscore_blip": False, "acima_limite": False, "ultima_compra": False,
               "last_conct_olos": True, "last_conct_blip": True}


def run_flag_leads(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF,
                   area: str = FLAG_AREA, list_type: str = FLAG_TYPE,
                   limit: int = CALL_LIMIT) -> DataFrame:
    """Publish the flag table as a Parquet audit in ``out_dir`` and return the rows left after each check.

    The rows are counted while they are written, so the flags are worked out once.
    """
    alive, counts = F.lit(True), [F.count(F.lit(1)).alias("candidates")]
    for name, stays in FLAG_CHECKS.items():
        alive = alive & (F.col(name) == stays)
        counts.append(F.count_if(alive).alias(name))
    seen = Observation("rows left")
    flags = flag_leads(spark, tables_dir, as_of, area, list_type, limit).observe(seen, *counts)
    with publication(spark, out_dir) as staged:
        flags.write.mode("append").parquet(staged)
    return spark.createDataFrame([(name, seen.get[name]) for name in ("candidates", *FLAG_CHECKS)], "step string, rows_left bigint")
