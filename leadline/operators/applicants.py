"""Applicant campaigns: decoding, audience, dialer and message batches.

Batch files hold one institution (and status) each.  Numbering inside a batch
uses :func:`leadline.operators.batching.number_rows`, which ranks within range
partitions, so a large institution does not run through one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.dates import ts_literal
from ..functions.text import digits_only, first_name_notebook, first_name_script, last_chars
from . import batching as B

OPEN_STATUSES = ("Avaliado", "Desclassificado", "Inscrito", "Pré-Matriculado")
DIALER_FILE_STATUSES = ("Inscrito", "Avaliado", "Pré-Matriculado")
FUNNEL_STAGES = ("avaliado", "Pré-Matriculado", "Inscrito")


def decode(applicants: DataFrame) -> DataFrame:
    """Institution, campaign, admission mode and status decoded from source codes."""
    ies = R.decode_institution("sk_product")
    return applicants.select(
        "subscription_id", ies.alias("ies"), R.institution_campaign(ies).alias("campaign_id"),
        R.decode_admission_mode("ingress_mode").alias("tipo_ingresso"),
        R.normalize_status("subscription_status").alias("status"))


def audience(applicants: DataFrame, call_summary: DataFrame, registered_since: dt.date) -> DataFrame:
    """Applicants worth contacting, joined to their last month of calls; do-not-contact removed."""
    ies = R.decode_institution("sk_product")
    a = applicants.filter(
        (F.col("person_stage") != "enrolled")
        & F.col("subscription_status").isin(list(OPEN_STATUSES))
        & ~F.col("is_high_school_graduate").eqNullSafe(F.lit(False))
        & (F.col("registration_at") >= ts_literal(registered_since))
        & ies.isNotNull())
    cols = a.select(
        F.col("subscription_id").alias("cod_candidato"), ies.alias("ies"),
        F.upper("name").alias("nome"), "email", F.col("contact_id").alias("hubspotcontactid"), "cpf",
        last_chars(digits_only("phone"), 11).alias("celular"),
        F.to_date("registration_at").alias("data_inscricao"), F.col("campus").alias("polo"),
        F.col("last_course_name").alias("curso"),
        R.decode_admission_mode("ingress_mode").alias("tipo_ingresso"),
        R.normalize_status("subscription_status").alias("status"),
        F.to_date("last_activity_at").alias("data_do_lead"),
        F.to_date("last_ticket_interaction_at").alias("data_da_tabulacao"),
        F.coalesce(F.col("hsm_count"), F.lit(0)).cast("int").alias("qtd_hsm"),
        R.mark_do_not_contact("last_ticket_tag").alias("last_ticket_tag"))
    joined = cols.join(call_summary, cols["celular"] == call_summary["telefone"], "left")
    blocked = (F.coalesce(F.col("last_ticket_tag") == R.DO_NOT_CONTACT_LABEL, F.lit(False))
               | F.coalesce(F.col("last_tab") == R.DO_NOT_CONTACT_LABEL, F.lit(False)))
    return joined.filter(~blocked)


def filter_funnel(df: DataFrame, stages: Sequence[str] | None) -> DataFrame:
    """Keep statuses among the funnel stages (case-insensitive); ``None`` keeps everything."""
    if "status" not in df.columns:
        raise ValueError("the audience has no status column")
    if stages is None:
        return df
    return df.filter(F.upper("status").isin([s.upper() for s in stages]))


def default_limits(rows: DataFrame) -> tuple[int | None, int | None]:
    """Contact limits of the dialer and of messages when none is given: most calls, most messages."""
    return tuple(rows.agg(F.max("qtd_call").cast("long"), F.max("qtd_hsm").cast("long")).first())


def within_limit(limit: int | None, strict: bool) -> Column:
    """Whether an applicant has had few enough messages; without any limit nobody has."""
    sent, most = F.coalesce(F.col("qtd_hsm"), F.lit(0)), F.lit(limit).cast("long")
    return F.coalesce(sent < most if strict else sent <= most, F.lit(False))


def dialer_batches(aud: DataFrame, stages: Sequence[str] | None, limit: int | None,
                   run_date: dt.date, min_rows: int = 10) -> DataFrame:
    """One file per institution and status for groups of more than ``min_rows`` rows."""
    a = filter_funnel(aud, stages)
    a = a.filter(within_limit(default_limits(a)[0] if limit is None else limit, strict=False))
    a = a.filter(F.col("status").isin(list(DIALER_FILE_STATUSES)))
    sizes = B.group_sizes(a, ["ies", "status"], "file_rows").filter(F.col("file_rows") > min_rows)
    kept = a.join(sizes, ["ies", "status"], "inner")
    date_part = f"{run_date.year}{run_date.month}{run_date.day}"
    name = F.upper(F.concat(F.lit("CAP_OPS_"), R.institution_campaign("ies").cast("string"), F.lit("_"),
                            F.col("ies"), F.lit(f"_{date_part}_"), F.col("status"), F.lit("_Vol"),
                            F.col("file_rows").cast("string"), F.lit(".csv")))
    return kept.withColumn("campaign_id", R.institution_campaign("ies")).withColumn("file_name", name)


def message_batches(aud: DataFrame, stages: Sequence[str] | None, limit: int | None,
                    k: int, run_date: dt.date, min_rows: int = 10) -> DataFrame:
    """Per institution with at least ``min_rows`` rows: ``k`` parts ordered by applicant."""
    a = filter_funnel(aud, stages)
    a = a.filter(within_limit(default_limits(a)[1] if limit is None else limit, strict=True))
    a = a.filter(F.col("ies").isin(list(R.INSTITUTIONS.values())))
    a = B.keep_large_groups(a, ["ies"], min_rows)
    parts = B.split_into_parts(a, k, [F.col("cod_candidato")], ["ies"])
    stem = f"CAP_OPS_GERAL_HSM_{run_date.day}_{run_date.month}_{run_date.year}_"
    name = F.concat(F.lit(stem), F.col("ies"), F.lit("_Vol"), F.col("part_rows").cast("string"),
                    F.lit("_Pt"), F.col("part").cast("string"), F.lit(".csv"))
    return parts.withColumn("primeiro_nome", first_name_script("nome")).withColumn("file_name", name)


def first_names(aud: DataFrame) -> DataFrame:
    return aud.select("cod_candidato", "celular", first_name_script("nome").alias("first_script"),
                      first_name_notebook("nome").alias("first_notebook"))


def export_groups(aud: DataFrame) -> DataFrame:
    """Institution group sizes and whether they are large enough for each channel."""
    sizes = B.group_sizes(aud, ["ies"], "n")
    return sizes.select("ies", "n", (F.col("n") > 10).alias("dialer"), (F.col("n") >= 10).alias("message"))
