"""Applicant campaign jobs: audience, decoding, layouts, dialer and message batches."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import applicants as AP
from ..operators import history as H
from ..operators import layouts as LY
from ..sources import files as FS
from ..sources.publishing import publication
from ..sources.tables import Tables
from . import AS_OF

REGISTERED_SINCE = dt.date(2026, 1, 1)
CONTACT_LIMIT = 10
MESSAGE_PARTS = 4


def build_audience(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                   registered_since: dt.date = REGISTERED_SINCE) -> DataFrame:
    t = Tables(spark, tables_dir)
    summary = H.applicant_call_summary(t.dialer_calls, as_of)
    return AP.audience(t.applicants, summary, registered_since)


def decode_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institution, campaign, admission mode and status of every applicant."""
    return AP.decode(Tables(spark, tables_dir).applicants)


def applicant_audience(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Applicants worth contacting with their last month of calls."""
    return build_audience(spark, tables_dir, as_of)


def applicant_dialer_layout(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The audience in the dialer's applicant import columns."""
    return LY.applicant_layout(build_audience(spark, tables_dir, as_of))


def keep_large_groups(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Institution group sizes and whether each is large enough to export."""
    return AP.export_groups(build_audience(spark, tables_dir, as_of))


def message_first_names(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Phone and greeting name in both first-name styles."""
    return AP.first_names(build_audience(spark, tables_dir, as_of))


def applicant_dialer_batches(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                             stages=AP.FUNNEL_STAGES, limit: int = CONTACT_LIMIT) -> DataFrame:
    """Dialer files per institution and status, small groups skipped."""
    b = AP.dialer_batches(build_audience(spark, tables_dir, as_of), stages, limit, as_of)
    return b.select("cod_candidato", "ies", "campaign_id", "status", "file_rows", "file_name")


def applicant_message_batches(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                              stages=AP.FUNNEL_STAGES, limit: int = CONTACT_LIMIT,
                              k: int = MESSAGE_PARTS) -> DataFrame:
    """Message-send files: ``k`` parts per institution with phone and first name."""
    b = AP.message_batches(build_audience(spark, tables_dir, as_of), stages, limit, k, as_of)
    return b.select("cod_candidato", "ies", "celular", "primeiro_nome", "part", "part_rows",
                    "file_name")


def default_contact_limit(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                          stages=AP.FUNNEL_STAGES) -> DataFrame:
    """Who stays in the dialer and message sends when no contact limit is given."""
    rows = AP.filter_funnel(build_audience(spark, tables_dir, as_of), stages)
    dialer, message = AP.default_limits(rows)
    return rows.select("cod_candidato", F.lit(dialer).cast("long").alias("dialer_limit"),
                       F.lit(message).cast("long").alias("message_limit"),
                       AP.within_limit(dialer, strict=False).alias("in_dialer"),
                       AP.within_limit(message, strict=True).alias("in_message"))


def campaign_manifest(dialer: DataFrame, message: DataFrame) -> DataFrame:
    """One row per file of both batch kinds, with its data-line count."""
    d = (dialer.groupBy("file_name", "ies", "status").agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit("dialer").alias("kind"), "file_name", "ies", "status",
                 F.lit(None).cast("int").alias("part"), "rows"))
    m = (message.groupBy("file_name", "ies", "part").agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit("message").alias("kind"), "file_name", "ies",
                 F.lit(None).cast("string").alias("status"), "part", "rows"))
    return d.unionByName(m)


def stage_dialer_files(batches: DataFrame, folder: str) -> DataFrame:
    """Dialer files: UTF-8 with byte-order mark and ``;``, in the applicant layout."""
    laid = batches.select("file_name", "cod_candidato", *[F.col(src).alias(dst) for dst, src in LY.APPLICANT_LAYOUT])
    columns = ["cod_candidato", *(dst for dst, _ in LY.APPLICANT_LAYOUT)]
    return FS.stage_named_files(laid, folder, "file_name", columns, ["cod_candidato"], "utf8_bom_semicolon")


def stage_message_files(batches: DataFrame, folder: str) -> DataFrame:
    """Message files: UTF-8 and ``;``, with phone and first name."""
    laid = batches.select("file_name", "cod_candidato", "celular", F.col("primeiro_nome").alias("nome"))
    return FS.stage_named_files(laid, folder, "file_name", ["celular", "nome"], ["cod_candidato"], "utf8_semicolon")


def write_campaign_files(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF,
                         stages=AP.FUNNEL_STAGES, limit: int = CONTACT_LIMIT,
                         k: int = MESSAGE_PARTS) -> DataFrame:
    """The daily refresh: dialer and message files in two folders of ``out_dir``, published together.

    The audience is persisted once for both outputs.  Returns the manifest.
    """
    aud = build_audience(spark, tables_dir, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dialer = AP.dialer_batches(aud, stages, limit, as_of)
        message = AP.message_batches(aud, stages, limit, k, as_of)
        with publication(spark, out_dir) as staged:
            written = stage_dialer_files(dialer, f"{staged}/dialer").unionByName(stage_message_files(message, f"{staged}/message"))
        expected = campaign_manifest(dialer, message).drop("rows")
        out = expected.join(written, "file_name").select("kind", "file_name", "ies", "status", "part", "rows")
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        aud.unpersist()
