"""Export jobs: delimited dialects, named dialer batch files and partitioned audiences.

Every job publishes its files as a whole in a folder of its own, ``out_dir``, and a re-run
replaces what the run before left there.  By default the folder lies under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is shared storage every executor can write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import applicants as ops
from ..operators import leads as L
from ..session import checkpoint_dir, saved_table
from ..sources import files as FS
from ..sources.publishing import publication
from ..sources.tables import Tables
from . import AS_OF
from . import applicants as AP
from . import leads as LE

log = logging.getLogger(__name__)

EXPORT_COLUMNS = ["nome", "email", "phone", "programa", "produtos"]


def output_folder(spark: SparkSession, kind: str, out_dir: str | None = None) -> str:
    return out_dir or f"{checkpoint_dir(spark)}/exports/{kind}"


def _multiset_matches(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` matched one-for-one by equal rows of ``right`` (empty text equals null)."""
    def counted(df):
        norm = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])
        return norm.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    a = counted(left)
    b = counted(right).select(*[F.col(c).alias(f"_r_{c}") for c in columns], F.col("_n").alias("_m"))
    j = a.join(b, [F.col(c) == F.col(f"_r_{c}") for c in columns], "left")
    return j.agg(F.coalesce(F.sum(F.least("_n", F.coalesce("_m", F.lit(0)))), F.lit(0))
                 .cast("bigint").alias("rows_matching"))


def export_delimited_dialects(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the standardised cart leads in every dialect, read each back and count exact matches."""
    t = Tables(spark, tables_dir)
    std = L.standardize_contacts(t.lead_sheets).filter(F.col("list_type") == "carrinho")
    sheet = t.lead_sheets.select("row_id", "nome", "programa", "produtos")
    rows = std.join(sheet, "row_id").select("row_id", *EXPORT_COLUMNS)
    folder = output_folder(spark, "dialects", out_dir)
    results = None
    for dialect in FS.DIALECTS:
        name = f"cart_leads_{dialect}.csv"
        target = f"{folder}/{dialect}"
        manifest = FS.write_named_files(rows.withColumn("_file", F.lit(name)), target, "_file",
                                        EXPORT_COLUMNS, ["row_id"], dialect)
        written = manifest.agg(F.sum("rows").cast("bigint").alias("rows_written")).first()[0] or 0
        back = FS.read_delimited_file(spark, f"{target}/{name}", dialect)
        matched = _multiset_matches(rows, back, EXPORT_COLUMNS)
        one = matched.select(F.lit(dialect).alias("dialect"),
                             F.lit(written).cast("bigint").alias("rows_written"), "rows_matching")
        results = one if results is None else results.unionByName(one)
    return results


def write_named_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        as_of=AS_OF) -> DataFrame:
    """Write each dialable batch to ``_1605_..._V{rows}_pt{part}.csv`` and return the manifest."""
    batches = LE.dialable_today(spark, tables_dir, as_of)
    named = batches.withColumn("file_name", LE.batch_file_name(LE.CLEAN_AREA, LE.CLEAN_TYPE, as_of))
    folder = output_folder(spark, "batches", out_dir)
    manifest = FS.write_named_files(named, folder, "file_name", ["row_id", "phone"], ["rn"])
    parts = named.select("file_name", "part").distinct()
    return manifest.join(parts, "file_name").select("file_name", "part", "rows")


def _publish_clean(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None, kind: str, label: tuple[str, str],
                   as_of, **options) -> DataFrame:
    run = LE.run_cleaning(spark, tables_dir, output_folder(spark, name, out_dir), kind, label, as_of, **options)
    log.info("%s: delivered key %s, %d files", name, run.profile.first(), run.manifest.count())
    return run.leads


def publish_clean_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Clean the lapsed leads and write their dialer files; each returned lead names its file and that file's rows."""
    return _publish_clean(spark, tables_dir, "clean-lapsed", out_dir, "inativa", (LE.CLEAN_AREA, LE.CLEAN_TYPE), as_of,
                          area=LE.CLEAN_AREA, list_type=LE.CLEAN_TYPE).drop("area")


def publish_clean_active_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Clean the active customers of the nursing programs and write their dialer files."""
    return _publish_clean(spark, tables_dir, "clean-active", out_dir, "ativa", (LE.CLEAN_AREA, "Ativa"), as_of,
                          program=LE.NURSING_PROGRAMS).drop("area")


def publish_clean_cart_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Clean all abandoned carts and write their dialer files."""
    return _publish_clean(spark, tables_dir, "clean-carts", out_dir, "carrinho", ("Geral", "Carrinho"), as_of)


def publish_lead_flags(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Write the audit of every flagged lead, log the rows left after each check, and return the audit."""
    folder = output_folder(spark, "lead-flags", out_dir)
    for row in LE.run_flag_leads(spark, tables_dir, folder, as_of).collect():
        log.info("leads left after %s: %d", row["step"], row["rows_left"])
    return spark.read.parquet(folder)


def publish_applicant_dialer_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Write the applicants' dialer files; each returned applicant names the file and that file's rows."""
    batches = saved_table(ops.dialer_batches(AP.build_audience(spark, tables_dir, as_of), ops.FUNNEL_STAGES, AP.CONTACT_LIMIT, as_of))
    with publication(spark, output_folder(spark, "applicant-dialer", out_dir)) as staged:
        AP.stage_dialer_files(batches, staged)
    return batches.select("cod_candidato", "ies", "campaign_id", "status", "file_rows", "file_name")


def publish_applicant_message_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Write the applicants' message files; each returned applicant names the file and that file's rows."""
    batches = saved_table(ops.message_batches(AP.build_audience(spark, tables_dir, as_of), ops.FUNNEL_STAGES, AP.CONTACT_LIMIT,
                                              AP.MESSAGE_PARTS, as_of))
    with publication(spark, output_folder(spark, "applicant-messages", out_dir)) as staged:
        AP.stage_message_files(batches, staged)
    return batches.select("cod_candidato", "ies", "celular", "primeiro_nome", "part", "part_rows", "file_name")


def write_applicant_campaigns(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              as_of=AS_OF) -> DataFrame:
    """Write the day's dialer and message files of all applicants and return their manifest."""
    return AP.write_campaign_files(spark, tables_dir, output_folder(spark, "campaigns", out_dir), as_of)


def write_audiences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each list's standardised leads as audience ``base_<list>``, partitioned by audience."""
    t = Tables(spark, tables_dir)
    std = L.standardize_contacts(t.lead_sheets)
    named = {f"base_{lt}": std.filter(F.col("list_type") == lt) for lt in ("inativa", "ativa", "carrinho")}
    folder = output_folder(spark, "audiences", out_dir)
    sizes = FS.write_audiences(named, folder)
    for row in sizes.collect():
        log.info("audience %s: %d rows", row["audience"], row["rows"])
    return sizes
