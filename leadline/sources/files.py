"""Lead and mailing files: folder listing, delimited and workbook parsing, named file writes.

Spark's file sources hide names that start with ``_`` or ``.``, and dialer
batch files are named ``_1605_...csv``; missing them would re-dial people.  So
folders are listed here through the Hadoop file system (any scheme Spark
knows), and executors open each file by path.  Every file is parsed on its own
(files in one folder have different columns), every value is text, and files
that cannot be read come back as rows with ``read_error`` set instead of being
dropped silently.

Reading runs one file per task via ``mapInPandas``.  Named files are written by Spark's
own writer and published together, so a run appears whole or not at all and a re-run
replaces it.
"""

from __future__ import annotations

import csv
import io
import json
import os
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import ship_package
from .publishing import hadoop_path, publication

DELIMITED_SUFFIXES = (".csv", ".txt")
WORKBOOK_SUFFIXES = (".xlsx", ".xlsm")
SNIFF_DELIMITERS = ";,\t|"
RENAMES = 16  # at the same time

# Delimited dialects accepted by the dialer and messaging imports: (encoding, separator).
DIALECTS = {
    "latin1_semicolon": ("latin-1", ";"),
    "utf8_bom_semicolon": ("utf-8-sig", ";"),
    "utf8_semicolon": ("utf-8", ";"),
    "utf8_comma": ("utf-8", ","),
}

RAW_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("sheet", StringType()),
    StructField("line_no", LongType()), StructField("values_json", StringType()),
    StructField("read_error", StringType()),
])


# ---------------------------------------------------------------------------
# Listing
# ---------------------------------------------------------------------------
def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path, name) of the regular files directly inside ``folder``, names starting with ``_`` included."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        if status.isFile():
            p = status.getPath()
            out.append((p.toString(), p.getName()))
    return sorted(out, key=lambda x: x[1])


def file_kind(name: str) -> str | None:
    """``delimited``, ``workbook``, or None for lock, hidden and unknown files."""
    if name.startswith(".") or name.startswith("~"):
        return None
    lower = name.lower()
    if lower.endswith(DELIMITED_SUFFIXES):
        return "delimited"
    if lower.endswith(WORKBOOK_SUFFIXES):
        return "workbook"
    return None


def skip_reason(name: str) -> str:
    if name.startswith(".") or name.startswith("~"):
        return "hidden or lock file"
    return "unknown file type"


def local_path(path: str) -> str:
    """A path Python can open on an executor (local or mounted shared storage)."""
    if path.startswith("file:"):
        return re.sub(r"^file:(//)?", "", path)
    if "://" in path:
        raise ValueError(f"cannot open {path} without a mounted file system")
    return path


# ---------------------------------------------------------------------------
# Parsing (runs on executors, one file at a time)
# ---------------------------------------------------------------------------
def sniff_delimiter(sample: str) -> str:
    """The candidate separator that occurs most often in the header line (``;`` on a tie)."""
    header = sample.partition("\n")[0]
    counts = {d: header.count(d) for d in SNIFF_DELIMITERS}
    best = max(counts, key=lambda d: (counts[d], d == ";"))
    return best if counts[best] else ";"


def parse_delimited(data: bytes, encoding: str = "latin-1", sep: str | None = None) -> list[dict]:
    """Header row plus data rows as dicts of text.

    Short rows are padded.  A row with more fields than the header cannot be assigned to
    columns; it comes back without values and with an ``error`` that quotes it.
    """
    text = data.decode(encoding)
    if text.startswith("﻿"):
        text = text[1:]
    if sep is None:
        sep = sniff_delimiter(text)
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"'))
    if not rows:
        return []
    header = [h.strip() for h in rows[0]]
    out = []
    for line_no, row in enumerate(rows[1:], 1):
        if not row:
            continue
        if len(row) > len(header):
            out.append({"line_no": line_no, "values": None,
                        "error": f"{len(row)} fields under {len(header)} headers: {sep.join(row)}"})
            continue
        values = {h: (row[i] if i < len(row) and row[i] != "" else None) for i, h in enumerate(header)}
        out.append({"line_no": line_no, "values": values})
    return out


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", _NS):
        rid = s.get(f"{{{_NS['r']}}}id")
        target = targets[rid].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def parse_sheet(z: zipfile.ZipFile, part: str, shared: list[str]) -> list[list[str | None]]:
    root = ElementTree.fromstring(z.read(part))
    rows = []
    for row in root.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else i
            t = c.get("t")
            if t == "inlineStr":
                value = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if t == "s" and value is not None:
                    value = shared[int(value)]
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def parse_workbook(data: bytes, sheets: Sequence[str] | None = None) -> list[tuple[str, list[dict]]]:
    """Named sheets (or the first) as (sheet, rows); the first row of a sheet is its header."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sroot = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in sroot.findall("m:si", _NS):
            shared.append("".join(x.text or "" for x in si.iter(f"{{{_NS['m']}}}t")))
    available = workbook_sheets(z)
    wanted = available[:1] if not sheets else [s for s in available if s[0] in set(sheets)]
    out = []
    for name, part in wanted:
        grid = parse_sheet(z, part, shared)
        if not grid:
            out.append((name, []))
            continue
        header = [(h or "").strip() for h in grid[0]]
        rows = []
        for line_no, r in enumerate(grid[1:], 1):
            values = {h: (r[i] if i < len(r) and r[i] != "" else None)
                      for i, h in enumerate(header) if h}
            if any(v is not None for v in values.values()):
                rows.append({"line_no": line_no, "values": values})
        out.append((name, rows))
    return out


def _read_files(batches: Iterator[pd.DataFrame], sheets: Sequence[str] | None,
                encoding: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, name in zip(batch["path"], batch["name"]):
            kind = file_kind(name)
            try:
                if kind is None:
                    raise ValueError(skip_reason(name))
                with open(local_path(path), "rb") as fh:
                    data = fh.read()
                if kind == "delimited":
                    parsed = [(None, parse_delimited(data, encoding))]
                else:
                    parsed = parse_workbook(data, sheets)
                for sheet, rows in parsed:
                    for r in rows:
                        values = None if r["values"] is None else json.dumps(r["values"], ensure_ascii=False)
                        out.append((name, sheet, r["line_no"], values, r.get("error")))
            except Exception as exc:  # reported as a row, never dropped
                out.append((name, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=RAW_SCHEMA.fieldNames())


def read_folder_raw(spark: SparkSession, folder: str, sheets: Sequence[str] | None = None,
                    encoding: str = "latin-1") -> DataFrame:
    """Every file of ``folder`` parsed on the executors: one row per data line, or one per failed file.

    ``values_json`` maps header to text for a data line; ``read_error`` explains
    a skipped or unreadable file.
    """
    return read_files_raw(spark, list_folder(spark, folder), sheets, encoding)


def read_workbook_sheets(spark: SparkSession, paths: Sequence[str], sheets: Sequence[str] | None = None,
                         columns: Sequence[str] | None = None) -> DataFrame:
    """Named sheets (or the first sheet) of many workbooks, as text with file, sheet and row number.

    With ``columns`` the rows are aligned to them; otherwise ``values_json``
    keeps each row's header-to-text mapping.
    """
    files = [(p, os.path.basename(p.rstrip("/"))) for p in paths]
    raw = read_files_raw(spark, files, sheets)
    return aligned(raw, columns) if columns else raw


def read_files_raw(spark: SparkSession, files: Sequence[tuple[str, str]],
                   sheets: Sequence[str] | None = None, encoding: str = "latin-1") -> DataFrame:
    """Parse the given (path, name) files on the executors, one file per task."""
    files = list(files)
    if not files:
        return spark.createDataFrame([], RAW_SCHEMA)
    ship_package(spark)
    listing = spark.createDataFrame(pd.DataFrame(files, columns=["path", "name"]))
    listing = listing.repartition(len(files), "name")
    return listing.mapInPandas(lambda it: _read_files(it, sheets, encoding), RAW_SCHEMA)


def aligned(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data lines aligned by column name to ``columns`` (absent ones null)."""
    values = F.from_json("values_json", "map<string,string>")
    rows = raw.filter(F.col("read_error").isNull()).withColumn("_v", values)
    return rows.select("source_file", "sheet", "line_no",
                       *[F.col("_v").getItem(c).alias(c) for c in columns])


def rejected_files(raw: DataFrame) -> DataFrame:
    """Files (null ``line_no``) and single lines that could not be read, with the reason."""
    return raw.filter(F.col("read_error").isNotNull()).select("source_file", "line_no", "read_error")


def read_lead_folder(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Lead sheets and delimited files of one folder as text aligned to ``columns``."""
    return aligned(read_folder_raw(spark, folder), columns).drop("sheet")


def read_mailing_phones(spark: SparkSession, folder: str, phone_column: str = "Fone_1") -> DataFrame:
    """Phones of every mailing in a folder (``_`` names included, lock and hidden files skipped)."""
    raw = read_folder_raw(spark, folder)
    failed = rejected_files(raw).filter(~F.col("read_error").contains("hidden or lock"))
    phones = aligned(raw, [phone_column]).select(
        "source_file", F.col(phone_column).alias("telefone"))
    return phones.unionByName(failed.select("source_file", F.lit(None).cast("string").alias("telefone")),
                              allowMissingColumns=False)


# ---------------------------------------------------------------------------
# Writing named files
# ---------------------------------------------------------------------------
MANIFEST_SCHEMA = "file_name string, rows bigint"
UNNAMED = "unnamed.csv"


def delimited_line(fields: Sequence[Column], sep: str) -> Column:
    """One record as text: null is empty, and only fields that need quotes get them."""
    special = '["\r\n' + sep + "]"
    texts = [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    quoted = [F.when(t.rlike(special), F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(t)
              for t in texts]
    line = F.concat_ws(sep, *quoted)
    return F.when(line == "", '""').otherwise(line) if len(quoted) == 1 else line


def stage_named_files(df: DataFrame, folder: str, name_col: str, columns: Sequence[str], order_by: Sequence[str],
                      dialect: str = "latin1_semicolon") -> DataFrame:
    """Write each ``name_col`` group as one delimited file with a header; return ``file_name, rows``.

    Text that the dialect's encoding cannot hold fails the write.  Rows without a name go to
    ``UNNAMED``.  See :func:`stage_records` for how files are written.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}")
    encoding, sep = DIALECTS[dialect]
    header = F.lit(("\ufeff" if encoding == "utf-8-sig" else "") + sep.join(columns))
    line = delimited_line([F.col(c) for c in columns], sep)
    if encoding == "latin-1":
        header, line = (F.encode(text, "ISO-8859-1").cast("string") for text in (header, line))
    return stage_records(df, folder, F.col(name_col), header, line, order_by)


def stage_records(df: DataFrame, folder: str, name: Column, header: Column, record: Column, order_by: Sequence[str]) -> DataFrame:
    """Write the records of each ``name`` to one file below its header; return ``file_name, rows``.

    ``folder`` must hold no file of these names.  Records are written byte for byte and in
    ``order_by`` order by Spark's text writer, which streams them from a sort that spills, so a file
    may be larger than a task's memory.  Spark names the parts it writes; each is renamed afterwards.
    """
    spark = df.sparkSession
    named = F.coalesce(F.nullif(name, F.lit("")), F.lit(UNNAMED))
    order = {f"_by{i}": F.col(c) for i, c in enumerate(order_by)}
    rows = df.select(named.alias("_file"), header.alias("_header"), record.alias("_record"),
                     *(c.alias(k) for k, c in order.items())).persist(StorageLevel.MEMORY_AND_DISK)
    first = F.row_number().over(Window.partitionBy("_file").orderBy(*order)) == 1
    text = F.when(first, F.concat("_header", F.lit("\r\n"), "_record")).otherwise(F.col("_record"))
    parts = f"{folder}/_parts-{uuid.uuid4().hex}"
    store, place = hadoop_path(spark, parts)
    try:
        (rows.select("_file", text.alias("value")).write.partitionBy("_file").option("lineSep", "\r\n")
         .option("compression", "none").option("maxRecordsPerFile", 0).text(parts))
        counts = rows.groupBy(F.col("_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows")).collect()
        groups = [status.getPath() for status in store.listStatus(place) if status.isDirectory()]

        new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once: each step of the name is a call

        def rename(group) -> None:
            (part,) = [path for path in (f.getPath() for f in store.listStatus(group)) if path.getName().startswith("part-")]
            target = new_path(f"{folder}/{unquote(group.getName().removeprefix('_file='))}")
            if store.exists(target) or not store.rename(part, target):
                raise OSError(f"cannot rename {part.toString()} to {target.toString()}")

        with ThreadPoolExecutor(RENAMES) as pool:
            list(pool.map(rename, groups))
    finally:
        store.delete(place, True)
        rows.unpersist()
    return spark.createDataFrame(counts, MANIFEST_SCHEMA)


def write_named_files(df: DataFrame, folder: str, name_col: str, columns: Sequence[str], order_by: Sequence[str],
                      dialect: str = "latin1_semicolon") -> DataFrame:
    """Publish the files of :func:`stage_named_files` as the new content of ``folder``; return their manifest."""
    with publication(df.sparkSession, folder) as staged:
        return stage_named_files(df, staged, name_col, columns, order_by, dialect)


def write_delimited_parts(df: DataFrame, folder: str, dialect: str = "utf8_semicolon") -> None:
    """Bulk delimited output with Spark's CSV writer, one part file per task.

    Quotes with ``"`` and escapes quotes by doubling them, keeps leading and
    trailing spaces and writes empty text as an empty field.  Spark cannot write
    a byte-order mark, so that dialect goes through :func:`write_named_files`.
    """
    encoding, sep = DIALECTS[dialect]
    if encoding == "utf-8-sig":
        raise ValueError("byte-order-mark files are written with write_named_files")
    enc = "ISO-8859-1" if encoding == "latin-1" else "UTF-8"
    if enc == "ISO-8859-1":
        # Spark would replace characters Latin-1 cannot hold; fail instead.
        bad = F.lit(False)
        for c in df.columns:
            bad = bad | F.coalesce(F.col(c).cast("string").rlike(r"[^\x00-\xFF]"), F.lit(False))
        df = df.filter(F.when(bad, F.raise_error(F.lit("text outside Latin-1"))).otherwise(F.lit(True)))
    with publication(df.sparkSession, folder) as staged:
        (df.write.mode("append").option("header", True).option("sep", sep).option("encoding", enc)
         .option("quote", '"').option("escape", '"').option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(staged))


def write_audiences(audiences: dict[str, DataFrame], folder: str,
                    audience_col: str = "audience") -> DataFrame:
    """Write named audiences to one folder partitioned by audience name; returns their sizes
    as read back from the folder."""
    tagged = [df.withColumn(audience_col, F.lit(name)) for name, df in audiences.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    spark = out.sparkSession
    with publication(spark, folder) as staged:
        out.write.mode("append").partitionBy(audience_col).parquet(staged)
    return spark.read.parquet(folder).groupBy(audience_col).agg(F.count(F.lit(1)).alias("rows"))


def read_delimited_file(spark: SparkSession, path: str, dialect: str) -> DataFrame:
    """Read back one delimited file of a dialect with Spark's CSV source, all columns as text."""
    encoding, sep = DIALECTS[dialect]
    enc = {"latin-1": "ISO-8859-1", "utf-8-sig": "UTF-8", "utf-8": "UTF-8"}[encoding]
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", enc)
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("inferSchema", False).csv(path))
    if encoding == "utf-8-sig":
        first = df.columns[0]
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df
