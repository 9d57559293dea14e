"""Folder reading, dialect writing and named batch files, in fresh temporary folders."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from leadline.plans.exports import write_applicant_campaigns
from leadline.sources import files as FS

# All names, e-mails and numbers below are made up for the tests.
HEADER = "list_type;email;phone_1\r\n"


def write(folder, name, text, encoding="latin-1"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_folder_reader_skips_lock_hidden_and_unknown_files(spark, scratch):
    write(scratch, "_a.csv", HEADER + "inativa;a@example.com;11911111111\r\n")
    write(scratch, "~b.csv", HEADER + "inativa;b@example.com;11922222222\r\n")
    write(scratch, ".c.csv", HEADER + "inativa;c@example.com;11933333333\r\n")
    write(scratch, "d.TXT", "list_type;email;extra\r\nativa;d@example.com;x;\r\nativa;e@example.com\r\n")
    write(scratch, "e.pdf", "%PDF made up\n")
    raw = FS.read_folder_raw(spark, scratch)
    rows = FS.aligned(raw, ["list_type", "email", "phone_1"]).orderBy("source_file", "line_no").collect()
    assert [(r["source_file"], r["line_no"], r["email"], r["phone_1"]) for r in rows] == [
        ("_a.csv", 1, "a@example.com", "11911111111"), ("d.TXT", 2, "e@example.com", None)]
    rejected = {(r["source_file"], r["line_no"]) for r in FS.rejected_files(raw).collect()}
    assert rejected == {("~b.csv", None), (".c.csv", None), ("e.pdf", None), ("d.TXT", 1)}


def test_unreadable_file_is_reported(spark, scratch):
    # a deliberately corrupted workbook, made up for the test
    with open(os.path.join(scratch, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip archive")
    raw = FS.read_folder_raw(spark, scratch)
    errors = FS.rejected_files(raw).collect()
    assert len(errors) == 1 and "broken.xlsx" == errors[0]["source_file"]


def test_text_is_never_inferred_as_numbers(spark, scratch):
    write(scratch, "n.csv", "list_type;phone_1\r\ninativa;041973330693\r\ninativa;11973330693.0\r\n")
    rows = FS.aligned(FS.read_folder_raw(spark, scratch), ["phone_1"]).orderBy("line_no").collect()
    assert [r["phone_1"] for r in rows] == ["041973330693", "11973330693.0"]


@pytest.mark.parametrize("dialect", list(FS.DIALECTS))
def test_dialect_round_trip(spark, scratch, dialect):
    rows = [(1, "Ana; \"Bia\"", " spaced ", "x,y"), (2, "José", "", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string").withColumn("f", F.lit("out.csv"))
    manifest = FS.write_named_files(df, scratch, "f", ["id", "a", "b", "c"], ["id"], dialect).collect()
    assert manifest[0]["rows"] == 2
    data = open(os.path.join(scratch, "out.csv"), "rb").read()
    assert data.startswith(b"\xef\xbb\xbf") == (dialect == "utf8_bom_semicolon")
    assert b"\\" not in data
    back = FS.read_delimited_file(spark, os.path.join(scratch, "out.csv"), dialect).orderBy("id").collect()
    assert [(r["a"], r["b"] or "", r["c"]) for r in back] == [("Ana; \"Bia\"", " spaced ", "x,y"),
                                                             ("José", "", None)]


def test_latin1_write_fails_on_unencodable_text(spark, scratch):
    df = spark.createDataFrame([(1, "emoji ✓")], "id bigint, a string").withColumn("f", F.lit("x.csv"))
    with pytest.raises(Exception):
        FS.write_named_files(df, scratch, "f", ["id", "a"], ["id"], "latin1_semicolon").collect()
    assert not os.path.exists(os.path.join(scratch, "x.csv"))


def test_named_files_visible_and_replaced_on_rerun(spark, scratch):
    df = spark.createDataFrame([(i, f"_1605_pt{1 + i // 3}.csv") for i in range(7)], "id bigint, f string")
    for _ in range(2):
        FS.write_named_files(df, scratch, "f", ["id"], ["id"]).collect()
    names = sorted(n for n in os.listdir(scratch) if not n.startswith("."))
    assert names == ["_1605_pt1.csv", "_1605_pt2.csv", "_1605_pt3.csv"]
    assert open(os.path.join(scratch, "_1605_pt3.csv"), "rb").read() == b"id\r\n6\r\n"


def test_workbook_round_trip(spark, scratch):
    import io
    import zipfile
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>email</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>5</v></c></row>'
             '<row r="3"><c r="B3" t="inlineStr"><is><t>z@example.com</t></is></c></row>'
             '</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="leads" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>list_type</t></si><si><t>ativa</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    with open(os.path.join(scratch, "w.xlsx"), "wb") as fh:
        fh.write(buf.getvalue())
    rows = FS.aligned(FS.read_folder_raw(spark, scratch, sheets=["leads"]), ["list_type", "email"]) \
        .orderBy("line_no").collect()
    assert [(r["sheet"], r["line_no"], r["list_type"], r["email"]) for r in rows] == [
        ("leads", 1, "ativa", None), ("leads", 2, None, "z@example.com")]


def test_clean_leads_run_writes_layout_files(spark, sf001, scratch):
    from leadline.operators.layouts import DIALER_COLUMNS
    from leadline.plans import leads
    profile, manifest = leads.run_clean_leads(spark, sf001, scratch)
    assert profile.count() == 1
    rows = manifest.collect()
    assert rows and all(r["file_name"].startswith("_1605_Enfermagem_Inativo_01072026_V") for r in rows)
    for r in rows:
        text = open(os.path.join(scratch, r["file_name"]), encoding="latin-1", newline="").read()
        lines = text.split("\r\n")[:-1]
        assert lines[0] == ";".join(DIALER_COLUMNS) and len(lines) - 1 == r["rows"] <= 500


def test_campaign_files_and_rerun(spark, sf001, scratch):
    from leadline.plans import applicants
    first = applicants.write_campaign_files(spark, sf001, scratch).collect()
    again = applicants.write_campaign_files(spark, sf001, scratch).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    on_disk = sorted(os.listdir(os.path.join(scratch, "dialer")) + os.listdir(os.path.join(scratch, "message")))
    assert sorted(r["file_name"] for r in first) == [n for n in on_disk if not n.startswith(".")]
    dialer = [r for r in first if r["kind"] == "dialer"]
    data = open(os.path.join(scratch, "dialer", dialer[0]["file_name"]), "rb").read()
    assert data.startswith(b"\xef\xbb\xbf") and data.count(b"\r\n") - 1 == dialer[0]["rows"]


def test_flag_run_writes_audit(spark, sf001, scratch):
    from leadline.plans import leads
    steps = {r["step"]: r["rows_left"] for r in leads.run_flag_leads(spark, sf001, scratch).collect()}
    assert steps["candidates"] >= steps["is_movel"] >= steps["last_conct_blip"]
    assert spark.read.parquet(scratch).count() == steps["candidates"]


def test_bulk_delimited_parts_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 'Ana; "Bia"', " x "), (2, "", None)], "id bigint, a string, b string")
    target = os.path.join(scratch, "parts")
    FS.write_delimited_parts(df, target, "latin1_semicolon")
    back = FS.read_delimited_file(spark, target, "latin1_semicolon").orderBy("id").collect()
    assert [(r["a"] or "", r["b"]) for r in back] == [('Ana; "Bia"', " x "), ("", None)]
    bad = spark.createDataFrame([(1, "✓")], "id bigint, a string")
    with pytest.raises(Exception):
        FS.write_delimited_parts(bad, os.path.join(scratch, "bad"), "latin1_semicolon")


def test_write_audiences_partitions_by_name(spark, scratch):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    sizes = {r["audience"]: r["rows"] for r in FS.write_audiences({"base_a": a, "base_b": b}, scratch).collect()}
    assert sizes == {"base_a": 2, "base_b": 1}
    assert sorted(n for n in os.listdir(scratch) if n.startswith("audience=")) == ["audience=base_a", "audience=base_b"]


def test_mailing_phones_keep_underscore_files(spark, scratch):
    write(scratch, "_1605_Enf_V2_pt1.csv", "Fone_1;Nome\r\n11911111111;Ana\r\n11922222222.0;Bia\r\n")
    write(scratch, "~$_1605_Enf_V2_pt1.csv", "Fone_1\r\n11999999999\r\n")
    with open(os.path.join(scratch, "broken.xlsx"), "wb") as fh:
        fh.write(b"made up, not a workbook")
    rows = sorted((r["source_file"], r["telefone"]) for r in FS.read_mailing_phones(spark, scratch).collect())
    assert rows == [("_1605_Enf_V2_pt1.csv", "11911111111"), ("_1605_Enf_V2_pt1.csv", "11922222222.0"),
                    ("broken.xlsx", None)]


def test_lines_longer_than_the_header_are_reported(spark, scratch):
    with open(os.path.join(scratch, "_mailing.csv"), "w", encoding="latin-1") as file:
        file.write("Nome;Fone_1\nAna;11911111111\nBia;11922222222;extra\n")
    raw = FS.read_folder_raw(spark, scratch)
    assert [r["Fone_1"] for r in FS.aligned(raw, ["Fone_1"]).collect()] == ["11911111111"]
    (rejected,) = FS.rejected_files(raw).collect()
    assert rejected["line_no"] == 2 and "Bia;11922222222;extra" in rejected["read_error"]


def test_campaign_manifest_names_files_with_as_many_lines(spark, odd, scratch):
    rows = write_applicant_campaigns(spark, odd, scratch).collect()
    assert {r["kind"] for r in rows} == {"dialer", "message"}
    for r in rows:
        with open(os.path.join(scratch, r["kind"], r["file_name"]), encoding="utf-8-sig", newline="") as file:
            assert len(list(csv.reader(file, delimiter=";"))) == r["rows"] + 1
