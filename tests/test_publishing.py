"""Published files: whole runs only, exact content, and files named by the returned rows."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from leadline.plans import exports as EX
from leadline.plans import leads as LE
from leadline.sources import files as FS


def names(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def records(path, encoding="latin-1"):
    with open(path, encoding=encoding, newline="") as file:
        return list(csv.reader(file, delimiter=";"))


def test_a_failed_run_leaves_the_published_files(spark, scratch):
    folder = f"{scratch}/out"
    good = spark.createDataFrame([(1, "a", "x.csv"), (2, "b", "y.csv")], "id bigint, a string, f string")
    FS.write_named_files(good, folder, "f", ["a"], ["id"])
    bad = spark.createDataFrame([(1, "new", "x.csv"), (2, "✓", "z.csv")], good.schema)
    with pytest.raises(Exception, match="(?i)character|encod|unmappable"):
        FS.write_named_files(bad, folder, "f", ["a"], ["id"])
    assert names(folder) == ["x.csv", "y.csv"] and records(f"{folder}/x.csv") == [["a"], ["a"]]
    assert names(scratch) == ["out"]


def test_one_large_file_keeps_its_order(spark, scratch):
    rows = spark.range(300_000).select(F.col("id"), F.concat(F.lit('é;"'), F.col("id")).alias("text"),
                                       F.when(F.col("id") % 10 > 0, "big = 100%.csv").otherwise("").alias("f"))
    manifest = FS.write_named_files(rows.repartition(8), f"{scratch}/out", "f", ["id", "text"], ["id"], "utf8_bom_semicolon")
    assert {r.file_name: r.rows for r in manifest.collect()} == {"big = 100%.csv": 270_000, FS.UNNAMED: 30_000}
    found = records(f"{scratch}/out/big = 100%.csv", "utf-8-sig")
    assert found == [["id", "text"], *([str(k), f'é;"{k}'] for k in range(300_000) if k % 10)]


def test_fields_are_written_like_the_csv_module_does(spark, scratch):
    texts = ["plain", " spaced ", "a;b", 'say "x"', "two\r\nlines", "", None, "a,b", '"']
    rows = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "id long, a string, b string").withColumn("f", F.lit("t.csv"))
    for columns in (["a", "b"], ["a"]):
        FS.write_named_files(rows, f"{scratch}/out", "f", columns, ["id"])
        with open(f"{scratch}/wanted.csv", "w", encoding="latin-1", newline="") as file:
            csv.writer(file, delimiter=";").writerows([columns, *([t or ""] * len(columns) for t in texts)])
        assert open(f"{scratch}/out/t.csv", "rb").read() == open(f"{scratch}/wanted.csv", "rb").read()


@pytest.mark.parametrize("job, encoding", [
    (EX.publish_clean_leads, "latin-1"), (EX.publish_clean_active_leads, "latin-1"), (EX.publish_clean_cart_leads, "latin-1"),
    (EX.publish_applicant_dialer_batches, "utf-8-sig"), (EX.publish_applicant_message_batches, "utf-8")])
def test_returned_rows_name_the_written_files(spark, sf001, scratch, job, encoding):
    rows = job(spark, sf001, f"{scratch}/out")
    size = "file_rows" if "file_rows" in rows.columns else "part_rows"
    told = {(r["file_name"], r[size]): r["count"] for r in rows.groupBy("file_name", size).count().collect()}
    assert told and names(f"{scratch}/out") == sorted(name for name, _ in told)
    for (name, rows_told), held in told.items():
        assert len(records(f"{scratch}/out/{name}", encoding)) - 1 == held == rows_told


def test_flag_audit_and_its_counts_agree(spark, odd, scratch):
    audit = EX.publish_lead_flags(spark, odd, f"{scratch}/out")
    steps = {r.step: r.rows_left for r in LE.run_flag_leads(spark, odd, f"{scratch}/again").collect()}
    assert audit.count() == steps["candidates"]
    assert audit.filter("manter_contato").count() == steps["last_conct_blip"]
