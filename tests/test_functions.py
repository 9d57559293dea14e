"""Column builders and rule lists on small made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadline.functions import rules as R
from leadline.functions import text as T
from leadline.functions.dates import business_date, weekday_week_label


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_digits_and_country_code(spark):
    assert one(spark, T.strip_country_code("v"), "+55 (11) 91234-5678") == "11912345678"
    assert one(spark, T.strip_country_code("v"), "55912345678") == "912345678"
    assert one(spark, T.digits_only("v"), None) is None


def test_mobile_rule(spark):
    assert one(spark, T.is_mobile("v"), "11912345678") is True
    assert one(spark, T.is_mobile("v"), "1131234567") is False
    assert one(spark, T.is_mobile("v"), "11812345678") is False


def test_email_strips_tabs_and_unicode_spaces(spark):
    assert one(spark, T.normalize_email("v"), "\t Ana@Example.COM ") == "ana@example.com"


def test_contact_key_null_when_part_missing(spark):
    df = spark.createDataFrame([("a@x", None), ("a@x", "1")], "e string, p string")
    assert [r[0] for r in df.select(T.contact_key("e", "p")).collect()] == [None, "a@x;1"]


def test_concat_skip_nulls(spark):
    df = spark.createDataFrame([(None, None), ("41", None)], "a string, b string")
    assert [r[0] for r in df.select(T.concat_skip_nulls("a", "b")).collect()] == ["", "41"]


@pytest.mark.parametrize("name,script,notebook", [
    ("ANA-MARIA LUZ", "Ana-Maria", "Ana-maria"), (" BIA", "", ""), (None, "", None),
    ("joão silva", "João", "João"), ("ÉRICA", "Érica", "Érica")])
def test_first_names(spark, name, script, notebook):
    assert one(spark, T.first_name_script("v"), name) == script
    assert one(spark, T.first_name_notebook("v"), name) == notebook


def test_fold_accents(spark):
    assert one(spark, T.fold_accents("v"), "ProTerapêutica") == "PROTERAPEUTICA"
    assert one(spark, T.fold_accents("v"), None) == "NONE"


@pytest.mark.parametrize("part,whole,expected", [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67),
                                                 (1, 0, None), (5, 5, 100.0), (1, 80000, 0.0),
                                                 (1, 40000, 0.0), (3, 40000, 0.01)])
def test_percent_half_even(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "a bigint, b bigint")
    assert df.select(T.percent_half_even("a", "b")).first()[0] == expected


def test_business_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2), None), (dt.datetime(2024, 1, 1, 2), "8123"),
                                (dt.datetime(2024, 1, 1, 2), "8000")], "ts timestamp_ntz, s string")
    got = [r[0] for r in df.select(business_date("ts", "s")).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2023, 12, 31)]


def test_weekday_week_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(weekday_week_label("d")).collect()] == ["Domingo_W1", "Segunda_W2"]


def test_list_type_and_area(spark):
    df = spark.createDataFrame([("1025", "enf_INATIVA"), ("1690", "medic_ativa"), ("1025", None)],
                               "c string, t string")
    rows = df.select(R.list_type("c", "t"), R.list_area("t")).collect()
    assert [tuple(r) for r in rows] == [("inativa", "Enfermagem"), ("Chamada_manual", "Medicina"),
                                        (None, "Outras Áreas")]


def test_call_rules_are_accent_sensitive(spark):
    df = spark.createDataFrame([("Matricula",), ("Matrícula",), ("NAO ACIONAR",), (None,)], "v string")
    rows = df.select(R.call_cooldown_days("v"), R.call_return_status("v")).collect()
    assert [tuple(r) for r in rows] == [(30, "retornar"), (0, "retornar"), (0, "Não retornar"),
                                        (0, "retornar")]


def test_chat_rules_literal_and_corrected(spark):
    df = spark.createDataFrame([("Sem tempo",), ("",), (None,), ("Sem tag",)], "v string")
    lit = [r[0] for r in df.select(R.chat_cooldown_days("v", True)).collect()]
    fixed = [r[0] for r in df.select(R.chat_cooldown_days("v", False)).collect()]
    assert lit == [0, 0, 10, 0]
    assert fixed == [180, 0, 10, 0]


def test_sales_channel_variants(spark):
    df = spark.createDataFrame([("9186",), ("9001",), (None,), ("R12",), ("8000",)], "v string")
    rep = [r[0] for r in df.select(R.sales_channel("v", "report")).collect()]
    cle = [r[0] for r in df.select(R.sales_channel("v", "cleaner")).collect()]
    assert rep == ["Receptivo", "Call Center", "eCommerce", "Renovacao", "Representantes"]
    assert cle == ["Call Center", "Receptivo", "eCommerce", "Renovacao", "Representantes"]


def test_cart_program_area(spark):
    df = spark.createDataFrame([("PROPSICOMED",), ("ProTerapêutica",), (None,), ("PROFISIO/TO+",)],
                               "v string")
    got = [r[0] for r in df.select(R.cart_program_area(T.fold_accents("v"))).collect()]
    assert got == ["Psicologia", "Medicina", "Não identificado", "Fisioterapia"]


def test_product_area_report_order(spark):
    df = spark.createDataFrame([("PROPSICOMED", None), ("PROENF-URG", None), ("X", "Saúde Mental"),
                                ("PROPSICO", None), ("OUTRO", None)], "n string, a string")
    rep = [r[0] for r in df.select(R.product_area("n", "a", "report")).collect()]
    cle = [r[0] for r in df.select(R.product_area("n", "a", "cleaner")).collect()]
    assert rep == ["Psiquiatria", "Enfermagem", "Psicologia", "Psicologia", "Outras Áreas"]
    assert cle == [None, "Enfermagem", "Saúde Mental", None, None]


def test_admission_modes(spark):
    df = spark.createDataFrame([("75",), ("TransferênciaInterna x",), ("vestibular 2",), ("11-1",),
                                ("Outro",), (None,)], "v string")
    got = [r[0] for r in df.select(R.decode_admission_mode("v")).collect()]
    assert got == ["PROUNI", "Transferencia Interna", "Vestibular online", "2º Graduação", "Outro", None]


def test_canonical_program(spark):
    df = spark.createDataFrame([("PROURGEM",), ("prourgem",), (None,)], "v string")
    assert [r[0] for r in df.select(R.canonical_program("v")).collect()] == ["PROURGEN", "prourgem", None]


def test_do_not_contact(spark):
    df = spark.createDataFrame([("Recusa",), ("Duvida",), (None,)], "v string")
    assert [r[0] for r in df.select(R.mark_do_not_contact(F.col("v"))).collect()] == [
        "Não_acionar", "Duvida", None]


def test_country_code_modes(spark):
    df = spark.createDataFrame([("5511912345678",), ("55912345678",), ("11912345678",)], "v string")
    got = {m: [r[0] for r in df.select(T.strip_country_code_mode("v", m)).collect()]
           for m in ("always", "by_length", "never")}
    assert got["always"] == ["11912345678", "912345678", "11912345678"]
    assert got["by_length"] == ["11912345678", "55912345678", "11912345678"]
    assert got["never"] == ["5511912345678", "55912345678", "11912345678"]


def test_array_tag_matching(spark):
    df = spark.createDataFrame([(["Resposta automatica", None, "ok"],), ([],), (None,)], "t array<string>")
    rows = df.select(T.count_matching("t", "automatica"), T.any_matching("t", "automatica")).collect()
    assert [tuple(r) for r in rows] == [(1, True), (0, False), (0, False)]


def test_days_since_is_lenient(spark):
    from leadline.functions.dates import days_since
    df = spark.createDataFrame([("24/06/2026",), ("2026-06-21",), ("garbage",), (None,)], "v string")
    assert [r[0] for r in df.select(days_since("v", dt.date(2026, 7, 1))).collect()] == [7, 10, 0, 0]


def test_batch_file_name_template(spark):
    df = spark.createDataFrame([(500, 2)], "rows bigint, part int")
    name = T.batch_file_name("_1605_{area}_V{rows}_pt{part}.csv", area="Enfermagem",
                             rows=F.col("rows"), part=F.col("part"))
    assert df.select(name).first()[0] == "_1605_Enfermagem_V500_pt2.csv"


def test_cart_rule_order_option(spark):
    df = spark.createDataFrame([("PROPSICOMED",)], "v string")
    cart = df.select(R.cart_program_area_ordered(T.fold_accents("v"), "cart")).first()[0]
    report = df.select(R.cart_program_area_ordered(T.fold_accents("v"), "report")).first()[0]
    assert (cart, report) == ("Psicologia", "Psiquiatria")
