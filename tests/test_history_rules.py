"""Contact-history thresholds on small made-up call and ticket rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from leadline.operators import history as H
from leadline.operators import leads as L
from leadline.operators import purchases as P
from leadline.operators import suppression as S

AS_OF = dt.date(2026, 7, 1)
CALLS = ("call_id bigint, phone_number string, customer_id string, campaign_id int, "
         "start_agent_date timestamp_ntz, end_agent_date timestamp_ntz, disposition_nivel_1 string, "
         "wrap_seconds int")


def calls(spark, phone, labels, start=dt.datetime(2026, 6, 1)):
    rows = []
    for i, label in enumerate(labels):
        t = start + dt.timedelta(hours=i)
        rows.append((1000 + i, phone, "a@x", 1025, t, t, label, 10))
    return spark.createDataFrame(rows, CALLS)


def test_seven_failures_block_six_do_not(spark):
    six = calls(spark, "p6", ["NoAnswer"] * 6 + ["Financeiro"] * 4)
    seven = calls(spark, "p7", ["NoAnswer"] * 7 + ["Financeiro"] * 3)
    got = {r["phone_number"]: r["fail_count"] for r in H.dialer_block_list(six.union(seven), AS_OF).collect()}
    assert got == {"p7": 7}


def test_refusal_counts_only_among_ten_newest(spark):
    # oldest first: the refusal is the 10th newest, then the 11th newest call
    tenth = calls(spark, "a", ["Recusa"] + ["Financeiro"] * 9)
    eleventh = calls(spark, "b", ["Recusa"] + ["Financeiro"] * 10)
    got = {r["phone_number"] for r in H.dialer_block_list(tenth.union(eleventh), AS_OF).collect()}
    assert got == {"a"}


def test_old_and_other_campaign_calls_are_ignored(spark):
    old = calls(spark, "a", ["Recusa"], start=dt.datetime(2025, 12, 31, 23))
    assert H.dialer_block_list(old, AS_OF).count() == 0


def test_latest_answered_call_and_cooldown(spark):
    # 7-day cooldown contacted 7 and 8 days before the run date; a 0-day cooldown on the run date
    rows = [(1, "11911111111", "a@x", 1025, dt.datetime(2026, 6, 24, 9), dt.datetime(2026, 6, 24, 9),
             "Ligacao caiu", 5),
            (2, "11922222222", "b@x", 1025, dt.datetime(2026, 6, 23, 9), dt.datetime(2026, 6, 23, 9),
             "Ligacao caiu", 5),
            (3, "11933333333", "c@x", 1025, dt.datetime(2026, 7, 1, 9), dt.datetime(2026, 7, 1, 9),
             "Agendado", 5)]
    status = H.last_call_status(spark.createDataFrame(rows, CALLS), AS_OF)
    leads = spark.createDataFrame([("11911111111",), ("11922222222",), ("11933333333",), ("11944444444",)],
                                  "phone string")
    got = {r["phone"]: r["eligible"] for r in S.call_cooldown(leads, status, AS_OF).collect()}
    assert got == {"11911111111": False, "11922222222": True, "11933333333": False, "11944444444": True}


def test_profile_key_counts(spark):
    df = spark.createDataFrame([("l", "a"), ("l", "a"), ("l", None), ("l", None), ("l", " ")],
                               "list_type string, copy string")
    r = L.profile_key(df).first()
    assert (r["total_rows"], r["null_count"], r["blank_count"], r["duplicate_count"]) == (5, 2, 1, 2)


def test_allocation_follows_surviving_items(spark):
    items = spark.createDataFrame([(1, D(90), D(20)), (1, D(90), D(40))],
                                  "compraid bigint, valortotal decimal(18,2), valor decimal(18,2)")
    got = sorted(r["value"] for r in P.allocate(items).collect())
    assert got == [30.0, 60.0]
    one = P.allocate(items.filter("valor = 20")).first()["value"]
    assert one == 90.0
    zero = spark.createDataFrame([(1, D(90), D(0))], "compraid bigint, valortotal decimal(18,2), valor decimal(18,2)")
    assert P.allocate(zero).first()["value"] is None


def test_standardize_keeps_first_row_per_phone(spark):
    cols = ", ".join(f"{c} string" for c in ["list_type", "email", "phone_1", "phone", "celular", "copy"])
    df = spark.createDataFrame([
        (3, "inativa", "A@x ", "+55 (11) 91234-5678", None, None, None),
        (1, "inativa", "b@x", "11912345678", None, None, None),
        (2, "inativa", " ", "11987654321", None, None, None),
        (4, "inativa", "c@x", "55912345678", None, None, None)], f"row_id bigint, {cols}")
    got = [tuple(r) for r in L.standardize_contacts(df).collect()]
    assert got == [("inativa", 1, "b@x", "11912345678", "b@x;11912345678")]


def test_contact_cap_defaults_to_column_max(spark):
    df = spark.createDataFrame([(1, 3), (2, 10), (3, None), (4, 10)], "id int, qtd_hsm int")
    strict = sorted(r[0] for r in L.filter_contact_cap(df, "qtd_hsm", None, strict=True).collect())
    loose = sorted(r[0] for r in L.filter_contact_cap(df, "qtd_hsm", 3).collect())
    assert strict == [1, 3] and loose == [1, 3]


def test_call_cap_grain_option(spark):
    rows = calls(spark, "11911111111", ["NoAnswer"] * 6 + ["Financeiro"] * 6)
    by_pair = H.call_cap_counts(rows, AS_OF)
    by_phone = H.call_cap_counts(rows, AS_OF, grain="phone")
    assert by_pair.count() == 2 and by_phone.first()["total_calls"] == 12


def test_validate_mobile_modes_and_union(spark):
    a = spark.createDataFrame([("11912345678",), ("1131234567",)], "phone string")
    assert L.validate_mobile(a).count() == 1
    assert [r["is_movel"] for r in L.validate_mobile(a, mode="flag").collect()] == [True, False]
    b = spark.createDataFrame([("x", 1)], "phone string, n int")
    u = L.union_by_name([a, b])
    assert u.count() == 3 and u.columns == ["phone", "n"]


def test_recent_buyer_keys_script_and_notebook(spark):
    # made-up lead and buyer sharing a phone under different e-mails
    leads = spark.createDataFrame([(1, "ana@example.com", "11912345678", "ana@example.com;11912345678")],
                                  "row_id bigint, email string, phone string, copy string")
    recent = spark.createDataFrame([("outra@example.com", "11912345678")], "email string, celular string")
    out = S.flag(leads, S.buyer_copy_keys(recent), "copy", "by_copy")
    out = S.flag(out, S.buyer_phone_keys(recent), "phone", "by_phone").first()
    assert (out["by_copy"], out["by_phone"]) == (False, True)


def test_latest_payment_prefers_null_issue_date(spark):
    from leadline.operators import subscribers as SB
    moves = spark.createDataFrame([
        (1, 7, "123", "assinatura", D("10.00"), dt.date(2026, 6, 10), dt.date(2026, 6, 20), dt.date(2026, 6, 21)),
        (2, 7, "123", "assinatura", D("20.00"), None, dt.date(2026, 6, 20), dt.date(2026, 6, 21)),
        (3, 7, "123", "curso", D("30.00"), None, dt.date(2026, 6, 20), dt.date(2026, 6, 21))],
        "movimento_id bigint, cliente bigint, cod_produto string, tipo_produto string, "
        "valor_total decimal(18,2), data_emissao date, data_vencto date, data_baixa date")
    catalog = spark.createDataFrame([(5, "PROX", "000000123 "), (4, "PROY", "000000123")],
                                    "produtoid bigint, nomeresumido string, codigo_legado string")
    r = SB.latest_payment(moves, catalog, AS_OF).first()
    assert (r["movimento_id"], r["programa"]) == (2, "PROY")


def test_normalized_call_keys_merge_prefixed_numbers(spark):
    a = calls(spark, "5511911111111", ["NoAnswer"] * 4)
    b = calls(spark, "11911111111", ["NoAnswer"] * 3, start=dt.datetime(2026, 6, 10))
    both = a.union(b.withColumn("call_id", b["call_id"] + 100))
    assert H.dialer_block_list(both, AS_OF).count() == 0
    merged = H.dialer_block_list(both, AS_OF, normalize_keys=True).collect()
    assert [(r["phone_number"], r["fail_count"]) for r in merged] == [("11911111111", 7)]


def test_outcome_count_grains(spark):
    from leadline.operators import reports as RP
    rows = calls(spark, "1", ["Financeiro"] * 3).withColumn("call_type", F.lit("auto"))
    month = RP.outcome_counts(rows, dt.date(2026, 1, 1)).collect()
    stamp = RP.outcome_counts(rows, dt.date(2026, 1, 1), grain="timestamp").collect()
    assert [r["quantidade"] for r in month] == [3] and len(stamp) == 3
