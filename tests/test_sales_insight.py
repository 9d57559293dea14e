"""Attribution, attempts, baskets, carts and templates on small made-up tables, against plain Python or by hand."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal as D

import pytest

from leadline.operators import applicants as AP
from leadline.operators import history as H
from leadline.operators import profiles as PF
from leadline.operators import purchases as P
from leadline.operators import suppression as S

DAY = dt.datetime(2026, 6, 10)
CALLS = "call_id long, phone_number string, start_agent_date timestamp_ntz, wrap_seconds int, campaign_id long"
BUYERS = "clienteid long, celular string"
PHONES = ["11900000001", "11900000002", "11900000003"]


def calls_of(rng, n, span_minutes):
    # Two thirds of the calls go to the first number, many of them within one minute.
    return [(i, rng.choice([PHONES[0], *PHONES]), DAY - dt.timedelta(seconds=rng.randrange(60 * span_minutes)),
             rng.choice([None, 0, 5]), 1605) for i in range(n)]


@pytest.mark.parametrize("span", [3, 300, 60 * 24 * 45])
def test_attribution_equals_a_search_through_all_calls(spark, span):
    rng = random.Random(span)
    calls = calls_of(rng, 300, span)
    sold = [(k, k % 3, DAY - dt.timedelta(seconds=rng.randrange(60 * span)), "P") for k in range(60)]
    sold += [(60, 0, calls[0][2], "P"), (61, 0, DAY, "H")]
    found = PF.attribute_purchases(
        spark.createDataFrame(sold, "compraid long, clienteid long, datahora timestamp_ntz, ambiente string"),
        spark.createDataFrame(list(enumerate(PHONES)), BUYERS), spark.createDataFrame(calls + calls[:20], CALLS))
    expected = {}
    for k, buyer, at, kind in sold:
        near = [(c[2], c[0]) for c in calls if c[1] == PHONES[buyer] and (c[3] or 0) > 0
                and at - dt.timedelta(days=30) <= c[2] < at]
        if near and kind == "P":
            expected[k] = (max(near)[1], (at - max(near)[0]).days)
    assert {r.compraid: (r.call_id, r.days_before) for r in found.collect()} == expected


def test_attempts_count_calls_up_to_the_first_answer(spark):
    calls = calls_of(random.Random(5), 40, 600) + [(99, None, DAY, 5, 1605), (98, "12", DAY, None, 1605)]
    tried, answered = Counter(), Counter()
    for _, own in itertools.groupby(sorted((c for c in calls if c[1]), key=lambda c: (c[1], c[2], c[0])), lambda c: c[1]):
        for n, call in enumerate(own, 1):
            tried[n] += 1
            if call[3]:
                answered[n] += 1
                break
    found = PF.attempts_until_answer(spark.createDataFrame(calls + calls[:9], CALLS)).collect()
    assert {r.attempt: (r.tried, r.answered) for r in found} == {n: (tried[n], answered[n]) for n in tried}
    # A number that never answers fills every attempt up to its last.
    silent = [(k, "13", DAY + dt.timedelta(hours=k), 0, 1605) for k in range(4)]
    rows = PF.attempts_until_answer(spark.createDataFrame(silent, CALLS)).orderBy("attempt").collect()
    assert [(r.attempt, r.tried, r.answered) for r in rows] == [(n, 1, 0) for n in (1, 2, 3, 4)]


def test_template_conversion_counts_buyers_inside_the_window(spark):
    month = dt.timedelta(days=30)
    tickets = [(1, "promo", PHONES[0], DAY, DAY), (1, "promo", PHONES[0], DAY, DAY), (2, "promo", PHONES[1], DAY, None),
               (3, "promo", PHONES[2], DAY, None), (4, "promo", None, DAY, None), (5, None, PHONES[0], DAY, DAY),
               (6, "news", None, DAY, DAY)]
    second = dt.timedelta(seconds=1)
    sold = [(1, 0, DAY, "P"), (2, 1, DAY + month, "P"), (3, 1, DAY - second, "P"), (4, 2, DAY + month - second, "P")]
    rows = PF.template_conversion(
        spark.createDataFrame(tickets, "ticket_id long, template string, phonenumber_clean string, "
                                       "started_date timestamp_ntz, attendance_started_at timestamp_ntz"),
        spark.createDataFrame(sold, "compraid long, clienteid long, datahora timestamp_ntz, ambiente string"),
        spark.createDataFrame(list(enumerate(PHONES)), BUYERS)).collect()
    assert {r.template: tuple(r)[1:] for r in rows} == {"promo": (4, 1, 3, 2, 2 / 3), "news": (1, 1, 0, 0, None)}


def test_programs_bought_together(spark):
    baskets = {1: "AB", 2: "AB", 3: "A", 4: "ABC", 5: "C"}
    items = [(buyer, "ABC".index(p)) for buyer, own in baskets.items() for p in own] * 2
    rows = P.programs_bought_together(
        spark.createDataFrame([(b, b, "P") for b in baskets], "compraid long, clienteid long, ambiente string"),
        spark.createDataFrame(items, "compraid long, produtoid long"),
        spark.createDataFrame([(i, f"PROG {p}", "P") for i, p in enumerate("ABC")],
                              "produtoid long, nomeresumido string, tipoproduto string")).collect()
    counts = sorted((r.buyers_both, r.buyers_a, r.buyers_b, round(r.lift, 4)) for r in rows)
    assert counts == [(1, 3, 2, 0.8333), (1, 4, 2, 0.625), (3, 4, 3, 1.25)]


def test_cart_recovery(spark):
    carts = [("PRONUTRI", " 7 "), ("PRONUTRI", "7"), ("PRONUTRI", "8"), ("PROMEVET", "7"), ("PROMEVET", " "), ("PROMEVET", None)]
    sold = [(1, 7, D("10.00"), "P"), (1, 7, D("10.00"), "P"), (2, 7, None, "P"), (3, 8, D("5.00"), "H")]
    rows = P.cart_recovery(spark.createDataFrame(carts, "programa string, requestid string"), spark.createDataFrame(
        sold, "compraid long, requestid long, valortotal decimal(18,2), ambiente string")).collect()
    assert {r.area: tuple(r)[1:] for r in rows} == {"Nutrição": (2, 1, 0.5, D("10.00")), "Veterinária": (1, 1, 1.0, D("10.00"))}


def test_limits_without_a_given_one(spark):
    rows = spark.createDataFrame([(1, 2, 0), (2, None, 3), (3, 1, 2)], "cod_candidato long, qtd_call long, qtd_hsm int")
    assert AP.default_limits(rows) == (2, 3)
    assert AP.default_limits(rows.filter("qtd_call is null")) == (None, 3)

    def kept(limit, strict):
        return [r[0] for r in rows.filter(AP.within_limit(limit, strict)).orderBy("cod_candidato").collect()]

    assert (kept(2, False), kept(3, True), kept(None, False)) == ([1, 3], [1, 3], [])


def test_call_cap_by_phone_and_last_chat_label(spark):
    counts = spark.createDataFrame([("(11) 9", "Sim", 2), ("119", None, 3), ("x", "Sim", 1), (None, "Sim", 1)],
                                   "phone_number string, disposition_nivel_1 string, total_calls long")
    assert [tuple(r) for r in H.call_cap_by_phone(counts).collect()] == [("119", 5, 2)]
    chats = spark.createDataFrame([("119", "Não_Retorno"), ("118", "Retornar")], "contact_id_trimmed string, status_retorno string")
    leads = spark.createDataFrame([("119",), ("118",)], "phone string")
    assert [r[0] for r in S.suppress_last_chat(leads, chats, "Não_Retorno").collect()] == ["118"]
    assert S.suppress_last_chat(leads, chats).count() == 2
