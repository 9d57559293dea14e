"""Sales and applicant jobs on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from leadline.operators import applicants as AP
from leadline.operators import purchases as P

AS_OF = dt.date(2026, 7, 1)


def sales_tables(spark):
    at = dt.datetime(2026, 6, 10, 15)
    purchases = spark.createDataFrame(
        [(1, 7, 1, at, D("90.00"), "pix", None, "P"), (2, 7, 2, at, D("50.00"), "card", "123", "P"),
         (3, 7, 3, at, D("10.00"), "card", None, "H"), (4, 8, 4, at, D("10.00"), "card", None, "P"),
         (5, 7, 5, dt.datetime(2026, 1, 2), D("10.00"), "card", None, "P")],
        "compraid long, clienteid long, requestid long, datahora timestamp_ntz, valortotal decimal(18,2), "
        "formapagamento string, codVendedor string, ambiente string")
    items = spark.createDataFrame([(k * 10 + i, k, i, D(v)) for k in range(1, 6) for i, v in ((1, "60.00"), (2, "40.00"))],
                                  "compraitemid long, compraid long, produtoid long, valor decimal(18,2)")
    catalog = spark.createDataFrame([(1, "PROATO", "P", None, "1"), (2, "PROURGEM", "P", None, "2")],
                                    "produtoid long, nomeresumido string, tipoproduto string, program_area string, codigo_legado string")
    buyers = spark.createDataFrame([(7, "Ana", "ANA@X.EXAMPLE", "(11) 91234-5678", "A", "SP"), (8, "Conta teste", "t@x.example", None, "A", "SP")],
                                   "clienteid long, nome string, email string, celular string, cidade string, UF string")
    return purchases, items, catalog, buyers


def test_recent_purchases_share_out_the_order_total(spark):
    # Only order 1 counts: 2 has a left-out seller, 3 is a trial, 4 a test buyer, 5 is too old.
    rows = {r.product_id: r for r in P.recent_purchases(*sales_tables(spark), AS_OF).collect()}
    assert {k: (r.id, round(r.value, 2), r.email, r.dt) for k, r in rows.items()} == {
        1: (1, 54.0, "ana@x.example", dt.date(2026, 6, 10)), 2: (1, 36.0, "ana@x.example", dt.date(2026, 6, 10))}


def test_daily_sales_by_channel(spark):
    # Orders 1 and 2 count here; order 1 has no seller and is a sale of the site.
    (row,) = P.daily_sales_report(*sales_tables(spark), dt.date(2026, 6, 1)).collect()
    assert (row.data, row.vendas_geral, round(row.receita_geral, 2)) == (dt.date(2026, 6, 10), 4, 140.0)
    assert row.ven_site == 2 and round(row.receita_site, 2) == 90.0


def test_applicant_audience_leaves_out_the_finished_and_unwilling(spark):
    def row(k, stage="lead", status="Inscrito", school=True, tag=None, phone="(11) 91234-5678"):
        at = dt.datetime(2026, 6, 1)
        return (k, "14", "ana", "a@x.example", "9", None, phone, at, "A", "B", "ENEM", status, at, at, None, tag, stage, school)

    rows = [row(1), row(2, stage="enrolled"), row(3, status="Matriculado"), row(4, school=False), row(5, school=None),
            row(6, tag="Recusa"), row(7, phone="(11) 90000-0000")]
    applicants = spark.createDataFrame(
        rows, "subscription_id long, sk_product string, name string, email string, contact_id string, cpf string, phone string, "
              "registration_at timestamp_ntz, campus string, last_course_name string, ingress_mode string, subscription_status string, "
              "last_activity_at timestamp_ntz, last_ticket_interaction_at timestamp_ntz, hsm_count int, last_ticket_tag string, "
              "person_stage string, is_high_school_graduate boolean")
    calls = spark.createDataFrame([("11900000000", AP.R.DO_NOT_CONTACT_LABEL)], "telefone string, last_tab string")
    found = {r.cod_candidato: r for r in AP.audience(applicants, calls, dt.date(2026, 1, 1)).collect()}
    assert sorted(found) == [1, 5]
    assert (found[1].ies, found[1].nome, found[1].celular, found[1].qtd_hsm) == ("PUCPR", "ANA", "11912345678", 0)
