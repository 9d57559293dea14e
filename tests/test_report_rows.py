"""Dialer reports and sales classifications on small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from leadline.plans import purchases as PU
from leadline.plans import reports as RE
from leadline.sources.tables import table_schema


def table(spark, folder, name, columns, rows):
    """Write a table of the given columns; the others are null."""
    full = [tuple(dict(zip(columns, row, strict=True)).get(c) for c in table_schema(name).names) for row in rows]
    spark.createDataFrame(full, table_schema(name)).write.parquet(f"{folder}/{name}.parquet")


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


WEDNESDAY, MONDAY = dt.date(2026, 5, 13), dt.date(2026, 5, 18)


@pytest.fixture()
def calls(spark, scratch):
    at = lambda day, hour, minute=0: dt.datetime(day.year, day.month, day.day, hour, minute)
    rows = [(1605, "Enf_Inativo", "Agendado", at(WEDNESDAY, 10, 5), 30), (1605, "Enf_Inativo", "Agendado", at(WEDNESDAY, 10, 50), 0),
            (1605, "Enf_Inativo", "Recado", at(WEDNESDAY, 11), 12), (1690, "Fisio cancelados", "Agendado", at(WEDNESDAY, 10), 5),
            (1605, None, "Recado", at(MONDAY, 9), None), (9999, "Medicos ativos", "Agendado", at(WEDNESDAY, 10), 5),
            (1605, "Saude MENTAL eventos", "Agendado", dt.datetime(2026, 4, 30, 23, 59), 5)]
    table(spark, scratch, "dialer_calls", ["call_id", "campaign_id", "campaign", "tablename", "disposition_nivel_1", "start_agent_date", "wrap_seconds"],
          [(k, r[0], str(r[0]), *r[1:]) for k, r in enumerate(rows)])
    return scratch


def test_hourly_summary_counts_attempts_and_answers(spark, calls):
    assert found(RE.dialer_hourly_summary(spark, calls), "area", "base_type", "campaign_id", "tablename", "disposition_nivel_1", "data", "hour",
                 "day_week", "tentativas", "atendidas") == [
        ("Enfermagem", "inativa", 1605, "Enf_Inativo", "Agendado", WEDNESDAY, 10, "Quarta_W2", 2, 1),
        ("Enfermagem", "inativa", 1605, "Enf_Inativo", "Recado", WEDNESDAY, 11, "Quarta_W2", 1, 1),
        ("Fisioterapia", "Chamada_manual", 1690, "Fisio cancelados", "Agendado", WEDNESDAY, 10, "Quarta_W2", 1, 1),
        ("Outras Áreas", None, 1605, None, "Recado", MONDAY, 9, "Segunda_W3", 1, 0)]


def test_rates_and_shares(spark, calls):
    assert found(RE.dialer_answer_rate(spark, calls), "area", "base_type", "tentativas", "atendidas", "tx") == [
        ("Enfermagem", "inativa", 3, 2, 66.67), ("Fisioterapia", "Chamada_manual", 1, 1, 100.0)]
    assert found(RE.dialer_outcome_share(spark, calls), "disposition_nivel_1", "quantidade", "total", "representativada") == [
        ("Agendado", 2, 3, 66.67), ("Recado", 1, 3, 33.33)]
    assert found(RE.answer_rate_by_weekday_hour(spark, calls), "weekday", "hour", "tentativas", "atendidas", "tx") == [
        ("Quarta", 10, 3, 2, 66.67), ("Quarta", 11, 1, 1, 100.0), ("Segunda", 9, 1, 0, 0.0)]


def test_lists_are_classified_by_name_and_campaign(spark, calls):
    assert found(RE.list_classification(spark, calls), "campaign", "tablename", "call_count", "area", "base_type") == [
        ("1605", "Enf_Inativo", 3, "Enfermagem", "inativa"), ("1605", "Saude MENTAL eventos", 1, "Psicologia", "evento"),
        ("1605", None, 1, "Outras Áreas", None), ("1690", "Fisio cancelados", 1, "Fisioterapia", "Chamada_manual"),
        ("9999", "Medicos ativos", 1, "Medicina", "ativa")]


def test_sales_channels_and_business_dates(spark, scratch):
    # 02:30 in UTC is still the day before in São Paulo; only web and house sales go by local time.
    early, ninth, tenth = dt.datetime(2026, 6, 10, 2, 30), dt.date(2026, 6, 9), dt.date(2026, 6, 10)
    sellers = [None, "8000", "8123", "9186", "9301", "R55", "123"]
    table(spark, scratch, "purchases", ["compraid", "codVendedor", "datahora"], [(k, s, early) for k, s in enumerate(sellers)])
    rows = PU.sales_channel_mapping(spark, scratch)
    assert found(rows, "compraid", "channel_report", "channel_cleaner", "local_date", "business_date") == [
        (0, "eCommerce", "eCommerce", ninth, ninth), (1, "Representantes", "Representantes", ninth, ninth),
        (2, "Representantes", "Representantes", ninth, tenth), (3, "Receptivo", "Call Center", ninth, tenth),
        (4, "Call Center", "Receptivo", ninth, tenth), (5, "Renovacao", "Renovacao", ninth, tenth),
        (6, "Call Center", "Call Center", ninth, tenth)]


def test_products_get_area_program_and_unit(spark, scratch):
    products = [("PROENF-URG", None, "P"), ("PROMEVET", None, "C"), ("PROFISIO/NEURO", None, "L"), ("PROPSIQ", None, "A"),
                ("Anything", "Saúde Mental", "P"), ("Anything", "Odontologia", None), (None, None, "C")]
    table(spark, scratch, "product_catalog", ["produtoid", "nomeresumido", "program_area", "tipoproduto"], [(k, *p) for k, p in enumerate(products)])
    assert found(PU.product_area_mapping(spark, scratch), "produtoid", "area_report", "area_cleaner") == [
        (0, "Enfermagem", "Enfermagem"), (1, "Veterinária", "Veterinária"), (2, "Fisioterapia", "Fisioterapia"), (3, "Psiquiatria", None),
        (4, "Psicologia", "Saúde Mental"), (5, "Odontologia", "Odontologia"), (6, "Outras Áreas", None)]
    assert found(PU.canonical_program_mapping(spark, scratch), "produtoid", "canonical_program", "business_unit") == [
        (0, "PROENF/URG", "SECAD"), (1, "PROMEVET/PA", "ARTMED360"), (2, "PROFISIO/NEF", "SECAD"), (3, "PROPSIQ", "SECAD"),
        (4, "Anything", "SECAD"), (5, "Anything", "SECAD"), (6, None, "ARTMED360")]
