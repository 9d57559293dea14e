"""Subscriber jobs: latest settled payment and active-subscriber audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import subscribers as SB
from ..sources.tables import Tables
from . import AS_OF


def latest_payment(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Latest-issued settled non-course payment per billed customer, with its legacy program."""
    t = Tables(spark, tables_dir)
    return SB.latest_payment(t.bank_movements, t.product_catalog, as_of)


def active_subscribers(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Subscriptions running at least two more months, with payment and contact details."""
    t = Tables(spark, tables_dir)
    payments = SB.latest_payment(t.bank_movements, t.product_catalog, as_of)
    return SB.active_subscribers(t.subscriptions, t.subscribers, payments, as_of)


LATEST_PAYMENT_SQL = """
WITH m AS (SELECT * FROM bank_movements
           WHERE data_vencto >= DATE '2026-05-02' AND data_baixa IS NOT NULL AND tipo_produto <> 'curso'),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cliente
                       ORDER BY data_emissao DESC NULLS FIRST, movimento_id DESC) AS r FROM m) WHERE r = 1),
c AS (SELECT trim(codigo_legado) AS code, nomeresumido,
             row_number() OVER (PARTITION BY trim(codigo_legado) ORDER BY produtoid) AS r
      FROM product_catalog WHERE codigo_legado IS NOT NULL)
SELECT b.cliente, b.movimento_id, c.nomeresumido AS programa, b.valor_total, b.data_emissao
FROM b LEFT JOIN c ON c.r = 1 AND c.code = lpad(b.cod_produto, 9, '0')
"""

ACTIVE_SUBSCRIBERS_SQL = f"""
WITH p AS ({LATEST_PAYMENT_SQL})
SELECT s.order_id, s.user_id, s.program, s.expertise, s.area, s.invoice_type, s.payment_type,
       p.valor_total AS value, s.start_date, s.end_date, u.cpf, u.email, u.city, u.address, u.state,
       coalesce(u.ddd, '') || coalesce(u.phone, '') AS phone,
       coalesce(u.ddd, '') || coalesce(u.phone_alt, '') AS phone_alt,
       s."user" AS name, s.user_birth_date AS birth_date, s.user_age
FROM subscriptions s LEFT JOIN subscribers u ON u.user_id = s.user_id
LEFT JOIN p ON p.cliente = s.user_id
WHERE s.end_date >= DATE '2026-09-01'
"""
