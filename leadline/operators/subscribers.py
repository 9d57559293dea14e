"""Subscriber audiences: latest settled payment and active subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import days_back, months_back
from ..functions.text import concat_skip_nulls


def legacy_program_lookup(catalog: DataFrame) -> DataFrame:
    """Trimmed legacy code -> program name (smallest product id when a code repeats)."""
    keyed = catalog.filter(F.col("codigo_legado").isNotNull()).withColumn(
        "_code", F.trim("codigo_legado"))
    best = keyed.groupBy("_code").agg(F.min(F.struct("produtoid", "nomeresumido")).alias("_p"))
    return best.select("_code", F.col("_p.nomeresumido").alias("programa"))


def latest_payment(movements: DataFrame, catalog: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Per customer, the latest-issued settled non-course movement due in the last ``days`` days.

    A null issue date ranks above every date; remaining ties go to the larger movement id.
    """
    since = days_back(as_of, days)
    m = movements.filter((F.col("data_vencto") >= F.lit(since)) & F.col("data_baixa").isNotNull()
                         & (F.col("tipo_produto") != "curso"))
    order = F.struct(F.col("data_emissao").isNull().alias("_null_first"),
                     F.col("data_emissao"), F.col("movimento_id"), F.col("cod_produto"),
                     F.col("valor_total"))
    best = m.groupBy("cliente").agg(F.max(order).alias("_b")).select(
        "cliente", F.col("_b.movimento_id").alias("movimento_id"),
        F.col("_b.cod_produto").alias("cod_produto"), F.col("_b.valor_total").alias("valor_total"),
        F.col("_b.data_emissao").alias("data_emissao"))
    lookup = legacy_program_lookup(catalog)
    joined = best.join(lookup, F.lpad("cod_produto", 9, "0") == F.col("_code"), "left")
    return joined.select("cliente", "movimento_id", "programa", "valor_total", "data_emissao")


def active_subscribers(subscriptions: DataFrame, subscribers: DataFrame, payments: DataFrame,
                       as_of, months_ahead: int = 2) -> DataFrame:
    """Subscriptions ending at least ``months_ahead`` months after ``as_of``, enriched."""
    until = months_back(as_of, -months_ahead)
    subs = subscriptions.filter(F.col("end_date") >= F.lit(until))
    users = subscribers.select(F.col("user_id").alias("_uid"), "cpf", "email", "city", "address",
                               "state", "ddd", F.col("phone").alias("_phone"),
                               F.col("phone_alt").alias("_phone_alt"))
    pay = payments.select(F.col("cliente").alias("_cli"), F.col("valor_total").alias("value"))
    j = (subs.join(users, subs["user_id"] == users["_uid"], "left")
         .join(pay, subs["user_id"] == pay["_cli"], "left"))
    return j.select(
        "order_id", "user_id", "program", "expertise", "area", "invoice_type", "payment_type",
        "value", "start_date", "end_date", "cpf", "email", "city", "address", "state",
        concat_skip_nulls("ddd", "_phone").alias("phone"),
        concat_skip_nulls("ddd", "_phone_alt").alias("phone_alt"),
        F.col("user").alias("name"), F.col("user_birth_date").alias("birth_date"), "user_age")


