"""Fixed import layouts of the dialer and the messaging tool.

A layout is an ordered mapping from output column to an expression; it is
applied with one ``select``.  Concatenations are null when any part is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_literal
from ..functions.text import first_name_notebook, first_name_script

# The dialer's 25 import columns, in order.
DIALER_COLUMNS = [
    "Id_do_cliente_", "Nome", "CPF", "E_mail", "Fone_1", "Fone_2", "Fone_3", "Fone_4", "ORIGEM",
    "ORIGEM_DO_LEAD2", "PROFISSAO", "ESPECIALIDADE", "LEAD_SCORING", "PRODUTO", "A_LTIMO_REGISTRO",
    "LOGRADOURO", "BAIRRO", "CIDADE", "UF", "CEP", "DATA_NASCIMENTO", "DADOS_DO_PAGAMENTO",
    "MOTIVO_DE_CANCELAMENTO", "DATA_IMPORTA__O", "URL_2",
]


def _null() -> Column:
    return F.lit(None).cast("string")


def _join(*parts, sep: str = "") -> Column:
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(F.col(p) if isinstance(p, str) and not p.startswith("=") else F.lit(p[1:]))
    return F.concat(*cols)


def dialer_mapping(list_type: str) -> dict[str, Column]:
    """Output column -> source expression for one list type (``inativa``, ``ativa``, ``carrinho``)."""
    if list_type == "inativa":
        m = {"Id_do_cliente_": F.col("client_id"), "Nome": F.col("name"), "CPF": F.col("cpf"),
             "E_mail": F.col("email"), "Fone_1": F.col("phone"), "Fone_2": F.col("phone_2"),
             "ORIGEM": F.col("type"), "ORIGEM_DO_LEAD2": _join("type", "product", sep=" "),
             "PROFISSAO": F.col("area"), "PRODUTO": F.col("product"),
             "A_LTIMO_REGISTRO": F.col("cancellation_date"), "LOGRADOURO": F.col("address"),
             "CIDADE": F.col("city"), "UF": F.col("state"), "MOTIVO_DE_CANCELAMENTO": F.col("kind")}
    elif list_type == "ativa":
        m = {"Id_do_cliente_": F.col("program"), "Nome": F.col("name"), "CPF": F.col("cpf"),
             "E_mail": F.col("email"), "Fone_1": F.col("phone"), "Fone_2": F.col("phone_alt"),
             "ORIGEM": F.lit("BASE ATIVA"), "ORIGEM_DO_LEAD2": _join("=BASE ATIVA ", "program"),
             "PROFISSAO": F.col("area"), "ESPECIALIDADE": F.col("expertise"),
             "PRODUTO": F.col("program"), "LOGRADOURO": F.col("address"), "CIDADE": F.col("city"),
             "DATA_NASCIMENTO": F.col("birth_date"), "DADOS_DO_PAGAMENTO": F.col("payment_type"),
             "MOTIVO_DE_CANCELAMENTO": F.col("invoice_type"), "URL_2": F.col("end_date")}
    elif list_type == "carrinho":
        m = {"Id_do_cliente_": F.col("requestid"), "Nome": F.col("nome"), "E_mail": F.col("email"),
             "Fone_1": F.col("phone"), "ORIGEM": F.lit("Carrinho Abandonado"),
             "ORIGEM_DO_LEAD2": F.col("programa"), "PRODUTO": F.col("programa"),
             "A_LTIMO_REGISTRO": F.col("data"), "URL_2": _join("phone", "nome", "produtos", sep=";")}
    else:
        raise ValueError(f"unknown list type {list_type!r}")
    return m


def dialer_layout_columns(list_type: str, run_date: dt.date) -> list[Column]:
    m = dialer_mapping(list_type)
    out = []
    for name in DIALER_COLUMNS:
        if name == "DATA_IMPORTA__O":
            out.append(date_literal(run_date).alias(name))
        else:
            out.append(m.get(name, _null()).cast("string").alias(name))
    return out


def dialer_layout(df: DataFrame, list_type: str, run_date: dt.date,
                  keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Lay out one list type in the dialer's 25 columns (``keep`` columns first)."""
    return df.select(*keep, *dialer_layout_columns(list_type, run_date))


def dialer_layout_mixed(df: DataFrame, run_date: dt.date, list_types=("ativa", "carrinho"),
                        keep: tuple[str, ...] = ("row_id", "list_type")) -> DataFrame:
    """Lay out rows of several list types at once, each with its own mapping."""
    cols = []
    maps = {lt: dialer_mapping(lt) for lt in list_types}
    for name in DIALER_COLUMNS:
        if name == "DATA_IMPORTA__O":
            cols.append(date_literal(run_date).alias(name))
            continue
        expr = None
        for lt in list_types:
            value = maps[lt].get(name, _null()).cast("string")
            cond = F.col("list_type") == lt
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        cols.append(expr.alias(name))
    return df.select(*keep, *cols)


# Applicant audience -> dialer applicant import columns; four spare slots carry extra fields.
APPLICANT_LAYOUT = [
    ("IES", "ies"), ("NOME_CANDIDATO", "nome"), ("EMAIL_CANDIDATO", "email"),
    ("HUBSPOTCONTACTID", "hubspotcontactid"), ("CPF_INSCRITO", "cpf"), ("CELULAR", "celular"),
    ("POLO", "polo"), ("Curso_Escolhido", "curso"), ("TIPO_INGRESSO", "tipo_ingresso"),
    ("ANO_MAIOR_NOTA", "status"), ("MAIOR_NOTA", "data_do_lead"), ("DESCONTO", "data_da_tabulacao"),
    ("FAIXA_DESCONTO", "last_tab"), ("data_inscricao", "data_inscricao"),
]


def applicant_layout(audience: DataFrame) -> DataFrame:
    return audience.select("cod_candidato", *[F.col(src).alias(dst) for dst, src in APPLICANT_LAYOUT])


def message_layout(df: DataFrame, style: str = "script") -> DataFrame:
    """Phone and greeting name for message sends."""
    name = first_name_script("nome") if style == "script" else first_name_notebook("nome")
    return df.select("celular", name.alias("nome"))
