"""Parquet table access.

Every job reads its inputs through :func:`read_table`, so column pruning and
filter pushdown reach the Parquet scan.  A folder of tables holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables of the call-centre and sales warehouse, with the columns a job may rely on.
TABLE_COLUMNS = {
    "dialer_calls": ["call_id", "phone_number", "customer_id", "campaign_id", "campaign",
                     "tablename", "disposition_id", "disposition_nivel_1", "call_type",
                     "start_agent_date", "end_agent_date", "wrap_seconds", "loaded_at"],
    "chat_tickets": ["ticket_id", "contact_id", "phonenumber_clean", "ticket_router",
                     "account_id", "tag", "tags", "template", "started_date", "closed_date",
                     "attendance_started_at", "loaded_at"],
    "lead_sheets": ["row_id", "source_file", "list_type", "client_id", "requestid", "name",
                    "nome", "cpf", "email", "phone", "phone_1", "phone_2", "phone_alt",
                    "celular", "type", "product", "program", "programa", "produtos", "area",
                    "expertise", "cancellation_date", "end_date", "birth_date", "data",
                    "address", "city", "state", "kind", "payment_type", "invoice_type", "copy"],
    "phone_lists": ["entry_id", "list_kind", "source_file", "telefone"],
    "purchases": ["compraid", "clienteid", "requestid", "datahora", "valortotal",
                  "formapagamento", "codVendedor", "ambiente"],
    "purchase_items": ["compraitemid", "compraid", "produtoid", "valor"],
    "product_catalog": ["produtoid", "nomeresumido", "tipoproduto", "program_area",
                        "codigo_legado"],
    "buyers": ["clienteid", "nome", "email", "celular", "cidade", "UF"],
    "applicants": ["subscription_id", "sk_product", "name", "email", "contact_id", "cpf",
                   "phone", "registration_at", "campus", "last_course_name", "ingress_mode",
                   "subscription_status", "last_activity_at", "last_ticket_interaction_at",
                   "hsm_count", "last_ticket_tag", "person_stage", "is_high_school_graduate"],
    "subscriptions": ["order_id", "user_id", "program", "expertise", "area", "invoice_type",
                      "payment_type", "start_date", "end_date", "user", "user_birth_date",
                      "user_age"],
    "subscribers": ["user_id", "cpf", "email", "city", "address", "state", "ddd", "phone",
                    "phone_alt"],
    "bank_movements": ["movimento_id", "cliente", "cod_produto", "tipo_produto",
                       "valor_total", "data_emissao", "data_vencto", "data_baixa"],
}


# Column types that are not text; every other listed column is a string.
_TYPES = {
    "dialer_calls": {"call_id": "bigint", "campaign_id": "int", "disposition_id": "int",
                     "start_agent_date": "timestamp_ntz", "end_agent_date": "timestamp_ntz",
                     "wrap_seconds": "int", "loaded_at": "timestamp_ntz"},
    "chat_tickets": {"ticket_id": "bigint", "started_date": "timestamp_ntz",
                     "closed_date": "timestamp_ntz", "attendance_started_at": "timestamp_ntz",
                     "loaded_at": "timestamp_ntz"},
    "lead_sheets": {"row_id": "bigint"},
    "phone_lists": {"entry_id": "bigint"},
    "purchases": {"compraid": "bigint", "clienteid": "bigint", "requestid": "bigint",
                  "datahora": "timestamp_ntz", "valortotal": "decimal(18,2)"},
    "purchase_items": {"compraitemid": "bigint", "compraid": "bigint", "produtoid": "bigint",
                       "valor": "decimal(18,2)"},
    "product_catalog": {"produtoid": "bigint"},
    "buyers": {"clienteid": "bigint"},
    "applicants": {"subscription_id": "bigint", "registration_at": "timestamp_ntz",
                   "last_activity_at": "timestamp_ntz",
                   "last_ticket_interaction_at": "timestamp_ntz", "hsm_count": "int",
                   "is_high_school_graduate": "boolean"},
    "subscriptions": {"order_id": "bigint", "user_id": "bigint", "start_date": "date",
                      "end_date": "date", "user_birth_date": "date", "user_age": "int"},
    "subscribers": {"user_id": "bigint"},
    "bank_movements": {"movimento_id": "bigint", "cliente": "bigint", "valor_total": "decimal(18,2)",
                       "data_emissao": "date", "data_vencto": "date", "data_baixa": "date"},
}


def table_schema(name: str) -> StructType:
    """Declared schema of a warehouse table: phones, codes and ids-as-text stay strings."""
    types = _TYPES.get(name, {})
    ddl = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in TABLE_COLUMNS[name])
    return StructType.fromDDL(ddl)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema (no inference at planning time)."""
    if name in TABLE_COLUMNS:
        return spark.read.schema(table_schema(name)).parquet(table_path(tables_dir, name))
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).dialer_calls`` reads that table once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
