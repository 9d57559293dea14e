"""Purchase jobs: allocation, channel and area mappings, recent buyers, sales report, integrity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import purchases as P
from ..sources.tables import Tables
from . import AS_OF

SALES_REPORT_SINCE = dt.date(2026, 3, 1)


def allocate_order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's total spread over its item lines in proportion to the line values."""
    t = Tables(spark, tables_dir)
    return P.allocate_order_total(t.purchases, t.purchase_items)


def sales_channel_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales channel under both rule variants, and business and local dates, per purchase."""
    return P.sales_channel_mapping(Tables(spark, tables_dir).purchases)


def product_area_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Professional area of each product under the report and the cleaner rules."""
    return P.product_area_mapping(Tables(spark, tables_dir).product_catalog)


def canonical_program_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical program spelling and business unit per product."""
    return P.canonical_program_mapping(Tables(spark, tables_dir).product_catalog)


def recent_purchases(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Item-level purchases of the last three months, used to suppress recent buyers."""
    t = Tables(spark, tables_dir)
    return P.recent_purchases(t.purchases, t.purchase_items, t.product_catalog, t.buyers, as_of)


def daily_sales_report(spark: SparkSession, tables_dir: str,
                       since: dt.date = SALES_REPORT_SINCE) -> DataFrame:
    """Daily sold items and revenue by sales channel, newest day first."""
    t = Tables(spark, tables_dir)
    out = P.daily_sales_report(t.purchases, t.purchase_items, t.product_catalog, t.buyers, since)
    return out.orderBy(out["data"].desc_nulls_first())


def programs_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which programs the same buyers buy, with the lift of each pair."""
    t = Tables(spark, tables_dir)
    return P.programs_bought_together(t.purchases, t.purchase_items, t.product_catalog)


def purchase_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts for the purchase star."""
    t = Tables(spark, tables_dir)
    return P.purchase_integrity_check(t.purchases, t.purchase_items, t.product_catalog, t.buyers)


ALLOCATE_ORDER_TOTAL_SQL = """
SELECT i.compraitemid, i.compraid,
       CAST(i.valor AS DOUBLE) * CAST(p.valortotal AS DOUBLE)
         / NULLIF(CAST(sum(i.valor) OVER (PARTITION BY i.compraid) AS DOUBLE), 0) AS value
FROM purchase_items i JOIN purchases p ON i.compraid = p.compraid
"""

PURCHASE_INTEGRITY_CHECK_SQL = """
SELECT
  (SELECT count(*) FROM purchases) AS orders,
  (SELECT count(*) FROM purchases p WHERE NOT EXISTS
     (SELECT 1 FROM purchase_items i WHERE i.compraid = p.compraid)) AS orders_without_items,
  (SELECT count(*) FROM purchase_items i WHERE NOT EXISTS
     (SELECT 1 FROM purchases p WHERE i.compraid = p.compraid)) AS orphan_items,
  (SELECT count(*) FROM purchases p WHERE NOT EXISTS
     (SELECT 1 FROM buyers b WHERE b.clienteid = p.clienteid)) AS unknown_buyer_orders,
  (SELECT count(*) FROM purchase_items i WHERE NOT EXISTS
     (SELECT 1 FROM product_catalog c WHERE c.produtoid = i.produtoid)) AS unknown_product_items,
  (SELECT count(*) FROM purchases p JOIN
     (SELECT compraid, sum(valor) AS s FROM purchase_items GROUP BY compraid) x
     ON x.compraid = p.compraid WHERE x.s IS NULL OR x.s = 0) AS zero_sum_orders,
  (SELECT count(*) FROM purchases WHERE valortotal IS NULL) AS null_total_orders,
  (SELECT count(*) FROM purchases p JOIN buyers b ON b.clienteid = p.clienteid
     WHERE lower(b.nome) LIKE '%teste%') AS test_buyer_orders
"""
