"""Purchase star: allocation of order totals, channels, product areas, recent buyers, sales report.

The product catalogue is a fixed-size dimension; adaptive execution broadcasts
it by its measured size.  Order totals are spread over items with an aggregate
joined back on the order id (not a window), so an order with very many lines
is pre-summed map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.dates import business_date, days_back, local_date, months_back, ts_literal
from ..functions.text import fold_accents, phone_suffix, strip_whitespace


def _local_date_at_least(ts: str, day: dt.date) -> Column:
    """``local_date(ts) >= day``, plus a coarse bound on the raw column that Parquet can push down.

    Local time is UTC minus at most 14 hours, so the raw timestamp of a local day
    ``day`` is never earlier than ``day - 1`` at midnight UTC.
    """
    coarse = F.col(ts) >= ts_literal(days_back(day, 1))
    return coarse & (local_date(ts) >= F.lit(day))


def allocate(items: DataFrame, order_total: str = "valortotal", item_value: str = "valor",
             order_id: str = "compraid", lines: DataFrame | None = None) -> DataFrame:
    """Add ``value`` = item value x order total / sum of the order's item values (null when 0).

    ``lines`` (order id and item value of every surviving line) supplies the sums
    when it is cheaper than ``items``; by default the sums come from ``items``.
    """
    src = items if lines is None else lines
    sums = src.groupBy(order_id).agg(F.sum(item_value).alias("_item_sum"))
    sums = sums.withColumnRenamed(order_id, "_alloc_id")
    joined = items.join(sums, items[order_id] == sums["_alloc_id"], "inner").drop("_alloc_id")
    value = F.try_divide(F.col(item_value).cast("double") * F.col(order_total).cast("double"),
                         F.col("_item_sum").cast("double"))
    value = F.when(F.col("_item_sum") == 0, F.lit(None).cast("double")).otherwise(value)
    return joined.withColumn("value", value).drop("_item_sum")


def allocate_order_total(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Each item of a known order with its share of the order total."""
    orders = purchases.select("compraid", "valortotal")
    lines = items.select("compraitemid", "compraid", "valor").join(orders, "compraid", "inner")
    return allocate(lines).select("compraitemid", "compraid", "value")


def purchase_star(purchases: DataFrame, items: DataFrame, catalog: DataFrame,
                  buyers: DataFrame) -> DataFrame:
    """Item rows with their order, product and buyer (rows lacking a match drop)."""
    return (purchases.join(items.drop("valortotal"), "compraid", "inner")
            .join(catalog, "produtoid", "inner")
            .join(buyers.withColumnRenamed("email", "buyer_email"), "clienteid", "inner"))


def _surviving_lines(orders: DataFrame, items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order id and value of every line of ``orders`` whose product passes the catalogue filter.

    Order-level filters keep or drop all lines of an order together, so for every
    surviving order these are exactly its surviving lines.
    """
    own = items.select("compraid", "produtoid", "valor").join(orders.select("compraid"), "compraid", "left_semi")
    return own.join(catalog.select("produtoid"), "produtoid", "inner").select("compraid", "valor")


def not_test_buyer(name: str = "nome") -> Column:
    return ~F.lower(F.col(name)).contains("teste")


def recent_purchases(purchases: DataFrame, items: DataFrame, catalog: DataFrame,
                     buyers: DataFrame, as_of, months: int = 3, with_values: bool = True) -> DataFrame:
    """Cleaned, enriched item-level purchases of the last ``months`` months.

    ``with_values=False`` skips the order-total allocation (``value`` is null),
    for callers that only need the buyers, such as recent-buyer suppression.
    """
    since = months_back(as_of, months)
    p = purchases.filter((F.col("ambiente") == "P")
                         & (F.col("codVendedor").isNull() | (F.col("codVendedor") != "123"))
                         & _local_date_at_least("datahora", since))
    c = catalog.filter(F.col("tipoproduto").isin("P", "C"))
    b = buyers.filter(not_test_buyer("nome"))
    star = purchase_star(p, items, c, b)
    if with_values:
        star = allocate(star, lines=_surviving_lines(p, items, c))
    else:
        star = star.withColumn("value", F.lit(None).cast("double"))
    return star.select(
        R.business_unit("tipoproduto").alias("nome_ies"),
        phone_suffix("celular", "punct").alias("celular"),
        "tipoproduto",
        business_date("datahora", "codVendedor").alias("dt"),
        F.col("compraid").alias("id"),
        F.col("clienteid").alias("user_id"),
        F.col("nome").alias("name"),
        F.lower("buyer_email").alias("email"),
        F.col("cidade").alias("city"),
        F.col("UF").alias("state"),
        F.col("produtoid").alias("product_id"),
        R.canonical_program("nomeresumido").alias("program"),
        R.product_area("nomeresumido", "program_area", "cleaner").alias("area"),
        "value",
        F.col("formapagamento").alias("payment_type"),
        F.col("codVendedor").alias("channel_id"),
        R.sales_channel("codVendedor", "cleaner").alias("channel"))


def daily_sales_report(purchases: DataFrame, items: DataFrame, catalog: DataFrame,
                       buyers: DataFrame, since: dt.date) -> DataFrame:
    """Per business day: sold items and revenue for call centre, representatives, site and overall."""
    p = purchases.filter((F.col("ambiente") == "P") & _local_date_at_least("datahora", since))
    c = catalog.filter(F.col("tipoproduto") == "P")
    b = buyers.filter(not_test_buyer("nome"))
    star = allocate(purchase_star(p, items, c, b), lines=_surviving_lines(p, items, c)).select(
        business_date("datahora", "codVendedor").alias("data"),
        R.sales_channel("codVendedor", "report").alias("channel"), "value")

    def bucket(channels):
        inside = F.col("channel").isin(channels)
        return F.count_if(inside), F.sum(F.when(inside, F.col("value")))

    cc_n, cc_v = bucket(["Call Center", "Receptivo"])
    rep_n, rep_v = bucket(["Representantes"])
    site_n, site_v = bucket(["eCommerce"])
    return star.groupBy("data").agg(
        cc_n.alias("ven_cc"), cc_v.alias("receita_cc"),
        rep_n.alias("ven_representantes"), rep_v.alias("receita_represantes"),
        site_n.alias("ven_site"), site_v.alias("receita_site"),
        F.count(F.lit(1)).alias("vendas_geral"), F.sum("value").alias("receita_geral"))


def sales_channel_mapping(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        "compraid",
        R.sales_channel("codVendedor", "report").alias("channel_report"),
        R.sales_channel("codVendedor", "cleaner").alias("channel_cleaner"),
        local_date("datahora").alias("local_date"),
        business_date("datahora", "codVendedor").alias("business_date"))


def product_area_mapping(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "produtoid",
        R.product_area("nomeresumido", "program_area", "report").alias("area_report"),
        R.product_area("nomeresumido", "program_area", "cleaner").alias("area_cleaner"))


def canonical_program_mapping(catalog: DataFrame) -> DataFrame:
    return catalog.select("produtoid", R.canonical_program("nomeresumido").alias("canonical_program"),
                          R.business_unit("tipoproduto").alias("business_unit"))


def purchase_integrity_check(purchases: DataFrame, items: DataFrame, catalog: DataFrame,
                             buyers: DataFrame) -> DataFrame:
    """One row of data-quality counts over the purchase star."""
    item_orders = items.groupBy("compraid").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("valor").alias("_sum"))
    buyer_ids = buyers.select(F.col("clienteid").alias("_bid"), "nome").dropDuplicates(["_bid"])
    orders = (purchases.select("compraid", "clienteid", "valortotal")
              .join(item_orders, "compraid", "left")
              .join(buyer_ids, F.col("clienteid") == F.col("_bid"), "left"))
    order_stats = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_lines").isNull()).alias("orders_without_items"),
        F.count_if(F.col("_bid").isNull()).alias("unknown_buyer_orders"),
        F.count_if(F.col("_lines").isNotNull() & F.coalesce(F.col("_sum") == 0, F.lit(True)))
        .alias("zero_sum_orders"),
        F.count_if(F.col("valortotal").isNull()).alias("null_total_orders"),
        F.count_if(F.coalesce(F.lower("nome").contains("teste"), F.lit(False)))
        .alias("test_buyer_orders"))
    order_ids = purchases.select(F.col("compraid").alias("_oid")).distinct()
    product_ids = catalog.select(F.col("produtoid").alias("_pid")).distinct()
    lines = (items.select("compraid", "produtoid")
             .join(order_ids, F.col("compraid") == F.col("_oid"), "left")
             .join(product_ids, F.col("produtoid") == F.col("_pid"), "left"))
    item_stats = lines.agg(
        F.count_if(F.col("_oid").isNull()).alias("orphan_items"),
        F.count_if(F.col("_pid").isNull()).alias("unknown_product_items"))
    # Two one-row results stacked and folded into one row (no join needed).
    stacked = order_stats.unionByName(item_stats, allowMissingColumns=True)
    both = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return both.select("orders", "orders_without_items", "orphan_items", "unknown_buyer_orders",
                       "unknown_product_items", "zero_sum_orders", "null_total_orders",
                       "test_buyer_orders")


def cart_recovery(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per area of the carts: distinct request ids, those with a production purchase, and revenue."""
    keys = carts.select(R.cart_program_area(fold_accents("programa")).alias("area"),
                        strip_whitespace("requestid").alias("requestid")).filter("requestid <> ''").distinct()
    paid = (purchases.filter("ambiente = 'P'").select("compraid", "requestid", "valortotal").distinct()
            .groupBy(F.col("requestid").cast("string").alias("requestid"))
            .agg(F.sum("valortotal").alias("paid"), F.lit(True).alias("bought")))
    return (keys.join(paid, "requestid", "left").groupBy("area")
            .agg(F.count(F.lit(1)).alias("carts"), F.count_if("bought").alias("bought"),
                 F.sum("paid").cast("decimal(28,2)").alias("revenue"))
            .select("area", "carts", "bought", (F.col("bought") / F.col("carts")).alias("rate"), "revenue"))


def programs_bought_together(purchases: DataFrame, items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of programs with the buyers of both, of each, and the lift.

    Buyers with the same set of programs are counted together before the pairs are
    formed, so the pairs grow with the distinct sets and not with the buyers.
    """
    sold = (purchases.filter("ambiente = 'P' and clienteid is not null").select("compraid", "clienteid")
            .join(items.select("compraid", "produtoid"), "compraid")
            .join(catalog.filter(F.col("tipoproduto").isin("P", "C")).select(
                "produtoid", R.canonical_program("nomeresumido").alias("program")), "produtoid"))
    sets = (sold.filter("program is not null").groupBy("clienteid")
            .agg(F.sort_array(F.collect_set("program")).alias("programs"))
            .groupBy("programs").agg(F.count(F.lit(1)).alias("n")))
    buyers = sets.agg(F.sum("n")).first()[0] or 0
    placed = sets.select("programs", "n", F.posexplode("programs").alias("at", "program_a"))
    single = placed.groupBy("program_a").agg(F.sum("n").alias("buyers_a"))
    rest = F.slice("programs", F.col("at") + 2, F.size("programs"))
    pairs = (placed.select("n", "program_a", F.explode(rest).alias("program_b"))
             .groupBy("program_a", "program_b").agg(F.sum("n").alias("buyers_both")))
    other = single.select(F.col("program_a").alias("program_b"), F.col("buyers_a").alias("buyers_b"))
    lift = F.col("buyers_both") * F.lit(float(buyers)) / (F.col("buyers_a") * F.col("buyers_b"))
    return (pairs.join(single, "program_a").join(other, "program_b")
            .select("program_a", "program_b", "buyers_both", "buyers_a", "buyers_b", lift.alias("lift")))
