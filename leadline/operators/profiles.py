"""Cross-source profiles of people: contact history, best hour, purchase attribution, overlap.

People are linked across tables by the last 11 digits of any phone text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import digits_only, last_chars
from . import reports as RP

ATTRIBUTION_DAYS = 30


def phone_key(c: Column | str) -> Column:
    """Last 11 digits of a phone text; null when nothing is left."""
    k = last_chars(digits_only(c), 11)
    return F.when(k != "", k)


def contact_history(calls: DataFrame, tickets: DataFrame, purchases: DataFrame,
                    buyers: DataFrame) -> DataFrame:
    """One row per phone key with calls, answered calls, chats and purchases and their latest times.

    Each source is aggregated on its own (calls per phone and call first, so repeated
    rows count once), then the three are stacked and summed.
    """
    c = (calls.withColumn("phone", phone_key("phone_number")).filter(F.col("phone").isNotNull())
         .groupBy("phone", "call_id").agg(F.max("wrap_seconds").alias("wrap"), F.max("start_agent_date").alias("at"))
         .groupBy("phone").agg(F.count("call_id").alias("calls"),
                               F.count_if((F.col("wrap") > 0) & F.col("call_id").isNotNull()).alias("answered_calls"),
                               F.max("at").alias("last_call_at")))
    t = (tickets.withColumn("phone", phone_key("phonenumber_clean")).filter(F.col("phone").isNotNull())
         .groupBy("phone").agg(F.count_distinct("ticket_id").alias("chats"),
                               F.max("started_date").alias("last_chat_at")))
    b = buyers.select("clienteid", phone_key("celular").alias("phone")).filter(F.col("phone").isNotNull())
    p = (purchases.select("compraid", "clienteid", "datahora").join(b, "clienteid", "inner")
         .groupBy("phone").agg(F.count_distinct("compraid").alias("purchases"),
                               F.max("datahora").alias("last_purchase_at")))
    stacked = c.unionByName(t, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    out = stacked.groupBy("phone").agg(
        F.coalesce(F.sum("calls"), F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce(F.sum("answered_calls"), F.lit(0)).cast("bigint").alias("answered_calls"),
        F.max("last_call_at").alias("last_call_at"),
        F.coalesce(F.sum("chats"), F.lit(0)).cast("bigint").alias("chats"),
        F.max("last_chat_at").alias("last_chat_at"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.max("last_purchase_at").alias("last_purchase_at"))
    return out


def best_hour(calls: DataFrame, min_calls: int = 5) -> DataFrame:
    """Per phone with at least ``min_calls`` distinct calls, the hour with the best answer rate."""
    d = RP.distinct_calls(calls).withColumn("phone", phone_key("phone_number")).filter(
        F.col("phone").isNotNull())
    per_hour = d.groupBy("phone", F.hour("start_agent_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("hour_calls"),
        F.count_if(F.col("wrap_seconds") > 0).alias("hour_answered"))
    rank = F.struct((F.col("hour_answered") / F.col("hour_calls")).alias("rate"),
                    F.col("hour_calls").alias("calls"), (-F.col("hour")).alias("neg_hour"),
                    F.col("hour"), F.col("hour_answered"))
    best = per_hour.groupBy("phone").agg(F.sum("hour_calls").alias("total_calls"),
                                         F.max(rank).alias("_b"))
    return best.filter(F.col("total_calls") >= min_calls).select(
        "phone", F.col("_b.hour").cast("int").alias("best_hour"),
        F.col("_b.calls").cast("bigint").alias("hour_calls"),
        F.col("_b.hour_answered").cast("bigint").alias("hour_answered"),
        F.col("total_calls").cast("bigint").alias("total_calls"))


def _minute(ts: str) -> Column:
    """Minutes since 1970 of a timestamp without zone."""
    day = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("long")
    return day * 1440 + F.hour(ts) * 60 + F.minute(ts)


def attribute_purchases(purchases: DataFrame, buyers: DataFrame, calls: DataFrame,
                        days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Credit each production purchase to the latest answered call to the buyer's phone in the
    ``days`` days before it (``[datahora - days, datahora)``).

    An as-of join whose work per task never grows with one phone's history.  Time is cut into
    days, hours and minutes.  The latest call of each earlier day, of each earlier hour of the
    purchase day and of each earlier minute of its hour is one aggregate row, found by an exact
    join on phone and slot.  Only calls of the purchase's own minute are compared one by one.
    """
    buyer_phone = buyers.select("clienteid", phone_key("celular").alias("phone"))
    p = (purchases.filter(F.col("ambiente") == "P").select("compraid", "clienteid", "datahora")
         .join(buyer_phone, "clienteid", "inner").filter(F.col("phone").isNotNull())
         .select("compraid", "phone", "datahora", _minute("datahora").alias("minute")))
    phones = p.select("phone").distinct()
    c = (RP.distinct_calls(calls.filter(F.col("wrap_seconds") > 0))
         .select(phone_key("phone_number").alias("phone"), _minute("start_agent_date").alias("minute"),
                 F.struct("start_agent_date", "call_id", "campaign_id").alias("_call"))
         .join(phones, "phone", "left_semi"))

    def slot(span: int) -> Column:
        return F.floor(F.col("minute") / span)

    candidates = p.join(c, ["phone", "minute"]).filter("_call.start_agent_date < datahora").select(
        "compraid", "datahora", "_call")
    for span, first in ((1440, slot(1440) - days), (60, slot(1440) * 24), (1, slot(60) * 60)):
        latest = c.groupBy("phone", slot(span).alias("slot")).agg(F.max("_call").alias("_call"))
        before = F.when(first < slot(span), F.sequence(first, slot(span) - 1))
        looks = p.select("compraid", "phone", "datahora", F.explode(before).alias("slot"))
        candidates = candidates.unionByName(
            looks.join(latest, ["phone", "slot"]).select("compraid", "datahora", "_call"))

    lower = F.col("datahora") - F.expr(f"INTERVAL {days} DAYS")
    best = candidates.filter(F.col("_call.start_agent_date") >= lower).groupBy("compraid", "datahora").agg(F.max("_call").alias("_last"))
    return best.select(
        "compraid", F.col("_last.call_id").alias("call_id"),
        F.col("_last.campaign_id").alias("campaign_id"),
        F.timestamp_diff("DAY", F.col("_last.start_agent_date"), F.col("datahora"))
        .cast("int").alias("days_before"))


def audience_overlap(leads: DataFrame, buyers: DataFrame, applicants: DataFrame,
                     subscribers: DataFrame, calls: DataFrame) -> DataFrame:
    """Per list type: leads and how many of them each source already knows by phone."""
    sources = {
        "in_buyers": buyers.select(phone_key("celular").alias("phone")),
        "in_applicants": applicants.select(phone_key("phone").alias("phone")),
        "in_subscribers": subscribers.select(phone_key(F.concat("ddd", "phone")).alias("phone")),
        "in_calls": calls.select(phone_key("phone_number").alias("phone")),
    }
    tagged = None
    for name, df in sources.items():
        one = df.filter(F.col("phone").isNotNull()).distinct().withColumn("_src", F.lit(name))
        tagged = one if tagged is None else tagged.unionByName(one)
    known = tagged.groupBy(F.col("phone").alias("_kp")).agg(
        *[F.bool_or(F.col("_src") == n).alias(n) for n in sources])
    joined = leads.join(known, leads["phone"] == known["_kp"], "left")
    return joined.groupBy("list_type").agg(
        F.count(F.lit(1)).alias("leads"),
        *[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in sources])


def attempts_until_answer(calls: DataFrame) -> DataFrame:
    """Per attempt n: phones called at least n times without an earlier answer, and those that answered then.

    Each phone is reduced to its number of calls up to the first answer.  The windows run over one
    row per distinct number, which stays small however many calls there are.
    """
    d = (RP.distinct_calls(calls).select(
        phone_key("phone_number").alias("phone"), F.struct("start_agent_date", "call_id").alias("at"),
        F.coalesce(F.col("wrap_seconds") > 0, F.lit(False)).alias("hit")).filter("phone is not null"))
    first = d.groupBy("phone").agg(F.min(F.when(F.col("hit"), F.col("at"))).alias("first"))
    runs = (d.join(first, "phone").filter("first is null or at <= first").groupBy("phone")
            .agg(F.count(F.lit(1)).alias("calls"), F.bool_or("hit").alias("hit")))
    lengths = runs.groupBy("calls").agg(F.count(F.lit(1)).alias("phones"), F.count_if("hit").alias("hits"))
    up, down = Window.orderBy("calls"), Window.orderBy(F.desc("calls"))
    spans = lengths.select("calls", "hits", F.sum("phones").over(down).alias("tried"),
                           (F.coalesce(F.lag("calls").over(up), F.lit(0)) + 1).alias("start"))
    rows = spans.select("*", F.explode(F.sequence("start", "calls")).alias("attempt"))
    rows = rows.withColumn("answered", F.when(F.col("attempt") == F.col("calls"), F.col("hits")).otherwise(F.lit(0)))
    return rows.select("attempt", "tried", "answered", (F.col("answered") / F.col("tried")).alias("rate"))


def template_conversion(tickets: DataFrame, purchases: DataFrame, buyers: DataFrame, days: int = 30) -> DataFrame:
    """Per message template: tickets, attended tickets, phones, and phones that bought within ``days`` days.

    Purchases are reduced to the first and last of each phone and day and looked up by phone and
    ticket day, so a ticket meets at most ``days`` + 1 rows.
    """
    t = (tickets.filter("template is not null").dropDuplicates(["ticket_id"])
         .select("template", phone_key("phonenumber_clean").alias("phone"), "started_date", "attendance_started_at"))
    owners = buyers.select("clienteid", phone_key("celular").alias("phone")).filter("phone is not null").distinct()
    sold = (purchases.filter("ambiente = 'P'").join(owners, "clienteid")
            .groupBy("phone", F.to_date("datahora").alias("sold_on"))
            .agg(F.min("datahora").alias("first"), F.max("datahora").alias("last")))
    sold = sold.select("phone", "first", "last",
                       F.explode(F.sequence(F.date_sub("sold_on", days), F.col("sold_on"))).alias("day"))
    window = (F.col("last") >= F.col("started_date")) & (
        F.col("first") < F.col("started_date") + F.expr(f"INTERVAL {days} DAYS"))
    bought = (t.select("template", "phone", "started_date", F.to_date("started_date").alias("day")).join(sold, ["phone", "day"])
              .filter(window).select("template", "phone").distinct().withColumn("bought", F.lit(True)))
    per_phone = t.groupBy("template", "phone").agg(F.count(F.lit(1)).alias("tickets"),
                                                   F.count("attendance_started_at").alias("attended"))
    return (per_phone.join(bought, ["template", "phone"], "left").groupBy("template")
            .agg(F.sum("tickets").alias("tickets"), F.sum("attended").alias("attended"),
                 F.count("phone").alias("phones"), F.count_if("bought").alias("buyer_phones"))
            .withColumn("conversion", F.try_divide("buyer_phones", "phones")))
