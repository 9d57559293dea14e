"""Structured Streaming versions of the contact-history jobs.

Each job takes a streaming DataFrame (calls or tickets as they arrive) and appends
narrow rows to a table folder through Spark's own file sink, which enters each
micro-batch exactly once.  Nothing is rewritten when new rows arrive; the current result
is merged when the table is read.  Restarting with the same checkpoint resumes after the
last committed micro-batch.  Rows that arrive again change no result.  A table folder belongs
to one checkpoint: a new checkpoint needs a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from ..functions import rules as R
from ..functions.dates import months_back, ts_literal
from ..operators import history as H

_CALLS = StructType([
    StructField("phone_number", StringType()), StructField("call_id", LongType()),
    StructField("campaign_id", IntegerType()), StructField("start_agent_date", TimestampNTZType()),
    StructField("disposition_nivel_1", StringType()),
])

_ATTEMPTS = StructType([
    StructField("call_id", LongType()), StructField("campaign_id", IntegerType()),
    StructField("window_start", TimestampNTZType()), StructField("answered", BooleanType()),
    StructField("loaded_at", TimestampNTZType()),
])

_TICKETS = StructType([
    StructField("contact_id", StringType()), StructField("attendance_started_at", TimestampNTZType()),
    StructField("ticket_id", LongType()), StructField("tags", StringType()),
])


def _append(rows: DataFrame, schema: StructType, table: str, checkpoint: str) -> None:
    """Append all rows that are available now to the table folder."""
    query = (rows.select(*schema.fieldNames()).writeStream.format("parquet").outputMode("append")
             .option("path", table).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Dialer block list: recent calls, ranked per phone when read.
# ---------------------------------------------------------------------------
def dialer_block_list_stream(spark: SparkSession, calls: DataFrame, target_root: str,
                             checkpoint: str, as_of) -> DataFrame:
    """Maintain the dialer block list from a stream of calls; returns the current list."""
    _append(H.recent_calls(calls, as_of), _CALLS, target_root, checkpoint)
    return dialer_block_list(spark, target_root, as_of)


def dialer_block_list(spark: SparkSession, target_root: str, as_of) -> DataFrame:
    """Phones to block on ``as_of``.  A call that was delivered twice counts once."""
    calls = H.recent_calls(spark.read.schema(_CALLS).parquet(target_root), as_of)
    return H.dialer_block_list(calls.dropDuplicates(["call_id"]), as_of)


# ---------------------------------------------------------------------------
# Hourly attempts: calls by the hour they belong to, counted when read.
# ---------------------------------------------------------------------------
def hourly_attempts_stream(spark: SparkSession, calls: DataFrame, target_root: str,
                           checkpoint: str, lateness: str = "2 hours") -> DataFrame:
    """Hourly attempts and answers per campaign; a call counts only when it was loaded no
    later than ``lateness`` after its hour ended, however late it arrives in the stream.
    """
    _append(calls.select("call_id", "campaign_id", F.date_trunc("hour", "start_agent_date").cast("timestamp_ntz").alias("window_start"),
                         (F.coalesce("wrap_seconds", F.lit(0)) > 0).alias("answered"), "loaded_at"),
            _ATTEMPTS, target_root, checkpoint)
    return hourly_attempts(spark, target_root, lateness)


def hourly_attempts(spark: SparkSession, target_root: str, lateness: str = "2 hours") -> DataFrame:
    """Counts of every hour with a call in time.  A call that was delivered twice counts once."""
    in_time = F.col("loaded_at") <= F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    calls = spark.read.schema(_ATTEMPTS).parquet(target_root).filter(in_time & F.col("window_start").isNotNull())
    once = calls.groupBy("campaign_id", "window_start", "call_id").agg(F.max("answered").alias("answered"))
    return once.groupBy("campaign_id", "window_start").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"))


def final_hourly_windows(spark: SparkSession, target_root: str, lateness_hours: int = 2) -> DataFrame:
    """Hourly windows that can no longer change: loads have passed their end plus the lateness.

    Calls arrive in load order, so once a load later than ``window end +
    lateness`` has been seen, every call that still counts for the window is in.
    """
    seen = spark.read.schema(_ATTEMPTS).parquet(target_root).agg(F.max("loaded_at").alias("_seen"))
    closed = F.col("window_start") < F.col("_seen") - F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    windows = hourly_attempts(spark, target_root, f"{lateness_hours} hours")
    return windows.join(F.broadcast(seen), closed).drop("_seen")


# ---------------------------------------------------------------------------
# Last chat status: newest qualifying ticket per contact.
# ---------------------------------------------------------------------------
def last_chat_status_stream(spark: SparkSession, tickets: DataFrame, target_root: str,
                            checkpoint: str, as_of, literal_rules: bool = True) -> DataFrame:
    """Maintain the newest conversation status per contact; repeated tickets change nothing."""
    since = ts_literal(months_back(as_of, H.HISTORY_MONTHS))
    recent = tickets.filter(R.matches("account_id", "secad") & (F.col("attendance_started_at") >= since))
    _append(recent, _TICKETS, target_root, checkpoint)
    newest = spark.read.schema(_TICKETS).parquet(target_root).groupBy("contact_id").agg(
        F.max(F.struct("attendance_started_at", "ticket_id", "tags")).alias("_b"))
    latest = newest.select("contact_id", "_b.attendance_started_at", "_b.tags")
    return H.chat_status_columns(latest, literal_rules)
