"""Call history kept current from daily exports, keyed by ``call_id``.

Layout (merge on read, with compaction):

* ``days/load_day=YYYY-MM-DD`` -- each load day's export, de-duplicated, written
  once; re-running a day overwrites only its own partition, so it is a no-op.
* ``_committed/YYYY-MM-DD`` -- a marker written after a day's partition; a
  restart resumes after the last committed day.
* ``base/v<n>`` plus a ``_BASE`` pointer -- a compacted snapshot, rebuilt every
  ``compact_every`` days from the previous snapshot and the newer day partitions.

Reading the table takes, per ``call_id``, the row with the latest ``loaded_at``
over the snapshot and the not yet compacted days: an aggregate with map-side
partial combining, never a per-key sort of all history.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import local_path
from ..sources.tables import table_schema

COLUMNS = ["call_id", "phone_number", "customer_id", "campaign_id", "campaign", "tablename",
           "disposition_id", "disposition_nivel_1", "call_type", "start_agent_date",
           "end_agent_date", "wrap_seconds", "loaded_at"]


def latest_per_call(df: DataFrame) -> DataFrame:
    """One row per ``call_id``: the one with the latest ``loaded_at``."""
    others = [c for c in COLUMNS if c not in ("call_id", "loaded_at")]
    best = df.groupBy("call_id").agg(F.max(F.struct("loaded_at", *others)).alias("_b"))
    return best.select("call_id", *[F.col(f"_b.{c}").alias(c) for c in COLUMNS if c != "call_id"]
                       ).select(*COLUMNS)


class CallHistoryTable:
    def __init__(self, root: str):
        self.root = local_path(root)
        for sub in ("days", "_committed", "base"):
            os.makedirs(os.path.join(self.root, sub), exist_ok=True)
        self.schema = table_schema("dialer_calls")

    # -- commit log ---------------------------------------------------------
    def committed_days(self) -> list[dt.date]:
        names = os.listdir(os.path.join(self.root, "_committed"))
        return sorted(dt.date.fromisoformat(n) for n in names if not n.startswith("."))

    def committed(self) -> dict[dt.date, str]:
        """What was merged for each day, as :func:`load_days` describes it."""
        out = {}
        for day in self.committed_days():
            with open(os.path.join(self.root, "_committed", day.isoformat())) as fh:
                out[day] = fh.read().strip()
        return out

    def _mark(self, day: dt.date, content: str) -> None:
        tmp = os.path.join(self.root, "_committed", f".{uuid.uuid4().hex}")
        with open(tmp, "w") as fh:
            fh.write(content)
        os.replace(tmp, os.path.join(self.root, "_committed", day.isoformat()))

    # -- base snapshot ------------------------------------------------------
    def _base_pointer(self) -> tuple[str | None, dict[str, str]]:
        """The compacted snapshot and the content of each day that it holds."""
        p = os.path.join(self.root, "_BASE")
        if not os.path.exists(p):
            return None, {}
        with open(p) as fh:
            base = json.load(fh)
        return base["name"], base["days"]

    def _days_frame(self, spark: SparkSession, held: dict[str, str]) -> DataFrame | None:
        days = [d for d, content in self.committed().items() if held.get(d.isoformat()) != content]
        if not days:
            return None
        paths = [os.path.join(self.root, "days", f"load_day={d.isoformat()}") for d in days]
        return spark.read.schema(self.schema).parquet(*paths)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per call, the latest loaded version."""
        name, held = self._base_pointer()
        parts = []
        if name:
            parts.append(spark.read.schema(self.schema).parquet(os.path.join(self.root, "base", name)))
        newer = self._days_frame(spark, held)
        if newer is not None:
            parts.append(newer)
        if not parts:
            return spark.createDataFrame([], self.schema)
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        return latest_per_call(df)

    def compact(self, spark: SparkSession) -> None:
        days = {d.isoformat(): content for d, content in self.committed().items()}
        if not days:
            return
        snapshot = self.read(spark)
        name = f"v{uuid.uuid4().hex}"
        snapshot.write.mode("overwrite").parquet(os.path.join(self.root, "base", name))
        tmp = os.path.join(self.root, f"._BASE-{uuid.uuid4().hex}")
        with open(tmp, "w") as fh:
            json.dump({"name": name, "days": days}, fh)
        os.replace(tmp, os.path.join(self.root, "_BASE"))

    # -- merging ------------------------------------------------------------
    def merge_days(self, batch: DataFrame, days: list[dt.date]) -> None:
        """Write the exports of ``days`` (latest row per call and day), one partition per day,
        replacing only those partitions, then commit each day."""
        keyed = batch.select(*COLUMNS).withColumn("load_day", F.to_date("loaded_at"))
        others = [c for c in COLUMNS if c not in ("call_id", "loaded_at")]
        best = keyed.groupBy("load_day", "call_id").agg(F.max(F.struct("loaded_at", *others)).alias("_b"))
        rows = best.select("load_day", "call_id", *[F.col(f"_b.{c}").alias(c) for c in COLUMNS if c != "call_id"])
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_day").parquet(os.path.join(self.root, "days")))
        content = load_days(batch)
        for day in days:
            self._mark(day, content.get(day, "empty"))


def load_days(calls: DataFrame) -> dict[dt.date, str]:
    """Each calendar day of ``loaded_at`` with a description of its calls: their number and a
    combined hash of call and load time.  It changes when a row arrives later for that day."""
    rows = calls.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("call_id", "loaded_at")).alias("h"))
    return {r["day"]: f"{r['n']} {r['h']}" for r in sorted(rows.collect())}


def apply_daily_exports(spark: SparkSession, calls: DataFrame, root: str,
                        days_per_job: int = 1, compact_every: int = 30) -> DataFrame:
    """Merge every load day of ``calls`` that is new or has changed into the table at ``root``.

    ``calls`` holds all rows of the days it covers.  Days are applied in order,
    ``days_per_job`` at a time (1 for the daily run; more for a backfill), and the table is
    compacted every ``compact_every`` merged days.  Returns the resulting table.
    """
    table = CallHistoryTable(root)
    done = table.committed()
    pending = [d for d, content in load_days(calls).items() if done.get(d) != content]
    merged = 0
    for i in range(0, len(pending), days_per_job):
        days = pending[i:i + days_per_job]
        # The range reaches the scan; the list leaves out days between that are already in.
        batch = calls.filter((F.col("loaded_at") >= F.lit(days[0]).cast("timestamp_ntz"))
                             & (F.col("loaded_at") < F.lit(days[-1] + dt.timedelta(days=1)).cast("timestamp_ntz"))
                             & F.to_date("loaded_at").isin(days))
        table.merge_days(batch, days)
        merged += len(days)
        if compact_every and merged % compact_every < len(days):
            table.compact(spark)
    return table.read(spark)
