"""Streaming jobs resume from their checkpoint without double counting; daily merges are idempotent."""

import datetime as dt
import os

from pyspark.sql import functions as F

from leadline.operators import history as H
from leadline.sources.tables import table_schema
from leadline.streaming import call_history as CH
from leadline.streaming import jobs as J

AS_OF = dt.date(2026, 7, 1)


def call_rows(n_phones=4, per_phone=9):
    # made-up calls: phone i gets `per_phone` calls, every other one a failure
    rows = []
    cid = 1
    for p in range(n_phones):
        for k in range(per_phone):
            t = dt.datetime(2026, 3, 1, 8) + dt.timedelta(days=k, hours=p)
            label = "NoAnswer" if (k + p) % 2 == 0 or p == 0 else "Financeiro"
            rows.append((cid, f"1199000000{p}", "a@example.com", 1025, "1025", "lista_enf", 1, label,
                         "auto", t, t + dt.timedelta(minutes=2), 0, t + dt.timedelta(days=1)))
            cid += 1
    return rows


def write_feed(spark, rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(rows, table_schema("dialer_calls"))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "..", "stage-" + name))
    stage = os.path.join(folder, "..", "stage-" + name)
    for f in os.listdir(stage):
        if f.endswith(".parquet"):
            os.rename(os.path.join(stage, f), os.path.join(folder, f"{name}.parquet"))


def test_block_list_stream_restarts_without_double_counting(spark, scratch):
    rows = call_rows()
    feed = os.path.join(scratch, "feed")
    write_feed(spark, rows[:20], feed, "a")
    def stream():
        return spark.readStream.schema(table_schema("dialer_calls")).parquet(feed)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    J.dialer_block_list_stream(spark, stream(), table, ckpt, AS_OF)
    # second file replays the first rows and adds the rest
    write_feed(spark, rows[:5] + rows[20:], feed, "b")
    got = J.dialer_block_list_stream(spark, stream(), table, ckpt, AS_OF)
    expected = H.dialer_block_list(spark.createDataFrame(rows, table_schema("dialer_calls")), AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_block_list_keeps_no_state_per_phone_and_follows_its_date(spark, scratch):
    rows = call_rows(per_phone=10)
    later = [(100 + r[0], *r[1:9], *(t + dt.timedelta(days=150) for t in r[9:11]), *r[11:]) for r in rows if r[1].endswith("1")]
    feed, table, ckpt = (os.path.join(scratch, name) for name in ("feed", "table", "ckpt"))
    write_feed(spark, rows, feed, "a")
    stream = spark.readStream.schema(table_schema("dialer_calls")).parquet(feed)
    for delivered, as_of in ((rows, AS_OF), (rows + later, dt.date(2026, 9, 6))):
        got = J.dialer_block_list_stream(spark, stream, table, ckpt, as_of)
        expected = H.dialer_block_list(spark.createDataFrame(delivered, table_schema("dialer_calls")), as_of)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
        write_feed(spark, later + rows[:7], feed, "b")
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_daily_merge_resumes_and_reruns_are_noops(spark, scratch):
    rows = call_rows(per_phone=6)
    calls = spark.createDataFrame(rows + rows[:3], table_schema("dialer_calls"))
    root = os.path.join(scratch, "history")
    days = list(CH.load_days(calls))
    first = calls.filter(F.to_date("loaded_at").isin(days[:3]))
    CH.apply_daily_exports(spark, first, root, compact_every=2)
    table = CH.CallHistoryTable(root)
    assert table.committed_days() == days[:3]
    final = CH.apply_daily_exports(spark, calls, root, compact_every=2)
    assert final.count() == len(rows)
    again = CH.apply_daily_exports(spark, calls, root)
    table.merge_days(calls.filter(F.to_date("loaded_at") == F.lit(days[0])), days[:1])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.read(spark).collect()))
    assert table.read(spark).count() == len(rows)


def test_hourly_windows_become_final_as_loads_advance(spark, scratch):
    # made-up calls loaded ten minutes after they start, one per day and phone
    rows = [(r[0], *r[1:12], r[9] + dt.timedelta(minutes=10)) for r in call_rows(n_phones=2, per_phone=5)]
    feed = os.path.join(scratch, "feed")
    write_feed(spark, rows, feed, "a")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(table_schema("dialer_calls")).parquet(feed)
    counts = J.hourly_attempts_stream(spark, stream, table, ckpt).collect()
    assert sorted(r["attempts"] for r in counts) == [1] * 10
    last_load = max(r[12] for r in rows)
    final = {r["window_start"] for r in J.final_hourly_windows(spark, table).collect()}
    expected = {r["window_start"] for r in counts if r["window_start"] < last_load - dt.timedelta(hours=3)}
    assert final == expected and 0 < len(final) < len(counts)


def test_replayed_and_late_delivered_calls(spark, scratch):
    # made-up calls: the second delivery repeats some calls and brings others, in time for their hour, weeks behind the newest load
    rows = [(*r[:12], r[9] + dt.timedelta(minutes=10)) for r in call_rows(n_phones=2, per_phone=20)]
    too_late = (*rows[0][:12], rows[0][9] + dt.timedelta(hours=4))
    feed, table, ckpt = (os.path.join(scratch, name) for name in ("feed", "table", "ckpt"))
    write_feed(spark, rows[5:], feed, "a")
    stream = spark.readStream.schema(table_schema("dialer_calls")).parquet(feed)
    assert J.hourly_attempts_stream(spark, stream, table, ckpt).count() == 35
    write_feed(spark, [*rows[1:10], (999, *too_late[1:])], feed, "b")
    counts = J.hourly_attempts_stream(spark, stream, table, ckpt).collect()
    assert sorted((r["window_start"], r["attempts"]) for r in counts) == sorted((r[9], 1) for r in rows[1:])


def test_chat_status_keeps_the_newest_ticket_over_restarts(spark, scratch):
    schema = table_schema("chat_tickets")
    def ticket(number, contact, day, tags):  # made-up tickets
        values = {"ticket_id": number, "contact_id": contact, "account_id": "secad", "tags": tags,
                  "attendance_started_at": dt.datetime(2026, 5, day), "loaded_at": dt.datetime(2026, 6, 1)}
        return tuple(values.get(name) for name in schema.fieldNames())
    first = [ticket(1, "5511990000001@x", 3, "a"), ticket(2, "5511990000002@x", 9, "b")]
    second = [ticket(3, "5511990000001@x", 7, "c"), ticket(4, "5511990000002@x", 2, "d"), first[0]]
    folder, table, ckpt = (os.path.join(scratch, name) for name in ("feed", "table", "ckpt"))
    for part in (first, second):
        spark.createDataFrame(part, schema).write.mode("append").parquet(folder)
        got = J.last_chat_status_stream(spark, spark.readStream.schema(schema).parquet(folder), table, ckpt, AS_OF)
    expected = H.last_chat_status(spark.createDataFrame(first + second, schema), AS_OF)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) and "'c'" in str(got.collect())


def test_late_row_of_a_merged_day_is_merged(spark, scratch):
    rows = call_rows(per_phone=4)
    everything = spark.createDataFrame(rows, table_schema("dialer_calls"))
    root = os.path.join(scratch, "history")
    early = CH.apply_daily_exports(spark, everything.filter("call_id > 1"), root, compact_every=2)
    assert early.count() == len(rows) - 1
    assert CH.apply_daily_exports(spark, everything, root, compact_every=2).count() == len(rows)
