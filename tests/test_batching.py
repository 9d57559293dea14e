"""Batch assignment: boundaries from the dialer and messaging splitters, and partition independence."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadline.operators import batching as B


def parts(df):
    rows = df.groupBy("g", "part").agg(F.count(F.lit(1)).alias("n"), F.max("part_rows").alias("r"))
    out = {}
    for r in rows.collect():
        assert r["n"] == r["r"]
        out.setdefault(r["g"], []).append((r["part"], r["n"]))
    return {g: [n for _, n in sorted(v)] for g, v in out.items()}


def frame(spark, sizes):
    rows = [(g, i) for g, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "g string, i bigint")


def test_split_by_size(spark):
    df = frame(spark, {"a": 1001})
    assert parts(B.split_by_size(df, 500, ["i"], ["g"])) == {"a": [500, 500, 1]}


def test_split_into_parts(spark):
    df = frame(spark, {"a": 10, "b": 9})
    assert parts(B.split_into_parts(df, 4, ["i"], ["g"])) == {"a": [3, 3, 3, 1], "b": [3, 3, 3]}


def test_split_by_target(spark):
    df = frame(spark, {"a": 799, "b": 1000, "c": 399})
    assert parts(B.split_by_target(df, 400, ["i"], ["g"])) == {"a": [799], "b": [500, 500], "c": [399]}


def test_empty_input_gives_no_parts(spark):
    df = spark.createDataFrame([], "g string, i bigint")
    assert B.split_by_size(df, 500, ["i"]).count() == 0


def test_numbering_is_dense_and_ordered(spark):
    df = frame(spark, {"a": 37, "b": 5})
    got = B.number_rows(df, ["i"], ["g"], num_partitions=7).collect()
    for g, n in (("a", 37), ("b", 5)):
        rows = sorted((r["i"], r["rn"]) for r in got if r["g"] == g)
        assert [rn for _, rn in rows] == list(range(1, n + 1))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=4), st.integers(1, 9))
def test_parts_do_not_depend_on_partitioning(spark, sizes, n_parts):
    df = frame(spark, {f"g{i}": n for i, n in enumerate(sizes)})
    a = sorted(map(tuple, B.number_rows(df, ["i"], ["g"], num_partitions=n_parts)
                   .select("g", "i", "rn").collect()))
    b = sorted(map(tuple, B.number_rows(df.repartition(3), ["i"], ["g"], num_partitions=2)
                   .select("g", "i", "rn").collect()))
    assert a == b


def test_keep_large_groups(spark):
    df = frame(spark, {"a": 10, "b": 11})
    strict = {r[0] for r in B.keep_large_groups(df, ["g"], 10, strict=True).select("g").distinct().collect()}
    loose = {r[0] for r in B.keep_large_groups(df, ["g"], 10).select("g").distinct().collect()}
    assert strict == {"b"} and loose == {"a", "b"}


def test_numbering_with_one_hot_group(spark):
    # one group holds most rows; ranks stay dense and ordered in every group
    df = frame(spark, {"hot": 400, "a": 3, "b": 1})
    got = B.split_by_size(df, 150, ["i"], ["g"], rn_col="rn").collect()
    hot = sorted((r["i"], r["rn"], r["part"], r["part_rows"]) for r in got if r["g"] == "hot")
    assert [x[1] for x in hot] == list(range(1, 401))
    assert [x[2] for x in hot][::150] == [1, 2, 3] and hot[-1][3] == 100
    assert sorted(r["rn"] for r in got if r["g"] == "a") == [1, 2, 3]
