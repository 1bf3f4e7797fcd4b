"""Generic operators on small made-up rows, against plain-Python expectations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from claimlake.operators import relational as R
from claimlake.operators.graph import connected_components


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_range_join_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    spans = []
    for i in range(60):
        start = base + dt.timedelta(hours=rng.randint(0, 24 * 200))
        end = start + dt.timedelta(hours=rng.randint(-48, 24 * 90))  # some reversed spans
        spans.append((f"s{i}", f"k{rng.randint(0, 4)}", start, end))
    points = [(f"p{j}", f"k{rng.randint(0, 4)}", base + dt.timedelta(hours=rng.randint(0, 24 * 300))) for j in range(300)]
    points += [(p, k, s) for _, k, s, _ in spans[:5] for p in ["edge"]]  # points exactly on a start
    sdf = spark.createDataFrame(spans, "sid string, k string, a timestamp_ntz, b timestamp_ntz")
    pdf = spark.createDataFrame(points, "pid string, k string, t timestamp_ntz")
    got = bag(R.range_join(sdf, pdf, "k", "a", "b", "t", bucket_days=7).select("sid", "pid"))
    want = sorted((s, p) for s, k, a, b in spans for p, kp, t in points if k == kp and a <= t <= b)
    assert got == want


def test_long_spans_become_few_pieces(spark):
    rng = random.Random(8)
    spans = [(a, a + n) for a in (-513, -7, 0, 1, 255, 600) for n in (1, 2, 3, 31, 352, rng.randint(1, 5000))]
    df = spark.createDataFrame(spans, "a long, b long").select("a", "b", R.aligned_pieces(F.col("a"), F.col("b")).alias("pieces"))
    for a, b, pieces in df.collect():
        covered = [n for p in pieces for n in range(p["place"] << p["size"], (p["place"] + 1) << p["size"])]
        assert sorted(covered) == list(range(a, b))
        assert len(pieces) <= max(1, 2 * (b - a).bit_length() - 2)


def test_latest_per_key_nulls_win_and_ties_go_to_largest_id(spark):
    rows = [
        ("p1", "e1", dt.datetime(2023, 1, 1), "A"), ("p1", "e2", dt.datetime(2023, 1, 1), "B"),
        ("p2", "e3", dt.datetime(2023, 1, 1), "A"), ("p2", "e4", None, None),
        ("p3", "e5", None, "A"), ("p3", "e6", None, "C"), (None, "e7", None, "Z"),
    ]
    df = spark.createDataFrame(rows, "k string, id string, ts timestamp_ntz, v string")
    got = {r["k"]: (r["id"], r["v"]) for r in R.latest_per_key(df, "k", "ts", "id", ["v"]).collect()}
    assert got == {"p1": ("e2", "B"), "p2": ("e4", None), "p3": ("e6", "C")}


def test_rollup_join_fills_zero(spark):
    parent = spark.createDataFrame([("c1",), ("c2",)], "k string")
    child = spark.createDataFrame([("c1", 2), ("c1", 3), ("c9", 5)], "k string, x int")
    got = {r["k"]: r["total"] for r in R.rollup_join(parent, child, "k", {"total": F.col("x").cast("decimal(38,10)")}).collect()}
    assert got == {"c1": 5.0, "c2": 0.0}


def test_grouping_drops_null_keys(spark):
    df = spark.createDataFrame([("a", 1.5, "x"), ("a", 2.5, "y"), (None, 9.0, "z"), ("b", None, "x")], "k string, v double, d string")
    assert bag(R.group_sum(df, ["k"], {"s": "v"})) == [("a", 4.0), ("b", None)]
    assert bag(R.group_count_distinct(df, ["k"], {"n": "d"}, {"s": "v"})) == [("a", 2, 4.0), ("b", 1, 0.0)]


def test_small_operators(spark):
    df = spark.createDataFrame([("a", "x y"), ("b", None), ("a", "x y"), (None, "q")], "k string, t string")
    assert bag(R.drop_null_rows(df, ["t"])) == [("a", "x y"), ("a", "x y"), (None, "q")]
    assert bag(R.fill_defaults(df, {"t": "-"})) == [("a", "x y"), ("a", "x y"), ("b", "-"), (None, "q")]
    assert bag(R.filter_equals(df, k="a", t="x y")) == [("a", "x y"), ("a", "x y")]
    assert bag(R.filter_like(df, "t", "x ")) == [("a", "x y"), ("a", "x y")]
    assert bag(R.distinct_rows(df, ["k"])) == [("a",), ("b",), (None,)]
    assert bag(R.union_distinct([df, df])) == bag(df.distinct())
    assert R.union_all([df, df]).count() == 8
    dim = spark.createDataFrame([("a", "Alpha")], "k string, name string")
    assert bag(R.lookup_join(df, dim, "k", ["name"]).select("k", "name")) == [
        ("a", "Alpha"), ("a", "Alpha"), ("b", None), (None, None)]
    shapes = {r["table"]: (r["rows"], r["columns"]) for r in R.table_shapes({"d": df, "m": dim}).collect()}
    assert shapes == {"d": (4, 2), "m": (1, 2)}
    right = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert R.join_count(df, right, "k").collect()[0]["pairs"] == 4


def test_head_tail_with_few_rows(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",)], "k string")
    got = sorted((r["position"], r["k"]) for r in R.head_tail(df, "k", 2).collect())
    assert got == [("head", "a"), ("head", "a"), ("tail", "a"), ("tail", "b")]
    one = spark.createDataFrame([("z",)], "k string")
    assert sorted((r["position"], r["k"]) for r in R.head_tail(one, "k", 2).collect()) == [("head", "z"), ("tail", "z")]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).selectExpr("id as a", "id + 1 as b").unionByName(spark.createDataFrame([(900, 900), (None, 3)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(chain, "a", "b").collect()}
    assert got == {i: 0 for i in range(501)} | {900: 900}
