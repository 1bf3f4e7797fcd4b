"""Relational building blocks used by the layer plans and reports.

Each function maps DataFrames to a DataFrame and leaves physical choices to
Catalyst and adaptive execution.  None of them collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import exact_sum, exact_sum_or_zero

#: Different rows of a few short columns that one task can tell apart in memory.
ROWS_PER_TASK = 1 << 20


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces nulls per column with a constant or a column expression."""
    return df.withColumns(
        {k: F.coalesce(F.col(k), v if isinstance(v, Column) else F.lit(v)) for k, v in defaults.items()}
    )


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Rows where every named column equals its value exactly."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_like(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text``, case-sensitive; null never matches."""
    return df.where(F.col(col).contains(text))


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left equi-join adding ``cols`` of a dimension keyed uniquely by ``on``."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(dim.select(*keys, *cols), keys, "left")


def rollup_join(
    parent: DataFrame, child: DataFrame, key: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Aggregates child rows per key first, then attaches them to the parent.

    ``sums`` maps an output name to the exact-decimal column to add up.  The
    child is reduced map-side before its shuffle, so a hot key costs one row
    per map task, and parents without children get 0.
    """
    totals = child.groupBy(key).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    joined = parent.join(totals, key, "left")
    return joined.withColumns(
        {n: F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in sums}
    )


def aligned_pieces(first: Column, after: Column) -> Column:
    """The largest aligned pieces that make up the whole numbers from ``first`` to before ``after``.

    A piece of size k and place n covers the 2^k numbers from n * 2^k on.
    There are at most two of each size.
    """

    def ends(size: Column) -> Column:
        left, right = F.ceil(first / F.pow(F.lit(2), size)), F.floor(after / F.pow(F.lit(2), size))
        piece = lambda odd, place: F.when((left < right) & (odd % 2 != 0), F.struct(size.alias("size"), place.cast("long").alias("place")))
        return F.array(piece(left, left), piece(right, right - 1))

    sizes = F.sequence(F.lit(0), F.ceil(F.log2(after - first)).cast("int"))
    return F.filter(F.flatten(F.transform(sizes, ends)), lambda p: p.isNotNull())


def range_join(
    spans: DataFrame,
    points: DataFrame,
    key: str,
    start: str,
    end: str,
    at: str,
    bucket_days: int = 31,
) -> DataFrame:
    """Pairs of span and point rows with equal ``key`` and start <= at <= end.

    ``end`` must already be filled (open spans closed at the run clock).
    Time is cut into buckets of ``bucket_days`` days, pairs of buckets, pairs
    of those and so on.  A span is repeated once for each of the largest such
    pieces that make it up, so at most about twice the logarithm of its number
    of buckets, however long it is.  A point meets one piece of each size that
    spans of its key have.  The equi-join on (key, piece) finds each match
    once.  Spans with end before start cover nothing.  The output has the
    span's columns, then the point's columns without ``key``.
    """

    def bucket(c: str) -> Column:
        return F.floor(F.unix_date(F.to_date(F.col(c))) / F.lit(bucket_days)).cast("long")

    s = spans.where(F.col(end) >= F.col(start)).withColumn("_s_bucket", F.explode(aligned_pieces(bucket(start), bucket(end) + 1)))
    sizes = s.groupBy(F.col(key).alias("_p_key")).agg(F.collect_set("_s_bucket.size").alias("_sizes"))
    p = points.withColumnRenamed(key, "_p_key").join(sizes, "_p_key").withColumn("_p_size", F.explode("_sizes")).drop("_sizes")
    p = p.withColumn("_p_place", F.floor(bucket(at) / F.pow(F.lit(2), "_p_size")).cast("long"))
    cond = (
        (F.col(key) == F.col("_p_key"))
        & (F.col("_s_bucket.size") == F.col("_p_size"))
        & (F.col("_s_bucket.place") == F.col("_p_place"))
        & (F.col(at) >= F.col(start))
        & (F.col(at) <= F.col(end))
    )
    return s.join(p, cond, "inner").drop("_s_bucket", "_p_key", "_p_size", "_p_place")


def latest_per_key(
    df: DataFrame, key: str, ts: str, tiebreak: str, carry: Sequence[str], nulls_latest: bool = True
) -> DataFrame:
    """The last row per ``key`` in (``ts``, ``tiebreak``) order, with ``carry`` columns.

    Written as a max over a struct, so it is a hash aggregate with map-side
    partial results: a key holding a large share of the rows is reduced on
    every map task instead of being sorted in one.  With ``nulls_latest`` a
    null ``ts`` beats every date.
    """
    flag = F.col(ts).isNull() if nulls_latest else F.col(ts).isNotNull()
    best = F.max(
        F.struct(
            flag.alias("_undated"),
            F.col(ts).alias("_ts"),
            F.col(tiebreak).alias("_tie"),
            *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)],
        )
    ).alias("_best")
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    picked = [F.col("_best._ts").alias(ts)] if ts not in carry else []
    if tiebreak not in carry and tiebreak != ts:
        picked.append(F.col("_best._tie").alias(tiebreak))
    picked += [F.col(f"_best._c{i}").alias(c) for i, c in enumerate(carry)]
    return out.select(key, *picked)


def group_sum(df: DataFrame, keys: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """Exact sums per key; rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*[exact_sum(c).alias(n) for n, c in sums.items()])
    )


def group_count_distinct(
    df: DataFrame, keys: Sequence[str], distincts: Mapping[str, str], sums: Mapping[str, str]
) -> DataFrame:
    """Exact distinct counts next to exact sums, per non-null key."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[F.count_distinct(c).alias(n) for n, c in distincts.items()],
            *[exact_sum_or_zero(c).alias(n) for n, c in sums.items()],
        )
    )


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table, one row each, as a single plan."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("long"), F.lit(len(t.columns)).cast("long").alias("columns")
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_count(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Number of pairs of the inner equi-join on ``on``, as one row ``pairs``."""
    return (
        left.select(on)
        .join(right.select(on), on, "inner")
        .agg(F.count(F.lit(1)).cast("long").alias("pairs"))
    )


def sort_desc(df: DataFrame, measure: str, tiebreak: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(tiebreak).asc())


def head_tail(df: DataFrame, order_by: str, n: int = 2) -> DataFrame:
    """First and last ``n`` rows by ``order_by``, tagged 'head' and 'tail'.

    Two top-k plans; no global sort.
    """
    head = df.orderBy(F.col(order_by).asc()).limit(n).withColumn("position", F.lit("head"))
    tail = df.orderBy(F.col(order_by).desc()).limit(n).withColumn("position", F.lit("tail"))
    return head.unionByName(tail)


def union_all(branches: Sequence[DataFrame]) -> DataFrame:
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def union_distinct(branches: Sequence[DataFrame]) -> DataFrame:
    return union_all(branches).distinct()


def distinct_by_count(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df``, dealt to tasks by the number of rows instead of their bytes.

    Alike keys, such as copied ids, take few bytes in a shuffle. Tasks sized by
    bytes would get more of them than fit in memory, and sort them on disk.
    The rows are counted when this is called; few rows need no dealing.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    if tasks > 1:
        tasks = max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
        df = df.repartition(tasks, *[F.col(f"`{c}`") for c in df.columns])
    return df.distinct()


def replicate(df: DataFrame, n: int, parallelism: int = 1) -> DataFrame:
    """Adds a ``copy`` column and emits each row once per copy 1..n.

    Copies are generated, not joined.  With ``parallelism`` > 1 the rows of a
    dimension that is copied many times are spread over that many tasks first;
    with 1 they are copied in place, without a shuffle.
    """
    if n < 1:
        raise ValueError("the copy factor must be at least 1")
    if parallelism > 1:
        df = df.repartition(parallelism, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(n))))
