"""Removing lines that many documents share.

Lines travel as pairs of hashes, never as text.  The hashes are range
partitioned and read in order, each line's documents from the largest id
down, so the occurrence to keep comes first.  A line that very many documents
hold is first read in separate portions of documents; what those portions
can't settle alone, a handful of rows each, meets in a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.rows import carried, restored
from claimlake.session import cut_lineage

WHITE = " \t\n\x0b\f\r"
KEEP_TYPE = "array<struct<first:int,lines:int>>"


def _lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, other characters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep in the ``docs`` (doc_id, text) that lose any.

    Lines are compared after stripping blanks at both ends and lower-casing
    A-Z.  A line of at least ``min_chars`` characters that ``min_docs`` or
    more different doc_ids hold is dropped everywhere but in the largest of
    them.  Null counts as an empty text and a null doc_id as one document
    below all others; rows that repeat a doc_id are one document.

    Returns ``doc_id, text_hash, keep``: ``keep`` is the bitmap of kept lines
    as its runs of ones, each with the number of its first line.  Documents
    that keep all their lines have no row.
    """
    key = F.transform(_lines(F.col("text")), lambda line: F.trim(line, F.lit(WHITE)))
    hashed = F.transform(
        key,
        lambda line: F.when(
            F.length(line) >= min_chars,
            F.struct(F.xxhash64(_lower_ascii(line)).alias("h1"), F.xxhash64(F.lit(1), _lower_ascii(line)).alias("h2")),
        ),
    )
    lines = (
        docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), hashed.alias("hashes"))
        .select("doc_id", "text_hash", F.size("hashes").alias("n_lines"), F.posexplode("hashes").alias("line", "hash"))
        .where(F.col("hash").isNotNull())
        .select("doc_id", "text_hash", "n_lines", "line", "hash.h1", "hash.h2")
    )
    lines = cut_lineage(lines)
    portions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.lit(portions)))

    newest_first = F.desc_nulls_last("doc_id")
    part = Window.partitionBy("h1", "h2", "portion")
    ranked = (
        lines.repartitionByRange("h1", "h2", "portion")
        .withColumn("rank", F.dense_rank().over(part.orderBy(newest_first)))
        .withColumn("again", F.lag("rank").over(part.orderBy(newest_first)) == F.col("rank"))
        .withColumn("n_docs", F.max("rank").over(part))
    )
    settled = (F.col("n_docs") >= min_docs) & (F.col("rank") > 1)
    counts = F.when(F.col("again"), 0).when(F.col("n_docs") >= min_docs, F.col("n_docs")).otherwise(1)
    whole = Window.partitionBy("h1", "h2")
    open_lines = (
        ranked.where(~settled)
        .withColumn("counts", counts)
        .repartitionByRange("h1", "h2")
        .withColumn("place", F.dense_rank().over(whole.orderBy(newest_first)))
        .withColumn("total", F.sum("counts").over(whole))
        .where((F.col("total") >= min_docs) & (F.col("place") > 1))
    )
    columns = ["doc_id", "text_hash", "n_lines", "line"]
    dropped = (
        ranked.where(settled)
        .select(columns)
        .unionByName(open_lines.select(columns))
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    )
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array("n_lines"))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("lines")))
    return dropped.select("doc_id", "text_hash", F.filter(runs, lambda r: r["lines"] > 0).cast(KEEP_TYPE).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that ``repeated_lines`` keeps.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  A null text becomes
    the empty text, which has one line.  Other columns stay as they are,
    apart from any that already had one of the added names.
    """
    keep = repeated_lines(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "of", "text_hash": "of_hash"})
    text = F.coalesce("text", F.lit(""))
    rows = carried(docs, doc_id=F.col("doc_id"), text=text, text_hash=F.xxhash64(text))
    kept = F.transform(
        F.array(_lines(F.col("text"))),
        lambda lines: F.array_join(F.flatten(F.transform("keep", lambda r: F.slice(lines, r["first"] + 1, r["lines"]))), "\n"),
    )[0]
    n_lines = F.size(_lines(F.col("text"))).cast("long")
    n_kept = F.aggregate("keep", F.lit(0), lambda n, r: n + r["lines"])
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    return restored(
        rows.join(keep, same, "left"),
        text=F.when(F.col("keep").isNull(), F.col("text")).otherwise(kept),
        n_lines=n_lines,
        n_dropped=F.when(F.col("keep").isNull(), 0).otherwise(n_lines - n_kept).cast("long"),
    )
