"""Rejecting documents whose statistics are unusual for their language and source.

Five transformed statistics describe a document.  Each group of documents of
one language and source gets a robust centre and covariance by the minimum
covariance determinant method: keep the most central share of the group,
estimate from it, measure all distances anew and repeat.  Documents too far
from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.session import cut_lineage

WHITE = " \t\n\x0b\f\r"
FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_words")
#: Variance that chance alone gives each feature of a text, times its words: word lengths vary by about half their
#: mean, the root of a count of single events by 1/4, and repeated words come five at a time.
NOISE = (0.0, 0.3, 0.25, 0.25, 1.25)
#: Smallest spread of the logarithm of the length, which chance does not set.
LENGTH_SPREAD = 0.25
#: Share of a group that estimates rest on, refinements, and documents of the whole table mixed into each group.
CENTRAL, STEPS, SHARED = 0.75, 3, 30.0
#: Median and 0.9999 quantile of the squared distance for five normal features (chi-square); the latter is the largest one accepted.
MEDIAN, LIMIT = 4.351, 25.745


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII blanks; null and blank texts have none."""
    bare = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in a window of words that the text has at least twice, its first occurrence included."""

    def positions(ordered: Column) -> Column:
        def mark(entry: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1)["hash"], F.get(ordered, k + 1)["hash"]
            again = F.coalesce(entry["hash"] == before, F.lit(False)) | F.coalesce(entry["hash"] == after, F.lit(False))
            return F.when(again, entry["at"])

        return F.array_sort(F.array_compact(F.transform(ordered, mark)))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.coalesce(F.least(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda n, step: n + step)

    def count(hashes: Column) -> Column:
        entries = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(entries), lambda ordered: _let(positions(ordered), covered))
        )

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(starts, lambda k: F.xxhash64(*[F.get(w, k + n) for n in range(window)]))

    return F.when(F.size(words) <= window, 0).otherwise(_let(words, lambda w: _let(hashes(w), count))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` for ``text``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``base_failed``: fewer than 10 words, or over 20% of them in repeated
    windows of five words.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")
    counted = docs.withColumn("_words", words_of(F.col("text"))).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": _let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
        }
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.drop("_words").withColumn("base_failed", failed)


def _features() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {
        "words": F.log(n),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / n),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / n),
    }


def _floor(i: int) -> Column:
    """Smallest variance of a feature in a group: the noise in a text of the group's usual length, ``exp(c_0)`` words."""
    return F.lit(NOISE[i]) * F.exp(-F.col("c_0")) + F.lit(0.0 if i else LENGTH_SPREAD**2)


def _distance(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance, from each row's ``c_i``, ``v_i_i`` and factor ``l_i_j``.

    Texts shorter than usual have more noise, so their deviations count less.
    """
    shorter = F.greatest(F.exp(-F.col("words")) - F.exp(-F.col("c_0")), F.lit(0.0))
    for i, name in enumerate(FEATURES):
        known = sum((F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        deviation = (F.col(name) - F.col(f"c_{i}")) / F.sqrt(1 + NOISE[i] * shorter / F.col(f"v_{i}_{i}"))
        rows = rows.withColumn(f"z_{i}", (deviation - known) / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return rows.withColumn("distance", total)


def _factor(groups: DataFrame) -> DataFrame:
    """Cholesky factor ``l_i_j`` of each group's covariance ``v_i_j``."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"v_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return groups


def _join(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group; nulls in the group's names match."""
    groups = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(groups, same).drop("_lang", "_source")


def _estimates(central: DataFrame) -> DataFrame:
    """Centre and covariance factor of each group from its central rows.

    ``SHARED`` documents with the average of the whole table join every group,
    so small groups have sound estimates too.
    """
    n = len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    sums = [F.sum(name).alias(f"s_{i}") for i, name in enumerate(FEATURES)]
    sums += [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q_{i}_{j}") for i, j in pairs]
    groups = cut_lineage(central.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sums))
    names = [f"s_{i}" for i in range(n)] + [f"q_{i}_{j}" for i, j in pairs]
    total = groups.agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).first()
    mean = {c: (total[c] or 0.0) / (total["n"] or 1) for c in names}
    weight = F.col("n") + SHARED
    groups = groups.withColumns({c: (F.col(c) + SHARED * mean[c]) / weight for c in names})
    groups = groups.withColumns({f"c_{i}": F.col(f"s_{i}") for i in range(n)})
    spread = {
        f"v_{i}_{j}": F.col(f"q_{i}_{j}") - F.col(f"s_{i}") * F.col(f"s_{j}") + (_floor(i) if i == j else F.lit(0.0))
        for i, j in pairs
    }
    shown = [f"c_{i}" for i in range(n)] + [f"v_{i}_{i}" for i in range(n)] + [f"l_{i}_{j}" for i, j in pairs]
    return _factor(groups.withColumns(spread)).select("lang", "source", *shown)


def robust_outliers(docs: DataFrame) -> DataFrame:
    """Statistics of all ``docs`` (doc_id, text, lang, source) and whether to keep each.

    Returns ``doc_id``, the columns of ``text_statistics``, ``distance`` and
    ``kept``.  Documents that fail the base rule are not kept, have no
    distance and take no part in the estimates.  Null languages and sources
    form groups of their own.
    """
    stats = cut_lineage(text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    shown = [c for c in stats.columns if c not in ("lang", "source")]
    rows = stats.where(~F.col("base_failed")).withColumns(_features())

    quartiles = rows.groupBy("lang", "source").agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"p_{i}") for i, name in enumerate(FEATURES)]
    )
    start = quartiles.withColumns({f"c_{i}": F.col(f"p_{i}")[1] for i in range(len(FEATURES))})
    start = start.withColumns(
        {
            f"v_{i}_{i}": F.greatest(F.pow((F.col(f"p_{i}")[2] - F.col(f"p_{i}")[0]) / 1.349, F.lit(2)), _floor(i))
            for i in range(len(FEATURES))
        }
    ).withColumns(
        {
            f"l_{i}_{j}": F.sqrt(f"v_{i}_{i}") if i == j else F.lit(0.0)
            for i in range(len(FEATURES))
            for j in range(i + 1)
        }
    )
    groups = cut_lineage(start.drop(*[f"p_{i}" for i in range(len(FEATURES))]))
    for _ in range(STEPS):
        measured = _distance(_join(rows, groups)).select("lang", "source", "distance", *FEATURES)
        border = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("border"))
        groups = _estimates(_join(measured, border).where(F.col("distance") <= F.col("border")))
        groups = cut_lineage(groups)
    measured = _distance(_join(rows, groups)).select("lang", "source", "distance", *shown)
    scale = measured.groupBy("lang", "source").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale"))
    judged = _join(measured, scale).withColumn("distance", F.col("distance") / F.col("scale"))
    judged = judged.select(*shown, "distance", (F.col("distance") <= LIMIT).alias("kept"))
    failed = stats.where("base_failed").select(*shown, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(failed)
