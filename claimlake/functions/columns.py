"""Scalar column functions: parsing, recoding, date arithmetic and exact sums."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a raw extract uses for "missing".  They are the defaults of
# the pandas CSV reader that the source system's loaders relied on, matched
# exactly (case-sensitive, untrimmed).
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Decimal scale used for exact money sums.  Sums of decimal values do not
# depend on row order or partitioning, unlike sums of doubles.
AMOUNT_SCALE = 10
_EXACT = f"decimal(38,{AMOUNT_SCALE})"

# ISO-8601 timestamps accepted by the date rule: a calendar date, optionally
# followed by 'T' or a space, hh:mm[:ss[.fraction]] and an optional Z or
# +hh:mm / -hh:mm offset.
_ISO_TS = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}:\d{2})?)?\z"
)
_AMOUNT = r"^[+-]?\d+(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: str | _dt.datetime) -> Column:
    """The run clock as a ``timestamp_ntz`` literal (wall time in UTC)."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly, else the text.

    Given a column name, the test is written as one SQL expression, so
    building it costs one call into the JVM however many tokens there are;
    the optimizer turns the ``IN`` list into a hash-set lookup either way.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        text = f"CAST({name} AS STRING)"
        listed = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(f"CASE WHEN {text} IN ({listed}) THEN NULL ELSE {text} END")
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC ``timestamp_ntz``; anything else gives null.

    Offsets are applied, so ``2020-01-01T10:00:00-03:00`` becomes 13:00.
    Impossible calendar values (month 13, 31 February, hour 25) are null.
    """
    c = _col(c)
    ok = c.rlike(_ISO_TS)
    day = F.regexp_extract(c, _ISO_TS, 1)
    clock = F.regexp_extract(c, _ISO_TS, 2)
    zone = F.regexp_extract(c, _ISO_TS, 3)
    local = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00")).otherwise(clock))
    wall = local.try_cast("timestamp_ntz")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(
        sign
        * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    utc = wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    return F.when(ok, utc)


def parse_amount(c: Column | str) -> Column:
    """Amount text to a double: sign, digits and optional fraction, else 0."""
    c = _col(c)
    return F.when(c.rlike(_AMOUNT), c.try_cast("double")).otherwise(F.lit(0.0))


def parse_amount_exact(c: Column | str) -> Column:
    """Amount text to an exact decimal for summing; malformed or null gives 0."""
    c = _col(c)
    return F.coalesce(F.when(c.rlike(_AMOUNT), c.try_cast(_EXACT)), F.lit(0).cast(_EXACT))


def exact_sum(c: Column | str) -> Column:
    """Sum as exact decimals, returned as a double.

    Doubles are converted to ``decimal(38,10)`` before adding, so the result
    does not depend on how rows are partitioned or ordered.
    """
    c = _col(c)
    return F.sum(c.cast(_EXACT)).cast("double")


def exact_sum_or_zero(c: Column | str) -> Column:
    """``exact_sum`` that is 0 for an empty group."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, with 0 where the quotient is undefined or infinite."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return F.when(q.isNull() | F.isnan(q) | (F.abs(q) == float("inf")), F.lit(0.0)).otherwise(q)


def age_years(dob: Column | str, as_of: Column) -> Column:
    """Whole 24-hour periods from ``dob`` to ``as_of`` divided by 365.25, floored."""
    days = F.timestamp_diff("DAY", _col(dob), as_of)
    return F.floor(days / F.lit(365.25)).cast("long")


def stay_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end; 0 when negative or open."""
    days = F.timestamp_diff("DAY", _col(start), _col(end))
    return F.coalesce(F.greatest(days, F.lit(0)), F.lit(0)).cast("long")


def recode(c: Column | str, mapping: Mapping[str, str], null_value: str | None = None) -> Column:
    """Maps listed codes to labels, null to ``null_value``; other text unchanged."""
    c = _col(c)
    out = F.when(c.isNull(), F.lit(null_value))
    for code, label in mapping.items():
        out = out.when(c == code, F.lit(label))
    return out.otherwise(c)


def title_case(c: Column | str) -> Column:
    """Upper-cases a letter that starts the text or follows a non-letter.

    Every other letter is lower-cased and non-letters are kept, so ``o'neil``
    gives ``O'Neil`` and ``mary-jane`` gives ``Mary-Jane``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def upper_code(c: Column | str, default: str | None = None) -> Column:
    """Upper-cased code, after filling nulls with ``default`` if one is given."""
    c = _col(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return F.upper(c)


def year_month(c: Column | str) -> Column:
    """Timestamp to ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def prefix_key(i: Column | int, c: Column | str) -> Column:
    """``<i>_<key>``; a null key stays null."""
    i = F.lit(i) if isinstance(i, int) else i
    return F.concat(i.cast("string"), F.lit("_"), _col(c))
