"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("payers", "patients", "encounters", "claims", "claims_transactions")


def duck_rows(raw_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    a = sorted(([_norm(x) for x in r] for r in a), key=_key)
    b = sorted(([_norm(x) for x in r] for r in b), key=_key)
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "f" or kb == "f":
                if va is None or vb is None:
                    if va is not vb:
                        return False, f"{ra} vs {rb}"
                elif not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} vs {rb}"
            elif va != vb:
                return False, f"{ra} vs {rb}"
    return True, ""
