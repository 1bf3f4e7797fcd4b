"""Every job with an independent DuckDB statement agrees with it, on clean and odd data."""

import pytest

from claimlake import runbook
from claimlake.plans.reference_sql import ORACLE_SQL
from tests.compare import duck_rows, same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name):
    raw_dir = request.getfixturevalue(which)
    df = getattr(runbook, name)(spark, raw_dir)
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(raw_dir, ORACLE_SQL[name], df.columns)
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {which}: {why}"
