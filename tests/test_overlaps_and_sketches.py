"""Top pairs of providers and reports from sketches, against exact results."""

import bisect
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from claimlake import runbook
from claimlake.operators.overlaps import top_overlaps


def exact_top(rows, k):
    groups = defaultdict(set)
    for group, member in rows:
        if group is not None and member is not None:
            groups[member].add(group)
    counts = Counter(pair for g in groups.values() for pair in combinations(sorted(g), 2))
    return sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda r: (-r[2], r[0], r[1]))[:k]


@pytest.mark.parametrize("hot", [0, 3, 12])
def test_top_pairs_equal_a_count_of_all_pairs(spark, hot):
    rng = random.Random(hot)
    rows = [(f"g{min(rng.randint(0, 90), rng.randint(0, 90))}", f"m{rng.randint(0, 150)}") for _ in range(1500)]
    rows += [(f"g{k}", f"hot{h}") for h in range(hot) for k in range(0, 90, 1 + h % 3)]  # members of very many groups
    rows += [(None, "m1"), ("g1", None), *rows[:50]]
    df = spark.createDataFrame(rows, "g string, m string")
    for k in (5, 40, 100_000):
        assert [tuple(r) for r in top_overlaps(df, "g", "m", k, wide=20, first=15).collect()] == exact_top(rows, k)


def test_ranked_provider_pairs(spark, odd_dir):
    encounters = runbook.silver_tables(spark, odd_dir)["silver_encounters_fact"].select("provider_id", "patient_id").collect()
    want = [(k + 1, *r) for k, r in enumerate(exact_top([tuple(r) for r in encounters], 100))]
    assert sorted(map(tuple, runbook.provider_pairs_shared_patients(spark, odd_dir).collect())) == want


def months(date):
    return date.year * 12 + date.month - 1


def test_active_patients_are_within_five_percent(spark, odd_dir):
    seen = defaultdict(lambda: defaultdict(set))
    for r in runbook.silver_tables(spark, odd_dir)["silver_encounters_fact"].where("provider_id is not null").collect():
        seen[r["provider_id"]][months(r["encounter_date"])].add(r["patient_id"])
    got = runbook.provider_active_panel(spark, odd_dir).collect()
    assert len(got) == sum(map(len, seen.values()))
    for r in got:
        month = int(r["year_month"][:4]) * 12 + int(r["year_month"][5:]) - 1
        exact = len(set().union(*(p for m, p in seen[r["provider_id"]].items() if month - 12 < m <= month)))
        assert abs(r["estimated_patients"] - exact) <= 0.05 * exact


def test_drift_is_the_greatest_difference_of_shares(spark, odd_dir):
    tables = runbook.silver_tables(spark, odd_dir)
    values = defaultdict(lambda: defaultdict(list))
    for r in tables["silver_encounters_fact"].distinct().collect():
        for c in ("length_of_stay_days", "total_claim_cost", "payer_coverage"):
            if r[c] is not None:
                values["silver_encounters_fact", c][months(r["encounter_date"])].append(r[c])
    for r in tables["silver_claims_transactions_fact"].where("transaction_type = 'CHARGE' and transaction_amount is not null").collect():
        values["silver_claims_transactions_fact", "transaction_amount"][months(r["transaction_date"])].append(r["transaction_amount"])
    want = {}
    for column, by_month in values.items():
        for month, new in by_month.items():
            old = sorted(v for m, vs in by_month.items() if month - 12 <= m < month for v in vs)
            new = sorted(new)
            if old:
                drift = max(abs(bisect.bisect_right(new, x) / len(new) - bisect.bisect_right(old, x) / len(old)) for x in {*new, *old})
                want[(*column, f"{month // 12:04d}-{month % 12 + 1:02d}")] = (len(new), len(old), drift)
    got = {(r["table"], r["column"], r["year_month"]): r for r in runbook.monthly_drift_report(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for key, (n, m, drift) in want.items():
        r = got[key]
        assert (r["month_values"], r["earlier_values"]) == (n, m) and abs(r["drift"] - drift) <= 0.01
        assert r["drifted"] == (r["drift"] > 1.63 * ((n + m) / (n * m)) ** 0.5)
