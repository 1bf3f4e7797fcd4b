"""Reports without a SQL statement, checked against plain-Python brute force.

All rows here are made up for the test and include odd cases (cycles,
dangling links, ties, repeated rows, nulls).
"""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from claimlake.plans import analytics


def test_transfer_chain_roots(spark):
    rows = [
        ("c1", "CHARGE", None), ("p1", "PAYMENT", "c1"), ("t1", "TRANSFEROUT", "c1"), ("t2", "TRANSFERIN", "t1"),
        ("p2", "PAYMENT", "t2"), ("d1", "PAYMENT", "nowhere"), ("x1", "TRANSFERIN", "x2"), ("x2", "TRANSFERIN", "x1"),
        ("y1", "PAYMENT", "x1"), ("s1", "TRANSFERIN", "s1"), ("c2", "CHARGE", None),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, type string, transferoutid string")
    got = {r["transaction_id"]: (r["root_id"], r["root_type"], r["depth"]) for r in analytics.transfer_chain_roots(df).collect()}
    link = {i: t for i, _, t in rows}
    kind = {i: k for i, k, _ in rows}

    def walk(i):
        seen, depth = set(), 0
        while link[i] is not None and link[i] in link:
            if i in seen:
                return (None, None, None)
            seen.add(i)
            i, depth = link[i], depth + 1
        return (i, kind[i], depth)

    assert got == {i: walk(i) for i in link}


def test_care_network_components(spark):
    edges = [("pa", "d1"), ("pb", "d1"), ("pb", "d2"), ("pc", "d2"), ("pd", "d3"), ("pe", "d4"), ("pe", "d4"),
             ("pf", None), (None, "d1")]
    df = spark.createDataFrame(edges, "patient_id string, provider_id string")
    got = {r["patient_id"]: (r["component"], r["component_patients"]) for r in analytics.care_network_components(df).collect()}
    assert got == {"pa": ("pa", 3), "pb": ("pa", 3), "pc": ("pa", 3), "pd": ("pd", 1), "pe": ("pe", 1)}


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_episodes_of_care(spark):
    rows = [
        ("e1", "p1", "2023-01-01 00:00:00", "2023-01-02 00:00:00"),
        ("e2", "p1", "2023-01-03 00:00:00", "2023-01-03 05:00:00"),  # exactly 24h after e1 ends: same episode
        ("e3", "p1", "2023-01-04 05:00:01", "2023-01-04 06:00:00"),  # more than 24h after: new episode
        ("e3", "p1", "2023-01-04 05:00:01", "2023-01-04 06:00:00"),  # exact repeat counts once
        ("e4", "p1", "2023-01-04 05:00:01", "2023-01-01 00:00:00"),  # reversed: ends at its start
        ("e5", "p2", "2023-06-01 00:00:00", None),  # open: runs to the run clock
        ("e6", "p2", "2024-06-01 00:00:00", "2024-06-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "encounter_id string, patient_id string, a string, b string").select(
        "encounter_id", "patient_id", F.col("a").cast("timestamp_ntz").alias("encounter_date"),
        F.col("b").cast("timestamp_ntz").alias("discharge_date"))
    got = sorted(tuple(r) for r in analytics.episodes_of_care(df, "2025-01-01 00:00:00").collect())
    assert got == [
        ("p1", "e1", _ts("2023-01-01 00:00:00"), _ts("2023-01-03 05:00:00"), 2),
        ("p1", "e3", _ts("2023-01-04 05:00:01"), _ts("2023-01-04 06:00:00"), 2),
        ("p2", "e5", _ts("2023-06-01 00:00:00"), _ts("2025-01-01 00:00:00"), 2),
    ]


def test_charge_outliers_match_numpy_medians(spark):
    import random

    rng = random.Random(5)
    rows = []
    for code, n in (("001", 41), ("002", 40), ("003", 7)):
        for i in range(n):
            rows.append((f"{code}-{i}", code, round(rng.uniform(50, 60), 2), "CHARGE"))
    rows += [("001-big", "001", 900.0, "CHARGE"), ("002-neg", "002", -400.0, "CHARGE"),
             ("003-same", "003", 55.0, "PAYMENT"), ("nocode", None, 5000.0, "CHARGE")]
    rows += [(f"004-{i}", "004", 10.0, "CHARGE") for i in range(5)] + [("004-x", "004", 99.0, "CHARGE")]
    df = spark.createDataFrame(rows, "transaction_id string, procedure_code string, transaction_amount double, transaction_type string")
    got = {r["transaction_id"]: (r["median_amount"], r["mad"]) for r in analytics.charge_outliers_by_procedure(df).collect()}
    want = {}
    charges = [r for r in rows if r[3] == "CHARGE" and r[1] is not None]
    for code in {r[1] for r in charges}:
        amounts = [r[2] for r in charges if r[1] == code]
        m = statistics.median(amounts)
        mad = statistics.median([abs(a - m) for a in amounts])
        for r in charges:
            if r[1] == code and mad > 0 and abs(r[2] - m) > 5 * mad:
                want[r[0]] = (m, mad)
    assert set(got) == set(want)
    for k, (m, mad) in want.items():
        assert abs(got[k][0] - m) < 1e-9 and abs(got[k][1] - mad) < 1e-9


def test_approximate_answers_within_bounds(spark, sample_dir):
    from claimlake import runbook

    s = runbook.silver_tables(spark, sample_dir)
    enc, claims, tx = s["silver_encounters_fact"], s["silver_claims_fact"], s["silver_claims_transactions_fact"]
    exact = {r["provider_id"]: r["n"] for r in enc.where("provider_id is not null").groupBy("provider_id").agg(F.count_distinct("patient_id").alias("n")).collect()}
    est = {r["provider_id"]: r["estimated_patients"] for r in analytics.approx_patients_per_provider(enc).collect()}
    assert set(est) == set(exact) and all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    charges = [(r["procedure_code"], r["transaction_amount"]) for r in tx.where("transaction_type = 'CHARGE' and procedure_code is not null").collect()]
    by = {}
    for code, a in charges:
        by.setdefault(code, []).append(a)
    import math

    for r in analytics.approx_charge_quantiles_by_procedure(tx).collect():
        vals = sorted(by[r["procedure_code"]])
        n = len(vals)
        assert r["charges"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)
    months = {}
    for r in claims.select("patient_id", F.date_format("claim_start_date", "yyyy-MM").alias("m")).distinct().collect():
        months[r["m"]] = months.get(r["m"], 0) + 1
    est = {r["year_month"]: r["estimated_patients"] for r in analytics.approx_distinct_patients_by_month(claims).collect()}
    assert set(est) == set(months) and all(abs(est[k] - months[k]) <= 0.05 * months[k] for k in months)
    top = analytics.approx_top_procedures(tx, 20).collect()
    counts = {}
    for code, _ in charges:
        counts[code] = counts.get(code, 0) + 1
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(r["estimated_count"] == counts[r["procedure_code"]] for r in top)


def test_top_patients_and_first_last(spark, sample_dir):
    from claimlake import runbook

    s = runbook.silver_tables(spark, sample_dir)
    totals = {}
    for r in s["silver_claims_fact"].collect():
        totals[r["patient_id"]] = totals.get(r["patient_id"], 0.0) + r["total_billed_amount"]
    ranked = sorted(totals, key=lambda p: (-round(totals[p], 6), p))[:5]
    got = analytics.top_patients_by_billed(s["silver_claims_fact"], s["silver_patients_dim"], 5).orderBy("rank").collect()
    assert [r["patient_id"] for r in got] == ranked
    b = runbook.bronze(spark, sample_dir, "encounters")
    ids = sorted(r["encounter_id"] for r in b.collect() if r["encounter_id"] is not None)
    fl = analytics.first_last_encounters(b, 2).collect()
    assert sorted(r["encounter_id"] for r in fl if r["position"] == "head") == ids[:2]
    assert sorted(r["encounter_id"] for r in fl if r["position"] == "tail") == ids[-2:]


@pytest.mark.parametrize("chunk_days", [1, 2, 3650])
def test_episodes_do_not_depend_on_chunk_width(spark, odd_dir, chunk_days):
    from claimlake import runbook

    enc = runbook.silver_tables(spark, odd_dir)["silver_encounters_fact"]
    base = sorted(tuple(r) for r in analytics.episodes_of_care(enc, chunk_days=31).collect())
    assert sorted(tuple(r) for r in analytics.episodes_of_care(enc, chunk_days=chunk_days).collect()) == base


def test_days_to_payment_matches_python(spark, odd_dir):
    from claimlake import runbook

    s = runbook.silver_tables(spark, odd_dir)
    got = {(r["payer_id"], r["payer_name"]): (r["paid_claims"], r["median_days_to_payment"], r["avg_days_to_payment"])
           for r in analytics.payer_days_to_payment(s["silver_claims_fact"], s["silver_patients_dim"],
                                                     s["silver_claims_transactions_fact"]).collect()}
    payers = {r["patient_id"]: (r["payer_id"], r["payer_name"]) for r in s["silver_patients_dim"].collect()}
    first = {}
    for r in s["silver_claims_transactions_fact"].where("transaction_type = 'PAYMENT'").collect():
        first[r["claim_id"]] = min(first.get(r["claim_id"], r["transaction_date"]), r["transaction_date"])
    lags = {}
    for c in s["silver_claims_fact"].collect():
        if c["claim_id"] in first:
            pid, pname = payers.get(c["patient_id"], (None, None))
            key = (pid or "UNASSIGNED", pname or "Self-Pay / Unspecified")
            delta = first[c["claim_id"]] - c["claim_start_date"]
            days = int(delta.total_seconds() / 86400) if delta.total_seconds() >= 0 else -int(-delta.total_seconds() / 86400)
            lags.setdefault(key, []).append(days)
    want = {k: (len(v), float(statistics.median(v)), sum(v) / len(v)) for k, v in lags.items()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == want[k][1] and abs(got[k][2] - want[k][2]) < 1e-9


@pytest.mark.parametrize("chunks", [1, 3, 64])
def test_exact_median_does_not_depend_on_chunks(spark, chunks):
    import random

    rng = random.Random(chunks)
    # made-up values: one hot key with many repeats, small keys, an even-sized key and nulls
    rows = [("hot", float(rng.randint(0, 300))) for _ in range(5000)] + [("one", 7.0), ("two", 1.0), ("two", 4.0)]
    rows += [("even", float(v)) for v in (5, 1, 9, 3)] + [("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in analytics.exact_group_median(df, "k", "v", "m", chunks).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        want[k] = float(statistics.median(vals))
    assert got == want


def test_infer_types_picks_the_narrowest_fit(spark):
    # made-up text columns, one per expected type, with nulls mixed in
    rows = [
        ("1", "1.5", "2023-01-01 10:00:00", "true", "abc", None, "007"),
        ("-20", "2", "2023-02-03", "False", "12", None, "7"),
        (None, "-3.25e2", None, None, None, None, "x7"),
    ]
    df = spark.createDataFrame(rows, "i string, d string, t string, b string, s string, n string, z string")
    got = {r["column"]: (r["inferred_type"], r["non_null_values"]) for r in analytics.infer_types(df, "t").collect()}
    assert got == {
        "i": ("bigint", 2), "d": ("double", 3), "t": ("timestamp", 2), "b": ("boolean", 2),
        "s": ("string", 2), "n": ("string", 0), "z": ("string", 3),
    }
