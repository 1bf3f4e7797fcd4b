"""Load-test copies, wide tables and stored layouts, with small copy factors."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlake import runbook
from claimlake.plans import scale
from claimlake.sources.lake import Lake
from tests.golden import ENCOUNTERS, write_extracts

F_SMALL = scale.Factors(payers=2, patients=3, encounters=3, claims=3, transactions=2)


@pytest.fixture(scope="module")
def silver(spark, odd_dir):
    s = runbook.silver_tables(spark, odd_dir)
    return {k: v.persist() for k, v in s.items()}, runbook.described_encounters(spark, odd_dir).persist()


@pytest.fixture(scope="module")
def copies(silver):
    s, b = silver
    return {
        "payers": scale.augment_payers(s["silver_payers_dim"], F_SMALL.payers),
        "patients": scale.augment_patients(s["silver_patients_dim"], s["silver_payers_dim"], F_SMALL.patients, F_SMALL.payers),
        "encounters": scale.augment_encounters(b, F_SMALL.encounters),
        "claims": scale.augment_claims(s["silver_claims_fact"], F_SMALL.claims),
        "transactions": scale.augment_transactions(s["silver_claims_transactions_fact"], F_SMALL.transactions),
    }


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_copy_counts_and_keys(silver, copies):
    s, _ = silver
    assert copies["payers"].count() == 2 * s["silver_payers_dim"].count()
    assert copies["patients"].count() == 3 * s["silver_patients_dim"].count()
    assert copies["encounters"].count() == 3 * s["silver_encounters_fact"].count()
    assert copies["payers"].select("payer_id").distinct().count() == copies["payers"].count()
    names = copies["patients"].where(F.col("patient_id").startswith("3_")).select("payer_name").distinct().collect()
    assert [r["payer_name"] for r in names] == [None]


def test_replicate_spreads_without_changing_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    from claimlake.operators.relational import replicate

    one = bag(replicate(df, 25, 1))
    many = bag(replicate(df, 25, 7))
    wide = bag(replicate(df.repartition(3), 25, 400))
    assert one == many == wide and len(one) == 75
    with pytest.raises(ValueError):
        replicate(df, 0)


def test_patient_names_match_a_lookup_in_payer_copies(copies):
    looked_up = copies["patients"].drop("payer_name").join(
        copies["payers"].select("payer_id", "payer_name"), "payer_id", "left"
    ).select(*copies["patients"].columns)
    assert bag(looked_up) == bag(copies["patients"])


def test_wide_tables_equal_joins_of_the_copies(silver, copies):
    s, described = silver
    p, e, c, t, y = copies["patients"], copies["encounters"], copies["claims"], copies["transactions"], copies["payers"]
    cases = [
        (scale.patient_encounters(s["silver_patients_dim"], described, F_SMALL),
         p.join(e, "patient_id").select("patient_id", "first_name", "last_name", "encounter_id", "encounter_date", "encounter_type", "total_claim_cost")),
        (scale.patient_claims(s["silver_patients_dim"], s["silver_claims_fact"], F_SMALL),
         p.join(c, "patient_id").select("patient_id", "first_name", "last_name", "claim_id", "total_billed_amount", "total_paid_amount")),
        (scale.claim_transactions(s["silver_claims_fact"], s["silver_claims_transactions_fact"], F_SMALL),
         c.join(t, "claim_id").select("claim_id", c["total_billed_amount"], "transaction_id", "transaction_date", "transaction_amount", "procedure_code")),
        (scale.encounter_payer(described, s["silver_payers_dim"], F_SMALL),
         e.join(y, "payer_id").select("encounter_id", "encounter_date", "encounter_type", "total_claim_cost", "payer_coverage", "payer_name")),
        (scale.patient_payer(s["silver_patients_dim"], s["silver_payers_dim"], F_SMALL),
         p.join(y.select("payer_id", F.col("payer_name").alias("primary_payer_name")), "payer_id", "left").select("patient_id", "first_name", "last_name", "age", "primary_payer_name")),
    ]
    for built, joined in cases:
        assert bag(built) == bag(joined)


def test_layouts_are_kept_while_the_extracts_stay_the_same(spark):
    raw = write_extracts(tempfile.mkdtemp(prefix="kept-"))

    def run():
        answers = [
            bag(job(spark, raw)) for job in (runbook.bucketed_join_count, runbook.partitioned_filter_equals, runbook.trigram_search)
        ]
        root = runbook.stored_workload(spark, raw)[0].root
        return answers, root, sorted((d, *f) for d, _, f in os.walk(root.removeprefix("file:")))

    answers, root, files = run()
    assert answers[0] == [(4 * 100,)] and len(answers[2]) == 100 and files
    assert run() == (answers, root, files)
    write_extracts(raw, {"encounters": ENCOUNTERS + "E6,2023-06-01T00:00:00Z,,P1,D1,PY1,inpatient,Hospitalization,1,0\n"})
    changed, other, _ = run()
    assert other != root and len(changed[2]) == 200


def _bytes_below(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_stored_copies_take_little_room(spark, silver, tmp_path):
    tx = silver[0]["silver_claims_transactions_fact"]
    rows = scale.augment_transactions(tx.coalesce(1), 100)
    lake = Lake(spark, str(tmp_path))
    lake.clone_and_insert(tx, rows, "silver", "copies")
    assert _bytes_below(tmp_path / "silver" / "copies") < 5 * rows.count()
    assert bag(lake.read("silver", "copies").where("transaction_id like '7%'")) == bag(rows.where("transaction_id like '7%'"))


def _times_apart(df, key):
    """How often the original key changes from one row to the next, and how many there are."""
    keys = [r[key].split("_", 1)[1] for r in df.collect()]
    return sum(a != b for a, b in zip(keys, keys[1:])), len(set(keys))


def _scattered_transactions(spark):
    """60 transactions in one partition; neighbours belong to different ones of 7 claims."""
    return spark.range(0, 60, 1, 1).selectExpr(
        "concat('t', id) as transaction_id", "concat('c', id % 7) as claim_id", "timestamp_ntz'2023-01-01' as transaction_date",
        "1.0D as transaction_amount", "'007' as procedure_code", "'CHARGE' as transaction_type",
        "timestamp_ntz'2024-01-01' as silver_processing_timestamp",
    )


def test_copied_transactions_of_a_claim_lie_together(spark):
    copied = scale.augment_transactions(_scattered_transactions(spark), 3)
    assert copied.count() == 180
    assert _times_apart(copied, "claim_id") == (6, 7)


def test_joined_transactions_of_a_claim_lie_together(spark):
    claims = spark.range(7).selectExpr("concat('c', id) as claim_id", "cast(id as double) as total_billed_amount")
    joined = scale.claim_transactions(F.broadcast(claims), _scattered_transactions(spark), F_SMALL)
    assert joined.count() == 120
    assert _times_apart(joined, "claim_id") == (6, 7)


def test_substring_search_stores_no_patients(spark):
    raw = write_extracts(tempfile.mkdtemp(prefix="search-"))
    assert runbook.trigram_search(spark, raw).count() == 100
    lake, _ = runbook.stored_copies(spark, raw, "encounters")
    assert not lake.exists("silver", scale.AUGMENTED_NAMES["patients"])
