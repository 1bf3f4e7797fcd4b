"""Contract failures: the right check fires and the previous table survives."""

import tempfile

from claimlake.operators.contracts import contract_failures
from claimlake.plans import gold, jobs
from claimlake.sources.lake import Lake
from tests.golden import AS_OF, PATIENTS, write_extracts


def fresh(spark, changes=None, skip=()):
    root = tempfile.mkdtemp(prefix="fail-")
    raw = write_extracts(f"{root}/raw", changes, skip)
    return raw, Lake(spark, f"{root}/lake")


def silver_report(spark, raw, lake):
    return {r["table"]: r for r in jobs.full_refresh(spark, raw, lake, AS_OF).collect() if r["layer"] == "silver"}


def test_repeated_patient_refused_and_old_table_kept(spark):
    raw, lake = fresh(spark)
    silver_report(spark, raw, lake)
    before = sorted(map(tuple, lake.read("silver", "silver_patients_dim").collect()))
    raw2 = write_extracts(raw, {"patients": PATIENTS + "P1,1980-06-15,mary-jane,o'neil,F\n"})
    report = silver_report(spark, raw2, lake)
    assert report["silver_patients_dim"]["status"] == "failed"
    assert "unique(patient_id)" in report["silver_patients_dim"]["reason"]
    assert sorted(map(tuple, lake.read("silver", "silver_patients_dim").collect())) == before


def test_gender_and_repeat_both_reported(spark):
    bad = PATIENTS.replace("P3,1990-01-01,ana,lima,", "P3,1990-01-01,ana,lima,X") + "P1,1980-06-15,mary-jane,o'neil,F\n"
    raw, lake = fresh(spark, {"patients": bad})
    reason = silver_report(spark, raw, lake)["silver_patients_dim"]["reason"]
    assert "allowed(gender)" in reason and "unique(patient_id)" in reason


def test_too_old_and_unparseable_birth_dates(spark):
    raw, lake = fresh(spark, {"patients": PATIENTS.replace("1990-01-01", "1890-01-01")})
    assert "range(age)" in silver_report(spark, raw, lake)["silver_patients_dim"]["reason"]
    raw, lake = fresh(spark, {"patients": PATIENTS.replace("1990-01-01", "bad-date")})
    reason = silver_report(spark, raw, lake)["silver_patients_dim"]["reason"]
    assert "not_null(date_of_birth)" in reason


def test_negative_charge_refuses_claims_not_transactions(spark):
    from tests.golden import TRANSACTIONS

    raw, lake = fresh(spark, {"claims_transactions": TRANSACTIONS.replace("T5,C3,CHARGE,2023-12-31T00:00:00Z,50", "T5,C3,CHARGE,2023-12-31T00:00:00Z,-50")})
    report = silver_report(spark, raw, lake)
    assert report["silver_claims_fact"]["status"] == "failed"
    assert report["silver_claims_transactions_fact"]["status"] == "published"


def test_missing_extract_writes_nothing(spark):
    raw, lake = fresh(spark, skip=("payers",))
    report = jobs.run_bronze(spark, raw, lake, AS_OF).collect()
    assert {r["status"] for r in report} == {"failed"}
    assert not any(lake.exists("bronze", r["table"]) for r in report)


def test_header_only_payers(spark):
    raw, lake = fresh(spark, {"payers": "Id,NAME\n"})
    out = jobs.full_refresh(spark, raw, lake, AS_OF).collect()
    by = {(r["layer"], r["table"]): r for r in out}
    assert by[("bronze", "bronze_payers")]["status"] == "skipped"
    assert by[("silver", "silver_payers_dim")]["status"] == "failed"
    pats = lake.read("silver", "silver_patients_dim").collect()
    assert {r["payer_id"] for r in pats} == {None}
    assert {r["payer_name"] for r in pats} == {"Self-Pay / Unspecified"}


def test_header_only_transactions(spark):
    raw, lake = fresh(spark, {"claims_transactions": "CHARGEID,CLAIMID,TYPE,FROMDATE,AMOUNT,PAYMENTS,OUTSTANDING,PROCEDURECODE\n"})
    by = {(r["layer"], r["table"]): r for r in jobs.full_refresh(spark, raw, lake, AS_OF).collect()}
    assert by[("silver", "silver_claims_transactions_fact")]["status"] == "failed"
    assert by[("gold", "gold_procedure_analysis")]["status"] == "failed"
    claims = lake.read("silver", "silver_claims_fact").collect()
    assert {r["total_billed_amount"] for r in claims} == {0.0}


def test_tie_goes_to_largest_encounter_id(spark):
    from tests.golden import ENCOUNTERS

    extra = "E6,2023-03-02T00:00:00Z,2023-03-03T00:00:00Z,P1,D1,PY1,inpatient,Check up,10,0\n"
    raw, lake = fresh(spark, {"encounters": ENCOUNTERS + extra})
    silver_report(spark, raw, lake)
    p1 = [r for r in lake.read("silver", "silver_patients_dim").collect() if r["patient_id"] == "P1"][0]
    assert p1["payer_id"] == "PY1"


def test_quoted_fields_and_padded_headers(spark):
    # made-up patient; the first name holds doubled quotes and a line break
    patients = 'Id, BIRTHDATE , First Name ,LAST,GENDER\nP1,1980-06-15,"mary ""mj""\njane",o\'neil,F\n'
    raw, lake = fresh(spark, {"patients": patients})
    jobs.run_bronze(spark, raw, lake, AS_OF).collect()
    b = lake.read("bronze", "bronze_patients")
    assert b.columns[:5] == ["patient_id", "date_of_birth", "first_name", "last_name", "gender"]
    row = b.collect()[0]
    assert row["first_name"] == 'mary "mj"\njane'
    assert row["last_name"] == "o'neil"


def test_pattern_check_on_year_month(spark):
    df = spark.createDataFrame([("P1", "2023-3")], "patient_id string, year_month string")
    contract = gold.GOLD_CONTRACTS["gold_patient_monthly_summary"]
    fails = {(r["column"], r["check"]) for r in contract_failures(df, contract).collect()}
    assert ("year_month", "pattern") in fails
