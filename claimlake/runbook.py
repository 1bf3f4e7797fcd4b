"""Named jobs over a folder of raw extracts.

Every function here takes ``(spark, raw_dir)``: ``raw_dir`` holds the five
raw extracts (``patients``, ``encounters``, ``claims``,
``claims_transactions``, ``payers``) as Parquet or CSV.  Each returns a
DataFrame with the job's result.  Jobs that store tables write them into a
fresh lake below the session's shared work folder (``spark.checkpoint.dir``);
the tuning jobs keep theirs for as long as the extracts stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF, DEFAULT_LOADER
from claimlake.operators.contracts import contract_failures, publish_if_valid
from claimlake.plans import analytics, finance, gold, jobs, quarantine, research, scale, silver, sketches, workload
from claimlake.session import kept_lake, scratch_lake
from claimlake.sources.bronze import SOURCE_ORDER, SOURCES, bronze_table
from claimlake.sources.lake import Lake
from claimlake.sources.raw import as_text, read_raw

AS_OF = DEFAULT_AS_OF


# -- inputs -------------------------------------------------------------------
def raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw extract as delivered."""
    path = jobs.raw_input_path(spark, raw_dir, name)
    if path is None:
        raise FileNotFoundError(f"no raw extract {name!r} in {raw_dir}")
    return read_raw(spark, path)


def raw_text(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw extract with raw headers, every value as text, null tokens as null."""
    return as_text(raw(spark, raw_dir, name))


def bronze(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The bronze rows of one extract, as a lazy plan."""
    path = jobs.raw_input_path(spark, raw_dir, name)
    if path is None:
        raise FileNotFoundError(f"no raw extract {name!r} in {raw_dir}")
    return bronze_table(spark, path, name, AS_OF, DEFAULT_LOADER)


def silver_tables(spark: SparkSession, raw_dir: str) -> jobs.LazyTables:
    """The five silver tables as built from the raw extracts (unvalidated).

    Tables, and the raw extracts behind them, are only read when a job asks
    for them.
    """
    b = jobs.LazyTables(
        {SOURCES[n].table: (lambda n=n: bronze(spark, raw_dir, n)) for n in SOURCE_ORDER}
    )
    return jobs.LazyTables(jobs.silver_builders(b, AS_OF))


def gold_tables(spark: SparkSession, raw_dir: str) -> jobs.LazyTables:
    """The five marts as built from the silver tables as built."""
    s = silver_tables(spark, raw_dir)
    return jobs.LazyTables(
        {
            "gold_patient_monthly_summary": lambda: gold.gold_patient_monthly_summary(
                s["silver_claims_fact"], s["silver_patients_dim"], AS_OF
            ),
            "gold_payer_performance": lambda: gold.gold_payer_performance(
                s["silver_claims_fact"], s["silver_patients_dim"], AS_OF
            ),
            "gold_encounter_summary": lambda: gold.gold_encounter_summary(
                s["silver_encounters_fact"], s["silver_claims_fact"], AS_OF
            ),
            "gold_procedure_analysis": lambda: gold.gold_procedure_analysis(
                s["silver_claims_transactions_fact"], AS_OF
            ),
            "gold_provider_activity_summary": lambda: gold.gold_provider_activity_summary(
                s["silver_encounters_fact"], AS_OF
            ),
        }
    )


# -- bronze -------------------------------------------------------------------
def _bronze_job(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    lake = scratch_lake(spark, SOURCES[name].table)
    path = jobs.raw_input_path(lake, raw_dir, name)
    report = jobs.load_bronze_table(spark, path, name, lake, AS_OF, DEFAULT_LOADER)
    if report.status == "failed":
        raise RuntimeError(f"{report.table}: {report.reason}")
    return lake.read(jobs.BRONZE, SOURCES[name].table)


def bronze_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the patients extract into bronze and returns the stored rows."""
    return _bronze_job(spark, raw_dir, "patients")


def bronze_encounters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the encounters extract into bronze and returns the stored rows."""
    return _bronze_job(spark, raw_dir, "encounters")


def bronze_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the claims extract into bronze and returns the stored rows."""
    return _bronze_job(spark, raw_dir, "claims")


def bronze_claims_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the transaction ledger into bronze and returns the stored rows."""
    return _bronze_job(spark, raw_dir, "claims_transactions")


def bronze_payers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the payers extract into bronze and returns the stored rows."""
    return _bronze_job(spark, raw_dir, "payers")


# -- silver and gold tables, validated and published --------------------------
def _published(spark: SparkSession, name: str, df: DataFrame, contracts: dict, layer: str) -> DataFrame:
    lake = scratch_lake(spark, name)
    _, staged = publish_if_valid(df, contracts[name], lake, layer, name)
    return staged


def silver_patients_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes the patient dimension; returns its rows."""
    df = silver_tables(spark, raw_dir)["silver_patients_dim"]
    return _published(spark, "silver_patients_dim", df, silver.SILVER_CONTRACTS, jobs.SILVER)


def silver_encounters_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes the encounter fact; returns its rows."""
    df = silver_tables(spark, raw_dir)["silver_encounters_fact"]
    return _published(spark, "silver_encounters_fact", df, silver.SILVER_CONTRACTS, jobs.SILVER)


def silver_claims_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes the claim fact; returns its rows."""
    df = silver_tables(spark, raw_dir)["silver_claims_fact"]
    return _published(spark, "silver_claims_fact", df, silver.SILVER_CONTRACTS, jobs.SILVER)


def silver_claims_transactions_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes the transaction fact; returns its rows."""
    df = silver_tables(spark, raw_dir)["silver_claims_transactions_fact"]
    return _published(spark, "silver_claims_transactions_fact", df, silver.SILVER_CONTRACTS, jobs.SILVER)


def silver_payers_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes the payer dimension; returns its rows."""
    df = silver_tables(spark, raw_dir)["silver_payers_dim"]
    return _published(spark, "silver_payers_dim", df, silver.SILVER_CONTRACTS, jobs.SILVER)


def gold_patient_monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes monthly spend per patient; returns its rows."""
    df = gold_tables(spark, raw_dir)["gold_patient_monthly_summary"]
    return _published(spark, "gold_patient_monthly_summary", df, gold.GOLD_CONTRACTS, jobs.GOLD)


def gold_payer_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes payer performance; returns its rows."""
    df = gold_tables(spark, raw_dir)["gold_payer_performance"]
    return _published(spark, "gold_payer_performance", df, gold.GOLD_CONTRACTS, jobs.GOLD)


def gold_encounter_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes the encounter billing summary; returns its rows."""
    df = gold_tables(spark, raw_dir)["gold_encounter_summary"]
    return _published(spark, "gold_encounter_summary", df, gold.GOLD_CONTRACTS, jobs.GOLD)


def gold_procedure_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw ledger through bronze and silver to procedure totals, largest first."""
    df = gold.gold_procedure_analysis(
        silver.silver_claims_transactions_fact(bronze(spark, raw_dir, "claims_transactions"), AS_OF), AS_OF
    )
    staged = _published(spark, "gold_procedure_analysis", df, gold.GOLD_CONTRACTS, jobs.GOLD)
    return staged.orderBy(F.col("total_amount").desc(), F.col("procedure_code").asc())


def gold_provider_activity_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds, validates and publishes provider activity, largest total first."""
    df = gold_tables(spark, raw_dir)["gold_provider_activity_summary"]
    staged = _published(spark, "gold_provider_activity_summary", df, gold.GOLD_CONTRACTS, jobs.GOLD)
    return staged.orderBy(F.col("total_billed_from_encounters").desc(), F.col("provider_id").asc())


# -- layer jobs ---------------------------------------------------------------
def run_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze layer job over ``raw_dir``; returns its report."""
    return jobs.run_bronze(spark, raw_dir, scratch_lake(spark, "run_bronze"), AS_OF, DEFAULT_LOADER)


def run_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads bronze, then runs the silver layer job; returns the silver report."""
    lake = scratch_lake(spark, "run_silver")
    jobs.run_bronze(spark, raw_dir, lake, AS_OF, DEFAULT_LOADER).collect()
    return jobs.run_silver(spark, lake, AS_OF)


def run_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads bronze and silver, then runs the gold layer job; returns the gold report."""
    lake = scratch_lake(spark, "run_gold")
    jobs.run_bronze(spark, raw_dir, lake, AS_OF, DEFAULT_LOADER).collect()
    jobs.run_silver(spark, lake, AS_OF).collect()
    return jobs.run_gold(spark, lake, AS_OF)


def full_refresh_raw_to_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw to gold in one run with one clock; returns the stacked layer reports."""
    return jobs.full_refresh(spark, raw_dir, scratch_lake(spark, "full_refresh"), AS_OF, DEFAULT_LOADER)


def quarantine_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw to gold with bad rows set aside; returns which rows those were and why."""
    rejected, _ = quarantine.quarantine_refresh(spark, raw_dir, scratch_lake(spark, "quarantine_refresh"), AS_OF, DEFAULT_LOADER)
    return quarantine.quarantined_rows(rejected)


# -- data-quality reports -----------------------------------------------------
def silver_contract_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every check failure of the five silver tables as built."""
    s = silver_tables(spark, raw_dir)
    parts = [contract_failures(s[n], c) for n, c in silver.SILVER_CONTRACTS.items()]
    return analytics.stack(parts)


def gold_contract_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every check failure of the five gold marts as built."""
    g = gold_tables(spark, raw_dir)
    parts = [contract_failures(g[n], c) for n, c in gold.GOLD_CONTRACTS.items()]
    return analytics.stack(parts)


# -- reports over raw, silver and gold ----------------------------------------
def latest_encounter_payer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each patient's latest encounter and its payer."""
    return silver.latest_encounter_payer(bronze(spark, raw_dir, "encounters"))


def encounter_claim_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounter-claim pairs of the same patient where the claim starts during the stay."""
    s = silver_tables(spark, raw_dir)
    return analytics.encounter_claim_matches(s["silver_encounters_fact"], s["silver_claims_fact"], AS_OF)


def claim_total_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Billed total per claim against the total of its validated charge rows."""
    s = silver_tables(spark, raw_dir)
    return analytics.claim_total_reconciliation(s["silver_claims_fact"], s["silver_claims_transactions_fact"])


def claims_without_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims with no ledger row at all."""
    s = silver_tables(spark, raw_dir)
    return analytics.claims_without_transactions(
        s["silver_claims_fact"], bronze(spark, raw_dir, "claims_transactions")
    )


def raw_table_shapes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row and column count of each raw extract."""
    return analytics.table_shapes({n: raw(spark, raw_dir, n) for n in ("payers", "patients", "encounters", "claims", "claims_transactions")})


def first_last_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first and last two bronze encounters by id."""
    return analytics.first_last_encounters(bronze(spark, raw_dir, "encounters"), 2)


def infer_raw_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The type a reader would guess for each column of each raw extract."""
    return analytics.stack(
        [analytics.infer_types(raw_text(spark, raw_dir, n), n) for n in SOURCE_ORDER]
    )


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw relationship, how many references point to nothing."""
    t = {n: raw_text(spark, raw_dir, n) for n in SOURCE_ORDER}
    return analytics.orphan_references(t)


def payer_monthly_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payer performance per month of claim start."""
    s = silver_tables(spark, raw_dir)
    return analytics.payer_monthly_performance(s["silver_claims_fact"], s["silver_patients_dim"])


def top_patients_by_billed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 100 patients with the largest billed totals."""
    s = silver_tables(spark, raw_dir)
    return analytics.top_patients_by_billed(s["silver_claims_fact"], s["silver_patients_dim"], 100)


def procedure_monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly charges per procedure code with each code's share of the month."""
    return analytics.procedure_monthly_trend(silver_tables(spark, raw_dir)["silver_claims_transactions_fact"])


def provider_monthly_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Provider activity per month of encounter."""
    return analytics.provider_monthly_activity(silver_tables(spark, raw_dir)["silver_encounters_fact"])


def encounter_class_mix_by_payer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounter class mix of each payer."""
    return analytics.encounter_class_mix_by_payer(silver_tables(spark, raw_dir)["silver_encounters_fact"])


def readmissions_within_30_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inpatient stays followed by an inpatient readmission within 30 days."""
    return analytics.readmissions_within_30_days(silver_tables(spark, raw_dir)["silver_encounters_fact"])


def episodes_of_care(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each patient's encounters grouped into episodes of care."""
    return analytics.episodes_of_care(silver_tables(spark, raw_dir)["silver_encounters_fact"], AS_OF)


def charge_outliers_by_procedure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charges far from their procedure's median, in median absolute deviations."""
    return analytics.charge_outliers_by_procedure(silver_tables(spark, raw_dir)["silver_claims_transactions_fact"])


def approx_patients_per_provider(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct patients per provider."""
    return analytics.approx_patients_per_provider(silver_tables(spark, raw_dir)["silver_encounters_fact"])


def approx_charge_quantiles_by_procedure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile charge per procedure code."""
    return analytics.approx_charge_quantiles_by_procedure(
        silver_tables(spark, raw_dir)["silver_claims_transactions_fact"]
    )


def approx_top_procedures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 most charged procedure codes."""
    return analytics.approx_top_procedures(silver_tables(spark, raw_dir)["silver_claims_transactions_fact"], 20)


def approx_distinct_patients_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct patients with a claim starting in each month."""
    return analytics.approx_distinct_patients_by_month(silver_tables(spark, raw_dir)["silver_claims_fact"])


def payer_days_to_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims paid and days from claim start to first payment, per payer."""
    s = silver_tables(spark, raw_dir)
    return analytics.payer_days_to_payment(
        s["silver_claims_fact"], s["silver_patients_dim"], s["silver_claims_transactions_fact"]
    )


def claims_payer_at_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the patients' payer history; returns every claim with the payer in force when it started."""
    s, lake = silver_tables(spark, raw_dir), scratch_lake(spark, "payer_history")
    lake.replace_table(finance.payer_history(s["silver_encounters_fact"]), jobs.SILVER, "payer_history")
    return finance.claims_payer_at_service(
        s["silver_claims_fact"], lake.read(jobs.SILVER, "payer_history"), s["silver_patients_dim"], s["silver_payers_dim"]
    )


def _started_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rows of the claim fact without their totals."""
    return silver.claim_rows(bronze(spark, raw_dir, "claims")).where(silver.has_required("silver_claims_fact"))


def receivables_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open claims and what they owe at every month end, by age of the claim."""
    return finance.receivables_aging(_started_claims(spark, raw_dir), bronze(spark, raw_dir, "claims_transactions"), AS_OF)


def unpaid_claims_reserve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What is still to be paid on claims already begun, per service month."""
    return finance.unpaid_claims_reserve(_started_claims(spark, raw_dir), bronze(spark, raw_dir, "claims_transactions"), AS_OF)


def deidentified_research_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores patients and their care without identities; returns the patients."""
    s = silver_tables(spark, raw_dir)
    people = silver.patient_rows(bronze(spark, raw_dir, "patients"), AS_OF, "state")
    lake = scratch_lake(spark, "research_extract")
    return research.store_research_extract(people, s["silver_encounters_fact"], s["silver_claims_fact"], lake)


def transfer_chain_roots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Root row and depth of every ledger row's balance-transfer chain."""
    return analytics.transfer_chain_roots(bronze(spark, raw_dir, "claims_transactions"))


def care_network_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected groups of patients sharing providers."""
    return analytics.care_network_components(silver_tables(spark, raw_dir)["silver_encounters_fact"])


def provider_pairs_shared_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 100 pairs of providers that share the most patients."""
    return analytics.provider_pairs_shared_patients(silver_tables(spark, raw_dir)["silver_encounters_fact"], 100)


def provider_active_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated patients of each provider within twelve months, from stored monthly sketches."""
    lake = scratch_lake(spark, "provider-panel")
    sketches.store_patient_sketches(silver_tables(spark, raw_dir)["silver_encounters_fact"], lake)
    return sketches.provider_active_panel(lake)


def monthly_drift_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months whose amounts or stays are distributed differently from the year before, from stored monthly sketches."""
    lake = scratch_lake(spark, "drift")
    tables = silver_tables(spark, raw_dir)
    sketches.store_value_sketches(tables["silver_encounters_fact"], tables["silver_claims_transactions_fact"], lake)
    return sketches.monthly_drift_report(lake)


# -- load-test copies and the tuning workload -----------------------------------
def described_encounters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The encounter fact with each row's raw description, from one scan."""
    return silver.silver_encounters_fact(bronze(spark, raw_dir, "encounters"), AS_OF, "description")


def _augmented(spark: SparkSession, raw_dir: str) -> jobs.LazyTables:
    """The copied tables, each planned only when a job asks for it."""
    s = silver_tables(spark, raw_dir)
    return jobs.LazyTables(
        {
            "payers": lambda: scale.augment_payers(s["silver_payers_dim"]),
            "patients": lambda: scale.augment_patients(s["silver_patients_dim"], s["silver_payers_dim"]),
            "encounters": lambda: scale.augment_encounters(described_encounters(spark, raw_dir)),
            "claims": lambda: scale.augment_claims(s["silver_claims_fact"]),
            "claims_transactions": lambda: scale.augment_transactions(s["silver_claims_transactions_fact"]),
        }
    )


def _stored_copy(spark: SparkSession, key: str, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    lake = scratch_lake(spark, scale.AUGMENTED_NAMES[key].strip("_"))
    lake.clone_and_insert(like if like is not None else rows, rows, "silver", scale.AUGMENTED_NAMES[key])
    return lake.read("silver", scale.AUGMENTED_NAMES[key])


def augment_payers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the payer dimension copied 10 times; returns the stored rows."""
    s = silver_tables(spark, raw_dir)
    return _stored_copy(spark, "payers", scale.augment_payers(s["silver_payers_dim"]), s["silver_payers_dim"])


def augment_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the patient dimension copied 10,000 times; returns the stored rows."""
    s = silver_tables(spark, raw_dir)
    rows = scale.augment_patients(s["silver_patients_dim"], s["silver_payers_dim"])
    return _stored_copy(spark, "patients", rows, s["silver_patients_dim"])


def augment_encounters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the encounter fact copied 100 times with descriptions; returns the stored rows."""
    return _stored_copy(spark, "encounters", _augmented(spark, raw_dir)["encounters"])


def augment_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the claim fact copied 100 times; returns the stored rows."""
    s = silver_tables(spark, raw_dir)
    return _stored_copy(spark, "claims", scale.augment_claims(s["silver_claims_fact"]), s["silver_claims_fact"])


def augment_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the transaction fact copied 100 times; returns the stored rows."""
    s = silver_tables(spark, raw_dir)
    tx = s["silver_claims_transactions_fact"]
    return _stored_copy(spark, "claims_transactions", scale.augment_transactions(tx), tx)


def _stored_wide(spark: SparkSession, key: str, rows: DataFrame) -> DataFrame:
    lake = scratch_lake(spark, scale.WIDE_NAMES[key].strip("_"))
    lake.create_table_as(rows, "silver", scale.WIDE_NAMES[key])
    return lake.read("silver", scale.WIDE_NAMES[key])


def patient_encounters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores copied patients joined with their copied encounters."""
    s = silver_tables(spark, raw_dir)
    rows = scale.patient_encounters(s["silver_patients_dim"], s["silver_encounters_fact"])
    return _stored_wide(spark, "patient_encounters", rows)


def patient_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores copied patients joined with their copied claims."""
    s = silver_tables(spark, raw_dir)
    return _stored_wide(spark, "patient_claims", scale.patient_claims(s["silver_patients_dim"], s["silver_claims_fact"]))


def claim_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores copied claims joined with their copied transactions."""
    s = silver_tables(spark, raw_dir)
    rows = scale.claim_transactions(s["silver_claims_fact"], s["silver_claims_transactions_fact"])
    return _stored_wide(spark, "claim_transactions", rows)


def encounter_payer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores copied encounters joined with the payer copy of the same number."""
    s = silver_tables(spark, raw_dir)
    return _stored_wide(
        spark, "encounter_payer", scale.encounter_payer(s["silver_encounters_fact"], s["silver_payers_dim"])
    )


def patient_payer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores every copied patient with its copied payer's name."""
    s = silver_tables(spark, raw_dir)
    return _stored_wide(spark, "patient_payer", scale.patient_payer(s["silver_patients_dim"], s["silver_payers_dim"]))


def scale_out_copies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the five copied and five wide tables; returns their row counts."""
    lake = scratch_lake(spark, "scale_out")
    built = silver_tables(spark, raw_dir)
    stored = {name: lake.stage(built[name], "inputs", name)[0] for name in built if name != "silver_encounters_fact"}
    described = lake.stage(described_encounters(spark, raw_dir), "inputs", "described_encounters")[0]
    return scale.store_copies(lake, stored, described)


def join_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Size of the join of copied patients with copied encounters on patient id."""
    a = _augmented(spark, raw_dir)
    return workload.join_count(a["patients"], a["encounters"])


def filter_equals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copied encounters of one description and class."""
    return workload.filter_equals_query(_augmented(spark, raw_dir)["encounters"])


def filter_like(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ids of copied encounters whose description contains 'Hospitalization'."""
    return workload.filter_like_query(_augmented(spark, raw_dir)["encounters"])


def union_distinct(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct ids of male patients and emergency encounters' patients, tagged."""
    a = _augmented(spark, raw_dir)
    return workload.union_distinct_query(a["patients"], a["encounters"])


def union_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The two tagged branches of union_distinct, every row kept."""
    a = _augmented(spark, raw_dir)
    return workload.union_all_query(a["patients"], a["encounters"])


def stored_copies(spark: SparkSession, raw_dir: str, *tables: str) -> tuple[Lake, list[DataFrame]]:
    """The named copied tables, each stored once for each state of the raw extracts.

    Layouts built in the same lake are found again by later calls.
    """
    extracts = [jobs.raw_input_path(spark, raw_dir, name) for name in SOURCE_ORDER]
    lake = kept_lake(spark, "workload", [path for path in extracts if path])
    copies = _augmented(spark, raw_dir)
    for key in tables:
        if not lake.exists("silver", scale.AUGMENTED_NAMES[key]):
            lake.create_table_as(copies[key], "silver", scale.AUGMENTED_NAMES[key])
    return lake, [lake.read("silver", scale.AUGMENTED_NAMES[key]) for key in tables]


def stored_workload(spark: SparkSession, raw_dir: str) -> tuple[Lake, workload.WorkloadTables]:
    """The stored copies of patients and encounters that the workload queries read."""
    lake, copies = stored_copies(spark, raw_dir, "patients", "encounters")
    return lake, workload.WorkloadTables(*copies)


def bucketed_join_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The join count answered from patient and encounter tables bucketed by patient id."""
    bucketed = workload.join_layouts(*stored_workload(spark, raw_dir))
    return workload.join_count(bucketed.patients, bucketed.encounters)


def partitioned_filter_equals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The equality filter answered from encounters split by class, sorted by description."""
    lake, plain = stored_workload(spark, raw_dir)
    workload.layout_for_filter(lake, plain.patients, "patients_by_gender", "gender")
    split = workload.layout_for_filter(lake, plain.encounters, "encounters_by_type", "encounter_type", "description")
    return workload.filter_equals_query(split)


def trigram_search(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The substring search answered through a stored trigram table."""
    lake, (encounters,) = stored_copies(spark, raw_dir, "encounters")
    index = workload.build_trigram_index(lake, encounters, "description", "description_trigrams")
    return workload.trigram_search(encounters, index, "description", workload.SEARCH_TEXT).select("encounter_id")


def tuning_workload(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five workload queries before and after the stored layouts."""
    lake, plain = stored_workload(spark, raw_dir)
    return workload.tuning_run(spark, lake, plain)


# -- learned reports ----------------------------------------------------------
def coverage_ratio_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted payer coverage share of 2024 encounters, from a model trained on earlier years."""
    from claimlake.plans import models

    fit = models.fit_coverage_model(silver_tables(spark, raw_dir)["silver_encounters_fact"], scratch_lake(spark, "models"))
    return fit.scored


def patient_spend_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients clustered into spend segments from claim and encounter totals."""
    from claimlake.plans import models

    s = silver_tables(spark, raw_dir)
    return models.patient_spend_segments(s["silver_patients_dim"], s["silver_claims_fact"], s["silver_encounters_fact"])
