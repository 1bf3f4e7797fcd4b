"""Independent statements of job results in DuckDB SQL, over the raw tables.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``payers``, ``patients``, ``encounters``,
``claims``, ``claims_transactions``).  They restate the rules of the layers
row by row, in a different engine, so tests can compare the Spark jobs with
them.  The shared pieces below (null tokens, date rule, amount rule, title
case) are spelled out once and composed into every statement.
"""

from __future__ import annotations

from claimlake import DEFAULT_AS_OF
from claimlake.functions import NULL_TOKENS

AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF}'"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}:\d{2})?)?$"
_AMOUNT = r"^[+-]?\d+(\.\d+)?$"
_EXACT = "DECIMAL(38,10)"


def nt(x: str) -> str:
    """Null tokens to NULL; other text unchanged."""
    return f"(CASE WHEN CAST({x} AS VARCHAR) IN ({_TOKENS}) THEN NULL ELSE CAST({x} AS VARCHAR) END)"


def ts(x: str) -> str:
    """The date rule: ISO-8601 text to a UTC timestamp, else NULL."""
    zone = f"regexp_extract({x}, '{_ISO}', 3)"
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    local = (
        f"regexp_extract({x}, '{_ISO}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({x}, '{_ISO}', 2), ''), '00:00')"
    )
    return (
        f"(CASE WHEN regexp_matches({x}, '{_ISO}') THEN "
        f"try_cast({local} AS TIMESTAMP) - to_minutes({offset}) END)"
    )


def amount(x: str) -> str:
    """The amount rule as a double: malformed or missing gives 0."""
    return f"(CASE WHEN regexp_matches({x}, '{_AMOUNT}') THEN CAST({x} AS DOUBLE) ELSE 0.0 END)"


def amount_exact(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_AMOUNT}') THEN CAST({x} AS {_EXACT}) ELSE CAST(0 AS {_EXACT}) END)"


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS {_EXACT})) AS DOUBLE)"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def whole_days(a: str, b: str) -> str:
    """Whole 24-hour periods from a to b, truncated toward zero."""
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


# -- silver rows as CTEs ----------------------------------------------------------
SILVER_PAYERS_CTE = f"""
silver_payers AS (
  SELECT {nt('id')} AS payer_id, {nt('name')} AS payer_name, {AS_OF} AS silver_processing_timestamp
  FROM payers WHERE {nt('id')} IS NOT NULL AND {nt('name')} IS NOT NULL
)"""

SILVER_TRANSACTIONS_CTE = f"""
raw_tx AS (
  SELECT {nt('chargeid')} AS transaction_id, {nt('claimid')} AS claim_id, {nt('fromdate')} AS d,
         {nt('amount')} AS a, {nt('procedurecode')} AS procedure_code, {nt('type')} AS t
  FROM claims_transactions
),
silver_tx AS (
  SELECT transaction_id, claim_id, {ts('d')} AS transaction_date, {amount('a')} AS transaction_amount,
         procedure_code, upper(t) AS transaction_type, {AS_OF} AS silver_processing_timestamp
  FROM raw_tx WHERE transaction_id IS NOT NULL AND claim_id IS NOT NULL AND {ts('d')} IS NOT NULL
)"""

SILVER_ENCOUNTERS_CTE = f"""
raw_enc AS (
  SELECT {nt('id')} AS encounter_id, {nt('patient')} AS patient_id, {nt('provider')} AS provider_id,
         {nt('payer')} AS payer_id, {ts(nt('start'))} AS encounter_date, {ts(nt('stop'))} AS discharge_date,
         {nt('encounterclass')} AS cls, {nt('total_claim_cost')} AS cost, {nt('payer_coverage')} AS cov
  FROM encounters
),
silver_enc AS (
  SELECT encounter_id, patient_id, provider_id, payer_id, encounter_date, discharge_date,
         upper(coalesce(cls, 'UNKNOWN')) AS encounter_type,
         coalesce(greatest({whole_days('encounter_date', 'discharge_date')}, 0), 0) AS length_of_stay_days,
         {amount('cost')} AS total_claim_cost, {amount('cov')} AS payer_coverage,
         {AS_OF} AS silver_processing_timestamp
  FROM raw_enc WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL AND encounter_date IS NOT NULL
)"""

SILVER_CLAIMS_CTE = f"""
raw_claims AS (
  SELECT {nt('id')} AS claim_id, {nt('patientid')} AS patient_id, {nt('providerid')} AS provider_id,
         {ts(nt('servicedate'))} AS claim_start_date, {ts(nt('lastbilleddatep'))} AS claim_end_date
  FROM claims
),
ledger_totals AS (
  SELECT {nt('claimid')} AS claim_id, sum({amount_exact(nt('amount'))}) AS b,
         sum({amount_exact(nt('payments'))}) AS p, sum({amount_exact(nt('outstanding'))}) AS r
  FROM claims_transactions WHERE {nt('claimid')} IS NOT NULL GROUP BY 1
),
silver_claims AS (
  SELECT c.claim_id, c.patient_id, c.provider_id, c.claim_start_date, c.claim_end_date,
         coalesce(CAST(l.b AS DOUBLE), 0.0) AS total_billed_amount,
         coalesce(CAST(l.p AS DOUBLE), 0.0) AS total_paid_amount,
         coalesce(CAST(l.r AS DOUBLE), 0.0) AS patient_responsibility_amount,
         {AS_OF} AS silver_processing_timestamp
  FROM raw_claims c LEFT JOIN ledger_totals l ON l.claim_id = c.claim_id
  WHERE c.claim_id IS NOT NULL AND c.patient_id IS NOT NULL AND c.claim_start_date IS NOT NULL
)"""

LATEST_PAYER_CTE = f"""
enc_dates AS (
  SELECT {nt('patient')} AS patient_id, {nt('id')} AS encounter_id, {ts(nt('start'))} AS encounter_date,
         {nt('payer')} AS payer_id
  FROM encounters WHERE {nt('patient')} IS NOT NULL
),
latest_payer AS (
  SELECT patient_id, encounter_id, encounter_date, payer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY (encounter_date IS NULL) DESC,
           encounter_date DESC, encounter_id DESC, payer_id DESC NULLS LAST) AS rn
    FROM enc_dates) WHERE rn = 1
)"""

SILVER_PATIENTS_CTE = f"""
{SILVER_PAYERS_CTE.strip()},
{LATEST_PAYER_CTE.strip()},
raw_pat AS (
  SELECT {nt('id')} AS patient_id, {nt('birthdate')} AS dob, {nt('first')} AS f, {nt('last')} AS l,
         {nt('gender')} AS g
  FROM patients
),
silver_pat AS (
  SELECT p.patient_id, {title('p.f')} AS first_name, {title('p.l')} AS last_name,
         {ts('p.dob')} AS date_of_birth,
         CASE WHEN p.g IS NULL THEN 'Unknown' WHEN p.g = 'M' THEN 'Male' WHEN p.g = 'F' THEN 'Female'
              WHEN p.g = 'O' THEN 'Other' ELSE p.g END AS gender,
         CAST(floor({whole_days(ts('p.dob'), AS_OF)} / 365.25) AS BIGINT) AS age,
         CASE WHEN EXISTS (SELECT 1 FROM silver_payers) THEN lp.payer_id END AS payer_id,
         coalesce(sp.payer_name, 'Self-Pay / Unspecified') AS payer_name,
         {AS_OF} AS silver_processing_timestamp
  FROM raw_pat p LEFT JOIN latest_payer lp ON lp.patient_id = p.patient_id
       LEFT JOIN silver_payers sp ON sp.payer_id = lp.payer_id
  WHERE p.patient_id IS NOT NULL AND p.dob IS NOT NULL AND p.f IS NOT NULL AND p.l IS NOT NULL
)"""


# -- statements -----------------------------------------------------------------------
SILVER_PAYERS_SQL = f"WITH {SILVER_PAYERS_CTE.strip()} SELECT * FROM silver_payers"
SILVER_TRANSACTIONS_SQL = f"WITH {SILVER_TRANSACTIONS_CTE.strip()} SELECT * FROM silver_tx"
SILVER_ENCOUNTERS_SQL = f"WITH {SILVER_ENCOUNTERS_CTE.strip()} SELECT * FROM silver_enc"
SILVER_CLAIMS_SQL = f"WITH {SILVER_CLAIMS_CTE.strip()} SELECT * FROM silver_claims"
SILVER_PATIENTS_SQL = f"WITH {SILVER_PATIENTS_CTE.strip()} SELECT * FROM silver_pat"
LATEST_ENCOUNTER_PAYER_SQL = f"WITH {LATEST_PAYER_CTE.strip()} SELECT * FROM latest_payer"

PROCEDURE_TOTALS_SQL = f"""
WITH {SILVER_TRANSACTIONS_CTE.strip()},
per_code AS (
  SELECT procedure_code, count(DISTINCT transaction_id) AS transaction_count,
         coalesce({exact_sum('transaction_amount')}, 0.0) AS total_amount
  FROM silver_tx WHERE transaction_type = 'CHARGE' AND procedure_code IS NOT NULL GROUP BY 1
)
SELECT procedure_code, transaction_count, total_amount, total_amount / transaction_count AS avg_amount,
       {AS_OF} AS gold_processing_timestamp
FROM per_code ORDER BY total_amount DESC, procedure_code"""

PROVIDER_ACTIVITY_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()},
per_provider AS (
  SELECT provider_id, count(DISTINCT patient_id) AS total_patients_seen,
         count(DISTINCT encounter_id) AS total_encounters,
         coalesce({exact_sum('total_claim_cost')}, 0.0) AS total_billed_from_encounters
  FROM silver_enc WHERE provider_id IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN total_encounters = 0 THEN 0.0 ELSE total_billed_from_encounters / total_encounters END
          AS avg_billed_per_encounter, {AS_OF} AS gold_processing_timestamp
FROM per_provider ORDER BY total_billed_from_encounters DESC, provider_id"""

PAYER_PERFORMANCE_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()},
assigned AS (
  SELECT c.*, coalesce(p.payer_id, 'UNASSIGNED') AS pid, coalesce(p.payer_name, 'Self-Pay / Unspecified') AS pname
  FROM silver_claims c LEFT JOIN silver_pat p ON p.patient_id = c.patient_id
),
per_payer AS (
  SELECT pid AS payer_id, pname AS payer_name, count(DISTINCT claim_id) AS total_claims_count,
         {exact_sum('total_billed_amount')} AS total_billed_amount,
         {exact_sum('total_paid_amount')} AS total_paid_amount,
         {exact_sum('patient_responsibility_amount')} AS resp
  FROM assigned GROUP BY 1, 2
)
SELECT payer_id, payer_name, total_claims_count, total_billed_amount, total_paid_amount,
       total_paid_amount / total_claims_count AS avg_paid_per_claim,
       resp / total_claims_count AS avg_patient_responsibility, {AS_OF} AS gold_processing_timestamp
FROM per_payer"""

PATIENT_MONTHLY_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()},
monthly AS (
  SELECT patient_id, strftime(claim_start_date, '%Y-%m') AS year_month,
         count(DISTINCT claim_id) AS total_claims_count,
         {exact_sum('total_billed_amount')} AS total_billed_amount_month,
         {exact_sum('total_paid_amount')} AS total_paid_amount_month
  FROM silver_claims GROUP BY 1, 2
)
SELECT m.patient_id, m.year_month, m.total_claims_count, m.total_billed_amount_month,
       m.total_paid_amount_month, m.total_billed_amount_month / m.total_claims_count AS avg_claim_value_month,
       p.first_name, p.last_name, {AS_OF} AS gold_processing_timestamp
FROM monthly m LEFT JOIN silver_pat p ON p.patient_id = m.patient_id"""

ENCOUNTER_SUMMARY_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()}, {SILVER_CLAIMS_CTE.strip()},
spans AS (
  SELECT DISTINCT encounter_id, patient_id, encounter_date, coalesce(discharge_date, {AS_OF}) AS e_end
  FROM silver_enc
),
totals AS (
  SELECT s.encounter_id, s.patient_id, s.encounter_date, s.e_end,
         {exact_sum('c.total_billed_amount')} AS billed
  FROM spans s JOIN silver_claims c
    ON c.patient_id = s.patient_id AND c.claim_start_date >= s.encounter_date AND c.claim_start_date <= s.e_end
  GROUP BY 1, 2, 3, 4
)
SELECT e.encounter_id, e.patient_id, e.encounter_date, e.discharge_date, e.provider_id, e.encounter_type,
       e.length_of_stay_days, coalesce(t.billed, 0.0) AS total_billed_amount_encounter, e.payer_id,
       e.total_claim_cost, e.payer_coverage, e.silver_processing_timestamp, {AS_OF} AS gold_processing_timestamp
FROM silver_enc e LEFT JOIN totals t
  ON t.encounter_id = e.encounter_id AND t.patient_id = e.patient_id AND t.encounter_date = e.encounter_date
     AND t.e_end = coalesce(e.discharge_date, {AS_OF})"""

ENCOUNTER_CLAIM_MATCHES_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()}, {SILVER_CLAIMS_CTE.strip()}
SELECT e.encounter_id, c.claim_id, e.patient_id, e.encounter_date, c.claim_start_date, c.total_billed_amount
FROM silver_enc e JOIN silver_claims c
  ON c.patient_id = e.patient_id AND c.claim_start_date >= e.encounter_date
     AND c.claim_start_date <= coalesce(e.discharge_date, {AS_OF})"""

CLAIMS_WITHOUT_TRANSACTIONS_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}
SELECT claim_id, patient_id, claim_start_date, total_billed_amount FROM silver_claims c
WHERE NOT EXISTS (SELECT 1 FROM claims_transactions t WHERE {nt('t.claimid')} = c.claim_id)"""

CLAIM_RECONCILIATION_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_TRANSACTIONS_CTE.strip()},
charges AS (
  SELECT claim_id, {exact_sum('transaction_amount')} AS charge_total FROM silver_tx
  WHERE transaction_type = 'CHARGE' GROUP BY 1
)
SELECT c.claim_id, c.total_billed_amount, coalesce(ch.charge_total, 0.0) AS charge_total,
       CAST(CAST(c.total_billed_amount AS {_EXACT}) - CAST(coalesce(ch.charge_total, 0.0) AS {_EXACT}) AS DOUBLE)
         AS difference,
       CAST(c.total_billed_amount AS {_EXACT}) = CAST(coalesce(ch.charge_total, 0.0) AS {_EXACT}) AS matched
FROM silver_claims c LEFT JOIN charges ch ON ch.claim_id = c.claim_id"""

RAW_TABLE_SHAPES_SQL = """
SELECT 'payers' AS "table", CAST(count(*) AS BIGINT) AS "rows", CAST(8 AS BIGINT) AS "columns" FROM payers
UNION ALL SELECT 'patients', count(*), 15 FROM patients
UNION ALL SELECT 'encounters', count(*), 15 FROM encounters
UNION ALL SELECT 'claims', count(*), 21 FROM claims
UNION ALL SELECT 'claims_transactions', count(*), 22 FROM claims_transactions"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{s}.{c}' AS reference, CAST(count(*) AS BIGINT) AS referencing_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {t} x WHERE {nt('x.' + tc)} = {nt('r.' + c)})) AS BIGINT)
    AS dangling_rows,
  CAST(count(DISTINCT {nt('r.' + c)}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {t} x WHERE {nt('x.' + tc)} = {nt('r.' + c)}))
    AS BIGINT) AS dangling_values
FROM {s} r WHERE {nt('r.' + c)} IS NOT NULL"""
    for s, c, t, tc in (
        ("encounters", "patient", "patients", "id"),
        ("encounters", "payer", "payers", "id"),
        ("claims", "patientid", "patients", "id"),
        ("claims", "appointmentid", "encounters", "id"),
        ("claims_transactions", "claimid", "claims", "id"),
        ("claims_transactions", "transferoutid", "claims_transactions", "chargeid"),
    )
)

PROVIDER_MONTHLY_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()}
SELECT provider_id, strftime(encounter_date, '%Y-%m') AS year_month, count(DISTINCT patient_id) AS patients,
       count(DISTINCT encounter_id) AS encounters, coalesce({exact_sum('total_claim_cost')}, 0.0) AS total_cost
FROM silver_enc WHERE provider_id IS NOT NULL GROUP BY 1, 2"""

READMISSIONS_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()},
inp AS (SELECT DISTINCT encounter_id, patient_id, encounter_date, discharge_date FROM silver_enc
        WHERE encounter_type = 'INPATIENT'),
idx AS (SELECT * FROM inp WHERE discharge_date IS NOT NULL AND discharge_date >= encounter_date),
pairs AS (
  SELECT i.encounter_id, i.patient_id, i.discharge_date, r.encounter_id AS rid, r.encounter_date AS rdate,
         row_number() OVER (PARTITION BY i.encounter_id, i.patient_id, i.discharge_date
                            ORDER BY r.encounter_date, r.encounter_id) AS rn
  FROM idx i JOIN inp r ON r.patient_id = i.patient_id AND r.encounter_date > i.discharge_date
       AND r.encounter_date <= i.discharge_date + INTERVAL 30 DAY
)
SELECT encounter_id, patient_id, discharge_date, rid AS readmission_id, rdate AS readmission_date,
       {whole_days('discharge_date', 'rdate')} AS days_between
FROM pairs WHERE rn = 1"""

JOIN_COUNT_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()}
SELECT CAST(100 * count(*) AS BIGINT) AS pairs
FROM silver_enc e JOIN silver_pat p ON p.patient_id = e.patient_id"""

FILTER_LIKE_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()},
described AS (
  SELECT e.encounter_id, d.description FROM silver_enc e
  LEFT JOIN (SELECT {nt('id')} AS encounter_id, max({nt('description')}) AS description
             FROM encounters GROUP BY 1) d ON d.encounter_id = e.encounter_id
)
SELECT CAST(c.i AS VARCHAR) || '_' || encounter_id AS encounter_id
FROM described, range(1, 101) AS c(i) WHERE contains(description, 'Hospitalization')"""

PAYER_MONTHLY_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()},
assigned AS (
  SELECT c.*, coalesce(p.payer_id, 'UNASSIGNED') AS pid, coalesce(p.payer_name, 'Self-Pay / Unspecified') AS pname
  FROM silver_claims c LEFT JOIN silver_pat p ON p.patient_id = c.patient_id
),
per AS (
  SELECT pid AS payer_id, pname AS payer_name, strftime(claim_start_date, '%Y-%m') AS year_month,
         count(DISTINCT claim_id) AS claims, {exact_sum('total_billed_amount')} AS billed,
         {exact_sum('total_paid_amount')} AS paid
  FROM assigned GROUP BY 1, 2, 3
)
SELECT *, paid / claims AS avg_paid_per_claim FROM per"""

PROCEDURE_MONTHLY_SQL = f"""
WITH {SILVER_TRANSACTIONS_CTE.strip()},
per AS (
  SELECT procedure_code, strftime(transaction_date, '%Y-%m') AS year_month,
         count(DISTINCT transaction_id) AS charges, coalesce({exact_sum('transaction_amount')}, 0.0) AS total_amount
  FROM silver_tx WHERE transaction_type = 'CHARGE' AND procedure_code IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT year_month, {exact_sum('total_amount')} AS m FROM per GROUP BY 1)
SELECT p.procedure_code, p.year_month, p.charges, p.total_amount,
       CASE WHEN m.m = 0 THEN 0.0 ELSE p.total_amount / m.m END AS share_of_month
FROM per p JOIN months m ON m.year_month = p.year_month"""

CLASS_MIX_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()},
e AS (SELECT coalesce(payer_id, 'UNASSIGNED') AS payer_id, encounter_type, encounter_id FROM silver_enc),
per AS (SELECT payer_id, encounter_type, count(DISTINCT encounter_id) AS encounters FROM e GROUP BY 1, 2),
tot AS (SELECT payer_id, count(DISTINCT encounter_id) AS t FROM e GROUP BY 1)
SELECT per.payer_id, per.encounter_type, per.encounters, per.encounters / tot.t AS share
FROM per JOIN tot ON tot.payer_id = per.payer_id"""

TOP_PATIENTS_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()},
tot AS (
  SELECT patient_id, {exact_sum('total_billed_amount')} AS total_billed, count(DISTINCT claim_id) AS claims
  FROM silver_claims GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_billed DESC, patient_id) AS rank FROM tot
)
SELECT CAST(r.rank AS BIGINT) AS rank, r.patient_id, p.first_name, p.last_name, r.claims, r.total_billed
FROM ranked r LEFT JOIN silver_pat p ON p.patient_id = r.patient_id WHERE r.rank <= 100"""

EPISODES_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()},
rows AS (
  SELECT DISTINCT encounter_id, patient_id, encounter_date,
         CASE WHEN discharge_date IS NULL THEN {AS_OF} WHEN discharge_date < encounter_date THEN encounter_date
              ELSE discharge_date END AS e_end
  FROM silver_enc
),
marked AS (
  SELECT *, max(e_end) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM rows
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR encounter_date > prev_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM marked
)
SELECT patient_id, arg_min(encounter_id, (encounter_date, encounter_id)) AS first_encounter_id,
       min(encounter_date) AS episode_start, max(e_end) AS episode_end, CAST(count(*) AS BIGINT) AS encounters
FROM numbered GROUP BY patient_id, ep"""

FIRST_LAST_SQL = f"""
WITH b AS (
  SELECT {nt('id')} AS encounter_id, {nt('start')} AS encounter_date, {nt('patient')} AS patient_id,
         {nt('encounterclass')} AS encounter_type, {nt('description')} AS description FROM encounters
)
SELECT * FROM (SELECT 'head' AS position, * FROM b ORDER BY encounter_id NULLS FIRST LIMIT 2)
UNION ALL
SELECT * FROM (SELECT 'tail' AS position, * FROM b ORDER BY encounter_id DESC NULLS LAST LIMIT 2)"""

AUGMENT_PAYERS_SQL = f"""
WITH {SILVER_PAYERS_CTE.strip()}
SELECT CAST(c.i AS VARCHAR) || '_' || payer_id AS payer_id, payer_name, silver_processing_timestamp
FROM silver_payers, range(1, 11) AS c(i)"""

FILTER_EQUALS_SQL = f"""
WITH {SILVER_ENCOUNTERS_CTE.strip()},
described AS (
  SELECT e.*, d.description FROM silver_enc e
  LEFT JOIN (SELECT {nt('id')} AS encounter_id, max({nt('description')}) AS description
             FROM encounters GROUP BY 1) d ON d.encounter_id = e.encounter_id
)
SELECT CAST(c.i AS VARCHAR) || '_' || encounter_id AS encounter_id,
       CAST(c.i AS VARCHAR) || '_' || patient_id AS patient_id, provider_id,
       CAST(c.i AS VARCHAR) || '_' || payer_id AS payer_id, encounter_date, discharge_date, encounter_type,
       length_of_stay_days, total_claim_cost, payer_coverage, silver_processing_timestamp, description
FROM described, range(1, 101) AS c(i)
WHERE description = 'Patient-initiated visit' AND encounter_type = 'OUTPATIENT'"""

DAYS_TO_PAYMENT_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()}, {SILVER_TRANSACTIONS_CTE.strip()},
first_paid AS (
  SELECT claim_id, min(transaction_date) AS fp FROM silver_tx WHERE transaction_type = 'PAYMENT' GROUP BY 1
),
lags AS (
  SELECT coalesce(p.payer_id, 'UNASSIGNED') AS payer_id, coalesce(p.payer_name, 'Self-Pay / Unspecified') AS payer_name,
         c.claim_id, {whole_days('c.claim_start_date', 'f.fp')} AS d
  FROM silver_claims c JOIN first_paid f ON f.claim_id = c.claim_id
  LEFT JOIN silver_pat p ON p.patient_id = c.patient_id
)
SELECT payer_id, payer_name, count(DISTINCT claim_id) AS paid_claims,
       CAST(quantile_cont(d, 0.5) AS DOUBLE) AS median_days_to_payment, avg(d) AS avg_days_to_payment
FROM lags GROUP BY 1, 2"""

CLAIMS_PAYER_AT_SERVICE_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {SILVER_PATIENTS_CTE.strip()}, {SILVER_ENCOUNTERS_CTE.strip()},
in_force AS (
  SELECT c.claim_id, arg_max(struct_pack(p := e.payer_id), (e.encounter_date, e.encounter_id)).p AS payer_id
  FROM silver_claims c JOIN silver_enc e ON e.patient_id = c.patient_id AND e.encounter_date <= c.claim_start_date
  GROUP BY 1
)
SELECT c.claim_id, c.patient_id, c.claim_start_date, f.payer_id,
       coalesce(n.payer_name, 'Self-Pay / Unspecified') AS payer_name, p.payer_id AS current_payer_id,
       f.payer_id IS DISTINCT FROM p.payer_id AS payer_changed, c.total_billed_amount, c.total_paid_amount
FROM silver_claims c LEFT JOIN in_force f ON f.claim_id = c.claim_id
LEFT JOIN silver_payers n ON n.payer_id = f.payer_id LEFT JOIN silver_pat p ON p.patient_id = c.patient_id"""

LEDGER_CTE = f"""
ledger AS (
  SELECT {nt('claimid')} AS claim_id, {ts(nt('fromdate'))} AS paid_at, upper({nt('type')}) AS kind,
         {amount_exact(nt('amount'))} AS amount, {amount_exact(nt('payments'))} AS payments,
         {amount_exact(nt('adjustments'))} AS adjustments
  FROM claims_transactions
)"""

RECEIVABLES_AGING_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {LEDGER_CTE.strip()},
month_ends AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(claim_start_date)) FROM silver_claims) + INTERVAL 1 MONTH,
                                {AS_OF}, INTERVAL 1 MONTH)) AS month_end
),
balances AS (
  SELECT m.month_end, c.claim_id, {whole_days('c.claim_start_date', 'm.month_end')} AS age,
         sum(CASE WHEN l.kind = 'CHARGE' THEN l.amount ELSE 0 END - l.payments - l.adjustments) AS balance
  FROM month_ends m JOIN silver_claims c ON c.claim_start_date < m.month_end
  JOIN ledger l ON l.claim_id = c.claim_id AND l.paid_at < m.month_end
  GROUP BY ALL
)
SELECT strftime(month_end - INTERVAL 1 DAY, '%Y-%m') AS year_month,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 120 THEN '91-120' ELSE '121+' END AS age_bucket,
       count(*) AS open_claims, CAST(sum(balance) AS DOUBLE) AS balance
FROM balances WHERE balance > 0 GROUP BY 1, 2"""

UNPAID_RESERVE_SQL = f"""
WITH {SILVER_CLAIMS_CTE.strip()}, {LEDGER_CTE.strip()},
last_month AS (SELECT date_trunc('month', {AS_OF}) - INTERVAL 1 MONTH AS last),
begun AS (
  SELECT claim_id, date_trunc('month', claim_start_date) AS service, date_diff('month', claim_start_date, last) AS observed
  FROM silver_claims, last_month WHERE date_trunc('month', claim_start_date) <= last
),
paid AS (
  SELECT service, greatest(date_diff('month', service, paid_at), 0) AS lag, payments
  FROM begun JOIN ledger USING (claim_id), last_month WHERE kind = 'PAYMENT' AND date_trunc('month', paid_at) <= last
),
totals AS (
  SELECT s.service, s.observed, k.lag, coalesce(sum(p.payments), 0) AS total
  FROM (SELECT DISTINCT service, observed FROM begun) s JOIN range(0, 2000) k(lag) ON k.lag <= s.observed
  LEFT JOIN paid p ON p.service = s.service AND p.lag <= k.lag GROUP BY ALL
),
growth AS (
  SELECT a.lag, CASE WHEN sum(a.total) = 0 THEN 1.0 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS g
  FROM totals a JOIN totals b ON b.service = a.service AND b.lag = a.lag + 1 GROUP BY 1
),
expected AS (
  SELECT t.service, t.observed, CAST(t.total AS DOUBLE) AS paid,
         CAST(t.total AS DOUBLE) * coalesce((SELECT product(g) FROM growth WHERE growth.lag >= t.observed), 1.0) AS expected_total
  FROM totals t WHERE t.lag = t.observed
)
SELECT strftime(service, '%Y-%m') AS service_month, observed AS months_observed, paid, expected_total,
       expected_total - paid AS expected_remaining FROM expected"""

RESEARCH_PATIENTS_SQL = f"""
WITH {SILVER_PATIENTS_CTE.strip()}, {SILVER_ENCOUNTERS_CTE.strip()},
people AS (
  SELECT patient_id, silver_pat.gender, {nt('state')} AS state,
         CASE WHEN age >= 90 THEN '90+' ELSE (greatest(age, 0) // 10 * 10) || '-' || (greatest(age, 0) // 10 * 10 + 9) END AS age_band
  FROM silver_pat JOIN patients ON id = patient_id WHERE age IS NOT NULL
),
shown AS (
  SELECT patient_id, age_band, gender,
         CASE WHEN count(*) OVER (PARTITION BY age_band, gender, state) >= 10 THEN state END AS state FROM people
),
common AS (SELECT * FROM shown QUALIFY count(*) OVER (PARTITION BY age_band, gender, state) >= 10),
visits AS (SELECT DISTINCT patient_id, encounter_id, total_claim_cost FROM silver_enc)
SELECT sha256('research' || patient_id) AS person, age_band, gender, state, count(encounter_id) AS encounters,
       coalesce({exact_sum('total_claim_cost')}, 0.0) AS total_claim_cost
FROM common LEFT JOIN visits USING (patient_id) GROUP BY ALL"""

ORACLE_SQL: dict[str, str] = {
    "silver_payers_dim": SILVER_PAYERS_SQL,
    "silver_claims_transactions_fact": SILVER_TRANSACTIONS_SQL,
    "silver_encounters_fact": SILVER_ENCOUNTERS_SQL,
    "silver_claims_fact": SILVER_CLAIMS_SQL,
    "silver_patients_dim": SILVER_PATIENTS_SQL,
    "latest_encounter_payer": LATEST_ENCOUNTER_PAYER_SQL,
    "gold_procedure_analysis": PROCEDURE_TOTALS_SQL,
    "gold_provider_activity_summary": PROVIDER_ACTIVITY_SQL,
    "gold_payer_performance": PAYER_PERFORMANCE_SQL,
    "gold_patient_monthly_summary": PATIENT_MONTHLY_SQL,
    "gold_encounter_summary": ENCOUNTER_SUMMARY_SQL,
    "encounter_claim_matches": ENCOUNTER_CLAIM_MATCHES_SQL,
    "claims_without_transactions": CLAIMS_WITHOUT_TRANSACTIONS_SQL,
    "claim_total_reconciliation": CLAIM_RECONCILIATION_SQL,
    "raw_table_shapes": RAW_TABLE_SHAPES_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "provider_monthly_activity": PROVIDER_MONTHLY_SQL,
    "readmissions_within_30_days": READMISSIONS_SQL,
    "join_count": JOIN_COUNT_SQL,
    "filter_like": FILTER_LIKE_SQL,
    "payer_monthly_performance": PAYER_MONTHLY_SQL,
    "procedure_monthly_trend": PROCEDURE_MONTHLY_SQL,
    "encounter_class_mix_by_payer": CLASS_MIX_SQL,
    "top_patients_by_billed": TOP_PATIENTS_SQL,
    "episodes_of_care": EPISODES_SQL,
    "first_last_rows": FIRST_LAST_SQL,
    "augment_payers": AUGMENT_PAYERS_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "payer_days_to_payment": DAYS_TO_PAYMENT_SQL,
    "claims_payer_at_service": CLAIMS_PAYER_AT_SERVICE_SQL,
    "receivables_aging": RECEIVABLES_AGING_SQL,
    "unpaid_claims_reserve": UNPAID_RESERVE_SQL,
    "deidentified_research_extract": RESEARCH_PATIENTS_SQL,
}
