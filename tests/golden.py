"""A hand-worked set of raw extracts and the rows each layer must give for it.

All names, ids and amounts are made up for the test.
"""

import os

AS_OF = "2024-01-01 00:00:00"

PAYERS = """Id,NAME
PY1,Acme Health
PY2,Beta Care
PY3,
"""

PATIENTS = """Id,BIRTHDATE,FIRST,LAST,GENDER
P1,1980-06-15,mary-jane,o'neil,F
P2,2023-01-01,JOÃO,da silva,M
P3,1990-01-01,ana,lima,
P4,1970-01-01,NA,gone,M
"""

ENCOUNTERS = """Id,START,STOP,PATIENT,PROVIDER,PAYER,ENCOUNTERCLASS,DESCRIPTION,TOTAL_CLAIM_COST,PAYER_COVERAGE
E1,2023-03-01T23:00:00Z,2023-03-02T01:00:00Z,P1,D1,PY1,emergency,Urgent Hospitalization,100,80
E2,2023-03-02T00:00:00Z,2023-03-05T12:00:00Z,P1,D1,PY2,inpatient,Check up,300,pending
E3,2023-04-10T08:00:00Z,,P2,D2,PY1,,Patient-initiated visit,50,0
E4,bad-date,,P2,D2,PY3,outpatient,Check up,10,0
E5,2023-02-02T00:00:00Z,2023-02-01T00:00:00Z,P1,,PY1,wellness,Check up,20,0
"""

CLAIMS = """Id,PATIENTID,PROVIDERID,SERVICEDATE,LASTBILLEDDATEP
C1,P1,D1,2023-03-02T01:00:00Z,2023-03-10T00:00:00Z
C2,P1,D1,2023-03-04T00:00:00Z,
C3,P2,D2,2023-12-31T00:00:00Z,
C4,P3,,2023-05-01T00:00:00Z,
C5,P1,D1,bad-date,
"""

TRANSACTIONS = """CHARGEID,CLAIMID,TYPE,FROMDATE,AMOUNT,PAYMENTS,OUTSTANDING,PROCEDURECODE
T1,C1,charge,2023-03-02T01:00:00Z,100,0,100,007
T2,C1,PAYMENT,2023-03-03T00:00:00Z,,80,20,007
T3,C2,CHARGE,2023-03-04T00:00:00Z,300,0,300,007
T4,C2,TRANSFERIN,,40,0,40,008
T5,C3,CHARGE,2023-12-31T00:00:00Z,50,50,0,
"""

FILES = {
    "payers": PAYERS,
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "claims": CLAIMS,
    "claims_transactions": TRANSACTIONS,
}


def write_extracts(folder: str, changes: dict[str, str] | None = None, skip: tuple[str, ...] = ()) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in {**FILES, **(changes or {})}.items():
        if name in skip:
            continue
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder
