"""claimlake: healthcare billing analytics on Apache Spark.

Raw patient, payer, encounter, claim and ledger extracts are loaded into a
text-only bronze layer, cleaned into validated silver dimension and fact
tables, and aggregated into gold marts.  Around that core sit load-test
copies, stored table layouts for the tuning workload, analytical reports,
streaming ingest and incremental refreshes.  Everything is expressed with
the DataFrame API so Catalyst plans it and the cluster executes it.
"""

DEFAULT_AS_OF = "2025-01-01 00:00:00"
DEFAULT_LOADER = "claimlake"

__all__ = ["DEFAULT_AS_OF", "DEFAULT_LOADER"]
