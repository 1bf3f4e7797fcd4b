"""Raw extracts, bronze shaping and layered table storage."""

from claimlake.sources.bronze import SOURCE_ORDER, SOURCES, RawSource, bronze_table, shape_bronze
from claimlake.sources.lake import Lake
from claimlake.sources.raw import (
    add_lineage,
    as_text,
    normalize_columns,
    project_columns,
    read_csv_inferred,
    read_csv_raw,
    read_raw,
    rename_columns,
)

__all__ = [
    "SOURCE_ORDER",
    "SOURCES",
    "Lake",
    "RawSource",
    "add_lineage",
    "as_text",
    "bronze_table",
    "normalize_columns",
    "project_columns",
    "read_csv_inferred",
    "read_csv_raw",
    "read_raw",
    "rename_columns",
    "shape_bronze",
]
