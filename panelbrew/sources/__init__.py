"""Table sources and sinks: declared schemas, validated reads, idempotent writes."""

from panelbrew.sources.schemas import SCHEMAS, STAGING_TABLES
from panelbrew.sources.tables import (
    SchemaMismatchError,
    StagingTables,
    load_staging,
    read_table,
    run_query,
    sales_extract,
)

__all__ = [
    "SCHEMAS", "STAGING_TABLES", "SchemaMismatchError", "StagingTables", "load_staging",
    "read_table", "run_query", "sales_extract",
]
