"""Table sources: raw Parquet tables and object-store options."""

from martsmith.sources.s3 import apply_s3_options, s3_options
from martsmith.sources.tables import (
    DECLARED_SCHEMAS,
    RAW_LINEITEM_FILE_SCHEMA,
    RAW_TABLES,
    RawTables,
    read_table,
    table_path,
)

__all__ = [
    "DECLARED_SCHEMAS",
    "RAW_LINEITEM_FILE_SCHEMA",
    "RAW_TABLES",
    "RawTables",
    "apply_s3_options",
    "read_table",
    "s3_options",
    "table_path",
]
