"""Readers and writers at the edges: raw sources, layered tables, CSV exports."""

from ordermart.sources.raw import BRONZE_NAMES, RAW_SCHEMAS, RawTables, csv_scan, read_raw
from ordermart.sources.tables import (
    AUDIT_COLUMN,
    SchemaChangeRefused,
    SelfOverwriteRefused,
    Warehouse,
    drop_audit_column,
    row_counts,
    shared_root,
    stamp_ingestion,
    table_overwrite,
    table_overwrite_schema,
    table_scan,
)
from ordermart.sources.export import csv_export, csv_export_file

__all__ = [
    "AUDIT_COLUMN",
    "BRONZE_NAMES",
    "RAW_SCHEMAS",
    "RawTables",
    "SchemaChangeRefused",
    "SelfOverwriteRefused",
    "Warehouse",
    "csv_export",
    "csv_export_file",
    "csv_scan",
    "drop_audit_column",
    "read_raw",
    "row_counts",
    "shared_root",
    "stamp_ingestion",
    "table_overwrite",
    "table_overwrite_schema",
    "table_scan",
]
