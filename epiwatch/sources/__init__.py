"""Declared schemas, table readers, file exports and tables stored by batches."""

from epiwatch.sources.batches import read_batches, write_batch
from epiwatch.sources.catalog import (
    SchemaMismatch,
    check_schema,
    read_source,
    read_sources,
    read_table,
    source_path,
)
from epiwatch.sources.csv_headers import CSV_HEADERS
from epiwatch.sources.files import scan_csv, write_csv, write_parquet
from epiwatch.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS

__all__ = [
    "CSV_HEADERS",
    "SOURCE_NAMES",
    "SOURCE_SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "read_batches",
    "read_source",
    "read_sources",
    "read_table",
    "scan_csv",
    "source_path",
    "write_batch",
    "write_csv",
    "write_parquet",
]
