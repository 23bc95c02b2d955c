"""Readers, writers and catalog helpers."""

from tabula.sources.tables import (
    create_database,
    create_table,
    create_view,
    csv_scan,
    csv_sink,
    date_range,
    file_manifest,
    generate_sales,
    insert_rows,
    read_table,
    write_table,
)

__all__ = [
    "create_database",
    "create_table",
    "create_view",
    "csv_scan",
    "csv_sink",
    "date_range",
    "file_manifest",
    "generate_sales",
    "insert_rows",
    "read_table",
    "write_table",
]
