"""Readers and writers: Parquet and CSV tables in, tables and JSON documents out."""

from scorelens.sources.sinks import publish_rows, write_band_document
from scorelens.sources.tables import (
    load_table,
    read_ordered_csv,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "load_table",
    "publish_rows",
    "read_ordered_csv",
    "read_table",
    "stream_table",
    "table_path",
    "write_band_document",
]
