"""Readers: typed table scans (files or JDBC), bound-parameter scans and table sets."""

from parcelpoint.sources.jdbc import jdbc_append, jdbc_scan
from parcelpoint.sources.tables import (
    TableSet,
    load_tables,
    parameterized_scan,
    read_table,
    typed_scan,
)

__all__ = ["TableSet", "jdbc_append", "jdbc_scan", "load_tables", "parameterized_scan", "read_table", "typed_scan"]
