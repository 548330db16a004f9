"""Readers and writers: Parquet tables by name, SQL over named tables, and a
store whose table changes become visible together."""

from ledgerlens.sources.tables import read_query, read_table, read_tables, table_path, written
from ledgerlens.sources.store import TableStore

__all__ = ["TableStore", "read_query", "read_table", "read_tables", "table_path", "written"]
