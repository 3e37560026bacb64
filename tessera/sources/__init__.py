"""Sources: declared-schema readers for the input and state tables."""

from tessera.sources.tables import empty_frame, load, read_table, table_path

__all__ = ["empty_frame", "load", "read_table", "table_path"]
