"""Readers of landed tables and files, and writers of stored tables."""

from arealens.sources.tables import read_table, read_table_or_empty, table_glob, table_path, union_batches

__all__ = ["read_table", "read_table_or_empty", "table_glob", "table_path", "union_batches"]
