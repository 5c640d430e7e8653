"""Declared schemas, readers, ingest jobs and writers."""

from .tables import SCHEMAS, TABLES, Inputs, load_inputs, read_table

__all__ = ["SCHEMAS", "TABLES", "Inputs", "load_inputs", "read_table"]
