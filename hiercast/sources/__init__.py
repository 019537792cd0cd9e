"""Readers and writers with explicit schemas."""

from hiercast.sources.schemas import SCHEMAS
from hiercast.sources.tables import (
    load_csv,
    read_csv,
    read_table,
    write_csv,
    write_table,
)

__all__ = ["SCHEMAS", "load_csv", "read_csv", "read_table", "write_csv", "write_table"]
