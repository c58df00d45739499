"""Source tables: declared schemas, reading, staging and key checks."""

from .loader import (
    Tables, load_tables, normalise_code, read_staged, read_table, stage_table, table_path, write_staged,
)
from .schemas import CODE_COLUMNS, DEDUPLICATED, KEYS, SCHEMAS, TABLES

__all__ = [
    "CODE_COLUMNS", "DEDUPLICATED", "KEYS", "SCHEMAS", "TABLES", "Tables",
    "load_tables", "normalise_code", "read_staged", "read_table", "stage_table", "table_path",
    "write_staged",
]
