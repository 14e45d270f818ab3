"""Readers and writers: JSON lines, multi-line CSV, catalog tables, program files."""

from ragweave.sources.files import (
    scan_csv_multiline,
    scan_jsonl,
    write_csv,
    write_jsonl,
)
from ragweave.sources.programs import read_programs, write_programs
from ragweave.sources.tables import scan_table, write_table

__all__ = [
    "scan_csv_multiline",
    "scan_jsonl",
    "write_csv",
    "write_jsonl",
    "read_programs",
    "write_programs",
    "scan_table",
    "write_table",
]
