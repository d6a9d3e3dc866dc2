"""Outputs: the serving table, DB-API upserts, text lines and the landed log."""

from chargewatch.sinks.dbapi import upsert_partitions, upsert_statement
from chargewatch.sinks.files import land, read_landed, read_lines, read_quarantine, write_lines
from chargewatch.sinks.merging import landed_files, merge_landed

__all__ = [
    "land",
    "landed_files",
    "merge_landed",
    "read_landed",
    "read_lines",
    "read_quarantine",
    "upsert_partitions",
    "upsert_statement",
    "write_lines",
]
