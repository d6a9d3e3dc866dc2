"""Readers for the log, the province list and the serving table."""

from chargewatch.sources.readers import (
    number_lines,
    numbered_text_lines,
    read_board,
    read_landed_log,
    read_log_text,
    read_province_lines,
    read_province_text,
    read_text_stream,
    table_path,
)

__all__ = [
    "number_lines",
    "numbered_text_lines",
    "read_board",
    "read_landed_log",
    "read_log_text",
    "read_province_lines",
    "read_province_text",
    "read_text_stream",
    "table_path",
]
