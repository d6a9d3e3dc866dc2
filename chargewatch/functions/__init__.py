"""Column expressions and schemas of the recharge log."""

from chargewatch.functions.expressions import (
    compact_instant,
    console_line,
    elapsed_ms,
    is_request,
    is_success,
    money,
    money_text,
    utc_date,
)
from chargewatch.functions.schema import (
    LOG_FIELDS,
    REJECT_REASONS,
    REPORT_FIELDS,
    UNKNOWN_PROVINCE,
    wrapped_log_schema,
)

__all__ = [
    "LOG_FIELDS",
    "REJECT_REASONS",
    "REPORT_FIELDS",
    "UNKNOWN_PROVINCE",
    "compact_instant",
    "console_line",
    "elapsed_ms",
    "is_request",
    "is_success",
    "wrapped_log_schema",
    "money",
    "money_text",
    "utc_date",
]
