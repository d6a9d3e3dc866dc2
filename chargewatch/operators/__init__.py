"""DataFrame-to-DataFrame building blocks of the recharge reports."""

from chargewatch.operators.aggregates import (
    amount_columns,
    failure_stats,
    recharge_volume,
    request_measures,
    with_failure_figures,
)
from chargewatch.operators.decode import (
    decode_log,
    landed_records,
    lines_that_may_contain,
    rejected_lines,
    request_lines,
    require_valid,
    valid_lines,
)
from chargewatch.operators.provinces import attach_province, province_dimension, unresolved_codes
from chargewatch.operators.requests import recharge_requests

__all__ = [
    "amount_columns",
    "attach_province",
    "decode_log",
    "landed_records",
    "lines_that_may_contain",
    "failure_stats",
    "province_dimension",
    "recharge_requests",
    "recharge_volume",
    "rejected_lines",
    "request_lines",
    "request_measures",
    "require_valid",
    "unresolved_codes",
    "valid_lines",
    "with_failure_figures",
]
