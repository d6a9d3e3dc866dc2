"""Recharge requests: the valid ``sendRechargeReq`` lines with their measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.expressions import (
    AMOUNT_TYPE,
    sql_fee_amount,
    sql_is_not_zero,
    sql_is_request,
    sql_is_success,
    sql_prefix_bucket,
)
from chargewatch.functions.schema import DAY_LEN, HOUR_LEN, MINUTE_LEN


def recharge_requests(decoded: DataFrame) -> DataFrame:
    """Valid recharge requests with flags, amount and time buckets.

    Input is the output of :func:`decode_log`.  Output columns:

    * ``request_id``, ``province_code``, ``result_code`` - text as written
    * ``phoneno`` - the recharged number as written, null if it was not decoded
    * ``day``, ``hour``, ``minute`` - first 8, 10 and 12 characters of the
      request id, null when it is shorter (no calendar check)
    * ``is_success`` - result code exactly ``0000``
    * ``amount`` - the fee of a successful request as an exact decimal, else
      0; a failed request's fee is never read; null for 10**26 or more
    * ``is_paid`` - a success whose fee is not zero (negative fees count, ``-0`` does not)
    """
    success = sql_is_success("bussinessRst")
    amount = f"CAST(CASE WHEN {success} THEN {sql_fee_amount('chargefee')} ELSE 0 END AS {AMOUNT_TYPE})"
    valid = decoded.where(F.expr(f"reject_reason IS NULL AND {sql_is_request('serviceName')}"))
    return valid.selectExpr(
        "requestId AS request_id",
        "provinceCode AS province_code",
        "bussinessRst AS result_code",
        "phoneno" if "phoneno" in decoded.columns else "CAST(NULL AS STRING) AS phoneno",
        f"{sql_prefix_bucket('requestId', DAY_LEN)} AS day",
        f"{sql_prefix_bucket('requestId', HOUR_LEN)} AS hour",
        f"{sql_prefix_bucket('requestId', MINUTE_LEN)} AS minute",
        f"{success} AS is_success",
        f"{amount} AS amount",
        f"{success} AND {sql_is_not_zero('chargefee')} AS is_paid",
    )
