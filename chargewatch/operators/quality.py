"""Data-quality views of the log: rejects, repeats, unknown codes, result codes, service mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.expressions import compact_instant, is_request, is_success, utc_date
from chargewatch.operators.decode import IS_OBJECT


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per arrival day (UTC date of ``received_at``) and reason."""
    return rejects.groupBy(utc_date("received_at").alias("received_day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def daily_service_counts(decoded: DataFrame) -> DataFrame:
    """Lines per arrival day and service name exactly as written (objects with a service only)."""
    return (
        decoded.where(F.col(IS_OBJECT) & F.col("serviceName").isNotNull())
        .groupBy(utc_date("received_at").alias("received_day"), F.col("serviceName").alias("service_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def repeated_request_ids(decoded: DataFrame) -> DataFrame:
    """Request ids on two or more recharge request rows, valid or not.

    Two aggregation steps: first per request id and 256-bit digest of the
    line, so verbatim copies collapse map-side and no text is sent, then per request id, where the number of
    first-step groups is the number of distinct line texts.
    """
    requests = decoded.where(
        F.col(IS_OBJECT) & F.coalesce(is_request("serviceName"), F.lit(False)) & F.col("requestId").isNotNull()
    )
    per_text = requests.groupBy(F.col("requestId").alias("request_id"), F.unhex(F.sha2("line", 256)).alias("text")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        per_text.groupBy("request_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .where(F.col("rows") >= 2)
    )


def failure_result_codes(requests: DataFrame) -> DataFrame:
    """Failed requests per day and result code exactly as written."""
    return (
        requests.where(~F.col("is_success"))
        .groupBy("day", F.col("result_code"))
        .agg(F.count(F.lit(1)).alias("fail_count"))
    )


def unknown_code_counts(unresolved: DataFrame) -> DataFrame:
    """Per unresolved code as written (null and '' apart): requests, failures, first and last day."""
    return unresolved.groupBy("province_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~is_success("result_code")).alias("fail_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def approx_distinct_requests(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct request ids per day.

    HyperLogLog++ sketches merge across tasks; with a relative standard
    deviation of 1% the estimate is well inside 5% of the exact count, and it
    is capped at the row count it can never exceed.
    """
    agg = requests.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("request_id", rsd).alias("_estimate"),
    )
    return agg.select("day", "requests", F.least("_estimate", "requests").alias("distinct_requests"))


# Lateness thresholds of the arrival-lag report, in milliseconds.
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def arrival_lag_by_day(decoded: DataFrame) -> DataFrame:
    """How long after the request start each line landed, per request day.

    Lines that are JSON objects whose request id starts with a real
    ``yyyyMMddHHmmssSSS`` instant count; the lag is ``received_at`` minus that
    start.  Per day: lines, the largest lag, and how many landed more than a
    minute, an hour and a day late.  A streaming job's watermark delay must
    exceed the lag of the lines it should still count.
    """
    start = compact_instant(F.substring("requestId", 1, 17))
    lag = (F.unix_millis(F.col("received_at")) - F.unix_millis(start)).alias("lag_ms")
    lags = decoded.where(F.col(IS_OBJECT)).select(F.substring("requestId", 1, 8).alias("day"), lag)
    return (
        lags.where(F.col("lag_ms").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") > MINUTE_MS).alias("late_minute"),
            F.count_if(F.col("lag_ms") > HOUR_MS).alias("late_hour"),
            F.count_if(F.col("lag_ms") > DAY_MS).alias("late_day"),
        )
    )
