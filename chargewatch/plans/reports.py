"""The recharge reports, composed from the operators.

Each function takes the landed log lines (``source_file, line_no,
received_at, line``), and where needed the province list lines (``line_no,
line``) or the serving table, and returns a lazy DataFrame.  Parameters such
as ``k`` and the day are plain arguments.

The reports built from recharge requests alone (failures, volumes, rankings,
result codes, unknown codes, distinct request ids) also accept the landed
table that :func:`chargewatch.sinks.land` writes: records already decoded,
stored by column and partitioned by day.  They then read only the fields
they use, skip the JSON parse, and a one-day report reads one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.expressions import console_line, money, sql_rate_text
from chargewatch.functions.schema import DAY_LEN, HOUR_LEN, LOG_FIELDS, MINUTE_LEN, REPORT_FIELDS
from chargewatch.operators import activity, aggregates, board, latency, payers, phones, quality, ranking
from chargewatch.operators.decode import (
    decode_log,
    landed_records,
    lines_that_may_contain,
    rejected_lines,
    request_lines,
)
from chargewatch.operators.provinces import attach_province, province_dimension, unresolved_codes
from chargewatch.operators.requests import recharge_requests

# Ranking of failure groups: most failures first, then earlier day, then
# province by code point.  A total order, so ties resolve the same everywhere.
def failure_order():
    return (F.desc("fail_count"), F.asc("day"), F.asc("province"))


def day_rank_order():
    return (F.desc("fail_count"), F.asc("province"))


FAILURE_COLUMNS = ("day", "province", "fail_count", "fail_rate")
DECODE_COLUMNS = (
    "source_file",
    "line_no",
    "serviceName",
    "bussinessRst",
    "chargefee",
    "provinceCode",
    "requestId",
    "receiveNotifyTime",
    "logOutTime",
    "orderId",
    "phoneno",
    "payPhoneNo",
    "retMsg",
    "reject_reason",
)


# ---------------------------------------------------------------- preparation

def decoded_log(log: DataFrame, min_request_id_len: int = DAY_LEN) -> DataFrame:
    """Every line with all 21 fields and its first reject reason."""
    return decode_log(log, LOG_FIELDS, min_request_id_len).select(*DECODE_COLUMNS)


def rejects(log: DataFrame) -> DataFrame:
    """Lines the failure and volume reports cannot use, with the raw text and reason."""
    decoded = decode_log(log, REPORT_FIELDS, DAY_LEN)
    return rejected_lines(decoded).select("source_file", "line_no", "received_at", "line", "reject_reason")


def is_landed_table(log: DataFrame) -> bool:
    """True for the landed table of decoded records, false for raw log lines."""
    return "line" not in log.columns and "serviceName" in log.columns


def requests(log: DataFrame, min_request_id_len: int = DAY_LEN) -> DataFrame:
    """Valid recharge requests with flags, amount and time buckets.

    From raw lines, lines of other services are dropped from the raw text
    before the parse; from the landed table, nothing is parsed.
    """
    if is_landed_table(log):
        return recharge_requests(landed_records(log, min_request_id_len))
    return recharge_requests(decode_log(request_lines(log), REPORT_FIELDS, min_request_id_len))


def named_requests(log: DataFrame, province_lines: DataFrame, min_request_id_len: int = DAY_LEN) -> DataFrame:
    """Valid recharge requests with the looked-up ``province`` name."""
    return attach_province(requests(log, min_request_id_len), province_dimension(province_lines))


def _decoded_requests(log: DataFrame, *more_fields: str) -> DataFrame:
    """Decoded lines that may be recharge requests, with the phone number."""
    if is_landed_table(log):
        return landed_records(log)
    return decode_log(request_lines(log), (*REPORT_FIELDS, "phoneno", *more_fields))


def phone_recharge_frequency(log: DataFrame) -> DataFrame:
    """Paid recharges per day and recharged phone number, as written.

    Counts are combined before the shuffle, so a number that recharges very
    often sends one row per task.
    """
    rows = recharge_requests(_decoded_requests(log))
    return rows.where("is_paid").groupBy("day", "phoneno").agg(F.count(F.lit(1)).alias("recharge_count"))


# ---------------------------------------------------------------- requests of a phone number

def latest_recharge_requests(log: DataFrame) -> DataFrame:
    """One row per recharge request with its last reported outcome and its number of lines."""
    return phones.latest_requests(_decoded_requests(log))


def suspected_double_charges(log: DataFrame) -> DataFrame:
    """Paid recharges that repeat a number's last one, of the same amount, within a minute."""
    return phones.double_charges(latest_recharge_requests(log))


def recharge_attempt_sessions(log: DataFrame) -> DataFrame:
    """Attempts of a number with at most ten minutes between them, and whether the last one failed."""
    return phones.attempt_sessions(latest_recharge_requests(log))


def failed_request_recovery(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Per day and province, failed requests and those that a success followed within the hour."""
    named = attach_province(recharge_requests(_decoded_requests(log)), province_dimension(province_lines))
    return phones.recovered_failures(named)


def paid_recharges(log: DataFrame) -> DataFrame:
    """Successful recharges with a fee, as input for the reports on active numbers."""
    return recharge_requests(_decoded_requests(log)).where("is_paid")


def weekly_recharge_retention(log: DataFrame) -> DataFrame:
    """Of the numbers that first recharged in a week, how many did so again in each later week."""
    return activity.weekly_retention(paid_recharges(log))


def payer_groups(log: DataFrame) -> DataFrame:
    """Numbers linked by paying for each other's recharges, with their group and its size."""
    return payers.linked_groups(payers.payer_links(_decoded_requests(log, "payPhoneNo")))


# ---------------------------------------------------------------- failure reports

def daily_failure_stats(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Requests, successes, failures and rate for every (day, province) group."""
    named = named_requests(log, province_lines, DAY_LEN)
    return aggregates.failure_stats(named, ["day", "province"]).select(
        "day", "province", "requests", "successes", "fail_count", "fail_rate", "fail_percent"
    )


def top_failing_provinces(log: DataFrame, province_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` (day, province) groups with the most failures over all days together.

    Ranked by count, not rate; ties go to the earlier day, then the province.
    Carries ``fail_percent`` for the serving table beside the report columns.
    """
    stats = daily_failure_stats(log, province_lines)
    return ranking.top_k(stats, k, failure_order()).select(*FAILURE_COLUMNS, "fail_percent")


def daily_top_failures(log: DataFrame, province_lines: DataFrame, k: int = 3) -> DataFrame:
    """For each day, the ``k`` provinces with the most failures, numbered by ``rank``."""
    stats = daily_failure_stats(log, province_lines)
    ranked = ranking.top_k_per_group(stats, ["day"], k, day_rank_order())
    return ranked.select(*FAILURE_COLUMNS, F.col("rank").cast("int"), "fail_percent")


def top_failures_for_day(log: DataFrame, province_lines: DataFrame, day: str, k: int = 3) -> DataFrame:
    """The ``k`` provinces with the most failures on one day (text match of the day).

    Lines that cannot carry the day are dropped from the raw text before the
    JSON parse (from the landed table, only the day's partition is read), and
    the exact day predicate is applied right after decoding, before any
    shuffle.
    """
    if is_landed_table(log):
        candidates = log.where(F.col("day") == F.lit(day))
    else:
        candidates = lines_that_may_contain(log, day)
    named = named_requests(candidates, province_lines, DAY_LEN).where(F.col("day") == F.lit(day))
    stats = aggregates.failure_stats(named, ["day", "province"])
    ranked = ranking.top_k_per_group(stats, ["day"], k, day_rank_order())
    return ranked.select(*FAILURE_COLUMNS, F.col("rank").cast("int"), "fail_percent")


def hourly_failure_stats(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Requests, failures and rate per (hour, province); ids need 10 characters."""
    named = named_requests(log, province_lines, HOUR_LEN)
    return aggregates.failure_stats(named, ["hour", "province"]).select(
        "hour", "province", "requests", "fail_count", "fail_rate"
    )


def failure_spikes(log: DataFrame, province_lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours in which a province failed far more often than its own rate lets expect."""
    return aggregates.unusual_failures(hourly_failure_stats(log, province_lines), threshold)


def province_failure_totals(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Requests, failures, rate and number of active days per province over the whole log."""
    named = named_requests(log, province_lines, DAY_LEN)
    totals = named.groupBy("province").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("is_success")).alias("fail_count"),
        F.count_distinct("day").alias("days"),
    )
    return totals.selectExpr(
        "province", "requests", "fail_count", f"{sql_rate_text('fail_count', 'requests')} AS fail_rate", "days"
    )


def failure_result_codes(log: DataFrame) -> DataFrame:
    """Failed requests per day and result code as written."""
    return quality.failure_result_codes(requests(log, DAY_LEN)).select("day", "result_code", "fail_count")


def unknown_province_codes(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Codes in valid requests that the province list does not resolve, with counts."""
    unresolved = unresolved_codes(requests(log, DAY_LEN), province_dimension(province_lines))
    return quality.unknown_code_counts(unresolved).select(
        "province_code", "requests", "fail_count", "first_day", "last_day"
    )


# ---------------------------------------------------------------- volume reports

def _volume(log, province_lines, bucket: str, min_len: int, as_text: bool) -> DataFrame:
    named = named_requests(log, province_lines, min_len)
    volume = aggregates.recharge_volume(named, [bucket, "province"])
    return aggregates.amount_columns(volume, as_text).select(bucket, "province", "recharge_count", "recharge_amount")


def minute_recharge_volume(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Paid recharges and amount text per (minute, province), sorted by province then minute."""
    return _volume(log, province_lines, "minute", MINUTE_LEN, as_text=True).orderBy("province", "minute")


def hourly_recharge_volume(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Paid recharges and amount per (hour, province)."""
    return _volume(log, province_lines, "hour", HOUR_LEN, as_text=False)


def daily_recharge_volume(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Paid recharges and amount per (day, province)."""
    return _volume(log, province_lines, "day", DAY_LEN, as_text=False)


def daily_province_summary(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Failure figures and paid volume per (day, province) from one aggregation."""
    named = named_requests(log, province_lines, DAY_LEN)
    measures = aggregates.with_failure_figures(aggregates.request_measures(named, ["day", "province"]))
    return measures.select(
        "day",
        "province",
        "requests",
        "successes",
        "fail_count",
        "fail_rate",
        "recharge_count",
        money("amount_sum").alias("recharge_amount"),
    )


def peak_minutes(log: DataFrame, province_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (minute, province) groups with the largest exact paid amount, with rank."""
    named = named_requests(log, province_lines, MINUTE_LEN)
    volume = aggregates.recharge_volume(named, ["minute", "province"])
    order = (F.desc("amount_sum"), F.desc("recharge_count"), F.asc("minute"), F.asc("province"))
    best = ranking.top_k(volume, k, order)
    # At most k rows remain, so numbering them in one partition is cheap.
    ranked = ranking.top_k_per_group(best.withColumn("_all", F.lit(0)), ["_all"], k, order)
    return ranked.select(
        "minute", "province", "recharge_count", money("amount_sum").alias("recharge_amount"), F.col("rank").cast("int")
    )


def minute_top_province(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Per minute, the province with the most paid recharges (then larger amount, then name)."""
    named = named_requests(log, province_lines, MINUTE_LEN)
    volume = aggregates.recharge_volume(named, ["minute", "province"]).where(F.col("recharge_count") >= 1)
    order = (F.desc("recharge_count"), F.desc("amount_sum"), F.asc("province"))
    best = ranking.top_k_per_group(volume, ["minute"], 1, order)
    return best.select("minute", "province", "recharge_count", money("amount_sum").alias("recharge_amount"))


def approx_distinct_requests(log: DataFrame) -> DataFrame:
    """Rows and estimated distinct request ids per day."""
    return quality.approx_distinct_requests(requests(log, DAY_LEN))


# ---------------------------------------------------------------- console lines

def failure_report_lines(report: DataFrame) -> DataFrame:
    """``(day,province,fail_count,fail_rate)`` lines in report order."""
    return report.orderBy(*failure_order()).select(
        console_line("day", "province", "fail_count", "fail_rate").alias("line")
    )


def minute_report_lines(report: DataFrame) -> DataFrame:
    """``(minute,province,recharge_count,recharge_amount)`` lines in report order."""
    return report.orderBy("province", "minute").select(
        console_line("minute", "province", "recharge_count", "recharge_amount").alias("line")
    )


# ---------------------------------------------------------------- latency

def request_latency(log: DataFrame, province_lines: DataFrame, end_field: str = "receiveNotifyTime") -> DataFrame:
    """Latency of every line that is a JSON object, with day and province name."""
    decoded = decode_log(log, (*REPORT_FIELDS, end_field), DAY_LEN)
    named = attach_province(latency.request_latency(decoded, end_field), province_dimension(province_lines))
    return named.select("request_id", "day", "province", "latency_ms")


def latency_by_day_province(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Count, min, max and mean latency per (day, province)."""
    rows = request_latency(log, province_lines).where(F.col("day").isNotNull())
    return latency.latency_stats(rows, ["day", "province"])


def latency_quantiles(log: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Exact nearest-rank median, p95 and p99 latency per province."""
    return latency.exact_quantiles(request_latency(log, province_lines), "province", "latency_ms")


def latency_quantiles_approx(log: DataFrame, province_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p95 and p99 latency per province (rank error ``n / accuracy``)."""
    return latency.approx_quantiles(request_latency(log, province_lines), "province", "latency_ms", accuracy=accuracy)


# ---------------------------------------------------------------- quality

def reject_reason_counts(log: DataFrame) -> DataFrame:
    """Rejected rows per arrival day and reason."""
    return quality.reject_reason_counts(rejects(log))


def daily_service_counts(log: DataFrame) -> DataFrame:
    """Lines per arrival day and service name as written."""
    return quality.daily_service_counts(decode_log(log, REPORT_FIELDS, DAY_LEN))


def arrival_lag_by_day(log: DataFrame) -> DataFrame:
    """Lines per request day and how many landed more than a minute, hour or day late."""
    return quality.arrival_lag_by_day(decode_log(log, REPORT_FIELDS, DAY_LEN))


def repeated_request_ids(log: DataFrame) -> DataFrame:
    """Request ids on more than one recharge request row (valid or not)."""
    return quality.repeated_request_ids(decode_log(request_lines(log), REPORT_FIELDS, DAY_LEN))


# ---------------------------------------------------------------- serving table

def board_after_upsert(prior: DataFrame, report: DataFrame) -> DataFrame:
    """The serving table after upserting a failure report into ``prior``."""
    return board.upsert(prior, board.board_rows(report))


def stale_board_rows(prior: DataFrame, daily_top: DataFrame) -> DataFrame:
    """Board rows of covered days that the current daily ranking no longer supports."""
    return board.stale_rows(prior, daily_top)
