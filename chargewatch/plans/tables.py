"""The reports as jobs over a data folder of Parquet tables.

Each function takes a session and a folder holding ``recharge_log.parquet``,
``province_codes.parquet`` and, for the serving-table jobs,
``failtop_board.parquet``; it returns the report as a DataFrame.  Jobs that
write (serving table, text lines, landing) write to a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewatch.functions.schema import BOARD_KEY, BOARD_SCHEMA, LOG_FIELDS, REPORT_FIELDS
from chargewatch.operators import activity
from chargewatch.operators.board import board_rows
from chargewatch.operators.decode import decode_log
from chargewatch.operators.provinces import province_dimension
from chargewatch.plans import reports
from chargewatch.session import scratch_path
from chargewatch.sinks.files import land, quarantine, read_landed, read_lines, read_table, write_lines
from chargewatch.sinks.serving import ServingTable
from chargewatch.sources.readers import read_board, read_landed_log, read_province_lines, table_path

LOG_TABLE = "recharge_log"
PROVINCE_TABLE = "province_codes"
BOARD_TABLE = "failtop_board"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_log(spark, table_path(data_dir, LOG_TABLE))


def _provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_province_lines(spark, table_path(data_dir, PROVINCE_TABLE))


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_board(spark, table_path(data_dir, BOARD_TABLE))


# ---------------------------------------------------------------- decoding and dimension

def recharge_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line decoded into its text fields, with its first reject reason."""
    return reports.decoded_log(_log(spark, data_dir))


def province_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province list as one name per code; the later line wins."""
    return province_dimension(_provinces(spark, data_dir))


def recharge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid recharge requests with success flag, amount, paid flag and buckets."""
    return reports.requests(_log(spark, data_dir)).select(
        "request_id", "province_code", "day", "minute", "is_success", "amount", "is_paid"
    )


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid recharge request with its province name."""
    named = reports.named_requests(_log(spark, data_dir), _provinces(spark, data_dir))
    return named.select("request_id", "province_code", "province")


# ---------------------------------------------------------------- failure reports

def daily_failure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, successes, failures, failure rate and percent label per (day, province)."""
    return reports.daily_failure_stats(_log(spark, data_dir), _provinces(spark, data_dir))


def top_failing_provinces(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` (day, province) groups with the most failed requests over the whole log."""
    report = reports.top_failing_provinces(_log(spark, data_dir), _provinces(spark, data_dir), k)
    return report.select(*reports.FAILURE_COLUMNS)


def daily_top_failures(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each day's ``k`` provinces with the most failed requests, with rank."""
    report = reports.daily_top_failures(_log(spark, data_dir), _provinces(spark, data_dir), k)
    return report.select(*reports.FAILURE_COLUMNS, "rank")


def top_failures_for_day(spark: SparkSession, data_dir: str, day: str = "20240315", k: int = 3) -> DataFrame:
    """One day's ``k`` provinces with the most failed requests, with rank."""
    report = reports.top_failures_for_day(_log(spark, data_dir), _provinces(spark, data_dir), day, k)
    return report.select(*reports.FAILURE_COLUMNS, "rank")


def hourly_failure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and failure rate per (hour, province)."""
    return reports.hourly_failure_stats(_log(spark, data_dir), _provinces(spark, data_dir))


def province_failure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures, failure rate and active days per province over the whole log."""
    return reports.province_failure_totals(_log(spark, data_dir), _provinces(spark, data_dir))


def failure_result_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per day and result code as written, to see why requests fail."""
    return reports.failure_result_codes(_log(spark, data_dir))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes the list does not resolve, with request and failure counts, to maintain the list."""
    return reports.unknown_province_codes(_log(spark, data_dir), _provinces(spark, data_dir))


# ---------------------------------------------------------------- volume reports

def minute_recharge_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recharges and amount per (minute, province), sorted by province then minute."""
    return reports.minute_recharge_volume(_log(spark, data_dir), _provinces(spark, data_dir))


def hourly_recharge_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recharges and exact amount per (hour, province)."""
    return reports.hourly_recharge_volume(_log(spark, data_dir), _provinces(spark, data_dir))


def daily_recharge_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recharges and exact amount per (day, province)."""
    return reports.daily_recharge_volume(_log(spark, data_dir), _provinces(spark, data_dir))


def daily_province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure figures and paid volume per (day, province) in one row."""
    return reports.daily_province_summary(_log(spark, data_dir), _provinces(spark, data_dir))


def peak_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (minute, province) groups with the largest paid amount, with rank."""
    return reports.peak_minutes(_log(spark, data_dir), _provinces(spark, data_dir), k)


def minute_top_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the province with the most paid recharges."""
    return reports.minute_top_province(_log(spark, data_dir), _provinces(spark, data_dir))


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct request ids per day, to gauge re-sent lines cheaply."""
    return reports.approx_distinct_requests(_log(spark, data_dir))


def phone_recharge_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recharges per day and phone number, to watch the few that recharge very often."""
    return reports.phone_recharge_frequency(_log(spark, data_dir))


def latest_recharge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recharge request with its last reported outcome, so that re-sent lines count once."""
    return reports.latest_recharge_requests(_log(spark, data_dir))


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recharges that repeat amount and phone number within a minute, for refund review."""
    return reports.suspected_double_charges(_log(spark, data_dir))


def recharge_attempt_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts of one phone number in quick succession, to see where customers give up."""
    return reports.recharge_attempt_sessions(_log(spark, data_dir))


def failed_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many failed requests a later success for the same phone number made good."""
    return reports.failed_request_recovery(_log(spark, data_dir), _provinces(spark, data_dir))


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a province failed far more often than usual, as an outage alert."""
    return reports.failure_spikes(_log(spark, data_dir), _provinces(spark, data_dir))


def weekly_recharge_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a week's new numbers recharge again in later weeks, to see whether customers stay."""
    return reports.weekly_recharge_retention(_log(spark, data_dir))


def active_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers recharged in the last 1, 7 and 30 days, from stored daily summaries."""
    path = scratch_path(spark, "daily-phones")
    activity.write_daily_phones(reports.paid_recharges(_log(spark, data_dir)), path)
    return activity.active_phones(activity.read_daily_phones(spark, path))


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of numbers that pay for each other, to find households and resellers."""
    return reports.payer_groups(_log(spark, data_dir))


# ---------------------------------------------------------------- latency

def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds from request start to notify time for every line that is a JSON object."""
    return reports.request_latency(_log(spark, data_dir), _provinces(spark, data_dir))


def latency_by_day_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean latency per (day, province)."""
    return reports.latency_by_day_province(_log(spark, data_dir), _provinces(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, p95 and p99 latency per province."""
    return reports.latency_quantiles(_log(spark, data_dir), _provinces(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 latency per province from mergeable sketches."""
    return reports.latency_quantiles_approx(_log(spark, data_dir), _provinces(spark, data_dir))


# ---------------------------------------------------------------- quality

def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per arrival day and reason, to watch collector health."""
    return reports.reject_reason_counts(_log(spark, data_dir))


def daily_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per arrival day and service name as written, to watch the service mix."""
    return reports.daily_service_counts(_log(spark, data_dir))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines land after their request, per request day, to size watermarks."""
    return reports.arrival_lag_by_day(_log(spark, data_dir))


def repeated_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids on several request rows, with how many distinct line texts they carry."""
    return reports.repeated_request_ids(_log(spark, data_dir))


# ---------------------------------------------------------------- outputs

def recharge_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log: valid lines by day, rejects in quarantine; returns the landed table."""
    root = scratch_path(spark, "landing")
    land(decode_log(_log(spark, data_dir), LOG_FIELDS), root)
    return read_landed(spark, root)


def recharge_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it."""
    path = scratch_path(spark, "quarantine")
    quarantine(decode_log(_log(spark, data_dir), REPORT_FIELDS), path)
    return read_table(spark, path)


def failure_report_lines(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The top failing provinces report written as console lines; the lines read back."""
    report = reports.top_failing_provinces(_log(spark, data_dir), _provinces(spark, data_dir), k)
    path = scratch_path(spark, "failure-report-lines")
    write_lines(reports.failure_report_lines(report), path)
    return read_lines(spark, path)


def minute_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-minute volume report written as console lines; the lines read back."""
    report = reports.minute_recharge_volume(_log(spark, data_dir), _provinces(spark, data_dir))
    path = scratch_path(spark, "minute-report-lines")
    write_lines(reports.minute_report_lines(report), path)
    return read_lines(spark, path)


def _seeded_board(spark: SparkSession, data_dir: str) -> ServingTable:
    table = ServingTable(spark, scratch_path(spark, "failure-board"), BOARD_SCHEMA)
    table.commit(_board(spark, data_dir))
    return table


def failure_board_upsert(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The serving table after upserting the top failing provinces into its prior state."""
    table = _seeded_board(spark, data_dir)
    report = reports.top_failing_provinces(_log(spark, data_dir), _provinces(spark, data_dir), k)
    table.upsert(board_rows(report), BOARD_KEY)
    return table.read()


def daily_failure_board_upsert(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The serving table after upserting every day's top ``k`` into its prior state.

    All days' rows are merged in one commit; their keys differ by day, so the
    result equals upserting the days one after another, and each day's rows
    become visible together.
    """
    table = _seeded_board(spark, data_dir)
    daily = reports.daily_top_failures(_log(spark, data_dir), _provinces(spark, data_dir), k)
    table.upsert(board_rows(daily), BOARD_KEY)
    return table.read()


def failure_board_stale_rows(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Board rows of days the log covers that today's daily top ``k`` no longer supports."""
    daily = reports.daily_top_failures(_log(spark, data_dir), _provinces(spark, data_dir), k)
    return reports.stale_board_rows(_board(spark, data_dir), daily)
