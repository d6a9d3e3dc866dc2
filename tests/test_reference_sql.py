"""Every batch report equals its reference SQL, run in DuckDB, on several datasets."""

from __future__ import annotations

import pytest

from chargewatch.plans import reference_sql as sql
from chargewatch.plans import tables
from tests.conftest import data_dir, duckdb_rows, rows_of

CASES = {
    "recharge_log_decode": (tables.recharge_log_decode, sql.RECHARGE_LOG_DECODE_SQL),
    "recharge_log_rejects": (tables.recharge_log_rejects, sql.RECHARGE_LOG_REJECTS_SQL),
    "recharge_log_landing": (tables.recharge_log_landing, sql.RECHARGE_LOG_LANDING_SQL),
    "province_dimension_load": (tables.province_dimension_load, sql.PROVINCE_DIMENSION_SQL),
    "recharge_requests": (tables.recharge_requests, sql.RECHARGE_REQUESTS_SQL),
    "province_lookup": (tables.province_lookup, sql.PROVINCE_LOOKUP_SQL),
    "daily_failure_stats": (tables.daily_failure_stats, sql.DAILY_FAILURE_STATS_SQL),
    "top_failing_provinces": (tables.top_failing_provinces, sql.TOP_FAILING_PROVINCES_SQL),
    "daily_top_failures": (tables.daily_top_failures, sql.DAILY_TOP_FAILURES_SQL),
    "top_failures_for_day": (tables.top_failures_for_day, sql.TOP_FAILURES_FOR_DAY_SQL),
    "failure_report_lines": (tables.failure_report_lines, sql.FAILURE_REPORT_LINES_SQL),
    "failure_board_upsert": (tables.failure_board_upsert, sql.FAILURE_BOARD_UPSERT_SQL),
    "daily_failure_board_upsert": (tables.daily_failure_board_upsert, sql.DAILY_FAILURE_BOARD_UPSERT_SQL),
    "failure_board_stale_rows": (tables.failure_board_stale_rows, sql.FAILURE_BOARD_STALE_ROWS_SQL),
    "hourly_failure_stats": (tables.hourly_failure_stats, sql.HOURLY_FAILURE_STATS_SQL),
    "province_failure_totals": (tables.province_failure_totals, sql.PROVINCE_FAILURE_TOTALS_SQL),
    "failure_result_codes": (tables.failure_result_codes, sql.FAILURE_RESULT_CODES_SQL),
    "unknown_province_codes": (tables.unknown_province_codes, sql.UNKNOWN_PROVINCE_CODES_SQL),
    "minute_recharge_volume": (tables.minute_recharge_volume, sql.MINUTE_RECHARGE_VOLUME_SQL),
    "hourly_recharge_volume": (tables.hourly_recharge_volume, sql.HOURLY_RECHARGE_VOLUME_SQL),
    "daily_recharge_volume": (tables.daily_recharge_volume, sql.DAILY_RECHARGE_VOLUME_SQL),
    "minute_report_lines": (tables.minute_report_lines, sql.MINUTE_REPORT_LINES_SQL),
    "daily_province_summary": (tables.daily_province_summary, sql.DAILY_PROVINCE_SUMMARY_SQL),
    "peak_minutes": (tables.peak_minutes, sql.PEAK_MINUTES_SQL),
    "minute_top_province": (tables.minute_top_province, sql.MINUTE_TOP_PROVINCE_SQL),
    "request_latency": (tables.request_latency, sql.REQUEST_LATENCY_SQL),
    "latency_by_day_province": (tables.latency_by_day_province, sql.LATENCY_BY_DAY_PROVINCE_SQL),
    "latency_quantiles": (tables.latency_quantiles, sql.LATENCY_QUANTILES_SQL),
    "reject_reason_counts": (tables.reject_reason_counts, sql.REJECT_REASON_COUNTS_SQL),
    "daily_service_counts": (tables.daily_service_counts, sql.DAILY_SERVICE_COUNTS_SQL),
    "repeated_request_ids": (tables.repeated_request_ids, sql.REPEATED_REQUEST_IDS_SQL),
    "arrival_lag_by_day": (tables.arrival_lag_by_day, sql.ARRIVAL_LAG_BY_DAY_SQL),
    "phone_recharge_frequency": (tables.phone_recharge_frequency, sql.PHONE_RECHARGE_FREQUENCY_SQL),
    "latest_recharge_requests": (tables.latest_recharge_requests, sql.LATEST_RECHARGE_REQUESTS_SQL),
    "suspected_double_charges": (tables.suspected_double_charges, sql.SUSPECTED_DOUBLE_CHARGES_SQL),
    "recharge_attempt_sessions": (tables.recharge_attempt_sessions, sql.RECHARGE_ATTEMPT_SESSIONS_SQL),
    "failed_request_recovery": (tables.failed_request_recovery, sql.FAILED_REQUEST_RECOVERY_SQL),
    "failure_spikes": (tables.failure_spikes, sql.FAILURE_SPIKES_SQL),
    "weekly_recharge_retention": (tables.weekly_recharge_retention, sql.WEEKLY_RECHARGE_RETENTION_SQL),
    "payer_groups": (tables.payer_groups, sql.PAYER_GROUPS_SQL),
}

# Every report on the smallest scale and on the odd copy (nulls, repeated
# rows and keys); the flagship reports also on the next scale.
DATASETS = ("sf0.001", "odd")
FLAGSHIP = ("top_failing_provinces", "minute_recharge_volume", "daily_top_failures", "request_latency",
            "latency_quantiles", "failure_board_upsert", "recharge_log_rejects", "suspected_double_charges",
            "recharge_attempt_sessions", "failed_request_recovery", "failure_spikes")
PAIRS = [(name, ds) for name in sorted(CASES) for ds in DATASETS] + [(name, "sf0.01") for name in FLAGSHIP]


@pytest.mark.parametrize(("name", "dataset"), PAIRS)
def test_report_matches_reference_sql(spark, name, dataset):
    job, reference = CASES[name]
    folder = data_dir(dataset)
    got = rows_of(job(spark, folder).collect())
    want = duckdb_rows(reference, folder)
    assert len(got) == len(want)
    assert got == want
