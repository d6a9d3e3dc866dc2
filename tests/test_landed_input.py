"""Request reports give the same rows from the landed table as from raw lines."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chargewatch.functions.schema import LOG_FIELDS
from chargewatch.operators.decode import decode_log
from chargewatch.plans import reports
from chargewatch.sinks import land, read_landed
from chargewatch.sources import read_landed_log, read_province_lines, table_path
from tests.conftest import data_dir, rows_of

REPORTS = {
    "daily_failure_stats": reports.daily_failure_stats,
    "top_failing_provinces": reports.top_failing_provinces,
    "daily_top_failures": reports.daily_top_failures,
    "hourly_failure_stats": reports.hourly_failure_stats,
    "province_failure_totals": reports.province_failure_totals,
    "minute_recharge_volume": reports.minute_recharge_volume,
    "hourly_recharge_volume": reports.hourly_recharge_volume,
    "daily_province_summary": reports.daily_province_summary,
    "peak_minutes": reports.peak_minutes,
    "minute_top_province": reports.minute_top_province,
    "unknown_province_codes": reports.unknown_province_codes,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    log = read_landed_log(spark, table_path(folder, "recharge_log"))
    provinces = read_province_lines(spark, table_path(folder, "province_codes"))
    root = str(tmp_path_factory.mktemp("landed"))
    land(decode_log(log, LOG_FIELDS), root)
    return log, read_landed(spark, root), provinces


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_from_landed_table(inputs, name):
    log, landed, provinces = inputs
    build = REPORTS[name]
    assert rows_of(build(landed, provinces).collect()) == rows_of(build(log, provinces).collect())


def test_log_only_reports_from_landed_table(inputs):
    log, landed, _ = inputs
    for build in (reports.failure_result_codes, reports.approx_distinct_requests):
        assert rows_of(build(landed).collect()) == rows_of(build(log).collect())


def test_one_day_reads_one_partition(spark, inputs):
    log, landed, provinces = inputs
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # else the plan's text leaves filters out
    day = reports.requests(log).groupBy("day").count().orderBy(F.desc("count"), "day").first().day
    from_landed = reports.top_failures_for_day(landed, provinces, day)
    assert rows_of(from_landed.collect()) == rows_of(reports.top_failures_for_day(log, provinces, day).collect())
    plan = from_landed._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*\(day#\d+ = {day}\)", plan)
    assert "from_json" not in plan
