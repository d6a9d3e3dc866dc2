"""Physical plans: one JSON parse, a broadcast lookup, partial aggregation, no Python UDF."""

from __future__ import annotations

import pytest

from chargewatch.plans import reports
from chargewatch.sources import read_landed_log, read_province_lines, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    folder = data_dir("sf0.001")
    return (
        read_landed_log(spark, table_path(folder, "recharge_log")),
        read_province_lines(spark, table_path(folder, "province_codes")),
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_parsed_once(plan: str) -> None:
    """One generator parses each line.

    The three other parses stand in branches that only unusual lines take
    (bare numbers, a line that closes the array around it).  A filter that was
    pushed below the generator would repeat them.
    """
    assert plan.count("inline(array(from_json(") == 1
    assert plan.count("from_json(") == 4


def test_top_failing_provinces_plan(inputs):
    log, provinces = inputs
    plan = _plan(reports.top_failing_provinces(log, provinces))
    assert_parsed_once(plan)
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_the_line(inputs):
    log, provinces = inputs
    plan = _plan(reports.minute_recharge_volume(log, provinces))
    assert "ReadSchema: struct<line:string>" in plan
    assert_parsed_once(plan)


def test_daily_ranking_limits_before_the_shuffle(inputs):
    log, provinces = inputs
    plan = _plan(reports.daily_top_failures(log, provinces))
    assert "WindowGroupLimit" in plan


def test_day_filter_stays_next_to_the_parse(inputs):
    log, provinces = inputs
    plan = _plan(reports.top_failures_for_day(log, provinces, "20240315"))
    assert_parsed_once(plan)
    assert "20240315" in plan


def test_building_a_report_runs_no_job(spark, inputs):
    log, provinces = inputs
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    reports.minute_recharge_volume(log, provinces)
    assert not tracker.getJobIdsForGroup("building")
