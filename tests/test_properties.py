"""Properties of the reports that hold for any log.

Checked on the small and odd datasets: results ignore row order and
partitioning, the lookup keeps the row count, doubling the log doubles the
counts and keeps the rates, a day's ranking equals the overall ranking of
that day's log, an empty log gives empty reports, and the parts of the
decoded log cover every input row once.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargewatch.plans import reports
from chargewatch.sources import read_landed_log, read_province_lines, table_path
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    folder = data_dir(request.param)
    log = read_landed_log(spark, table_path(folder, "recharge_log"))
    provinces = read_province_lines(spark, table_path(folder, "province_codes"))
    return log, provinces


def test_row_order_and_partitioning_do_not_matter(inputs):
    log, provinces = inputs
    shuffled = log.repartition(5, F.rand(7)).sortWithinPartitions(F.rand(3))
    for build in (reports.daily_failure_stats, reports.minute_recharge_volume, reports.latency_quantiles):
        assert rows_of(build(log, provinces).collect()) == rows_of(build(shuffled, provinces).collect())


def test_lookup_keeps_row_count(inputs):
    log, provinces = inputs
    assert reports.named_requests(log, provinces).count() == reports.requests(log).count()


def test_doubling_the_log_doubles_counts_and_keeps_rates(inputs):
    log, provinces = inputs
    once = {(r.day, r.province): r for r in reports.daily_failure_stats(log, provinces).collect()}
    twice = {(r.day, r.province): r for r in reports.daily_failure_stats(log.unionByName(log), provinces).collect()}
    assert once.keys() == twice.keys()
    for key, row in once.items():
        assert twice[key].requests == 2 * row.requests
        assert twice[key].fail_count == 2 * row.fail_count
        assert twice[key].fail_rate == row.fail_rate


def test_day_ranking_equals_overall_ranking_of_that_day(inputs):
    log, provinces = inputs
    day = reports.requests(log).groupBy("day").count().orderBy(F.desc("count"), "day").first().day
    one_day = log.where(F.substring(F.get_json_object("line", "$.requestId"), 1, 8) == day)
    overall = reports.top_failing_provinces(one_day, provinces, 3).collect()
    ranked = reports.top_failures_for_day(log, provinces, day, 3).orderBy("rank").collect()
    assert [(r.day, r.province, r.fail_count, r.fail_rate) for r in overall] == [
        (r.day, r.province, r.fail_count, r.fail_rate) for r in ranked
    ]
    per_day = reports.daily_top_failures(log, provinces, 3).where(F.col("day") == day).orderBy("rank").collect()
    assert [tuple(r) for r in per_day] == [tuple(r) for r in ranked]


def test_empty_log_gives_empty_reports(inputs):
    log, provinces = inputs
    empty = log.limit(0)
    assert reports.top_failing_provinces(empty, provinces).count() == 0
    assert reports.minute_recharge_volume(empty, provinces).count() == 0
    assert reports.latency_quantiles(empty, provinces).count() == 0


def test_valid_lines_and_rejects_cover_the_log(inputs):
    log, _ = inputs
    decoded = reports.decoded_log(log)
    valid = decoded.where("reject_reason IS NULL").count()
    assert valid + reports.rejects(log).count() == log.count()


def test_summary_is_consistent(inputs):
    log, provinces = inputs
    rows = reports.daily_province_summary(log, provinces).collect()
    assert all(r.recharge_count <= r.successes <= r.requests for r in rows)
    hourly = reports.hourly_failure_stats(log, provinces).groupBy(F.substring("hour", 1, 8).alias("day"), "province")
    totals = hourly.agg(F.sum("requests").alias("requests"), F.sum("fail_count").alias("fail_count"))
    daily = reports.daily_failure_stats(log, provinces).select("day", "province", "requests", "fail_count")
    assert rows_of(totals.collect()) == rows_of(daily.collect())
