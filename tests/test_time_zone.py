"""Reports that read times give the same rows whatever the session time zone."""

from __future__ import annotations

from chargewatch.plans import reports
from chargewatch.sources import read_landed_log, read_province_lines, table_path
from tests.conftest import data_dir, rows_of


def test_time_reports_ignore_the_session_time_zone(spark):
    folder = data_dir("odd")
    log = read_landed_log(spark, table_path(folder, "recharge_log"))
    provinces = read_province_lines(spark, table_path(folder, "province_codes"))
    builds = {
        "request_latency": lambda: reports.request_latency(log, provinces),
        "reject_reason_counts": lambda: reports.reject_reason_counts(log),
        "daily_service_counts": lambda: reports.daily_service_counts(log),
        "arrival_lag_by_day": lambda: reports.arrival_lag_by_day(log),
        "repeated_request_ids": lambda: reports.repeated_request_ids(log),
    }
    in_utc = {name: rows_of(build().collect()) for name, build in builds.items()}
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for name, build in builds.items():
                got = build().collect()
                if name == "repeated_request_ids":
                    # Timestamps come back as local wall-clock times; compare the instants.
                    got = [(r.request_id, r.rows, r.distinct_lines, r.first_received.timestamp(),
                            r.last_received.timestamp()) for r in got]
                    spark.conf.set("spark.sql.session.timeZone", previous)
                    want = [(r.request_id, r.rows, r.distinct_lines, r.first_received.timestamp(),
                             r.last_received.timestamp()) for r in build().collect()]
                    spark.conf.set("spark.sql.session.timeZone", zone)
                    assert sorted(got) == sorted(want)
                else:
                    assert rows_of(got) == in_utc[name], (zone, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
