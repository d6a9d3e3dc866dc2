"""A 14-line log and a 6-line province list, read from real text files.

All rows are made up for the test.  The province list has an extra token, a
code listed twice (the later line wins) and two codes with one name.  The
last two digits of each request id are the line number.
"""

from __future__ import annotations

import pytest

from chargewatch.plans import reports
from chargewatch.sources import read_log_text, read_province_text

PROVINCES = """100 Alpha
200 Beta
300   Gamma   ignored
400 OldDelta
400 Delta
500 Alpha
"""

LOG = [
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"1000","provinceCode":"100","requestId":"20240301100005123000000000000001","receiveNotifyTime":"20240301100006000"}',
    '{"serviceName":"SENDRECHARGEREQ","bussinessRst":"0000","chargefee":"250.5","provinceCode":"500","requestId":"20240301100059999000000000000002","receiveNotifyTime":"20240301100100001"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"0","provinceCode":"100","requestId":"20240301100030000000000000000003","receiveNotifyTime":"20240301100030000"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","chargefee":"5000","provinceCode":"100","requestId":"20240301100100000000000000000004","receiveNotifyTime":"20240301100059000"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"1001","chargefee":"abc","provinceCode":"200","requestId":"20240301100010000000000000000005"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"","chargefee":"300","provinceCode":"200","requestId":"20240301100020000000000000000006","receiveNotifyTime":""}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","chargefee":"100","provinceCode":"888","requestId":"20240301100011000000000000000007","receiveNotifyTime":"20241301100011000"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","chargefee":"100","provinceCode":"999","requestId":"20240301100012000000000000000008","receiveNotifyTime":"2024030110001250"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","chargefee":"100","requestId":"20240301100013000000000000000009"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"700","provinceCode":"300","requestId":"20240301235959900000000000000010","receiveNotifyTime":"20240302000000100"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"-200","provinceCode":"400","requestId":"20240302000000000000000000000011"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","chargefee":"100","provinceCode":"400","requestId":"20240302000001000000000000000012"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0","chargefee":"100","provinceCode":"400","requestId":"20240302000002000000000000000013"}',
    '{"serviceName":"payNotifyReq","bussinessRst":"9999","chargefee":"100","provinceCode":"300","requestId":"20240301100000000000000000000014","receiveNotifyTime":"20240301100015000"}',
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "log.json").write_text("\n".join(LOG) + "\n", encoding="utf-8")
    (folder / "province.txt").write_text(PROVINCES, encoding="utf-8")
    log = read_log_text(spark, str(folder / "log.json"))
    provinces = read_province_text(spark, str(folder / "province.txt"))
    return log, provinces


def _lines(df):
    return [r.line for r in df.collect()]


def test_text_reader_numbers_lines_in_file_order(inputs):
    log, provinces = inputs
    rows = log.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 15))
    assert [r.line for r in rows] == LOG
    assert [r.line_no for r in provinces.orderBy("line_no").collect()] == list(range(1, 7))


def test_top_failing_provinces(inputs):
    log, provinces = inputs
    report = reports.top_failing_provinces(log, provinces, 3)
    assert _lines(reports.failure_report_lines(report)) == [
        "(20240301,未知,3,1.0000)",
        "(20240301,Beta,2,1.0000)",
        "(20240302,Delta,2,0.6667)",
    ]
    assert [r.fail_percent for r in report.collect()] == ["100.00%", "100.00%", "66.67%"]


def test_minute_volume_in_report_order(inputs):
    log, provinces = inputs
    report = reports.minute_recharge_volume(log, provinces)
    assert _lines(reports.minute_report_lines(report)) == [
        "(202403011000,Alpha,2,1250.50)",
        "(202403011001,Alpha,0,0.00)",
        "(202403011000,Beta,0,0.00)",
        "(202403020000,Delta,1,-200.00)",
        "(202403012359,Gamma,1,700.00)",
        "(202403011000,未知,0,0.00)",
    ]


def test_daily_top_failures(inputs):
    log, provinces = inputs
    rows = reports.daily_top_failures(log, provinces, 3).orderBy("day", "rank").collect()
    assert [(r.day, r.province, r.fail_count, r.fail_rate, r.rank) for r in rows] == [
        ("20240301", "未知", 3, "1.0000", 1),
        ("20240301", "Beta", 2, "1.0000", 2),
        ("20240301", "Alpha", 1, "0.2500", 3),
        ("20240302", "Delta", 2, "0.6667", 1),
    ]
    wider = reports.daily_top_failures(log, provinces, 4).where("day = '20240301' AND rank = 4").collect()
    assert [(r.province, r.fail_count) for r in wider] == [("Gamma", 0)]


def test_top_failures_for_one_day(inputs):
    log, provinces = inputs
    rows = reports.top_failures_for_day(log, provinces, "20240302", 3).collect()
    assert [(r.day, r.province, r.fail_count, r.rank) for r in rows] == [("20240302", "Delta", 2, 1)]
    assert reports.top_failures_for_day(log, provinces, "20240303", 3).count() == 0


def test_request_latency(inputs):
    log, provinces = inputs
    rows = reports.request_latency(log, provinces).collect()
    by_line = {r.request_id[-2:]: r.latency_ms for r in rows}
    assert [by_line[f"{i:02d}"] for i in range(1, 15)] == [
        877, 2, 0, -1000, None, None, None, None, None, 200, None, None, None, 15000
    ]


def test_dimension_later_line_wins(inputs):
    _, provinces = inputs
    from chargewatch.operators.provinces import province_dimension

    rows = sorted(tuple(r) for r in province_dimension(provinces).collect())
    assert rows == [("100", "Alpha"), ("200", "Beta"), ("300", "Gamma"), ("400", "Delta"), ("500", "Alpha")]


def test_text_reader_numbers_lines_across_splits(spark, tmp_path):
    # Made-up lines; a tiny split size makes Spark read each file in many pieces.
    lines = [f'{{"serviceName":"payNotifyReq","requestId":"{i:032d}"}}' for i in range(1, 401)]
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        log = read_log_text(spark, str(tmp_path))
        assert log.rdd.getNumPartitions() > 4
        rows = log.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name in ("a.json", "b.json"):
        mine = sorted((r.line_no, r.line) for r in rows if r.source_file.endswith(name))
        assert mine == list(enumerate(lines, start=1))
