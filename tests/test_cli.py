"""The command line prints the failure report and upserts it into a serving table."""

from __future__ import annotations

import io
from chargewatch.plans import cli, tables
from tests.conftest import data_dir


def _args(*argv):
    return cli.parser().parse_args(list(argv))


def test_report_command_writes_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "codes")
    cli.run_report(spark, _args("report", "failure_result_codes", "--log", f"{folder}/recharge_log.parquet", "--out", out))
    assert spark.read.parquet(out).count() == tables.failure_result_codes(spark, folder).count()


def test_land_then_report_from_the_landed_table(spark, tmp_path):
    import pytest

    folder = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    cli.run_land(spark, _args("land", "--log", f"{folder}/recharge_log.parquet", "--out", landing))
    with pytest.raises(Exception, match="invalid log line"):
        cli.run_land(spark, _args("land", "--log", f"{folder}/recharge_log.parquet", "--out", str(tmp_path / "s"),
                                  "--strict"))
    out = str(tmp_path / "stats")
    cli.run_report(spark, _args("report", "daily_failure_stats", "--log", landing, "--log-format", "landed",
                                "--provinces", f"{folder}/province_codes.parquet", "--out", out))
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, tables.daily_failure_stats(spark, folder).collect()))


def test_minute_volume_prints_in_report_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = io.StringIO()
    args = _args("minute-volume", "--log", f"{folder}/recharge_log.parquet",
                 "--provinces", f"{folder}/province_codes.parquet", "--out", str(tmp_path / "lines"), "--print")
    cli.run_minute_volume(spark, args, out)
    report = tables.minute_recharge_volume(spark, folder).collect()
    expected = [f"({r.minute},{r.province},{r.recharge_count},{r.recharge_amount})" for r in report]
    assert out.getvalue().splitlines() == expected
    assert spark.read.text(str(tmp_path / "lines")).count() == len(expected)
