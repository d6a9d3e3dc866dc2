"""Command line for the recharge jobs.

Examples::

    python -m chargewatch top-failing --log LOG --provinces PROVINCES --board BOARD_DIR --k 3
    python -m chargewatch daily-top --log LOG --provinces PROVINCES --board BOARD_DIR
    python -m chargewatch minute-volume --log LOG --provinces PROVINCES --out LINES_DIR
    python -m chargewatch land --log LOG --out LANDING_DIR
    python -m chargewatch report daily_province_summary --log LOG --provinces PROVINCES --out OUT_DIR

``--log`` is the landed log table (Parquet with ``source_file, line_no,
received_at, line``) or, with ``--log-format text``, raw JSON-lines files, or,
with ``--log-format landed``, the output folder of ``land`` (decoded records
by day; the request reports then skip the JSON parse and read only the
columns and days they need).
``--provinces`` is the numbered province list (Parquet) or, with
``--provinces-format text``, the raw list file.  ``--board`` is a serving
table folder (see :class:`chargewatch.sinks.ServingTable`); it is seeded from
``--board-seed`` (a Parquet snapshot) on first use.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from chargewatch.functions.schema import BOARD_KEY, BOARD_SCHEMA, LOG_FIELDS
from chargewatch.operators.board import board_rows
from chargewatch.operators.decode import decode_log
from chargewatch.plans import reports
from chargewatch.session import build_session, checkpoint_dir
from chargewatch.sinks.files import land, read_landed, read_lines, write_lines
from chargewatch.sinks.serving import ServingTable
from chargewatch.sources.readers import read_board, read_landed_log, read_log_text, read_province_lines, read_province_text

# Reports that take (log, provinces) and can be written with ``report``.
NAMED_REPORTS = {
    "daily_failure_stats": reports.daily_failure_stats,
    "daily_province_summary": reports.daily_province_summary,
    "daily_recharge_volume": reports.daily_recharge_volume,
    "hourly_failure_stats": reports.hourly_failure_stats,
    "hourly_recharge_volume": reports.hourly_recharge_volume,
    "latency_by_day_province": reports.latency_by_day_province,
    "latency_quantiles": reports.latency_quantiles,
    "latency_quantiles_approx": reports.latency_quantiles_approx,
    "minute_recharge_volume": reports.minute_recharge_volume,
    "minute_top_province": reports.minute_top_province,
    "peak_minutes": reports.peak_minutes,
    "province_failure_totals": reports.province_failure_totals,
    "request_latency": reports.request_latency,
    "unknown_province_codes": reports.unknown_province_codes,
}
# Reports that take only the log.
LOG_REPORTS = {
    "approx_distinct_requests": reports.approx_distinct_requests,
    "arrival_lag_by_day": reports.arrival_lag_by_day,
    "daily_service_counts": reports.daily_service_counts,
    "failure_result_codes": reports.failure_result_codes,
    "phone_recharge_frequency": reports.phone_recharge_frequency,
    "reject_reason_counts": reports.reject_reason_counts,
    "repeated_request_ids": reports.repeated_request_ids,
}


# Reports about lines, not requests; the landed table holds no lines.
LINE_REPORTS = {
    "arrival_lag_by_day",
    "daily_service_counts",
    "latency_by_day_province",
    "latency_quantiles",
    "latency_quantiles_approx",
    "reject_reason_counts",
    "repeated_request_ids",
    "request_latency",
}


def _log(spark: SparkSession, args, numbered: bool = False) -> DataFrame:
    if args.log_format == "text":
        return read_log_text(spark, args.log, numbered)
    if args.log_format == "landed":
        return read_landed(spark, args.log)
    return read_landed_log(spark, args.log)


def _provinces(spark: SparkSession, args) -> DataFrame:
    if args.provinces_format == "text":
        return read_province_text(spark, args.provinces)
    return read_province_lines(spark, args.provinces)


def _board(spark: SparkSession, args) -> ServingTable:
    table = ServingTable(spark, args.board, BOARD_SCHEMA)
    if args.board_seed and not table.versions():
        table.commit(read_board(spark, args.board_seed))
    return table


def _print_lines(lines: DataFrame, out) -> None:
    # One partition at a time reaches the driver, in partition order.
    for row in lines.toLocalIterator():
        print(row.line, file=out)


def _materialized(report: DataFrame) -> DataFrame:
    """Compute a small report once for its several uses, cutting the lineage.

    The checkpoint goes to the shared checkpoint folder, so the printed rows
    and the upserted rows are the same rows and the log is decoded once.
    """
    checkpoint_dir(report.sparkSession)
    return report.checkpoint()


def run_top_failing(spark: SparkSession, args, out=sys.stdout) -> None:
    """Print the top ``k`` failing (day, province) groups and upsert them into the board."""
    report = _materialized(reports.top_failing_provinces(_log(spark, args), _provinces(spark, args), args.k))
    _print_lines(reports.failure_report_lines(report), out)
    if args.board:
        _board(spark, args).upsert(board_rows(report), BOARD_KEY)


def run_daily_top(spark: SparkSession, args, out=sys.stdout) -> None:
    """Upsert every day's top ``k`` (or one ``--day``) into the board; print the rows."""
    log, provinces = _log(spark, args), _provinces(spark, args)
    if args.day:
        report = reports.top_failures_for_day(log, provinces, args.day, args.k)
    else:
        report = reports.daily_top_failures(log, provinces, args.k)
    report = _materialized(report)
    _print_lines(reports.failure_report_lines(report), out)
    if args.board:
        _board(spark, args).upsert(board_rows(report), BOARD_KEY)


def run_minute_volume(spark: SparkSession, args, out=sys.stdout) -> None:
    """Write the per-minute volume report as console lines to ``--out`` and/or print them.

    Printing streams the sorted lines to the console one partition at a
    time, in report order, so the driver never holds the whole report.
    """
    report = reports.minute_recharge_volume(_log(spark, args), _provinces(spark, args))
    lines = reports.minute_report_lines(report)
    if args.out:
        write_lines(lines, args.out)
        lines = read_lines(spark, args.out)
    if args.print:
        _print_lines(lines, out)


def run_land(spark: SparkSession, args, out=sys.stdout) -> None:
    """Land valid lines by day and quarantine the rest under ``--out`` (``--strict``: fail instead)."""
    land(decode_log(_log(spark, args, numbered=True), LOG_FIELDS), args.out, strict=args.strict)


def run_report(spark: SparkSession, args, out=sys.stdout) -> None:
    """Write one named report as Parquet to ``--out``."""
    if args.log_format == "landed" and args.name in LINE_REPORTS:
        raise SystemExit(f"{args.name} needs the raw log lines, which the landed table does not hold")
    if args.name in LOG_REPORTS:
        df = LOG_REPORTS[args.name](_log(spark, args))
    else:
        df = NAMED_REPORTS[args.name](_log(spark, args), _provinces(spark, args))
    df.write.mode("overwrite").parquet(args.out)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="chargewatch", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    sub = p.add_subparsers(dest="command", required=True)

    def common(cmd, provinces=True):
        cmd.add_argument("--log", required=True)
        cmd.add_argument("--log-format", choices=("parquet", "text", "landed"), default="parquet")
        if provinces:
            cmd.add_argument("--provinces", required=True)
            cmd.add_argument("--provinces-format", choices=("parquet", "text"), default="parquet")
        return cmd

    for name, fn in (("top-failing", run_top_failing), ("daily-top", run_daily_top)):
        cmd = common(sub.add_parser(name))
        cmd.add_argument("--k", type=int, default=3)
        cmd.add_argument("--board", default=None, help="serving table folder to upsert into")
        cmd.add_argument("--board-seed", default=None, help="Parquet snapshot to start an empty board from")
        if name == "daily-top":
            cmd.add_argument("--day", default=None, help="one day, yyyyMMdd; every day when omitted")
        cmd.set_defaults(run=fn)
    cmd = common(sub.add_parser("minute-volume"))
    cmd.add_argument("--out", default=None, help="folder for the lines as text files")
    cmd.add_argument("--print", action="store_true", help="also print the lines to the console")
    cmd.set_defaults(run=run_minute_volume)
    cmd = common(sub.add_parser("land"), provinces=False)
    cmd.add_argument("--out", required=True)
    cmd.add_argument("--strict", action="store_true", help="fail on the first invalid line instead of quarantining")
    cmd.set_defaults(run=run_land)
    cmd = sub.add_parser("report")
    cmd.add_argument("name", choices=sorted({**NAMED_REPORTS, **LOG_REPORTS}))
    common(cmd, provinces=False)
    cmd.add_argument("--provinces", default=None)
    cmd.add_argument("--provinces-format", choices=("parquet", "text"), default="parquet")
    cmd.add_argument("--out", required=True)
    cmd.set_defaults(run=run_report)
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    args.run(spark, args)
    return 0
