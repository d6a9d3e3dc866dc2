"""Serving table versions, DB-API upserts, text lines and landing layout."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3

from chargewatch.functions.schema import BOARD_KEY, BOARD_SCHEMA, LANDED_LOG_SCHEMA, LOG_FIELDS
from chargewatch.operators.decode import decode_log
from chargewatch.sinks import land, read_landed, read_lines, read_quarantine, upsert_partitions, upsert_statement
from chargewatch.sinks.files import land_batch, write_lines

BOARD = [("20240301", "Alpha", 5, "50.00%"), ("20240301", "Beta", 2, "20.00%"), ("20240302", "Old", 9, "90.00%")]
REPORT = [("20240301", "Alpha", 7, "70.00%"), ("20240303", "Gamma", 1, "10.00%")]
MERGED = sorted(
    [("20240301", "Alpha", 7, "70.00%"), ("20240301", "Beta", 2, "20.00%"), ("20240302", "Old", 9, "90.00%"),
     ("20240303", "Gamma", 1, "10.00%")]
)


def test_upsert_statements():
    assert upsert_statement("tb_failtop3", ["time", "province", "failNumber", "failRate"], ["time", "province"]) == (
        "INSERT INTO `tb_failtop3` (`time`, `province`, `failNumber`, `failRate`) VALUES (%s, %s, %s, %s) "
        "ON DUPLICATE KEY UPDATE `failNumber` = VALUES(`failNumber`), `failRate` = VALUES(`failRate`)"
    )
    assert upsert_statement("t", ["k", "v"], ["k"], "sqlite") == (
        'INSERT INTO "t" ("k", "v") VALUES (?, ?) ON CONFLICT ("k") DO UPDATE SET "v" = excluded."v"'
    )


def _connect_to(path):
    def connect():
        return sqlite3.connect(path, timeout=30)

    return connect


def test_dbapi_upsert_inserts_updates_and_keeps_stale_rows(spark, tmp_path):
    path = str(tmp_path / "serving.db")
    with sqlite3.connect(path) as conn:
        conn.execute(
            'CREATE TABLE tb_failtop3 (time TEXT, province TEXT, failNumber INTEGER, failRate TEXT, '
            "PRIMARY KEY (time, province))"
        )
        conn.executemany("INSERT INTO tb_failtop3 VALUES (?, ?, ?, ?)", BOARD)
    report = spark.createDataFrame(REPORT, BOARD_SCHEMA).repartition(2)
    for _ in range(2):
        upsert_partitions(report, _connect_to(path), "tb_failtop3", BOARD_KEY, dialect="sqlite")
    with sqlite3.connect(path) as conn:
        assert sorted(conn.execute("SELECT * FROM tb_failtop3").fetchall()) == MERGED


def test_text_lines_round_trip_in_order(spark, tmp_path):
    lines = spark.createDataFrame([(f"({i:04d},x)",) for i in range(200)], "line string").orderBy("line")
    write_lines(lines.repartition(4).orderBy("line"), str(tmp_path / "lines"))
    files = sorted(p for p in os.listdir(tmp_path / "lines") if p.startswith("part-"))
    text = "".join((tmp_path / "lines" / f).read_text(encoding="utf-8") for f in files)
    assert text.splitlines() == [f"({i:04d},x)" for i in range(200)]
    assert read_lines(spark, str(tmp_path / "lines")).count() == 200


def _log(spark):
    t0 = dt.datetime(2024, 3, 1)
    lines = [
        '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"1","requestId":"20240301000000000000000000000001"}',
        '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"1","requestId":"20240302000000000000000000000002"}',
        '{"serviceName":"payNotifyReq"}',
        "not json",
        "",
    ]
    return spark.createDataFrame([("f", i, t0, line) for i, line in enumerate(lines)], LANDED_LOG_SCHEMA)


def test_landing_splits_every_row_once(spark, tmp_path):
    root = str(tmp_path / "landing")
    land(decode_log(_log(spark), LOG_FIELDS), root)
    landed = read_landed(spark, root)
    assert sorted((r.line_no, r.day) for r in landed.collect()) == [(0, "20240301"), (1, "20240302"), (2, None)]
    assert sorted((r.line_no, r.reject_reason) for r in read_quarantine(spark, root).collect()) == [
        (3, "malformed_json"), (4, "missing_service")
    ]
    assert sorted(os.listdir(os.path.join(root, "outcome=landed")))[:2] == ["day=20240301", "day=20240302"]


def test_landing_a_batch_twice_writes_it_once(spark, tmp_path):
    root = str(tmp_path / "landing")
    decoded = decode_log(_log(spark), LOG_FIELDS)
    land_batch(decoded, root, 0)
    land_batch(decoded, root, 1)
    land_batch(decoded, root, 1)
    assert read_landed(spark, root).count() == 6
    assert read_quarantine(spark, root).count() == 4


def _upsert(table, rows, batch_id):
    table.upsert(table.spark.createDataFrame(rows, table.schema), batch_id)


def test_strict_landing_fails_on_an_invalid_line(spark, tmp_path):
    import pytest

    with pytest.raises(Exception, match="malformed_json|missing_service"):
        land(decode_log(_log(spark), LOG_FIELDS), str(tmp_path / "strict"), strict=True)
    valid = _log(spark).where("line_no < 3")
    land(decode_log(valid, LOG_FIELDS), str(tmp_path / "ok"), strict=True)
    assert read_landed(spark, str(tmp_path / "ok")).count() == 3


def test_landing_keeps_an_empty_day_apart_from_none(spark, tmp_path):
    from chargewatch.functions.schema import LANDED_LOG_SCHEMA
    from chargewatch.operators.decode import decode_log

    lines = ['{"serviceName":"payNotifyReq","requestId":""}', '{"serviceName":"payNotifyReq"}']
    log = spark.createDataFrame([("f", i, None, x) for i, x in enumerate(lines)], LANDED_LOG_SCHEMA)
    root = str(tmp_path / "landed")
    land(decode_log(log), root)
    assert [r.day for r in read_landed(spark, root).orderBy("line_no").collect()] == ["", None]
    assert read_quarantine(spark, root).count() == 0
    land(decode_log(log.limit(0)), root)
    assert read_landed(spark, root).count() == read_quarantine(spark, root).count() == 0
