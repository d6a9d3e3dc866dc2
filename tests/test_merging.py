"""Merging a streamed landing's small files keeps every row once, whatever happens in between."""

from __future__ import annotations

import os
import shutil

from chargewatch.functions.schema import LANDED_LOG_SCHEMA
from chargewatch.operators.decode import decode_log
from chargewatch.sinks import landed_files, merge_landed, read_landed
from chargewatch.sinks.files import MERGED, land_batch
from tests.test_decode import req


def batch(spark, number, days=("20240301", "20240302")):
    """Made-up lines of one micro-batch: two a day, one of them twice, one without a day and one with an empty one."""
    ids = [f"{day}{number:09d}" for day in days for _ in range(2)]
    rows = [("f", 10 * number + i, None, req(requestId=request_id)) for i, request_id in enumerate([*ids, ids[0]])]
    rows += [("g", number, None, '{"serviceName":"payNotifyReq","bussinessRst":"0000"%s}' % extra) for extra in ("", ',"requestId":""')]
    return decode_log(spark.createDataFrame(rows, LANDED_LOG_SCHEMA).repartition(3))


def contents(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def file_counts(spark, root):
    return {r.day: r.files for r in landed_files(spark, root).collect()}


def test_merged_days_hold_the_same_rows_in_one_file(spark, tmp_path):
    root = str(tmp_path)
    for number in range(3):
        land_batch(batch(spark, number), root, number)
    reader = read_landed(spark, root)
    before = contents(reader)
    assert min(file_counts(spark, root).values()) >= 3
    merge_landed(spark, root, last_batch=2)
    assert contents(read_landed(spark, root)) == contents(reader) == before
    assert file_counts(spark, root) == dict.fromkeys(["20240301", "20240302", "", None], 1)
    merge_landed(spark, root, last_batch=2)
    assert len(os.listdir(f"{root}/{MERGED}")) == 1


def test_no_task_writes_more_than_one_merged_file(spark, tmp_path):
    root, days = str(tmp_path), [f"202403{day:02d}" for day in range(1, 31)]
    for number in range(2):
        land_batch(batch(spark, number, days), root, number)
    merge_landed(spark, root, last_batch=1)
    written = [name for _, _, names in os.walk(f"{root}/{MERGED}") for name in names if name.startswith("part-")]
    assert len(written) == len(days) + 1  # one more for the lines with an empty day or none, which share a folder
    assert len({name.split("-")[1] for name in written}) == len(written)


def test_replayed_and_later_batches_land_once(spark, tmp_path):
    root = str(tmp_path)
    for number in range(3):
        land_batch(batch(spark, number), root, number)
    before = contents(read_landed(spark, root))
    merge_landed(spark, root, last_batch=1)
    assert contents(read_landed(spark, root)) == before
    for number in (1, 2):
        land_batch(batch(spark, number), root, number)
    assert contents(read_landed(spark, root)) == before
    land_batch(batch(spark, 3, days=("20240302", "20240303")), root, 3)
    assert read_landed(spark, root).count() == len(before) + 7
    merge_landed(spark, root, last_batch=3)
    assert read_landed(spark, root).count() == len(before) + 7
    assert file_counts(spark, root)["20240302"] == 1


def test_a_merge_that_was_stopped_counts_for_nothing(spark, tmp_path):
    root, copy = str(tmp_path / "landed"), str(tmp_path / "stopped")
    for number in range(2):
        land_batch(batch(spark, number), root, number)
    before = contents(read_landed(spark, root))
    merge_landed(spark, root, last_batch=1)
    shutil.copytree(root, copy, ignore=lambda folder, names: ["_SUCCESS", "._SUCCESS.crc"] if MERGED in folder else [])
    assert contents(read_landed(spark, copy)) == before
    merge_landed(spark, copy, last_batch=1)
    assert contents(read_landed(spark, copy)) == before
    assert set(file_counts(spark, copy).values()) == {1}


def test_large_days_keep_several_files(spark, tmp_path):
    root = str(tmp_path)
    for number in range(4):
        land_batch(batch(spark, number), root, number)
    before, files = contents(read_landed(spark, root)), file_counts(spark, root)
    merge_landed(spark, root, last_batch=3, file_bytes=10_000)
    after = file_counts(spark, root)
    assert contents(read_landed(spark, root)) == before
    assert all(1 <= after[day] <= files[day] for day in files) and after["20240301"] > 1
