"""Reports on active numbers and on groups of payers, against plain Python and exact counts."""

from __future__ import annotations

import random

import pytest

from chargewatch.operators import activity, payers
from chargewatch.plans import reference_sql, tables
from tests.conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_active_phones_are_close_to_exact_counts(spark, dataset):
    want = {row[:2]: row[2] for row in duckdb_rows(reference_sql.ACTIVE_PHONES_SQL, data_dir(dataset))}
    got = {(r.day, r.days): r.phones for r in tables.active_phones(spark, data_dir(dataset)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) <= 0.05 * want[key] for key in want)


def test_a_new_day_is_added_without_reading_earlier_ones_again(spark, tmp_path):
    path = str(tmp_path / "daily")
    columns = "day string, phoneno string"
    activity.write_daily_phones(spark.createDataFrame([("20240301", "a"), ("20240301", "b"), ("20240230", "c")], columns), path)
    activity.write_daily_phones(spark.createDataFrame([("20240303", "b"), ("20240303", "d"), ("20240303", "")], columns), path)
    got = activity.active_phones(activity.read_daily_phones(spark, path), (1, 2, 3))
    assert sorted(map(tuple, got.collect())) == [
        ("20240301", 1, 2), ("20240301", 2, 2), ("20240301", 3, 2), ("20240303", 1, 2), ("20240303", 2, 2), ("20240303", 3, 3)
    ]


def _groups(pairs):
    group = {}
    for a, b in pairs:
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return sorted((phone, min(members), len(members)) for phone, members in group.items())


def test_groups_join_long_chains_and_busy_payers(spark):
    rng = random.Random(5)
    names = [f"{i:03d}" for i in range(400)]
    rng.shuffle(names)
    pairs = list(zip(names[:60], names[1:61]))  # a chain
    pairs += [(names[100], other) for other in names[101:200]]  # a payer of many
    pairs += [tuple(rng.sample(names[200:], 2)) for _ in range(90)]
    links = spark.createDataFrame([(max(p), min(p)) for p in pairs], "high string, low string").distinct()
    assert sorted(map(tuple, payers.linked_groups(links).collect())) == _groups(pairs)


def test_no_links_no_groups(spark):
    assert payers.linked_groups(spark.createDataFrame([], "high string, low string")).isEmpty()
