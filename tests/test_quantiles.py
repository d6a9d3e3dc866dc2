"""Exact and approximate quantiles against a brute-force computation.

The rows are made up for the test: one group holds most of the values (a
hot province), others are tiny, and values repeat and go negative.
"""

from __future__ import annotations

import math
import random
from chargewatch.operators.quality import approx_distinct_requests

QS = (0.5, 0.95, 0.99)


def _rows(seed=11):
    rnd = random.Random(seed)
    rows = [("hot", rnd.randint(-50, 5000)) for _ in range(6000)]
    rows += [("mid", rnd.choice([10, 10, 10, 20, 30, -5])) for _ in range(300)]
    rows += [("one", 42), ("two", 7), ("two", 3), ("nulls", None), ("nulls", 5)]
    return rows


def _brute(rows):
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    out = {}
    for key, values in groups.items():
        values.sort()
        n = len(values)
        out[key] = (n, *[values[math.ceil(q * n) - 1] for q in QS])
    return out


def test_approx_distinct_within_five_percent(spark):
    rnd = random.Random(3)
    ids = [f"2024030{d}{rnd.randint(0, 10**6):024d}" for d in range(1, 4) for _ in range(4000)]
    ids += ids[:500] + ["20240309x"]
    df = spark.createDataFrame([(i, i[:8]) for i in ids], "request_id string, day string")
    exact = {}
    for i in ids:
        exact.setdefault(i[:8], set()).add(i)
    for r in approx_distinct_requests(df).collect():
        truth = len(exact[r.day])
        assert r.distinct_requests <= r.requests
        assert abs(r.distinct_requests - truth) <= 0.05 * truth
    one = [r for r in approx_distinct_requests(df).collect() if r.day == "20240309"]
    assert one[0].distinct_requests == 1


def test_approx_reports_on_the_tables(spark):
    from pyspark.sql import functions as F

    from chargewatch.plans import reports
    from chargewatch.sources import read_landed_log, read_province_lines, table_path
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    log = read_landed_log(spark, table_path(folder, "recharge_log"))
    provinces = read_province_lines(spark, table_path(folder, "province_codes"))

    exact = {
        r.day: (r.n, r.d)
        for r in reports.requests(log).groupBy("day").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("d")
        ).collect()
    }
    for r in reports.approx_distinct_requests(log).collect():
        n, d = exact[r.day]
        assert r.requests == n
        assert r.distinct_requests <= n and abs(r.distinct_requests - d) <= 0.05 * d

    latencies = {}
    for r in reports.request_latency(log, provinces).where("latency_ms IS NOT NULL").collect():
        latencies.setdefault(r.province, []).append(r.latency_ms)
    got = reports.latency_quantiles_approx(log, provinces).collect()
    assert {r.province for r in got} == set(latencies)
    for r in got:
        values = sorted(latencies[r.province])
        n = len(values)
        assert r.latency_count == n
        assert r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, v in zip(QS, (r.p50_ms, r.p95_ms, r.p99_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
