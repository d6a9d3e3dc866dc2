"""Reports about one phone number's requests on made-up logs, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from chargewatch.functions.schema import LANDED_LOG_SCHEMA
from chargewatch.plans import reports
from tests.test_decode import req

START = dt.datetime(2024, 3, 1)


def busy_log(spark, seed=3, n=1500):
    """Made-up requests within three hours, a third of them for one number, at times that often tie."""
    rng, rows, facts = random.Random(seed), [], []
    for i in range(n):
        ms = rng.choice([rng.randrange(10_800_000), rng.randrange(60) * 60_000])
        at = START + dt.timedelta(milliseconds=ms)
        phone = "busy" if i % 3 == 0 else f"p{rng.randrange(60)}"
        result, fee = rng.choice(["0000", "9999"]), rng.choice(["10", "10.0", "1e1", "2", "-2"])
        request_id = at.strftime("%Y%m%d%H%M%S") + f"{ms % 1000:03d}{i:015d}"
        rows.append(("f", i, at, req(requestId=request_id, bussinessRst=result, chargefee=fee, phoneno=phone, provinceCode="1")))
        facts.append((phone, ms, request_id, result == "0000", float(fee)))
    return spark.createDataFrame(rows, LANDED_LOG_SCHEMA), facts


def test_double_charges(spark):
    log, facts = busy_log(spark)
    want, last = [], {}
    for phone, ms, request_id, success, fee in sorted(facts, key=lambda f: (f[1], f[2])):
        if success:
            before = last.get((phone, fee))
            if before and ms - before[0] <= 60_000:
                want.append((request_id, before[1], phone, ms - before[0]))
            last[phone, fee] = (ms, request_id)
    assert sorted(map(tuple, reports.suspected_double_charges(log).collect())) == sorted(want)


def test_recovered_failures(spark):
    log, facts = busy_log(spark)
    provinces = spark.createDataFrame([(1, "1 North")], "line_no long, line string")
    failed = [f for f in facts if not f[3]]
    recovered = sum(any(s[3] and s[0] == f[0] and 0 < s[1] - f[1] <= 3_600_000 for s in facts) for f in failed)
    assert [tuple(r) for r in reports.failed_request_recovery(log, provinces).collect()] == [("20240301", "North", len(failed), recovered)]


def test_landing_a_row_again_changes_only_the_number_of_lines(spark):
    log, _ = busy_log(spark, n=200)
    once = {r.request_id: r for r in reports.latest_recharge_requests(log).collect()}
    again = {r.request_id: r for r in reports.latest_recharge_requests(log.unionByName(log.where("line_no < 50"))).collect()}
    assert {k: r[:-1] for k, r in once.items()} == {k: r[:-1] for k, r in again.items()}
    assert sum(r.lines for r in again.values()) == 250
