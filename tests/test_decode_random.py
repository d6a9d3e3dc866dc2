"""Decoding random lines agrees with a plain-Python statement of the rules.

The lines are made up for the test: records with random fields present or
absent, strings or bare numbers, odd spacing and case, plus truncated and
non-object lines.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from chargewatch.functions.schema import LANDED_LOG_SCHEMA
from chargewatch.operators.decode import decode_log
from chargewatch.operators.requests import recharge_requests

NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SERVICES = ["sendRechargeReq", "SENDRECHARGEREQ", "sendrechargereq", " sendRechargeReq", "payNotifyReq", "refundReq", ""]
RESULTS = ["0000", "0000 ", "000", "0", "", "9999", None]
FEES = ["1000", "-200", "12.5", " 7 ", "", " ", "abc", "NaN", "1,000", "0", "-0", "1e3", 250, None]
IDS = ["20240301100005123000000000000001", "2024030110", "2024030", "REQ-12345678901", "", None]


def _record(rnd):
    fields = {"serviceName": rnd.choice(SERVICES), "bussinessRst": rnd.choice(RESULTS),
              "chargefee": rnd.choice(FEES), "requestId": rnd.choice(IDS), "provinceCode": rnd.choice(["101", "", None])}
    return {k: v for k, v in fields.items() if v is not None and rnd.random() > 0.1}


def _line(rnd):
    kind = rnd.random()
    if kind < 0.05:
        return rnd.choice(["", "   ", "-- restarted --", "[1, 2]", "null", '"text"'])
    text = json.dumps(_record(rnd), separators=rnd.choice([(",", ":"), (", ", ": ")]))
    if kind < 0.1:
        return text[: rnd.randint(1, max(1, len(text) - 1))]
    return text


def _expected(line, min_len):
    """The first reject reason, from the rules stated plainly."""
    if not line.strip():
        return "missing_service"
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    service = obj.get("serviceName")
    if service is None:
        return "missing_service"
    request = service.lower() == "sendrechargereq"
    result = obj.get("bussinessRst")
    fee = obj.get("chargefee")
    rid = obj.get("requestId")
    if request and result is None:
        return "missing_result"
    if request and result == "0000" and (fee is None or not NUMERIC.fullmatch(str(fee).strip())):
        return "invalid_fee"
    if request and (rid is None or len(rid) < min_len):
        return "invalid_request_id"
    return None


def test_random_lines_follow_the_rules(spark):
    rnd = random.Random(2024)
    lines = [_line(rnd) for _ in range(3000)]
    rows = [("f", i, dt.datetime(2024, 3, 1), line) for i, line in enumerate(lines)]
    log = spark.createDataFrame(rows, LANDED_LOG_SCHEMA)
    for min_len in (8, 12):
        decoded = decode_log(log, min_request_id_len=min_len)
        got = {r.line_no: r.reject_reason for r in decoded.select("line_no", "reject_reason").collect()}
        assert got == {i: _expected(line, min_len) for i, line in enumerate(lines)}


def test_random_requests_have_exact_amounts(spark):
    from decimal import Decimal

    rnd = random.Random(7)
    lines = [json.dumps(_record(rnd)) for _ in range(2000)]
    rows = [("f", i, dt.datetime(2024, 3, 1), line) for i, line in enumerate(lines)]
    requests = recharge_requests(decode_log(spark.createDataFrame(rows, LANDED_LOG_SCHEMA)))
    got = sorted((r.request_id, r.is_success, r.amount, r.is_paid) for r in requests.collect())
    want = []
    for line in lines:
        obj = json.loads(line)
        if _expected(line, 8) is None and obj["serviceName"].lower() == "sendrechargereq":
            success = obj["bussinessRst"] == "0000"
            amount = Decimal(str(obj["chargefee"]).strip()).quantize(Decimal("0.000001")) if success else Decimal(0)
            want.append((obj["requestId"], success, amount, amount != 0))
    assert got == sorted(want)
