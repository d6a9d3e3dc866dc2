"""Reject reasons, field decoding and the fail-fast mode.

Every line below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from chargewatch.functions.schema import LANDED_LOG_SCHEMA
from chargewatch.operators.decode import decode_log, require_valid
from chargewatch.operators.provinces import province_dimension

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)
OK_ID = "20240301100005123000000000000001"


def _log(spark, lines):
    rows = [("c0000/recharge-2024030100.log", i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_LOG_SCHEMA)


def _reasons(spark, lines, min_len=8):
    decoded = decode_log(_log(spark, lines), min_request_id_len=min_len)
    return [r.reject_reason for r in decoded.orderBy("line_no").collect()]


def req(**fields):
    base = {"serviceName": "sendRechargeReq", "bussinessRst": "0000", "chargefee": "100", "requestId": OK_ID}
    base.update(fields)
    parts = []
    for key, value in base.items():
        if value is None:
            continue
        parts.append(f'"{key}":{value}' if isinstance(value, int) else f'"{key}":"{value}"')
    return "{" + ",".join(parts) + "}"


CASES = [
    ('{"serviceName":"sendRechargeReq","bussinessRst":"00', "malformed_json"),
    ("[" + req() + "]", "malformed_json"),
    ("-- collector restarted --", "malformed_json"),
    ("null", "malformed_json"),
    ("", "missing_service"),
    ("   \t ", "missing_service"),
    ("{}", "missing_service"),
    (req(serviceName=None), "missing_service"),
    (req(bussinessRst=None), "missing_result"),
    (req(chargefee=""), "invalid_fee"),
    (req(chargefee=" "), "invalid_fee"),
    (req(chargefee="abc"), "invalid_fee"),
    (req(chargefee="NaN"), "invalid_fee"),
    (req(chargefee="1,000"), "invalid_fee"),
    (req(chargefee=None), "invalid_fee"),
    (req(requestId=None), "invalid_request_id"),
    (req(requestId="2024030"), "invalid_request_id"),
    # valid lines
    (req(), None),
    (req(chargefee=1000), None),
    (req(chargefee=" -12.5 "), None),
    (req(chargefee="1e3"), None),
    (req(bussinessRst="9999", chargefee="abc"), None),
    (req(bussinessRst="9999", chargefee=None), None),
    (req(provinceCode="35 1"), None),
    (req(requestId="REQ-00000000000000000000"), None),
    (req(serviceName=" sendRechargeReq", bussinessRst=None, requestId=None), None),
    (req(serviceName="payNotifyReq", bussinessRst=None, chargefee="abc", requestId=None), None),
    ('{"serviceName":"payNotifyReq","traceId":"x"}', None),
]


def test_reject_reasons_in_order(spark):
    assert _reasons(spark, [line for line, _ in CASES]) == [reason for _, reason in CASES]


def test_request_id_length_depends_on_bucket(spark):
    line = req(requestId="20240301100")
    assert _reasons(spark, [line], 8) == [None]
    assert _reasons(spark, [line], 12) == ["invalid_request_id"]


def test_fields_keep_number_text_and_unicode(spark):
    lines = [req(chargefee=1000, retMsg="\\u5904\\u7406\\u6210\\u529f"), '{"serviceName":"x","provinceCode":null}']
    rows = decode_log(_log(spark, lines)).orderBy("line_no").collect()
    assert rows[0].chargefee == "1000"
    assert rows[0].retMsg == "处理成功"
    assert rows[1].provinceCode is None
    assert rows[1].is_object


def test_malformed_lines_have_no_fields(spark):
    rows = decode_log(_log(spark, ['{"serviceName":"sendRechargeReq","bussinessRst":bad}'])).collect()
    assert rows[0].serviceName is None and rows[0].reject_reason == "malformed_json"
    assert not rows[0].is_object


def test_fail_fast_names_the_reason(spark):
    decoded = decode_log(_log(spark, [req(), req(bussinessRst=None)]))
    with pytest.raises(Exception, match="missing_result"):
        require_valid(decoded).count()
    assert require_valid(decode_log(_log(spark, [req()]))).count() == 1


def test_single_token_province_line_fails(spark):
    lines = spark.createDataFrame([(1, "100 Alpha"), (2, "  "), (3, "200")], "line_no long, line string")
    with pytest.raises(Exception, match="province list line 3"):
        province_dimension(lines).collect()


def test_province_tokens(spark):
    lines = spark.createDataFrame(
        [(1, "  117\tVantreuil  "), (2, "127\tGorran Vale"), (3, "#  maintained by ops"), (4, ""), (5, "117 Other")],
        "line_no long, line string",
    )
    rows = sorted(tuple(r) for r in province_dimension(lines).collect())
    assert rows == [("#", "maintained"), ("117", "Other"), ("127", "Gorran")]


def test_unknown_field_is_refused(spark):
    with pytest.raises((ValueError, AnalysisException)):
        decode_log(_log(spark, [req()]), fields=("noSuchField",))


def test_bare_number_fees_keep_their_literal_text(spark):
    lines = [
        '{"serviceName":"payNotifyReq","chargefee":1000.50,"shouldfee":1e3}',
        '{"serviceName":"payNotifyReq","chargefee": -0 ,"shouldfee":12}',
        '{"serviceName":"payNotifyReq","chargefee":"100.30","shouldfee":"1.0E3"}',
        '{"serviceName":"payNotifyReq","retMsg":"say \\"chargefee\\": 7.50","chargefee":7.5}',
        '{"serviceName":"payNotifyReq","x":{"chargefee":5.0}}',
        '{"serviceName":"payNotifyReq","chargefee":2.50E+2}',
    ]
    rows = decode_log(_log(spark, lines)).orderBy("line_no").collect()
    assert [(r.chargefee, r.shouldfee) for r in rows] == [
        ("1000.50", "1e3"),
        ("-0", "12"),
        ("100.30", "1.0E3"),
        ("7.5", None),
        (None, None),
        ("2.50E+2", None),
    ]


def test_text_that_is_not_one_json_object_is_malformed(spark):
    # Made-up lines: each is broken in its own way.
    good = '{"serviceName":"payNotifyReq"}'
    broken = [good + " trailing", good + good, good + "," + good, good + "}", good + "]", good + ',"q":1', "null", "5"]
    broken += ['{"serviceName":"a"}],"x":[{"b":1}', '{"serviceName":"a"} ] , "end":1, "x":[{"b":1}', good + '],"end":1}']
    broken += ['{"serviceName":"a","sysId":01}', '{"serviceName":"a","sysId":1.}', '{"serviceName":"a","sysId":-}', '{5:"a"}']
    broken += ["{'serviceName':'payNotifyReq'}", '{"serviceName":NaN}', "[" + good + "]", '"text"']
    lines = spark.createDataFrame([(x,) for x in [*broken, good, " ", None]], "line string")
    found = {r.line: (r.is_object, r.reject_reason) for r in decode_log(lines).collect()}
    assert {x: found[x] for x in broken} == {x: (False, "malformed_json") for x in broken}
    assert found[good] == (True, None)
    assert found[" "] == found[None] == (False, "missing_service")


def test_strings_are_never_taken_for_numbers(spark):
    # Made-up lines: the same field as a number in a nested object, and values full of quotes, digits and brackets.
    lines = [
        ('{"serviceName":"a","x":{"chargefee":10.5},"chargefee":"10.50"}', "10.50", None),
        (r'{"serviceName":"a","retMsg":"\",\":5,\\","chargefee":1.50}', "1.50", '",":5,\\'),
        ('{"serviceName":"a","retMsg":": 5, [7.0] -1e5, }],\\n","chargefee":7.0,"x":[1,{"y":2}],"z":[{"b":1}],"q":3}', "7.0", ": 5, [7.0] -1e5, }],\n"),
        ('{"serviceName":"a","retMsg":"' + "at x.y(Z:10)\\n\\t" * 3000 + '","chargefee":5.00}', "5.00", "at x.y(Z:10)\n\t" * 3000),
    ]
    found = {r.line: (r.chargefee, r.retMsg) for r in decode_log(spark.createDataFrame([x[:1] for x in lines], "line string")).collect()}
    assert found == {line: (fee, message) for line, fee, message in lines}


def test_parse_is_not_repeated_in_the_plan(spark):
    decoded = decode_log(_log(spark, [req()])).where("reject_reason IS NULL AND serviceName = 'x' AND chargefee > '1'")
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    generators = [x for x in plan.splitlines() if "Generate inline" in x]
    assert plan.count("from_json") == sum(x.count("from_json") for x in generators)


def test_every_bare_number_keeps_its_literal_text(spark):
    lines = spark.createDataFrame([('{"serviceName":"payNotifyReq","sysId":1.50,"serverPort":1.5e3,"orderId":-0}',)], "line string")
    row = decode_log(lines).first()
    assert (row.sysId, row.serverPort, row.orderId) == ("1.50", "1.5e3", "-0")


def test_very_large_and_very_small_fees_are_paid(spark):
    from decimal import Decimal

    from chargewatch.operators.requests import recharge_requests

    lines = spark.createDataFrame([(req(chargefee=x),) for x in ("1e20", "0.0000001", "1e-40", "0e5", "-0.00")], "line string")
    rows = recharge_requests(decode_log(lines)).collect()
    assert [r.is_paid for r in rows] == [True, True, True, False, False]
    assert [r.amount for r in rows[:2]] == [Decimal("1e20"), Decimal("1e-7")]


def test_one_enormous_fee_leaves_other_totals_alone(spark):
    from chargewatch.plans import reports

    # Made-up requests in two minutes; one fee has more digits than any sum can hold.
    ids = [OK_ID, OK_ID, OK_ID.replace("0301100005", "0301100105")]
    lines = [req(chargefee=fee, requestId=i, provinceCode="1") for fee, i in zip(["1e30", "5", "7.5"], ids)]
    provinces = spark.createDataFrame([(1, "1 North")], "line_no long, line string")
    report = reports.minute_recharge_volume(_log(spark, lines), provinces)
    assert [tuple(r) for r in report.collect()] == [("202403011000", "North", 2, None), ("202403011001", "North", 1, "7.50")]
    assert [r.line for r in reports.minute_report_lines(report).collect()][0] == "(202403011000,North,2,)"
