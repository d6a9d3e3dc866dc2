"""Decode landed log lines into text fields and mark each line valid or rejected.

Each line should be one flat JSON object.  Lines that are not, and recharge
requests the reports cannot use, get the first reject reason that applies:

1. ``malformed_json``      non-blank text that is not a JSON object
2. ``missing_service``     blank line, or no ``serviceName``
3. ``missing_result``      recharge request without ``bussinessRst``
4. ``invalid_fee``         successful recharge request whose fee is not a number
5. ``invalid_request_id``  recharge request whose ``requestId`` is absent or
                           shorter than the report's time bucket

Other services are only ever rejected for the first two reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.expressions import sql_is_numeric_text, sql_is_request, sql_is_success
from chargewatch.functions.schema import (
    CORRUPT_COLUMN,
    DAY_LEN,
    INVALID_FEE,
    INVALID_REQUEST_ID,
    LOG_FIELDS,
    MALFORMED_JSON,
    MISSING_RESULT,
    MISSING_SERVICE,
    REQUEST_SERVICE,
    wrapped_log_schema,
)

# Fields the reject rules read; they are always decoded.
_RULE_FIELDS = ("serviceName", "bussinessRst", "chargefee", "requestId")
# The parsed record, null unless the line is one JSON object.
_OBJECT = "_object"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Flag column: the line parsed as a JSON object (blank lines do not).
IS_OBJECT = "is_object"


def _ordered_fields(fields) -> list[str]:
    wanted = set(fields) | set(_RULE_FIELDS)
    unknown = wanted - set(LOG_FIELDS)
    if unknown:
        raise ValueError(f"not log fields: {sorted(unknown)}")
    return [name for name in LOG_FIELDS if name in wanted]


def reject_reason_sql(min_request_id_len: int = DAY_LEN) -> str:
    """SQL text of the first reject reason of a decoded line, null when it is usable.

    A CASE takes the first branch whose condition is true; a null condition
    (for example the service test on a missing ``serviceName``) is not true.
    """
    request = sql_is_request("serviceName")
    return f"""CASE
      WHEN NOT {IS_OBJECT} AND coalesce(line RLIKE '\\\\S', false) THEN '{MALFORMED_JSON}'
      WHEN serviceName IS NULL THEN '{MISSING_SERVICE}'
      WHEN {request} AND bussinessRst IS NULL THEN '{MISSING_RESULT}'
      WHEN {request} AND {sql_is_success("bussinessRst")} AND NOT {sql_is_numeric_text("chargefee")}
        THEN '{INVALID_FEE}'
      WHEN {request} AND (requestId IS NULL OR char_length(requestId) < {int(min_request_id_len)})
        THEN '{INVALID_REQUEST_ID}'
    END"""


def reject_reason(min_request_id_len: int = DAY_LEN) -> Column:
    """The first reject reason of a decoded line as a column."""
    return F.expr(reject_reason_sql(min_request_id_len))


# Everything up to the next bare number, with whole strings skipped, and that number.
# Each match starts where the one before it ended, so nothing inside a string is ever taken for a number.
_BARE_NUMBER = (
    r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[\],}])"
)


def _sql_text(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


_QUOTED_LINE = f"regexp_replace(line, {_sql_text('(?s)' + _BARE_NUMBER)}, '$1\"$2\"')"
# Text that the JSON reader may have printed anew from a bare number.
_REPRINTED = _sql_text(r"^-?[0-9]+[.][0-9]+(E-?[0-9]+)?$")
# A line that could close the array it is parsed in and go on behind it.
_CLOSES_ARRAY = f"contains(line, ']') AND line RLIKE {_sql_text(r'\}\s*\]\s*,')}"


def _with_object(lines: DataFrame, names: list[str]) -> DataFrame:
    """Add the line's record as a struct; null unless the line is exactly one JSON object.

    The JSON reader stops after the first complete value, so the line is parsed
    as the only element of an array inside an object: text after the record, or a
    second record, then breaks the whole.  A line that closes that array itself
    must also parse as a plain value of the object, which such a line breaks.

    The reader prints bare numbers anew (``1000.50`` becomes ``1000.5``) but
    leaves strings alone.  Where a field may be such a print, the line is parsed
    once more with quotes around its numbers.
    """
    schema = wrapped_log_schema(names)
    parsed = lines.select("*", F.inline(F.array(F.from_json(_wrapped("line"), schema, _JSON_OPTIONS))))
    alone = F.concat(F.lit('{"record":'), F.col("line"), F.lit(',"end":1}'))
    plain = F.from_json(alone, f"end INT, {CORRUPT_COLUMN} STRING", _JSON_OPTIONS)
    single = F.when(F.expr(_CLOSES_ARRAY), plain[CORRUPT_COLUMN].isNull() & (plain["end"] == 1)).otherwise(F.lit(True))
    valid = F.expr(f"{CORRUPT_COLUMN} IS NULL AND end = 1 AND size(record) = 1") & single
    values = [f"record[0].{name}" for name in names]
    reprinted = F.expr(" OR ".join(f"{v} = '0' OR (contains({v}, '.') AND {v} RLIKE {_REPRINTED})" for v in values))
    exact = F.from_json(_wrapped(_QUOTED_LINE), schema, _JSON_OPTIONS)["record"][0]
    record = F.when(valid, F.when(reprinted, exact).otherwise(F.col("record")[0]))
    return parsed.select(*(f"`{c}`" for c in lines.columns), F.inline(F.array(F.struct(record.alias(_OBJECT)))))


def _wrapped(line: str) -> Column:
    return F.concat(F.lit('{"record":['), F.expr(line), F.lit('],"end":1}'))


def decode_log(lines: DataFrame, fields=LOG_FIELDS, min_request_id_len: int = DAY_LEN) -> DataFrame:
    """Parse the ``line`` column once and add the fields, ``is_object`` and ``reject_reason``.

    ``fields`` limits the decoded fields to what the caller needs (the reject
    rules' fields are always added).  The JSON is parsed once per line:
    ``inline`` is a generator, which the optimizer does not copy into every use
    of a field the way it does a plain projection, so fields are column reads.
    Fields are text: a string's value, a bare number's literal text, null when
    absent or JSON null.  All other columns of ``lines`` are kept.
    """
    names = _ordered_fields(fields)
    passthrough = [f"`{c}`" for c in lines.columns if c not in names]
    parsed = _with_object(lines.select(*passthrough), names).selectExpr(
        *passthrough, *(f"{_OBJECT}.{name} AS {name}" for name in names), f"{_OBJECT} IS NOT NULL AS {IS_OBJECT}"
    )
    return parsed.selectExpr("*", f"{reject_reason_sql(min_request_id_len)} AS reject_reason")


def lines_that_may_contain(lines: DataFrame, text: str) -> DataFrame:
    """Drop lines that cannot hold a JSON string value containing ``text``.

    A decoded string value appears literally in its line unless the writer
    escaped characters; lines with a backslash are kept for a full parse.  The test runs on the raw text, before the JSON parser, so a
    report about one day, or about recharge requests only, parses only the
    lines that can matter.  It removes nothing the decoded filter would keep.
    """
    return lines.where((F.instr(F.col("line"), text) > 0) | (F.instr(F.col("line"), "\\") > 0))


def request_lines(lines: DataFrame) -> DataFrame:
    """Lines that may be recharge requests: ``sendRechargeReq`` as usual, else in any case, else a backslash."""
    usual = f"contains(line, '{REQUEST_SERVICE}')"
    return lines.where(f"{usual} OR contains(lower(line), '{REQUEST_SERVICE.lower()}') OR instr(line, '\\\\') > 0")


def landed_records(landed: DataFrame, min_request_id_len: int = DAY_LEN) -> DataFrame:
    """Records of the landed table in the shape :func:`decode_log` returns.

    The landed table holds the lines that were valid with the shortest time
    bucket (8 characters), already decoded.  A report that needs a longer
    request id rejects the shorter ones here, exactly as decoding would.
    """
    short = f"{sql_is_request('serviceName')} AND char_length(requestId) < {int(min_request_id_len)}"
    return landed.withColumn("reject_reason", F.expr(f"CASE WHEN {short} THEN '{INVALID_REQUEST_ID}' END"))


def require_valid(decoded: DataFrame) -> DataFrame:
    """Keep valid lines and fail the job on the first rejected one, naming its reason.

    The check and the selection are one expression, so the optimizer cannot
    prune or reorder the validation away.
    """
    reason = F.col("reject_reason")
    failing = F.raise_error(F.concat(F.lit("invalid log line: "), reason))
    return decoded.where(F.when(reason.isNotNull(), failing.cast("boolean")).otherwise(F.lit(True)))


def valid_lines(decoded: DataFrame) -> DataFrame:
    """Lines without a reject reason."""
    return decoded.where(F.col("reject_reason").isNull())


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Lines with a reject reason."""
    return decoded.where(F.col("reject_reason").isNotNull())
