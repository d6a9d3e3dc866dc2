"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, either built with
``pyspark.sql.functions`` or written as Spark SQL text, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargewatch.functions.schema import REQUEST_SERVICE, SUCCESS_CODE

# A finite decimal number, optionally signed, with fraction and exponent.
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Exactly 17 ASCII digits: yyyyMMddHHmmssSSS.
_COMPACT_TIME = r"^[0-9]{17}$"
# A number that is not zero: a digit from 1 to 9 stands before any exponent.
_NOT_ZERO = r"^[+-]?[0.]*[1-9]"
# Fees and their sums are exact decimals: 26 digits before the point, 12 after it.
AMOUNT_TYPE = "decimal(38,12)"
MONEY_TYPE = "decimal(38,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- SQL text
# The same rules as Spark SQL expression text over column names.  A whole
# expression then costs one call into the JVM to build, which matters for the
# long CASE expressions every report evaluates.

def sql_is_request(service: str) -> str:
    return f"lower({service}) = '{REQUEST_SERVICE.lower()}'"


def sql_is_success(result: str) -> str:
    return f"coalesce({result} = '{SUCCESS_CODE}', false)"


def sql_trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^\\\\s+|\\\\s+$', '')"


def sql_is_numeric_text(text: str) -> str:
    pattern = _NUMERIC_TEXT.replace("\\", "\\\\")
    return f"coalesce({sql_trimmed(text)} RLIKE '{pattern}', false)"


def sql_fee_amount(fee: str) -> str:
    """SQL text of a numeric fee's exact value; null for one that is too large for the type."""
    return f"CASE WHEN {sql_is_numeric_text(fee)} THEN try_cast({sql_trimmed(fee)} AS {AMOUNT_TYPE}) END"


def sql_is_not_zero(fee: str) -> str:
    """SQL text of whether a numeric fee differs from zero, however small it is."""
    pattern = _NOT_ZERO.replace("\\", "\\\\")
    return f"coalesce({sql_is_numeric_text(fee)} AND {sql_trimmed(fee)} RLIKE '{pattern}', false)"


def sql_number_key(text: str) -> str:
    """SQL text that is equal for numeric texts of equal value, whatever their size: ``1000``, ``1000.0``, ``1e3``."""
    number = sql_trimmed(text)
    pattern = r"'^[+-]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))?$'"
    whole, fraction, exponent = (f"regexp_extract({number}, {pattern}, {i})" for i in (1, 2, 3))
    digits = f"ltrim('0', concat({whole}, {fraction}))"
    shift = f"coalesce(try_cast({exponent} AS DECIMAL(38,0)), 0) - char_length({fraction})"
    zeros = f"char_length({digits}) - char_length(rtrim('0', {digits}))"
    sign = f"CASE WHEN {number} LIKE '-%' THEN '-' ELSE '' END"
    return f"concat({sign}, rtrim('0', {digits}), 'e', CAST({shift} + {zeros} AS STRING))"


def sql_prefix_bucket(text: str, length: int) -> str:
    return f"CASE WHEN char_length({text}) >= {length} THEN substring({text}, 1, {length}) END"


def sql_rate_basis_points(numerator: str, denominator: str) -> str:
    return f"(CAST({numerator} AS BIGINT) * 20000 + {denominator}) div (CAST({denominator} AS BIGINT) * 2)"


def _sql_fixed_point(units: str, scale: int) -> str:
    base = 10**scale
    return f"concat(CAST(({units}) div {base} AS STRING), '.', lpad(CAST(pmod({units}, {base}) AS STRING), {scale}, '0'))"


def sql_rate_text(numerator: str, denominator: str) -> str:
    """SQL text of a ratio with exactly four decimals, half up: ``0.6667``."""
    return _sql_fixed_point(sql_rate_basis_points(numerator, denominator), 4)


def sql_percent_text(numerator: str, denominator: str) -> str:
    """SQL text of the four-decimal rate as a percent label: ``66.67%``."""
    return f"concat({_sql_fixed_point(sql_rate_basis_points(numerator, denominator), 2)}, '%')"


# ---------------------------------------------------------------- predicates

def is_request(service) -> Column:
    """True for a recharge request: the service name ignoring case, untrimmed."""
    return F.lower(col(service)) == REQUEST_SERVICE.lower()


def is_success(result) -> Column:
    """True only for the exact result code ``0000``; null codes are not successes."""
    return F.coalesce(col(result) == SUCCESS_CODE, F.lit(False))


# ---------------------------------------------------------------- time buckets

def compact_instant(text) -> Column:
    """Parse ``yyyyMMddHHmmssSSS`` as a UTC instant; null unless it is a real one.

    Spark's datetime patterns cannot read 17 adjacent digits, so a dot and a
    zone designator are inserted first.  The explicit ``Z`` makes the result
    independent of the session time zone, and ``try_to_timestamp`` turns month
    13 or 30 February into null.
    """
    c = col(text)
    spaced = F.concat(F.substring(c, 1, 14), F.lit("."), F.substring(c, 15, 3), F.lit("Z"))
    return F.when(
        F.coalesce(c.rlike(_COMPACT_TIME), F.lit(False)),
        F.try_to_timestamp(spaced, F.lit("yyyyMMddHHmmss.SSSX")),
    )


def elapsed_ms(start_text, end_text) -> Column:
    """Milliseconds from one compact time to another; may be negative."""
    return F.unix_millis(compact_instant(end_text)) - F.unix_millis(compact_instant(start_text))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- numbers as text

def money(amount) -> Column:
    """An exact amount rounded half up to two decimals."""
    return F.round(col(amount), 2).cast(MONEY_TYPE)


def amount_sum(amount) -> Column:
    """The exact sum of a group's amounts; null if it, or one of them, is too large to be stated."""
    return F.when(F.count(col(amount)) == F.count(F.lit(1)), F.try_sum(col(amount)))


def money_text(amount) -> Column:
    """An exact amount as plain text with two decimals: ``1250.50``, ``-200.00``."""
    return money(amount).cast("string")


# ---------------------------------------------------------------- text

def console_line(*parts) -> Column:
    """A report row as a console line: ``(a,b,c,d)`` with no spaces added; a null is empty."""
    texts = [F.coalesce(col(p).cast("string"), F.lit("")) for p in parts]
    return F.concat(F.lit("("), F.concat_ws(",", *texts), F.lit(")"))
