"""Rate, percent and money labels against Python's decimal rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from chargewatch.functions.expressions import money_text, sql_percent_text, sql_rate_text


def _expected(f, n):
    rate = (Decimal(f) / Decimal(n)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    percent = (rate * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return f"{rate:.4f}", f"{percent:.2f}%"


def test_every_fraction_up_to_300(spark):
    pairs = [(f, n) for n in range(1, 301) for f in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "f long, n long")
    out = df.select(
        "f",
        "n",
        F.expr(sql_rate_text("f", "n")).alias("sql_rate"),
        F.expr(sql_percent_text("f", "n")).alias("sql_percent"),
    ).collect()
    assert len(out) == len(pairs)
    for r in out:
        assert (r.sql_rate, r.sql_percent) == _expected(r.f, r.n), (r.f, r.n)


def test_money_text(spark):
    values = ["0", "-0", "1250.5", "-200", "0.005", "-0.005", "123456789012.345678", "0.004999"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", money_text(F.col("v").cast("decimal(24,6)")).alias("text")
    )
    got = {r.v: r.text for r in df.collect()}
    for v in values:
        assert got[v] == f"{Decimal(v).quantize(Decimal('0.01'), rounding=ROUND_HALF_UP):.2f}".replace("-0.00", "0.00")
