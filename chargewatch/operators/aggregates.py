"""Failure and volume aggregates over named recharge requests.

Every aggregate here is a hash aggregate with a partial (map-side) step, so a
task ships at most one row per group to the shuffle however hot a province
or minute is.  Sums of money stay exact decimals, so a total does not depend
on how the data was partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.functions.expressions import amount_sum, money, money_text, sql_percent_text, sql_rate_text


def request_measures(named: DataFrame, keys) -> DataFrame:
    """Per group: ``requests``, ``successes``, ``recharge_count`` and exact ``amount_sum``.

    One pass feeds both the failure and the volume figures.
    """
    return named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_success").alias("successes"),
        F.count_if("is_paid").alias("recharge_count"),
        amount_sum("amount").alias("amount_sum"),
    )


def with_failure_figures(measures: DataFrame) -> DataFrame:
    """Add ``fail_count``, four-decimal ``fail_rate`` and ``fail_percent`` labels."""
    fail = "(requests - successes)"
    return measures.selectExpr(
        "*",
        f"{fail} AS fail_count",
        f"{sql_rate_text(fail, 'requests')} AS fail_rate",
        f"{sql_percent_text(fail, 'requests')} AS fail_percent",
    )


def failure_stats(named: DataFrame, keys) -> DataFrame:
    """Requests, successes, failures and failure rate per group."""
    measures = named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_success").alias("successes"),
    )
    return with_failure_figures(measures)


def unusual_failures(hourly: DataFrame, threshold: float) -> DataFrame:
    """Hours whose failures exceed those expected by ``threshold`` standard deviations or more.

    Expected is what the province's rate over all its hours gives for the hour's
    requests; the deviation is that of independent requests.  Provinces with one
    outcome only have no such hours.
    """
    province = Window.partitionBy("province")  # holds a province's hours, not its requests
    rated = hourly.withColumn("p", F.sum("fail_count").over(province) / F.sum("requests").over(province))
    scored = rated.where("p > 0 AND p < 1").selectExpr("*", "requests * p AS expected_fails")
    scored = scored.selectExpr("*", "(fail_count - expected_fails) / sqrt(requests * p * (1 - p)) AS score")
    return scored.where(F.col("score") >= threshold).select(
        "hour", "province", "requests", "fail_count", "expected_fails", "score"
    )


def recharge_volume(named: DataFrame, keys) -> DataFrame:
    """Paid recharges and their exact fee sum per group (``recharge_count``, ``amount_sum``).

    A fee of 10**26 or more leaves its own group without a sum, not the others.
    Groups with only failures or zero-fee successes stay, with 0 and 0.
    """
    return named.groupBy(*keys).agg(
        F.count_if("is_paid").alias("recharge_count"),
        amount_sum("amount").alias("amount_sum"),
    )


def amount_columns(df: DataFrame, as_text: bool) -> DataFrame:
    """Replace ``amount_sum`` by ``recharge_amount``, rounded half up to 2 decimals."""
    amount = money_text("amount_sum") if as_text else money("amount_sum")
    return df.withColumn("recharge_amount", amount).drop("amount_sum")
