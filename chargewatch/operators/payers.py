"""Groups of phone numbers that pay for each other's recharges.

Groups are found by rewiring links step by step until each number is linked to
the first number of its group and to nothing else.  Every step is an aggregate
and a join on the number, so a reseller that pays for very many others is
combined before the shuffle and can be split by Spark's handling of skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.expressions import sql_is_not_zero, sql_is_request, sql_is_success
from chargewatch.session import checkpoint_dir


def payer_links(decoded: DataFrame) -> DataFrame:
    """Distinct pairs of different numbers, ``high`` after ``low``, of which one paid for the other."""
    paid = decoded.where(
        f"reject_reason IS NULL AND {sql_is_request('serviceName')} AND {sql_is_success('bussinessRst')}"
        f" AND {sql_is_not_zero('chargefee')} AND phoneno != '' AND payPhoneNo != '' AND phoneno != payPhoneNo"
    )
    pairs = paid.selectExpr("greatest(phoneno, payPhoneNo) AS high", "least(phoneno, payPhoneNo) AS low")
    return pairs.distinct()


def _link_later_to_first(links: DataFrame) -> DataFrame:
    """Link each number's later neighbours to the first among the number and its neighbours."""
    both = links.unionByName(links.selectExpr("low AS high", "high AS low"))
    first = both.groupBy("high").agg(F.min("low").alias("first")).selectExpr("high AS low", "least(high, first) AS first")
    return links.join(first, "low").selectExpr("high", "first AS low").distinct()


def _link_earlier_to_first(links: DataFrame) -> DataFrame:
    """Link each number and its earlier neighbours to the first of these neighbours."""
    first = links.groupBy("high").agg(F.min("low").alias("first"))
    moved = links.join(first, "high").where("low != first").selectExpr("low AS high", "first AS low")
    return first.selectExpr("high", "first AS low").unionByName(moved).distinct()


def _state(links: DataFrame):
    """A summary that changes whenever the links do."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def linked_groups(links: DataFrame) -> DataFrame:
    """``phone, group_id, group_size`` of all numbers in ``links``; the group's id is its first number.

    The links are checkpointed after each step, so a lost executor costs one
    step.  A chain of n numbers needs about log n steps.
    """
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    before, now = None, _state(links)
    while now != before:
        links = _link_earlier_to_first(_link_later_to_first(links)).checkpoint()
        before, now = now, _state(links)
    sizes = links.groupBy("low").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = links.join(sizes, "low").selectExpr("high AS phone", "low AS group_id", "group_size")
    return members.unionByName(sizes.selectExpr("low AS phone", "low AS group_id", "group_size"))
