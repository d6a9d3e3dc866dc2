"""How many phone numbers recharge, and for how long they stay.

Input rows are paid recharges with a ``day`` (first 8 characters of the request
id) and a ``phoneno``; rows without a number or whose day is no calendar date
are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.functions.expressions import compact_instant, utc_date

# A sketch of 2**14 registers estimates with a standard error of 0.8 %.
SKETCH_LG_K = 14


def dated_recharges(paid: DataFrame) -> DataFrame:
    """``date`` and ``phoneno`` of the recharges that have both."""
    date = utc_date(compact_instant(F.concat("day", F.lit("0" * 9))))
    return paid.where("phoneno != ''").select(date.alias("date"), "phoneno").where("date IS NOT NULL")


def weekly_retention(paid: DataFrame) -> DataFrame:
    """Numbers of each week's newcomers that recharged in that week and in each later one.

    A number is reduced to the set of its weeks before anything is shuffled,
    so one that recharges all the time weighs no more than others.
    """
    weeks = dated_recharges(paid).select("phoneno", F.trunc("date", "week").alias("week"))
    phones = weeks.groupBy("phoneno").agg(F.collect_set("week").alias("weeks"))
    active = phones.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("phones"))
    newcomers = F.max(F.when(F.col("week") == F.col("cohort"), F.col("phones"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_format("cohort", "yyyyMMdd").alias("cohort_week"),
        (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later"),
        "phones",
        (F.col("phones") / newcomers).alias("share"),
    )


def write_daily_phones(paid: DataFrame, path: str) -> None:
    """Store one small summary per date: a sketch of the numbers that recharged.

    Each date is a partition.  Writing some dates again replaces only those, so
    a daily job passes the new day's recharges and keeps the rest.
    """
    daily = dated_recharges(paid).groupBy("date").agg(F.hll_sketch_agg("phoneno", SKETCH_LG_K).alias("phones"))
    daily = daily.repartition("date")
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def read_daily_phones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("phones binary, date date").parquet(path)


def phones_in_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct numbers of any ranges of dates, from the stored summaries alone.

    ``ranges`` has ``last`` (a date) and ``days``, the length of the range that
    ends with it.  Dates without a summary add nothing; a range without any has
    no row.
    """
    dates = ranges.selectExpr("last", "days", "explode(sequence(date_sub(last, days - 1), last)) AS date")
    merged = dates.join(daily, "date").groupBy("last", "days").agg(F.hll_union_agg("phones").alias("phones"))
    return merged.select("last", "days", F.hll_sketch_estimate("phones").alias("phones"))


def active_phones(daily: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each stored date, the estimated numbers that recharged in the last ``lengths`` days."""
    days = F.explode(F.array(*(F.lit(n) for n in lengths)))
    ranges = daily.select(F.col("date").alias("last"), days.alias("days"))
    return phones_in_ranges(daily, ranges).select(F.date_format("last", "yyyyMMdd").alias("day"), "days", "phones")
