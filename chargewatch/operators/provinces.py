"""The province dimension and the lookup that names each request's province."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.schema import UNKNOWN_PROVINCE


def province_dimension(lines: DataFrame) -> DataFrame:
    """One ``(province_code, province)`` row per code from numbered text lines.

    Blank and white-space-only lines are skipped.  Each other line is split on
    runs of white space; token 1 is the code and token 2 the name, later tokens
    are ignored.  A line with a single token fails the job.  For a code listed
    more than once the line with the largest ``line_no`` wins.  Codes and names
    are kept exactly as written.

    The single-token check sits inside the code expression itself, so any
    query that uses the dimension evaluates it.
    """
    tokens = lines.selectExpr("line_no", "coalesce(regexp_extract_all(line, '\\\\S+', 0), array()) AS tokens")
    code = F.expr(
        "CASE WHEN size(tokens) < 2 THEN CAST(raise_error(concat('province list line ', CAST(line_no AS STRING), "
        "' has no name')) AS STRING) ELSE tokens[0] END"
    )
    return (
        tokens.where("size(tokens) > 0")
        .groupBy(code.alias("province_code"))
        .agg(F.expr("max_by(tokens[1], line_no)").alias("province"))
    )


def attach_province(df: DataFrame, dimension: DataFrame, code_col: str = "province_code") -> DataFrame:
    """Add ``province``: the dimension's name for the exact code text, else ``未知``.

    A many-to-one left join, so the row count never changes.  Absent and empty
    codes, and codes that differ from a listed code only in white space or
    case, are unknown.

    The join carries no broadcast hint.  Spark broadcasts the dimension only
    when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
    and adaptive execution re-checks the actual size after the dimension's
    aggregation; a larger dimension is joined with a shuffle, where adaptive
    skew handling splits a hot code's partition.  The province list is a few
    dozen lines, so in practice every task gets it as a hash map.
    """
    dim = dimension.select(F.col("province_code").alias("_dim_code"), F.col("province").alias("_dim_name"))
    joined = df.join(dim, df[code_col] == dim["_dim_code"], "left")
    return joined.withColumn("province", F.coalesce(F.col("_dim_name"), F.lit(UNKNOWN_PROVINCE))).drop(
        "_dim_code", "_dim_name"
    )


def unresolved_codes(df: DataFrame, dimension: DataFrame, code_col: str = "province_code") -> DataFrame:
    """Rows of ``df`` whose code the dimension does not list (null codes included)."""
    codes = dimension.select(F.col("province_code").alias("_dim_code"))
    return df.join(codes, df[code_col] == codes["_dim_code"], "left_anti")
