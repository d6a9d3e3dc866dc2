"""Judge URLs by a list of sites and folders, through a blocked Bloom filter.

A listed entry is a host and the start of a path; it fits the host and all its
subdomains.  The entries that could fit a URL are its host's suffixes combined
with its path's prefixes of the listed lengths.  A Bloom filter drops nearly
all of those that are not listed; the few left go to an exact hash join with
the list, which removes the filter's false positives.  The filter's size has an
upper limit, so it can be sent to every task however long the list is: a full
filter lets more through, and the join still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewatch.llm.bloom import may_contain

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, listed: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``listed`` has ``host, path, verdict``; of several entries that fit, the
    longest decides.  Pages that no entry fits get ``default`` and a null
    ``rule``.  A null URL, or one without ``://``, has an empty host and path
    and fits nothing.  Repeated pages each keep their row; an entry listed
    twice counts once; pages' own columns with the added names are replaced.
    """
    entries = listed.select(
        F.concat("host", "path").alias("key"), F.length("path").alias("depth"), F.length("host").alias("width"), "verdict"
    ).groupBy("key").agg(F.min(F.struct("verdict", "depth", "width")).alias("entry"))
    size = entries.agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set("entry.depth").alias("depths"),
        F.max(F.size(F.split(F.expr("left(key, entry.width)"), r"\."))).alias("labels"),
    ).first()

    url = F.col(url_column)
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    # No more lengths than the longest listed path has characters.
    depths = F.array(*[F.lit(d) for d in sorted(size["depths"])]).cast("array<int>")
    # Nor longer suffixes of a host than the longest listed host.
    labels = F.reverse(F.slice(F.reverse(F.split("host", r"\.")), 1, size["labels"] or 1))
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = (
        pages.where("host != ''")
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(depths).alias("depth"))
        .where(F.length("path") >= F.col("depth"))
        .select("host", "path", F.concat("suffix", F.expr("substring(path, 1, depth)")).alias("key"))
    )
    possible = fitting.where(may_contain(entries.select("key"), size["n"], F.col("key")))
    exact = possible.join(entries, "key")
    best = exact.groupBy("host", "path").agg(
        F.max(F.struct(F.length("key").alias("n"), F.col("entry.width").alias("width"), "key", "entry.verdict")).alias("_best")
    )
    return (
        pages.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best.key"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_best")
    )
