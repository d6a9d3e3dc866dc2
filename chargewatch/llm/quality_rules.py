"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its signals, say the share of symbols,
exceeds a cutoff.  The cutoffs are not guessed.  In every stratum of text
length the rules are tightened step by step, in an order fixed beforehand: each
step lowers one signal's cutoff.  Among the stratum's labelled good documents
all rules together reject some number wrongly, and an exact binomial test tells
whether their true rate of false rejections can still be above the allowed
risk.  The first step that fails ends the tightening, so the tests of one
stratum need no correction for their number, and few labels suffice.

The order must not depend on the good documents that it is tested with.  It
comes from those of the other strata, cheapest step first, and from the
labelled bad documents: of equally cheap signals, the one that catches most of
them goes first.

Everything runs on built-in Spark functions: one pass over the texts and no
shuffle of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"

# Each signal with its possible cutoffs, the strictest first.
SIGNALS: dict[str, tuple[float, ...]] = {
    "symbol_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeated_word_share": (0.1, 0.15, 0.2, 0.25, 0.3, 0.4),
    "mean_word_length": (8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
}
# Upper ends, in words, of all strata but the last.
LENGTH_BANDS = (100, 300, 1000)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered_words(windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more; ``windows`` holds one hash per window."""

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]),
        )
        return F.transform(same, lambda x: x["i"])

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            places,
            start,
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return covered(F.sort_array(let(ordered, repeated)))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add counts of words, characters, symbols, repeated lines and repeated words.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty and an empty text has zero everywhere.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.withColumn("words", F.array_remove(F.split(text, SPACES + "+"), ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    counted = split.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.slice(hashes, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    covered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered_words(F.col("windows")))
    return counted.select(
        *docs.columns,
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or more than half of the words inside repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _signals() -> dict[str, Column]:
    return {
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": F.try_divide("n_repeat_words", "n_words"),
        "mean_word_length": F.try_divide("word_chars", "n_words"),
    }


def _stratum() -> Column:
    return sum(((F.col("n_words") >= end).cast("int") for end in LENGTH_BANDS), F.lit(0))


def chance_of_at_most(k: Column, n: Column, risk: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``risk``, for k below ``n * risk``; else 1."""
    odds = F.log(F.lit(risk / (1 - risk)))
    none = n * F.log(F.lit(1 - risk))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + odds + F.log((n - i + 1) / i)
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    counts = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(counts, F.struct(none.alias("term"), none.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(k < n * risk, total).otherwise(F.lit(1.0))


def _step_orders(labelled: DataFrame) -> list[list[tuple[str, float]]]:
    """For each stratum all (signal, cutoff) steps in the order in which they are tried."""
    signals = _signals()
    steps = [(name, cutoff) for name, cutoffs in SIGNALS.items() for cutoff in sorted(cutoffs, reverse=True)]
    over = [F.count_if(signals[name] > cutoff).alias(f"over_{i}") for i, (name, cutoff) in enumerate(steps)]
    counts = labelled.groupBy(_stratum().alias("stratum"), (F.col("quality") == 1).alias("good")).agg(*over).collect()
    caught = {
        name: sum(row[f"over_{i}"] for row in counts if not row.good for i, step in enumerate(steps) if step[0] == name)
        for name in SIGNALS
    }

    def order(stratum: int) -> list[tuple[str, float]]:
        others = [row for row in counts if row.good and row.stratum != stratum]
        wrong = {step: sum(row[f"over_{i}"] for row in others) for i, step in enumerate(steps)}
        # Sorting is stable, so a signal's cutoffs stay in order, the loosest first.
        return sorted(steps, key=lambda step: (wrong[step], -caught[step[0]], list(SIGNALS).index(step[0])))

    return [order(stratum) for stratum in range(len(LENGTH_BANDS) + 1)]


def choose_cutoffs(labelled: DataFrame, risk: float, error: float) -> DataFrame:
    """One row per stratum with a cutoff, or null, for each signal.

    ``labelled`` holds the statistics of labelled documents and ``quality``, 1
    for good.  With probability ``1 - error``, in every stratum all rules
    together reject at most the share ``risk`` of good documents.
    """
    orders = _step_orders(labelled)
    signals, stratum = _signals(), _stratum()
    steps = range(len(orders[0]))
    # The step from which on a document is rejected.
    rejected_at = F.least(
        *[
            F.when(signals[name] > cutoff, F.get(F.array(*[F.lit(o.index((name, cutoff))) for o in orders]), stratum))
            for name, cutoff in orders[0]
        ]
    )
    good = labelled.where("quality = 1").select(stratum.alias("stratum"), rejected_at.alias("step"))
    wrong = [F.count_if(F.col("step") <= i).alias(f"wrong_{i}") for i in steps]
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *wrong)
    level = error / len(orders)
    passed = [(chance_of_at_most(F.col(f"wrong_{i}"), F.col("n"), risk) <= level).alias(f"passed_{i}") for i in steps]
    results = {row.stratum: row for row in counts.select("stratum", *passed).collect()}

    def chosen(number: int, order: list[tuple[str, float]]) -> Column:
        cutoffs: dict[str, float] = {}
        for i, (name, cutoff) in enumerate(order):
            if number not in results or not results[number][f"passed_{i}"]:
                break
            cutoffs[name] = cutoff
        values = [F.lit(cutoffs.get(name)).cast("double").alias(f"{name}_cutoff") for name in SIGNALS]
        return F.struct(F.lit(number).alias("stratum"), *values)

    rows = F.array(*[chosen(number, order) for number, order in enumerate(orders)])
    return labelled.sparkSession.range(1).select(F.inline(rows))


def apply_rules(stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules``, the names of the signals over their cutoff."""
    signals = _signals()
    over = [F.when(signals[name] > F.col(f"{name}_cutoff"), F.lit(name)) for name in SIGNALS]
    # One row per stratum, of which the bands fix the number.
    joined = stats.withColumn("stratum", _stratum()).join(F.broadcast(cutoffs), "stratum", "left")
    return (
        joined.withColumns({"base_failed": base_failed(), "failed_rules": F.array_compact(F.array(*over))})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", *(f"{name}_cutoff" for name in SIGNALS))
    )


def judge_documents(
    stats: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05, id_column: str = "doc_id"
) -> DataFrame:
    """Choose cutoffs from labelled documents and apply them to all.

    ``stats`` comes from :func:`text_statistics`, better stored first because
    it is read several times.  ``labels`` has the id and ``quality``, 1 for
    good; ids that repeat must agree to count as good, null labels are ignored.
    A stratum with too few good labels for any test, 217 at the default risk
    and error, has only the base rules.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy(id_column).agg(F.min("quality").alias("quality"))
    labelled = stats.drop("quality").join(known, id_column).where(~base_failed())
    return apply_rules(stats, choose_cutoffs(labelled, risk, error))
