"""A text quality classifier made of a few readable rules.

Small decision trees over text statistics are grown from labelled documents.
Every path from a root to a node is a rule: a conjunction of comparisons.  A
logistic regression with a lasso penalty weighs the rules and sets most weights
to zero.  The rules that are left are compiled into one Spark column, so
scoring needs no model at run time.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from chargewatch.llm.blocks import text_blocks

BLOCK_BYTES = 4 << 20
STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "repeated_neighbours",
    "symbols",
    "digits",
    "sentence_ends",
    "repeated_lines",
    "lines",
)
SYMBOLS = "#*$%&|<>@^~=+_{}[]\\/"

Condition = tuple[int, bool, float]  # statistic, above, threshold


def describe(text: str) -> tuple[float, ...]:
    """The ``STATISTICS`` of a text: its words, and shares or means for the rest."""
    words, lines = text.split(), text.splitlines()
    n, chars = max(len(words), 1), max(len(text), 1)
    return (
        len(words),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        sum(map(text.count, SYMBOLS)) / chars,
        sum(map(text.count, "0123456789")) / chars,
        sum(map(text.count, ".!?")) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        len(lines) / n,
    )


def text_statistics(
    docs: DataFrame, text_column: str = "text", keep: list[str] | None = None, name: str = "statistics"
) -> DataFrame:
    """The columns ``keep`` (all but the text, if not given) with an array ``name``; null counts as empty."""
    keep = [column for column in docs.columns if column != text_column] if keep is None else keep
    # The text goes to Python once, also if it is kept.
    inner = ["text" if column == text_column else f"c{i}" for i, column in enumerate(keep)]
    sent = {"text": text_column} | dict(zip(inner, keep, strict=True))
    source = docs.select(*(F.col(f"`{column}`").alias(c) for c, column in sent.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            found = [describe(text or "") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in inner), pa.array(found, type=pa.list_(pa.float64()))],
                names=[*inner, "statistics"],
            )

    schema = source.select(*inner).schema.add("statistics", ArrayType(DoubleType()))
    return source.mapInArrow(run, schema).toDF(*keep, name)


@dataclass
class RuleEnsemble:
    """Weighted rules; a document's log-odds are ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self, statistics: Column) -> Column:
        """The chance that a document is good, as a Spark column."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))

    def explain(self) -> list[str]:
        """The rules as text, the weightiest first."""
        return [
            f"{weight:+.2f} if " + " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {at:.4g}" for i, above, at in rule)
            for rule, weight in sorted(self.rules, key=lambda x: -abs(x[1]))
        ]


def _holds(conditions: tuple[Condition, ...], statistics: Column) -> Column:
    tests = [statistics[i] > at if above else statistics[i] <= at for i, above, at in conditions]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, path: tuple[Condition, ...]) -> set:
    """The rules of a tree grown on these rows: the path to every node below the root."""
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return set()
    best = (0.0, 0, 0.0)
    parent = len(y) * y.mean() * (1 - y.mean())
    for i in rng.choice(x.shape[1], size=max(2, x.shape[1] // 2), replace=False):
        for at in np.unique(np.quantile(x[:, i], np.linspace(0.02, 0.98, 25))):
            above = x[:, i] > at
            n = above.sum()
            if min(n, len(y) - n) < 5:
                continue
            p, q = y[above].mean(), y[~above].mean()
            gain = parent - n * p * (1 - p) - (len(y) - n) * q * (1 - q)
            best = max(best, (gain, int(i), float(at)))
    if best[0] <= 1e-9:
        return set()
    _, i, at = best
    above = x[:, i] > at
    out = set()
    for side, rows in ((True, above), (False, ~above)):
        rule = (*path, (i, side, at))
        out |= {rule} | _grow(x[rows], y[rows], rng, depth - 1, rule)
    return out


def _lasso(matrix: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    n, m = matrix.shape
    full = np.hstack([np.ones((n, 1)), matrix])
    rate = 4 * n / max(np.linalg.norm(full, 2) ** 2, 1e-9)
    w = v = np.zeros(m + 1)
    prior = np.clip(y.mean(), 0.01, 0.99)
    w[0] = np.log(prior / (1 - prior))
    t = 1.0
    for _ in range(steps):
        gradient = full.T @ (1 / (1 + np.exp(-(full @ v).clip(-30, 30))) - y) / n
        new = v - rate * gradient
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, w, t = new + (t - 1) / later * (new - w), new, later
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 5e-4, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to statistics ``x`` and labels ``y`` (0 or 1); one class alone gives its share as score."""
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    rng = np.random.default_rng(seed)
    found: set = set()
    for _ in range(trees):
        rows = rng.integers(len(y), size=min(len(y), 4000))
        found |= _grow(x[rows], y[rows], rng, depth, ())
    rules = sorted(found)
    held = np.array([np.all([(x[:, i] > at) == above for i, above, at in rule], axis=0) for rule in rules], dtype=float).T
    intercept, weights = _lasso(held, y, penalty)
    return RuleEnsemble(intercept, [(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if abs(w) > 1e-3])


def learn_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> RuleEnsemble:
    """Fit to labelled documents; ``labels`` has the id and ``quality``.

    At most ``max_rows`` labels, drawn evenly, are used, and only their
    documents are described.  Ids labelled twice count as good only if all
    their labels say so; null labels are ignored.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy(id_column).agg(F.min("quality").alias("quality"))
    drawn = marks.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    # max_rows bounds what is broadcast.
    known = docs.select(id_column, text_column).join(F.broadcast(drawn), id_column).select("quality", text_column)
    rows = text_statistics(known, text_column).orderBy(F.xxhash64("statistics")).limit(2 * max_rows).toPandas()
    if rows.empty:
        return fit_rules(np.zeros((0, len(STATISTICS))), np.zeros(0))
    return fit_rules(np.vstack(rows["statistics"]), rows["quality"].to_numpy(float))
