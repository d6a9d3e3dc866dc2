"""Phrases against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from chargewatch.llm import collocations


def plain_phrases(rows, longest, least, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for width in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            if p in covered and 100 * covered[p] >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts of few words, so that many phrases repeat and tie.
    rng = random.Random(11)
    vocabulary = ["New", "york", "é", "É", "the", "of", "a", "B", "word\x00", "中文", *(f"x{i}" for i in range(40))]
    texts = ["".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for w in rng.choices(vocabulary[:12], k=60)) for _ in range(80)]
    texts += [" ".join(rng.choices(vocabulary, k=50)) for _ in range(20)]
    texts += ["united states of america"] * 30 + ["ha ha ha ha ha ha ha ha ha ha ha ha ha ha", "", None, " .,\n", "x" * 5000]
    return [(text, rng.choice(["en", "fr", None, "und"])) for text in texts]


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (2, 3, 7), (4, 5, 50)])
def test_phrases_match_a_plain_count(spark, rows, longest, least, top):
    docs = spark.createDataFrame([(*row, 1, "n") for row in rows], "text string, lang string, n int, phrase string")
    found = collocations.find_phrases(docs.repartition(5), longest, least, top)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, longest, least, top)


def test_words_without_numbers_count_alike(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "NUMBERED", 8)
    found = collocations.find_phrases(spark.createDataFrame(rows, "text string, lang string"), least=5)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 3, 5, 2000)


def test_no_texts_have_no_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert collocations.find_phrases(docs.limit(0)).count() == 0
    assert collocations.find_phrases(docs.where("text = ''")).count() == 0
