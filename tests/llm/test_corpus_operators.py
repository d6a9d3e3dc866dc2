"""The corpus operators on small made-up rows, against brute force or an exact round trip."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from chargewatch.llm import (
    language,
    nearest,
    packing,
    pieces,
    quality_rules,
    queries,
    repeated_strings,
    rule_ensemble,
    sharding,
    shingle_join,
    urls,
)

SCHEMA = "doc_id long, text string, node string, c0 int"  # extra columns with names the operators use inside


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def texts() -> list[str | None]:
    """Made-up texts: plain, near copies, copies, a shared passage, odd and empty ones."""
    base, passage = words(1, 200), " ".join(words(2, 60))
    near = [*base[:50], "changed", *base[51:]]
    edge = " ".join(words(3, 4000))
    return [
        " ".join(base), " ".join(near), " ".join(base), " ".join(words(4, 80)) + " " + passage,
        passage + " " + " ".join(words(5, 90)), "Three Short words", "three short WORDS", "", None, " \n\t ",
        edge, "a  b   c \n  d <|endoftext|> e  f ", "ab" * 400, "é" * 150 + "\n" + "é" * 150, "x",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "n", 1) for i, text in enumerate(texts())]
    rows += [rows[5], (None, texts()[0], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_text_statistics_match_a_plain_count(docs):
    def count(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        return len(found), sum(map(len, found)), len(covered)

    for row in quality_rules.text_statistics(docs).collect():
        assert (row.n_words, row.word_chars, row.n_repeat_words) == count(row.text), row.text


def test_chances_are_exact(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(0, 50), (3, 100), (7, 400)]
    rows = spark.createDataFrame(cases, "k long, n long")
    rows = rows.select("k", "n", quality_rules.chance_of_at_most(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for k, n, p in rows:
        assert p == pytest.approx(sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_rules_reject_junk_and_keep_good_text(spark):
    # Made-up corpus: one document in ten is full of symbols.
    junk = lambda i: i % 10 == 0
    rows = [(i, " ".join(f"{w}$$" if junk(i) else w for w in words(i, 60)), int(not junk(i))) for i in range(4000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = quality_rules.text_statistics(known).drop("quality")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(stats, known.select("doc_id", "quality")).collect()}
    assert all(kept[i] == (not junk(i)) for i in range(4000))
    unlabelled = quality_rules.judge_documents(stats, known.select("doc_id", "quality").limit(0))
    assert unlabelled.where("NOT kept AND NOT base_failed").count() == 0


def test_few_labels_suffice_for_rules(spark):
    # Made-up corpus: 240 good texts in each of two strata, some good short ones with repeated lines, and junk full of symbols.
    rows = []
    for i in range(540):
        text = words(i, 60 if i % 2 else 120)
        if i % 9 == 0:
            rows.append((i, " ".join(f"{w}$$" for w in text), 0))
        elif i % 60 == 1:
            rows.append((i, " ".join(text) + "\nmore" * 9, 1))
        else:
            rows.append((i, " ".join(text), 1))
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = quality_rules.text_statistics(known).drop("quality")
    judged = quality_rules.judge_documents(stats, known.select("doc_id", "quality")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {i for i, _, quality in rows if not quality}


def test_urls_follow_the_longest_listed_entry(spark):
    listed = spark.sql("SELECT * FROM VALUES ('a.com','/x/','block'), ('com','/','allow'), ('b.a.com','/x/','allow') AS t(host,path,verdict)")
    cases = {
        "http://A.com/x/1": ("a.com/x/", "block"), "http://b.a.com/x/?q": ("b.a.com/x/", "allow"),
        "http://c.a.com/x/y#z": ("a.com/x/", "block"), "http://xa.com/x/": ("com/", "allow"),
        "http://" + "a." * 20_000 + "a.com/x/": ("a.com/x/", "block"), "http://a.com": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in [*cases, "http://A.com/x/1"]], "url string, rule string, best int")
    rows = urls.judge_urls(pages, listed).collect()
    assert len(rows) == len(cases) + 1
    assert all((r.rule, r.verdict) == cases[r.url] for r in rows)
    assert urls.judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_similar_documents_match_brute_force(docs):
    rows = docs.collect()
    sets = []
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        width = max(1, min(5, len(found)))
        sets.append({tuple(found[i : i + width]) for i in range(len(found) - width + 1)})
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = [(r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    assert sorted(map(tuple, shingle_join.join_similar(docs).collect()), key=str) == sorted(want, key=str)
    assert shingle_join.join_similar(docs.limit(0)).count() == 0


def test_repeated_strings_match_brute_force(docs):
    raw = [(r.text or "").encode() for r in docs.collect()]
    times = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    want = []
    for b in raw:
        gone = {i + j for i in range(len(b) - 199) if times[b[i : i + 200]] > 1 for j in range(200)}
        want.append(bytes(x for i, x in enumerate(b) if i not in gone))
    rows = repeated_strings.remove_repeated_strings(docs, length=200).collect()
    assert sorted(bytes(r.kept) for r in rows) == sorted(want)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)
    assert repeated_strings.remove_repeated_strings(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="length"):
        repeated_strings.remove_repeated_strings(docs, length=1500)


def test_slots_balance_bytes_and_move_little(spark):
    records = spark.range(5000).selectExpr("id", "100 + id % 900 AS size").withColumn("virtual_slot", sharding.slot_of("id"))
    totals = sharding.slot_totals(records)
    first = sharding.rebalance(totals, 7)
    placed = sharding.place(records, first, ["id"]).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, positions in placed.groupby("shard")["position"]:
        assert sorted(positions) == list(range(len(positions)))
    grown = sharding.rebalance(totals, 8, first).toPandas().merge(first.toPandas(), on="virtual_slot")
    assert len(grown) == sharding.SLOTS and (grown.shard_x != grown.shard_y).mean() < 0.2
    assert sharding.rebalance(totals.limit(0), 3).count() == sharding.SLOTS


def test_search_matches_all_inner_products(spark):
    rng = np.random.default_rng(3)
    data = np.floor(rng.normal(size=(400, 8)) * 20)
    data[100:250] = data[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(None, rows[0][1]), (900, None), (950, [1.0, None] * 4), (1000, [float("nan")] * 8), (1050, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>")
    want = []
    for q in range(0, 400, 50):
        scores = sorted((-int(data[i] @ data[q]), i) for i in range(400) if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, nearest.top_k(vectors, "vec_id % 50 = 0").collect())) == want
    assert nearest.top_k(vectors.limit(0), "vec_id % 50 = 0").count() == 0


def test_search_leaves_out_vectors_that_are_not_finite(spark, tmp_path):
    # Made-up vectors, three of them broken on purpose.
    rows = [(i, [float(i), 1.0]) for i in range(1, 8)]
    rows += [(0, [float("nan"), 1.0]), (50, [1.0, 0.0]), (60, [float("inf"), 1.0]), (100, [float("-inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect()))
    assert found == [(50, rank + 1, i, i * 256 * 256) for rank, i in enumerate([7, 6, 5, 4, 3])]


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    labelled = spark.createDataFrame([(make(a), a) for a in ("abcd", "efgh") for _ in range(40)], "text string, lang string")
    filters = language.learn_languages(labelled)
    asked = [(make("ABCD"), "abcd"), (make("efgh"), "efgh"), (None, "und"), ("", "und"), ("12 %%", "und")]
    found = language.identify_languages(spark.createDataFrame(asked, "text string, want string"), filters).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in found)
    nothing = language.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_languages(labelled, nothing).collect()} == {"und"}


def test_rare_languages_and_repeated_texts_are_learned(spark):
    rng = random.Random(6)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    # Made-up letters stand for languages: one common, one rare, one in which a single text makes up most rows.
    rows = [(make("abcd"), "common") for _ in range(1500)] + [(make("efgh"), "rare") for _ in range(3)]
    rows += [("mmmmm " * 60, "copied")] * 1500 + [(make("ijkl"), "copied") for _ in range(20)]
    filters = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_texts=30)
    asked = [(make("abcd"), "common"), (make("efgh"), "rare"), (make("ijkl"), "copied")]
    found = language.identify_languages(spark.createDataFrame(asked, "text string, want string"), filters).collect()
    assert all(r.lang_pred == r.want and r.coverage > 0.2 for r in found)


def test_rules_find_bad_text(spark):
    rows = [(i, " ".join(words(i, 60)) if i % 3 else "$$$ ### " * 40, int(i % 3 > 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = rule_ensemble.learn_quality(known.where("doc_id < 200"), known.select("doc_id", "quality"))
    held = known.where("doc_id >= 200")
    scored = rule_ensemble.text_statistics(held)
    scored = scored.select("quality", model.score(scored["statistics"]).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored)
    empty = rule_ensemble.learn_quality(known.limit(0), known.select("doc_id", "quality"))
    assert empty.rules == []


def test_pieces_join_to_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,) for r in docs.collect())
    pieces = sorted(packing.pack(docs, os.environ["TOKENIZER_DIR"], 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    found, current = Counter(), []
    for i, piece in enumerate(pieces):
        assert piece.sequence_id * 64 + piece.offset == sum(p.length for p in pieces[:i])
        assert piece.start == len(current)
        current += np.frombuffer(piece.token_ids, "<u4").tolist()
        if len(current) == piece.doc_tokens:
            found[tuple(current)] += 1
            current = []
    assert found == want
    assert packing.pack(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_piece_ids_match_the_library_wherever_texts_are_cut(spark):
    from sentencepiece import SentencePieceProcessor

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(7)
    # Made-up texts without blanks, with runs of them, and with characters outside the vocabulary.
    alphabets = ["ab", "a", " ", "the inaod ", "é中漢😀a\n\t \u2581", "0123456789abcdef", "<0x1A> "]
    odd = ["".join(rng.choices(letters, k=n)) for letters in alphabets for n in (78, 79, 80, 333)]
    rows = [(i, text, 1, "x") for i, text in enumerate([*texts(), *odd])]
    rows += [rows[0], (None, odd[-1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk int, text_key string")
    library = SentencePieceProcessor(model_file=model_file)
    want = [(i, library.encode(t or ""), (t or "").replace("\u2581", " ")) for i, t, *_ in rows]
    decoded = pieces.decode(pieces.encode(docs, model_file, chunk_chars=40), model_file).collect()
    found = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.text) for r in decoded]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert pieces.encode(docs.limit(0), model_file).count() == 0


def test_transfers_combine_in_any_grouping():
    a, b, c = {((0, 0), (1, 2))}, {((1, 2), (3, 0)), ((1, 1), (2, 0))}, {((3, 0), (0, 0)), ((2, 0), (0, 0))}
    assert pieces.combine(pieces.combine(a, b), c) == pieces.combine(a, pieces.combine(b, c)) == {((0, 0), (0, 0))}
    assert pieces.cut_states([a, b, c]) == [(0, 0), (1, 2), (3, 0), (0, 0)]
