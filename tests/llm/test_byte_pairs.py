"""Byte-level BPE against the tiktoken library, and back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from chargewatch.llm import byte_pairs
from tests.llm.test_corpus_operators import texts


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, rank_file):
    import tiktoken

    rng = random.Random(8)
    # Made-up texts: single words of many letters, runs of blanks, other scripts, names of special tokens.
    alphabets = ["ab", "a", " ", "\n ", "abcdefghijklmnopqrstuvwxyz", "é中漢😀a\n\t \u2028", "0123456789", "It's we'll 1, "]
    odd = ["".join(rng.choices(letters, k=n)) for letters in alphabets for n in (1, 2, 3, 63, 2500)]
    rows = [(i, text, 1, "x") for i, text in enumerate([*texts(), *odd, "<|endoftext|>", "\x00\x1c\x85"])]
    rows += [rows[0], (None, odd[-1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token int, pos string")
    ranks = byte_pairs.Vocabulary(rank_file).ranks
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = [(i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, *_ in rows]
    decoded = byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file).collect()
    found = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.text)) for r in decoded]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert byte_pairs.encode(docs.limit(0), rank_file).count() == 0


def test_words_that_need_several_queries(rank_file, monkeypatch):
    usual = byte_pairs.Vocabulary(rank_file)
    text = "".join(random.Random(9).choices("etaoinshr", k=3000))
    want = usual.encode([text, "short words"])
    monkeypatch.setattr(byte_pairs, "QUERY_BYTES", 100)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 1)
    forgetful = byte_pairs.Vocabulary(rank_file)
    assert forgetful.encode(["short words"]) == want[1:]
    assert forgetful.encode([text, "short words"]) == want


def test_unknown_ids_fail_and_null_ids_are_empty(rank_file):
    vocabulary = byte_pairs.Vocabulary(rank_file)
    assert vocabulary.decode([b""]) == [b""]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode([np.array([10**6], "<u4").tobytes()])
