"""Texts of ever new words are encoded without work that only pays for repeated ones."""

from __future__ import annotations

import os
import time

from chargewatch.llm import packing


def _cpu_seconds(run) -> float:
    """The least of three runs, so that other work on the machine counts little."""
    seconds = []
    for _ in range(3):
        start = time.process_time()
        run()
        seconds.append(time.process_time() - start)
    return min(seconds)


def test_new_words_cost_no_more_than_in_one_pass():
    encode = packing.byte_pair_encoder(os.environ["TOKENIZER_DIR"])
    # Made-up words, more of them than any small memory of words would hold.
    words = [f"{chr(97 + i % 26)}{i * 7919 % 1000003:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(300_000)]
    texts = [" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
    whole = " ".join(texts)
    assert b"".join(encode(" " + text) for text in texts) == encode(" " + whole)
    # The run of blanks at the end keeps the whole text in one piece.
    in_one_pass = _cpu_seconds(lambda: encode(whole + "\n  "))
    assert _cpu_seconds(lambda: [encode(text) for text in texts]) < 1.5 * in_one_pass
