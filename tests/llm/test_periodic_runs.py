"""Periodic runs against a plain search of all periods."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from starling.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch with its smallest period, by comparing all words for all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period) and not any(a <= start and start + length <= a + n for a, n in found):
                    found[start, length] = period
                start = None
    return sorted((a, n, p) for (a, n), p in found.items())


def plain_text(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def invented_texts(count, seed):
    """Random words with planted repeats of every length."""
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while rng.random() < 0.8:
            part = rng.choices(["a", "b", "cc", "é"][: rng.randrange(1, 5)], k=rng.randrange(1, rng.choice((4, 12, 40))))
            times = rng.choice((1, 2, 4, 5, 9))
            words += (part * times)[: len(part) * times - rng.randrange(len(part))]
        yield rng.choice(("", " ", "\n\t")) + "".join(w + rng.choice((" ", "  ", "\n")) for w in words)[: None if rng.random() < 0.5 else -1]


def test_runs_agree_with_plain_search(spark):
    texts = list(invented_texts(3000, 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        assert row.text == plain_text(words, runs)


def test_long_text_with_long_and_short_periods():
    rng = np.random.default_rng(1)
    line = np.concatenate(([-1], rng.integers(0, 9, 5000), np.tile(rng.integers(0, 9, 3001), 5), np.tile([1, 2, 3], 9000), [-2]))
    start, length, period = periodic_runs.find_runs(line, len(line) - 2)
    found = {(int(p), int(n)) for n, p in zip(length, period) if n > 9000}
    assert {p for p, _ in found} == {3, 3001} and all(n >= 27000 if p == 3 else 15005 <= n < 15050 for p, n in found)


def test_strongest_run_and_ties(spark):
    texts = ["x " + "a b " * 4 + "y " + "c d " * 4, "a a a a a a b b b b b b b", "no repeats", None, "", "a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    rows = {r.doc_id: r for r in periodic_runs.strongest_runs(docs).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 1, 8, 2, 4000)
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 6, 7, 1, 7000)
    assert all(rows[i].n_runs == 0 and rows[i].start is None and rows[i].exponent_milli is None for i in (2, 3, 4, 5))
    assert rows[3].collapsed_sha256 == rows[4].runs_sha256 != rows[2].collapsed_sha256
