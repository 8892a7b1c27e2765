"""Fill-in-the-middle texts: exact round trips and a plain version of the cuts."""

import hashlib
import random
import re

import pytest

from starling.llm.fill_in_middle import fill_in_middle, restored_text

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "character": r"(?s)."}


def plain_output(doc_id, text, unit, share, suffix_first, seed=42):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNITS[unit], text)
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= share:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, share, suffix_first", [("word", 50, 80), ("word", 100, 50), ("character", 90, 50), ("word", 0, 0)])
def test_outputs_agree_with_plain_version(spark, unit, share, suffix_first):
    rng = random.Random(3)
    parts = ["a", "word", "é", "中文", "😀", " ", "  ", "\n", "\t", "\x85", "　", "<", "<P", "S>", "M>", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)] + [None, "a <M> b", "<S>", " ", "x" * 70_000 + "é " * 9]
    rows = [(i if i else None, text) for i, text in enumerate(texts)] + [(7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    changed = fill_in_middle(docs, unit, share, suffix_first)
    found = changed.withColumn("restored", restored_text("output", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id or 0] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_output(r.doc_id, text, unit, share, suffix_first)
        assert r.restored == text


def test_wrong_unit_is_refused(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), "line")
