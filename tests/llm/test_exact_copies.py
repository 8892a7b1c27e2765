"""Exact copies against a plain grouping of normalised texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from starling.llm import exact_copies as copies


def lowered(text):
    return (text or "").encode().lower()  # lower() of bytes changes A-Z only


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_groups_agree_with_plain_grouping(spark, keep, partitions):
    rng = random.Random(partitions)
    texts = [None, "", "É", "é", "A b", "a B", "a  b", "hot"] + [f"Text {i}" for i in range(300)]
    rows = [(i, rng.choice(texts) if rng.random() < 0.6 else "HOT") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    found = copies.exact_copies(docs, keep).collect()
    assert sorted(r.doc_id for r in found) == list(range(2000))
    for r in found:
        group = groups[lowered(rows[r.doc_id][1])]
        best = min(group) if keep == "smallest" else max(group)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(group), r.doc_id == best)
        assert bytes(r.digest) == hashlib.sha256(lowered(rows[r.doc_id][1])).digest()


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    found = copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((bytes(r.digest).hex()[:2], r.keep_id, r.group_size) for r in found if r.kept) == sorted(
        (hashlib.sha256(t).hexdigest()[:2], i, n) for t, i, n in ((b"a", 1, 3), (b"b", None, 2), (b"c", 2, 1))
    )


def test_merge_plan_reaches_all_runs():
    for runs in range(1, 5000, 7):
        base, rounds = copies.merge_plan(runs)
        assert (base - 1) ** rounds < runs <= base**rounds and base <= copies.FAN_IN
