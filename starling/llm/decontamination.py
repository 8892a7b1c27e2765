"""Find benchmark passages in documents by q-gram filtering and banded alignment.

A passage of n bytes that a document holds with at most k edits shares at least
``n + 1 - q (k + 1)`` q-grams with it, and these lie on diagonals that differ by
at most k.  So shared q-grams are counted in overlapping bands of diagonals, and
only bands that reach this number are aligned.  The commonest q-grams of a
passage are not counted, and the number falls by as many.  The filter never misses a passage
within its edit budget, and the alignment decides.

Texts are compared in ASCII lower case.  One scan of the documents searches for
8 MB of benchmark passages; each Python worker indexes them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes, ragged, utf8
from starling.sources.tables import read_table

Q = 8  # one machine word
EDIT_SHARE = 0.1
# Shorter passages leave the q-gram count no room for edits.
SHORTEST_EDITED = 2 * Q
# What one scan of the documents searches for: the index takes about 30 bytes for each byte of a passage.
PASSAGES_AT_ONCE, BYTES_AT_ONCE = 100_000, 8 << 20
FILTER_BITS = 22
FEWEST_SHARED = 6
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte, as one number; the last ones run into zeros."""
    padded = np.concatenate((data, np.zeros(Q, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def filter_slots(words: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    return (words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


class PassageIndex:
    """Q-grams of benchmark passages with the places where they occur."""

    def __init__(self, passages: list[bytes]):
        self.passages = [LOWER[np.frombuffer(p, np.uint8)] for p in passages]
        self.lengths = np.array([len(p) for p in passages])
        # The share of edits allowed, less where the q-gram count could not tell any more.
        self.budget = np.minimum((EDIT_SHARE * self.lengths).astype(np.int64), self.lengths // Q - 1)
        least = self.lengths + 1 - Q * (self.budget + 1)
        words = np.concatenate([grams(p)[: len(p) - Q + 1] for p in self.passages])
        counts = self.lengths - Q + 1
        item, place = np.repeat(np.arange(len(passages)), counts), ragged(np.zeros(len(passages), np.int64), counts)
        # Grams that many passages hold are left out of each passage, and its bound falls by as many.
        self.least = np.minimum(least, FEWEST_SHARED)
        _, same, common = np.unique(words, return_inverse=True, return_counts=True)
        order = np.lexsort((-common[same], item))
        rank = place  # of each passage's grams, the commonest first
        keep = order[rank >= (least - self.least)[item]]
        words, item, place = words[keep], item[keep], place[keep]
        order = np.argsort(words, kind="stable")
        self.item, self.place = item[order].astype(np.int32), place[order].astype(np.int32)
        self.words, self.first, self.count = np.unique(words[order], return_index=True, return_counts=True)
        self.bits = max(FILTER_BITS, (4 * len(self.words)).bit_length())
        self.filter = np.zeros(1 << self.bits, bool)
        self.filter[filter_slots(self.words, self.bits)] = True

    def matches(self, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, passage, edits)`` for each band of a text column that holds a passage."""
        data = LOWER[data]
        words = grams(data)
        at = np.flatnonzero(self.filter[filter_slots(words, self.bits)])
        found = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        row = np.searchsorted(rows, at, "right") - 1
        real = (self.words[found] == words[at]) & (at + Q <= rows[row + 1])
        at, found, row = at[real], found[real], row[real]
        count = self.count[found]
        entry = ragged(self.first[found], count)
        item, row = self.item[entry], np.repeat(row, count)
        diagonal = np.repeat(at, count) - self.place[entry] + self.lengths.max()  # never negative
        step = self.budget[item] + 1
        band = diagonal // step
        key = (row * len(self.passages) + item) << 32 | band
        # A band is two steps wide and starts at every step, so each q-gram counts in two bands.
        bands, hits = np.unique(np.concatenate((key, key - (band > 0))), return_counts=True)
        item = (bands >> 32) % len(self.passages)
        done = set()
        for key, i in zip(bands[hits >= self.least[item]].tolist(), item[hits >= self.least[item]].tolist()):
            if key >> 32 in done:
                continue  # the neighbouring band has found it
            row, step, size = (key >> 32) // len(self.passages), int(self.budget[i]) + 1, int(self.lengths[i])
            first = (key & 0xFFFFFFFF) * step - int(self.lengths.max())
            edits = self.align(i, data, int(rows[row]), int(rows[row + 1]), first - step, first + 3 * step)
            if edits <= self.budget[i]:
                done.add(key >> 32)
                yield row, i, edits

    def align(self, i: int, data: np.ndarray, start: int, stop: int, first: int, last: int) -> int:
        """Fewest edits that turn passage ``i`` into a stretch of ``data[start:stop]`` on diagonals ``first`` to ``last``.

        The passage's length stands for any number beyond the edit budget.
        """
        passage = self.passages[i]
        region = data[max(start, first) : max(start, min(stop, last + len(passage)))]
        if passage.tobytes() in region.tobytes():
            return 0
        # The bound over all q-grams of the passage, the common ones included.
        if np.isin(grams(passage)[: 1 - Q], grams(region)).sum() < self.lengths[i] + 1 - Q * (self.budget[i] + 1):
            return len(passage)
        width = last - first + 1
        text = np.zeros(width + len(passage), np.int64) - 1
        a, b = max(start, first), min(stop, first + len(text))
        if a < b:
            text[a - first : b - first] = data[a:b]
        slope, cost = np.arange(width), np.zeros(width, np.int64)
        for i, byte in enumerate(passage.tolist()):
            change = cost + (text[i : i + width] != byte)
            change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(change - slope) + slope
        return int(cost.min())


def inside_word(data: np.ndarray, start: int, at: int, stop: int) -> bool:
    """Whether ``at`` lies between two letters or digits of the text ``data[start:stop]``."""
    before = data[max(start, at - 4) : at].tobytes().decode("utf-8", "ignore")[-1:]
    after = data[at : min(stop, at + 4)].tobytes().decode("utf-8", "ignore")[:1]
    return before.isalnum() and after.isalnum()


class ExactIndex:
    """Passages too short for edits, found as exact matches at word boundaries."""

    def __init__(self, passages: list[bytes]):
        self.items: dict[int, dict[bytes, list[int]]] = {}  # by length
        self.filters: dict[int, np.ndarray] = {}  # by length, up to that of a q-gram
        for i, passage in enumerate(passages):
            passage, size = passage.lower(), len(passage)
            self.items.setdefault(size, {}).setdefault(passage, []).append(i)
            filter_ = self.filters.setdefault(min(size, Q), np.zeros(1 << FILTER_BITS, bool))
            filter_[filter_slots(grams(np.frombuffer(passage, np.uint8))[:1])] = True

    def matches(self, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, passage, 0)`` for each passage that a row of a text column holds."""
        data = LOWER[data]
        words, done = grams(data), set()
        for head, filter_ in self.filters.items():
            at = np.flatnonzero(filter_[filter_slots(words & np.uint64((1 << 8 * head) - 1))])
            sizes = [size for size in self.items if min(size, Q) == head]
            for a, row in zip(at.tolist(), (np.searchsorted(rows, at, "right") - 1).tolist()):
                start, stop = int(rows[row]), int(rows[row + 1])
                for size in sizes:
                    items = self.items[size].get(data[a : a + size].tobytes()) if a + size <= stop else None
                    if items and (row, items[0]) not in done and not inside_word(data, start, a, stop) and not inside_word(data, start, a + size, stop):
                        done.add((row, items[0]))
                        yield from ((row, i, 0) for i in items)


class Passages:
    """Benchmark passages of any length."""

    def __init__(self, passages: list[bytes]):
        self.parts = []
        for kind, edited in ((PassageIndex, True), (ExactIndex, False)):
            if numbers := [i for i, p in enumerate(passages) if (len(p) >= SHORTEST_EDITED) == edited]:
                self.parts.append((kind([passages[i] for i in numbers]), numbers))

    def matches(self, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, passage, edits)`` for the passages that a text column holds."""
        for index, numbers in self.parts:
            for row, i, edits in index.matches(data, rows):
                yield row, numbers[i], edits


class PassageBlock:
    """Passages that one scan searches for.  As the value of a broadcast variable it is indexed once in each Python worker."""

    def __init__(self, items: list[int], passages: list[bytes]):
        self.items, self.passages = items, passages
        self.index: Passages | None = None

    def matches(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """``(row, item_id, edits)`` for the passages that a text column holds."""
        self.index = self.index or Passages(self.passages)
        return [(row, self.items[i], edits) for row, i, edits in self.index.matches(*utf8(column))]


def passage_blocks(benchmark: DataFrame) -> Iterator[PassageBlock]:
    """Benchmark passages in blocks of bounded size, in order of ``item_id``."""
    worded = benchmark.where(F.col("item_id").isNotNull() & F.col("text").rlike(r"[\p{L}\p{N}]"))
    items, passages, size = [], [], 0
    for row in worded.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator():
        passage = row.text.encode()
        if items and (len(items) == PASSAGES_AT_ONCE or size + len(passage) > BYTES_AT_ONCE):
            yield PassageBlock(items, passages)
            items, passages, size = [], [], 0
        items.append(row.item_id)
        passages.append(passage)
        size += len(passage)
    if items:
        yield PassageBlock(items, passages)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each passage of ``benchmark(item_id, text)`` that a document holds.

    Up to a tenth of a passage's bytes may be edited.  Passages under 16 bytes
    have to be there unchanged, at word boundaries.  Null texts hold nothing, and
    passages without a letter or digit are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for block in passage_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)  # of bounded size

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches, "text"):
                if hits := shared.value.matches(batch.column("text")):
                    row, item, edits = zip(*hits)
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()), pa.array(edits, pa.int32())], ["doc_id", "item_id", "edits"])

        found = found.unionAll(rows.mapInArrow(run, "doc_id long, item_id long, edits int"))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    for block in passage_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)  # of bounded size

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in shared.value.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
