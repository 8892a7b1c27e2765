"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

1. Every document gets a 64-bit fingerprint: each bit is the majority over the
   hashes of its word shingles.
2. Distinct fingerprints are dealt into buckets.  The 64 bits are cut into
   ``max_distance + 2`` segments; two fingerprints that differ in at most
   ``max_distance`` bits agree on at least two segments, so they meet in the
   bucket of some pair of segments.
3. Inside a bucket the fingerprints are sorted by Gray rank, which puts codes
   with long shared patterns side by side.  Upper nodes keep the bits that all
   codes below them share.  A pair of nodes whose shared bits already differ
   too often is dropped with everything below it, and so is a pair whose codes
   are already linked to each other.
4. Links between fingerprints are closed to connected components.

Copies share a fingerprint and enter the index once, so a text with a million
copies costs as much there as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes, utf8
from starling.llm.components import connected_components
from starling.runtime import cut_lineage
from starling.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
FANOUT = 4
PAIRS_AT_ONCE = 1 << 18
NEIGHBOURS = 8
FREQUENT = 0.001  # share of all rows


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: ASCII lower case, words between ASCII white space; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``; the fingerprint is a signed bigint with the same bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            data, offsets = data.tobytes(), offsets.tolist()
            codes = [fingerprint(data[a:b], shingle_words) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def segment_masks(max_distance: int) -> list[int]:
    """Bit masks of all pairs of segments; codes within ``max_distance`` agree under one of them."""
    cuts = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints that are grouped by bucket."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray, max_distance: int):
        order = np.lexsort((gray_rank(codes), buckets))
        self.codes, self.max_distance = codes[order], max_distance
        buckets = buckets[order]
        self.root = np.arange(len(codes))
        starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
        # Levels from single codes upwards: first child of each node, bits set and bits clear in all codes below.
        self.levels = [(None, self.codes, ~self.codes)]
        self.first_code = [np.arange(len(codes))]
        sizes = np.diff(np.append(starts, len(codes)))
        while sizes.max(initial=1) > 1:
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = np.flatnonzero(inside % FANOUT == 0)
            _, ones, zeros = self.levels[-1]
            self.levels.append((np.append(first, len(ones)), np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)))
            self.first_code.append(self.first_code[-1][first])
            sizes = -(-sizes // FANOUT)
        self.bucket = buckets

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link codes a[i] and b[i]; every code's root is the first code of its group."""
        root = self.root
        while True:
            x, y = root[a], root[b]
            open_ = x != y
            if not open_.any():
                break
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root[:] = root[root]

    def link(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (code, first code of its group) for all codes linked to another one in their bucket."""
        n = len(self.codes)
        for step in range(1, min(NEIGHBOURS, n - 1) + 1):
            a = np.flatnonzero(self.bucket[:-step] == self.bucket[step:])
            a = a[np.bitwise_count(self.codes[a] ^ self.codes[a + step]) <= self.max_distance]
            self._join(a, a + step)
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][1]))
        stack = [(top, roots, roots)] if top else []
        spans = self._spans()
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack.extend((level, a[k : k + PAIRS_AT_ONCE], b[k : k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE))
                continue
            # Children of a times children of b; within one node each pair once.
            first = self.levels[level][0]
            wide = np.arange(FANOUT)
            x = (first[a][:, None, None] + wide[None, :, None]) + 0 * wide[None, None, :]
            y = (first[b][:, None, None] + wide[None, None, :]) + 0 * wide[None, :, None]
            real = (x < first[a + 1][:, None, None]) & (y < first[b + 1][:, None, None])
            real &= (x < y) | ((x == y) & (level > 1))
            x, y = x[real], y[real]
            _, ones, zeros = self.levels[level - 1]
            near = np.bitwise_count((ones[x] & zeros[y]) | (zeros[x] & ones[y])) <= self.max_distance
            low, high = spans[level - 1]
            near &= ~((low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y]))
            x, y = x[near], y[near]
            if level > 1:
                if len(x):
                    stack.append((level - 1, x, y))
            elif len(x):
                self._join(x, y)
                spans = self._spans()
        linked = np.flatnonzero(self.root != np.arange(n))
        return self.codes[linked], self.codes[self.root[linked]]

    def _spans(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest root below each node: equal where all codes are linked already."""
        return [(self.root, self.root)] + [(np.minimum.reduceat(self.root, f), np.maximum.reduceat(self.root, f)) for f in self.first_code[1:]]


def fingerprint_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``codes(fingerprint, first_id)`` lying within ``max_distance`` bits.

    The ends are nodes as ``node`` makes them, so that links carry the ids along.

    The links span the same connected groups as the full set of close pairs,
    with at most one link for each fingerprint and bucket.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in segment_masks(max_distance)]
    keyed = codes.select("fingerprint", "first_id", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "shared"))
    keyed = keyed.select("fingerprint", "first_id", F.xxhash64("mask", "shared").alias("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def link(table: pa.Table) -> pa.RecordBatch:
            codes, buckets = (table.column(c).to_numpy() for c in ("fingerprint", "bucket"))
            known, row = np.unique(codes, return_index=True)
            ends = [end.view(np.int64) for end in GrayIndex(codes.view(np.uint64), buckets, max_distance).link()]
            ids = [table.column("first_id").take(pa.array(row[np.searchsorted(known, end)])).combine_chunks() for end in ends]
            return pa.record_batch([ids[0], pa.array(ends[0]), ids[1], pa.array(ends[1])], ["a_id", "a_code", "b_id", "b_code"])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < PAIRS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            buckets = table.column("bucket").to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            if whole:
                yield link(table.slice(0, whole))
            held, rows = table.slice(whole).to_batches(), table.num_rows - whole
        if rows:
            yield link(pa.Table.from_batches(held))

    found = keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a_id long, a_code long, b_id long, b_code long")
    return found.select(node("a_id", "a_code").alias("a"), node("b_id", "b_code").alias("b"))


def node(first_id: str, code: str) -> Column:
    """A fingerprint as a node that sorts by its smallest doc_id, null last, so that a group's smallest node names the group."""
    return F.struct(F.col(first_id).isNull().alias("unnamed"), F.col(first_id).alias("first_id"), F.col(code).alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` has 16 lower-case hex digits.  ``component_id`` is the
    smallest doc_id that can be reached over links of at most ``max_distance``
    differing bits.  Null and blank texts have fingerprint zero and link like
    any other; a group in which every doc_id is null has a null component_id.
    Repeated rows give repeated rows.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle_words))
    codes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    group = connected_components(fingerprint_links(codes, max_distance)).select(F.col("node.fingerprint"), F.col("component.first_id").alias("group_id"))
    named = codes.join(group, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("group_id", "first_id").alias("component_id"))
    # Fewer than ``1 / FREQUENT`` fingerprints can be this frequent; their copies stay where they are.
    frequent = F.broadcast(named.where(F.col("copies") > FREQUENT * prints.count()))
    rest = prints.join(frequent, "fingerprint", "left_anti").join(named, "fingerprint")
    return prints.join(frequent, "fingerprint").unionByName(rest).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows without a doc_id cannot be named as a group's document and stay.  Rows
    that share a doc_id count as one document, of which one row stays.
    """
    kept = near_duplicates(docs, shingle_words, max_distance).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.join(kept, docs.doc_id == kept.kept_id, "left_semi").dropDuplicates(["doc_id"])
    return named.unionAll(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
