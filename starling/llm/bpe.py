"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens.  A minimal perfect hash over the vocabulary
resolves every pre-token that is itself a token: one hash, one displacement,
one comparison.  The others are merged from their bytes: a heap keeps the
candidate merges by rank over a linked list of parts, so a pre-token of n bytes
takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes, ragged, slices
from starling.llm.pieces import KnownPieces, encode_column
from starling.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 4
MASK = 0xFFFFFFFFFFFFFFFF
KNOWN_PARTS = 100_000
DECODED_IDS = 1 << 19


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of their rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash: n keys, n slots, one displacement for about every four keys."""

    def __init__(self, keys: list[bytes]):
        self.keys = keys
        self.shift, self.slots = self._build(keys)

    @staticmethod
    def _place(h, shift, n):
        """Slot of a hash under a displacement; for single numbers and for arrays."""
        mixed = (h ^ (shift * 0x9E3779B97F4A7C15 & MASK)) * 0xD6E8FEB86659FD93 & MASK
        return (mixed >> 32) % n

    def _build(self, keys: list[bytes]) -> tuple[list[int], list[int]]:
        n = len(keys)
        hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        members: list[list[int]] = [[] for _ in range(max(1, n // KEYS_PER_BUCKET))]
        for i, h in enumerate(hashes.tolist()):
            members[h % len(members)].append(i)
        shift, slots = [0] * len(members), np.full(n, -1)
        tries = np.arange(1, 257, dtype=np.uint64)[:, None]
        with np.errstate(over="ignore"):
            for bucket in sorted(range(len(members)), key=lambda b: -len(members[b])):
                own = members[bucket]
                if len(own) < 2:
                    break
                base = 0
                while True:
                    places = np.sort(self._place(hashes[own], tries + np.uint64(base), np.uint64(n)), axis=1).astype(np.int64)
                    fits = (slots[places] < 0).all(1) & (places[:, 1:] != places[:, :-1]).all(1)
                    if fits.any():
                        break
                    base += len(tries)
                shift[bucket] = base + 1 + int(fits.argmax())
                slots[self._place(hashes[own], np.uint64(shift[bucket]), np.uint64(n)).astype(np.int64)] = own
        # A bucket with one key names a free slot itself, as a negative number.
        spare = iter(np.flatnonzero(slots < 0).tolist())
        for bucket, own in enumerate(members):
            if len(own) == 1:
                place = next(spare)
                shift[bucket], slots[place] = -place - 1, own[0]
        return shift, slots.tolist()

    def find(self, key: bytes) -> int:
        """Index of ``key`` among the keys, or -1."""
        if not self.slots:
            return -1
        h = xxhash.xxh64_intdigest(key)
        shift = self.shift[h % len(self.shift)]
        i = self.slots[-shift - 1 if shift < 0 else self._place(h, shift, len(self.slots))]
        return i if self.keys[i] == key else -1


class BytePairEncoder:
    """Encodes pieces of text by a ranked vocabulary that holds every single byte."""

    def __init__(self, tokens: list[bytes]):
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(SPLIT)
        self.known: dict[str, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token: the lowest-ranked neighbours merge first, the leftmost on a tie."""
        n, ranks = len(word), self.ranks
        end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
        before = list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of its parts has changed since
            end[i], end[middle] = stop, 0
            before[stop] = i
            left = before[i]
            if left >= 0 and (rank := ranks.get(word[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
            if stop < n and (rank := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i : end[i]]])
            i = end[i]
        return ids

    def part(self, text: str) -> list[int]:
        """Ids of one pre-token."""
        word = text.encode("utf-8", "replace")
        whole = self.whole.find(word)
        return self.merge(word) if whole < 0 else [whole]

    def piece(self, text: str) -> list[int]:
        if text.isalpha() or text[0] == " " and text[1:].isalpha():
            return self.part(text)  # a word alone is one pre-token
        ids: list[int] = []
        for part in self.split.findall(text):
            found = self.known.get(part)
            if found is None:
                found = self.part(part)
                if len(part) < 64:
                    self.known[part] = found
            ids.extend(found)
        return ids

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the number of ids of each."""
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        found = [self.piece(text) for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``; ``ids`` is an array of token ranks.

    Null and empty texts have no ids.  Repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(KnownPieces(BytePairEncoder(tokens).pieces))  # a fixed vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            ids, offsets = encode_column(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded(doc_id, ids)`` with the column ``decoded``: the bytes that the ids stand for; null ids give none.

    An id outside the vocabulary raises an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.fromiter(map(len, shared.value), np.int64, len(shared.value))
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(shared.value), np.uint8)
        for whole in batches:
            for batch in slices(whole, whole.column("ids").offsets.to_numpy(), DECODED_IDS):
                column = batch.column("ids").fill_null([])
                ids = column.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate(([0], np.cumsum(lengths[ids])))
                rows = column.offsets.to_numpy()
                text = np.ascontiguousarray(data[ragged(starts[ids], lengths[ids])])
                offsets = ends[rows - rows[0]].astype(np.int32)
                decoded = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(text)])
                yield pa.record_batch([batch.column("doc_id"), column, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every document after encoding and decoding."""
    tokens = read_ranks(os.path.join(tokenizer_dir, RANK_FILE))
    return decode(encode(docs, tokens), tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
