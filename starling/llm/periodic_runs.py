"""Runs of repeated words in a text, by catchers over blocks of dyadic length.

A run is a stretch of words that repeats with some period at least ``REPEATS`` times.
Catchers find them as words are appended.  One stands at every half block of
``2^k`` words and waits, once its block is complete, for the same words to come again
within a block's length.  The first return closes a square: its distance is the
smallest period of any run around the block.  Every run with a period over ``2^(k-1)``
and up to ``2^k`` covers such a block, so none is missed, and each level needs two
comparisons a word.

Squares that neighbouring catchers report with the same period overlap, so they merge.
Word by word, the comparison then goes on to both sides until the period breaks; that
takes less than half a block, or the next catcher would have caught it.

Catchers do not depend on each other.  So NumPy advances all of a level at once,
for many texts in a row, with a word of its own between two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes, ragged, utf8

REPEATS = 4
SHORTEST = 6
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
OUTPUT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX[0]
    values ^= values >> np.uint64(32)
    return values


def caught_squares(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that come again within ``size`` words: where they start, and the distance of the first return.

    ``codes[i]`` stands for the words from ``i`` to ``i + size``.
    """
    step = max(1, size // 2)
    windows = sliding_window_view(np.concatenate((codes, np.zeros(size, np.uint64))), size + 1)[::step]
    if size <= 8:  # short rows: one comparison for each distance is faster
        first = np.zeros(len(windows), np.int64)
        for distance in range(size, 0, -1):
            first[windows[:, distance] == windows[:, 0]] = distance
        at = np.flatnonzero(first)
        return at * step, first[at]
    same = windows[:, 1:] == windows[:, :1]
    at = np.flatnonzero(same.any(1))
    return at * step, same[at].argmax(1) + 1


def find_runs(words: np.ndarray, longest: int, repeats: int = REPEATS, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of at least ``repeats`` periods and ``shortest`` words.

    The first and the last of ``words`` must occur once, and so must one between two
    texts; ``longest`` is the length of the longest text.  ``repeats`` is at least 4.
    """
    codes, size, last, found = mixed(words.astype(np.uint64)), 1, len(words) - 1, []
    while repeats * (size // 2 + 1) <= longest:
        at, period = caught_squares(codes, size)
        wanted = period > size // 2  # smaller periods belong to shorter blocks
        at, period, steps = at[wanted], period[wanted], np.arange(max(1, size // 2))
        if len(at):
            chain = np.flatnonzero((np.diff(at, prepend=-1 - len(steps)) != len(steps)) | (np.diff(period, prepend=0) != 0))
            left, right, period = at[chain], np.append(at[chain[1:] - 1], at[-1]) + size, period[chain]

            def agreeing(places: np.ndarray) -> np.ndarray:
                """How many words, from the first place of each row on, come again after the period."""
                places = np.clip(places, 0, last)
                return (words[places] != words[np.minimum(places + period[:, None], last)]).argmax(1)

            left, right = left - agreeing(left[:, None] - 1 - steps), right + agreeing(right[:, None] + steps)
            length = right + period - left
            kept = length >= np.maximum(shortest, repeats * period)
            found.append((left[kept], length[kept], period[kept]))
        codes = mixed(codes[:-size] * MIX[1] + codes[size:])
        size *= 2
    start, length, period = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    # Codes could agree by chance; the words of a run decide.
    here = ragged(start, length - period)
    wrong = np.flatnonzero(words[here] != words[here + np.repeat(period, length - period)])
    true = np.ones(len(start), bool)
    true[np.searchsorted(np.cumsum(length - period), wrong, "right")] = False
    order = np.lexsort((period, start))
    order = order[true[order]]
    return start[order], length[order], period[order]


def runs_of_texts(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of each text, and the texts without repeats.

    Returns offsets of each text's runs, their start (in words), length and period,
    and bytes and offsets of the texts that remain: of each run only the words of
    its first period, and all words joined by one space.
    """
    visible = ~WHITE[data]
    starts, ends = visible.copy(), visible.copy()
    starts[1:] &= ~visible[:-1]
    ends[:-1] &= ~visible[1:]
    edges = rows[(rows > 0) & (rows < len(data))]
    starts[edges], ends[edges - 1] = visible[edges], visible[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    before = np.searchsorted(starts, rows)
    counts = np.diff(before)

    # A word becomes a number; between two texts, and at both ends, stands a number of its own.
    spans = np.empty(2 * len(starts) + 1, np.int64)
    spans[0:-1:2], spans[1::2], spans[-1] = starts, ends, len(data)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(spans), pa.py_buffer(np.ascontiguousarray(data))])
    words = pieces.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode().indices.to_numpy()
    text = np.repeat(np.arange(len(counts)), counts)
    line = np.empty(len(words) + len(rows), np.int64)
    line[np.arange(len(words)) + text + 1] = words
    line[before + np.arange(len(rows))] = len(words) + np.arange(len(rows))

    start, length, period = find_runs(line, int(counts.max(initial=0)))
    owner = np.searchsorted(before + np.arange(len(rows)), start, "right") - 1
    offsets = np.searchsorted(owner, np.arange(len(rows)))
    start -= owner + 1  # now a word of the batch

    repeated = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    kept = np.flatnonzero(np.cumsum(repeated)[:-1] == 0)
    after = np.ones(len(kept), np.int64)  # the byte after a word becomes the space behind it
    after[np.flatnonzero(np.diff(text[kept], append=-1))] = 0
    sizes = ends[kept] - starts[kept] + after
    remaining = data[ragged(starts[kept], sizes)]
    remaining[(np.cumsum(sizes) - 1)[after > 0]] = 0x20
    remaining_rows = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(text[kept], np.arange(len(rows)))]
    return offsets, start - before[owner], length, period, remaining, remaining_rows


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs in each text of ``docs(doc_id, text)``, and the text without their repeats.

    Words are parted by ASCII white space.  Returns one row for each document:
    ``runs``, ordered by start and period, and ``text``, in which only the first
    period of each run remains and words are joined by one space.  A null text
    counts as empty, and gives no runs and an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            offsets, start, length, period, data, rows = runs_of_texts(*utf8(batch.column("text")))
            found = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(rows), pa.py_buffer(data))
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)
            yield pa.record_batch([batch.column("doc_id"), runs, texts.cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, OUTPUT)


def strongest_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the run with most repeats, and digests of all runs and of the text without repeats."""
    best = F.expr(
        """reduce(runs, CAST(NULL AS struct<start:bigint,length:bigint,period:bigint>),
        (a, b) -> CASE WHEN a IS NULL OR b.length * a.period > a.length * b.period THEN b ELSE a END)"""
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (
        periodic_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
            F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
