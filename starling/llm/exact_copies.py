"""Exact copies by a tree-merge of sorted digest runs.

Every partition of the documents becomes a run: one entry for each different text,
sorted by digest.  Partitions then exchange runs in rounds.  With ``n`` partitions
numbered in base ``b``, round ``r`` brings together the ``b`` runs whose numbers
differ in digit ``r`` alone, and deals their entries out again by digit ``r`` of the
place that each digest belongs to.  A round merges up to ``FAN_IN`` runs at once,
so equal texts meet after the logarithm of ``n`` rounds, and no task ever holds more
than one entry of a text from each run it merges, however many copies there are.

An entry keeps the identifier that stays, and the number of copies.  Two entries
are merged only when whole SHA-256 digests and lengths agree.  Results go back
the same way: first to the entries of the first runs, then to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes, utf8
from starling.runtime import cut_lineage
from starling.sources.tables import read_table

FAN_IN = 16
DIGEST_BYTES = 32


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, size, source, place)``: SHA-256 and length of each text with A-Z in lower case, and the row's partition and place there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, place = TaskContext.get().partitionId(), 0
        for batch in by_bytes(batches, "text", 16 << 20):
            data, ends = utf8(batch.column("text"))
            data, n = memoryview(data), batch.num_rows
            digests = [hashlib.sha256(bytes(data[a:b]).lower()).digest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(np.diff(ends)), pa.array(np.full(n, source, np.int32)), pa.array(np.arange(place, place + n))]
            yield pa.record_batch(columns, ["doc_id", "digest", "size", "source", "place"])
            place += n

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, digest binary, size long, source int, place long")


def fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of one run and text: the first one stays and takes all copies."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        digests = utf8(batch.column("digest"))[0].reshape(-1, DIGEST_BYTES)
        other = (digests[1:] != digests[:-1]).any(1)
        for name in ("run", "size"):
            values = batch.column(name).to_numpy()
            other |= values[1:] != values[:-1]
        starts = np.concatenate(([0], np.flatnonzero(other) + 1))
        columns = dict(zip(batch.schema.names, batch.take(pa.array(starts)).columns))
        columns["copies"] = pa.array(np.add.reduceat(batch.column("copies").to_numpy(), starts))
        merged = pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
        yield merged.slice(0, len(starts) - 1)
        held = merged.slice(len(starts) - 1)
    if held is not None:
        yield held


def merge_plan(runs: int, fan_in: int = FAN_IN) -> tuple[int, int]:
    """Base and number of rounds that bring ``runs`` runs together, with the smallest base that needs no further round."""
    rounds = 1
    while fan_in**rounds < runs:
        rounds += 1
    base = 1
    while base**rounds < runs:
        base += 1
    return base, rounds


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Decide for every row of ``docs(doc_id, text)`` whether it stays.

    Texts are equal when they are identical after lower-casing A-Z only; null counts
    as empty.  Of equal texts, the row with the ``smallest`` or ``largest`` doc_id
    stays, and a row without doc_id only where all lack one; of rows with the same
    doc_id, one stays.  Returns ``(doc_id, keep_id, group_size, kept, digest)``,
    where ``keep_id`` is the doc_id of the row that stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    best = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    rows = cut_lineage(text_digests(docs))
    base, rounds = merge_plan((rows.agg(F.max("source")).first()[0] or 0) + 1)
    places = base**rounds

    def merged(entries: DataFrame) -> DataFrame:
        ordered = entries.sortWithinPartitions("run", "digest", "size", best, "source", "place")
        return ordered.mapInArrow(fold_copies, ordered.schema)

    first = merged(rows.withColumn("run", F.col("source").cast("long")).withColumn("copies", F.lit(1).cast("long")))
    entries = first
    for power in (base**r for r in range(rounds)):
        digit = lambda number: F.floor(number / power) % base
        target = F.pmod(F.xxhash64("digest"), F.lit(places))
        moved = entries.withColumn("run", (F.col("run") + (digit(target) - digit(F.col("run"))) * power).cast("long"))
        entries = merged(moved.repartitionById(places, F.col("run").cast("int")))

    # Only texts with copies travel back; every other row stays by itself.
    groups = entries.where("copies > 1").select(
        "digest", "size", F.col("doc_id").alias("keep_id"), F.col("source").alias("keep_source"), F.col("place").alias("keep_place"), "copies"
    )
    answers = first.select("source", "digest", "size").join(groups, ["digest", "size"])
    alone = F.col("copies").isNull()
    return rows.join(answers, ["source", "digest", "size"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | ((F.col("source") == F.col("keep_source")) & (F.col("place") == F.col("keep_place")))).alias("kept"),
        "digest",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when of equal texts only the one with the largest doc_id does."""
    found = exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
