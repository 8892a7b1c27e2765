"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

Rows and shards have places on a ring; each shard stands at many places, its
virtual nodes.  A row belongs to the next virtual node clockwise.  A shard takes
no more than its share of the rows: once it is full, further rows go on
clockwise to the next shard with room.  So row counts differ by one at most,
and a change of the shard count moves few rows.

Only the row counts of the ring's slots reach the driver, a fixed number.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.sources.tables import read_table

SHARDS = 8
SLOTS = 4096
VIRTUAL_NODES = 64


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES, slots: int = SLOTS) -> list[tuple[int, int]]:
    """``(slot, shard)`` of every virtual node in clockwise order."""
    place = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}:{v}".encode()).digest()[:8], "big") % slots
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_ring(counts: dict[int, int], shards: int, slots: int = SLOTS) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each slot go: ``(slot, first, last, shard, base)``.

    Rows ``first`` to ``last - 1`` of the slot go to ``shard``, at positions from
    ``base`` on.  Every shard's share is the row count divided by the shards,
    rounded down or up.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, nodes, moves, at = [0] * shards, ring_nodes(shards, slots=slots), [], 0
    for slot in range(slots):
        while at < len(nodes) and nodes[at][0] < slot:
            at += 1
        left, first, node = counts.get(slot, 0), 0, at
        while left:
            shard = nodes[node % len(nodes)][1]
            if take := min(left, room[shard] - used[shard]):
                moves.append((slot, first, first + take, shard, used[shard]))
                used[shard], first, left = used[shard] + take, first + take, left - take
            node += 1
    return moves


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with its size, checksum, ``shard`` and gapless ``slot`` in the shard.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    Rows with a null doc_id share one place on the ring and are told apart by
    size and checksum; repeated rows take neighbouring slots.
    """
    place = F.xxhash64("doc_id")
    slot = F.pmod(place, F.lit(SLOTS)).cast("int").alias("ring_slot")
    counts = {r[0]: r[1] for r in docs.groupBy(slot).count().collect()}  # at most SLOTS rows
    moves = docs.sparkSession.createDataFrame(fill_ring(counts, shards), "ring_slot int, first long, last long, shard int, base long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), slot, place.alias("place"))
    order = Window.partitionBy("ring_slot").orderBy("place", "doc_id", "size", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    return (
        ranked.join(F.broadcast(moves), "ring_slot")  # at most one row for each ring slot and full shard
        .where("rank >= first AND rank < last")
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    return assign_shards(read_table(spark, data_dir, "documents"))
