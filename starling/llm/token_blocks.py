"""Token ids in compressed, checksummed binary blocks.

A block holds whole documents and can be read alone.  Its ids are cut into
equally long lanes that are coded side by side, one id of each lane a step,
with one adaptive model for all lanes:

* order 2 and order 1 each predict one id from the last two ids and the last id;
* order 0 keeps counts of all ids of the block so far.

The predictions are mixed by how often each order was right lately at the same
levels of trust.  A range coder spends bits by the mixed probabilities.  The
decoder repeats the same steps, so no table is stored.

Layout of a block, all numbers little-endian:
header ``<4sIIIIII`` (magic, documents, ids, alphabet, lanes, crc32 of the ids,
crc32 of what follows), document ids (int64), presence of each document id
(byte), lengths (uint32), digits of each lane (uint32), digits (uint32).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes
from starling.llm.pieces import KnownPieces, encode_column
from starling.runtime import work_folder
from starling.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
HEADER = "<4sIIIIII"
MAGIC = b"TKB2"
MAX_LANES = 2048
LANE_IDS = 256
PAIR_SLOTS = 1 << 18
TRUST_BITS = 3
TRUST = 1 << TRUST_BITS
REFRESH = 16
JOINED_PIECES = 16
WEIGHT_BITS = 16
COUNT_STEP = 32
COUNT_BITS = 24
PAIR_HASH = np.array([0x9E3779B1, 0x85EBCA77], np.uint32).view(np.int32)
PAIR_SHIFT = np.uint32(32 - 18)
# A lane's low end has 62 bits, so that a carry stays in it until the digit is written.
ONE, DIGIT_BITS, TAIL_BITS = np.uint64(1), np.uint64(32), np.uint64(30)
FULL_WIDTH, LEAST_WIDTH, TAIL = (ONE << np.uint64(62)) - ONE, ONE << TAIL_BITS, (ONE << TAIL_BITS) - ONE
WEIGHT_SHIFT, COUNT_SHIFT = np.uint64(WEIGHT_BITS), np.uint64(COUNT_BITS)
# How an entry changes with its trust after a miss (first eight) and after a hit.
TRUST_CHANGE = np.array([-(t + 1 >> 1) for t in range(TRUST)] + [1] * (TRUST - 1) + [0], np.int32)


class MixedModel:
    """Predictions of orders 0 to 2 and their mixing weights, updated one step of all lanes at a time.

    A prediction is kept as ``id * TRUST + trust``.
    """

    def __init__(self, alphabet: int):
        self.table1, self.table2 = np.zeros(alphabet, np.int32), np.zeros(PAIR_SLOTS, np.int32)
        self.counts = np.ones(alphabet, np.int64)
        self.outcomes = np.ones((TRUST * TRUST * 2, 3), np.int64)
        self.steps, self.recent = 0, []
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            ids, chosen = (np.concatenate(x) for x in zip(*self.recent))
            self.counts += COUNT_STEP * np.bincount(ids, minlength=len(self.counts))
            self.outcomes += np.bincount(chosen, minlength=4 * len(self.outcomes)).reshape(-1, 4)[:, :3]
            self.recent = []
        # Order 0: shares of 2^COUNT_BITS, at least one for each id, so that coding needs shifts instead of divisions.
        ends = np.cumsum(self.counts)
        scale = float((1 << COUNT_BITS) - len(ends)) / ends[-1]
        upto = np.concatenate(([0], (ends * scale).astype(np.int64) + np.arange(1, len(ends) + 1)))
        upto[-1] = 1 << COUNT_BITS
        self.shares, self.upto, self.index = np.diff(upto).astype(np.uint64), upto.astype(np.uint64), None
        edges = np.zeros((len(self.outcomes), 4), np.int64)
        room = (1 << WEIGHT_BITS) - 3
        edges[:, 1] = 1 + self.outcomes[:, 0] * room // self.outcomes.sum(1)
        edges[:, 2] = edges[:, 1] + 1 + self.outcomes[:, 1] * room // self.outcomes.sum(1)
        edges[:, 3] = 1 << WEIGHT_BITS
        self.edges, self.sizes = edges.astype(np.uint64).ravel(), np.diff(edges, axis=1, append=0).astype(np.uint64).ravel()

    def predict(self, before2: np.ndarray, before1: np.ndarray) -> None:
        """Set the candidates for the next id after each pair, and the row of mixing weights."""
        self.before1 = before1.astype(np.int64)  # NumPy looks up 64-bit places faster
        self.slot = ((before2 * PAIR_HASH[0] + before1 * PAIR_HASH[1]).view(np.uint32) >> PAIR_SHIFT).astype(np.int64)
        self.entry2, self.entry1 = self.table2.take(self.slot, mode="wrap"), self.table1.take(self.before1, mode="wrap")
        self.guess2, self.guess1 = self.entry2 >> TRUST_BITS, self.entry1 >> TRUST_BITS
        self.sure2, self.sure1 = self.entry2 & (TRUST - 1), self.entry1 & (TRUST - 1)
        self.where = ((self.sure2 << TRUST_BITS | self.sure1) << 3).astype(np.int64) + ((self.guess1 == self.guess2).view(np.int8) << 2)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose order-0 shares hold these values."""
        if self.index is None:  # the id at every 1024th value
            self.index = np.repeat(np.arange(len(self.shares)), np.diff((self.upto + np.uint64(1023) >> np.uint64(10)).astype(np.int64)))
        found = self.index.take((values >> np.uint64(10)).astype(np.int64), mode="clip")
        later = (values >= self.upto.take(found + 1)).nonzero()[0]
        found[later] = np.searchsorted(self.upto, np.minimum(values[later], self.upto[-1] - ONE), "right") - 1
        return found

    def update(self, ids: np.ndarray, chosen: np.ndarray) -> None:
        """Learn the ids that came; ``chosen`` is the row of weights plus the order that was right."""
        fresh = ids << TRUST_BITS
        for table, at, entry, guess, sure in (
            (self.table2, self.slot, self.entry2, self.guess2, self.sure2),
            (self.table1, self.before1, self.entry1, self.guess1, self.sure1),
        ):
            case = sure + ((ids == guess).view(np.int8) << TRUST_BITS)
            entry += TRUST_CHANGE.take(case.astype(np.int64), mode="wrap")
            table[at] = np.where(case < 2, fresh, entry)  # a prediction that was hardly trusted makes room
        self.recent.append((ids, chosen))
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            self._refresh()


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, min(MAX_LANES, n // LANE_IDS))
    return lanes, -(-n // lanes)


def compress_ids(ids: np.ndarray, alphabet: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Lanes, digits of each lane and all digits for ids below ``alphabet``."""
    lanes, steps = _lanes(len(ids))
    grid = np.zeros((lanes, steps), np.int32)
    grid.ravel()[: len(ids)] = ids  # the last lane is filled up with zeros
    grid = np.ascontiguousarray(grid.T)
    model = MixedModel(alphabet)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, FULL_WIDTH)
    # The k-th digits of all lanes lie together, as lanes need about equally many.
    digits, place = np.zeros((2 * steps + 2) * lanes, np.uint64), np.arange(lanes)

    def narrow(lane: np.ndarray | None, low: np.ndarray, unit: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The new low ends and widths of these lanes (all without ``lane``), after their finished digits are written."""
        low, width = low + unit * start, unit * size
        short = (width < LEAST_WIDTH).nonzero()[0]
        if len(short):
            behind = short if lane is None else lane[short]
            at, moved = place[behind], low[short]
            digits[at] = moved >> TAIL_BITS
            place[behind] = at + lanes
            low[short] = (moved & TAIL) << DIGIT_BITS
            width[short] <<= DIGIT_BITS
        return low, width

    before2 = before1 = np.zeros(lanes, np.int32)
    for row in grid:
        model.predict(before2, before1)
        missed = row != model.guess2
        outcome = missed.astype(np.int32) << (missed & (row != model.guess1)).view(np.int8)
        chosen = model.where + outcome
        low, width = narrow(None, low, width >> WEIGHT_SHIFT, model.edges.take(chosen, mode="wrap"), model.sizes.take(chosen, mode="wrap"))
        rest = (outcome == 2).nonzero()[0]
        if len(rest):
            new = row[rest].astype(np.int64)
            low[rest], width[rest] = narrow(rest, low[rest], width[rest] >> COUNT_SHIFT, model.upto.take(new, mode="wrap"), model.shares.take(new, mode="wrap"))
        model.update(row, chosen)
        before2, before1 = before1, row
    for part in (low >> TAIL_BITS, (low & TAIL) << (DIGIT_BITS - TAIL_BITS)):
        digits[place] = part
        place += lanes
    used = place // lanes
    digits = np.ascontiguousarray(digits.reshape(-1, lanes)[: int(used.max())])
    for k in range(len(digits) - 1, 0, -1):  # carries, from the last digit to the first
        digits[k - 1] += digits[k] >> DIGIT_BITS
    flat = digits.astype(np.uint32).T[np.arange(len(digits)) < used[:, None]]
    return lanes, used.astype(np.uint32), flat


def expand_ids(n: int, alphabet: int, lanes: int, used: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """The ``n`` ids that :func:`compress_ids` has coded."""
    steps = -(-n // lanes)
    model = MixedModel(alphabet)
    # As in writing, the k-th digits of all lanes lie together; more steps hold what is read beyond the end.
    queue = np.zeros((int(used.max()) + 3, lanes), np.uint64)
    queue.T[np.arange(len(queue)) < used[:, None]] = digits
    # The low end starts with fewer bits than two digits have, so every later digit is read with the last bits of the one before.
    spare = DIGIT_BITS - TAIL_BITS
    code, width = queue[0] << TAIL_BITS | queue[1] >> spare, np.full(lanes, FULL_WIDTH)
    queue = ((queue[1:-1] & ((ONE << spare) - ONE)) << TAIL_BITS | queue[2:] >> spare).ravel()
    place = np.arange(lanes)

    def narrow(lane: np.ndarray | None, code: np.ndarray, unit: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, width = code - unit * start, unit * size
        short = (width < LEAST_WIDTH).nonzero()[0]
        if len(short):
            behind = short if lane is None else lane[short]
            at = place[behind]
            code[short] = code[short] << DIGIT_BITS | queue[at]
            width[short] <<= DIGIT_BITS
            place[behind] = at + lanes
        return code, width

    grid = np.empty((steps, lanes), np.int32)
    before2 = before1 = np.zeros(lanes, np.int32)
    for row in grid:
        model.predict(before2, before1)
        unit, where = width >> WEIGHT_SHIFT, model.where
        # Whether the code lies beyond an edge needs no division.
        beyond1 = code >= unit * model.edges.take(where + 1, mode="wrap")
        beyond2 = code >= unit * model.edges.take(where + 2, mode="wrap")
        chosen = where + beyond1 + beyond2
        code, width = narrow(None, code, unit, model.edges.take(chosen, mode="wrap"), model.sizes.take(chosen, mode="wrap"))
        row[:] = np.where(beyond1, model.guess1, model.guess2)
        rest = beyond2.nonzero()[0]
        if len(rest):
            unit, own = width[rest] >> COUNT_SHIFT, code[rest]
            new = model.find(own // unit)
            code[rest], width[rest] = narrow(rest, own, unit, model.upto.take(new, mode="wrap"), model.shares.take(new, mode="wrap"))
            row[rest] = new
        model.update(row, chosen)
        before2, before1 = before1, row
    return np.ascontiguousarray(grid.T).ravel()[:n]


def write_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block with the ids of whole documents; a document id may be null."""
    alphabet = int(ids.max(initial=0)) + 1
    lanes, used, digits = compress_ids(ids, alphabet) if len(ids) else (0, np.empty(0, np.uint32), np.empty(0, np.uint32))
    body = b"".join(
        (
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            np.asarray(doc_ids.is_valid()).astype(np.uint8).tobytes(),
            lengths.astype("<u4").tobytes(),
            used.astype("<u4").tobytes(),
            digits.astype("<u4").tobytes(),
        )
    )
    return struct.pack(HEADER, MAGIC, len(lengths), len(ids), alphabet, lanes, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def read_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, lengths and ids of a block; damage raises ``ValueError``."""
    magic, n_docs, n_ids, alphabet, lanes, ids_crc, body_crc = struct.unpack_from(HEADER, block)
    body = memoryview(block)[struct.calcsize(HEADER) :]
    if magic != MAGIC or zlib.crc32(body) != body_crc:
        raise ValueError("damaged token block")
    doc_ids, present = np.frombuffer(body, "<i8", n_docs), np.frombuffer(body, np.uint8, n_docs, 8 * n_docs)
    lengths = np.frombuffer(body, "<u4", n_docs, 9 * n_docs)
    used = np.frombuffer(body, "<u4", lanes, 13 * n_docs)
    digits = np.frombuffer(body, "<u4", offset=13 * n_docs + 4 * lanes)
    ids = expand_ids(n_ids, alphabet, lanes, used, digits) if n_ids else np.empty(0, np.int64)
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_crc:
        raise ValueError("token block decodes to other ids")
    return pa.array(doc_ids, mask=present == 0), lengths.astype(np.int64), ids


class LibraryTokenizer:
    """Encodes pieces with the tokenizers library; travels as the text of its byte-level BPE file."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Bytes of each token: its name has one character for each."""
        size = self.tokenizer.get_vocab_size()
        return np.fromiter((len(self.tokenizer.id_to_token(i) or "") for i in range(size)), np.int64, size)

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the number of ids of each.

        Every call of the library has a cost, so words that begin with a space,
        where a new pre-token opens anyway, are encoded several at a time.
        """
        joined: list[list[str]] = []
        for text in texts:
            if joined and text[0] == " " and not text[1:2].isspace() and len(text) > 1 and len(joined[-1]) < JOINED_PIECES:
                joined[-1].append(text)
            else:
                joined.append([text])
        found = [e.ids for e in self.tokenizer.encode_batch_fast(["".join(group) for group in joined], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        ends = np.cumsum(np.fromiter((len(text.encode()) for text in texts), np.int64, len(texts)))
        return ids, np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1, prepend=0)


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` and write blocks below ``path`` in ascending doc_id order.

    Null texts count as empty; every document ends with ``end_id``.  Rows
    without a doc_id come first; rows with the same doc_id are ordered by text.
    Blocks are rows ``(part, block, n_ids, data)`` of Parquet files: Spark commits
    them as a whole, to any store, and a lost executor's blocks are written again.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(KnownPieces(LibraryTokenizer(file.read()).pieces))  # a fixed vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            names, lengths, ids = (list(x) for x in zip(*held))
            data = write_block(pa.concat_arrays(names), np.concatenate(lengths), np.concatenate(ids))
            return pa.record_batch([pa.array([part]), pa.array([block]), pa.array([size]), pa.array([data], pa.binary())], ["part", "block", "n_ids", "data"])

        for batch in by_bytes(batches, "text", 8 << 20):
            ids, offsets = encode_column(batch.column("text"), shared.value)
            ids = np.insert(ids, offsets[1:], end_id)
            held.append((batch.column("doc_id"), np.diff(offsets) + 1, ids))
            size += len(ids)
            if size >= BLOCK_IDS:
                yield flush()
                block, held, size = block + 1, [], 0
        if held:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "part long, block long, n_ids long, data binary").write.option("compression", "none").parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of all documents below ``path``.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value;
    ``start`` counts the ids of all documents before.
    """
    blocks = spark.read.parquet(path)
    # Ids before each part, then before each block of a part: no task sees all blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = parts.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("block_start")).join(before, "part")
    placed = blocks.join(starts, ["part", "block"]).select((F.col("part_start") + F.col("block_start")).alias("start"), "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch.column("start").to_pylist(), batch.column("data")):
                names, lengths, ids = read_block(data.as_py())
                ends = np.concatenate(([0], np.cumsum(lengths)))
                column = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([names, pa.array(first + ends[:-1]), column], ["doc_id", "start", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token blocks, read them back and return each document's place, length and checksum.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    path = work_folder(spark, "token_blocks")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_blocks(read_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
