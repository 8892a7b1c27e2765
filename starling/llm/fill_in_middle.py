"""Fill-in-the-middle training texts: cut a document in three and move the middle to the end.

A model that reads prefix and suffix before the middle learns to fill gaps.  The
cuts lie between words or characters, while the work is done on UTF-8 bytes.  A
sparse index converts between the two: it records only characters of several
bytes, with their places and the bytes beyond one, so that plain ASCII text costs
no entries and its offsets are found by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes, utf8
from starling.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Places of the characters of several bytes in UTF-8 data, to convert byte and character offsets."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]

    def to_bytes(self, offsets: np.ndarray) -> np.ndarray:
        return offsets + self.excess[np.searchsorted(self.chars, offsets)]


def word_ends(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte offsets at which words end; white space belongs to the word after it, or stands alone at the end of a text."""
    white = WHITE[data]
    last = ~white
    last[:-1] &= white[1:]
    last[rows[1:][np.diff(rows) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def place_cuts(data: np.ndarray, rows: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and byte and character offsets ``[start, first cut, second cut]`` of each.

    A text of ``n`` units has ``n + 1`` places for a cut; ``draws`` holds two numbers
    for each text, which choose among them.
    """
    index = CharacterIndex(data)
    if unit == "character":
        chars = index.to_chars(rows)
        n = np.diff(chars)
        cuts = chars[:-1] + np.sort(draws % (n + 1), axis=0)
        return n, np.vstack((rows[:-1], index.to_bytes(cuts))), np.vstack((chars[:-1], cuts))
    ends = word_ends(data, rows)
    before = np.searchsorted(ends, rows, "right")
    n = np.diff(before)
    units = np.sort(draws % (n + 1), axis=0)
    cuts = np.where(units > 0, np.concatenate(([0], ends))[before[:-1] + units], rows[:-1])
    places = np.vstack((rows[:-1], cuts))
    return n, places, index.to_chars(places)


def fill_in_middle(docs: DataFrame, unit: str = "word", share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``share`` percent of ``docs(doc_id, text)``, ``suffix_first`` percent of them with the suffix in front.

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output)``.  ``form`` is

    * ``psm``: prefix, suffix and middle, each after its marker;
    * ``spm``: suffix, prefix and middle likewise;
    * ``plain``: the text as it was; empty texts and those that hold a marker always are.

    ``n`` counts the units (``word`` or ``character``) between which cuts may fall.  All
    choices follow from ``seed`` and doc_id, so a rerun repeats them.  Null texts count
    as empty, and a missing doc_id as an empty one.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit must be word or character, not {unit}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in by_bytes(batches, "text"):
            data, rows = utf8(batch.column("text"))
            first, second, changed, front = (batch.column(f"draw{k}").to_numpy() for k in range(4))
            n, places, chars = place_cuts(data, rows, np.vstack((first, second)), unit)
            forms = np.where(changed % 100 >= share, "plain", np.where(front % 100 < suffix_first, "spm", "psm")).tolist()
            outputs, view = [], memoryview(data)
            for i, (a, b, c, d) in enumerate(zip(*places.tolist(), rows[1:].tolist())):
                text = bytes(view[a:d])
                if forms[i] != "plain" and (not text or any(m in text for m in markers)):
                    forms[i] = "plain"
                if forms[i] != "plain":
                    prefix, middle, suffix = markers[0] + text[: b - a], markers[2] + text[b - a : c - a], markers[1] + text[c - a :]
                    text = b"".join((suffix, prefix, middle) if forms[i] == "spm" else (prefix, suffix, middle))
                outputs.append(text)
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(n.astype(np.int64)),
                    pa.array(forms, pa.string()),
                    pa.array(chars[1] - chars[0], pa.int64(), mask=plain),
                    pa.array(chars[2] - chars[1], pa.int64(), mask=plain),
                    pa.array(outputs, pa.binary()).view(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *draws).mapInArrow(run, OUTPUT)


def restored_text(output: str, form: str) -> Column:
    """The original text, rebuilt from the ``output`` and ``form`` columns of :func:`fill_in_middle`."""
    text = F.col(output)
    middle = F.substring_index(text, MIDDLE, -1)
    ahead = F.substring_index(text, MIDDLE, 1)  # prefix and suffix in either order
    psm = F.concat(F.substring_index(F.substring_index(ahead, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(ahead, SUFFIX, -1))
    spm = F.concat(F.substring_index(ahead, PREFIX, -1), middle, F.substring_index(F.substring_index(ahead, PREFIX, 1), SUFFIX, -1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents, restore them, and return cuts and digests of both texts."""
    changed = fill_in_middle(read_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return changed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored_text("output", "form")).alias("restored_sha256")
    )
