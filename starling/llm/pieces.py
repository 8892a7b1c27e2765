"""Cut texts into repeated pieces, so that a tokenizer sees each piece once.

Byte-level BPE tokenizers first split a text into pre-tokens and merge bytes
inside each one alone, so a text may be cut between pre-tokens without changing
its ids.  These places always lie between two of them:

* before a space that stands before a visible character;
* on both sides of a line break that stands before a visible character;
* between an ASCII letter and an ASCII sign other than an apostrophe or underscore.

None of them lies inside a word of letters, digits and underscores.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from starling.llm.batches import ragged, utf8

# Bytes after a space that may begin white space: the ASCII kinds, and the lead bytes of the other Unicode ones.
MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
SIGN = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^`{|}~'))


# With more pieces, or more ids for them, a Python worker keeps only those in use.
KNOWN_PIECES = 300_000
KNOWN_IDS = 4_000_000


class KnownPieces:
    """Remembers the ids of pieces, so that ``encode`` sees each piece once.

    ``encode`` maps texts to all their ids in a row and to the number of ids of
    each.  Where there are too many pieces, only those asked for next are kept.  As
    the value of a broadcast variable it serves all tasks of a Python worker.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.rows: dict[bytes, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def keep(self, pieces: list[bytes]) -> None:
        """Forget all but ``pieces``."""
        kept = [piece for piece in pieces if piece in self.rows]
        rows = np.fromiter(map(self.rows.get, kept), np.int64, len(kept))
        counts = self.starts[rows + 1] - self.starts[rows]
        self.ids = self.ids[ragged(self.starts[rows], counts)]
        self.starts = np.concatenate(([0], np.cumsum(counts)))
        self.rows = dict(zip(kept, range(len(kept))))

    def find(self, pieces: list[bytes]) -> np.ndarray:
        """Row of each piece: its ids are ``ids[starts[row] : starts[row + 1]]``."""
        if len(self.rows) > KNOWN_PIECES or len(self.ids) > KNOWN_IDS:
            self.keep(pieces)
        rows = np.fromiter(map(self.rows.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(rows < 0)
        if len(new):
            fresh = [pieces[i] for i in new.tolist()]
            ids, counts = self.encode([piece.decode("utf-8", "replace") for piece in fresh])
            rows[new] = np.arange(len(new)) + len(self.starts) - 1
            self.rows.update(zip(fresh, rows[new].tolist()))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
            self.ids = np.concatenate((self.ids, ids))
        return rows


def encode_column(column: pa.Array, known: KnownPieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows of a text column, and their row offsets.

    Null counts as empty; bytes that are not UTF-8 are replaced.
    """
    data, rows = utf8(column)
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(rows), np.int64)
    cut = np.zeros(len(data) + 1, bool)
    visible = ~MAY_BE_SPACE[data[1:]]
    visible[rows[(rows > 0) & (rows < len(data))] - 1] = False  # nothing comes after the end of a text
    lines = (data[:-1] == 0x0A) & visible
    cut[:-2] = (data[:-1] == 0x20) & visible | lines
    cut[1:-1] |= lines | LETTER[data[:-1]] & SIGN[data[1:]]
    cut[rows] = True
    cuts = np.flatnonzero(cut)
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
    coded = values.dictionary_encode()
    at = known.find(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    starts, lengths = known.starts[at], known.starts[at + 1] - known.starts[at]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return known.ids[ragged(starts, lengths)], ends[np.searchsorted(cuts, rows)]
