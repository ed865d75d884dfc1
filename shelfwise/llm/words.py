"""Words and word hashes of whole texts, computed over Arrow buffers with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased. Both rules act on single
UTF-8 bytes, so texts never become Python strings. Words are named by 64-bit
hashes, the same in every process: two different words share a name with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in slices of about so many bytes, whatever the size of the Arrow batch.
SLICE_BYTES = 4 << 20
_STEP_BYTES = 1 << 18

#: Bytes that part words, by byte.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: The same for words of letters alone: digits and ASCII punctuation part them too.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False
#: For words of letters and digits.
NOT_ALNUM = NOT_LETTERS.copy()
NOT_ALNUM[48:58] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible pseudo-random 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_VALUES = stream(256, 11)
_PLACE_VALUES = stream(1 << 12, 23) | np.uint64(1)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0] : offs[-1]] if len(offs) else raw[:0], offs - offs[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of some texts: ``hashes`` in order, those of text i at ``first[i]:first[i + 1]``.

    ``start`` and ``end`` are byte offsets into ``data``; ``breaks`` says which
    bytes part words. With ``cased``, words that differ in case have different
    names. ``inner`` may name bytes at which a new word starts without a break.
    """

    def __init__(self, column: pa.Array, breaks: np.ndarray = SPACE, cased: bool = False, inner: Callable[[np.ndarray], np.ndarray] | None = None):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data)
        solid = np.zeros(n + 1, bool)
        solid[:n] = ~breaks[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        opens = solid.copy()
        opens[1:] &= ~solid[:-1] | edge[1:]
        if inner:
            opens[:n] |= solid[:n] & inner(self.data)
        closes = solid[:-1] & (~solid[1:] | opens[1:])
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.hashes = self.named(self.start, self.end, cased)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def named(self, start: np.ndarray, end: np.ndarray, cased: bool) -> np.ndarray:
        """Hashes of the bytes from each ``start`` to its ``end``."""
        values = _BYTE_VALUES if cased else _BYTE_VALUES[LOWER]
        out = np.empty(len(start), np.uint64)
        places = _PLACE_VALUES
        if len(out) and (longest := int((end - start).max())) > len(places):
            places = stream(longest, 23) | np.uint64(1)
        i = 0
        while i < len(out):
            a = start[i]
            j = max(i + 1, int(np.searchsorted(end, a + _STEP_BYTES, side="right")))
            lengths = end[i:j] - start[i:j]
            heads = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
            at = place + np.repeat(start[i:j], lengths)
            out[i:j] = np.add.reduceat(values[self.data[at]] * places[place], heads)
            i = j
        return mix(out)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Names of each run of ``n`` neighbouring words (one less than before for each n over 1)."""
    if len(hashes) < n:
        return hashes[:0]
    odd = stream(n, 37) | np.uint64(1)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k : k + len(total)] * odd[k]
    return mix(total)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``n`` words, sorted.

    A text of fewer words has its whole sequence as the only run; a text
    without words has none.
    """
    runs = sequences(words.hashes, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(runs[a : b - n + 1]))
        else:
            out.append(sequences(words.hashes[a:b], b - a) if b > a else words.hashes[:0])
    return out
