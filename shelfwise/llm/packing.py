"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt into groups at random (by a hash of their id), so each
group is packed on its own and no step sees all documents. A document longer
than a sequence is cut into full sequences and a rest. The pieces of a group
are placed by first-fit decreasing: longest first, each into the first
sequence with room, found through a tournament tree over the room left in
each sequence.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.words import NOT_ALNUM, SPACE, Words, slices

SEQUENCE_TOKENS = 4096
#: Text of one group, about.
GROUP_BYTES = 16 << 20
#: Words are parted by the same characters in single texts as in columns of them.
_WORD = re.compile(r"[^ \t\n\v\f\r]+")
_CACHED_WORDS = 500_000
_KNOWN_WORDS = 1_500_000
_ENCODED_WORDS = 300

_ALNUM = ~NOT_ALNUM & (np.arange(256) < 128)
_PUNCTUATION = NOT_ALNUM & (np.arange(256) > 32) & (np.arange(256) < 127)


def _after_alnum(data: np.ndarray) -> np.ndarray:
    """ASCII punctuation after an ASCII letter or digit: no token reaches over there, except special ones, which have bars."""
    out = np.zeros(len(data), bool)
    out[1:] = _PUNCTUATION[data[1:]] & _ALNUM[data[:-1]]
    bars = np.flatnonzero(data == 124)
    if len(bars):
        spaces = np.flatnonzero(SPACE[data])
        ends = np.append(spaces, len(data))
        run = np.unique(np.searchsorted(spaces, bars))
        change = np.zeros(len(data) + 1, np.int8)
        np.add.at(change, np.append(0, spaces + 1)[run], 1)
        np.add.at(change, ends[run], -1)
        out &= np.cumsum(change[:-1]) == 0
    return out


class WordTokenizer:
    """Token ids of texts for a tokenizer that ignores case and drops white space, encoding each distinct word once.

    Such a tokenizer never joins characters across white space, so the ids of
    a text are those of its words in a row. Punctuation after a word is a
    word of its own here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.sizes: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """``ids`` holds those of all known words in a row; ``names``, in order, with ``head`` and ``size`` say where."""
        self.names, self.head, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words, and where in ``ids`` those of each word begin and how many they are."""
        if len(self.names) > _KNOWN_WORDS:
            self._forget()
        words = Words(column, inner=_after_alnum)
        bars = np.unique(np.searchsorted(words.start, np.flatnonzero(words.data == 124), side="right") - 1)
        words.hashes[bars] = words.named(words.start[bars], words.end[bars], cased=True)  # special tokens are in lower case
        names, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.names, names)
        new = np.ones(len(names), bool)
        if len(self.names):
            new = self.names[np.minimum(place, len(self.names) - 1)] != names
        if new.any():
            self._learn(names[new], words, at[new])
            place = np.searchsorted(self.names, names)
        return words, self.head[place][which], self.size[place][which]

    def _learn(self, names: np.ndarray, words: Words, at: np.ndarray) -> None:
        ids, sizes, starts, ends = [self.ids], [], words.start[at], words.end[at]
        for k in range(0, len(at), _ENCODED_WORDS):
            start, size = starts[k : k + _ENCODED_WORDS], ends[k : k + _ENCODED_WORDS] - starts[k : k + _ENCODED_WORDS] + 1
            head = np.cumsum(size) - size
            joined = words.data[np.minimum(np.arange(size.sum()) + np.repeat(start - head, size), len(words.data) - 1)]
            joined[head + size - 1] = 32
            found = self.tokenizer.encode(joined.tobytes().decode(), add_special_tokens=False)
            chars = np.cumsum((joined & 0xC0) != 0x80)[head + size - 1]
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.diff(np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), chars), prepend=0))
        size = np.concatenate(sizes)
        order = np.argsort(every := np.append(self.names, names))
        self.names = every[order]
        self.head = np.append(self.head, len(self.ids) + np.cumsum(size) - size)[order]
        self.size = np.append(self.size, size)[order]
        self.ids = np.concatenate(ids)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of ids of each text."""
        words, head, counts = self._encoded(column)
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(head - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.append(0, ends)[words.first])

    def ids_before(self, column: pa.Array, at: np.ndarray) -> np.ndarray:
        """The number of ids before each byte in ``at``, over all texts in a row; words start or end there."""
        words, _, counts = self._encoded(column)
        return np.append(0, np.cumsum(counts))[np.searchsorted(words.start, at)]

    def count(self, text: str) -> int:
        """The number of ids of a short text."""
        if len(self.sizes) > _CACHED_WORDS:
            self.sizes.clear()
        total = 0
        for word in _WORD.findall(text):
            if word not in self.sizes:
                self.sizes[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
            total += self.sizes[word]
        return total


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a process, which so knows the words of those before."""
    return WordTokenizer(path)


def first_fit_decreasing(sizes: list[int], room: int) -> tuple[list[int], list[int]]:
    """The bin of each piece and its offset there; bins hold ``room``, and no piece is larger.

    ``tree`` is a tournament: its leaves are the bins' room left, and each
    inner node is the larger of its two children, so the first bin with
    enough room is found on one way down from the root.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[piece], 1
        while node < leaves:
            node *= 2
            node += tree[node] < size
        bins[piece], offsets[piece] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            best = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tokens: int = SEQUENCE_TOKENS, group_bytes: int = GROUP_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every whole text, followed by ``end_id``, into sequences of at most ``tokens`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space,
    readable on every machine. One row per piece: the document's key,
    ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    The pieces of a sequence follow each other without gaps from 0. A null or
    empty text is the end id alone; a null key stays null. Repeated rows are
    packed once each.
    """
    size = docs.select(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    groups = max(1, -(-size // group_bytes))

    def pack(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        encode = word_tokenizer(tokenizer)
        rows: dict[str, list] = {name: [] for name in ("doc", "start", "length", "ids", "doc_tokens")}
        at = 0
        for batch in slices(iter(table.to_batches()), "text"):
            ids, counts = encode(batch.column("text"))
            begin = 0
            for doc, n in enumerate(counts.tolist(), at):
                own = np.append(ids[begin : begin + n], np.uint32(end_id)).astype("<u4")
                begin += n
                for start in range(0, n + 1, tokens):
                    piece = own[start : start + tokens]
                    for name, value in zip(rows, (doc, start, len(piece), piece.tobytes(), n + 1), strict=True):
                        rows[name].append(value)
            at += batch.num_rows
        bins, offsets = first_fit_decreasing(rows["length"], tokens)
        first = group[0].as_py() << 32
        return pa.table(
            {
                key: table.column(key).take(pa.array(rows["doc"], pa.int64())),
                **{name: pa.array(rows[name], pa.int64()) for name in ("start", "length")},
                "ids": pa.array(rows["ids"], pa.binary()),
                "doc_tokens": pa.array(rows["doc_tokens"], pa.int64()),
                "sequence_id": pa.array([first + b for b in bins], pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
        )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key), F.col(text).alias("text"), F.pmod(F.xxhash64(key, text), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInArrow(pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
