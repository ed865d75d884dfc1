"""Token counts of documents that follow edits without encoding the whole text again.

A text is cut before words into segments, and a segment tree holds the
characters and tokens below each node. An edit finds the segments it touches
on the way down, encodes only those again, with the next one if their last
word now runs into it, and corrects the sums on the way up. The segments'
figures are kept in a table beside the text, so later edits go on from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructType

from shelfwise.llm.packing import word_tokenizer
from shelfwise.llm.words import Words, slices

#: Words of a new segment.
SEGMENT_WORDS = 32

_SPACE = " \t\n\v\f\r"
_COUNTED = {"tokens": LongType(), "segment_chars": ArrayType(IntegerType()), "segment_tokens": ArrayType(IntegerType())}


class CountTree:
    """A text whose segments' characters and tokens are summed over a binary tree.

    Every segment but the last ends in white space, so no word lies in two.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        free = [0] * (self.leaves - len(chars))
        ends = np.cumsum([0, *chars, *free]).tolist()
        self.segments = [text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.chars, self.tokens = ([0] * self.leaves + x + free for x in (chars, tokens))
        for node in range(self.leaves - 1, 0, -1):
            for sums in (self.chars, self.tokens):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment with character ``at`` and the place there; the text's end lies in its last segment."""
        node = 1
        while node < self.leaves:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.leaves, at

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.segments[leaf], node = text, leaf + self.leaves
        more_chars, more_tokens = len(text) - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, at: int, length: int, text: str, count: Callable[[str], int]) -> int:
        """Put ``text`` in the place of ``length`` characters from ``at``; returns how many were encoded again.

        Places before the start or after the end count as the start or end.
        """
        at = min(max(at, 0), self.chars[1])
        end = min(at + max(length, 0), self.chars[1])
        (first, start), (last, stop) = self._find(at), self._find(end)
        new = self.segments[first][:start] + text + self.segments[last][stop:]
        while last + 1 < self.leaves and new and new[-1] not in _SPACE:
            last += 1
            new += self.segments[last]
        for leaf in range(first + 1, last + 1):
            if self.segments[leaf]:
                self._put(leaf, "", 0)
        self._put(first, new, count(new))
        return len(new)


def _with(df: DataFrame, columns: dict[str, DataType]) -> tuple[DataFrame, StructType]:
    kept = df.drop(*columns)
    schema = StructType([*kept.schema.fields])
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return kept, schema


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``tokens`` of each whole text and the figures of its segments.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space.
    A null or empty text has no tokens and one empty segment. Columns that
    have the names of the new ones are replaced.
    """
    kept, schema = _with(docs, _COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        for batch in slices(batches, text):
            words = Words(batch.column(text))
            before = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            places = []
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                places.append(np.concatenate([words.offsets[i : i + 1], words.start[a + SEGMENT_WORDS : b : SEGMENT_WORDS], words.offsets[i + 1 : i + 2]]))
            ids = np.split(encode.ids_before(batch.column(text), np.concatenate(places)), np.cumsum([len(p) for p in places])[:-1])
            chars, tokens = [np.diff(before[p]) for p in places], [np.diff(x) for x in ids]
            sums = pa.array([int(t.sum()) for t in tokens], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sums, _lists(chars), _lists(tokens)], names=schema.names)

    return kept.mapInArrow(count, schema)


def _lists(rows: list[np.ndarray] | list[list[int]]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int32)))


def apply_edits(counted: DataFrame, tokenizer: str, edits: str = "edits", text: str = "text") -> DataFrame:
    """Counted documents after their edits, with ``tokens`` and segments brought up to date.

    ``edits`` is an array of ``at``, ``length`` and ``text``: characters to
    replace, in the order of the array, each in the text that the one before
    left. Null edits change nothing and null parts count as 0 or empty.
    ``encoded_chars`` says how much was encoded again.
    """
    kept, schema = _with(counted.drop(text), {text: StringType(), **_COUNTED, "encoded_chars": LongType()})
    others = kept.columns

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        for batch in slices(batches, text):
            texts, total, chars, tokens, encoded = [], [], [], [], []
            for old, c, t, changes in zip(*(batch.column(x).to_pylist() for x in (text, "segment_chars", "segment_tokens", edits)), strict=True):
                tree = CountTree(old or "", c, t)
                encoded.append(sum(tree.edit(e["at"] or 0, e["length"] or 0, e["text"] or "", encode.count) for e in changes or [] if e))
                used = [i for i, s in enumerate(tree.segments) if s] or [0]
                texts.append("".join(tree.segments))
                total.append(tree.tokens[1])
                chars.append([tree.chars[tree.leaves + i] for i in used])
                tokens.append([tree.tokens[tree.leaves + i] for i in used])
            new = [pa.array(texts, pa.string()), pa.array(total, pa.int64()), _lists(chars), _lists(tokens), pa.array(encoded, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in others), *new], names=schema.names)

    return counted.mapInArrow(follow, schema)
