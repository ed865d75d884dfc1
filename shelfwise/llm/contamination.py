"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are read as words of letters and digits in two ways: as they are
(lower-cased), and as a template in which numbers, units after numbers and
runs of capitalised words are typed placeholders. Windows of neighbouring
words are hashed in both readings and joined with the benchmark's windows.
Windows that line up count together, in the template reading also those that
are the same as they are. There, each value of the question must stand for one
value of the document throughout, else it is another text of the same build; a
name may be longer in one place than in another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.rows import stored
from shelfwise.llm.words import LOWER, NOT_ALNUM, Words, mix, sequences, slices, stream

#: Words in a window.
WINDOW = 8
#: Words that must line up before a document counts as containing a question of at least as many.
LEAST_WORDS = 13
#: Bits of the filter that sorts out windows no question has; its size never grows.
FILTER_BITS = 25
#: Units of measure that may follow a number.
UNITS = "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years percent degree degrees dollar dollars cent cents euro euros mph kph hz watt watts volt volts".split()

_NUMBER, _NAME, _UNIT = stream(3, 71)
_UNIT_NAMES = np.sort(Words(pa.array([" ".join(UNITS)])).hashes)


class _Tokens:
    """The words of some texts, numbers such as 1,200.5 and 3/4 as one, and the symbols of their templates, in which a run of names is one."""

    def __init__(self, column: pa.Array):
        words = Words(column, NOT_ALNUM)
        head = words.data[words.start]
        number = (head >= 48) & (head < 58)
        doc = np.repeat(np.arange(len(words)), words.counts)
        glued = np.zeros(len(head), bool)
        if len(head):
            gap = words.data[np.minimum(words.end[:-1], len(words.data) - 1)]
            glued[1:] = number[1:] & number[:-1] & (words.start[1:] == words.end[:-1] + 1) & np.isin(gap, [44, 46, 47]) & (doc[1:] == doc[:-1])
        own = np.flatnonzero(~glued)
        self.words = mix(_joined(words.hashes, own)) if len(own) else words.hashes
        self.doc = doc[own]
        self.first = np.searchsorted(own, words.first)
        number, head = number[own], head[own]
        after = np.zeros(len(own), bool)
        after[1:] = number[:-1] & (self.doc[1:] == self.doc[:-1])
        unit = after & np.isin(words.hashes[own], _UNIT_NAMES)
        second = np.append(words.data, np.uint8(0))[words.start[own] + 1]
        single = words.end[own] - words.start[own] == 1
        name = (head >= 65) & (head < 91) & (single | (LOWER[second] == second)) & ~unit
        slot = number | unit | name
        #: Words before each that are no placeholders.
        self.fixed = np.concatenate([[0], np.cumsum(~slot)])
        more = np.zeros(len(own), bool)
        more[1:] = name[1:] & name[:-1] & (self.doc[1:] == self.doc[:-1])
        #: The first word of each symbol and, at the end, the number of words; the symbol of each word.
        self.start = np.append(np.flatnonzero(~more), len(own))
        self.symbol = np.cumsum(~more) - 1
        heads = self.start[:-1]
        self.slot = slot[heads]
        self.values = _joined(self.words, heads)
        self.template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, self.words)))[heads]


def _joined(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A name of each run of hashes that begins at one of ``heads``; a run of one keeps its own."""
    rest = np.ones(len(hashes), np.uint64)
    rest[heads] = 0
    return np.add.reduceat(hashes * (np.uint64(1) + np.uint64(2) * rest), heads) if len(heads) else hashes[:0]


def _windows(tokens: _Tokens, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each reading: whether it is the template, each window's name and its first word or symbol.

    A template's windows have placeholders and other words; those of short
    questions, which stand for the whole, have no more placeholders than others.
    """
    slots = np.concatenate([[0], np.cumsum(tokens.slot)])
    for template, values, doc in ((0, tokens.words, tokens.doc), (1, tokens.template, tokens.doc[tokens.start[:-1]])):
        n = len(values) - size + 1
        if n < 1:
            continue
        use = doc[size - 1 :] == doc[:n]
        if template:
            open_ = slots[size:] - slots[:n]
            use &= (open_ > 0) & (open_ <= (size - 1 if size == WINDOW else size // 2))
        at = np.flatnonzero(use)
        yield template, mix(sequences(values, size)[at] + np.uint64(size * 2 + template)), at


_WINDOW_SCHEMA = "window long, template int, size int, place long, until long, fixed long, fixed_until long, symbol long, slots array<struct<words:int,value:long>>"


def _rows(batch: pa.RecordBatch, key: str, sizes: list[int], passes: np.ndarray | None, own_size: bool) -> Iterator[pa.RecordBatch]:
    tokens = _Tokens(batch.column("text"))
    counts = np.diff(tokens.first)
    symbols = np.bincount(tokens.doc[tokens.start[:-1]], minlength=len(counts)) if len(tokens.doc) else counts
    before = np.cumsum(symbols) - symbols
    for size in sizes:
        for template, names, at in _windows(tokens, size):
            if own_size:  # a question shorter than the window has itself as its only window
                lengths = symbols[tokens.doc[tokens.start[at]]] if template else counts[tokens.doc[at]]
                use = np.minimum(lengths, WINDOW) == size
                names, at = names[use], at[use]
            if passes is not None:
                bit = (names >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                use = passes[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                names, at = names[use], at[use]
            slots = [[] if not template else [{"words": int(tokens.start[k + 1] - tokens.start[k]), "value": int(tokens.values[k].view(np.int64))} for k in range(i, i + size) if tokens.slot[k]] for i in at.tolist()]
            place, until, symbol = (tokens.start[at], tokens.start[at + size], at) if template else (at, at + size, tokens.symbol[at])
            doc = tokens.doc[place]
            first = tokens.first[doc]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(doc)),
                    pa.array(counts[doc], pa.int64()),
                    pa.array(names.view(np.int64)),
                    pa.array(np.full(len(at), template, np.int32)),
                    pa.array(np.full(len(at), size, np.int32)),
                    pa.array(place - first, pa.int64()),
                    pa.array(until - first, pa.int64()),
                    pa.array(tokens.fixed[place] - tokens.fixed[first], pa.int64()),
                    pa.array(tokens.fixed[until] - tokens.fixed[first], pa.int64()),
                    pa.array(symbol - before[doc], pa.int64()),
                    pa.array(slots, pa.list_(pa.struct([("words", pa.int32()), ("value", pa.int64())]))),
                ],
                names=[key, "words", "window", "template", "size", "place", "until", "fixed", "fixed_until", "symbol", "slots"],
            )


def _schema(df: DataFrame, key: str) -> str:
    return f"`{key}` {df.schema[key].dataType.simpleString()}, words long, {_WINDOW_SCHEMA}"


def _covered(windows: Column) -> Column:
    """Question words in some windows, less those of a window but one for each gap between them, and how many are no placeholders."""
    start = F.struct(F.lit(None).cast("long").alias("end"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("fixed_end"), F.lit(0).cast("long").alias("fixed"))

    def add(so_far: Column, w: Column) -> Column:
        end, gap = F.coalesce(so_far["end"], w["place"]), F.when(w["place"] > so_far["end"], WINDOW - 1).otherwise(0)
        more = lambda until, place, last: F.greatest(until - F.greatest(place, last), F.lit(0))
        return F.struct(
            F.greatest(end, w["until"]).alias("end"),
            (so_far["words"] + more(w["until"], w["place"], end) - gap).alias("words"),
            F.greatest(so_far["fixed_end"], w["fixed_until"]).alias("fixed_end"),
            (so_far["fixed"] + more(w["fixed_until"], w["fixed"], so_far["fixed_end"])).alias("fixed"),
        )

    return F.aggregate(F.array_sort(windows), start, add)


def _filter(asked: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bitmap of the names that the questions' windows have, and the windows' sizes.

    Tasks combine 64 bits to a row, so however many questions there are, the
    bitmap comes in as many rows as it has such words at most.
    """
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = (
        asked.select(F.shiftright(bit, 6).alias("at"), F.pmod(bit, F.lit(64)).cast("int").alias("bit"), "size")
        .groupBy("at")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.expr("bit_or(shiftleft(1L, size))").alias("sizes"))
        .toArrow()
    )
    words = np.zeros(1 << FILTER_BITS - 6, "<i8")
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    sizes = int(np.bitwise_or.reduce(rows["sizes"].to_numpy(), initial=0))
    return words.view(np.uint8), [k for k in range(1, WINDOW + 1) if sizes >> k & 1]


def find_questions(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Which documents contain which benchmark texts.

    One row per document and question found: their keys, ``matched_words``
    (words in windows that line up), ``question_words``, ``first_word`` (where
    in the document the match begins, in words) and ``changed`` (found only
    with other numbers, names or units). At least 13 words must line up, or
    the whole of a shorter question; with other values, a third of that many
    must be no numbers, names or units. Null and empty texts contain nothing and
    are found nowhere; repeated rows give one row.
    """
    questions = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null")
    asked = questions.mapInArrow(lambda batches: (r for b in slices(batches) for r in _rows(b, "item", list(range(1, WINDOW + 1)), None, True)), _schema(questions, "item")).distinct()
    passes, sizes = _filter(asked)
    shared = docs.sparkSession.sparkContext.broadcast(passes)
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    seen = texts.mapInArrow(lambda batches: (r for b in slices(batches) for r in _rows(b, "doc", sizes, shared.value, False)), _schema(texts, "doc"))
    met = seen.alias("d").join(asked.alias("q"), ["window", "template"])
    # each value of the question, by the length of what stands for it
    pairs = F.transform(
        F.arrays_zip(F.col("q.slots").alias("q"), F.col("d.slots").alias("d")),
        lambda x: F.struct(F.struct(x["q"]["value"], x["d"]["words"]).alias("q"), x["d"]["value"].alias("d")),
    )
    line = lambda template, place: F.struct(F.lit(template).alias("template"), (F.col(f"d.{place}") - F.col(f"q.{place}")).alias("shift"))
    lines = F.when(F.col("template") == 0, F.array(line(0, "place"), line(1, "symbol"))).otherwise(F.array(line(1, "symbol")))
    lined = (
        met.select("doc", "item", lines.alias("lines"), F.struct("q.place", "q.until", "q.fixed", "q.fixed_until").alias("part"), F.col("q.words").alias("words"), F.col("d.place").alias("place"), pairs.alias("pairs"))
        .withColumn("line", F.explode("lines"))
        .groupBy("doc", "item", "line")
        .agg(
            _covered(F.collect_set("part")).alias("covered"),
            F.max("words").alias("question_words"),
            F.min("place").alias("first_word"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        )
        .select("doc", "item", "line.template", F.col("covered.words").alias("matched_words"), "covered.fixed", "question_words", "first_word", "pairs")
        .where(F.col("matched_words") >= F.least("question_words", F.lit(LEAST_WORDS)))
        .where((F.col("template") == 0) | (3 * F.col("fixed") >= F.least("question_words", F.lit(LEAST_WORDS))))
        .where(F.size(F.array_distinct(F.transform("pairs", lambda p: p["q"]))) == F.size("pairs"))
    )
    best = F.max(F.struct("matched_words", -F.col("template"), -F.col("first_word"), "question_words"))
    return lined.groupBy("doc", "item").agg(best.alias("b"), F.min("template").alias("t")).select(
        F.col("doc").alias(key), F.col("item").alias(item), "b.matched_words", "b.question_words", (-F.col("b.col3")).alias("first_word"), (F.col("t") == 1).alias("changed")
    )


def _builds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a name of the template of each whole text."""
    for batch in slices(batches):
        tokens = _Tokens(batch.column("text"))
        doc = tokens.doc[tokens.start[:-1]]
        place = (np.arange(len(doc)) - np.searchsorted(doc, doc)).astype(np.uint64)
        names = np.zeros(batch.num_rows, np.uint64)
        np.add.at(names, doc, mix(tokens.template ^ mix(place)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names.view(np.int64))], names=["item", "text", "build"])


def documents_with_questions(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The keys of the documents that contain any benchmark text, each once.

    These are the documents of ``find_questions``. Many questions may be of one
    build, with other values in the same words, and a document that has one of
    them mostly matches all. So one question of each build is looked for
    first, and the others only in the documents where none was found.
    """
    asked = benchmark.select(F.xxhash64(text).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    asked = stored(asked.mapInArrow(_builds, "item long, text string, build long"), "questions")
    first = asked.groupBy("build").agg(F.min("item").alias("item"))
    found = stored(find_questions(docs, asked.join(first, ["build", "item"], "left_semi"), key, "item", text).select(key).distinct(), "found")
    others = asked.join(first, ["build", "item"], "left_anti")
    if others.isEmpty():
        return found
    return found.union(find_questions(docs.join(found, key, "left_anti"), others, key, "item", text).select(key).distinct())
