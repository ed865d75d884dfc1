"""Quality rules that take a document's host into account.

Five rules look at each text. Two of them are reason enough to drop it: too
few words, and too many words in repeated passages. The other three (odd word
lengths, many symbols, many repeated lines) also catch good lists, tables and
code, so the record of the whole host decides about them. A host's failure
rates are drawn towards those of all hosts by a beta prior fitted to the
hosts, so a host with few documents isn't judged by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.rows import stored
from shelfwise.llm.words import SPACE, Words, sequences, slices

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
FIGURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: What fails a text by itself, in SQL over the figures.
BASE_RULES = {"short": "n_words < 20", "repeated_passages": "100 * n_repeat_words > 30 * n_words"}
#: What fails a text if its host often fails the same rule.
HOST_RULES = {
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
#: A host's rate from which documents that fail the rule go.
SUSPECT = 0.3
#: The rate of documents failing any rule from which all documents of the host go.
BLOCKED = 0.9
#: Hosts with over one in so many documents are joined apart from the others, so there are fewer of them than that.
LARGE_HOSTS = 1000


def text_figures(column: pa.Array) -> list[np.ndarray]:
    """The ``FIGURES`` of each text; null counts as empty.

    Words are parted by white space and differ by case. ``n_lines`` counts
    lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in runs of eight that the text has twice or
    more, the first included.
    """
    words = Words(column, cased=True)
    data, offsets, texts = words.data, words.offsets, len(words)
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
    solid = ~SPACE[data]
    chars = per_text(solid & (data & 0xC0 != 0x80))
    symbols = per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)))

    breaks = np.flatnonzero(data == 10)
    start, end = np.sort(np.concatenate((offsets[:-1], breaks + 1))), np.sort(np.concatenate((breaks, offsets[1:])))
    before = np.concatenate(([0], np.cumsum(solid, dtype=np.int64)))
    worded = before[end] > before[start]
    start, end = start[worded], end[worded]
    text_of_line = np.searchsorted(offsets, start, side="right") - 1
    _, again = _repeats(text_of_line, words.named(start, end, cased=True))

    runs = sequences(words.hashes, REPEAT_WORDS)
    text_of_word = np.repeat(np.arange(texts), words.counts)
    whole = np.flatnonzero(text_of_word[: len(runs)] == text_of_word[REPEAT_WORDS - 1 :]) if len(runs) else np.zeros(0, np.int64)
    common, _ = _repeats(text_of_word[whole], runs[whole])
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, whole[common], 1)
    np.add.at(edges, whole[common] + REPEAT_WORDS, -1)
    covered = np.cumsum(edges[:-1]) > 0

    count = lambda of: np.bincount(of, minlength=texts)
    return [words.counts, chars, symbols, count(text_of_line), count(text_of_line[again]), count(text_of_word[covered])]


def _repeats(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values their group has more than once, and which of them have an equal one before."""
    order = np.lexsort((value, group))
    same = (np.diff(group[order]) == 0) & (np.diff(value[order]) == 0)
    common, again = np.zeros(len(value), bool), np.zeros(len(value), bool)
    again[order[1:]] = same
    common[order[1:]] |= same
    common[order[:-1]] |= same
    return common, again


def with_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``FIGURES`` of its texts in place of the texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rest = batch.drop_columns(text)
            figures = [pa.array(f, pa.int64()) for f in text_figures(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*rest.columns, *figures], names=[*rest.schema.names, *FIGURES])

    schema = docs.drop(text).schema
    for name in FIGURES:
        schema = schema.add(name, "long")
    return docs.mapInArrow(measure, schema)


def _strength(rows: int, hosts: int, squares: float, failed: int, spread: float) -> float:
    """How many documents the prior of a rule counts for, from how much more the hosts differ than chance makes them.

    ``squares`` sums the squared sizes of the hosts, and ``spread`` their squared failures by size.
    """
    rate = failed / rows
    by_chance = rate * (1 - rate)
    room = by_chance * (rows - squares / rows - hosts + 1)
    if room <= 0:
        return float(rows)
    likeness = (spread - rows * rate**2 - by_chance * (hosts - 1)) / room
    return 1 / min(max(likeness, 1 / (1 + rows)), 1.0) - 1


def host_rates(failures: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """Each ``host`` with ``n`` and its shrunken failure rates, one column per rule.

    ``failures`` has the rules as booleans. The prior of a rule is fitted by
    its moments over all hosts. Rows without a host belong to none.
    """
    counts = failures.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n"), *(F.count_if(r).alias(r) for r in rules))
    sums = [F.sum("n").alias("rows"), F.count("*").alias("hosts"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares")]
    for r in rules:
        sums += [F.sum(r).alias(r), F.sum(F.col(r).cast("double") * F.col(r) / F.col("n")).alias(f"{r}_spread")]
    total = counts.agg(*sums).first()
    rates = {}
    for r in rules:
        rows = total["rows"] or 1
        weight = _strength(rows, total["hosts"], total["squares"], total[r], total[f"{r}_spread"]) if total["rows"] else 1.0
        rates[r] = (F.col(r) + weight * (total[r] or 0) / rows) / (F.col("n") + weight)
    return counts.withColumns(rates)


def _with_hosts(docs: DataFrame, hosts: DataFrame, host: str) -> DataFrame:
    """``docs`` with the columns of their ``hosts``, null where there is none.

    A host may have a third of all documents, so the few large ones are sent
    to the documents, and only those of the others move.
    """
    rows = hosts.agg(F.sum("n")).first()[0] or 0
    is_large = F.col("n") * LARGE_HOSTS > rows
    large = F.broadcast(hosts.where(is_large))
    near = docs.join(large, host, "left").where(F.col("n").isNotNull() | F.col(host).isNull())
    far = docs.where(F.col(host).isNotNull()).join(large, host, "left_anti").join(hosts.where(~is_large), host, "left")
    return near.unionByName(far)


def judge_documents(docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``host``, the ``FIGURES``, ``base_failed``, ``failed`` (names of the rules), ``host_verdict`` and ``kept`` of every row.

    The verdict on a host is ``blocked``, ``suspect`` (by at least one rule) or
    ``trusted``. Documents go that fail a base rule, that fail a rule by which
    their host is suspect, or whose host is blocked. Documents without a host
    are judged by the base rules alone and have no verdict. Null texts count
    as empty. Rows are judged one by one, so null and repeated keys do no harm.
    """
    figures = stored(with_figures(docs.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.col(text).alias("text"))), "figures")
    failed = {r: F.expr(rule) for r, rule in (BASE_RULES | HOST_RULES).items()}
    any_of = lambda flags: reduce(or_, flags)
    hosts = host_rates(figures.select("_host", *(c.alias(r) for r, c in failed.items()), any_of(failed.values()).alias("any_rule")), "_host", [*failed, "any_rule"])
    suspect = {r: F.col(r) >= SUSPECT for r in HOST_RULES}
    verdict = F.when(F.col("any_rule") >= BLOCKED, "blocked").when(any_of(suspect.values()), "suspect").otherwise("trusted")
    hosts = stored(hosts.select("_host", "n", verdict.alias("host_verdict"), *(c.alias(f"by_{r}") for r, c in suspect.items())), "hosts")
    base_failed = any_of(failed[r] for r in BASE_RULES)
    by_host = any_of([F.col("host_verdict") == "blocked", *(failed[r] & F.col(f"by_{r}") for r in HOST_RULES)])
    return _with_hosts(figures, hosts, "_host").select(
        F.col("_key").alias(key), F.col("_host").alias(host), *FIGURES, base_failed.alias("base_failed"),
        F.array_compact(F.array(*(F.when(c, r) for r, c in failed.items()))).alias("failed"), "host_verdict",
        (~base_failed & ~F.coalesce(by_host, F.lit(False))).alias("kept"),
    )
