"""Conversations as training texts, by templates.

A template is text with ``{{ expression }}`` and the statements ``for``,
``if``/``elif``/``else`` and ``generation``, which marks what the model is to
learn. It is parsed into a syntax tree, constant parts are folded, and each
node becomes a Python closure. Templates can only read the given messages:
there are no calls, no attributes of Python objects and no imports.

Rendering is lazy: a conversation passes through as a stream of messages, so
its length isn't bounded by memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Strings that structure a formatted conversation and so never stand in a message as they are.
CONTROL = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<</ROLE>>"]
#: User turns in instruction marks, assistant turns learnt and ended, system turns and any other role named.
TEMPLATE = (
    "<s>{% for message in messages %}"
    "{% if message.role == 'user' %}[INST]{{ message.text | escape }}[/INST]"
    "{% elif message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% elif message.role == 'system' %}<<SYS>>{{ message.text | escape }}<</SYS>>"
    "{% else %}<<ROLE>>{{ message.role | escape }}<</ROLE>>{{ message.text | escape }}</s>{% endif %}"
    "{% endfor %}"
)
#: Formatted characters after which a new row begins.
PART_CHARS = 1 << 18

_BREAKS = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile(r"\\([\\-])")


def escape(text: str) -> str:
    """Double backslashes and put ``\\-`` into control strings, after their first character."""
    return _BREAKS.sub(lambda m: m[0] + "\\-", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" if m[1] == "\\" else "", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
Scope = dict[str, Any]
Piece = tuple[str, bool]


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Look:
    names: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter over the values of its arguments."""

    name: str
    args: tuple[Any, ...]


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple[Any, ...]


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple[Any, ...]
    other: tuple[Any, ...]


@dataclass(frozen=True)
class Generation:
    body: tuple[Any, ...]


_OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: f"{a}{b}" if isinstance(a, str) or isinstance(b, str) else a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
_TOKEN = re.compile(r"\s*(?:(?P<text>'[^']*'|\"[^\"]*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[+().|]))")
_PARTS = re.compile(r"({{.*?}}|{%.*?%})", re.S)


class TemplateError(ValueError):
    """The template isn't well formed, or names something it may not read."""


class _Expression:
    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((m.lastgroup or "", m[m.lastgroup or 0]))
            at = m.end()

    def take(self, *values: str) -> str:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return ""

    def whole(self) -> Any:
        node = self.joined(("or",), ("and",), ("==", "!="), ("+",))
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def joined(self, *levels: tuple[str, ...]) -> Any:
        """Operators that bind less come first in ``levels``."""
        if not levels:
            return self.single()
        node = self.joined(*levels[1:])
        while mark := self.take(*levels[0]):
            node = _folded(Apply(mark, (node, self.joined(*levels[1:]))))
        return node

    def single(self) -> Any:
        if self.take("not"):
            return _folded(Apply("not", (self.single(),)))
        if self.take("("):
            node = self.joined(("or",), ("and",), ("==", "!="), ("+",))
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        else:
            kind, value = self.tokens.pop(0) if self.tokens else ("", "nothing")
            if kind == "name":
                names = [value]
                while self.take("."):
                    names.append(self.tokens.pop(0)[1] if self.tokens else "")
                node = Look(tuple(names))
            elif kind in ("text", "number"):
                node = Const(value[1:-1] if kind == "text" else int(value))
            else:
                raise TemplateError(f"a value is missing before {value!r}")
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = _folded(Apply(name, (node,)))
        return node


def _folded(node: Apply) -> Any:
    """The value itself, where all arguments are constant."""
    if all(isinstance(a, Const) for a in node.args):
        return Const(_call(node.name)(*(a.value for a in node.args)))
    return node


def _call(name: str) -> Callable[..., Any]:
    return _OPERATORS.get(name) or (lambda text: FILTERS[name](str(text)))


def parse(template: str) -> tuple[Any, ...]:
    """The template's syntax tree, with constant expressions and choices worked out and neighbouring texts joined."""
    parts = [p for p in _PARTS.split(template) if p]

    def block(*ends: str) -> tuple[tuple[Any, ...], str]:
        out: list[Any] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                node = _Expression(part[2:-2]).whole()
            elif part.startswith("{%"):
                statement = part[2:-2].strip()
                word, _, rest = statement.partition(" ")
                if word in ends:
                    return _joined(out), statement
                if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                    node = Loop(m[1], _Expression(m[2]).whole(), block("endfor")[0])
                elif word == "if":
                    out += choice(rest)
                    continue
                elif word == "generation":
                    node = Generation(block("endgeneration")[0])
                else:
                    raise TemplateError(f"unexpected {statement!r}")
            else:
                node = Const(part)
            out.append(node)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return _joined(out), ""

    def choice(source: str) -> tuple[Any, ...]:
        test = _Expression(source).whole()
        then, end = block("elif", "else", "endif")
        other: tuple[Any, ...] = ()
        if end.startswith("elif"):
            other = choice(end[4:])
        elif end == "else":
            other = block("endif")[0]
        if isinstance(test, Const):
            return then if test.value else other
        return (Choice(test, then, other),)

    return block()[0]


def _joined(nodes: list[Any]) -> tuple[Any, ...]:
    out: list[Any] = []
    for node in nodes:
        if isinstance(node, Const) and out and isinstance(out[-1], Const):
            out[-1] = Const(f"{out[-1].value}{node.value}")
        else:
            out.append(node)
    return tuple(out)


def _value(node: Any) -> Callable[[Scope], Any]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Look):
        first, *rest = node.names

        def look(scope: Scope) -> Any:
            value = scope.get(first)
            for name in rest:
                value = value.get(name) if isinstance(value, dict) else None
            return "" if value is None else value

        return look
    args = [_value(a) for a in node.args]
    if node.name in ("and", "or"):
        left, right = args
        return (lambda scope: left(scope) and right(scope)) if node.name == "and" else (lambda scope: left(scope) or right(scope))
    call = _call(node.name)
    return lambda scope: call(*(a(scope) for a in args))


def _writer(nodes: tuple[Any, ...], learnt: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_step(node, learnt) for node in nodes]

    def write(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return write


def _step(node: Any, learnt: bool) -> Callable[[Scope], Iterable[Piece]]:
    if isinstance(node, Generation):
        return _writer(node.body, True)
    if isinstance(node, Choice):
        test, then, other = _value(node.test), _writer(node.then, learnt), _writer(node.other, learnt)
        return lambda scope: then(scope) if test(scope) else other(scope)
    if isinstance(node, Loop):
        over, body = _value(node.over), _writer(node.body, learnt)

        def loop(scope: Scope) -> Iterator[Piece]:
            for i, item in enumerate(over(scope) or ()):
                yield from body(scope | {node.name: item, "loop": {"index": i + 1, "first": i == 0}})

        return loop
    value = _value(node)
    return lambda scope: ((str(value(scope)), learnt),)


def compile_template(template: str) -> Callable[[Iterable[dict[str, str]]], Iterator[Piece]]:
    """A function from messages (``role``, ``text``) to pieces of text, each with whether it is to be learnt."""
    write = _writer(parse(template), False)
    return lambda messages: write({"messages": messages})


_FORMATTED = "conv_id {kind}, part long, text string, learnt array<struct<start:long,end:long>>"


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Every conversation (``conv_id``, ``turn``, ``role``, ``text``) as text, in the order of its turns.

    One row per conversation, or several ``part`` s of a very long one, which
    follow each other in the output. ``learnt`` has the character ranges, in
    the part, that the model is to learn. Null roles and texts are empty; null
    turns come first; turns with equal numbers follow by role and text, and
    repeated rows are repeated turns. Rows without a conversation id are one
    conversation.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, dict[str, str]]]:
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                yield conv, {"role": role or "", "text": text or ""}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        out = _Rows()
        for conv, turns in groupby(rows(batches), key=lambda x: x[0]):
            out.begin(conv)
            for text, learnt in render(message for _, message in turns):
                out.add(text, learnt)
                if out.chars >= PART_CHARS:
                    yield from out.flush(schema)
            out.end()
        yield from out.flush(schema)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    ddl = _FORMATTED.format(kind=kind)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(write, ddl)
    )


@dataclass
class _Rows:
    """Rows of formatted text as they fill up; ``chars`` counts those not yet handed on."""

    rows: list[tuple[Any, int, str, list[dict[str, int]]]] = field(default_factory=list)
    chars: int = 0

    def begin(self, conv: Any) -> None:
        self.conv, self.part, self.texts, self.spans, self.at = conv, 0, [], [], 0

    def add(self, text: str, learnt: bool) -> None:
        if learnt and text:
            self.spans.append({"start": self.at, "end": self.at + len(text)})
        self.texts.append(text)
        self.at += len(text)
        self.chars += len(text)

    def end(self) -> None:
        if self.texts:
            self.rows.append((self.conv, self.part, "".join(self.texts), self.spans))
            self.part, self.texts, self.spans, self.at = self.part + 1, [], [], 0

    def flush(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        self.end() if self.chars else None
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t.type) for c, t in zip(zip(*self.rows, strict=True), schema, strict=True)], schema=schema)
        self.rows, self.chars = [], 0


_TURN = re.compile(
    r"(?:<s>)?(?:\[INST\](?P<user>.*?)\[/INST\]|<<SYS>>(?P<system>.*?)<</SYS>>|<<ROLE>>(?P<role>.*?)<</ROLE>>(?P<other>.*?)</s>|(?P<assistant>.*?)</s>)", re.S
)


def read_turns(texts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of one conversation, from the parts that ``TEMPLATE`` made of it."""
    left = ""
    for text in texts:
        left, at = left + text, 0
        while m := _TURN.match(left, at):
            kind = m.lastgroup or ""
            yield (unescape(m["role"]), unescape(m["other"])) if kind == "other" else (kind, unescape(m[kind]))
            at = m.end()
        left = left[at:]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, in short, one row each.

    ``n_turns`` and a SHA-256 of all roles and texts, characters and SHA-256
    of what is learnt, and the formatted characters. The parts of a
    conversation must follow each other, as ``format_conversations`` leaves
    them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[Any, ...]] = []
        stream = (row for batch in batches for row in batch.to_pylist())
        for conv, parts in groupby(stream, key=lambda r: r["conv_id"]):
            turns, learnt, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

            def texts(parts=parts, learnt=learnt, counts=counts) -> Iterator[str]:
                for part in parts:
                    for span in part["learnt"]:
                        own = unescape(part["text"][span["start"] : span["end"]])
                        learnt.update(own.encode())
                        counts[1] += len(own)
                    counts[2] += len(part["text"])
                    yield part["text"]

            for role, text in read_turns(texts()):
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            out.append((conv, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2]))
            if len(out) >= 10_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(rows: list[tuple[Any, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows, strict=True)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
