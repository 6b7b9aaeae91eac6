"""Formats conversations for training with templates, and reads them back.

A template is text with ``{{ expression }}`` and the blocks ``{% for name in list %}``,
``{% if expression %} ... {% else %} ...`` and ``{% generation %}``, each closed by its
``end``.  Expressions are strings, names, fields (``turn.role``), ``==``, ``!=`` and the
filter ``| escape``.  There is nothing else, so a template can't reach any code or object.

It is parsed into a syntax tree, constant parts are worked out, and the rest becomes
nested Python functions.  ``generation`` blocks mark what a model should learn to write.

The default template closes each turn by a control string.  ``escape`` puts a backslash
before backslashes, line breaks and everything that begins a control string, so no text can
imitate one, and taking the backslashes away gives the text back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT_TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape }}:\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}")

_ESCAPED = re.compile(r"[\\\n]|###|</turn>|:")
_TURN = re.compile(r"### ((?:[^\\\n]|\\.)*?):\n((?:[^\\\n]|\\.)*?)</turn>\n", re.DOTALL)
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_EXPRESSION = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|([A-Za-z_]\w*(?:\.\w+)*)|(==|!=|\|))")

Emit = Callable[[dict, "Rendered"], None]


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Rendered:
    """Output so far: its parts, its length, and the ranges to learn from."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.learn: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _operand(tokens: list[tuple[str, str]]) -> tuple:
    kind, value = tokens.pop(0) if tokens else ("", "")
    if kind not in ("text", "name"):
        raise ValueError("a template expression lacks a value")
    node = (kind, value)
    while tokens and tokens[0] == ("sign", "|"):
        if tokens[1:2] != [("name", "escape")]:
            raise ValueError("the only filter is escape")
        del tokens[:2]
        node = ("text", escape(node[1])) if node[0] == "text" else ("escape", node)
    return node


def parse_expression(source: str) -> tuple:
    """Syntax tree of an expression; parts that don't depend on data are worked out."""
    tokens, at = [], 0
    source = source.rstrip()
    while at < len(source):
        if not (found := _EXPRESSION.match(source, at)):
            raise ValueError(f"can't read the template expression {source!r}")
        single, double, name, sign = found.groups()
        tokens.append(("sign", sign) if sign else ("name", name) if name else ("text", single if single is not None else double))
        at = found.end()
    left = _operand(tokens)
    if tokens and tokens[0] in (("sign", "=="), ("sign", "!=")):
        equal = tokens.pop(0)[1] == "=="
        right = _operand(tokens)
        left = ("constant", (left[1] == right[1]) == equal) if left[0] == right[0] == "text" else ("compare", left, right, equal)
    if tokens:
        raise ValueError(f"can't read the end of the template expression {source!r}")
    return left


def parse_template(source: str) -> list[tuple]:
    """Syntax tree of a template."""
    root: list[tuple] = []
    open_blocks: list[tuple[str, list[tuple]]] = [("", root)]
    at = 0

    def text(value: str) -> None:
        body = open_blocks[-1][1]
        if value and body and body[-1][0] == "text":
            body[-1] = ("text", body[-1][1] + value)
        elif value:
            body.append(("text", value))

    for tag in _TAG.finditer(source):
        text(source[at:tag.start()])
        at = tag.end()
        if tag[1] is not None:
            node = parse_expression(tag[1])
            text(node[1]) if node[0] == "text" else open_blocks[-1][1].append(("show", node))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        kind, body = open_blocks[-1]
        if word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest)):
            inner: list[tuple] = []
            body.append(("for", loop[1], parse_expression(loop[2]), inner))
            open_blocks.append(("for", inner))
        elif word == "if":
            yes, no = [], []
            body.append(("if", parse_expression(rest), yes, no))
            open_blocks.append(("if", yes))
        elif word == "else" and kind == "if":
            open_blocks[-1] = ("else", open_blocks[-2][1][-1][3])
        elif word == "generation":
            inner = []
            body.append(("generation", inner))
            open_blocks.append(("generation", inner))
        elif word.startswith("end") and kind and word[3:] == ("if" if kind == "else" else kind):
            open_blocks.pop()
        else:
            raise ValueError(f"unexpected template tag {tag[0]!r}")
    text(source[at:])
    if len(open_blocks) > 1:
        raise ValueError(f"template block {open_blocks[-1][0]!r} is not closed")
    return root


def _value(node: tuple) -> Callable[[dict], object]:
    if node[0] in ("text", "constant"):
        return lambda names: node[1]
    if node[0] == "escape":
        inner = _value(node[1])
        return lambda names: escape(str(inner(names)))
    if node[0] == "compare":
        left, right, equal = _value(node[1]), _value(node[2]), node[3]
        return lambda names: (left(names) == right(names)) == equal
    name, *fields = node[1].split(".")

    def look_up(names: dict) -> object:
        value = names.get(name, "")
        for field in fields:
            value = value.get(field, "") if isinstance(value, dict) else ""
        return "" if value is None else value

    return look_up


def _body(nodes: list[tuple]) -> Emit:
    steps = [step for node in nodes for step in _steps(node)]

    def run(names: dict, out: Rendered) -> None:
        for step in steps:
            step(names, out)

    return steps[0] if len(steps) == 1 else run


def _steps(node: tuple) -> list[Emit]:
    """Functions that write one node; a branch that can't be taken leaves none."""
    if node[0] == "text":
        return [lambda names, out: out.add(node[1])]
    if node[0] == "show":
        value = _value(node[1])
        return [lambda names, out: out.add(str(value(names)))]
    if node[0] == "if":
        if node[1][0] in ("text", "constant"):
            return [_body(node[2] if node[1][1] else node[3])]
        test, yes, no = _value(node[1]), _body(node[2]), _body(node[3])
        return [lambda names, out: yes(names, out) if test(names) else no(names, out)]
    inner = _body(node[-1])
    if node[0] == "generation":
        def learn(names: dict, out: Rendered) -> None:
            start = out.length
            inner(names, out)
            out.learn.append((start, out.length))

        return [learn]
    items = _value(node[2])

    def loop(names: dict, out: Rendered) -> None:
        for item in items(names) or ():
            inner({**names, node[1]: item}, out)

    return [loop]


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and the ranges, in characters, of its generation blocks."""
    body = _body(parse_template(source))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        body(names, out)
        return "".join(out.parts), out.learn

    return render


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row for each ``conv_id`` with its ``formatted`` text and ``learn``, the character ranges to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in order of ``turn``, then role and
    text where it repeats; missing numbers come first.  Null roles and texts count as empty, and rows without an id
    form one conversation.  A conversation must fit in memory, as its text is one value.
    """
    parse_template(template)  # faults show before any task starts
    kind = turns.schema["conv_id"].dataType.simpleString()
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            made = [render({"turns": turns}) for turns in batch.column("turns").to_pylist()]
            learn = pa.array([[{"start": a, "end": b} for a, b in ranges] for _, ranges in made],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([text for text, _ in made], pa.string()), learn],
                                             names=["conv_id", "formatted", "learn"])

    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, learn array<struct<start: bigint, end: bigint>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Takes rows made with the default template apart again.

    Returns ``conv_id``, ``turns`` (role and text), ``learned`` (the text to learn from, without escapes) and
    ``formatted_chars``.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, ranges = batch.column("formatted").to_pylist(), batch.column("learn").to_pylist()
            turns = [[{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(t)] for t in texts]
            learned = ["".join(unescape(t[r["start"]:r["end"]]) for r in own) for t, own in zip(texts, ranges, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, turn), pa.array(learned, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "learn").mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned string, formatted_chars bigint")
