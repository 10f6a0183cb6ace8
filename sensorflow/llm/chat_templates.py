"""Chat templates compiled to Python closures.

A template has text, ``{{ expression }}``, and the blocks ``for``, ``if``, ``elif``, ``else``
and ``generation``.  Expressions know names, fields, text constants,
comparison, ``and``, ``or``, ``not``, ``+`` and ``| filter``, and nothing that
could call or import, so a template cannot do more than arrange its input.  The syntax
tree is folded where all is constant, and each node becomes one closure.
Text under ``generation`` is what a model is trained to write.
"""

from __future__ import annotations

import ast
import functools
import hashlib
import operator
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<turn>", "</turn>"
BATCH_CHARS = 1 << 20  # of formatted text that a task holds before it passes it on
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURNS = (
    "{% for m in messages %}<turn>{{ m.role | name }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
PIECES = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
CLOSES = {"for": ("endfor",), "if": ("elif", "else", "endif"), "elif": ("elif", "else", "endif"),
          "else": ("endif",), "generation": ("endgeneration",)}


def escape(text: str) -> str:
    """Put a backslash before backslashes and turn marks."""
    return text.replace("\\", "\\\\").replace(START, "\\" + START).replace(END, "\\" + END)


def escape_name(text: str) -> str:
    """As ``escape``, for what ends with its line."""
    return escape(text).replace("\n", "\\\n")


def unescape(text: str) -> str:
    """Undo ``escape`` and ``escape_name``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "name": escape_name, "trim": str.strip}


class TemplateError(ValueError):
    """A template uses what the language does not have."""


def expression(node: ast.AST) -> tuple[bool, Callable[[dict], object]]:
    """Whether an expression is constant, and its closure over the variables."""

    def folded(parts: list, function: Callable) -> tuple[bool, Callable[[dict], object]]:
        closures = [c for _, c in parts]
        if all(constant for constant, _ in parts):
            value = function(*[c({}) for c in closures])
            return True, lambda v: value
        return False, lambda v: function(*[c(v) for c in closures])

    match node:
        case ast.Constant(value=str() as value):
            return True, lambda v: value
        case ast.Name(id=name):
            return False, lambda v: v[name]
        case ast.Attribute(value=of, attr=name) | ast.Subscript(value=of, slice=ast.Constant(value=str() as name)):
            return folded([expression(of)], operator.itemgetter(name))
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
            return folded([expression(left), expression(right)], operator.eq if isinstance(op, ast.Eq) else operator.ne)
        case ast.UnaryOp(op=ast.Not(), operand=of):
            return folded([expression(of)], operator.not_)
        case ast.BoolOp(op=op, values=values):
            both = (lambda a, b: a and b) if isinstance(op, ast.And) else (lambda a, b: a or b)
            return folded([expression(x) for x in values], lambda *x: functools.reduce(both, x))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return folded([expression(left), expression(right)], operator.add)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return folded([expression(left)], FILTERS[name])
    raise TemplateError(f"Not part of the template language: {ast.unparse(node)}")


def _parsed(source: str) -> tuple[bool, Callable[[dict], object]]:
    try:
        return expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {source.strip()}") from error


Write = Callable[[dict, list[str], list[bool]], None]


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to the rendered text and its generation spans, in characters."""
    pieces = [p for p in PIECES.split(source) if p]

    def block(closing: tuple[str, ...], trained: bool) -> tuple[list[Write], str]:
        """The closures up to a closing tag, and that tag."""
        steps: list[Write] = []
        constant = ""

        def flush() -> None:
            nonlocal constant
            if constant:
                steps.append(lambda v, out, marks, text=constant: (out.append(text), marks.append(trained)))
                constant = ""

        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                fixed, value = _parsed(piece[2:-2])
                if fixed:
                    constant += str(value({}))
                    continue
                flush()
                steps.append(lambda v, out, marks, value=value: (out.append(str(value(v))), marks.append(trained)))
            elif piece.startswith("{%"):
                tag, _, rest = piece[2:-2].strip().partition(" ")
                if tag in closing:
                    flush()
                    return steps, f"{tag} {rest}"
                flush()
                steps.append(statement(tag, rest, trained))
            else:
                constant += piece
        flush()
        if closing:
            raise TemplateError(f"Missing {closing[-1]}.")
        return steps, ""

    def run(steps: list[Write], v: dict, out: list[str], marks: list[bool]) -> None:
        for step in steps:
            step(v, out, marks)

    def statement(tag: str, rest: str, trained: bool) -> Write:
        if tag == "generation":
            inner, _ = block(CLOSES[tag], True)
            return lambda v, out, marks: run(inner, v, out, marks)
        if tag == "for" and (parts := re.fullmatch(r"(\w+) in (.+)", rest.strip())):
            name, (_, items) = parts[1], _parsed(parts[2])
            inner, _ = block(CLOSES[tag], trained)

            def loop(v: dict, out: list[str], marks: list[bool]) -> None:
                for item in items(v):
                    run(inner, v | {name: item}, out, marks)
            return loop
        if tag in ("if", "elif"):
            _, condition = _parsed(rest)
            inner, closed = block(CLOSES[tag], trained)
            after, _, next_rest = closed.partition(" ")
            if after == "elif":
                otherwise = [statement("elif", next_rest, trained)]
            else:
                otherwise = block(CLOSES["else"], trained)[0] if after == "else" else []
            return lambda v, out, marks: run(inner if condition(v) else otherwise, v, out, marks)
        raise TemplateError(f"Unknown block: {tag} {rest}")

    steps, _ = block((), False)

    def render(variables: dict) -> tuple[str, list[tuple[int, int]]]:
        out, marks, spans, at = [], [], [], 0
        run(steps, variables, out, marks)
        for text, trained in zip(out, marks):
            if trained and text:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(out), spans

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that ``TURNS`` rendered."""
    turns, at = [], 0
    while at < len(formatted):
        marks = re.compile(r"\\.|\n", re.S).finditer(formatted, at + len(START))
        line = next(m.start() for m in marks if m[0] == "\n")
        marks = re.compile(rf"\\.|{END}", re.S).finditer(formatted, line + 1)
        end = next(m.start() for m in marks if m[0] == END)
        turns.append((unescape(formatted[at + len(START):line]), unescape(formatted[line + 1:end])))
        at = end + len(END) + 1
    return turns


def format_conversations(messages: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``generated``, the spans to train on.

    ``messages`` has conv_id, turn, role and text.  Rows go by turn, null first, those of one turn by role and text.
    Null roles and texts count as empty; rows without a ``conv_id`` are one conversation.
    """
    render = compile_template(template)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
        ids, texts, marks, size = [], [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(marks, SPANS)],
                                              ["conv_id", "formatted", "generated"])

        for conv_id, own in groupby(rows, operator.itemgetter(0)):
            text, spans = render({"messages": [{"role": r or "", "text": t or ""} for _, _, r, t in own]})
            ids.append(conv_id)
            texts.append(text)
            marks.append([{"start": a, "end": b} for a, b in spans])
            size += len(text)
            if size >= BATCH_CHARS:
                yield batch()
                ids, texts, marks, size = [], [], [], 0
        if ids:
            yield batch()

    return (messages.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(conversations, "conv_id long, formatted string, generated array<struct<start:long,end:long>>"))


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: digests of all turns and of the text to train on."""

    @F.udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long", useArrow=True)
    def back(formatted, generated):
        turns = read_turns(formatted)
        loss = "".join(unescape(formatted[s["start"]:s["end"]]) for s in generated)
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(),
                len(formatted))

    return conversations.select("conv_id", back("formatted", "generated").alias("r")).select("conv_id", "r.*")
