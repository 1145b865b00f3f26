"""Compiler of chat templates.

A template is text with ``{{ value }}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% for x in list %}`` and
``{% generation %}`` blocks, each closed by its ``end...`` tag.  It is parsed into a tree, constant parts are worked out
once, and the rest becomes nested Python closures.  A template can read the values it is given and nothing else: there
are no calls, and a dot looks up a key, never a Python attribute.

The text written inside ``{% generation %}`` blocks is what a model learns to write; its place is reported.
Control strings in values are broken up by a backslash, so that only the template itself writes them;
:func:`unescape` undoes it.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
FILTERS: dict[str, Callable] = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
COMPARE: dict[type, Callable] = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b,
                                 ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """A template that can't be compiled."""


@dataclass
class Output:
    """Text written so far, and the spans (start, end) of it that lie in generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Computed:
    """A value that depends on the conversation: a function of the names in scope."""

    read: Callable[[dict], object]


def _apply(function: Callable, *parts: Constant | Computed) -> Constant | Computed:
    """The result of a function of values, worked out at once if they are all constant."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*(part.value for part in parts)))
    readers = [_reader(part) for part in parts]
    return Computed(lambda scope: function(*(read(scope) for read in readers)))


def _reader(part: Constant | Computed) -> Callable[[dict], object]:
    return part.read if isinstance(part, Computed) else lambda scope, value=part.value: value


def _lookup(holder: object, key: object) -> object:
    if isinstance(holder, dict):
        return holder.get(key)
    if isinstance(holder, (list, tuple, str)) and isinstance(key, int):
        return holder[key] if -len(holder) <= key < len(holder) else None
    raise TemplateError(f"no value can be looked up in a {type(holder).__name__}")


def _expression(node: ast.expr) -> Constant | Computed:
    match node:
        case ast.Constant(value=value):
            return Constant(value)
        case ast.Name(id=name):
            return Computed(lambda scope: scope.get(name))
        case ast.Attribute(value=holder, attr=key):
            return _apply(_lookup, _expression(holder), Constant(key))
        case ast.Subscript(value=holder, slice=key):
            return _apply(_lookup, _expression(holder), _expression(key))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _apply(FILTERS[name], _expression(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(operator.add, _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return _apply(operator.not_, _expression(operand))
        case ast.BoolOp(op=op, values=values):
            choose = all if isinstance(op, ast.And) else any
            return _apply(lambda *given: choose(given), *map(_expression, values))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
            return _apply(COMPARE[type(op)], _expression(left), _expression(right))
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _parse_expression(text: str) -> Constant | Computed:
    try:
        return _expression(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as fault:
        raise TemplateError(f"unreadable expression: {text.strip()}") from fault


Step = Callable[[dict, Output], None]


def _in_turn(steps: list[Step | str]) -> Step:
    """One step from several; neighbouring constant texts become one."""
    merged: list[Step | str] = []
    for step in steps:
        if isinstance(step, str) and merged and isinstance(merged[-1], str):
            merged[-1] += step
        elif step != "":
            merged.append(step)
    run = [(lambda scope, out, text=step: out.write(text)) if isinstance(step, str) else step for step in merged]

    def all_steps(scope: dict, out: Output) -> None:
        for step in run:
            step(scope, out)
    return all_steps


def _choice(branches: list[tuple[Constant | Computed, Step]]) -> Step | str:
    """The first branch whose condition holds; branches that never can are left out."""
    possible = []
    for condition, body in branches:
        if not isinstance(condition, Constant) or condition.value:
            possible.append((_reader(condition), body))
        if isinstance(condition, Constant) and condition.value:
            break
    if not possible:
        return ""

    def choose(scope: dict, out: Output) -> None:
        for holds, body in possible:
            if holds(scope):
                body(scope, out)
                return
    return choose


def _loop(name: str, items: Constant | Computed, body: Step) -> Step:
    read = _reader(items)

    def repeat(scope: dict, out: Output) -> None:
        values = read(scope) or []
        for i, value in enumerate(values):
            body(scope | {name: value, "loop": {"index0": i, "first": i == 0, "last": i == len(values) - 1}}, out)
    return repeat


def _marked(body: Step) -> Step:
    def mark(scope: dict, out: Output) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))
    return mark


class _Compiler:
    def __init__(self, source: str, escape: Callable[[str], str]):
        self.pieces = [piece for piece in TAG.split(source) if piece]
        self.at = 0
        self.escape = escape

    def block(self, *ends: str) -> tuple[Step, str]:
        """Steps up to a tag whose first word is in ``ends``, and that tag."""
        steps: list[Step | str] = []
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if piece.startswith("{{"):
                steps.append(self.value(piece[2:-2]))
            elif piece.startswith("{%"):
                tag = piece[2:-2].strip()
                if tag.split(None, 1)[0] in ends:
                    return _in_turn(steps), tag
                steps.append(self.statement(tag))
            else:
                steps.append(piece)
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return _in_turn(steps), ""

    def value(self, text: str) -> Step | str:
        """A constant is written as it is; it belongs to the template."""
        found = _parse_expression(text)
        if isinstance(found, Constant):
            return str(found.value)

        def write(scope: dict, out: Output) -> None:
            value = found.read(scope)
            out.write(self.escape("" if value is None else str(value)))
        return write

    def statement(self, tag: str) -> Step | str:
        kind, _, rest = tag.partition(" ")
        if kind == "generation":
            return _marked(self.block("endgeneration")[0])
        if kind == "for":
            name, _, items = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"unreadable loop: {tag}")
            return _loop(name.strip(), _parse_expression(items), self.block("endfor")[0])
        if kind == "if":
            branches, condition = [], _parse_expression(rest)
            while True:
                body, end = self.block("elif", "else", "endif")
                branches.append((condition, body))
                if end == "endif":
                    return _choice(branches)
                condition = Constant(True) if end == "else" else _parse_expression(end.partition(" ")[2])
        raise TemplateError(f"unknown tag: {tag}")


@lru_cache(maxsize=16)
def compile_template(source: str, control: tuple[str, ...] = ()) -> Callable[..., Output]:
    """A function that renders the template with the values given by name.

    ``control`` lists the strings, of two characters or more, that only the template itself may write.
    """
    compiler = _Compiler(source, escaper(control))
    body, _ = compiler.block()

    def render(**values: object) -> Output:
        out = Output()
        body(values, out)
        return out
    return render


def escaper(control: tuple[str, ...]) -> Callable[[str], str]:
    """Doubles backslashes and puts one after the first character of every control string."""
    if any(len(text) < 2 or "\\" in text for text in control):
        raise TemplateError("a control string needs two characters or more and no backslash")
    starts = "|".join(rf"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control)
    pattern = re.compile(rf"\\|{starts}" if control else r"\\", re.DOTALL)
    return lambda text: pattern.sub(lambda found: found.group() + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)
