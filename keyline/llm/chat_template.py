"""A small template language for chat transcripts, compiled to Python closures.

``{{ value }}`` writes a value. ``{% for turn in turns %}``, ``{% if %}``, ``{% elif %}`` and
``{% else %}`` work as usual and close with ``{% end %}``. ``{% generation %}`` marks what is
written up to its ``{% end %}`` as text to learn from. Values are strings, ``true``, ``false``,
names and fields (``turn.text``), joined by ``+``, ``==``, ``!=``, ``and``, ``or`` and ``not``.

Templates are sandboxed: fields are looked up in plain dictionaries, and there are no
calls, so a template can read its input and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any, NamedTuple

_PIECES = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|\+|\(|\)))""")


class TemplateError(ValueError):
    """The template can't be parsed."""


class Const(NamedTuple):
    value: Any


class Field(NamedTuple):
    path: tuple[str, ...]


class Operation(NamedTuple):
    name: str
    args: tuple


class Write(NamedTuple):
    value: Any


class For(NamedTuple):
    name: str
    items: Any
    body: tuple


class If(NamedTuple):
    test: Any
    body: tuple
    other: tuple


class Generation(NamedTuple):
    body: tuple


OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: str(a) + str(b), "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


def parse_value(text: str) -> Any:
    """Syntax tree of an expression, constants folded."""
    tokens, at = [], 0
    text = text.strip()
    while at < len(text):
        found = _TOKENS.match(text, at)
        if not found:
            raise TemplateError(f"unexpected {text[at:]!r}")
        tokens.append(found)
        at = found.end()

    def word() -> str:
        return (tokens[0][2] or tokens[0][3] or "") if tokens else ""

    def level(k: int) -> Any:
        if k == len(_LEVELS):
            return single()
        value = level(k + 1)
        while word() in _LEVELS[k]:
            name = word()
            tokens.pop(0)
            value = fold(Operation(name, (value, level(k + 1))))
        return value

    def single() -> Any:
        if not tokens:
            raise TemplateError(f"a value is missing in {text!r}")
        token, name = tokens[0], word()
        tokens.pop(0)
        if token[1]:
            return Const(token[1][1:-1])
        if name == "not":
            return fold(Operation("not", (level(2),)))
        if name == "(":
            value = level(0)
            if word() != ")":
                raise TemplateError(f"')' is missing in {text!r}")
            tokens.pop(0)
            return value
        if name in ("true", "false"):
            return Const(name == "true")
        if not token[2] or name in OPERATIONS:
            raise TemplateError(f"unexpected {name!r} in {text!r}")
        return Field(tuple(name.split(".")))

    value = level(0)
    if tokens:
        raise TemplateError(f"unexpected {word()!r} in {text!r}")
    return value


def fold(node: Operation) -> Any:
    """The operation's result if all its arguments are constants."""
    if all(isinstance(a, Const) for a in node.args):
        return Const(OPERATIONS[node.name](*(a.value for a in node.args)))
    return node


def parse(template: str) -> tuple:
    """Syntax tree of a template: constant tests are decided and neighbouring texts joined."""
    pieces = [p for p in _PIECES.split(template) if p]

    def block(closers: tuple[str, ...]) -> tuple[tuple, str]:
        nodes: list = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                add(nodes, Write(parse_value(piece[2:-2])))
            elif not piece.startswith("{%"):
                add(nodes, Write(Const(piece)))
            else:
                tag = piece[2:-2].strip()
                if tag.split(" ")[0] in closers:
                    return tuple(nodes), tag
                nodes_of(tag, nodes)
        if closers:
            raise TemplateError("{% end %} is missing")
        return tuple(nodes), ""

    def nodes_of(tag: str, nodes: list) -> None:
        if tag == "generation":
            nodes.append(Generation(block(("end",))[0]))
        elif found := re.fullmatch(r"for (\w+) in (.+)", tag, re.S):
            nodes.append(For(found[1], parse_value(found[2]), block(("end",))[0]))
        elif tag.startswith("if "):
            for node in branch(tag[3:]):
                add(nodes, node)
        else:
            raise TemplateError(f"unknown tag {tag!r}")

    def branch(test: str) -> tuple:
        value = parse_value(test)
        body, closer = block(("elif", "else", "end"))
        other: tuple = ()
        if closer == "else":
            other = block(("end",))[0]
        elif closer != "end":
            other = branch(closer[5:])
        if isinstance(value, Const):
            return body if value.value else other
        return (If(value, body, other),)

    def add(nodes: list, node: Any) -> None:
        last = nodes[-1] if nodes else None
        if isinstance(node, Write) and isinstance(last, Write) and isinstance(node.value, Const) and isinstance(last.value, Const):
            nodes[-1] = Write(Const(str(last.value.value) + str(node.value.value)))
        else:
            nodes.append(node)

    return block(())[0]


class Output:
    """Written pieces, their length so far, and the spans to learn from."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Field):
        def look_up(scope: dict) -> Any:
            found: Any = scope
            for name in node.path:
                found = found.get(name, "") if isinstance(found, dict) else ""
            return found
        return look_up
    args = [_value(a) for a in node.args]
    run = OPERATIONS[node.name]
    return lambda scope: run(*(a(scope) for a in args))


def _block(nodes: tuple) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: Any) -> Callable[[dict, Output], None]:
    if isinstance(node, Write):
        value = _value(node.value)

        def write(scope: dict, out: Output) -> None:
            piece = str(value(scope))
            out.pieces.append(piece)
            out.length += len(piece)

        return write
    if isinstance(node, For):
        items, body = _value(node.items), _block(node.body)

        def loop(scope: dict, out: Output) -> None:
            for item in items(scope) or ():
                body({**scope, node.name: item}, out)

        return loop
    if isinstance(node, If):
        test, yes, no = _value(node.test), _block(node.body), _block(node.other)
        return lambda scope, out: yes(scope, out) if test(scope) else no(scope, out)
    body = _block(node.body)

    def mark(scope: dict, out: Output) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))

    return mark


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the input's names to the text and the spans to learn from."""
    body = _block(parse(template))

    def render(scope: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(scope, out)
        return "".join(out.pieces), out.spans

    return render
