"""Extract name-to-literal bindings from text, covering common programming and configuration syntaxes.

A corpus mixes code with prose and may be truncated anywhere, so files are never parsed in full. Instead,
each assigned value is lexed as a concatenation of literals and references, and the references are
resolved against constants bound earlier in the text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import merge
from typing import NamedTuple

Span = tuple[int, int]

_NAME = r"(?P<name>[A-Za-z_][\w.-]*+)"
_TYPE_ANNOTATION = (
    r"""(?:(?:\ *+:\ *+[\w&\[\]<>?]++|\ string|\[\d*\])(?=\ *+=\ *+\w?["'`]))"""
)
_ASSIGNMENT_OPERATOR = r"(?::=|=>|<-|\+=|\?=|=(?!=)|:(?![:/]))"
_LINE_CONTINUATION = r"""(?:\r?\n\s*+(?=(?:"[^"\n]*+"|'[^'\n]*+')(?!\ *:)))"""

# One pattern per binding syntax, matching up to the start of the value. Each is paired with prefilter
# substrings, at least one of which must occur in the text.
_BINDING_PATTERNS = [
    (prefilters, re.compile(pattern, re.VERBOSE | re.ASCII | re.MULTILINE))
    for prefilters, pattern in [
        # a, b = value, value. A name list with no assignment also matches, so that it is scanned only once.
        (
            ("= ",),
            r"""(?<![\w.]) (?P<names>[\w.]++(?:,\ ?[\w.]++)++) (?P<assigned>[)\]]?\ :?=\ [(\[]?)?""",
        ),
        # name = value, "name": value, name: Type = value, settings["name"] = value, --name=value
        (
            "=:<",
            rf"""(?<![\w.-])[.-]{{0,2}} {_NAME} ["']?\]? {_TYPE_ANNOTATION}? [ \t]*+{_ASSIGNMENT_OPERATOR}[ \t]*+ {_LINE_CONTINUATION}?""",
        ),
        # name="name" value="value", or the equivalent pair of YAML or JSON keys
        (
            "=:",
            rf"""\b(?:name|key)["']?\ ?[=:]\ ?["']? {_NAME} ["']?,?\s++["']?value["']?\ ?[=:]\ ?""",
        ),
        # define("name", value), getenv("name", value)
        ("(", rf"""\(\ ?["'] {_NAME} ["']\ ?,\s*+(?=["'])"""),
        # setName(value)
        ("(", r"""\b(?:set|with)(?P<name>[A-Z_]\w*+)\(\ ?"""),
        # <name>value</name>
        ("<", rf"""< {_NAME} >\s*+(?=[^<\s]++\s*+</)"""),
        # #define name value, ENV name value
        (("#define", "ENV "), rf"""^(?:\#define|ENV)\ ++ {_NAME} [ \t]++"""),
        # --name value
        (("--",), rf"""(?<!\S)-- {_NAME} \ (?!-)"""),
    ]
]
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")

_QUOTED_LITERAL = re.compile(
    r"""[rbfuRBFU@]{0,2}(?:"{3}((?s:.*?))"{3}|'{3}((?s:.*?))'{3}"""
    r"""|"((?:[^"\\\n]++|\\.)*+)"|'((?:[^'\\\n]++|\\.)*+)'|`([^`]*+)`)"""
)
_UNQUOTED_LITERAL = re.compile(
    r"""(?:\$\{\w++\}|[^\s"'`,;:=&()<>{}\[\]]|&(?![\w.-]++=|[&\s]|amp;))++=*+(?![(\[])"""
)
# On a line with a single setting and no code, an unquoted value may contain any punctuation.
_CONFIG_SETTING = re.compile(
    r"""^[ \t]*+(?:export |- )?[\w.-]++[ \t]*+[=:][ \t]*+([^\s"'`(\[{<=>][^\s"'`]*+)(?<![)\]},;])[ \t\r]*+$""",
    re.M,
)
# A YAML block scalar: the lines that are indented further than their key.
_YAML_BLOCK_SCALAR = re.compile(
    r"^( *+)(?:- )?[\w.-]++: ++([|>])[+-]?\d?[ \r]*+\n(?=\1 ++(\S.*+(?:\n(?:\r?\n)*+\1 .*+)*+))",
    re.M,
)
_COMMA = re.compile(r" *+,\s*+")
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\||\\\n)\s*+|[ \t]*+(?=["'])""")
_CONCAT_OPERATOR_IN_PARENS = re.compile(r"""\s*+\+\s*+|\s*+(?=["'])""")
_OPEN_PAREN = re.compile(r"\(\s*+")
_INTERPOLATION = re.compile(
    r"[$#]?\{\{? ?(?P<braced>[\w.]+) ?\}\}?|\$(?P<plain>[A-Za-z_]\w*)"
)
_VARIABLE_PREFIX = re.compile(r"^(?:self\.|this\.|[$@])")


@dataclass(frozen=True, eq=False)
class Value:
    """A value whose ``parts`` are literal spans and references to earlier values, so concatenation never copies text."""

    parts: "tuple[Span | Value, ...]"
    quoted: bool

    def unseen(self, visited: "set[Value]") -> "Iterator[Value]":
        """Yield this value and all values it references in post-order, skipping and updating ``visited``."""
        stack = [(self, False)]
        while stack:
            value, expanded = stack.pop()
            if expanded:
                yield value
            elif value not in visited:
                visited.add(value)
                stack += [
                    (value, True),
                    *((part, False) for part in value.parts if isinstance(part, Value)),
                ]


class Binding(NamedTuple):
    name: str
    value: Value


def iter_bindings(text: str) -> Iterator[Binding]:
    """Yield each binding whose value is at least partly resolved, then each password embedded in a URL."""
    lexer, multi_assign_pos = _Lexer(text), None
    match_iterators = (
        pattern.finditer(text)
        for prefilters, pattern in _BINDING_PATTERNS
        if any(substring in text for substring in prefilters)
    )
    for lhs in merge(*match_iterators, key=re.Match.end):
        if "name" in lhs.re.groupindex:
            assignments = (
                []
                if lhs.end() == multi_assign_pos
                else [(lhs["name"], lexer.value(lhs.end()))]
            )
        elif assignments := (
            lexer.paired(lhs["names"].replace(" ", "").split(","), lhs.end())
            if lhs["assigned"]
            else []
        ):
            multi_assign_pos = lhs.end()
        for qualified_name, value in assignments:
            name = _VARIABLE_PREFIX.sub("", qualified_name)
            lexer.constants.pop(name, None)
            if value.parts:
                yield Binding(name, value)
                lexer.constants[name] = value
    if "@" in text:
        yield from (
            Binding("url_password", Value((match.span(1),), True))
            for match in _URL_PASSWORD.finditer(text)
        )


class _Lexer:
    """Lexes values, resolving references against the ``constants`` bound so far.

    A name can also match inside a literal of another value. The remainder of each expression is therefore
    memoized by term offset, so that no term is lexed twice and the running time stays linear.
    """

    def __init__(self, text: str) -> None:
        self.constants: dict[str, Value] = {}
        self._text = text
        self._rests: dict[tuple[int, re.Pattern], tuple[Value, int]] = {}

    def value(self, pos: int) -> Value:
        if pos in self._blocks:
            return Value((self._blocks[pos],), True)
        value, end = self._expression(pos)
        if not value.quoted and end < self._settings.get(pos, end):
            return Value(
                tuple(
                    _interpolate_literal(
                        self._text, (pos, self._settings[pos]), self.constants
                    )
                ),
                False,
            )
        return value

    def paired(self, names: list[str], pos: int) -> list[tuple[str, Value]]:
        """Pair the trailing ``names`` with the strings and numbers listed at ``pos``, if there are at least two."""
        values = []
        for _ in names:
            value, end = self._expression(pos)
            if not (value.quoted or self._text[pos : pos + 1].isdigit()):
                break
            values.append(value)
            if not (comma := _COMMA.match(self._text, end)):
                break
            pos = comma.end()
        return list(zip(names[-len(values) :], values)) if len(values) > 1 else []

    @cached_property
    def _settings(self) -> dict[int, int]:
        return dict(line.span(1) for line in _CONFIG_SETTING.finditer(self._text))

    @cached_property
    def _blocks(self) -> dict[int, Span]:
        return {
            block.start(2): block.span(3)
            for block in _YAML_BLOCK_SCALAR.finditer(self._text)
        }

    def _expression(self, pos: int) -> tuple[Value, int]:
        """Parse the expression starting at ``pos`` and return its value and end offset."""
        text, terms = self._text, []
        open_paren = _OPEN_PAREN.match(text, pos)
        pos, concat_pattern = (
            (open_paren.end(), _CONCAT_OPERATOR_IN_PARENS)
            if open_paren
            else (pos, _CONCAT_OPERATOR)
        )
        suffix, end = Value((), False), pos
        while term := _QUOTED_LITERAL.match(text, pos) or _UNQUOTED_LITERAL.match(
            text, pos
        ):
            concat_match = concat_pattern.match(text, term.end())
            end = term.end()
            if term.lastindex:
                parts, quoted = (
                    _interpolate_literal(
                        text, term.span(term.lastindex), self.constants
                    ),
                    True,
                )
            else:
                parts = _resolve_constants(term[0], self.constants)
                quoted = any(constant.quoted for constant in parts)
                if not (
                    parts
                    or terms
                    or open_paren
                    or (concat_match and concat_match[0].strip())
                ):
                    # An unquoted token is a literal only on its own. Inside an expression, it is a variable.
                    return (
                        Value(
                            tuple(
                                _interpolate_literal(text, term.span(), self.constants)
                            ),
                            False,
                        ),
                        end,
                    )
            terms.append((pos, parts, quoted))
            if not concat_match:
                break
            pos = concat_match.end()
            if (pos, concat_pattern) in self._rests:
                suffix, end = self._rests[pos, concat_pattern]
                break
        for start, parts, quoted in reversed(terms):
            suffix = Value(
                tuple(dict.fromkeys([*parts, suffix] if suffix.parts else parts)),
                quoted or suffix.quoted,
            )
            self._rests[start, concat_pattern] = suffix, end
        return suffix, end


def _resolve_constants(expression: str, constants: dict[str, Value]) -> list[Value]:
    """Resolve the constants in ``name`` or ``name+name``, returning an empty list if any is unknown."""
    resolved = [
        constants.get(_VARIABLE_PREFIX.sub("", name))
        for name in expression.split("+")
        if name
    ]
    return resolved if all(resolved) else []


def _interpolate_literal(
    text: str, literal_span: Span, constants: dict[str, Value]
) -> list[Span | Value]:
    """Split a literal into parts, substituting known constants and dropping unresolved placeholders."""
    (start, end), parts = literal_span, []
    for reference in _INTERPOLATION.finditer(text, start, end):
        constant = constants.get(reference["braced"] or reference["plain"])
        if constant or reference["braced"] or reference.span() == literal_span:
            parts += [(start, reference.start()), *([constant] if constant else [])]
            start = reference.end()
    return [
        part
        for part in (*parts, (start, end))
        if isinstance(part, Value) or part[0] < part[1]
    ]
