"""A lenient lexer with constant folding for assignments in source code and configuration files.

Inputs have no file name and are often fragments, so all supported syntaxes are tried at once. String
literals and comments are also scanned, since they can contain connection strings and commented-out code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Folded values are only used for detection, never reported. The cap prevents exponential growth from self-concatenation.
_MAX_FOLDED_CHARS = 512

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]*+[:=][ \t]*+"""
_TARGET = re.compile(
    rf"""
      \b(?:[Nn]ame|[Kk]ey){_ASSIGNMENT_OPERATOR}["']?(?P<attribute>{_NAME})["']?          # <add key="a" value="b"/>,
      [,\s]++["']?[Vv]alue{_ASSIGNMENT_OPERATOR}                                          # and such pairs in JSON or YAML
    | <(?P<element>{_NAME})>(?=[^<>]*+</)                                # <a>b</a>
    | (?:\#define|\bENV|\bARG)[ \t]++(?P<directive>{_NAME})[ \t]++(?!=)  # ENV a b
    | (?<![\w-])--(?P<flag>{_NAME})(?:=|[ ]++(?!-))                      # --a b
    | \bset_?(?P<setter>[A-Za-z]\w*+)\([ \t]*+(?=["'])(?!.{_NAME}["'],)  # setA("b")
    | \([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,[ \t]*+              # put("a", b)
    | \b(?:var|const)[ ](?P<declared>{_NAME})[ ]string[ ]=[ ]            # var a string = b
    | (?<![\w.-])\.?(?P<variable>{_NAME})(?:\[\d*+\]|["']?\]?)[ \t]*+    # a = b, "a": b, c["a"] = b, a: str = b
      (?::[ ](?P<type>[\w.&\[\]]++)[ ]=[ ]|(?P<appends>[+.]=)|(?::|\?|\|\|)=|=>|=(?!=)|:(?!//|:))[ \t]*+
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
      (?P<prefix>[bBfFrRuU$@]{0,2})
      (?: (?P<quotes>"{3}|'{3})(?P<block>(?s:.*?))(?P=quotes)
        | (?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote) )
    | \$\{?(?P<shell_name>[A-Za-z_]\w*+)\}?(?![\w$])
    | (?P<bare>(?:(?![?&]\w++=)[^\s,;"'`<>(){}\[\]])++)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)

# Optional syntax between an assignment target and the first term of its value.
_VALUE_PREFIX = re.compile(
    rf"""
    (?: (?P<bracket>\()\s*+
      | (?:\\?\r?\n\s*+)(?=["'])(?!["']{_NAME}["'][ \t]*+[:=])           # a string on the next line, unless it is a key
      | [\w.]++(?:[(\[]["']{_NAME}["'][)\]])?[ \t]*+                     # env("a") or "b"
        (?:or|\|\||\?[?:])[ \t]*+(?=["'])
      | [\w.]*(?i:env|get|fetch|property)\(["']{_NAME}["'],[ \t]*+       # getenv("a", b)
        (?:default=)?
    )?
    """,
    re.VERBOSE,
)

# Values with their own termination rules: the default in ${a:-b}, and a YAML block scalar up to any nested block.
_BLOCK_LINE = r"[^\r\n]++(?<![|>])(?<![|>][+-])"
_DELIMITED_VALUE = re.compile(
    rf"""
      ["']?\$\{{{_NAME}:(?![?+])[-=]?(?P<default>[^{{}}\n]*+)\}}
    | [|>][+-]?\r?\n(?P<indent>[ ]++)(?P<lines>{_BLOCK_LINE}(?:\r?\n(?P=indent){_BLOCK_LINE})*+)
    """,
    re.VERBOSE,
)
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?:\\\n\s*+)?(?=["'])"""
)
_CONCAT_OPERATOR_IN_BRACKETS = re.compile(r"""\s*+(?:\+\s*+|(?=["']))""")
_ELEMENT_TEXT = re.compile(r"\s*+((?:\s*+[^<\s]++)*+)")
_PLACEHOLDER = re.compile(r"\$\{(\w++)\}|\$([A-Za-z_]\w*+)")
_FORMAT_FIELD = re.compile(r"\{(\w++)\}")


@dataclass(eq=False)
class Assignment:
    """An assignment's target name, the (start, end) spans of its literals, and the earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)
    value: str = ""
    is_quoted: bool = False

    def add_literal(self, text: str, start: int, end: int, is_quoted: bool) -> None:
        if start < end:
            self.literals.append((start, end))
            self._fold(text[start:end], is_quoted)

    def add_source(self, source: Assignment) -> None:
        self.sources.append(source)
        self._fold(source.value, source.is_quoted)

    def _fold(self, value: str, is_quoted: bool) -> None:
        self.value = (self.value + value)[:_MAX_FOLDED_CHARS]
        self.is_quoted |= is_quoted


def find_assignments(text: str) -> Iterator[Assignment]:
    """Yield all assignments in order, then passwords embedded in URLs. Names resolve to their latest assignment.

    An assignment nested in another's value is limited to one term, so no concatenation is parsed twice.
    """
    constants: dict[str, Assignment] = {}
    position = parsed_end = 0
    while target := _TARGET.search(text, position):
        assignment = Assignment(target["variable"] or target[target.lastgroup])
        if target["appends"] and assignment.name in constants:
            assignment.add_source(constants[assignment.name])
        if target["element"]:
            assignment.add_literal(
                text, *_ELEMENT_TEXT.match(text, target.end()).span(1), is_quoted=True
            )
            position = target.end()
        elif delimited := _DELIMITED_VALUE.match(text, target.end()):
            assignment.add_literal(
                text, *delimited.span(delimited.lastgroup), is_quoted=True
            )
            position = target.end()
        else:
            position, end = _read_value(
                text, target.end(), assignment, constants, target.end() < parsed_end
            )
            parsed_end = max(parsed_end, end)
        constants[assignment.name] = assignment
        yield assignment
        if target["type"]:
            # An apparent type annotation may be the real target, as in ``note: password = "..."``.
            alias = Assignment(target["type"])
            alias.add_source(assignment)
            yield alias
    for match in _URL_PASSWORD.finditer(text):
        assignment = Assignment("password")
        assignment.add_literal(text, *match.span(1), is_quoted=True)
        yield assignment


def _read_value(
    text: str,
    start: int,
    assignment: Assignment,
    constants: dict[str, Assignment],
    is_nested: bool,
) -> tuple[int, int]:
    """Parse concatenated terms into the assignment. Return the offsets where scanning resumes and concatenation ends."""
    prefix = _VALUE_PREFIX.match(text, start)
    concat_pattern = (
        _CONCAT_OPERATOR_IN_BRACKETS if prefix["bracket"] else _CONCAT_OPERATOR
    )
    position = prefix.end()
    resume_at = start
    end = start
    is_first = True
    while term := _TERM.match(text, position):
        is_string = term["prefix"] is not None
        if not is_string and _is_next_target(text, term):
            break
        end = start if is_first else term.end()
        if is_string:
            _read_string(text, term, assignment, constants)
        else:
            resume_at = (
                term.end("bare" if term["bare"] else "shell_name")
                if is_first
                else resume_at
            )
            if term["call"]:
                break
            if source := constants.get(term["shell_name"] or term["bare"]):
                assignment.add_source(source)
            elif term["bare"] and is_first:
                assignment.add_literal(text, *term.span("bare"), is_quoted=False)
        if is_nested or not (concat_match := concat_pattern.match(text, term.end())):
            break
        position, is_first = concat_match.end(), False
    return resume_at, end


def _is_next_target(text: str, term: re.Match[str]) -> bool:
    """Check whether an unquoted term is itself an assignment target, like ``password`` in ``old=password="..."``."""
    target = _TARGET.match(text, term.start())
    is_padding = term[0].endswith("=") and not text.startswith(("'", '"'), term.end())
    return bool(target) and target.end() >= term.end() and not is_padding


def _read_string(
    text: str,
    term: re.Match[str],
    assignment: Assignment,
    constants: dict[str, Assignment],
) -> None:
    """Parse a quoted string into the assignment, resolving interpolated references to known constants."""
    start, end = term.span("block" if term["quotes"] else "string")
    placeholder_pattern = (
        _FORMAT_FIELD if set(term["prefix"]) & set("fF$") else _PLACEHOLDER
    )
    for match in placeholder_pattern.finditer(text, start, end):
        if source := constants.get(match[match.lastindex]):
            assignment.add_literal(text, start, match.start(), is_quoted=True)
            assignment.add_source(source)
            start = match.end()
    assignment.add_literal(text, start, end, is_quoted=True)
