"""Secret scan: all rules as one deterministic automaton that reads each text once, byte by byte.

Rules are regular expressions over ASCII made of characters, classes, groups, alternatives and repeats. Together they
become a nondeterministic automaton, by subset construction a deterministic one, and by minimisation the smallest such;
its transition arrays tell after each byte which rules have just matched. Automata of the same kind for each rule alone,
one of them reading backwards, then give where the match begins and how far it reaches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trade_context.llm import text


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` (0: all of it) has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Passwords and tokens given to a name, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)


class _Graph:
    """A nondeterministic automaton: for each node its free steps and its steps on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def node(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def add(self, items, start: int, folded: bool, backwards: bool) -> int:
        """Append a parsed expression after ``start``; returns the node where it ends."""
        for kind, value in reversed(list(items)) if backwards else items:
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start, folded or bool(value[1] & re.IGNORECASE), backwards)
            elif kind is op.BRANCH:
                end = self.node()
                for branch in value[1]:
                    self.free[self.add(branch, start, folded, backwards)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    start = self.add(inner, start, folded, backwards)
                if high is op.MAXREPEAT:
                    loop = self.node()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, folded, backwards)].append(loop)
                    start = loop
                else:
                    end = self.node()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(inner, start, folded, backwards)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.node()
                self.steps[start].append((_bytes(kind, value, folded), end))
                start = end
        return start

    def closure(self, nodes) -> frozenset[int]:
        seen, open_ = set(nodes), list(nodes)
        while open_:
            for n in self.free[open_.pop()]:
                if n not in seen:
                    seen.add(n)
                    open_.append(n)
        return frozenset(seen)


def _bytes(kind, value, folded: bool) -> frozenset[int]:
    """The ASCII bytes that one position of an expression accepts."""
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
        found = {b for k, v in value for b in (range(v[0], v[1] + 1) if k is op.RANGE else (v,))}
    else:
        raise ValueError(f"a rule can't use {kind}")
    if folded:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    if max(found) > 127:
        raise ValueError("rules are over ASCII")
    return frozenset(found)


@dataclass
class Automaton:
    """Transition arrays: ``rows[state][byte]`` is the next state, and ``found[state]`` the rules matched there."""

    rows: list[list[int]]
    found: list[tuple[int, ...]]

    def __post_init__(self) -> None:
        ends = (s for s, row in enumerate(self.rows) if not self.found[s] and set(row) == {s})
        self.dead = next(ends, None)  # the state that no further text leaves


def _minimised(rows: list[list[int]], found: list[tuple[int, ...]], alike: list[int]) -> Automaton:
    """Merge the states that no further text can tell apart, by refining groups; the start stays state 0.

    ``rows`` has a step for each class of bytes that the rules treat alike; ``alike`` is the class of each byte.
    """
    group = [sorted(set(found)).index(f) for f in found]
    while True:
        signature = [(group[s], *(group[t] for t in row)) for s, row in enumerate(rows)]
        number: dict[tuple, int] = {}
        refined = [number.setdefault(x, len(number)) for x in signature]
        if len(number) == len(set(group)):
            break
        group = refined
    first = {g: s for s, g in reversed(list(enumerate(refined)))}
    kept = [first[g] for g in range(len(first))]
    return Automaton([[refined[rows[s][k]] for k in alike] for s in kept], [found[s] for s in kept])


def compile_rules(rules: tuple[Rule, ...], *, anywhere: bool, backwards: bool = False) -> Automaton:
    """Subset construction over all rules at once. ``anywhere`` lets a match begin at any byte."""
    graph = _Graph()
    root = graph.node()
    ends = {graph.add(_parser.parse(r.pattern), root, False, backwards): k for k, r in enumerate(rules)}
    wanted = [accepted for steps in graph.steps for accepted, _ in steps]
    classes: dict[tuple[bool, ...], int] = {}
    alike = [classes.setdefault(tuple(b in w for w in wanted), len(classes)) for b in range(256)]
    examples = [alike.index(k) for k in range(len(classes))]
    start = graph.closure([root])
    number, rows, found, open_ = {start: 0}, [], [], [start]
    for nodes in open_:
        steps = [step for n in nodes for step in graph.steps[n]]
        row = []
        for b in examples:
            following = graph.closure({n for accepted, n in steps if b in accepted}) | (start if anywhere else frozenset())
            if following not in number:
                number[following] = len(number)
                open_.append(following)
            row.append(number[following])
        rows.append(row)
        found.append(tuple(sorted(ends[n] for n in nodes if n in ends)))
    return _minimised(rows, found, alike)


class Scanner:
    """Finds the leftmost, longest matches of each rule that do not overlap."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        self.groups = [re.compile(r.pattern.encode()) for r in rules]
        self.onward = [compile_rules((r,), anywhere=False) for r in rules]
        self.back = [compile_rules((r,), anywhere=False, backwards=True) for r in rules]
        every = compile_rules(rules, anywhere=True)
        # Each state as a list of the states that follow, the rules found in it last: one lookup for each byte.
        self.start: list = []
        states = [self.start, *([] for _ in every.rows[1:])]
        for state, row, found in zip(states, every.rows, every.found, strict=True):
            state.extend(states[t] for t in row)
            state.append(found)

    @staticmethod
    def _reach(automaton: Automaton, data: bytes, at: int, stop: int, step: int) -> int:
        """The farthest place where a match from ``at`` can end, before ``stop``."""
        state, best = 0, at
        while at != stop:
            state = automaton.rows[state][data[at if step > 0 else at - 1]]
            at += step
            if automaton.found[state]:
                best = at
            elif state == automaton.dead:
                break
        return best

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes of every match, in order."""
        spans, past, state = [], [0] * len(self.rules), self.start
        for at, byte in enumerate(data):
            state = state[byte]
            if state[256]:
                for rule in state[256]:
                    if at >= past[rule]:
                        start = self._reach(self.back[rule], data, at + 1, past[rule], -1)
                        if start <= at:  # else it would have begun inside the match before
                            past[rule] = self._reach(self.onward[rule], data, start, len(data), 1)
                            spans.append((start, rule, past[rule]))
        wanted = [
            (start, rule, end)
            for start, rule, end in spans
            if len(self.groups[rule].fullmatch(data[start:end])[self.rules[rule].group]) >= self.rules[rule].least
        ]
        return sorted(wanted)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end): where a whole text holds secrets, in characters.

    Spans are ordered by start, then as the rules are listed; the end is exclusive. Matches of one rule never overlap.
    Null and empty texts have none. An input column of this name is replaced.
    """
    scanners: list[Scanner] = []

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        if not scanners:
            scanners.append(Scanner(rules))
        scanner, found = scanners[0], []
        for _, data, offsets in text.slices(batch.column(text_col)):
            raw = data.tobytes()
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                spans = []
                for start, rule, end in scanner.scan(raw[a:b]):
                    before = int(characters[a + start] - characters[a])
                    spans.append({"kind": rules[rule].kind, "start": before, "end": before + end - start})
                found.append(spans)
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(found, pa.list_(span))]

    return text.add_columns(docs, search, "secrets array<struct<kind: string, start: bigint, end: bigint>>")
