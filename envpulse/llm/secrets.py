"""Secret scanning with one deterministic automaton for all rules.

The rules' regular expressions become one nondeterministic automaton that may
start a match at any character. Subset construction makes it deterministic and
partition refinement minimises it; the result is an array of transitions. A scan
reads each character once and looks closer only where a rule is met: an
automaton of the reversed rule finds where that match began, and one anchored
there how far it reaches. Matches are the leftmost, longest ones, and those of a
rule never overlap.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.llm.common import schema_of, slices

# Characters outside Latin-1 are scanned as this one, so no rule may ask for it.
OTHER = ord("?")


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match of ``pattern`` takes up its text; it counts only if it matches ``keep`` as well.

    Lengths belong in ``keep``: counting characters in ``pattern`` multiplies the
    states of the automaton that all rules share. So does a long text after a
    clear beginning, which belongs in ``rest``: a match goes on with it where it
    follows, and counts only if it does.
    """

    kind: str
    pattern: str
    keep: str | None = None
    rest: str | None = None

    def ahead(self) -> list[str]:
        """How far a match reaches from its start, and what it must match to count."""
        if self.rest:
            return [f"{self.pattern}({self.rest})?", self.pattern + f"({self.rest})"]
        return [self.pattern, self.keep or self.pattern]


KEYWORD = r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
ASSIGNED = KEYWORD + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
PRIVATE_KEY = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
# Between the lines of a key there may be line ends written as \n or \r, and the marks of quotes, comments and code.
GAP = r"""([\x20\t\r\n"'>#*,;|]|\\[nrt])"""
# Up to the END line: everything but runs of hyphens.
WHOLE_KEY = r"""(-?[\x20\t\r\nA-Za-z0-9+/=:,.;@_()<>|&#*"'\\])*-----END [A-Z\x20]*PRIVATE KEY-----"""
# Without an END line: header lines, long lines of base64 and the line after them, which may be a short last one.
CUT_KEY = rf"({GAP}+[A-Za-z-]+:[\x20->@-~]*)*({GAP}+[A-Za-z0-9+/=]{{16,}})+({GAP}+[A-Za-z0-9+/=]+)?"
RULES = (
    Rule("assign", ASSIGNED + "+", ASSIGNED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{8,}", "[0-9a-f]{24,}"),
    Rule("github", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("private_key_block", PRIVATE_KEY, rest=f"{WHOLE_KEY}|{CUT_KEY}"),
)


class _Graph:
    """A nondeterministic automaton under construction: per node its empty moves and its moves by character set."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def node(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, items, start: int, reverse: bool) -> int:
        """Append parsed pattern items after ``start``; returns the node reached when they have matched."""
        for kind, value in reversed(items) if reverse else items:
            if kind in (op.LITERAL, op.IN):
                end = self.node()
                self.moves[start].append((_characters(kind, value), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[-1], start, reverse)
            elif kind is op.BRANCH:
                end = self.node()
                for branch in value[1]:
                    self.empty[self.add(branch, start, reverse)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.add(body, end, reverse)
                if most is op.MAXREPEAT:
                    loop = self.node()
                    self.empty[end].append(loop)
                    self.empty[self.add(body, loop, reverse)].append(loop)
                    end = loop
                else:
                    exits = [end]
                    for _ in range(most - least):
                        exits.append(self.add(body, exits[-1], reverse))
                    end = self.node()
                    for leaving in exits:
                        self.empty[leaving].append(end)
            else:
                raise ValueError(f"rules may not use {kind}")
            start = end
        return start


def _characters(kind, value) -> frozenset[int]:
    found: set[int] = set()
    for part, chars in [(kind, value)] if kind is op.LITERAL else value:
        if part is op.LITERAL:
            found.add(chars)
        elif part is op.RANGE:
            found.update(range(chars[0], chars[1] + 1))
        else:
            raise ValueError(f"rules may not use {part}")
    if OTHER in found or max(found) > 127:
        raise ValueError("rules may only name ASCII characters other than the question mark")
    return frozenset(found)


class Automaton:
    """A minimal deterministic automaton: ``rows[state][byte]`` is the next state, ``accepts[state]`` a bit per pattern."""

    def __init__(self, patterns: Iterable[str], anchored: bool = False, reverse: bool = False):
        graph = _Graph()
        root = graph.node()
        ends = {}
        for number, pattern in enumerate(patterns):
            start = graph.node()
            graph.empty[root].append(start)
            ends[graph.add(_parser.parse(pattern), start, reverse)] = 1 << number
        rows, accepts = self._subsets(graph, root, ends, anchored)
        self.rows, self.accepts = self._minimised(rows, accepts)
        lost = (state for state, row in enumerate(self.rows) if not self.accepts[state] and set(row) == {state})
        self._dead = next(lost, -1)

    @staticmethod
    def _subsets(graph: _Graph, root: int, ends: dict[int, int], anchored: bool) -> tuple[list[list[int]], list[int]]:
        def closed(nodes: Iterable[int]) -> frozenset[int]:
            found, todo = set(), list(nodes)
            while todo:
                node = todo.pop()
                if node not in found:
                    found.add(node)
                    todo += graph.empty[node]
            return frozenset(found)

        again = [] if anchored else [root]
        states = {closed([root]): 0}
        queue, rows, accepts = list(states), [], []
        for subset in queue:
            targets: list[set[int]] = [set(again) for _ in range(256)]
            for node in subset:
                for characters, target in graph.moves[node]:
                    for character in characters:
                        targets[character].add(target)
            row, known = [], {}
            for target in map(frozenset, targets):
                if target not in known:
                    state = closed(target)
                    if state not in states:
                        states[state] = len(states)
                        queue.append(state)
                    known[target] = states[state]
                row.append(known[target])
            rows.append(row)
            accepts.append(sum(bit for node, bit in ends.items() if node in subset))
        return rows, accepts

    @staticmethod
    def _minimised(rows: list[list[int]], accepts: list[int]) -> tuple[list[list[int]], list[int]]:
        groups, count = accepts, 0
        while True:
            numbers: dict[tuple, int] = {}
            refined = [
                numbers.setdefault((groups[state], *(groups[target] for target in row)), len(numbers))
                for state, row in enumerate(rows)
            ]
            groups = refined
            if len(numbers) == count:
                break
            count = len(numbers)
        first = {group: state for state, group in reversed(list(enumerate(groups)))}
        return [[groups[t] for t in rows[first[g]]] for g in range(count)], [accepts[first[g]] for g in range(count)]

    def furthest(self, data: bytes, at: int, end: int, step: int = 1) -> tuple[int, int]:
        """The last position from ``at`` towards ``end`` where pattern 0 matches, and all patterns that match there."""
        state, best, bits = 0, -1, 0
        rows, accepts = self.rows, self.accepts
        while at != end and state != self._dead:
            state = rows[state][data[at if step > 0 else at - 1]]
            at += step
            if accepts[state] & 1:
                best, bits = at, accepts[state]
        return best, bits


class Scanner:
    """Finds the matches of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        met = Automaton([rule.pattern for rule in rules])
        # Each row lists the rows to go to, and last the rules met on arrival.
        self._start: list = []
        linked = [self._start, *([] for _ in met.rows[1:])]
        for row, targets, bits in zip(linked, met.rows, met.accepts):
            row += [linked[target] for target in targets]
            row.append([number for number in range(len(rules)) if bits >> number & 1])
        self._back = [Automaton([rule.pattern], anchored=True, reverse=True) for rule in rules]
        self._ahead = [Automaton(rule.ahead(), anchored=True) for rule in rules]

    def scan(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of every match, by start and then by the rules' order; positions count code points."""
        data = text.encode("latin-1", "replace")
        row, free, found = self._start, [0] * len(self.rules), []
        for at, byte in enumerate(data, 1):
            row = row[byte]
            if row[256]:
                for rule in row[256]:
                    if at > free[rule]:
                        start, _ = self._back[rule].furthest(data, at, free[rule], -1)
                        if start >= 0:
                            end, bits = self._ahead[rule].furthest(data, start, len(data))
                            free[rule] = end
                            if bits & 2:
                                found.append((start, rule, end))
        return [(start, end, self.rules[rule].kind) for start, rule, end in sorted(found)]


@functools.lru_cache(maxsize=2)
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    """The process's compiled scanner for ``rules``."""
    return Scanner(rules)


SPANS = "array<struct<start: int, end: int, kind: string>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` in ``record``, and ``secrets``: the matches in its whole ``text``.

    Null and empty texts have none. Every row, repeated or not, is scanned.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = scanner_for(rules)
        for batch in slices(batches):
            found = [
                [{"start": start, "end": end, "kind": kind} for start, end, kind in scanner.scan(text or "")]
                for text in batch.column(0).field("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["record", "secrets"])

    records = docs.select(F.struct("*").alias("record"))
    return records.mapInArrow(scan, schema_of(docs, f"secrets {SPANS}", record=None))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        named = F.concat(done["text"], before, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            F.when(span["start"] >= done["end"], named).otherwise(done["text"]).alias("text"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, rest))
