"""Many regular expressions in one deterministic automaton that reads each byte once.

Patterns know literals, escapes (``\\.``, ``\\x20``), classes, groups, ``|``,
``?``, ``*``, ``+`` and ``{m,}`` or ``{m,n}``, all on bytes.  Every rule finds its
leftmost, longest, non-overlapping matches.  A rule's match must end where the
text leaves the pattern, so that the end is known there without looking back;
:func:`compile_rules` refuses other patterns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

END = 256  # the symbol after the last byte


@dataclass
class Pattern:
    """Positions of a pattern that read one byte each: what they accept and what may follow."""

    source: str
    accepts: list[frozenset[int]] = field(default_factory=list)
    follow: list[set[int]] = field(default_factory=list)

    def __post_init__(self):
        self.at = 0
        _, self.first, self.last = self._choice()
        if self.at != len(self.source):
            raise ValueError(f"unbalanced parenthesis in {self.source!r}")
        self.lead = [set() for _ in self.accepts]
        for one, after in enumerate(self.follow):
            for other in after:
                self.lead[other].add(one)

    def _choice(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._sequence()
        while self.source[self.at:self.at + 1] == "|":
            self.at += 1
            more = self._sequence()
            empty, first, last = empty or more[0], first | more[1], last | more[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        whole = (True, set(), set())
        while self.at < len(self.source) and self.source[self.at] not in "|)":
            whole = self._then(whole, self._repeated())
        return whole

    def _then(self, one, other):
        for position in one[2]:
            self.follow[position] |= other[1]
        return (one[0] and other[0], one[1] | other[1] if one[0] else one[1], other[2] | one[2] if other[0] else other[2])

    def _repeated(self) -> tuple[bool, set[int], set[int]]:
        start = self.at
        part = self._atom()
        sign = self.source[self.at:self.at + 1]
        if sign and sign in "?*+":
            self.at += 1
            if sign != "?":
                self._then(part, part)
            return (part[0] or sign != "+", *part[1:])
        if sign != "{":
            return part
        close = self.source.index("}", self.at)
        least, comma, most = self.source[self.at + 1:close].partition(",")
        copies = int(most or least)
        for number in range(1, copies):
            self.at = start
            more = self._atom()
            part = self._then(part, more if number < int(least) else (True, *more[1:]))
            if number == copies - 1 and comma and not most:
                self._then(more, more)
        self.at = close + 1
        return part

    def _atom(self) -> tuple[bool, set[int], set[int]]:
        sign = self.source[self.at]
        if sign == "(":
            self.at += 1
            inner = self._choice()
            self.at += 1
            return inner
        if sign == "[":
            self.at += 1
            chosen: set[int] = set()
            while self.source[self.at] != "]":
                low = self._literal()
                if self.source[self.at] == "-" and self.source[self.at + 1] != "]":
                    self.at += 1
                    chosen |= set(range(low, self._literal() + 1))
                else:
                    chosen.add(low)
            self.at += 1
        else:
            chosen = {self._literal()}
        self.accepts.append(frozenset(chosen))
        self.follow.append(set())
        only = {len(self.accepts) - 1}
        return False, only, set(only)

    def _literal(self) -> int:
        sign = self.source[self.at]
        self.at += 1
        if sign != "\\":
            return ord(sign)
        sign = self.source[self.at]
        self.at += 1
        if sign == "x":
            self.at += 2
            return int(self.source[self.at - 2:self.at], 16)
        return ord(sign)

    def step(self, state: tuple, symbol: int) -> tuple[tuple, bool]:
        """The next state and whether a match ended before ``symbol``.

        A state has a set of positions for each place where a match may have
        begun, the earliest first, and whether that one is a match already.
        """
        begun, matched = state
        moved, seen = [], set()
        for positions in begun if matched else (*begun, None):
            after = self.first if positions is None else set().union(*(self.follow[p] for p in positions))
            reached = frozenset(p for p in after if symbol in self.accepts[p]) - seen
            if reached:
                moved.append(reached)
                seen |= reached
        if matched and not moved:
            return self.step(((), False), symbol)[0], True
        complete = [bool(positions & self.last) for positions in moved]
        if any(complete[1:]) and not complete[0] or matched and not complete[0]:
            raise ValueError(f"the end of a match isn't clear where the text leaves {self.source!r}")
        return ((moved[0],), True) if complete and complete[0] else (tuple(moved), False), False

    def begin(self, text: bytes, end: int, least: int) -> int:
        """Where the longest match that ends at ``end`` and doesn't begin before ``least`` begins."""
        positions, found, place = self.last, end, end
        while positions and place > least:
            place -= 1
            here = {p for p in positions if text[place] in self.accepts[p]}
            if here & self.first:
                found = place
            positions = set().union(*(self.lead[p] for p in here))
        return found


@dataclass
class Automaton:
    """Transitions by state and class of symbols; ``ended`` has a bit for each rule whose match ends on entry."""

    patterns: list[str]
    classes: np.ndarray
    table: np.ndarray
    ended: np.ndarray

    def reader(self) -> "Reader":
        return Reader(self)


def compile_rules(patterns: Sequence[str]) -> Automaton:
    """Subset construction over all rules at once, then minimisation."""
    rules = [Pattern(p) for p in patterns]
    accepted = sorted({a for rule in rules for a in rule.accepts}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = np.array([kinds.setdefault(tuple(s in a for a in accepted), len(kinds)) for s in range(END + 1)])
    symbols = [int(np.flatnonzero(classes == c)[0]) for c in range(len(kinds))]
    steps: dict[tuple, tuple] = {}
    start = (tuple(((), False) for _ in rules), 0)
    states, table, ended, place = {start: 0}, [], [], 0
    queue = [start]
    while place < len(queue):
        own, bits = queue[place]
        ended.append(bits)
        row = []
        for symbol in symbols:
            after, ends = [], 0
            for number, (rule, state) in enumerate(zip(rules, own)):
                if (number, state, symbol) not in steps:
                    steps[number, state, symbol] = rule.step(state, symbol)
                state, over = steps[number, state, symbol]
                after.append(state)
                ends |= over << number
            target = (tuple(after), ends)
            if target not in states:
                states[target] = len(queue)
                queue.append(target)
            row.append(states[target])
        table.append(row)
        place += 1
    table, ended = np.array(table), np.array(ended)
    # States stay together while they end the same matches and lead to the same groups of states.
    group, count = np.unique(ended, return_inverse=True)[1], 0
    while group.max() + 1 != count:
        count = group.max() + 1
        group = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)[1].ravel()
    order = np.unique(group, return_index=True)[1]
    first = group[0]
    swap = np.arange(len(order))
    swap[[0, first]] = swap[[first, 0]]
    return Automaton(list(patterns), classes, swap[group[table[order]]][swap], ended[order][swap])


class Reader:
    """An automaton with each state as a list of the states that follow it, the fastest form for a loop over bytes."""

    def __init__(self, automaton: Automaton):
        self.rules = [Pattern(p) for p in automaton.patterns]
        self.states: list[list] = [[] for _ in automaton.ended]
        for state, row, bits in zip(self.states, automaton.table[:, automaton.classes].tolist(), automaton.ended.tolist()):
            state.extend(self.states[target] for target in row)
            state.append([n for n in range(len(self.rules)) if bits >> n & 1])

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Every match as (rule, start, end), by end."""
        state, over = self.states[0], END + 1
        free = [0] * len(self.rules)
        for place, symbol in enumerate(text):
            state = state[symbol]
            if state[over]:
                for rule in state[over]:
                    yield rule, self.rules[rule].begin(text, place, free[rule]), place
                    free[rule] = place
        for rule in state[END][over]:
            yield rule, self.rules[rule].begin(text, len(text), free[rule]), len(text)
