"""Probabilistic automata inferred from example strings.

A prefix tree of the examples is folded into a small automaton: two states are
merged when a test cannot tell apart how their strings end and go on.
"""

from __future__ import annotations

from collections import deque
from math import log, sqrt

# Symbols there may be besides those seen, and what each counts for.
_SYMBOLS, _UNSEEN = 96, 0.02


class Automaton:
    """States with counts of the strings that end there or go on with each symbol."""

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        self.ends, self.seen = [0], [0]
        self.slack = sqrt(0.5 * log(2 / doubt))
        # How far frequencies may be off with so many examples.
        self.error = self.slack / sqrt(max(1, len(examples)))
        for text in examples:
            self._add(text)
        self._merge_states()

    def _add(self, text: str) -> None:
        state = 0
        for symbol in text:
            self.seen[state] += 1
            self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.count.append({})
                self.ends.append(0)
                self.seen.append(0)
            state = self.next[state][symbol]
        self.seen[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether the strings from both states may well come from one distribution."""
        far = self.slack * (1 / sqrt(self.seen[a]) + 1 / sqrt(self.seen[b]))
        differ = lambda x, y: abs(x / self.seen[a] - y / self.seen[b]) > far
        if differ(self.ends[a], self.ends[b]):
            return False
        symbols = self.count[a].keys() | self.count[b].keys()
        if any(differ(self.count[a].get(s, 0), self.count[b].get(s, 0)) for s in symbols):
            return False
        return all(self._alike(self.next[a][s], self.next[b][s])
                   for s in self.next[a].keys() & self.next[b].keys())

    def _fold(self, into: int, tree: int) -> None:
        """Add a branch of the prefix tree to a state."""
        self.ends[into] += self.ends[tree]
        self.seen[into] += self.seen[tree]
        for symbol, child in self.next[tree].items():
            self.count[into][symbol] = self.count[into].get(symbol, 0) + self.count[tree][symbol]
            if symbol in self.next[into]:
                self._fold(self.next[into][symbol], child)
            else:
                self.next[into][symbol] = child

    def _merge_states(self) -> None:
        kept = [0]
        branches = lambda: deque((k, s) for k in kept for s in sorted(self.next[k])
                                 if self.next[k][s] not in kept)
        open_ = branches()
        # Folding may also hang branches on states that were done before.
        while open_ := open_ or branches():
            parent, symbol = open_.popleft()
            state = self.next[parent][symbol]
            if state in kept:
                continue
            same = next((k for k in kept if self._alike(k, state)), None)
            if same is None:
                kept.append(state)
                same = state
            else:
                self.next[parent][symbol] = same
                self._fold(same, state)
        number = {state: i for i, state in enumerate(kept)}
        self.next = [{s: number[t] for s, t in self.next[k].items()} for k in kept]
        self.count, self.ends, self.seen = ([values[k] for k in kept]
                                            for values in (self.count, self.ends, self.seen))

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability that the automaton makes this string."""
        state, total = 0, 0.0
        for symbol in text:
            total += log((self.count[state].get(symbol, 0) + _UNSEEN)
                         / (self.seen[state] + _UNSEEN * _SYMBOLS))
            state = self.next[state].get(symbol, 0)
        return total + log((self.ends[state] + _UNSEEN) / (self.seen[state] + _UNSEEN * _SYMBOLS))
