"""Probabilistic automata inferred from example strings by merging prefix-tree states."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from math import log, sqrt

END = ""


@cache
def symbol(char: str) -> str:
    """The character's class: digit, hexadecimal or other letter by case, or itself."""
    if char.isdigit():
        return "0"
    if "a" <= char <= "z":
        return "a" if char <= "f" else "z"
    if "A" <= char <= "Z":
        return "A" if char <= "F" else "Z"
    return char


@dataclass
class Automaton:
    """Deterministic states with symbol counts; state 0 is the start."""

    counts: list[Counter] = field(default_factory=lambda: [Counter()])
    after: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def score(self, text: str, symbols: int = 64) -> float:
        """Mean log-likelihood of the text's symbols, its end included.

        Unseen symbols get the weight of half an observation and lead back to the start.
        """
        state, total = 0, 0.0
        for s in [*map(symbol, text), END]:
            seen = self.counts[state]
            total += log((seen[s] + 0.5) / (seen.total() + 0.5 * symbols))
            state = self.after[state].get(s, 0)
        return total / (len(text) + 1)


def infer(examples: list[str], confidence: float = 0.05, longest: int = 48) -> Automaton:
    """Builds the prefix tree of the examples and merges states that behave alike.

    States are taken breadth-first.  Each is merged with the first kept state whose
    symbol frequencies, and those of all states below both, agree within a Hoeffding
    bound at ``confidence``; else it is kept.  Examples are cut at ``longest`` symbols.
    """
    tree = Automaton()
    for text in examples:
        state = 0
        for s in [*map(symbol, text[:longest]), END]:
            tree.counts[state][s] += 1
            if s == END:
                break
            if s not in tree.after[state]:
                tree.after[state][s] = len(tree.after)
                tree.after.append({})
                tree.counts.append(Counter())
            state = tree.after[state][s]
    width = sqrt(0.5 * log(2 / confidence))

    def alike(x: int, y: int) -> bool:
        pairs = [(x, y)]
        while pairs:
            x, y = pairs.pop()
            a, b = tree.counts[x], tree.counts[y]
            n, m = a.total(), b.total()
            if n and m:
                bound = width * (1 / sqrt(n) + 1 / sqrt(m))
                if any(abs(a[s] / n - b[s] / m) > bound for s in a | b):
                    return False
            pairs += [(tree.after[x][s], tree.after[y][s]) for s in tree.after[x].keys() & tree.after[y].keys()
                      if tree.after[x][s] != tree.after[y][s]]
            if len(pairs) > 10_000:
                return False
        return True

    def fold(into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            tree.counts[into].update(tree.counts[state])
            for s, below in tree.after[state].items():
                if s in tree.after[into]:
                    if tree.after[into][s] != below:
                        todo.append((tree.after[into][s], below))
                else:
                    tree.after[into][s] = below

    kept, seen = [0], {0}
    border = [(0, s) for s in sorted(tree.after[0])]
    while border:
        parent, s = border.pop(0)
        state = tree.after[parent][s]
        if state in seen:
            continue
        match = next((k for k in kept if alike(k, state)), None)
        if match is None:
            kept.append(state)
            seen.add(state)
            border += [(state, x) for x in sorted(tree.after[state])]
        else:
            tree.after[parent][s] = match
            fold(match, state)
            border += [(match, x) for x in sorted(tree.after[match]) if tree.after[match][x] not in seen]
    place = {k: i for i, k in enumerate(kept)}
    return Automaton([tree.counts[k] for k in kept],
                     [{s: place[t] for s, t in tree.after[k].items() if t in place} for k in kept])
