"""Sequential transducers: machines that read symbols and pass on others."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """``arcs`` lead from a state and a symbol to the next state and the symbol passed on.

    State 0 is the first.  A symbol without an arc is passed on as it is and leaves the state alone.
    """
    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def compose(one: Transducer, other: Transducer, symbols: Iterable[str]) -> Transducer:
    """One machine that does what ``other`` does with what ``one`` passes on, for input of ``symbols``.

    Its states are the pairs of states that such input can reach.
    """
    symbols = list(symbols)
    numbers, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        pair = todo.pop()
        for symbol in symbols:
            first, passed = one.step(pair[0], symbol)
            second, out = other.step(pair[1], passed)
            if (first, second) not in numbers:
                numbers[first, second] = len(numbers)
                todo.append((first, second))
            arcs[numbers[pair], symbol] = numbers[first, second], out
    return Transducer(arcs)
