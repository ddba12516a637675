"""Find all runs (maximal repetitions) using a suffix automaton with its suffix links in a link-cut tree.

Each state's ``colour`` is the end position of its strings' most recent occurrence. Appending a symbol
recolours the whole path from the new state to the root. States of the same colour form one preferred
path, the unit visited by the link-cut tree's *access* operation. If a preferred path last occurred
``d`` symbols ago and its longest string has at least ``d`` symbols, a square of period ``d`` ends at the
current position. Because that was the *most recent* occurrence, the period is minimal, and the string's
length determines where the repetition starts. Takes O(n log n) time and O(n) memory for ``n`` symbols.
"""

from array import array
from collections.abc import Iterator, Sequence

# State 0 is the null sentinel.
_ROOT = 1


def find_runs(
    symbols: Sequence[int], min_length: int = 2, min_repeats: int = 2
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run that meets both minimums, sorted by start and then period."""
    ends: dict[tuple[int, int], int] = {}
    for start, period, end in _SuffixAutomaton(symbols).squares():
        if end - start >= min_repeats * period and end - start >= min_length:
            ends[start, period] = end
    return [
        (start, end - start, period) for (start, period), end in sorted(ends.items())
    ]


class _SuffixAutomaton:
    """Suffix automaton where state ``_ROOT + k`` is the prefix of length ``k`` and clones are numbered last.

    Transitions between consecutive prefixes are implicit; ``moves`` stores only the others. Each
    preferred path is a splay tree keyed by depth. The splay root holds the path's ``colour``, and its
    ``parent`` is the path-parent pointer.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        self.symbols = symbols
        self.n_states = _ROOT + len(symbols) + 1
        capacity = self.n_states + len(symbols)
        self.moves: list[dict[int, int] | None] = [None] * capacity
        self.length, self.link, self.parent, self.left, self.right, self.colour = (
            array("i", bytes(4 * capacity)) for _ in range(6)
        )

    def squares(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, period, end)`` for each primitive square, extended left as far as its period holds."""
        length = self.length
        parent = self.parent
        right = self.right
        last_end = self.colour
        splay = self._splay
        for end, symbol in enumerate(self.symbols, start=1):
            child = _ROOT + end
            state = parent[child] = self._append(child, symbol)
            while state:
                splay(state)
                period = end - last_end[state]
                if period <= length[state]:
                    yield end - period - length[state], period, end
                last_end[right[state]] = last_end[state]
                right[state] = child
                child, state = state, parent[state]
            last_end[child] = end

    def _append(self, new_state: int, symbol: int) -> int:
        """Add the state for the next prefix and return its suffix link."""
        symbols = self.symbols
        transitions = self.moves
        length = self.length
        link = self.link
        length[new_state] = new_state - _ROOT
        state, target = link[new_state - 1], _ROOT
        while state:
            if state < new_state and symbols[state - _ROOT] == symbol:
                target = state + 1
                break
            outgoing = transitions[state]
            if outgoing is None:
                transitions[state] = {symbol: new_state}
            elif outgoing.setdefault(symbol, new_state) != new_state:
                target = outgoing[symbol]
                if length[target] != length[state] + 1:
                    target = self._clone(target, state, symbol, new_state)
                break
            state = link[state]
        link[new_state] = target
        return target

    def _clone(self, original: int, state: int, symbol: int, new_state: int) -> int:
        """Split the shorter strings of ``original`` into a clone, inserted as its predecessor on its preferred path."""
        transitions = self.moves
        link = self.link
        parent = self.parent
        left = self.left
        clone = self.n_states
        self.n_states += 1
        self.length[clone] = self.length[state] + 1
        transitions[clone] = dict(transitions[original] or ())
        if original < new_state:
            transitions[clone][self.symbols[original - _ROOT]] = original + 1
        link[clone], link[original] = link[original], clone
        while (outgoing := transitions[state]) and outgoing.get(symbol) == original:
            outgoing[symbol] = clone
            state = link[state]

        self._splay(original)
        left[clone], parent[left[original]] = left[original], clone
        left[original], parent[clone] = clone, original
        return clone

    def _splay(self, node: int) -> None:
        """Rotate ``node`` to the root of its splay tree and copy the previous root's colour to it."""
        parent = self.parent
        left = self.left
        right = self.right
        ancestor = node
        while left[parent_node := parent[node]] == node or right[parent_node] == node:
            ancestor = parent[parent_node]
            if left[ancestor] == parent_node or right[ancestor] == parent_node:
                self._rotate(
                    parent_node
                    if (left[ancestor] == parent_node) == (left[parent_node] == node)
                    else node
                )
            else:
                ancestor = parent_node
            self._rotate(node)
        self.colour[node] = self.colour[ancestor]

    def _rotate(self, node: int) -> None:
        parent = self.parent
        left = self.left
        right = self.right
        parent_node = parent[node]
        grandparent = parent[node] = parent[parent_node]
        if left[grandparent] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        if left[parent_node] == node:
            inner_child = left[parent_node] = right[node]
            right[node] = parent_node
        else:
            inner_child = right[parent_node] = left[node]
            left[node] = parent_node
        parent[inner_child], parent[parent_node] = parent_node, node
