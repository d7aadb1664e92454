"""An Aho-Corasick automaton over integer symbols, stored in four flat arrays.

States are numbered in breadth-first order, with the root at 0. The edge into state ``n`` is ``edges[n]``,
encoded as ``parent * alphabet + symbol``. This keeps the edges sorted, so transitions use binary search.
"""

from dataclasses import dataclass

import numpy as np

# Represents a symbol that occurs in no pattern; it resets the automaton to the root.
UNKNOWN_SYMBOL = -1
_LANE_SYMBOLS = 128


@dataclass(frozen=True)
class Automaton:
    """A pattern trie with failure and output links."""

    alphabet: int
    edges: np.ndarray
    depths: np.ndarray
    failures: np.ndarray  # state of the longest proper suffix present in the trie
    outputs: np.ndarray  # state of the longest suffix that is a complete pattern, or 0

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each pair of state and symbol."""
        next_states = np.zeros_like(states)
        pending = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        states = states[pending].astype(np.int64)
        while len(pending):
            edge_keys = states * self.alphabet + symbols[pending]
            targets = np.searchsorted(self.edges, edge_keys, side="right") - 1
            has_edge = self.edges[targets] == edge_keys
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]].astype(np.int64)
        return next_states

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and the pattern's terminal state for every match.

        A state depends on at most as many symbols as the longest pattern has. The input can therefore be split
        into lanes that are scanned in parallel, each after a warm-up over the symbols that precede it.
        """
        overlap = int(self.depths[-1])
        padded = np.pad(
            symbols,
            (overlap, -len(symbols) % _LANE_SYMBOLS),
            constant_values=UNKNOWN_SYMBOL,
        )
        num_lanes = (len(padded) - overlap) // _LANE_SYMBOLS
        state_history = [np.zeros(num_lanes, np.int32)]
        for step in range(overlap + _LANE_SYMBOLS):
            state_history.append(
                self.advance(state_history[-1], padded[step::_LANE_SYMBOLS][:num_lanes])
            )
        match_states = self.outputs[
            np.stack(state_history[-_LANE_SYMBOLS:], axis=1).ravel()
        ]

        matches = [
            np.stack([np.flatnonzero(match_states), match_states[match_states > 0]])
        ]
        while matches[-1].size:
            suffix_states = self.outputs[self.failures[matches[-1][1]]]
            matches.append(
                np.stack([matches[-1][0], suffix_states])[:, suffix_states > 0]
            )
        ends, states = np.hstack(matches)
        return ends, states


def build_automaton(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Build an automaton, level by level, from the patterns at ``starts`` in ``symbols``.

    Returns the automaton and each pattern's terminal state.
    """
    alphabet_size = int(symbols.max(initial=0)) + 1
    root = np.zeros(1, np.int32)
    automaton = Automaton(alphabet_size, np.array([-1]), root, root, root)
    states = np.zeros(len(starts), np.int64)
    for depth in range(1, lengths.max(initial=0) + 1):
        active = np.flatnonzero(lengths >= depth)
        num_states = len(automaton.edges)
        edges, edge_indices = np.unique(
            states[active] * alphabet_size + symbols[starts[active] + depth - 1],
            return_inverse=True,
        )
        states[active] = num_states + edge_indices
        parents, edge_symbols = np.divmod(edges, alphabet_size)
        failures = automaton.advance(automaton.failures[parents], edge_symbols)
        outputs = automaton.outputs[failures]
        terminal_indices = edge_indices[lengths[active] == depth]
        outputs[terminal_indices] = num_states + terminal_indices
        automaton = Automaton(
            alphabet_size,
            np.append(automaton.edges, edges),
            np.append(automaton.depths, np.full_like(failures, depth)),
            np.append(automaton.failures, failures),
            np.append(automaton.outputs, outputs),
        )
    return automaton, states
