"""Suffix automaton construction and vectorized greedy parsing of texts into substrings of a reference."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_PADDING = b"\0"
_PARALLEL_WINDOWS = 16384


class Windows(NamedTuple):
    """Fixed-size text windows stored as the ``columns`` of a byte matrix; ``starts`` holds each text's first column."""

    columns: np.ndarray
    starts: np.ndarray
    padding: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], window_size: int = 512) -> "Windows":
        """Pad each text with at least one zero byte and split it into windows. References must not contain that byte."""
        lengths = np.array([len(text) for text in texts])
        padding = window_size - lengths % window_size
        padded = b"".join(
            text + _PADDING * count for text, count in zip(texts, padding.tolist())
        )
        starts = np.r_[0, np.cumsum(lengths[:-1] // window_size + 1)]
        return cls(
            np.frombuffer(padded, np.uint8).reshape(-1, window_size).T.copy(),
            starts,
            padding,
        )


def build_automaton_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton whose paths from state 0 are the substrings of ``reference`` (Blumer et al., 1985).

    Returns one (state, byte, next state) row per edge, with at most three edges per reference byte.
    """
    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0

    def add_state(out_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(out_edges)
        suffix_link.append(link)
        max_length.append(length)
        return len(edges) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, max_length[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = edges[state][byte]
        if max_length[next_state] > max_length[state] + 1:
            clone = add_state(
                dict(edges[next_state]), suffix_link[next_state], max_length[state] + 1
            )
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and edges[state].get(byte) == next_state:
                edges[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, byte, target)
        for state, out_edges in enumerate(edges)
        for byte, target in out_edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, windows: Windows) -> np.ndarray:
    """Count the phrases in each text's greedy longest-match parse. A byte absent from the reference is one phrase.

    All windows are parsed speculatively in parallel. Parses starting at different offsets converge
    quickly, so each window's start state is predicted from the last quarter of the previous window.
    Every prediction is verified and the few mismatches are reparsed sequentially, so counts are exact.
    """
    byte_to_symbol, transitions = _build_transition_table(edges)
    columns = windows.columns
    initial_states = np.zeros(columns.shape[1], np.int32)
    _, predicted_states = _parse_vectorized(
        byte_to_symbol, transitions, columns[3 * len(columns) // 4 :], initial_states
    )
    start_states = np.r_[initial_states[:1], predicted_states[:-1]]
    phrase_counts, end_states = _parse_vectorized(
        byte_to_symbol, transitions, columns, start_states
    )
    for window in (1 + np.flatnonzero(start_states[1:] != end_states[:-1])).tolist():
        while (
            window < len(start_states)
            and start_states[window] != end_states[window - 1]
        ):
            start_states[window] = end_states[window - 1]
            phrase_counts[window], end_states[window] = _parse_scalar(
                transitions,
                byte_to_symbol[columns[:, window]],
                int(start_states[window]),
            )
            window += 1
    return np.add.reduceat(phrase_counts, windows.starts) - windows.padding


def _parse_vectorized(
    byte_to_symbol: np.ndarray,
    transitions: np.ndarray,
    columns: np.ndarray,
    start_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of phrases starting in each column and each column's end state."""
    first_state_offset = transitions.shape[1] ** 2
    phrase_counts = np.zeros_like(start_states)
    end_states = np.empty_like(start_states)
    for start in range(0, len(start_states), _PARALLEL_WINDOWS):
        batch_slice = slice(start, start + _PARALLEL_WINDOWS)
        batch_counts = phrase_counts[batch_slice]
        states = start_states[batch_slice]
        for next_bytes in columns[:, batch_slice]:
            states = transitions.take(states + byte_to_symbol.take(next_bytes))
            batch_counts += states < first_state_offset
        end_states[batch_slice] = states
    return phrase_counts, end_states


def _parse_scalar(
    transitions: np.ndarray, symbols: np.ndarray, state: int
) -> tuple[int, int]:
    """Return the phrase count and end state for a single column, where a plain loop is much faster than NumPy."""
    first_state_offset = transitions.shape[1] ** 2
    flat_transitions = memoryview(transitions.ravel())
    phrase_count = 0
    for symbol in symbols.tolist():
        state = flat_transitions[state + symbol]
        phrase_count += state < first_state_offset
    return phrase_count, state


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the byte-to-symbol lookup and a table mapping (row, symbol) to the flat index of the next row.

    The leading rows, one per symbol, represent a new phrase starting with that symbol. They are the
    fallback when the automaton has no matching edge. The remaining rows are the automaton's states.
    """
    state, byte, target = edges.T
    alphabet = np.flatnonzero(np.bincount(byte))
    n_symbols = len(alphabet) + 1
    byte_to_symbol = np.zeros(256, np.int32)
    byte_to_symbol[alphabet] = np.arange(1, n_symbols)
    transitions = np.tile(
        np.arange(n_symbols, dtype=np.int32) * n_symbols,
        (n_symbols + target.max(initial=0) + 1, 1),
    )
    transitions[n_symbols + state, byte_to_symbol[byte]] = (
        n_symbols + target
    ) * n_symbols
    transitions[byte_to_symbol[byte[state == 0]]] = transitions[
        n_symbols + target[state == 0]
    ]
    return byte_to_symbol, transitions
