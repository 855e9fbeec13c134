"""Byte-level suffix automata and vectorized greedy cross-parsing of texts against a reference."""

from __future__ import annotations

import numpy as np

# This byte never occurs in UTF-8.
PADDING = 0xFF


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the minimal suffix automaton of ``reference`` as (state, byte, next state) rows.

    Paths from the initial state 0 match exactly its substrings. There are at most two states and three edges per byte.
    """
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(edges)
        edges.append(dict(edges[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state][byte] == target:
            edges[state][byte] = clone
            state = suffix_links[state]
    rows = [
        (state, byte, target)
        for state, out_edges in enumerate(edges)
        for byte, target in out_edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column of ``windows``, read top to bottom.

    A byte absent from the reference counts as its own phrase. Trailing ``PADDING`` is ignored.
    """
    transition_table, byte_to_column, initial_state = _build_transition_table(edges)
    states = np.full(windows.shape[1], initial_state, np.int32)
    phrase_counts = np.zeros(windows.shape[1], np.int32)
    for row in windows:
        transitions = transition_table.take(states + byte_to_column.take(row))
        phrase_counts += transitions & 1
        states = transitions >> 1
    return phrase_counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the flattened transition table, the byte-to-column lookup and the row offset of the dead state.

    Each entry is the next row's offset shifted left by one, with the low bit set if the byte starts a new phrase.
    """
    source, byte, target = edges.T
    alphabet = np.unique(byte)
    unknown_col = len(alphabet)
    padding_col = len(alphabet) + 1
    width = len(alphabet) + 2
    byte_to_column = np.full(256, unknown_col, np.int32)
    byte_to_column[alphabet] = np.arange(len(alphabet))
    byte_to_column[PADDING] = padding_col

    dead_state = int(target.max(initial=0)) + 1
    restart_states = np.full(width, dead_state, np.int32)
    restart_states[byte_to_column[byte[source == 0]]] = target[source == 0]
    table = np.tile(
        restart_states * width * 2 + (np.arange(width) != padding_col),
        (dead_state + 1, 1),
    )
    table[source, byte_to_column[byte]] = target * width * 2
    return table.ravel(), byte_to_column, dead_state * width
