"""Build word-level suffix automata (Blumer et al., 1985) and compute matching statistics against them."""

from collections.abc import Iterable, Sequence
from itertools import count, repeat

import numpy as np

# Each automaton is serialized as a single row with this schema.
AUTOMATON_SCHEMA = "vocabulary binary, states binary, edges binary"
# Reserved symbols for the passage separator and for out-of-vocabulary words.
_GAP, _FOREIGN = 0, 1


def _build_states(
    symbols: Iterable[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's outgoing edges, suffix link and longest string length."""
    edges, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(edges)
        edges.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and edges[state].setdefault(symbol, last) == last:
            state = links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
    return edges, links, lengths


def build_automaton(passages: Iterable[bytes]) -> dict[str, bytes]:
    """Build the suffix automaton of all word n-grams in ``passages`` and return it as an ``AUTOMATON_SCHEMA`` row."""
    word_ids, symbols = {}, []
    for passage in passages:
        symbols += [
            word_ids.setdefault(word, len(word_ids) + _FOREIGN + 1)
            for word in passage.split()
        ]
        symbols.append(_GAP)
    edges, links, lengths = _build_states(symbols)
    labels = [symbol for out_edges in edges for symbol in out_edges]
    targets = [target for out_edges in edges for target in out_edges.values()]
    return {
        "vocabulary": b" ".join(word_ids),
        "states": np.array([links, lengths, list(map(len, edges))], "<i4").tobytes(),
        "edges": np.array([labels, targets], "<i4").tobytes(),
    }


class SuffixAutomaton:
    """A suffix automaton deserialized from a ``build_automaton`` row for matching."""

    def __init__(self, vocabulary: bytes, states: bytes, edges: bytes):
        links, lengths, degrees = np.frombuffer(states, "<i4").reshape(3, -1)
        labels, targets = np.frombuffer(edges, "<i4").reshape(2, -1).astype(np.int64)
        # Edges are keyed by ``symbol * n_states + state``.
        n_states = len(links)
        keys = labels * n_states + np.repeat(np.arange(n_states), degrees)
        self._edges = dict(zip(keys.tolist(), targets.tolist()))
        self._symbols = dict(
            zip(vocabulary.split(), count((_FOREIGN + 1) * n_states, n_states))
        )
        self._foreign = _FOREIGN * n_states
        self._links = links.tolist()
        self._lengths = lengths.tolist()

    def matching_statistics(self, words: Sequence[bytes]) -> np.ndarray:
        """Return, for each word, the length of the longest n-gram ending at it that occurs in any passage."""
        get_target = self._edges.get
        links = self._links
        lengths = self._lengths
        match_lengths, state, match_length = [], 0, 0
        for symbol in map(self._symbols.get, words, repeat(self._foreign)):
            while (target := get_target(symbol + state)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if target is not None:
                state, match_length = target, match_length + 1
            match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)
