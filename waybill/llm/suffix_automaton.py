"""A generalized suffix automaton that accepts every substring of a set of token sequences.

It has at most two states per token (Blumer et al., "The smallest automaton recognizing the
subwords of a text", 1985) and matches a text against all the sequences in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

START_STATE = 0


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same end positions.

    ``ends[state]`` lists those positions as (sequence index, end offset). ``complete[state]`` lists
    the sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for tokens in sequences:
            state = START_STATE
            for token in tokens:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.complete: list[list[int]] = [[] for _ in self._moves]
        for sequence_index, tokens in enumerate(sequences):
            for state, end in self.matching_statistics(tokens):
                if end == len(tokens):
                    self.complete[state].append(sequence_index)
                while state != START_STATE:
                    self.ends[state].append((sequence_index, end))
                    state = self._links[state]
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self.complete[state] += self.complete[self._links[state]]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = START_STATE
        for token in tokens:
            while state != START_STATE and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        """Extend the prefix at ``last_state`` by ``token`` and return the resulting state."""
        if token in self._moves[last_state]:
            return self._state_after(last_state, token)
        new_state = self._add_state({}, START_STATE, self._lengths[last_state] + 1)
        state = last_state
        while state >= START_STATE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= START_STATE:
            self._links[new_state] = self._state_after(state, token)
        return new_state

    def _state_after(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= START_STATE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
