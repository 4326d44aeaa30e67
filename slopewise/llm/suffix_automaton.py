"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton with fewer than two states per token. State 0 is the empty substring.

    Attributes:
        longest: The length of each state's longest substring.
        link: Each state's suffix link: the state of its longest suffix that also ends elsewhere.
        ends: The end positions of each state's substrings, as (sequence index, exclusive end).
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self.longest, self.link = [0], [-1]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.longest]
        for sequence_index, sequence in enumerate(sequences):
            for end, _, state in self.matching_statistics(sequence):
                while state > 0:
                    self.ends[state].append((sequence_index, end))
                    state = self.link[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each token, in one pass."""
        transitions = self._moves
        link = self.link
        longest = self.longest
        vocabulary, state, length = transitions[0], 0, 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _extend(self, state: int, token: Hashable) -> int:
        """Append a token to the sequence ending at `state`, and return the new last state."""
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._new_state(self.longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `token`.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.link[target], self._moves[target]
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self.link[state]
        return clone

    def _new_state(
        self, longest: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self._moves.append(dict(transitions))
        return len(self.longest) - 1
