"""A generalized suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """The suffix automaton of Blumer et al. (1985), with fewer than two states per token.

    Each state represents the substrings that share a set of end positions. ``length`` holds the
    length of its longest substring. ``link`` holds its suffix link, which points to the state of
    the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.length = [0]
        self.link = [-1]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.length[state] + 1, ROOT, {})
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the next state for ``token``, cloning it if it also holds longer substrings."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(token, ROOT)
            match_length = 0 if state == ROOT else match_length + 1
            yield state, match_length
