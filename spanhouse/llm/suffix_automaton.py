"""A word-level suffix automaton over passages with integer ids (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

# A position packs the passage id into the high bits and the word offset into this many low bits.
_OFFSET_BITS = 32


class SuffixAutomaton:
    """Indexes every word-level substring of the passages and where its first occurrence ends.

    Passages must be sorted by ascending id.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_ends = [-1]
        last = 0
        for passage_id, words in passages:
            # The None sentinel equals no word, so matches cannot cross passage boundaries.
            for position, word in enumerate([*words, None], passage_id << _OFFSET_BITS):
                last = self._extend(last, word, position)

    def matching_statistics(
        self, passage_id: int, words: Sequence[Hashable]
    ) -> Iterator[int]:
        """Yield the length of the longest substring ending at each word that also ends earlier.

        "Earlier" means in a passage with a smaller id, or at a lower offset in the same passage.
        """
        transitions = self._moves
        first_ends = self._first_ends
        state = match_length = 0
        for position, word in enumerate(words, passage_id << _OFFSET_BITS):
            while True:
                target = transitions[state].get(word)
                if target and first_ends[target] < position:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = self._links[state]
                match_length = self._lengths[state]
            yield match_length

    def _extend(self, last: int, word: Hashable, position: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, lengths[last] + 1, position)
        state = last
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return new_state
        first_end = self._first_ends[target]
        clone = self._add_state(
            transitions[target].copy(), links[target], lengths[state] + 1, first_end
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        links[target] = links[new_state] = clone
        return new_state

    def _add_state(
        self, transitions: dict, link: int, length: int, first_end: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        self._first_ends.append(first_end)
        return len(self._moves) - 1
