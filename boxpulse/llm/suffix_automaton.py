"""A generalised suffix automaton over sequences of word codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Knows every run of words of the items added, and which items hold the marked ones.

    Marked runs ("windows") are the runs of ``window`` words of an item, or the whole item if it has fewer.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.marks: dict[int, dict[int, set]] = {}
        self.marked_suffix: list[int] = []

    @classmethod
    def of(cls, items: Iterable[tuple[object, Sequence[int]]], window: int) -> SuffixAutomaton:
        """The automaton of ``(name, words)`` items; items without words add nothing."""
        made, items = cls(window), [(name, words) for name, words in items if len(words)]
        for _, words in items:
            last = 0
            for word in words:
                last = made._extended(last, word)
        for name, words in items:
            made._mark(name, words)
        made.marked_suffix = [0] * len(made.link)
        for state in sorted(range(1, len(made.link)), key=made.length.__getitem__):
            above = made.link[state]
            made.marked_suffix[state] = above if above in made.marks else made.marked_suffix[above]
        return made

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _extended(self, last: int, word: int) -> int:
        """The state of the text at ``last`` with one more word."""
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The successor whose longest run is one word longer than that of ``state``, split off where it is missing."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _mark(self, name: object, words: Sequence[int]) -> None:
        size, state = min(self.window, len(words)), 0
        for place, word in enumerate(words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if place >= size:
                self.marks.setdefault(state, {}).setdefault(size, set()).add(name)

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """``(end, size, names)`` for every marked run in ``words``, where ``end`` is the place after its last word."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            at = state
            while at:
                for size, names in self.marks.get(at, {}).items():
                    if size <= matched:
                        yield end, size, names
                at = self.marked_suffix[at]
