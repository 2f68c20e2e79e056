"""A bounded memory of what was worked out for frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCache:
    """Values by word, worked out in batches and kept for the words used last.

    Two generations of at most ``size`` new words each are held: when the young
    one is full it becomes the old one, and words met again move back.  Memory
    stays bounded whatever the text, and the result never depends on it.
    """

    def __init__(self, compute: Callable[[list], Iterable], size: int = 500_000):
        self.compute, self.size = compute, size
        self.young: dict = {}
        self.old: dict = {}

    def values(self, words: list) -> Iterable:
        """The value of each word, in order."""
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young
        unseen = []
        for word in set(words).difference(self.young):
            if word in self.old:
                self.young[word] = self.old[word]
            else:
                unseen.append(word)
        self.young.update(zip(unseen, self.compute(unseen), strict=True))
        return map(self.young.__getitem__, words)
