"""Encoding of texts word by word, with the encodings of earlier words kept at hand."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

# Words kept in a worker's memory (about 200 bytes each), and the characters encoded at a time.
MOST_WORDS = 1_000_000
LONGEST_WORD = 64
GROUP_CHARS = 1_000_000


class WordTable:
    """Encodings by word; starts anew when it is full, so its memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = MOST_WORDS):
        self.encode, self.most, self.known = encode, most, {}

    def texts(self, texts: Iterable[list[str]]) -> list[bytes]:
        """The joined encodings of each list of words."""
        texts = list(texts)
        missing = list(set().union(*texts).difference(self.known))
        if len(self.known) + len(missing) > self.most:
            self.known.clear()
            missing = list(set().union(*texts))
        self.known.update(zip(missing, self.encode(missing), strict=True))
        get = self.known.__getitem__
        encoded = [b"".join(map(get, words)) for words in texts]
        for word in missing:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        return encoded


def groups(texts: list[str]) -> Iterator[slice]:
    """Slices of about GROUP_CHARS characters, one text at least."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARS:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
