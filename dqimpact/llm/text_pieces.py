"""Cut texts where byte-level and word-piece tokenizers never join characters.

Both kinds of tokenizer start a new token at a space that is followed by a character other than
white space. The stretches between such places can be tokenized apart, and since most of them repeat
throughout a corpus, each worker tokenizes a stretch once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

_BREAK = re.compile(r"(?= \S)")
_LOOSE = re.compile(r" (?:\s|\Z)")

MAX_REMEMBERED = 600_000
MAX_REMEMBERED_CHARS = 8_000_000
CHARS_AT_ONCE = 2_000_000


class PieceTokens:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    ``encode_all`` gets distinct stretches of text and returns the ids of each as such bytes. At most
    ``MAX_REMEMBERED`` stretches with ``MAX_REMEMBERED_CHARS`` characters, beside those of the current batch,
    are kept in memory. A task that is done should ``forget`` them, for its process may serve other tasks.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[bytes]]):
        self._encode_all = encode_all
        self.forget()

    def forget(self) -> None:
        self._after_space: dict[str, bytes] = {}
        self._other: dict[str, bytes] = {"": b""}
        self._chars = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Texts are cut a few at a time, to hold few stretches at once."""
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHARS_AT_ONCE or end == len(texts):
                found += self._encode_some(texts[start:end])
                start, size = end, 0
        return found

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        if len(self._after_space) + len(self._other) > MAX_REMEMBERED or self._chars > MAX_REMEMBERED_CHARS:
            self.forget()
        plain, loose = [], {}
        for n, text in enumerate(texts):
            if _LOOSE.search(text):
                loose[n] = _BREAK.split(text)
                plain.append(None)
            else:
                plain.append(text.split(" "))
        spaced = {w for words in plain if words for w in words[1:]} - self._after_space.keys()
        first = {words[0] for words in plain if words}.union(*loose.values()) - self._other.keys()
        new = [*spaced], [*first]
        self._chars += sum(map(len, new[0])) + sum(map(len, new[1]))
        ids = iter(self._encode_all([" " + w for w in new[0]] + new[1]))
        self._after_space.update(zip(new[0], ids))
        self._other.update(zip(new[1], ids))
        after, other = self._after_space.__getitem__, self._other.__getitem__
        return [
            b"".join(map(other, loose[n])) if words is None else other(words[0]) + b"".join(map(after, words[1:]))
            for n, words in enumerate(plain)
        ]
