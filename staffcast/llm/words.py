"""Vectorised word hashing for jobs that compare whole texts.

Words are hashed to 64 bits straight from the UTF-8 bytes of a text, so a text of
any length costs a few passes over its bytes and no Python object per word.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
#: Lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but space and the control characters 9 to 13 belongs to a word.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII letters and digits, and every byte of a non-ASCII character, belong to a word.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole 64-bit range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None, member: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of ``text``, in order; A-Z count as a-z.

    A word is a longest run of bytes for which ``member`` holds. Null and empty
    texts have no words.
    """
    data = ASCII_LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = np.concatenate(([False], member[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    lengths = ends - starts
    at = np.flatnonzero(inside[1:-1])
    place = at - np.repeat(starts, lengths)
    letters = mix((place * 256 + data[at] + 1).astype(np.uint64))
    return mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths)), starts, ends


def word_hashes(text: str | None, member: np.ndarray = NOT_SPACE) -> np.ndarray:
    """The hashes alone of ``words``."""
    return words(text, member)[0]


def ngrams(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash, for every position i, the words at i + offset together, in that order.

    ``(0, 1)`` gives bigrams, ``(0, 2)`` skip-grams that leave out one word.
    """
    n = len(hashes) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, len(offsets) * 1000 + offsets[-1], np.uint64)
    for offset in offsets:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + n])
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of ``text`` as sorted 64-bit hashes.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    width = min(size, len(hashes))
    return np.unique(ngrams(hashes, tuple(range(width)))) if width else hashes
