"""Word shingles of texts as 64-bit hashes, computed over whole texts with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about so many bytes, cut between words.
SLICE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
#: A random value for each byte; A to Z share those of a to z.
BYTE_VALUE = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
#: ASCII white space ends words: space, tab, line feed, vertical tab, form feed, carriage return.
IN_WORD = np.ones(256, bool)
IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


def slices(text: bytes, in_word: np.ndarray) -> Iterator[bytes]:
    """The text in pieces of about SLICE_BYTES, cut between words."""
    start = 0
    while start < len(text):
        end = min(len(text), start + SLICE_BYTES)
        while end < len(text) and in_word[text[end]]:
            end += 1
        yield text[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, equal for words that differ only in the case of A to Z."""
    if len(text) <= SLICE_BYTES:
        return _word_hashes(text)
    return np.concatenate([_word_hashes(piece) for piece in slices(text, IN_WORD)])


def _word_hashes(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    inside = IN_WORD[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    return _mixed(np.add.reduceat(BYTE_VALUE[raw[inside]] * powers[place], first))


#: ASCII characters other than letters and digits end words that are taken without punctuation.
IN_LETTER_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def letter_word_features(text: bytes, starts: tuple[int, ...] = (4, 5, 6)) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's words, without punctuation, and of their first bytes."""
    found = []
    for piece in slices(text, IN_LETTER_WORD):
        part = np.frombuffer(piece, np.uint8)
        inside = IN_LETTER_WORD[part]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        if not len(lengths):
            continue
        first = np.cumsum(lengths) - lengths
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        terms = BYTE_VALUE[part[inside]] * powers[np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)]
        found.append(_mixed(np.add.reduceat(terms, first)))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(terms)])
        for size in starts:
            at = first[lengths >= size]
            found.append(_mixed(sums[at + size] - sums[at] + np.uint64(size)))
    return np.unique((np.concatenate(found) >> np.uint64(32)).astype(np.uint32)) if found else np.empty(0, np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles; a text of fewer words is one shingle, one without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles * _STEP + hashes[i:i + count])
    return np.unique(shingles)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(_mixed(np.add.reduce(_mixed(shingles ^ _STEP), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
