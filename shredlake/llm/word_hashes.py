"""Word and word-shingle hashes of whole texts, computed over byte arrays.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A to Z are lower-cased, other letters are kept.  A text is hashed in segments
cut between words, so memory stays a small multiple of the segment or of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SEGMENT = 1 << 18
_SPACES = b"\t\n\x0b\x0c\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + _SPACES, bytes(range(97, 123)) + b" " * len(_SPACES))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


# A random 64-bit value per byte; spaces add nothing to a word.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[32] = 0


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _segment(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a folded segment."""
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (raw != 32).view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    size = SEGMENT
    while size < len(raw):
        size *= 2
    powers, inverse = _powers(size)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * powers[: len(raw)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * inverse[starts])


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of folded bytes of any length."""
    at, starts, hashes = 0, [], []
    while at < len(data):
        end = at + SEGMENT
        if end >= len(data):
            end = len(data)
        else:
            cut = data.rfind(b" ", at, end)
            if cut < 0:
                cut = data.find(b" ", end)
            end = cut + 1 if cut >= 0 else len(data)
        s, h = _segment(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def word_hashes(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; a null text has none."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size >= SEGMENT:
            yield from _grouped(group)
            group, size = [], 0
    if group:
        yield from _grouped(group)


def _grouped(group: list[bytes]) -> Iterator[np.ndarray]:
    starts, hashes = _words(b" ".join(group).translate(FOLD))
    ends = np.cumsum([len(t) + 1 for t in group])
    cuts = np.searchsorted(starts, ends)
    low = 0
    for high in cuts:
        yield hashes[low:high]
        low = high


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text with fewer words is one shingle, its whole sequence; one without words has none.
    """
    n = len(words)
    if n == 0:
        return words
    width = min(n, size)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total) + words[k : n - width + 1 + k]
    return np.unique(mix(total))
