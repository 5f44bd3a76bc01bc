"""Word shingles of a text as 64-bit hashes.

A-Z is lower-cased and words are runs of anything but ASCII white space.
A set of shingles is a sorted array of distinct hashes; a text with fewer words
than a shingle has its whole word sequence as its only shingle, and a text
without words (or null) has the empty set.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 18
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_POWER, _INVERSE = _powers(_STEP, _BLOCK), _powers(_BACK, _BLOCK)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def substring_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each start and end; equal bytes have equal hashes."""
    power, inverse = _POWER, _INVERSE
    if len(codes) > _BLOCK:
        power, inverse = _powers(_STEP, len(codes)), _powers(_BACK, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * power[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _blocks(data: bytes):
    """Pieces of ``data`` of bounded length, cut at white space; a longer word is a piece."""
    start = 0
    while len(data) - start > _BLOCK:
        end = max(data.rfind(space, start, start + _BLOCK) for space in (b" ", b"\n")) + 1
        if not end:
            after = [at for space in b" \t\n\r\x0b\f" if (at := data.find(space, start)) >= 0]
            end = min(after, default=len(data) - 1) + 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of ``text``, in order."""
    found = []
    for part in _blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        codes = np.frombuffer(part, np.uint8)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = ~_SPACE[codes]
        turns = np.flatnonzero(np.diff(inside))
        starts, ends = turns[::2], turns[1::2]
        if len(starts):
            found.append(substring_hashes(codes, starts, ends))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of ``text``, as sorted hashes."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(total))
