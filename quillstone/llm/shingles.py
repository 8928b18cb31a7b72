"""Word shingles of many texts at once, as arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
#: Texts are hashed together in groups of about this many bytes.
GROUP_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of ``data``; with ``fold``, A-Z are read as a-z."""
    raw = np.frombuffer(data.translate(_LOWER) if fold else data, dtype=np.uint8)
    space = np.concatenate([[True], _SPACE[raw], [True]])
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = turns[::2], turns[1::2]
    # A polynomial over the bytes, from running sums; dividing by the power at the start
    # (a product with the inverse, modulo 2^64) makes it independent of the place.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * _powers(int(_ODD), len(raw)))])
    back = _powers(pow(int(_ODD), -1, 1 << 64), len(raw) + 1)
    return starts, _mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _group(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    starts, words = word_hashes(b"\n".join(texts))
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, borders)
    joined = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS):
        joined = joined * _ODD + words[k:len(words) - WORDS + 1 + k]
    joined = _mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            yield np.unique(joined[a:b - WORDS + 1])
        elif b > a:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = short * _ODD + w
            yield _mix(np.array([short]))
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text of one to four words has one shingle, the whole sequence; one without words, or
    null, has none.
    """
    group, size = [], 0
    with np.errstate(over="ignore"):
        for text in texts:
            group.append(b"" if text is None else text.encode("utf-8", "replace"))
            size += len(group[-1])
            if size >= GROUP_BYTES:
                yield from _group(group)
                group, size = [], 0
        if group:
            yield from _group(group)
