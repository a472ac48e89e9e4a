"""Hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
CHUNK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's information over all its 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = BYTE_HASHES.copy()
_FOLDED[65:91] = BYTE_HASHES[97:123]


def _computed_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_SHORT = {base: _computed_powers(base, 1 << 15) for base in (_BASE, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to ``n``; those for short texts are computed once."""
    return _SHORT[base][:n + 1] if n < len(_SHORT[base]) else _computed_powers(base, n)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the few of one text much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])]


def runs(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values))[:-1], dtype=np.uint64)])
    return mixed((total[width:] - total[:-width]) * _powers(_INVERSE, len(values) - width))


def runs_at(values: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The hashes of :func:`runs` for the runs of these ``widths`` at these ``starts`` only."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values))[:-1], dtype=np.uint64)])
    return mixed((total[starts + widths] - total[starts]) * _powers(_INVERSE, len(values))[starts])


def word_hashes(texts: list[str | bytes | None], lower: bool = False) -> Iterator[np.ndarray]:
    """Per text a hash of each word; words end at space and the characters 9 to 13.

    ``lower`` makes A-Z equal to a-z. Null has no words.
    """
    def hashed(parts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        space = _SPACE[data]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_FOLDED if lower else BYTE_HASHES)[data] * _powers(_BASE, len(data))[:-1], dtype=np.uint64)])
        words = mixed((total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts])
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
        return (words[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    waiting, size = [], 0
    for text in texts:
        waiting.append(text if isinstance(text, bytes) else (text or "").encode())
        size += len(waiting[-1])
        if size >= CHUNK:
            yield from hashed(waiting)
            waiting, size = [], 0
    if waiting:
        yield from hashed(waiting)
