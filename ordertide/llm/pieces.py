"""Cutting texts into repeated pieces that byte-level BPE encodes independently.

The split pattern of the supported vocabularies always ends a match where white
space follows a visible character and where a letter A-Z is followed by a
character that is none. Pieces between such places can be encoded alone, and a
batch of texts holds far fewer distinct pieces than pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE, _LETTER, _VISIBLE, _OTHER = np.zeros((4, 256), bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER[65:91] = _LETTER[97:123] = True
_VISIBLE[0x21:0x7F] = True
_OTHER[:128] = True
_OTHER[_LETTER] = False


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the pieces of all texts in order as indices into them, and the number per text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    before, after = data[:-1], data[1:]
    start = np.zeros(size + 1, bool)
    start[1:-1] = (_SPACE[after] & _VISIBLE[before]) | (_LETTER[before] & _OTHER[after])
    # Behind a character beyond ASCII: none of U+00C0 to U+07FF is white space.
    wide = np.flatnonzero(_SPACE[after] & (before >= 0x80))
    wide = wide[wide > 0]
    start[wide + 1] = (data[wide - 1] >= 0xC3) & (data[wide - 1] <= 0xDF)
    start[offsets] = True
    start[-1] = False
    at = np.flatnonzero(start)
    ends = np.append(at, size)
    pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64), np.diff(np.searchsorted(at, offsets))


def cut_block(texts: pa.Array, section: int = 2 << 20) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As :func:`cut` with 32-bit indices, but cut about ``section`` bytes at a time, which takes far less memory."""
    numbers: dict[str, int] = {}
    codes, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    rows = max(1, len(texts) * section // max(texts.nbytes, 1))
    for start in range(0, len(texts), rows):
        words, own, sizes = cut(texts.slice(start, rows))
        codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))[own])
        counts.append(sizes)
    return list(numbers), np.concatenate(codes), np.concatenate(counts)


def spread(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids of the pieces ``codes`` one after another; ``ids`` and ``lengths`` describe the distinct pieces."""
    first = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    return ids[np.repeat(first[codes] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def per_text(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``sizes`` over runs of ``counts`` elements, which may be empty."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
