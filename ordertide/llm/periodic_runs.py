"""Runs of words that repeat with a fixed period, such as a phrase said ten times in a row.

Blocks of words are convolved with the words behind them, one power of two of
periods at a time: an exact number-theoretic transform gives the sum of squared
differences at every distance, and a sum of zero says that the block occurs
there again. Blocks that agree on a distance seed a run, which is then extended
word by word.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.common import on_workers, small_batches

LEAST_WORDS, LEAST_PERIODS = 6, 4
PRIME, GENERATOR = 469762049, 3  # 7 * 2**26 + 1, so transforms of up to 2**26 words exist
CHUNK = 1 << 16  # numbers transformed at once, so that they stay in the processor's cache
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_P = np.uint64(PRIME)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; far quicker than the remainder operator."""
    return x - x // _P * _P


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    out = np.ones(1, np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(out) < half:
        out = np.concatenate([out, _reduced(out * np.uint64(pow(step, len(out), PRIME)))])
    return out


@cache
def _swapped(size: int) -> np.ndarray:
    """0 to ``size`` - 1 with the bits of each number in reverse order."""
    out = np.zeros(1, np.int64)
    while len(out) < size:
        out = np.concatenate([2 * out, 2 * out + 1])
    return out


def transformed(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row modulo the prime; the inverse leaves out the division by the length."""
    count, size = rows.shape
    out, half = rows[:, _swapped(size)], 1
    while half < size:
        pairs = out.reshape(count, -1, 2, half)
        odd = _reduced(pairs[:, :, 1] * _roots(half, inverse))
        out = np.stack([pairs[:, :, 0] + odd, pairs[:, :, 0] + (_P - odd)], 2)  # grows by one prime a step, far below 64 bits
        half *= 2
    return _reduced(out.reshape(count, size))


def repeated_blocks(codes: np.ndarray, block: int):
    """Per chunk, blocks of ``codes`` and the distances from ``block`` to ``2 * block - 1`` at which they occur again.

    Every true occurrence is found; about one in a billion found is none.
    """
    count = -(-len(codes) // block)
    unique = np.arange(codes.max(initial=0) + 1, codes.max(initial=0) + 1 + (count + 3) * block - len(codes))
    x = np.concatenate([codes, unique]).astype(np.uint64)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduced(x * x))])
    sums = _reduced(squares[block:] - squares[:-block])  # of each stretch of one block's length
    rows, behind = x.reshape(-1, block), sums[block:-1].reshape(-1, block)
    step = max(1, CHUNK // (2 * block))

    def spectrum(start: int, end: int) -> np.ndarray:
        padded = np.zeros((max(end - start, 0), 2 * block), np.uint64)
        padded[:, :block] = rows[start:end]
        return transformed(padded)

    spectra = spectrum(0, 2)
    for start in range(0, count, step):
        end = min(start + step, count)
        spectra = np.concatenate([spectra[-2:], spectrum(start + 2, end + 2)])
        own, near, far = spectra[:-2], spectra[1:-1], spectra[2:]
        window = near + far
        window[:, 1::2] = near[:, 1::2] + (_P - far[:, 1::2])  # moving a block by half the length turns these signs
        mirrored = np.concatenate([own[:, :1], own[:, :0:-1]], 1)
        products = transformed(_reduced(mirrored * window), inverse=True)[:, :block]
        both = _reduced((sums[start * block:end * block:block, None] + behind[start:end]) * np.uint64(2 * block))
        at, distance = np.nonzero(both == _reduced(products * np.uint64(2)))
        yield at + start, distance + block


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class _Known:
    """Runs found so far, to leave out multiples of their periods."""

    def __init__(self, runs: np.ndarray):
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        self.starts = runs[:, 0]
        self.reach = np.concatenate([[-1], np.maximum.accumulate(runs[:, 0] + runs[:, 1])]) if len(runs) else np.array([-1])

    def hold(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.reach[np.searchsorted(self.starts, start, "right")] >= end


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of each run in texts given as whole numbers from 0, one per word.

    ``codes`` holds the texts one after another, each followed by a number that
    occurs nowhere else; ``sizes`` are their numbers of words. A run is
    ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words long or longer, and no
    neighbouring word continues it.
    """
    found, block = np.zeros((0, 3), np.int64), 1
    while len(sizes) and 4 * block <= sizes.max():
        places = np.flatnonzero(np.repeat(sizes >= max(LEAST_WORDS, LEAST_PERIODS * block), sizes + 1))
        x, known = codes[places], _Known(found)
        seeds = []
        for at, distance in repeated_blocks(x, block) if len(x) else ():
            inside = (at + 1) * block + distance <= len(x)
            at, distance = at[inside], distance[inside]
            new = ~known.hold(places[at * block], places[(at + 1) * block + distance - 1] + 1)
            seeds.append((at[new], distance[new]))
        if seeds:
            found = np.concatenate([found, _extended(x, places, *map(np.concatenate, zip(*seeds)), block, known)])
        block *= 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _extended(x: np.ndarray, places: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int, known: _Known) -> np.ndarray:
    """Runs around neighbouring blocks that occur again at the same distance."""
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(at) != 1)])) if len(at) else np.zeros(0, np.int64)
    blocks, period = np.diff(np.append(first, len(at))), distance[first]
    same = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period  # words that equal the one a period later
    enough = blocks >= (same + 1) // block - 1
    start, blocks, period = at[first][enough] * block, blocks[enough], period[enough]
    low = np.maximum(start - block, 0)
    high = np.minimum(start + (blocks + 1) * block, len(x) - period)
    lengths = high - low + 1  # one word more, which ends the last run
    position, owner = _ranges(low, lengths), np.repeat(np.arange(len(low)), lengths)
    equal = position < high[owner]
    equal[equal] = x[position[equal]] == x[position[equal] + period[owner[equal]]]
    edge = np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8))
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    owner = owner[a]
    begin, length, period = position[a], b - a + period[owner], period[owner]
    core = (begin < start[owner] + blocks[owner] * block) & (begin + b - a > start[owner])
    runs = np.stack([places[begin], length, period], 1)[core & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))]
    return np.unique(runs[~known.hold(runs[:, 0], runs[:, 0] + runs[:, 1])], axis=0)


def _described(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Per text its number of words and of runs, the runs of all texts, and the texts without repetition."""
    lines = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"\n".join([*lines, b""]), np.uint8)
    ends_of_text = np.cumsum([len(line) + 1 for line in lines], dtype=np.int64)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    last = np.searchsorted(starts, ends_of_text)
    sizes = np.diff(np.concatenate([[0], last]))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~space])]).dictionary_encode()
    codes = np.empty(len(starts) + len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    codes[np.arange(len(starts)) + owner] = words.indices.to_numpy()
    codes[last + np.arange(len(sizes))] = len(words.dictionary) + np.arange(len(sizes))
    runs = find_runs(codes, sizes)
    texts_before = np.searchsorted(last + np.arange(len(sizes)), runs[:, 0])
    runs[:, 0] -= texts_before  # now counted in words of all texts
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    runs[:, 0] -= (last - sizes)[texts_before]
    # Kept words with the character behind each, which becomes a space unless the word ends its text.
    final = np.diff(np.append(owner[kept], -1)) != 0
    lengths = ends[kept] - starts[kept] + ~final
    out = data[_ranges(starts[kept], lengths)]
    out[np.cumsum(lengths)[~final] - 1] = 32
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], lengths, len(sizes)).astype(np.int64))])
    text = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(out))
    return sizes, np.bincount(texts_before, minlength=len(sizes)), runs, text.cast(pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its ``doc_id``, number of words, ``runs`` and ``collapsed`` text.

    Words end at space and the characters 9 to 13. ``runs`` are sorted by
    ``start`` (a word number from 0) and ``period``. The collapsed text keeps
    the first period of each run and has one space between words. Null and
    empty texts have no words, no runs and an empty collapsed text. Repeated
    rows each give a row; columns other than ``doc_id`` and ``text`` are left behind.
    """
    on_workers(documents.sparkSession)
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches):
        for batch in small_batches(batches, most=2 << 20):
            sizes, counts, runs, text = _described(batch.column("text"))
            fields = [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)]
            every = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(kind)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), every, text], ["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run (the first of equal ones), and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # The least of the negated lengths, then starts, then periods.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    found = periodic_runs(documents).withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
