"""Token ids in compact binary files that can be read from any position.

Files hold blocks of patched frame-of-reference numbers: each block stores its
minimum, the differences packed at a width that most of them fit, and a list of
the outliers' higher bits. A footer indexes the blocks' starts and the documents.

Layout: packed blocks, outliers, then the footer's arrays as an Arrow stream,
its size in 8 bytes, and the magic text.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections import OrderedDict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.common import on_workers, small_batches, stored, table, work_folder
from ordertide.llm.pieces import cut, per_text, spread

MAGIC = b"PFORTOK1"
BLOCK = 1024
FIT = 0.9  # share of a block's ids that its packed width must hold
END_ID = 0
CACHE = 300_000


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packed blocks of ``ids``; per block minimum, width and number of outliers; outliers' places and higher bits."""
    if not len(ids):
        none = np.zeros(0, np.uint32)
        return b"", none, none.astype(np.uint8), none.astype(np.uint16), none.astype(np.uint16), none
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1])).astype(np.uint32).reshape(-1, BLOCK)
    least = blocks.min(1)
    rest = blocks - least[:, None]
    needed = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    widths = np.partition(needed, int(FIT * (BLOCK - 1)), axis=1)[:, int(FIT * (BLOCK - 1))]
    packed = []
    for row, width in zip(rest, widths):
        low = row & np.uint32((1 << int(width)) - 1)
        bits = np.unpackbits(low.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=int(width), bitorder="little")
        packed.append(np.packbits(bits, bitorder="little").tobytes())
    high = rest >> widths[:, None].astype(np.uint32)
    block, place = np.nonzero(high)
    return b"".join(packed), least, widths, np.bincount(block, minlength=len(blocks)).astype(np.uint16), place.astype(np.uint16), high[block, place]


def unpack(data: bytes, least: np.ndarray, widths: np.ndarray, outliers: np.ndarray, places: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ids of whole blocks, as ``pack`` got them."""
    out = np.zeros((len(least), BLOCK), np.uint32)
    at, raw = 0, np.frombuffer(data, np.uint8)
    for row, width in zip(out, widths):
        size = int(width) * BLOCK // 8
        if width:
            bits = np.unpackbits(raw[at:at + size], bitorder="little").reshape(BLOCK, int(width))
            full = np.packbits(bits, axis=1, bitorder="little")
            for k in range(full.shape[1]):
                row |= full[:, k].astype(np.uint32) << np.uint32(8 * k)
        at += size
    block = np.repeat(np.arange(len(least)), outliers)
    out[block, places] |= high << widths[block].astype(np.uint32)
    return (out + least[:, None]).ravel()


class TokenFileWriter:
    """Appends documents' ids to one file; the ids are packed as soon as blocks are full."""

    def __init__(self, stream):
        self.stream, self.waiting, self.parts, self.docs = stream, np.zeros(0, np.uint32), [], []

    def add(self, doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n": pa.array(counts, pa.int64())}))
        ids = np.concatenate([self.waiting, ids.astype(np.uint32)])
        full = len(ids) // BLOCK * BLOCK
        self._pack(ids[:full])
        self.waiting = ids[full:]

    def _pack(self, ids: np.ndarray) -> None:
        data, *rest = pack(ids)
        self.stream.write(data)
        self.parts.append(rest)

    def close(self) -> None:
        self._pack(self.waiting)
        least, widths, outliers, places, high = (np.concatenate(x) for x in zip(*self.parts))
        docs = pa.concat_tables(self.docs).combine_chunks()
        starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * BLOCK // 8)])[:-1]
        footer = io.BytesIO()
        for columns in ({"start": starts, "least": least, "width": widths, "outliers": outliers}, {"place": places, "high": high}, docs):
            part = columns if isinstance(columns, pa.Table) else pa.table(columns)
            with pa.ipc.new_stream(footer, part.schema) as out:
                out.write_table(part)
        self.stream.write(footer.getvalue())
        self.stream.write(len(footer.getvalue()).to_bytes(8, "little") + MAGIC)
        self.stream.close()


class TokenFile:
    """Reads ids from any position of a file, touching only the blocks that hold them."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is no token file")
        length = int.from_bytes(tail[:8], "little")
        footer = io.BytesIO(self.file.read_at(length, size - 16 - length))
        blocks, outliers, self.docs = (pa.ipc.open_stream(footer).read_all() for _ in range(3))
        self.starts, self.least, self.widths, self.outliers = (c.to_numpy() for c in blocks.columns)
        self.places, self.high = (c.to_numpy() for c in outliers.columns)
        self.first_outlier = np.concatenate([[0], np.cumsum(self.outliers.astype(np.int64))])

    def ids(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.zeros(0, np.uint32)
        a, b = start // BLOCK, -(-stop // BLOCK)
        size = int(self.widths[a:b].astype(np.int64).sum()) * BLOCK // 8
        data = self.file.read_at(size, int(self.starts[a]))
        own = slice(self.first_outlier[a], self.first_outlier[b])
        return unpack(data, self.least[a:b], self.widths[a:b], self.outliers[a:b], self.places[own], self.high[own])[start - a * BLOCK:stop - a * BLOCK]


class PieceEncoder:
    """Encodes whole texts with a tokenizer file, each recent distinct piece once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: OrderedDict[str, tuple[int, ...]] = OrderedDict()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and their number per text."""
        pieces, codes, counts = cut(texts)
        missing = [p for p in pieces if p not in self.known]
        if len(self.known) + len(missing) > CACHE:
            self.known.clear()
            missing = pieces
        self.known.update(zip(missing, (tuple(e.ids) for e in self.tokenizer.encode_batch_fast(missing, add_special_tokens=False))))
        found = [self.known[p] for p in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        return spread(flat, lengths, codes), per_text(lengths[codes], counts)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids to files in ascending ``doc_id`` order.

    Returns one row per file: ``path``, its ``place`` in the order, and its
    number of documents and ids. ``end_id`` closes each document. A null text
    counts as empty; a null ``doc_id`` comes first; rows with equal ids keep
    no set order among themselves. An attempt that fails leaves a file that
    the returned table doesn't name. No documents give no files.
    """
    on_workers(documents.sparkSession)

    def write(batches):
        from pyspark import TaskContext

        writer, docs, total = None, 0, 0
        path = f"{folder}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        for batch in small_batches(batches, most=16 << 20):
            if not batch.num_rows:
                continue
            if writer is None:
                system, inner = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
                system.create_dir(os.path.dirname(inner), recursive=True)
                writer = TokenFileWriter(system.open_output_stream(inner))
            ids, counts = _encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            writer.add(batch.column("doc_id").to_pylist(), counts + 1, ids)
            docs, total = docs + batch.num_rows, total + len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "place": TaskContext.get().partitionId(), "n_docs": docs, "n_ids": total}])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, place long, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: ``start`` among all ids, number of ids and their little-endian CRC-32."""
    on_workers(files.sparkSession)
    before = F.sum("n_ids").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))  # one row per file

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = np.concatenate([[0], np.cumsum(file.docs["n"].to_numpy())])
                cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], 4 << 20)), len(ends) - 1))
                for a, b in pairwise(cuts):
                    ids = file.ids(int(ends[a]), int(ends[b])).astype("<u4")
                    own = ends[a:b + 1] - ends[a]
                    sums = [zlib.crc32(ids[x:y]) for x, y in pairwise(own)]
                    yield pa.RecordBatch.from_arrays(
                        [file.docs["doc_id"].slice(a, b - a).combine_chunks(), pa.array(ends[a:b] + row["before"]), pa.array(np.diff(own)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())  # a file holds what one task wrote; rows this small would otherwise all meet in one task
    return placed.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and read back each document's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, data_dir, "documents"), work_folder(spark, "token-ids"), tokenizer))
