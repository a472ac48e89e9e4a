"""Byte-level BPE over a whole corpus, each distinct word encoded once.

Documents are cut into blocks of pre-tokens. The blocks' distinct words are
exploded with their positions and shuffled by word, so that every word of the
corpus is encoded in one place; the ids go back to the words' blocks, where the
documents are put together by position. Decoding looks ids up in the table of
the tokens' bytes, whose size the vocabulary fixes.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import extended, on_workers, small_batches, table
from ordertide.llm.pieces import PATTERN, cut_block, spread

BLOCK_BYTES = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first, compressed."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _blocks(documents: DataFrame, fill, schema: str) -> DataFrame:
    """Cut documents into blocks; ``fill`` makes the columns behind ``block`` and ``mark`` from a block's rows,
    distinct words (frequent ones first) and the number of each word in order.

    ``mark`` tells whether two readings of the documents gave a block the same words.
    """
    def blocks(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() << 32
        for n, batch in enumerate(small_batches(batches, most=BLOCK_BYTES)):
            words, codes, counts = cut_block(batch.column("text"))
            often = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")  # small numbers for frequent words
            number = np.empty(len(words), np.uint32)
            number[often] = np.arange(len(words), dtype=np.uint32)
            words = [words[i] for i in often]
            columns = fill(batch, words, number[codes], counts)
            columns = {"block": pa.array([part + n]), "mark": pa.array([zlib.crc32("\n".join(words).encode())], pa.int64())} | columns
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(blocks, f"block long, mark long, {schema}")


def block_words(documents: DataFrame) -> DataFrame:
    """Every distinct ``word`` of each block with its ``position`` among them."""
    lists = _blocks(documents, lambda batch, words, codes, counts: {"words": pa.array([words], pa.list_(pa.string()))}, "words array<string>")
    return lists.select("block", "mark", F.posexplode("words").alias("position", "word"))


def block_orders(documents: DataFrame) -> DataFrame:
    """Each block's document ids, words per document, and word positions in the order of the texts."""
    longs = pa.list_(pa.int64())
    return _blocks(documents, lambda batch, words, codes, counts: {
        "doc_ids": pa.array([batch.column("doc_id").to_pylist()], longs), "counts": pa.array([counts.tolist()], longs),
        "n_words": pa.array([len(words)], pa.int64()), "codes": pa.array([_squeezed(codes)], pa.binary())},
        "doc_ids array<long>, counts array<long>, n_words long, codes binary")


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Ids of the words of every block; ``words`` has ``block``, ``mark``, ``position`` and ``word``.

    The rows are grouped by word, which is encoded when it first comes up, and
    leave in small packets per block.
    """
    vocabulary = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        import tiktoken

        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        last, last_ids = None, []
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            ids = [last_ids if w == last else encoding.encode_ordinary(w) for w in distinct]
            if distinct:
                last, last_ids = distinct[-1], ids[-1]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
            block, mark = batch.column("block").to_numpy(), batch.column("mark").to_numpy()
            order = np.argsort(block, kind="stable")
            codes, position = coded.indices.to_numpy()[order], batch.column("position").to_numpy()[order]
            names, first = np.unique(block[order], return_index=True)
            out = []
            for name, a, b in zip(names, first, [*first[1:], len(order)]):
                out.append({"block": int(name), "mark": int(mark[order[a]]), "positions": _squeezed(position[a:b]), "lengths": _squeezed(lengths[codes[a:b]]), "ids": _squeezed(spread(flat, lengths, codes[a:b]))})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    grouped = words.repartition("word").sortWithinPartitions("word")
    return grouped.mapInArrow(encode, "block long, mark long, positions binary, lengths binary, ids binary")


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, as the vocabulary's own library encodes the whole text.

    Null and empty texts have no ids. Repeated rows each give a row; columns
    other than ``doc_id`` and ``text`` are left behind. The documents are read
    twice, which must give the same rows in the same order, as tables do; the
    job stops with an error where it doesn't.
    """
    on_workers(documents.sparkSession)

    def assemble(left: pa.Table, right: pa.Table):
        parts = [[_numbers(x) for x in right[c].to_pylist()] for c in ("positions", "lengths", "ids")]
        positions, sizes, flat = (np.concatenate(p) if p else np.zeros(0, np.uint32) for p in parts)
        row = left.to_pylist()[0] if left.num_rows else {"n_words": -1}
        if row["n_words"] != len(positions):
            raise ValueError("the documents changed between two readings; write them to a table first")
        place = np.empty(len(positions), np.int32)
        place[positions] = np.arange(len(positions), dtype=np.int32)
        words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat.astype(np.int32)))
        texts = words.take(pa.array(place[_numbers(row["codes"])]))
        ends = np.concatenate([[0], np.cumsum(np.array(row["counts"], np.int64))])
        every = pa.ListArray.from_arrays(pa.array(texts.offsets.to_numpy()[ends]), texts.values)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": every})

    encoded = encode_words(block_words(documents), ranks)
    return (block_orders(documents).groupBy("block", "mark").cogroup(encoded.groupBy("block", "mark"))
            .applyInArrow(assemble, "doc_id long, ids array<int>"))


def _bytes_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decoded(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of ids."""
    flat = tokens.take(ids.flatten())
    inner = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    offsets = ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(inner[offsets])), flat.buffers()[2]])


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for; null ids stay null."""
    on_workers(encoded.sparkSession)
    tokens = encoded.sparkSession.sparkContext.broadcast(ranks)
    present = encoded.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))

    def decode(batches):
        known = _bytes_table(tokens.value)
        for batch in small_batches(batches, "ids"):
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column("ids"), known).cast(pa.binary())], [*batch.schema.names, "decoded"])

    return present.mapInArrow(decode, extended(present.schema, "decoded binary"))


def document_digests(decoded: DataFrame) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded bytes."""
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return document_digests(decode_documents(encode_documents(table(spark, data_dir, "documents"), ranks), ranks))
