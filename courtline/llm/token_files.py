"""Token ids of a corpus in compact binary files, in the order of the documents.

Each id is replaced by its rank by frequency and stored in as few whole bytes as the rank needs,
so that the 256 most frequent ids take one byte. How many bytes each takes stands apart, in control
bytes of four two-bit lengths each; a reader finds all ids of a document at once, by table lookup.

A folder has two Parquet tables. ``documents`` has a row for each document, with ``control`` and
``data`` bytes, and the ids before it in its file; its files are in ascending order of documents.
``ranks`` has one row, the ids by rank. Spark commits the files, so a lost task leaves none behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import in_small_batches, stored
from courtline.llm.vocabulary import default_ranks_file, load_encoding

#: For each control byte, the lengths in bytes of its four ids.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def write_token_files(docs: DataFrame, path: str, ranks_file: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write them to a new folder ``path`` by ascending id.

    A null or empty text is ``end_id`` alone. The text ``<|endoftext|>`` is one token, as in the
    vocabulary's own tokenizer. Rows without an id come first; rows that share an id are all
    written, in an order that depends on their texts alone. Other columns are ignored. Without
    documents the tables are empty. For ``ranks_file`` see :func:`courtline.llm.packing.pack_documents`.
    """
    ranks_file = ranks_file or default_ranks_file()
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    tokens = stored(texts.mapInArrow(_tokenizer(ranks_file, end_id), f"id {id_type}, tie long, n long, ids binary"), "tokens")
    # One row for each id of the vocabulary that occurs.
    counts = tokens.select("n", "ids").mapInArrow(_count_ids, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    by_rank = np.array([r.token for r in counts.orderBy(F.desc("n"), "token").collect()], "<u4")
    tokens.sparkSession.createDataFrame([(bytearray(by_rank.tobytes()),)], "ids binary").coalesce(1).write.parquet(f"{path}/ranks")
    tokens.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "n", "ids").mapInArrow(
        _encoder(by_rank), f"file int, before long, id {id_type}, n_tokens long, control binary, data binary",
    ).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """All documents of a folder: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = in_small_batches(spark.read.parquet(f"{path}/documents"))
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first().ids, "<u4")
    totals = files.groupBy("file").agg(F.max(F.col("before") + F.col("n_tokens")).alias("held"))
    # One row for each file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))
    id_type = files.schema["id"].dataType.simpleString()
    return files.join(F.broadcast(starts), "file").select(
        "id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "control", "data").mapInArrow(
        _decoder(by_rank), f"id {id_type}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def _tokenizer(ranks_file: str, end_id: int) -> Callable:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        narrowest = np.min_scalar_type(max(encoding.max_token_value, end_id))
        for batch in batches:
            ids = [np.array([*encoding.encode(text or "", allowed_special="all"), end_id], narrowest)
                   for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(map(len, ids), pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], ["id", "tie", "n", "ids"])
    return tokenize


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each document, from as many bytes each as the vocabulary needs."""
    held = (x.as_buffer() for x in batch.column("ids"))
    return [np.frombuffer(x, f"u{x.size // n}") for x, n in zip(held, batch.column("n").to_pylist())]


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for ids in _ids(batch):
            counts = np.bincount(ids, minlength=len(seen))
            counts[:len(seen)] += seen
            seen = counts
    tokens = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(seen[tokens])], ["token", "n"])


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    held = np.arange(4) < lengths[:, None]
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = lengths - 1
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return control.sum(1, dtype=np.uint8).tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[held].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`encode_ranks` turned into ``control`` and ``data``."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    held = np.arange(4) < lengths[:, None]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[held] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").reshape(-1)


def _encoder(by_rank: np.ndarray) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
        rank_of[by_rank] = np.arange(len(by_rank))
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, sizes = _ids(batch), batch.column("n").to_numpy()
            control, data = zip(*(encode_ranks(rank_of[x]) for x in ids))
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), file, np.int32)), pa.array(ends - sizes), batch.column("id"), batch.column("n"),
                 pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                ["file", "before", "id", "n_tokens", "control", "data"])
            before = int(ends[-1])
    return encode


def _decoder(by_rank: np.ndarray) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("control", "data", "n_tokens")))
            ids = [by_rank[decode_ranks(*row)].tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("id", "start", "n_tokens")), pa.array(ids, pa.binary())],
                ["id", "start", "n_tokens", "ids"])
    return decode
