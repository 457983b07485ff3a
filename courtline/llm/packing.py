"""Packing of tokenized documents into training sequences of a fixed length.

Only the count of pieces of each length decides the layout, so the packing is planned once
for the whole corpus on a table of at most ``capacity`` rows, and every piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import in_small_batches, stored
from courtline.llm.vocabulary import default_ranks_file, load_encoding
from courtline.operators.common import small_side


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    The text ``<|endoftext|>`` is one token, as in the vocabulary's own tokenizer.
    Only a document longer than a sequence is cut, and only its first piece can be shorter than
    one. Returns a row for each piece: the document's id, ``piece`` (from 0), ``start`` (the ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` there. ``ranks_file`` is a byte-level vocabulary in rank form, at a path that all
    executors can read; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    ranks_file = ranks_file or default_ranks_file()
    pieces = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = pieces.schema["id"].dataType.simpleString()
    pieces = stored(pieces.mapInArrow(
        _tokenizer(ranks_file, capacity, end_id),
        f"id {id_type}, piece int, start long, length int, ids binary, task int, nth long"), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_sequences(lengths, capacity),
        "length int, first long, n long, copies long, first_sequence long, first_offset long")
    place = F.col("rank") - F.col("first")
    return pieces.join(small_side(before), ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth")).join(
        F.broadcast(runs), (pieces["length"] == runs["length"]) & F.expr("rank >= first and rank < first + n")).select(
        F.col("id").alias(id_col), "piece", "start", pieces["length"].cast("long").alias("length"), "ids",
        (F.col("first_sequence") + F.floor(place / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("copies") * pieces["length"]).alias("offset"))


def _tokenizer(ranks_file: str, capacity: int, end_id: int) -> Callable:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, piece, start, ids = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    tokens = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)] \
                        if len(tokens) > capacity else [0, len(tokens)]
                    for n, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append(row)
                        piece.append(n)
                        start.append(low)
                        ids.append(tokens[low:high].tobytes())
                length = np.array([len(x) // 4 for x in ids], np.int32)
                nth = _nth_of_its_kind(length, seen)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length), pa.array(ids, pa.binary()),
                     pa.array(np.full(len(rows), task, np.int32)), pa.array(nth)],
                    names=["id", "piece", "start", "length", "ids", "task", "nth"])
    return tokenize


def _nth_of_its_kind(kinds: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones came before it, counting on in ``seen``."""
    order = np.argsort(kinds, kind="stable")
    ordered = kinds[order]
    nth = np.empty(len(kinds), np.int64)
    nth[order] = np.arange(len(kinds)) - np.searchsorted(ordered, ordered) + seen[ordered]
    np.add.at(seen, kinds, 1)
    return nth


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Fill sequences from the count of pieces of each length.

    Pieces above a third of the capacity fit at most two to a sequence: from the longest on,
    each is paired with the longest other one that fits. Shorter pieces then go, from the
    longest on, into the tightest gap that holds them, or into new sequences.

    Returns runs ``(length, first, n, copies, sequence, offset)``: of the pieces of a length,
    ``n`` from number ``first`` on go to sequences from ``sequence`` on, ``copies`` to each,
    from ``offset`` on.
    """
    left, placed = dict(lengths), dict.fromkeys(lengths, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def put(length: int, copies: int, sequence: int, sequences: int, gap: int) -> int:
        runs.append((length, placed[length], copies * sequences, copies, sequence, capacity - gap))
        placed[length] += copies * sequences
        left[length] -= copies * sequences
        return gap - copies * length

    large = sorted((x for x in lengths if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x + length <= capacity and left[x] > (x == length)), None)
            if partner == length:
                sequences = left[length] // 2
                gap = put(length, 2, opened, sequences, capacity)
            else:
                sequences = min(left[length], left[partner]) if partner else left[length]
                gap = put(length, 1, opened, sequences, capacity)
                if partner:
                    gap = put(partner, 1, opened, sequences, gap)
            gaps.setdefault(gap, []).append((opened, sequences))
            opened += sequences
    for length in sorted((x for x in lengths if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, bins in gaps.items() if g >= length and bins), default=capacity)
            copies = min(gap // length, left[length])
            if gaps.get(gap):
                sequence, free = gaps[gap].pop()
            else:
                sequence, free = opened, left[length] // copies
                opened += free
            used = min(free, left[length] // copies)
            if used < free:
                gaps[gap].append((sequence + used, free - used))
            gaps.setdefault(put(length, copies, sequence, used, gap), []).append((sequence, used))
    return runs
