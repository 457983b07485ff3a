"""Groups of near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function orders the word shingles of all documents; a document's sketch is its
smallest values. Documents that retain the same rare value meet in that value's inverted list,
where the union of two sketches estimates their similarity. The likely pairs form families, and
inside each family full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.tables import in_small_batches, list_column, stored, whole_groups
from courtline.llm.words import SPACED_WORDS, mapped_texts, mix, shingle_set, word_hashes
from courtline.operators.common import small_side

#: Values kept of each document, and how many of the smallest of them can enter inverted lists.
SKETCH_SIZE, INDEXED_SIZE = 64, 32
#: Chance that one pair at the similarity limit is missed by the lists, or by the estimate.
MISS_CHANCE = 1e-6
#: A comparison takes at most two blocks: of about so many members, and of so many shingles.
LIST_BLOCK, SHINGLE_BLOCK = 1024, 1 << 18


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``min_percent`` or more.

    Words are runs of non-white-space, A-Z in lower case; a text shorter than a shingle is one
    shingle. Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct) and
    ``component_id``, the smallest id reachable over links. A null text or one without words
    has 0 shingles and only itself. Ids are integers; rows that repeat an id are one document,
    and a row without an id belongs to the group of an equal text that has one.
    Other columns of ``docs`` are ignored.
    """
    docs = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(docs.mapInArrow(_signer(shingle_words),
                                    "id long, n long, key1 long, key2 long, sketch array<long>"), "sketches")
    # Equal sets are linked at once; one document with an id stands for each set from here on.
    sets = stored(signed.where("n > 0 and id is not null").groupBy("key1", "key2").agg(
        F.min(F.struct("id", "n", "sketch")).alias("s")).select("key1", "key2", "s.*"), "sets")
    likely = connected_components(_likely_links(sets, min_percent))
    groups = connected_components(_exact_links(docs, sets, likely, shingle_words, min_percent))
    named = sets.select("key1", "key2", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key1", "key2", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n", "key1", "key2").join(named, ["key1", "key2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def _least_successes(trials: int, percent: int) -> int:
    """So many of ``trials`` succeed, each with the chance given, but for ``MISS_CHANCE``."""
    p, below = percent / 100, 0.0
    for successes in range(trials + 1):
        below += comb(trials, successes) * p ** successes * (1 - p) ** (trials - successes)
        if below > MISS_CHANCE:
            return successes
    return trials


def _signer(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(text), shingle_words)
                    for text in mapped_texts(batch.column("text"), SPACED_WORDS)]
            empty = np.array([not len(s) for s in sets], bool)
            keys = [pa.array(np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64), mask=empty)
                    for f in (mix, lambda s: mix(s ^ np.uint64(len(s) + 1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *keys,
                 pa.array([s[:SKETCH_SIZE].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["id", "n", "key1", "key2", "sketch"])
    return sign


def _likely_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between documents that meet in a list and whose sketches are similar enough.

    Two similar documents have most retained values in common, so they also share one of their
    rarest: a document enters only as many lists, from its rarest value on, as that needs.
    Values that many documents hold then fill lists only for documents made mostly of them.
    """
    indexed = INDEXED_SIZE - _least_successes(INDEXED_SIZE, min_percent) + 1
    held = sets.select("id", F.least(F.size("sketch"), F.lit(INDEXED_SIZE)).alias("of"),
                       F.explode(F.slice("sketch", 1, INDEXED_SIZE)).alias("value"))
    shared = held.join(held.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1"), "value")
    own = Window.partitionBy("id")
    entries = shared.select(
        "id", "value", F.row_number().over(own.orderBy("holders", "value")).alias("place"),
        (F.col("of") - F.count("*").over(own)).alias("unshared"),
    ).where(F.col("place") <= indexed - F.col("unshared")).select("id", "value")
    lists = entries.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    cells = _in_block_pairs(entries.join(lists, "value"), F.ceil(F.col("members") / LIST_BLOCK), ["value"])
    cells = cells.join(sets.select("id", "sketch"), "id").repartition("value", "block1", "block2")
    least = _least_successes(SKETCH_SIZE, min_percent) / SKETCH_SIZE
    return cells.sortWithinPartitions("value", "block1", "block2").mapInArrow(
        _linker(["value", "block1", "block2"], "sketch", _sketch_similarity, least), "a long, b long").distinct()


def _exact_links(docs: DataFrame, sets: DataFrame, families: DataFrame, shingle_words: int,
                 min_percent: int) -> DataFrame:
    """Links inside each family by the full shingle sets of its members."""
    members = families.select(F.col("node").alias("id"), F.col("component").alias("family")).join(
        sets.select("id", "n"), "id")
    # Memory grows with a block's shingles, and with the square of its members.
    blocks = F.greatest(F.ceil(F.sum("n") / SHINGLE_BLOCK), F.ceil(F.count("*") / LIST_BLOCK))
    sizes = members.groupBy("family").agg(blocks.alias("blocks"))
    members = stored(members.join(sizes, "family").select("id", "family", "blocks"), "members")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [shingle_set(word_hashes(t), shingle_words).view(np.int64)
                        for t in mapped_texts(part.column("text"), SPACED_WORDS)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("family"), part.column("blocks"),
                     pa.array(rows, pa.list_(pa.int64()))], names=["id", "family", "blocks", "shingle"])

    full = docs.join(small_side(members), "id").select("id", "family", "blocks", "text").mapInArrow(
        full_sets, "id long, family long, blocks long, shingle array<long>")
    cells = _in_block_pairs(full, F.col("blocks"), ["family", "shingle"])
    return cells.repartition("family", "block1", "block2").sortWithinPartitions("family", "block1", "block2").mapInArrow(
        _linker(["family", "block1", "block2"], "shingle", _jaccard_at_least, min_percent), "a long, b long")


def _in_block_pairs(members: DataFrame, blocks: F.Column, keep: list[str]) -> DataFrame:
    """Deal the members of a group to blocks, and give each pair of blocks its members."""
    return members.withColumn("blocks", blocks.cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", *keep, F.least("own", "other").alias("block1"), F.greatest("own", "other").alias("block2"))


def _linker(keys: list[str], values: str, similar: Callable, limit: float) -> Callable:
    """Links every member of a group to the smallest id that similar pairs of the group lead to."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, keys):
            ids = table.column("id").to_numpy()
            flat, starts = list_column(table.column(values))
            found = [np.empty((2, 0), np.int64)]
            for low, high in zip(edges[:-1], edges[1:]):
                if high - low > 1:
                    near = similar(flat[starts[low]:starts[high]].view(np.uint64), starts[low:high + 1] - starts[low], limit)
                    lowest = _lowest_reachable(near, ids[low:high])
                    linked = lowest != ids[low:high]
                    found.append(np.stack([ids[low:high][linked], lowest[linked]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return link


def _lowest_reachable(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    if not near.any():
        return ids
    labels = ids
    while True:
        lower = np.array([min(own, labels[row].min(initial=own)) for row, own in zip(near, labels)])
        if (lower == labels).all():
            return labels
        labels = lower


def _common(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each two sets, how many values they have in common."""
    n = len(starts) - 1
    row = np.repeat(np.arange(n), np.diff(starts))
    order = np.argsort(flat, kind="stable")
    new = np.concatenate(([True], flat[order][1:] != flat[order][:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[keep]], row[order][keep]
    common = np.zeros((n, n), np.float32)
    bounds = np.searchsorted(column, np.arange(0, int(shared.sum()) + 4096, 4096))
    for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        if high > low:
            has = np.zeros((n, min(4096, column[high - 1] + 1 - 4096 * i)), np.float32)
            has[row[low:high], column[low:high] - 4096 * i] = 1
            common += has @ has.T
    return common


def _sketch_similarity(flat: np.ndarray, starts: np.ndarray, limit: float) -> np.ndarray:
    """Which sketches look similar over the range of values that both cover.

    A sketch with fewer values than it may hold is the whole set, and covers everything.
    """
    common = _common(flat, starts)
    sketches = [flat[a:b] for a, b in zip(starts[:-1], starts[1:])]
    tops = np.array([s[-1] if len(s) == SKETCH_SIZE else np.iinfo(np.uint64).max for s in sketches], np.uint64)
    covered = np.stack([np.searchsorted(s, np.minimum(tops, top), "right") for s, top in zip(sketches, tops)])
    return common >= limit * (covered + covered.T - common)


def _jaccard_at_least(flat: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    common = _common(flat, starts).astype(np.int64)
    sizes = np.diff(starts)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
