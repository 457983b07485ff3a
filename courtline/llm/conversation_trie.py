"""Prefix trie of conversations: which opening turns many conversations share.

The trie is built as a burst trie. Conversations lie in containers, each under the trie node that
its conversations have in common. A container with too many turns bursts: its conversations go to
containers for their next turn. What is left is sorted and swept into nodes, container by
container, so no task holds more than a part of one container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored
from courtline.operators.common import small_side

#: Turns that a container may hold; a larger one bursts.
CONTAINER_TURNS = 50_000

#: The root's place in every sequence: no text, no bytes.
ROOT = {"id": "", "bytes": 0}

TURNS = "array<struct<id:string,bytes:long>>"
ABOVE = "array<struct<conv_id:long,depth:int>>"
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, sequence string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns``, in order, as ``(id, bytes)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The id is
    a checksum of role and text, and ``bytes`` the length of the text in UTF-8. A null role or text
    counts as empty. A null turn number comes first, and equal numbers are ordered by role, then by
    id. Repeated rows are turns of their own. Rows without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), turn_id.alias("id"),
                                                F.octet_length(text).cast("long").alias("bytes")).alias("turn"))
    return keyed.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("turns"))


def with_sequence_id(sequences: DataFrame) -> DataFrame:
    """``sequences`` with a checksum of all turns of each conversation, as ``sequence``."""
    return sequences.withColumn("sequence", F.sha2(F.array_join("turns.id", ""), 256))


def prefix_trie(sequences: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie over ``sequences`` (``conv_id`` and ``turns``, see :func:`turn_sequences`).

    A node stands for the distinct first ``depth`` turns of some conversations, its members; the
    root for none. It is named by its smallest member and its depth. Returns ``conv_id``,
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes below it, itself included), ``saved_bytes`` (text that need not
    be stored or computed again when members share the nodes below it, itself included) and
    ``sequence``, the checksum of members that end there (null where none does; see
    :func:`with_sequence_id`). A null or empty list of turns belongs to the root alone. Equal
    conversations are counted together before anything else. Without conversations there are no nodes.
    """
    turns = F.coalesce("turns", F.array().cast(TURNS))
    distinct = with_sequence_id(sequences.select("conv_id", turns.alias("turns"))).groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("turns").alias("turns"))
    top = F.array(F.struct(*[F.lit(value).alias(name) for name, value in ROOT.items()]).cast("struct<id:string,bytes:long>"))
    rows = stored(distinct.select(
        F.struct(F.lit(0).alias("depth"), F.lit(-1).cast("long").alias("up"), F.lit("").alias("turn")).alias("head"),
        "conv_id", "n", "sequence", F.concat(top, "turns").alias("turns"), F.array().cast(ABOVE).alias("above")), "trie-rows")
    settled, bursts = [], []
    while True:
        large = stored(_large_containers(rows, container_turns), "trie-bursts")
        if large.isEmpty():
            settled.append(rows)
            break
        bursts.append(large)
        bottom = large.select("head", F.struct("conv_id", "bottom").cast("struct<conv_id:long,depth:int>").alias("at"))
        routed = stored(rows.join(small_side(bottom), "head", "left"), "trie-rows")
        settled.append(routed.where("at is null").drop("at"))
        next_turn = F.get("turns", F.col("at.depth") + 1)["id"]
        rows = routed.where("size(turns) > at.depth + 1").select(
            F.struct((F.col("at.depth") + 1).alias("depth"), F.col("at.conv_id").alias("up"), next_turn.alias("turn")).alias("head"),
            "conv_id", "n", "sequence", "turns", F.array_append("above", F.col("at")).alias("above"))
    containers = reduce(DataFrame.unionByName, settled).select(
        "head", F.slice("turns", F.col("head.depth") + 1, F.size("turns")).alias("turns"), "conv_id", "n", "sequence", "above")
    swept = stored(containers.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(
        _sweep, f"{NODE}, above {ABOVE}"), "trie-nodes")
    nodes = swept.drop("above")
    return nodes.unionByName(_burst_nodes(swept, reduce(DataFrame.unionByName, bursts))) if bursts else nodes


def _large_containers(rows: DataFrame, container_turns: int) -> DataFrame:
    """Containers with too many turns, each with the turns that all of its conversations share.

    ``bottom`` is the depth at which they part or the first one ends; ``chain`` has the bytes of
    the shared turns, from the container's node on. There is at most one such container for every
    ``container_turns`` turns of the corpus. ``leaf`` is 1 where all of them are equal.
    """
    rest = F.size("turns") - F.col("head.depth")
    large = rows.groupBy("head").agg(F.sum(rest).alias("held")).where(F.col("held") > container_turns).select("head")
    suffix = F.slice("turns", F.col("head.depth") + 1, F.size("turns"))
    ends = rows.join(small_side(large), "head", "left_semi").groupBy("head").agg(
        F.min(F.struct(suffix.alias("turns"), "sequence")).alias("low"), F.max(suffix).alias("high"),
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.first("above").alias("above"),
        (F.count("*") == 1).cast("int").alias("leaf"))
    parted = F.array_position(F.transform("low.turns", lambda turn, i: turn.eqNullSafe(F.get("high", i))), False)
    shared = F.when(parted > 0, parted - 1).otherwise(F.size("low.turns")).cast("int")
    return ends.select(
        "head", "conv_id", "n_convs", "above", "leaf", (F.col("head.depth") + shared - 1).alias("bottom"),
        F.slice("low.turns.bytes", F.lit(1), shared).alias("chain"),
        F.when(shared == F.size("low.turns"), F.col("low.sequence")).alias("sequence"))


def _burst_nodes(swept: DataFrame, bursts: DataFrame) -> DataFrame:
    """The nodes of burst containers, summed up from all containers below them."""
    once_more = F.col("n_convs") - 1
    parts = swept.where("above is not null").select("above", "n_leaves", "saved_bytes").union(bursts.select(
        "above", "leaf", once_more * F.aggregate("chain", F.lit(0).cast("long"), lambda a, b: a + b)))
    below = parts.select("n_leaves", "saved_bytes", F.size("above").alias("levels"), F.posexplode("above").alias("level", "at")).groupBy("at").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"),
        F.count_if(F.col("level") == F.col("levels") - 1).alias("n_children"))
    at = F.struct("conv_id", "bottom").cast("struct<conv_id:long,depth:int>")
    found = bursts.withColumn("at", at).join(below, "at", "left")
    last = F.col("depth") == F.col("bottom")
    from_here = F.slice("chain", F.col("place") + 1, F.size("chain"))
    return found.select("*", F.posexplode("chain").alias("place", "own")).withColumn(
        "depth", F.col("head.depth") + F.col("place")).select(
        "conv_id", "depth", F.when(F.col("place") > 0, F.col("conv_id")).when(F.col("depth") > 0, F.col("head.up")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.coalesce("n_children", F.lit(0))).otherwise(1).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.coalesce("saved_bytes", F.lit(0)) + once_more * F.aggregate(from_here, F.lit(0).cast("long"), lambda a, b: a + b)).alias("saved_bytes"),
        F.when(last, F.col("sequence")).alias("sequence"))


class _Node:
    """A node on the path to the sequence last read, with what is known of its subtree."""

    __slots__ = ("depth", "conv_id", "n", "children", "n_leaves", "saved", "own", "sequence")

    def __init__(self, depth: int, own: int):
        self.depth, self.own = depth, own
        self.conv_id, self.sequence = None, None
        self.n = self.n_leaves = self.saved = 0
        self.children: list[tuple] = []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def row(self) -> tuple:
        """The node's values but for its parent's name, once all of its subtree was read."""
        return (self.conv_id, self.depth, self.n, len(self.children), max(self.n_leaves, 1),
                self.saved + (self.n - 1) * self.own, self.sequence)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose sequences come sorted; only the path to the last one is open."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("sequence", pa.string()),
                        ("above", pa.list_(pa.struct([("conv_id", pa.int64()), ("depth", pa.int32())])))])
    out: list[tuple] = []
    path: list[_Node] = []
    last_head, last_ids, above = None, [], []

    def emit(row: tuple, parent: int | None, above: list | None) -> None:
        out.append((*row[:2], parent, *row[2:], above))

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            row = node.row()
            for child in node.children:
                emit(child, node.conv_id, None)
            if path:
                up = path[-1]
                up.add(node.conv_id, node.n)
                up.n_leaves += row[4]
                up.saved += row[5]
                up.children.append(row)
            else:
                emit(row, last_head["up"] if node.depth else None, above)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for head, turns, conv_id, n, sequence, at in zip(*(batch.column(i).to_pylist() for i in range(6))):
            if head != last_head:
                close(0)
                last_head, last_ids, above = head, [], at
            ids = [turn["id"] for turn in turns]
            close(sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(ids, last_ids))))
            path.extend(_Node(head["depth"] + i, turns[i]["bytes"]) for i in range(len(path), len(turns)))
            path[-1].add(conv_id, n)
            path[-1].sequence = sequence
            last_ids = ids
        if len(out) > 10_000:
            yield batch_of(out)
            out.clear()
    close(0)
    if out:
        yield batch_of(out)


def with_members_digest(nodes: DataFrame, sequences: DataFrame) -> DataFrame:
    """``nodes`` with ``ends_sha256``, a checksum of the conversations that end at each node.

    It is the SHA-256 of their ids as decimal numbers, in ascending order, with commas between
    them; that of an empty text where none ends. However many conversations are equal, their ids
    are joined in blocks of at most 65,536 and hashed one block after the other.
    """
    turns = F.coalesce("turns", F.array().cast(TURNS))
    block = F.floor(F.col("conv_id") / 65536)
    joined = with_sequence_id(sequences.select("conv_id", turns.alias("turns"))).groupBy("sequence", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = joined.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids").mapInArrow(
        _hash_blocks, "sequence string, ends_sha256 string")
    return nodes.where("sequence is not null").join(digests, "sequence").select(*nodes.columns, "ends_sha256").unionByName(
        nodes.where("sequence is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256)))


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        done: list[tuple[str, str]] = []
        for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if sequence == last:
                digest.update(b"," + ids.encode())
                continue
            if last is not None:
                done.append((last, digest.hexdigest()))
            last, digest = sequence, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*done)], ["sequence", "ends_sha256"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])
