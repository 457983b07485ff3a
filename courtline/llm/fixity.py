"""Fixity audit of web archive replicas with Merkle trees over offset ranges.

Each replica of an archive file is a tree: leaves are digests of its records, inner nodes digests
of all nodes in a range of offsets. Replicas with equal roots are equal; below unequal ones only
the ranges that differ are opened, down to the records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import stored

#: Powers of two: bytes of the lowest ranges, and ranges that one of the next level covers.
RANGE_BITS, FANOUT_BITS = 16, 4


def record_digest(content: str | Column) -> Column:
    """SHA-256 of a record's bytes; null for null."""
    return F.sha2(F.col(content) if isinstance(content, str) else content, 256)


def audit_replicas(records: DataFrame) -> DataFrame:
    """Locate the records in which replicas of archive files differ.

    ``records`` has ``replica`` and ``file`` (text), ``offset`` (bytes before the record, from 0)
    and ``digest``. Returns a row for each faulty copy: ``file``, ``offset``, ``replica``,
    ``fault``, ``digest`` and ``expected``. What more than half of the replicas hold at an offset
    is right: other copies are ``altered``, ``missing`` or ``extra``. Without such a majority all
    copies are ``disputed``. Every replica in ``records`` should hold every file. Rows without a
    replica, file or offset are left out, a null digest is an unreadable record, and repeated rows
    count once; two digests at one offset are one altered record.
    """
    records = stored(records.where("replica is not null and file is not null and offset >= 0").select(
        "replica", "file", F.col("offset").cast("long").alias("offset"),
        F.coalesce("digest", F.lit("unreadable")).alias("digest")), "records")
    replicas = [r.replica for r in records.select("replica").distinct().orderBy("replica").collect()]
    longest = records.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0]
    height = 1 + max(0, -(-(longest.bit_length() - RANGE_BITS) // FANOUT_BITS))

    levels = [_nodes(records.select("replica", "file", F.shiftright("offset", RANGE_BITS).alias("node"),
                                    F.col("offset").alias("part"), "digest"))]
    for _ in range(1, height):
        levels.append(_nodes(levels[-1].select("replica", "file", F.shiftright("node", FANOUT_BITS).alias("node"),
                                               F.col("node").alias("part"), "digest")))
    differing = _differing(levels[-1], len(replicas))
    for level in reversed(levels[:-1]):
        below = level.withColumn("parent", F.shiftright("node", FANOUT_BITS))
        differing = _differing(below.join(differing.withColumnRenamed("node", "parent"), ["file", "parent"]), len(replicas))
    suspects = records.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(differing, ["file", "node"])
    return _faults(suspects, replicas)


def _nodes(parts: DataFrame) -> DataFrame:
    """One digest for the ordered parts of each node, kept for the way down."""
    ordered = F.array_sort(F.collect_set(F.struct("part", "digest")))
    return stored(parts.groupBy("replica", "file", "node").agg(F.sha2(F.array_join(F.transform(
        ordered, lambda x: F.concat_ws(":", x["part"], x["digest"])), ","), 256).alias("digest")), "level")


def _differing(nodes: DataFrame, replicas: int) -> DataFrame:
    return nodes.groupBy("file", "node").agg(
        F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where(
        (F.col("n") < replicas) | (F.col("low") != F.col("high"))).select("file", "node")


def _faults(suspects: DataFrame, replicas: list[str]) -> DataFrame:
    copies = suspects.groupBy("file", "offset", "replica").agg(
        F.array_join(F.array_sort(F.collect_set("digest")), "+").alias("digest"))
    held = copies.groupBy("file", "offset").agg(F.map_from_entries(F.collect_list(F.struct("replica", "digest"))).alias("held"))
    names = F.array(*map(F.lit, replicas)).cast("array<string>")
    digests = F.transform(names, lambda r: F.coalesce(F.col("held")[r], F.lit("")))
    right = F.filter("digests", lambda d: F.size(F.filter("digests", lambda x: x == d)) * 2 > len(replicas))
    judged = held.withColumn("digests", digests).withColumn("expected", F.get(right, F.lit(0))).select(
        "file", "offset", "expected", F.explode(F.arrays_zip(names.alias("replica"), F.col("digests").alias("digest"))).alias("copy"))
    differs = F.col("expected").isNull() | (F.col("copy.digest") != F.col("expected"))
    fault = F.when(F.col("expected").isNull(), "disputed").when(F.col("copy.digest") == "", "missing").when(
        F.col("expected") == "", "extra").otherwise("altered")
    disagree = F.size(F.array_distinct(F.array("copy.digest", "expected"))) > 1
    return judged.where(differs & disagree).select(
        "file", "offset", "copy.replica", fault.alias("fault"), F.nullif("copy.digest", F.lit("")).alias("digest"),
        F.nullif("expected", F.lit("")).alias("expected"))


def read_warc_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``, plain or compressed record by record.

    Returns ``file`` (its full path), ``offset``, ``length`` (as stored) and ``digest`` of the
    stored bytes. Damage cannot shift later records: after an unreadable one, reading goes on at
    the next start of a record. One task holds one file, which may have up to 2 GB.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                data = memoryview(content.as_buffer())
                cuts = list(_record_starts(data))
                pairs = list(zip(cuts, [*cuts[1:], len(data)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(pairs), pa.string()), pa.array([a for a, _ in pairs], pa.int64()),
                     pa.array([b - a for a, b in pairs], pa.int64()),
                     pa.array([sha256(data[a:b]).hexdigest() for a, b in pairs], pa.string())],
                    names=["file", "offset", "length", "digest"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, "file string, offset long, length long, digest string")


def _record_starts(data: memoryview) -> Iterator[int]:
    packed = bytes(data[:2]) == b"\x1f\x8b"
    start = re.compile(rb"\x1f\x8b\x08" if packed else rb"WARC/1\.[01]\r\n")
    at = 0
    while at < len(data):
        yield at
        end = _packed_end(data, at) if packed else _plain_end(data, at)
        if end is None or (end < len(data) and not start.match(data, end)):
            following = start.search(data, at + 1)
            end = following.start() if following else len(data)
        at = end


def _plain_end(data: memoryview, at: int) -> int | None:
    header = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n)*?Content-Length: *(\d+)\r\n(?:[^\r\n]+\r\n)*\r\n", re.I).match(data, at)
    return header and min(len(data), header.end() + int(header[1]) + 4)


def _packed_end(data: memoryview, at: int) -> int | None:
    member = zlib.decompressobj(31)
    try:
        while not member.eof and at < len(data):
            member.decompress(data[at:at + 65536])
            at = min(len(data), at + 65536)
    except zlib.error:
        return None
    return at - len(member.unused_data)
