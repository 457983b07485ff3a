"""Contiguous shards of nearly equal size, from prefix sums over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import stored


def text_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", size: Column | None = None) -> DataFrame:
    """Cut ``docs``, in the order of their ids, into ``shards`` runs of nearly equal total size.

    Returns for each row its id, ``size`` (by default :func:`text_size`), ``shard`` (from 0) and
    ``slot`` (place in the shard, from 0). A row goes to the shard that holds its middle byte,
    so a shard misses the equal share by less than one row at each end; a row larger than a
    share can leave a shard empty. Rows that repeat an id are neighbours; null ids come first.

    Rows are dealt out by ranges of ids. The totals of those ranges, one row each, give the bytes
    and rows before each range, so no task has to pass over more than its own range.
    """
    size = text_size() if size is None else size
    dealt = docs.select(F.col(id_col).alias("id"), size.alias("size"))
    ranges = stored(dealt.repartitionByRange("id", "size").withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select("range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                      for c in ("bytes", "rows")],
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    own = Window.partitionBy("range").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bytes_before") + F.sum("size").over(own)
    placed = ranges.join(before, "range").select(
        "id", "size", (F.col("rows_before") + F.count("*").over(own)).alias("row"),
        F.least(F.floor((end - F.col("size") / 2) * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "shard", (F.col("row") - F.col("first")).alias("slot"))
