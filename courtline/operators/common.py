"""Small building blocks shared by operators: first row per key, checked broadcasts, guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest row count a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under a total ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so only one candidate per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` only after checking it holds at most ``max_rows`` rows.

    Larger inputs are returned unhinted so the planner shuffles them instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def require_rows(df: DataFrame, message: str) -> None:
    """Raise ``ValueError(message)`` when ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(message)


def finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``keys`` (a report preview; the limit is the point)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def repeatable_sample(df: DataFrame, keys: Sequence[str], n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` rows chosen by a hash of ``keys``: the same rows on every run and partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(n)
