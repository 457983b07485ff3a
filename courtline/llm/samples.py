"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label at most, chosen by a hash of the id.

    Labels with fewer rows stay whole. The same rows come out on every run and partitioning.
    """
    held = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    chosen: Column = F.lit(False)
    for label, count in held.items():
        chosen = chosen | ((F.col(label_col) == F.lit(label)) & in_share(id_col, rows, count))
    return labelled.where(chosen)


def in_share(id_col: str, rows: int, count: int) -> Column:
    """True for about ``rows`` of ``count`` ids, by where their 64-bit hash lies in its range."""
    highest = min(1 << 64, (rows << 64) // max(count, 1)) - (1 << 63) - 1
    return F.xxhash64(F.lit("sample"), id_col) <= max(highest, -(1 << 63))
