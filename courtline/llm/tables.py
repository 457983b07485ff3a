"""Helpers shared by the training-data operators: stored intermediate tables and grouped batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.session import work_dir


#: Rows that a Python worker takes at once.
BATCH_ROWS = 512


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executor that made it.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with Python workers of its session taking texts in small batches.

    A batch is held several times over, by Spark and by the worker. By default it has 10,000
    rows, however long their texts are.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 min_rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups, from batches sorted by integer ``keys``.

    With each table come the positions where its groups start, and its length.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < min_rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        edges = _group_edges(table, keys)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), edges[:-1]
            held = table.slice(edges[-2]).to_batches()
            rows = sum(b.num_rows for b in held)
        else:
            held = table.to_batches()
        min_rows = max(4096, 2 * rows)
    if rows:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, _group_edges(table, keys)


def _group_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(max(0, table.num_rows - 1), bool)
    for key in keys:
        column = table.column(key).to_numpy()
        changed |= column[1:] != column[:-1]
    return np.concatenate(([0], np.flatnonzero(changed) + 1, [table.num_rows]))


def list_column(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column without nulls, and where each row's values start (and end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0]
