"""Finding passages of benchmark items in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import in_small_batches, stored

#: Separators become spaces and A-Z lower case: words are digits, letters and all non-ASCII.
_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in bytes(range(256)).lower())

#: Window -> ids of the items that hold it; and, per length, the search tables.
Windows = dict[tuple[bytes, ...], list[str]]
Tables = list[tuple[int, int, dict, dict]]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            block_bytes: int = 2_000_000) -> DataFrame:
    """Add to ``docs`` the passages that they share with ``benchmark`` items.

    A passage is a run of ``window`` words of an item, or a whole item of fewer words. New columns:
    ``n_words``, ``spans`` (from-to word numbers of the passages, merged where they touch) and
    ``items`` (sorted ids, as text, of the items they come from); columns of these names are
    replaced. Null texts have no words; items without words or id are left out; items that repeat
    an id count as one.

    The benchmark is broadcast in blocks of at most about ``block_bytes`` of text. Each block
    passes over all documents, so a benchmark of any size is searched whole.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 32), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes) or 1
    span = "array<struct<start: int, stop: int>>"
    found = in_small_batches(docs).withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast(span),
                              "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        tables = _search_tables(_windows([(r.item, r.text) for r in rows], window))
        if block:
            found = stored(found, "passages")
        found = found.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(tables), text_col), found.schema)
    return found


def _split(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORDS).split() if text else []


def _windows(items: list[tuple[str, str]], size: int) -> Windows:
    windows: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = _split(text)
        here = min(size, len(words))
        for at in range(len(words) - here + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + here]), set()).add(item)
    return {words: sorted(ids) for words, ids in windows.items()}


def _search_tables(windows: Windows) -> Tables:
    """For each length of windows: ``(length, longest shift, shifts, buckets)``.

    ``shifts`` tells for a block of two words how far the search can move on when it ends there.
    Windows that end in the same block share a bucket, split by the block they start with.
    """
    tables = []
    for length in sorted({len(w) for w in windows}):
        block = min(2, length)
        shifts: dict[tuple[bytes, ...], int] = {}
        buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for words, items in windows.items():
            if len(words) == length:
                for end in range(block, length + 1):
                    key = words[end - block:end]
                    shifts[key] = min(length - end, shifts.get(key, length))
                buckets.setdefault(words[-block:], {}).setdefault(words[:block], []).append((words, items))
        tables.append((length, length - block + 1, shifts, buckets))
    return tables


def _search(words: list[bytes], tables: Tables) -> tuple[list[tuple[int, int]], set[str]]:
    spans, items = [], set()
    for length, longest, shifts, buckets in tables:
        block = min(2, length)
        end = length
        while end <= len(words):
            last = tuple(words[end - block:end])
            shift = shifts.get(last, longest)
            if not shift:
                start = end - length
                for window, ids in buckets[last].get(tuple(words[start:start + block]), ()):
                    if tuple(words[start:end]) == window:
                        spans.append((start, end))
                        items.update(ids)
                shift = 1
            end += shift
    return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _searcher(shared, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            names = batch.schema.names
            counts, spans, items = [], [], []
            earlier = zip(batch.column(text_col), batch.column("spans"), batch.column("items"))
            for text, old_spans, old_items in earlier:
                words = _split(text.as_py())
                new_spans, new_items = _search(words, tables)
                counts.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in
                              _merged(new_spans + [(s["start"], s["stop"]) for s in old_spans.as_py()])])
                items.append(sorted(new_items | set(old_items.as_py())))
            for name, values in (("n_words", counts), ("spans", spans), ("items", items)):
                at = names.index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch
    return search
