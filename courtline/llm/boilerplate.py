"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored
from courtline.operators.common import small_side


def _line_key(line: Column) -> Column:
    return F.unhex(F.md5(F.btrim(line)))


def drop_boilerplate_lines(pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 2, site_col: str = "source",
                           text_col: str = "text") -> DataFrame:
    """Drop the lines that more than ``max_ratio`` of a site's pages, and at least ``min_pages``, hold.

    Returns ``pages`` with the rest of each text, and ``dropped_lines``, their number (a column of
    that name is replaced). A line counts once a page, without white space at its ends; blank
    lines stay. Pages without a site keep their text, and null texts stay null but count as
    pages. A page can lose all its lines; its row stays, with an empty text.

    A template line is often on only about a tenth of a site's pages, a little more on one site
    and less on the next. The default ratio is half of that, so that such a line goes from every
    site; lines that are frequent only because whole pages were copied usually stay below it.

    Lines are counted by checksums, added up before they are shuffled. A site has few lines that
    pass the ratio (its lines a page, divided by it, at most), so each page gets them as a list.
    """
    lines = F.split(F.col(text_col), "\n")
    held = pages.select(F.col(site_col).alias("site"), F.explode(F.array_distinct(F.transform(
        F.filter(lines, lambda x: F.btrim(x) != ""), _line_key))).alias("line")).where("site is not null")
    totals = pages.groupBy(F.col(site_col).alias("site")).agg(F.count("*").alias("pages"))
    counts = held.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    repeated = counts.join(totals, "site").where(F.col("n") > max_ratio * F.col("pages")).groupBy(
        F.col("site").alias("__site")).agg(F.collect_list("line").alias("__repeated"))
    kept = F.filter(lines, lambda x: ~F.array_contains("__repeated", _line_key(x)))
    # Broadcast while few sites have such lines: the texts then stay where they are.
    repeated = small_side(stored(repeated, "boilerplate"), 20_000)
    cleaned = pages.join(repeated, F.col(site_col) == F.col("__site"), "left").withColumn(
        "__kept", F.when(F.col("__repeated").isNotNull(), kept))
    return cleaned.withColumns({
        "dropped_lines": F.when(F.col("__kept").isNull(), 0).otherwise(F.size(lines) - F.size("__kept")),
        text_col: F.coalesce(F.array_join("__kept", "\n"), text_col),
    }).drop("__site", "__repeated", "__kept")
