"""Rearrange texts for fill-in-the-middle training: a model sees both ends before the middle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a text is cut between: runs of letters, and every other character on its own.
UNIT = "[A-Za-z]+|[^A-Za-z]"

#: The marks before the parts.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every text into prefix, middle and suffix, and put the middle last.

    A text has ``n`` units (:data:`UNIT`); both cuts lie between units, at places that ``seed`` and
    the id decide. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle;
    ``suffix_first_percent`` of the cut texts) or ``plain``: ``plain_percent`` of the texts, all
    empty ones and those that hold one of the marks stay as they are. Returns the id, ``n``,
    ``form``, ``output``, and ``prefix_chars`` and ``middle_chars``, the lengths of these parts in
    characters (null for plain texts). A null text counts as empty, and texts without an id are cut
    alike. Repeated rows give the same row again; other columns are ignored.

    One match cuts a text: its pattern counts the units of prefix and middle. The groups are
    possessive, so the match neither goes back nor takes more memory for more units.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    counted = docs.select(F.col(id_col), text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), *[
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)])
    cuts = [F.col(f"draw_{i}") % (F.col("n") + 1) for i in (0, 1)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    formed = counted.select(
        id_col, "text", "n", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
        F.when((F.col("n") == 0) | marked | (F.col("draw_2") % 100 >= 100 - plain_percent), "plain")
        .when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace(
        "text", _parts(F.col("first"), F.col("second") - F.col("first")),
        F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")))
    cut = formed.select(id_col, "n", "form", output.alias("output"))
    prefix_at, suffix_at, middle_at = (F.instr("output", mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    after_prefix = F.when(F.col("form") == "psm", suffix_at).when(F.col("form") == "spm", middle_at)
    return cut.select("*", (after_prefix - prefix_at - len(PREFIX)).cast("long").alias("prefix_chars"),
                      F.when(F.col("form") != "plain", F.length("output") - middle_at - len(MIDDLE) + 1).cast("long").alias("middle_chars"))


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    psm = f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z"
    spm = f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z"
    return (F.when(F.col(form) == "psm", F.regexp_replace(output, psm, "$1$3$2"))
            .when(F.col(form) == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(F.col(output)))


def _parts(first: Column, second: Column) -> Column:
    """A pattern whose groups are the first units, the next ones and the rest of a text."""
    unit = "(?:[A-Za-z]++|[^A-Za-z])"
    return F.concat(F.lit(f"(?s)\\A({unit}{{"), first, F.lit(f"}}+)({unit}{{"), second, F.lit("}+)(.*)\\z"))

