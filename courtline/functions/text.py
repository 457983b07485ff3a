"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Landed snapshot file names: ``<prefix>odds_<YYYY-MM-DD>_<HHMM>.csv`` with a
#: lower-case alphanumeric league prefix.
SNAPSHOT_FILE_PATTERN = r"^([a-z0-9]+)odds_(\d{4}-\d{2}-\d{2})_(\d{4})\.csv$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Characters removed at both ends of text: space, tab, line feed, vertical tab, form feed,
#: carriage return (the ASCII white space set).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def to_int16(c) -> Column:
    """Lenient text to SMALLINT: ``112`` and ``112.0`` both give 112, junk gives null."""
    return _col(c).try_cast("double").try_cast("smallint")


def snapshot_file_parts(file_name) -> dict[str, Column]:
    """Prefix, file date and HHMM slot of a snapshot file name; all null when it does not match."""
    fn = _col(file_name)
    ok = fn.rlike(SNAPSHOT_FILE_PATTERN)
    return {
        "prefix": F.when(ok, F.regexp_extract(fn, SNAPSHOT_FILE_PATTERN, 1)),
        "file_date": F.when(ok, F.try_to_date(F.regexp_extract(fn, SNAPSHOT_FILE_PATTERN, 2),
                                              "yyyy-MM-dd")),
        "hhmm": F.when(ok, F.regexp_extract(fn, SNAPSHOT_FILE_PATTERN, 3)),
    }
