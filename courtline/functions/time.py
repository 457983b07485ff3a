"""Time helpers: instants from ISO text, local calendar dates and day bounds, seasons.

All helpers assume the session time zone is UTC (see ``courtline.session``):
``from_utc_timestamp`` / ``to_utc_timestamp`` then move between an instant and
the wall-clock reading of a named zone, including 23- and 25-hour days at
daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone whose calendar dates name games (the league schedules in Eastern time).
NEW_YORK = "America/New_York"
#: Zone of the odds feed's snapshot days.
PACIFIC = "America/Los_Angeles"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """ISO-8601 text with ``Z`` or an offset to an instant; unparseable or null text gives null."""
    return _col(c).try_cast("timestamp")


def local_wall_time(ts, zone: str) -> Column:
    """The wall-clock reading of instant ``ts`` in ``zone`` (as a UTC-rendered timestamp)."""
    return F.from_utc_timestamp(_col(ts), zone)


def local_date(ts, zone: str) -> Column:
    """Calendar date of instant ``ts`` in ``zone``."""
    return F.to_date(local_wall_time(ts, zone))


def local_day_start(day, zone: str) -> Column:
    """Instant of local midnight that starts calendar ``day`` in ``zone``."""
    return F.to_utc_timestamp(_col(day).cast("timestamp"), zone)


def local_day_end_inclusive(day, zone: str) -> Column:
    """Last whole second (23:59:59 local) of calendar ``day`` in ``zone``, as an instant."""
    return F.to_utc_timestamp(
        F.make_timestamp_ntz(F.year(_col(day)), F.month(_col(day)), F.dayofmonth(_col(day)),
                             F.lit(23), F.lit(59), F.lit(59)).cast("timestamp"),
        zone,
    )


def season_end_year(d) -> Column:
    """Season label of a date: January to June gives that year, July to December the next."""
    d = _col(d)
    return (F.year(d) + (F.month(d) >= 7).cast("int")).cast("int")


def seasons_in_range(d0, d1) -> Column:
    """Sorted season labels an inclusive date range touches; empty when the range is reversed."""
    d0, d1 = _col(d0), _col(d1)
    return F.when(d0 <= d1, F.sequence(season_end_year(d0), season_end_year(d1))).otherwise(
        F.array().cast("array<int>"))


def offset_text(ts, zone: str) -> Column:
    """UTC offset of ``zone`` at instant ``ts`` as ``+HH:MM`` / ``-HH:MM``."""
    secs = F.unix_seconds(local_wall_time(ts, zone)) - F.unix_seconds(_col(ts))
    mins = F.abs(secs) / 60
    return F.concat(F.when(secs < 0, F.lit("-")).otherwise(F.lit("+")),
                    F.lpad((F.floor(mins / 60)).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((mins % 60).cast("int").cast("string"), 2, "0"))


def snapshot_calendar(days, hhmm: str = "0900", zone: str = PACIFIC):
    """One snapshot per row of ``days`` (a DataFrame with a ``day`` date column).

    Adds ``snapshot_utc`` (the local ``hhmm`` wall time in ``zone`` as an
    instant), ``snapshot_local_iso`` (ISO text with the zone's offset that day)
    and ``hhmm``.
    """
    hh, mm = int(hhmm[:2]), int(hhmm[2:])
    local = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"),
                                 F.lit(hh), F.lit(mm), F.lit(0)).cast("timestamp")
    utc = F.to_utc_timestamp(local, zone)
    return days.select(
        "*", utc.alias("snapshot_utc"),
        F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), offset_text(utc, zone))
        .alias("snapshot_local_iso"),
        F.lit(hhmm).alias("hhmm"))
