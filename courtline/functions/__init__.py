"""Column expressions shared by the operators (all JVM-side built-ins, no Python UDFs)."""
from courtline.functions.text import snapshot_file_parts, strip_ws, to_int16
from courtline.functions.time import (
    NEW_YORK, PACIFIC, local_date, local_day_end_inclusive, local_day_start, local_wall_time,
    offset_text, parse_instant, season_end_year, seasons_in_range, snapshot_calendar,
)

__all__ = [
    "NEW_YORK", "PACIFIC", "local_date", "local_day_end_inclusive",
    "local_day_start", "local_wall_time", "offset_text", "parse_instant", "snapshot_calendar", "season_end_year",
    "seasons_in_range", "snapshot_file_parts", "strip_ws", "to_int16",
]
