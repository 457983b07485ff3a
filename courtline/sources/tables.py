"""Readers of landed exports: processed flat odds and CSV game-log exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import strip_ws, to_int16
from courtline.operators.common import first_per_key
from courtline.schemas import GAME_LOG_COLUMNS, PROCESSED_ODDS, RATE_COLUMNS


def stack_processed_odds(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack processed flat odds exports by column name.

    Layouts may differ (live exports lack the cursor columns); missing columns
    become null. ``price``/``point`` become doubles and ``season`` an integer;
    nothing is trimmed, parsed or deduplicated. Repeats are kept.
    """
    if not frames:
        raise ValueError("no processed odds exports to read")
    out = None
    for f in frames:
        aligned = f.select(*[
            (F.col(fld.name).try_cast(fld.dataType) if fld.name in f.columns
             else F.lit(None).cast(fld.dataType)).alias(fld.name)
            for fld in PROCESSED_ODDS.fields
        ])
        out = aligned if out is None else out.unionByName(aligned)
    return out


def read_processed_odds(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read each processed export (Parquet, or CSV with a header) and stack them."""
    frames = []
    for p in paths:
        if fmt == "csv":
            frames.append(spark.read.csv(p, header=True, escape='"', multiLine=True))
        else:
            frames.append(spark.read.parquet(p))
    return stack_processed_odds(frames)


def conform_game_log_records(records: DataFrame) -> DataFrame:
    """Typed game-log rows from exported text columns, before the date window and dedupe.

    Scores written ``112.0`` become 112, junk becomes null; team codes and the
    game id are trimmed; ``line_no`` (file position) is kept so later steps can honour first-row-wins.
    """
    date = F.try_to_date(strip_ws("date"), "yyyy-MM-dd")
    cols = {
        "game": to_int16("game"),
        "date": date,
        "home": strip_ws("home").try_cast("boolean"),
        "opp": strip_ws("opp"),
        "tm_score": to_int16("tm_score"),
        "opp_score": to_int16("opp_score"),
        "ot": strip_ws("ot").try_cast("boolean"),
    }
    cols.update({c: strip_ws(c).try_cast("double") for c in RATE_COLUMNS})
    cols.update({
        "home_margin": to_int16("home_margin"),
        "team": strip_ws("team"),
        "game_id": strip_ws("game_id"),
    })
    return records.select(*[cols[c].alias(c) for c in GAME_LOG_COLUMNS], "line_no")


def scan_game_logs_csv(records: DataFrame, min_date=None, max_date=None) -> DataFrame:
    """Game logs from a CSV export: typed, date-windowed, one row per (game_id, team).

    Rows with an unparseable date are dropped; bounds are inclusive and
    optional; the first row per key in file order wins.
    """
    g = conform_game_log_records(records).filter(F.col("date").isNotNull())
    if min_date is not None:
        g = g.filter(F.col("date") >= F.lit(str(min_date)).cast("date"))
    if max_date is not None:
        g = g.filter(F.col("date") <= F.lit(str(max_date)).cast("date"))
    return first_per_key(g, ["game_id", "team"], [F.col("line_no").asc_nulls_last()])


#: DuckDB SQL of the keyed game logs from the CSV export (a CTE body named ``g``):
#: typed columns, rows with an unparseable date dropped, first row per key in file order.
GAME_LOGS_FROM_EXPORT_SQL = """
g AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(TRY_CAST(trim(game) AS DOUBLE) AS SMALLINT) AS game,
           TRY_STRPTIME(trim(date), '%Y-%m-%d')::DATE AS date,
           TRY_CAST(trim(home) AS BOOLEAN) AS home,
           trim(opp) AS opp,
           TRY_CAST(TRY_CAST(trim(tm_score) AS DOUBLE) AS SMALLINT) AS tm_score,
           TRY_CAST(TRY_CAST(trim(opp_score) AS DOUBLE) AS SMALLINT) AS opp_score,
           TRY_CAST(trim(ot) AS BOOLEAN) AS ot,
           TRY_CAST(trim(home_margin) AS DOUBLE) AS home_margin_d,
           TRY_CAST(TRY_CAST(trim(home_margin) AS DOUBLE) AS SMALLINT) AS home_margin,
           trim(team) AS team,
           trim(game_id) AS game_id,
           line_no,
           row_number() OVER (PARTITION BY trim(game_id), trim(team)
                              ORDER BY line_no) AS rn
    FROM log_records
    WHERE TRY_STRPTIME(trim(date), '%Y-%m-%d') IS NOT NULL)
  WHERE rn = 1)
"""

#: DuckDB SQL of the processed-odds scan: columns as given, numbers typed.
SCAN_PROCESSED_ODDS_SQL = """
SELECT id, commence_time, home_team, away_team, snapshot_time_pacific, snapshot_time_utc,
       bookmaker_key, bookmaker_title, bookmaker_last_update, market_last_update, name,
       TRY_CAST(price AS DOUBLE) AS price, TRY_CAST(point AS DOUBLE) AS point,
       timestamp, previous_timestamp, next_timestamp, fetch_date,
       TRY_CAST(season AS INTEGER) AS season, phase
FROM flat_odds
"""
