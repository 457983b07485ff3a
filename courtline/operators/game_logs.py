"""Game-log operators: clean extracted page rows, dedupe team-games, check pairs and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import season_end_year, strip_ws, to_int16
from courtline.functions.time import seasons_in_range
from courtline.operators.common import first_per_key, require_rows
from courtline.schemas import GAME_LOG_COLUMNS, RATE_COLUMNS
from courtline.sources.html import extract_table_rows

#: Header texts of the advanced game-log table; the last four columns are the opponent's.
TABLE_HEADER = ["Rk", "Gtm", "Date", "", "Opp", "Rslt", "Tm", "Opp", "OT", "ORtg", "DRtg", "Pace", "FTr", "3PAr", "TS%",
                "TRB%", "AST%", "STL%", "BLK%", "eFG%", "TOV%", "ORB%", "FT/FGA", "eFG%", "TOV%", "ORB%", "FT/FGA"]

#: What the cells under these headers hold, in the same order.
TABLE_CELLS = ["rk", "game", "date", "venue", "opp", "rslt", "tm_score", "opp_score", "ot", *RATE_COLUMNS]


def parse_team_log_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``cells`` under :data:`TABLE_HEADER`, each cell's text as ``_f_<name>``; header rows removed."""
    cells = [F.get("cells", F.lit(i)).alias(f"_f_{name}") for i, name in enumerate(TABLE_CELLS)]
    return rows.select("*", *cells).filter(~F.col("_f_rk").eqNullSafe("Rk"))


def clean_team_log(rows: DataFrame, team_col: str = "team") -> DataFrame:
    """Cleaned game-log rows (the 28 game_logs columns) from extracted table rows.

    Blank venue is home and ``@`` away; any other marker (such as ``N``) is
    rejected rather than guessed. ``ot`` is true only for the trimmed text
    ``OT`` (``2OT`` is not). ``home_margin`` is home minus away points on both
    rows; ``game_id`` is ``<date>-<home>-<away>``. Rows whose date is not a
    strict ``yyyy-MM-dd`` date or whose venue is unknown go to
    :func:`team_log_rejects`. Extra input columns pass through.
    """
    return _classified(rows, team_col).filter(F.col("_reject").isNull()).drop("_reject")


def team_log_rejects(rows: DataFrame, team_col: str = "team") -> DataFrame:
    """Extracted rows that :func:`clean_team_log` rejects, with a reason."""
    return (_classified(rows, team_col).filter(F.col("_reject").isNotNull())
            .withColumnRenamed("_reject", "reject_reason"))


def _classified(rows: DataFrame, team_col: str) -> DataFrame:
    p = parse_team_log_rows(rows)
    venue = strip_ws(F.coalesce(F.col("_f_venue"), F.lit("")))
    home = F.when(venue == "", True).when(venue == "@", False)
    tm, opp_pts = to_int16("_f_tm_score"), to_int16("_f_opp_score")
    team = F.col(team_col)
    opp = strip_ws("_f_opp")
    date_text = strip_ws("_f_date")
    date = F.try_to_date(date_text, "yyyy-MM-dd")
    margin = F.when(home, tm.cast("int") - opp_pts.cast("int")).otherwise(
        opp_pts.cast("int") - tm.cast("int"))
    game_id = F.when(home, F.concat(date_text, F.lit("-"), team, F.lit("-"), opp)).otherwise(
        F.concat(date_text, F.lit("-"), opp, F.lit("-"), team))
    cols = {
        "game": to_int16("_f_game"),
        "date": date,
        "home": home,
        "opp": opp,
        "tm_score": tm,
        "opp_score": opp_pts,
        "ot": strip_ws(F.coalesce(F.col("_f_ot"), F.lit(""))) == "OT",
    }
    cols.update({c: strip_ws(f"_f_{c}").try_cast("double") for c in RATE_COLUMNS})
    cols.update({
        "home_margin": margin.try_cast("smallint"),
        "team": team,
        "game_id": game_id,
    })
    reject = (F.when(home.isNull(), "unknown_venue")
              .when(date.isNull(), "bad_date"))
    passthrough = [c for c in rows.columns
                   if c not in ("cells", "header") and c not in cols]
    return p.select(*passthrough, *[cols[c].alias(c) for c in GAME_LOG_COLUMNS],
                    reject.alias("_reject"))


def page_team_logs(pages: DataFrame) -> DataFrame:
    """Cleaned team-game rows of every stored page fetch, tagged with url and fetched_at.

    Cells are found by the header above them. Pages without the wanted table, or whose table lacks
    one of its columns, contribute nothing.
    """
    return clean_team_log(extract_table_rows(pages, TABLE_HEADER))


def game_log_backfill(pages: DataFrame) -> DataFrame:
    """Game logs from all stored pages, one row per (game_id, team).

    When a page was fetched more than once the newest fetch wins, since a later
    fetch carries results that were blank before; ties fall back to the url and
    the row position.
    """
    rows = page_team_logs(pages)
    best = first_per_key(rows, ["game_id", "team"],
                         [F.col("fetched_at").desc_nulls_last(), F.col("url").asc_nulls_last(),
                          F.col("row_no").asc_nulls_last()])
    return best.select(*GAME_LOG_COLUMNS)


def late_result_updates(pages: DataFrame) -> DataFrame:
    """Team-games blank in an earlier fetch of a page and filled in a later one.

    One row per (url, game_id, team): the first blank fetch, the first later
    fetch with both scores, and the scores it shows.
    """
    rows = page_team_logs(pages).filter(F.col("game_id").isNotNull())
    key = ["url", "game_id", "team"]
    blank = F.col("tm_score").isNull() | F.col("opp_score").isNull()
    w = Window.partitionBy(*key)
    tagged = rows.withColumn("_first_blank", F.min(F.when(blank, F.col("fetched_at"))).over(w))
    filled = tagged.filter(~blank & (F.col("fetched_at") > F.col("_first_blank")))
    return filled.groupBy(*key).agg(
        F.first("_first_blank").alias("first_blank_at"),
        F.min_by(F.struct("fetched_at", "tm_score", "opp_score"), "fetched_at").alias("_f"),
    ).select(*key, "first_blank_at", F.col("_f.fetched_at").alias("filled_at"),
             F.col("_f.tm_score").alias("tm_score"), F.col("_f.opp_score").alias("opp_score"))


def log_pages_to_fetch(pages: DataFrame, teams: DataFrame, since=None, until=None) -> DataFrame:
    """Team, season and phase combinations without a stored page that shows at least one game.

    Seasons are those that the dates ``since`` to ``until`` touch; a missing bound is that of the
    stored pages. ``attempts`` counts the pages fetched in vain, ``last_attempt`` is the newest.
    Teams that missed the playoffs are listed too, as no table tells which did.
    """
    low, high = pages.agg(F.min("season"), F.max("season")).first()
    first = F.make_date(F.lit(low), F.lit(1), F.lit(1)) if since is None else F.lit(str(since)).cast("date")
    last = F.make_date(F.lit(high), F.lit(6), F.lit(30)) if until is None else F.lit(str(until)).cast("date")
    key = ["team", "season", "phase"]
    wanted = teams.select(F.col("code").alias("team")).distinct().select(
        "team", F.explode(seasons_in_range(first, last)).alias("season")).select(
        "team", "season", F.explode(F.array(F.lit("reg"), F.lit("post"))).alias("phase"))
    readable = parse_team_log_rows(extract_table_rows(pages, TABLE_HEADER)).select(*key).distinct()
    tried = pages.groupBy(*key).agg(F.count("*").alias("attempts"), F.max("fetched_at").alias("last_attempt"))
    return wanted.join(readable, key, "left_anti").join(tried, key, "left").select(
        *key, F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt")


def home_game_rows(game_logs: DataFrame) -> DataFrame:
    """One home row per game (the earliest in source order): game_id, team, date, home_margin.

    Raises when the input has no home row.
    """
    home = game_logs.filter(F.col("home"))
    order = ([F.col("line_no").asc_nulls_last()] if "line_no" in game_logs.columns else []) + [
        F.col("team").asc_nulls_last()]
    out = first_per_key(home, ["game_id"], order).select("game_id", "team", "date", "home_margin")
    require_rows(home.limit(1), "game logs have no home rows")
    return out


def game_pair_check(game_logs: DataFrame) -> DataFrame:
    """Games whose rows are not one home and one away row that mirror each other.

    ``mirrored``: exactly one row of each side, scores swapped and each side's
    opponent the other's team. ``margin_ok``: every row's home_margin equals
    the home row's tm_score minus opp_score (null scores make it false).
    """
    side = F.struct("team", "opp", "tm_score", "opp_score")
    agg = game_logs.groupBy("game_id").agg(
        F.count_if(F.col("home")).alias("n_home"),
        F.count_if(~F.col("home")).alias("n_away"),
        F.first(F.when(F.col("home"), side), ignorenulls=True).alias("h"),
        F.first(F.when(~F.col("home"), side), ignorenulls=True).alias("a"),
        F.min("home_margin").alias("_mn"), F.max("home_margin").alias("_mx"),
        F.count_if(F.col("home_margin").isNull()).alias("_null_margins"),
    )
    one_each = (F.col("n_home") == 1) & (F.col("n_away") == 1)
    mirrored = one_each & F.coalesce(
        (F.col("a.tm_score") == F.col("h.opp_score")) & (F.col("a.opp_score") == F.col("h.tm_score"))
        & (F.col("a.opp") == F.col("h.team")) & (F.col("h.opp") == F.col("a.team")), F.lit(False))
    expected = F.col("h.tm_score").cast("int") - F.col("h.opp_score").cast("int")
    margin_ok = (F.col("n_home") == 1) & (F.col("_null_margins") == 0) & F.coalesce(
        (F.col("_mn") == expected) & (F.col("_mx") == expected), F.lit(False))
    out = agg.select("game_id", "n_home", "n_away", mirrored.alias("mirrored"),
                     margin_ok.alias("margin_ok"))
    return out.filter(~(F.col("mirrored") & F.col("margin_ok")))


def season_game_counts(game_logs: DataFrame) -> DataFrame:
    """Distinct games and team-game rows per season (season = end year of the season)."""
    return (game_logs.groupBy(season_end_year("date").alias("season"))
            .agg(F.count_distinct("game_id").alias("games"), F.count(F.lit(1)).alias("team_games")))


def _g_sql(body: str) -> str:
    from courtline.sources.tables import GAME_LOGS_FROM_EXPORT_SQL
    return "WITH " + GAME_LOGS_FROM_EXPORT_SQL + body


#: DuckDB SQL: distinct games and team-game rows per season.
SEASON_GAME_COUNTS_SQL = _g_sql("""
SELECT CAST(year(date) + CASE WHEN month(date) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
       count(DISTINCT game_id) AS games, count(*) AS team_games
FROM g GROUP BY 1
""")

#: DuckDB SQL: games whose two rows are not a mirrored home/away pair.
GAME_PAIR_CHECK_SQL = _g_sql("""
, a AS (
  SELECT game_id,
         count(*) FILTER (WHERE home) AS n_home,
         count(*) FILTER (WHERE NOT home) AS n_away,
         any_value(team) FILTER (WHERE home) AS h_team, any_value(opp) FILTER (WHERE home) AS h_opp,
         any_value(tm_score) FILTER (WHERE home) AS h_tm, any_value(opp_score) FILTER (WHERE home) AS h_os,
         any_value(team) FILTER (WHERE NOT home) AS a_team, any_value(opp) FILTER (WHERE NOT home) AS a_opp,
         any_value(tm_score) FILTER (WHERE NOT home) AS a_tm,
         any_value(opp_score) FILTER (WHERE NOT home) AS a_os,
         min(home_margin) AS mn, max(home_margin) AS mx,
         count(*) FILTER (WHERE home_margin IS NULL) AS null_margins
  FROM g GROUP BY game_id),
c AS (
  SELECT game_id, n_home, n_away,
         (n_home = 1 AND n_away = 1 AND coalesce(a_tm = h_os AND a_os = h_tm AND a_opp = h_team
                                               AND h_opp = a_team, false)) AS mirrored,
         (n_home = 1 AND null_margins = 0 AND coalesce(mn = h_tm - h_os AND mx = h_tm - h_os, false))
           AS margin_ok
  FROM a)
SELECT * FROM c WHERE NOT (mirrored AND margin_ok)
""")
