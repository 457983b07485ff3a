"""Legacy player tables: name-to-id lookup, injury reports, player game logs and season profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import strip_ws
from courtline.operators.common import small_side
from courtline.sources.player_stats import SCAN_PLAYER_STATS_SQL

#: The 17 numeric columns of a player's advanced game log, in page order.
PLAYER_LOG_NUMBERS = ["gs", "mp", "ts_pct", "efg_pct", "orb_pct", "drb_pct", "trb_pct",
                      "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ortg", "drtg",
                      "gmsc", "bpm", "pm"]

SITE_ID_COLUMNS = {"stats": "stats_site_id", "league": "league_site_id"}


def lookup_name(raw) -> F.Column:
    """``'Last, First'`` as ``'First Last'`` (split at the first comma, parts trimmed)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    pos = F.instr(raw, ",")
    last = strip_ws(F.substring_index(raw, ",", 1))
    first = strip_ws(F.substr(raw, pos + 1))
    return F.when(pos > 0, F.concat_ws(" ", first, last)).otherwise(strip_ws(raw))


def player_id_lookup(injuries: DataFrame, player_ids: DataFrame, site: str = "stats") -> DataFrame:
    """Site id of every distinct injured player name, matched case-insensitively.

    Among several listed rows for one name the highest ``row_no`` wins. For the
    league site a trailing ``.0`` on the id is removed. A miss gives null.
    """
    if site not in SITE_ID_COLUMNS:
        raise ValueError(f"unknown site {site!r}; use one of {sorted(SITE_ID_COLUMNS)}")
    id_col = F.col(SITE_ID_COLUMNS[site])
    if site == "league":
        id_col = F.regexp_replace(id_col, r"\.0$", "")
    ids = (player_ids.select(F.lower(strip_ws("name")).alias("_k"), "row_no", id_col.alias("site_id"))
           .groupBy("_k").agg(F.max_by("site_id", "row_no").alias("site_id")))
    names = injuries.select("player_name").distinct().withColumn(
        "lookup_name", lookup_name("player_name"))
    return (names.withColumn("_k", F.lower(F.col("lookup_name")))
            .join(small_side(ids), "_k", "left")
            .select("player_name", "lookup_name", "site_id"))


def consolidate_injuries(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack extracted report pages, trim column names, drop columns null in every row.

    The all-null test is one aggregation (a count per column) over the stack.
    """
    out = None
    for f in frames:
        f = f.toDF(*[c.strip() for c in f.columns])
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if out is None:
        raise ValueError("no injury report pages")
    counts = out.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in out.columns]).first()
    keep = [c for c in out.columns if counts[c] > 0]
    return out.select(*[F.col(f"`{c}`") for c in keep])


def clean_player_log(logs: DataFrame) -> DataFrame:
    """Player game logs as landed to typed rows.

    Repeated header rows are dropped; venue becomes ``Home``/``Away``; a result
    like ``W (+7)`` splits into ``W`` and margin 7; ``mp`` (``mm:ss``) becomes
    minutes; the other numbers become doubles; ``age`` is dropped. Did-not-play
    rows stay, with null numbers and ``played`` false.
    """
    body = logs.filter(~F.col("rk").eqNullSafe("Rk"))
    venue = strip_ws(F.coalesce(F.col("venue"), F.lit("")))
    result = F.col("result")
    mp = strip_ws("mp")
    minutes = F.when(mp.rlike(r"^\d+:\d{1,2}$"),
                     F.split(mp, ":").getItem(0).try_cast("double")
                     + F.split(mp, ":").getItem(1).try_cast("double") / 60.0)
    numbers = {c: strip_ws(c).try_cast("double") for c in PLAYER_LOG_NUMBERS}
    numbers["mp"] = minutes
    return body.select(
        "player_site_id", "season",
        strip_ws("rk").try_cast("int").alias("rk"),
        strip_ws("g").try_cast("int").alias("g"),
        F.try_to_date(strip_ws("date"), "yyyy-MM-dd").alias("date"),
        "tm",
        F.when(venue == "", "Home").when(venue == "@", "Away").alias("home_away"),
        "opp",
        strip_ws(F.regexp_extract(result, r"^([^(]*)", 1)).alias("result"),
        F.regexp_extract(result, r"\(\s*([+-]?\d+)\s*\)", 1).try_cast("int").alias("margin"),
        *[v.alias(k) for k, v in numbers.items()],
        (strip_ws(F.coalesce(F.col("g"), F.lit(""))) != "").alias("played"),
    )


#: Advanced statistics averaged per player season; the rest are totals.
ADVANCED_STATS = ["ts_pct", "efg_pct", "orb_pct", "drb_pct", "trb_pct", "ast_pct", "stl_pct",
                  "blk_pct", "tov_pct", "usg_pct", "ortg", "drtg", "bpm"]


def player_season_stats(clean_logs: DataFrame) -> DataFrame:
    """Season statistics per player and team from cleaned game logs, long form by ``kind``.

    ``advanced``: minutes-weighted means of the rate statistics (null without minutes); ``totals``:
    games, starts, minutes, plus-minus and game score summed.
    """
    played = clean_logs.filter("played")
    keys = ["player_site_id", "season", F.col("tm").alias("team")]
    w = F.coalesce(F.col("mp"), F.lit(0.0))
    adv = played.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"), F.sum("mp").alias("minutes"),
        *[F.try_divide(F.sum(F.col(c) * w), F.sum(F.when(F.col(c).isNotNull(), w))).alias(c)
          for c in ADVANCED_STATS])
    tot = played.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"), F.sum("gs").alias("starts"),
        F.sum("mp").alias("minutes"), F.sum("pm").alias("pm"), F.sum("gmsc").alias("gmsc"))
    return (adv.withColumn("kind", F.lit("advanced"))
            .unionByName(tot.withColumn("kind", F.lit("totals")), allowMissingColumns=True))


#: Columns of a player season: the kind of statistics that each comes from, and the statistic.
PROFILE_COLUMNS = {
    **{name: ("totals", name) for name in ("games", "minutes_played", "points", "total_rb", "assists")},
    **{name: ("advanced", name) for name in ("ts_percent", "usage_percent", "win_shares")},
    **{f"playoff_{name}": ("playoff_totals", name) for name in ("games", "minutes_played", "points", "total_rb", "assists")},
}


def player_season_profiles(records: DataFrame) -> DataFrame:
    """One row per player, season and team: totals, advanced rates and playoff totals side by side.

    ``records`` come from :func:`courtline.sources.player_stats.scan_player_stats`. The last of a
    player's records in a response counts; a kind without one gives nulls. The name comes from the
    totals, else the advanced rates, else the playoffs. Records without a player id are left out.
    """
    stats = sorted({stat for _, stat in PROFILE_COLUMNS.values()})
    kinds = list(dict.fromkeys(kind for kind, _ in PROFILE_COLUMNS.values()))
    seasons = records.where("player_id is not null").groupBy("player_id", "season", "team").agg(*[
        F.max_by(F.struct("player_name", *stats), F.when(F.col("kind") == kind, F.col("position"))).alias(kind) for kind in kinds])
    return seasons.select(
        "player_id", "season", "team", F.coalesce(*[F.col(kind)["player_name"] for kind in kinds]).alias("player_name"),
        *[F.col(kind)[stat].alias(name) for name, (kind, stat) in PROFILE_COLUMNS.items()])


#: DuckDB SQL: the player seasons of all responses, from the records of SCAN_PLAYER_STATS_SQL.
PLAYER_SEASON_PROFILES_SQL = f"""
WITH records AS ({SCAN_PLAYER_STATS_SQL}),
last AS (SELECT * FROM records WHERE player_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY kind, season, team, player_id ORDER BY position DESC) = 1),
keys AS (SELECT DISTINCT player_id, season, team FROM last)
SELECT k.player_id, k.season, k.team, coalesce(t.player_name, a.player_name, p.player_name) AS player_name,
       t.games, t.minutes_played, t.points, t.total_rb, t.assists, a.ts_percent, a.usage_percent, a.win_shares,
       p.games AS playoff_games, p.minutes_played AS playoff_minutes_played, p.points AS playoff_points,
       p.total_rb AS playoff_total_rb, p.assists AS playoff_assists
FROM keys k
LEFT JOIN last t ON t.kind = 'totals' AND (t.player_id, t.season, t.team) = (k.player_id, k.season, k.team)
LEFT JOIN last a ON a.kind = 'advanced' AND (a.player_id, a.season, a.team) = (k.player_id, k.season, k.team)
LEFT JOIN last p ON p.kind = 'playoff_totals' AND (p.player_id, p.season, p.team) = (k.player_id, k.season, k.team)
"""

#: DuckDB SQL: stats-site id of each distinct injured player name (last listed row wins).
PLAYER_ID_LOOKUP_SQL = """
WITH ids AS (SELECT lower(trim(name)) AS k, arg_max_null(stats_site_id, row_no) AS site_id
             FROM player_ids GROUP BY 1),
n AS (SELECT DISTINCT player_name FROM injury_rows),
l AS (SELECT player_name,
             CASE WHEN strpos(player_name, ',') > 0
                  THEN trim(substr(player_name, strpos(player_name, ',') + 1)) || ' '
                       || trim(split_part(player_name, ',', 1))
                  ELSE trim(player_name) END AS lookup_name
      FROM n)
SELECT l.player_name, l.lookup_name, ids.site_id FROM l LEFT JOIN ids ON ids.k = lower(l.lookup_name)
"""

#: DuckDB SQL: the injury rows with the column that is null throughout (notes) removed.
CONSOLIDATE_INJURIES_SQL = """
SELECT report_time, page, game_date, game_time, matchup, team, player_name, current_status, reason
FROM injury_rows
"""

#: DuckDB SQL: the player id list as exported and read back.
PLAYER_IDS_ROUND_TRIP_SQL = "SELECT row_no, name, stats_site_id, league_site_id FROM player_ids"
