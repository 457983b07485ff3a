"""Odds operators: flatten nested snapshots, map team names, key home-side quotes.

Grain notes for scale: flattening is a chain of generators inside one stage (no
shuffle); name-to-code mapping joins a size-checked broadcast of the team
dimension, so preparing quotes is a map-only pipeline over the largest table.
Only the per-key "latest" and "first" choices shuffle, by a high-cardinality
key (game, book, team), with a partial top-1 before the exchange.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import (
    NEW_YORK, PACIFIC, local_date, local_day_start, parse_instant, snapshot_calendar,
    snapshot_file_parts, strip_ws, with_parsed_literal,
)
from courtline.operators.common import first_per_key, small_side
from courtline.schemas import BOOKMAKERS, GAMES, ODDS_COLUMNS, ODDS_KEY

# --------------------------------------------------------------------------- parsing


def parse_bookmakers(polls: DataFrame) -> DataFrame:
    """Each live poll row with its ``bookmakers`` text parsed into a typed nested list.

    Columns: file_name, id, bookmakers (null when the text is not one complete
    literal list), parse_ok. ``[]`` parses to an empty list.
    """
    parsed = with_parsed_literal(polls.select("file_name", "id", "bookmakers"), "bookmakers",
                                 "parsed", BOOKMAKERS)
    return parsed.select("file_name", "id", F.col("parsed").alias("bookmakers"),
                         F.col("parsed").isNotNull().alias("parse_ok"))


def _explode_books(df: DataFrame, keep: list[str]) -> DataFrame:
    """Books, markets and outcomes of a ``bookmakers`` column, one row per outcome.

    An empty or missing list at any level leaves one row with null fields below it.
    """
    books = df.select(*keep, F.explode_outer("bookmakers").alias("b"))
    markets = books.select(
        *keep,
        F.col("b.key").alias("bookmaker_key"),
        F.col("b.title").alias("bookmaker_title"),
        F.col("b.last_update").alias("bookmaker_last_update"),
        F.explode_outer("b.markets").alias("m"),
    )
    book_cols = ["bookmaker_key", "bookmaker_title", "bookmaker_last_update"]
    outcomes = markets.select(
        *keep, *book_cols,
        F.col("m.last_update").alias("market_last_update"),
        F.explode_outer("m.outcomes").alias("o"),
    )
    return outcomes.select(
        *keep, *book_cols, "market_last_update",
        F.col("o.name").alias("name"),
        F.col("o.price").cast("double").alias("price"),
        F.col("o.point").cast("double").alias("point"),
    )


_GAME_COLS = ["id", "commence_time", "home_team", "away_team"]
_SNAPSHOT_COLS = ["snapshot_time_pacific", "snapshot_time_utc"]


def flatten_live_odds(polls: DataFrame) -> DataFrame:
    """Live polls (one row per poll file and game) to one row per game, book and outcome.

    ``sport_key``, ``sport_title`` and the market key are dropped; text is not
    trimmed; repeated poll rows give repeated output rows.
    """
    keep = _GAME_COLS + _SNAPSHOT_COLS
    df = with_parsed_literal(polls.select(*keep, F.col("bookmakers").alias("_text")), "_text",
                             "bookmakers", BOOKMAKERS).drop("_text")
    return _explode_books(df, keep)


def flatten_live_odds_with_file(polls: DataFrame) -> DataFrame:
    """:func:`flatten_live_odds` that also keeps each row's ``file_name``."""
    keep = ["file_name"] + _GAME_COLS + _SNAPSHOT_COLS
    df = with_parsed_literal(polls.select(*keep, F.col("bookmakers").alias("_text")), "_text",
                             "bookmakers", BOOKMAKERS).drop("_text")
    return _explode_books(df, keep)


_FILE_COLS = ["file_name", "timestamp", "previous_timestamp", "next_timestamp"]


def parse_snapshot_games(days: DataFrame) -> DataFrame:
    """Daily snapshot files with ``games`` = the parsed ``data`` list (null when unparseable)."""
    return with_parsed_literal(days, "data", "games", GAMES)


def flatten_historical_odds(days: DataFrame) -> DataFrame:
    """Daily historical snapshot files to one row per game, book and outcome.

    A file whose ``data`` is empty or unparseable gives no rows; a game with no
    books gives one row with null book, market and outcome fields. Each row
    keeps the file's name, cursor and snapshot columns as text.
    """
    parsed = days if "games" in days.columns else parse_snapshot_games(days)
    # explode_outer plus a filter after it: a plain explode would let Catalyst
    # infer a size filter that copies the whole parse below the generator.
    games = parsed.select(
        *_FILE_COLS, *_SNAPSHOT_COLS, F.explode_outer("games").alias("g")
    ).filter(F.col("g").isNotNull())
    per_game = games.select(
        *_FILE_COLS,
        *[F.col(f"g.{c}").alias(c) for c in _GAME_COLS],
        *_SNAPSHOT_COLS,
        F.col("g.bookmakers").alias("bookmakers"),
    )
    return _explode_books(per_game, _FILE_COLS + _GAME_COLS + _SNAPSHOT_COLS)


def flatten_stage_counts(days: DataFrame) -> DataFrame:
    """Row counts after each flattening level, counting an empty or missing list as one row.

    One row: files, games, books, markets, outcomes. Computed per file with
    higher-order functions and summed, so nothing is exploded.
    """
    days = parse_snapshot_games(days.select("data"))
    games = F.coalesce(F.col("games"), F.array().cast(GAMES))

    def at_least_one(n):
        return F.greatest(F.coalesce(n, F.lit(0)), F.lit(1)).cast("long")

    def outcomes_of_market(m):
        return at_least_one(F.size(m["outcomes"]))

    def markets_of_book(b):
        return at_least_one(F.size(b["markets"]))

    def outcomes_of_book(b):
        ms = b["markets"]
        return F.when(F.coalesce(F.size(ms), F.lit(0)) <= 0, F.lit(1).cast("long")).otherwise(
            F.aggregate(ms, F.lit(0).cast("long"), lambda acc, m: acc + outcomes_of_market(m)))

    def sum_over_books(g, per_book):
        bs = g["bookmakers"]
        return F.when(F.coalesce(F.size(bs), F.lit(0)) <= 0, F.lit(1).cast("long")).otherwise(
            F.aggregate(bs, F.lit(0).cast("long"), lambda acc, b: acc + per_book(b)))

    def sum_over_games(per_game):
        return F.when(F.size(games) <= 0, F.lit(1).cast("long")).otherwise(
            F.aggregate(games, F.lit(0).cast("long"), lambda acc, g: acc + per_game(g)))

    per_file = days.select(
        at_least_one(F.size(games)).alias("games"),
        sum_over_games(lambda g: at_least_one(F.size(g["bookmakers"]))).alias("books"),
        sum_over_games(lambda g: sum_over_books(g, markets_of_book)).alias("markets"),
        sum_over_games(lambda g: sum_over_books(g, outcomes_of_book)).alias("outcomes"),
    )
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ["games", "books", "markets", "outcomes"]],
    )


# --------------------------------------------------------------------------- team names


def team_codes(teams: DataFrame) -> DataFrame:
    """Full name (primary or alias) to three-letter code, checked small enough to broadcast."""
    return small_side(teams.select("full_name", "code").dropna())


def team_code_lookup(flat: DataFrame, teams: DataFrame) -> DataFrame:
    """Every distinct team name the feed uses (home, away, outcome) mapped to its code.

    Matching is exact and case-sensitive on the name trimmed at both ends; a miss
    gives a null code and ``mapped`` false.
    """
    names = (flat.select(F.explode(F.array("home_team", "away_team", "name")).alias("raw_name"))
             .dropna().distinct())
    codes = team_codes(teams).withColumnRenamed("full_name", "_trimmed")
    return (names.withColumn("_trimmed", strip_ws("raw_name"))
            .join(codes, "_trimmed", "left")
            .select("raw_name", "code", F.col("code").isNotNull().alias("mapped")))


# --------------------------------------------------------------------------- preparation


def _maybe(df: DataFrame, name: str, cast: str | None = None):
    if name in df.columns:
        return F.col(name) if cast is None else F.col(name).try_cast(cast)
    return F.lit(None).cast(cast or "string")


def prepare_odds_split(flat: DataFrame, teams: DataFrame, keep: tuple[str, ...] = ()
                       ) -> tuple[DataFrame, DataFrame]:
    """Flat quotes to the keyed odds schema, plus the rejected rows with a reason.

    Kept rows are home-side quotes (trimmed outcome name equals trimmed home
    team) whose home and away names both map to a code. ``game_id`` is the New
    York date of tip-off, home code and away code. Times become instants.
    """
    codes = team_codes(teams)
    t = flat.select(
        "*",
        strip_ws("home_team").alias("_home"),
        strip_ws("away_team").alias("_away"),
        strip_ws("name").alias("_name"),
    )
    t = (t.join(codes.select(F.col("full_name").alias("_home"), F.col("code").alias("_hc")),
                "_home", "left")
          .join(codes.select(F.col("full_name").alias("_away"), F.col("code").alias("_ac")),
                "_away", "left"))
    commence = parse_instant("commence_time")
    game_id = F.concat(F.date_format(local_date(commence, NEW_YORK), "yyyy-MM-dd"),
                       F.lit("-"), F.col("_hc"), F.lit("-"), F.col("_ac"))
    reason = (F.when(~F.coalesce(F.col("_name") == F.col("_home"), F.lit(False)), "not_home_side")
              .when(F.col("_hc").isNull(), "unmapped_home")
              .when(F.col("_ac").isNull(), "unmapped_away")
              .when(game_id.isNull(), "no_game_id"))
    t = t.withColumn("_reject", reason)
    kept = _keyed_columns(t.filter(F.col("_reject").isNull()), keep)
    rejects = t.filter(F.col("_reject").isNotNull()).drop("_home", "_away", "_name", "_hc", "_ac") \
        .withColumnRenamed("_reject", "reject_reason")
    return kept, rejects


def _keyed_columns(t: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The 13 odds columns from trimmed names (_home, _away) and their codes (_hc, _ac)."""
    commence = parse_instant("commence_time")
    game_id = F.concat(F.date_format(local_date(commence, NEW_YORK), "yyyy-MM-dd"),
                       F.lit("-"), F.col("_hc"), F.lit("-"), F.col("_ac"))
    return t.select(
        parse_instant(_maybe(t, "timestamp")).alias("timestamp"),
        parse_instant("snapshot_time_pacific").alias("snapshot_time_pacific"),
        parse_instant("snapshot_time_utc").alias("snapshot_time_utc"),
        commence.alias("commence_time"),
        F.col("_hc").alias("home_team"),
        F.col("_ac").alias("away_team"),
        "bookmaker_key",
        "bookmaker_title",
        parse_instant("bookmaker_last_update").alias("bookmaker_last_update"),
        F.col("_hc").alias("team"),
        F.col("price").try_cast("double").alias("price"),
        F.col("point").try_cast("double").alias("point"),
        game_id.alias("game_id"),
        *keep,
    )


def prepare_odds(flat: DataFrame, teams: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed home-side quotes (13 columns, then any ``keep`` columns).

    Same rows as the kept part of :func:`prepare_odds_split`, planned for the
    common case: the home-side test runs first, so only home-side quotes reach
    the (broadcast) name lookups and the time parsing.
    """
    codes = team_codes(teams)
    t = flat.select("*", strip_ws("home_team").alias("_home"), strip_ws("away_team").alias("_away"),
                    strip_ws("name").alias("_name"))
    t = t.filter(F.col("_name") == F.col("_home"))
    t = (t.join(codes.select(F.col("full_name").alias("_home"), F.col("code").alias("_hc")),
                "_home", "inner")
          .join(codes.select(F.col("full_name").alias("_away"), F.col("code").alias("_ac")),
                "_away", "inner"))
    return _keyed_columns(t, keep).filter(F.col("game_id").isNotNull())


def outcome_key(flat: DataFrame) -> DataFrame:
    """Rename the feed id to ``game_id`` and add ``id_bookmaker_name`` keys (null if a part is)."""
    return flat.select(
        F.col("id").alias("game_id"), "bookmaker_key", "name", "snapshot_time_utc",
        F.concat("id", F.lit("_"), "bookmaker_key", F.lit("_"), "name").alias("outcome_key"),
    )


def first_quote_per_key(odds: DataFrame) -> DataFrame:
    """One quote per odds key, the first by point then price ascending (nulls last)."""
    return first_per_key(
        odds, ODDS_KEY,
        [F.col("point").asc_nulls_last(), F.col("price").asc_nulls_last(),
         F.col("snapshot_time_utc").asc_nulls_last(), F.col("timestamp").asc_nulls_last(),
         F.col("bookmaker_title").asc_nulls_last()],
    ).select(*ODDS_COLUMNS)


def latest_quote(odds: DataFrame, order_col: str = "timestamp") -> DataFrame:
    """The newest quote per (game_id, bookmaker_key, team).

    Newest by ``order_col`` (nulls rank below any value), ties broken by the
    latest ``snapshot_time_utc``. Without ``order_col`` the snapshot time alone
    decides. Quotes after tip-off are not excluded.
    """
    order = []
    if order_col in odds.columns:
        order.append(F.col(order_col).desc_nulls_last())
    order += [F.col("snapshot_time_utc").desc_nulls_last(),
              F.col("snapshot_time_pacific").desc_nulls_last(),
              F.col("point").asc_nulls_last(), F.col("price").asc_nulls_last()]
    return first_per_key(odds, ["game_id", "bookmaker_key", "team"], order).select(*odds.columns)


# --------------------------------------------------------------------------- profiles of prepared odds


def odds_coverage(odds: DataFrame) -> DataFrame:
    """First and last tip-off (instant and New York date) and distinct Pacific fetch days."""
    agg = odds.agg(
        F.min("commence_time").alias("first_commence"),
        F.max("commence_time").alias("last_commence"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(local_date("snapshot_time_pacific", PACIFIC)).alias("_days"),
    )
    return agg.select(
        "first_commence", "last_commence",
        local_date("first_commence", NEW_YORK).alias("first_date"),
        local_date("last_commence", NEW_YORK).alias("last_date"),
        F.when(F.col("_n") > 0, F.col("_days")).cast("long").alias("fetch_days"),
    )


def quotes_after_tipoff(odds: DataFrame) -> DataFrame:
    """Per bookmaker: quotes, quotes taken at or after tip-off, and their share."""
    return (odds.groupBy("bookmaker_key")
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 F.count_if(F.col("snapshot_time_utc") >= F.col("commence_time"))
                 .alias("n_after_tipoff"))
            .withColumn("share_after", F.col("n_after_tipoff") / F.col("n_quotes")))


# --------------------------------------------------------------------------- snapshot files and days


def snapshot_file_window(file_names: DataFrame, since, until) -> DataFrame:
    """Distinct well-formed snapshot file names whose date lies in ``[since, until]``."""
    parts = snapshot_file_parts("file_name")
    return (file_names.select("file_name", parts["file_date"].alias("file_date"),
                              parts["hhmm"].alias("hhmm"))
            .filter(F.col("file_date").between(F.lit(since).cast("date"),
                                               F.lit(until).cast("date")))
            .distinct())


def _as_date(d) -> F.Column:
    return F.lit(d.isoformat() if isinstance(d, date) else d).cast("date")


def missing_snapshot_days(file_names: DataFrame, since, until, slot: str = "0900",
                          zone: str = PACIFIC) -> DataFrame:
    """(prefix, day) pairs in ``[since, until]`` with no file for the daily ``slot``.

    Leagues are the distinct prefixes seen in ``file_names``; each expands to its
    calendar with a generator, then an anti join removes the days that landed.
    """
    parts = snapshot_file_parts("file_name")
    files = file_names.select(parts["prefix"].alias("prefix"),
                              parts["file_date"].alias("day"),
                              parts["hhmm"].alias("hhmm")).filter(F.col("prefix").isNotNull())
    lo, hi = _as_date(since), _as_date(until)
    calendar = (files.select("prefix").distinct()
                .select("prefix", F.explode(F.when(lo <= hi, F.sequence(lo, hi))
                                            .otherwise(F.array().cast("array<date>"))).alias("day")))
    landed = files.filter(F.col("hhmm") == slot).select("prefix", "day").distinct()
    missing = calendar.join(landed, ["prefix", "day"], "left_anti")
    return snapshot_calendar(missing, slot, zone).select(
        "prefix", "day", F.col("snapshot_utc").alias("expected_utc"),
        F.col("hhmm").alias("expected_label"))


def snapshots_per_pacific_day(polls: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Poll rows and files per local calendar day with the day's half-open UTC bounds."""
    day = local_date(parse_instant("snapshot_time_utc"), zone)
    per_day = (polls.groupBy(day.alias("day"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("file_name").alias("n_files")))
    start = local_day_start("day", zone)
    end = local_day_start(F.date_add("day", 1), zone)
    return per_day.filter(F.col("day").isNotNull()).select(
        "day", start.alias("start_utc"), end.alias("end_utc"),
        ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("int").alias("hours"),
        "n_rows", "n_files",
    )


#: DuckDB SQL of the prepared odds (a CTE body named ``o``): home-side quotes with
#: codes, the New York-dated game id and instants as UTC timestamps.
PREPARED_ODDS_SQL = """
codes AS (SELECT full_name, code FROM team_names WHERE full_name IS NOT NULL AND code IS NOT NULL),
o AS (
  SELECT (TRY_CAST(f.timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS timestamp,
         (TRY_CAST(f.snapshot_time_pacific AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS snapshot_time_pacific,
         (TRY_CAST(f.snapshot_time_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS snapshot_time_utc,
         (TRY_CAST(f.commence_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS commence_time,
         hc.code AS home_team, ac.code AS away_team, f.bookmaker_key, f.bookmaker_title,
         (TRY_CAST(f.bookmaker_last_update AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS bookmaker_last_update,
         hc.code AS team, TRY_CAST(f.price AS DOUBLE) AS price, TRY_CAST(f.point AS DOUBLE) AS point,
         strftime((TRY_CAST(f.commence_time AS TIMESTAMPTZ) AT TIME ZONE 'America/New_York')::DATE,
                  '%Y-%m-%d') || '-' || hc.code || '-' || ac.code AS game_id
  FROM flat_odds f
  JOIN codes hc ON hc.full_name = trim(f.home_team)
  JOIN codes ac ON ac.full_name = trim(f.away_team)
  WHERE trim(f.name) = trim(f.home_team))
"""

#: DuckDB SQL: newest quote per (game_id, bookmaker_key, team) as a CTE named ``lq``.
LATEST_QUOTE_SQL = """
lq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.*, row_number() OVER (
      PARTITION BY game_id, bookmaker_key, team
      ORDER BY timestamp DESC NULLS LAST, snapshot_time_utc DESC NULLS LAST,
               snapshot_time_pacific DESC NULLS LAST, point ASC NULLS LAST,
               price ASC NULLS LAST) AS rn
    FROM o)
  WHERE rn = 1)
"""

#: DuckDB SQL: every distinct feed team name with its code.
TEAM_CODE_LOOKUP_SQL = """
WITH names AS (
  SELECT DISTINCT n AS raw_name FROM (
    SELECT home_team AS n FROM flat_odds UNION ALL SELECT away_team FROM flat_odds
    UNION ALL SELECT name FROM flat_odds) WHERE n IS NOT NULL)
SELECT names.raw_name, t.code, t.code IS NOT NULL AS mapped
FROM names LEFT JOIN team_names t ON t.full_name = trim(names.raw_name)
"""

#: DuckDB SQL: outcome keys of flat quotes.
OUTCOME_KEY_SQL = """
SELECT id AS game_id, bookmaker_key, name, snapshot_time_utc,
       id || '_' || bookmaker_key || '_' || name AS outcome_key
FROM flat_odds
"""

#: DuckDB SQL: time extent of the prepared odds.
ODDS_COVERAGE_SQL = "WITH " + PREPARED_ODDS_SQL + """
SELECT min(commence_time) AS first_commence, max(commence_time) AS last_commence,
       ((min(commence_time) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')::DATE AS first_date,
       ((max(commence_time) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')::DATE AS last_date,
       CASE WHEN count(*) > 0 THEN count(DISTINCT ((snapshot_time_pacific AT TIME ZONE 'UTC')
            AT TIME ZONE 'America/Los_Angeles')::DATE) END AS fetch_days
FROM o
"""

#: DuckDB SQL: quotes taken at or after tip-off per bookmaker.
QUOTES_AFTER_TIPOFF_SQL = "WITH " + PREPARED_ODDS_SQL + """
SELECT bookmaker_key, count(*) AS n_quotes,
       count(*) FILTER (WHERE snapshot_time_utc >= commence_time) AS n_after_tipoff,
       count(*) FILTER (WHERE snapshot_time_utc >= commence_time) / count(*) AS share_after
FROM o GROUP BY bookmaker_key
"""

_FILE_RE = r"'^([a-z0-9]+)odds_(\d{4}-\d{2}-\d{2})_(\d{4})\.csv$'"

#: DuckDB SQL: well-formed snapshot file names over the whole span of file dates.
SNAPSHOT_FILE_WINDOW_SQL = f"""
SELECT DISTINCT file_name,
       TRY_STRPTIME(regexp_extract(file_name, {_FILE_RE}, 2), '%Y-%m-%d')::DATE AS file_date,
       regexp_extract(file_name, {_FILE_RE}, 3) AS hhmm
FROM (SELECT file_name FROM odds_days UNION ALL SELECT file_name FROM odds_polls)
WHERE regexp_matches(file_name, {_FILE_RE})
  AND TRY_STRPTIME(regexp_extract(file_name, {_FILE_RE}, 2), '%Y-%m-%d') IS NOT NULL
"""

#: DuckDB SQL: league days without a 09:00 Pacific file over the span of file dates.
MISSING_SNAPSHOT_DAYS_SQL = f"""
WITH f AS (
  SELECT regexp_extract(file_name, {_FILE_RE}, 1) AS prefix,
         TRY_STRPTIME(regexp_extract(file_name, {_FILE_RE}, 2), '%Y-%m-%d')::DATE AS day,
         regexp_extract(file_name, {_FILE_RE}, 3) AS hhmm
  FROM odds_days WHERE regexp_matches(file_name, {_FILE_RE})),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM f),
cal AS (
  SELECT prefix, CAST(unnest(generate_series((SELECT lo FROM span)::TIMESTAMP,
                                             (SELECT hi FROM span)::TIMESTAMP,
                                             INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT prefix FROM f))
SELECT cal.prefix, cal.day,
       ((cal.day::TIMESTAMP + INTERVAL 9 HOUR) AT TIME ZONE 'America/Los_Angeles')
         AT TIME ZONE 'UTC' AS expected_utc,
       '0900' AS expected_label
FROM cal
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.prefix = cal.prefix AND f.day = cal.day
                  AND f.hhmm = '0900')
"""

#: DuckDB SQL: poll rows and files per Pacific day with the day's UTC bounds.
SNAPSHOTS_PER_PACIFIC_DAY_SQL = """
WITH p AS (
  SELECT file_name,
         (TRY_CAST(snapshot_time_utc AS TIMESTAMPTZ) AT TIME ZONE 'America/Los_Angeles')::DATE AS day
  FROM odds_polls),
d AS (SELECT day, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
      FROM p WHERE day IS NOT NULL GROUP BY day)
SELECT day,
       (day::TIMESTAMP AT TIME ZONE 'America/Los_Angeles') AT TIME ZONE 'UTC' AS start_utc,
       ((day + 1)::TIMESTAMP AT TIME ZONE 'America/Los_Angeles') AT TIME ZONE 'UTC' AS end_utc,
       CAST((epoch((day + 1)::TIMESTAMP AT TIME ZONE 'America/Los_Angeles')
             - epoch(day::TIMESTAMP AT TIME ZONE 'America/Los_Angeles')) / 3600 AS INTEGER) AS hours,
       n_rows, n_files
FROM d
"""
