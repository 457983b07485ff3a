"""Explicit schemas and column orders of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType, ShortType, StringType,
    StructField, StructType, TimestampType,
)

OUTCOME = StructType([
    StructField("name", StringType()),
    StructField("price", DoubleType()),
    StructField("point", DoubleType()),
])

MARKET = StructType([
    StructField("key", StringType()),
    StructField("last_update", StringType()),
    StructField("outcomes", ArrayType(OUTCOME)),
])

BOOK = StructType([
    StructField("key", StringType()),
    StructField("title", StringType()),
    StructField("last_update", StringType()),
    StructField("markets", ArrayType(MARKET)),
])

BOOKMAKERS = ArrayType(BOOK)

GAME = StructType([
    StructField("id", StringType()),
    StructField("sport_key", StringType()),
    StructField("sport_title", StringType()),
    StructField("commence_time", StringType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("bookmakers", BOOKMAKERS),
])

GAMES = ArrayType(GAME)

#: Columns of a flattened quote (one row per snapshot x game x book x outcome).
FLAT_QUOTE_COLUMNS = [
    "id", "commence_time", "home_team", "away_team", "snapshot_time_pacific",
    "snapshot_time_utc", "bookmaker_key", "bookmaker_title", "bookmaker_last_update",
    "market_last_update", "name", "price", "point",
]

#: Cursor columns only historical snapshots carry.
CURSOR_COLUMNS = ["timestamp", "previous_timestamp", "next_timestamp"]

#: Processed flat odds export layout.
PROCESSED_ODDS = StructType(
    [StructField(c, StringType()) for c in FLAT_QUOTE_COLUMNS[:11]]
    + [StructField("price", DoubleType()), StructField("point", DoubleType())]
    + [StructField(c, StringType()) for c in CURSOR_COLUMNS]
    + [StructField("fetch_date", StringType()), StructField("season", IntegerType()),
       StructField("phase", StringType())]
)

#: The keyed odds table: home-side quotes, typed.
ODDS = StructType([
    StructField("timestamp", TimestampType()),
    StructField("snapshot_time_pacific", TimestampType()),
    StructField("snapshot_time_utc", TimestampType()),
    StructField("commence_time", TimestampType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("bookmaker_key", StringType()),
    StructField("bookmaker_title", StringType()),
    StructField("bookmaker_last_update", TimestampType()),
    StructField("team", StringType()),
    StructField("price", DoubleType()),
    StructField("point", DoubleType()),
    StructField("game_id", StringType()),
])
ODDS_COLUMNS = ODDS.fieldNames()
ODDS_KEY = ["game_id", "bookmaker_key", "snapshot_time_pacific"]

#: Per-team rate statistics of a game log, in table order.
RATE_COLUMNS = [
    "ortg", "drtg", "pace", "ftr", "three_par", "ts_pct", "trb_pct", "ast_pct", "stl_pct",
    "blk_pct", "efg_pct", "tov_pct", "orb_pct", "ft_per_fga", "opp_efg_pct", "opp_tov_pct",
    "opp_orb_pct", "opp_ft_per_fga",
]

#: The keyed game_logs table: one row per team and game.
GAME_LOGS = StructType(
    [
        StructField("game", ShortType()),
        StructField("date", DateType()),
        StructField("home", BooleanType()),
        StructField("opp", StringType()),
        StructField("tm_score", ShortType()),
        StructField("opp_score", ShortType()),
        StructField("ot", BooleanType()),
    ]
    + [StructField(c, DoubleType()) for c in RATE_COLUMNS]
    + [
        StructField("home_margin", ShortType()),
        StructField("team", StringType()),
        StructField("game_id", StringType()),
    ]
)
GAME_LOG_COLUMNS = GAME_LOGS.fieldNames()
GAME_LOG_KEY = ["game_id", "team"]

#: Statistics averaged into rolling form features, in feature order.
FORM_STATS = ["home_margin"] + RATE_COLUMNS

#: Stored column sketches, one row per season and column.
SEASON_SKETCHES = StructType([
    StructField("column_name", StringType()), StructField("n_rows", LongType()), StructField("nulls", LongType()),
    StructField("values_seen", BinaryType()), StructField("ranks", BinaryType()), StructField("season", IntegerType()),
])

FOLD_RESULT = StructType([
    StructField("model", StringType()),
    StructField("fold", StringType()),
    StructField("train_start", DateType()),
    StructField("train_end", DateType()),
    StructField("test_start", DateType()),
    StructField("test_end", DateType()),
    StructField("n_train", LongType()),
    StructField("n_test", LongType()),
    StructField("mae", DoubleType()),
    StructField("rmse", DoubleType()),
    StructField("bias", DoubleType()),
])
