"""Key checks without a database: parent filters, missing parents, duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import strip_ws
from courtline.schemas import GAME_LOG_KEY, ODDS_KEY


def parent_keys(game_logs: DataFrame) -> DataFrame:
    """Distinct (game_id, team) keys of game logs."""
    return game_logs.select(*GAME_LOG_KEY).distinct()


def odds_fk_filter(odds: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Quotes whose (game_id, team) has a game log; repeats kept (a semi join never multiplies)."""
    return odds.join(parent_keys(game_logs), GAME_LOG_KEY, "left_semi").select(*odds.columns)


def odds_fk_orphans(odds: DataFrame, game_logs: DataFrame) -> DataFrame:
    """The complement of :func:`odds_fk_filter` (null keys included)."""
    return odds.join(parent_keys(game_logs), GAME_LOG_KEY, "left_anti").select(*odds.columns)


def odds_fk_missing_keys(odds: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Distinct non-null (game_id, team) of quotes with no game log, with their quote count."""
    return (odds_fk_orphans(odds, game_logs).dropna(subset=GAME_LOG_KEY)
            .groupBy(*GAME_LOG_KEY).agg(F.count(F.lit(1)).alias("n_quotes")))


def duplicate_keys(df: DataFrame, relation: str, key_parts: list) -> DataFrame:
    """Keys occurring more than once: relation, key (parts joined by '|'), n."""
    key = F.concat_ws("|", *key_parts)
    return (df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(relation).alias("relation"), "key", "n"))


def key_cardinality_check(log_records: DataFrame, odds: DataFrame) -> DataFrame:
    """Duplicate keys where a table expects them unique.

    'game_logs': exported rows with a parseable date, keyed by trimmed
    (game_id, team) before any dedupe. 'odds': prepared quotes keyed by
    (game_id, bookmaker_key, snapshot_time_pacific in UTC text).
    """
    logs = log_records.filter(F.try_to_date(strip_ws("date"), "yyyy-MM-dd").isNotNull())
    g = duplicate_keys(logs, "game_logs", [strip_ws("game_id"), strip_ws("team")])
    o = duplicate_keys(odds, "odds", [F.col("game_id"), F.col("bookmaker_key"),
                                      F.date_format(ODDS_KEY[2], "yyyy-MM-dd HH:mm:ss")])
    return g.unionByName(o)


def _keys_sql(body: str) -> str:
    from courtline.operators.odds import PREPARED_ODDS_SQL
    from courtline.sources.tables import GAME_LOGS_FROM_EXPORT_SQL
    return "WITH " + GAME_LOGS_FROM_EXPORT_SQL + ", " + PREPARED_ODDS_SQL + body


#: DuckDB SQL: prepared quotes whose (game_id, team) has a game log.
ODDS_FK_FILTER_SQL = _keys_sql("""
SELECT * FROM o WHERE EXISTS (SELECT 1 FROM g WHERE g.game_id = o.game_id AND g.team = o.team)
""")

#: DuckDB SQL: (game_id, team) of prepared quotes with no game log, with their quote count.
ODDS_FK_MISSING_KEYS_SQL = _keys_sql("""
SELECT game_id, team, count(*) AS n_quotes FROM o
WHERE game_id IS NOT NULL AND team IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.game_id = o.game_id AND g.team = o.team)
GROUP BY game_id, team
""")

#: DuckDB SQL: keys occurring more than once in the game-log export and the prepared odds.
KEY_CARDINALITY_CHECK_SQL = _keys_sql("""
SELECT 'game_logs' AS relation, concat_ws('|', trim(game_id), trim(team)) AS key, count(*) AS n
FROM log_records WHERE TRY_STRPTIME(trim(date), '%Y-%m-%d') IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'odds', concat_ws('|', game_id, bookmaker_key,
                         strftime(snapshot_time_pacific, '%Y-%m-%d %H:%M:%S')), count(*)
FROM o GROUP BY 2 HAVING count(*) > 1
""")

#: DuckDB SQL: the odds table a strict load stores from empty: prepared quotes with a game
#: log, one per (game_id, bookmaker_key, snapshot_time_pacific), first by point then price.
KEYED_ODDS_LOAD_SQL = _keys_sql("""
, k AS (SELECT * FROM o WHERE EXISTS (SELECT 1 FROM g WHERE g.game_id = o.game_id AND g.team = o.team))
SELECT * EXCLUDE (rn) FROM (
  SELECT k.*, row_number() OVER (
    PARTITION BY game_id, bookmaker_key, snapshot_time_pacific
    ORDER BY point ASC NULLS LAST, price ASC NULLS LAST, snapshot_time_utc ASC NULLS LAST,
             timestamp ASC NULLS LAST, bookmaker_title ASC NULLS LAST) AS rn
  FROM k)
WHERE rn = 1
""")
