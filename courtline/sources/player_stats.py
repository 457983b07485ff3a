"""Landed responses with player season statistics, read as semi-structured data.

A response is one body for a kind of statistics, a season and a team. Bodies are parsed once, to
``VARIANT``, so a field that some records lack or that changes its type spoils neither the record
nor the response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.common import first_per_key

#: The kinds of statistics: regular season rates and totals, and playoff totals.
KINDS = ("advanced", "totals", "playoff_totals")

#: The statistics of a record: column, field in the response and type.
STATS = {
    "games": ("games", "bigint"), "minutes_played": ("minutesPlayed", "bigint"),
    "points": ("points", "bigint"), "total_rb": ("totalRb", "bigint"), "assists": ("assists", "bigint"),
    "ts_percent": ("tsPercent", "double"), "usage_percent": ("usagePercent", "double"), "win_shares": ("winShares", "double"),
}


def _parsed(responses: DataFrame) -> DataFrame:
    body = F.try_parse_json("body")
    return responses.select("response_no", "kind", "season", "team", "body", body.alias("_json")).withColumn(
        "_records", F.try_variant_get("_json", "$", "array<variant>"))


def scan_player_stats(responses: DataFrame, start: int | None = None, stop: int | None = None, team: str | None = None,
                      kinds: Sequence[str] = KINDS) -> DataFrame:
    """Player records of landed ``responses``, of the seasons ``start`` to ``stop`` and one team or all.

    ``responses`` has ``response_no``, ``kind``, ``season``, ``team`` and ``body``. Of several
    readable responses for the same kind, season and team only the one landed last counts. One row
    per record: its response and ``position`` there, ``player_id``, ``player_name`` and the
    statistics; a field that is missing, null or of another type is null. Season and team are
    those of the response. Unreadable bodies are left to :func:`player_stats_rejects`.
    """
    wanted = F.col("kind").isin(list(kinds))
    for condition in (start is not None and F.col("season") >= start, stop is not None and F.col("season") <= stop,
                      team is not None and F.col("team") == team):
        wanted = wanted & condition if isinstance(condition, Column) else wanted
    readable = _parsed(responses.where(wanted)).where("_records is not null")
    latest = first_per_key(readable.drop("body", "_json"), ["kind", "season", "team"], [F.desc("response_no")])
    records = latest.select("response_no", "kind", "season", "team", F.posexplode("_records").alias("position", "_record"))
    return records.select("response_no", "kind", "season", "team", "position", *[
        F.try_variant_get("_record", f"$.{field}", kind).alias(name) for name, (field, kind) in {
            "player_id": ("playerId", "string"), "player_name": ("playerName", "string"), **STATS}.items()])


def player_stats_rejects(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a complete JSON list, with a reason.

    ``reason`` is the message of an error object, ``not a list`` for other JSON, and ``cut short``
    for text that is no JSON.
    """
    message = F.try_variant_get("_json", "$.message", "string")
    reason = F.when(F.col("_json").isNull(), "cut short").otherwise(F.coalesce(message, F.lit("not a list")))
    return _parsed(responses).where("_records is null").select("response_no", "kind", "season", "team", reason.alias("reason"))


#: DuckDB SQL: every player record of the responses that count.
SCAN_PLAYER_STATS_SQL = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM player_stats),
latest AS (SELECT * FROM parsed WHERE json_type(j) = 'ARRAY'
           QUALIFY row_number() OVER (PARTITION BY kind, season, team ORDER BY response_no DESC) = 1),
records AS (SELECT response_no, kind, season, team, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS position, j FROM latest),
r AS (SELECT * EXCLUDE (j), json_extract(j, '$[' || position || ']') AS r FROM records)
SELECT response_no, kind, season, team, position, r->>'playerId' AS player_id, r->>'playerName' AS player_name,
       CAST(r->>'games' AS BIGINT) AS games, CAST(r->>'minutesPlayed' AS BIGINT) AS minutes_played,
       CAST(r->>'points' AS BIGINT) AS points, CAST(r->>'totalRb' AS BIGINT) AS total_rb, CAST(r->>'assists' AS BIGINT) AS assists,
       CAST(r->>'tsPercent' AS DOUBLE) AS ts_percent, CAST(r->>'usagePercent' AS DOUBLE) AS usage_percent,
       CAST(r->>'winShares' AS DOUBLE) AS win_shares
FROM r
"""
