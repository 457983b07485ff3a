"""Quotes that wait for their game, held in the state of a stream instead of a staging table.

Landed polls and landed game-log pages are two streams, joined on the game and the quoted team. A
quote whose game has no log yet stays in the join's state until the log arrives, so a new page
costs a lookup of its own games and not a scan of everything that waits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from courtline.operators.game_logs import page_team_logs
from courtline.operators.odds import flatten_live_odds, prepare_odds
from courtline.schemas import GAME_LOG_KEY, ODDS_COLUMNS
from courtline.session import cut_lineage
from courtline.sinks.store import promote_staged_odds
from courtline.streaming.live_ingest import POLL_SCHEMA

PAGE_SCHEMA = StructType([
    StructField("url", StringType()), StructField("team", StringType()), StructField("season", IntegerType()),
    StructField("phase", StringType()), StructField("fetched_at", TimestampType()), StructField("html", StringType()),
])

#: Keeps waiting quotes on disk, with changes only in each checkpoint.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def quotes_with_games(polls: DataFrame, pages: DataFrame, teams: DataFrame, max_wait: str = "400 days") -> DataFrame:
    """Prepared quotes of a stream of polls, each once its game appears in a stream of game-log pages.

    A quote waits until logs of games ``max_wait`` younger than its own have arrived; then its
    state is freed. A game that several pages show gives its quotes again each time.
    """
    quotes = prepare_odds(flatten_live_odds(polls), teams).withWatermark("commence_time", max_wait)
    logs = page_team_logs(pages).select("game_id", "team", F.col("date").cast("timestamp").alias("played")).withWatermark("played", max_wait)
    # The date in the log is the game's local one, so it can differ from the instant by a day.
    same = " AND ".join(f"q.{key} = g.{key}" for key in GAME_LOG_KEY)
    return quotes.alias("q").join(logs.alias("g"), F.expr(
        f"{same} AND g.played BETWEEN q.commence_time - INTERVAL 2 DAYS AND q.commence_time + INTERVAL 2 DAYS")).select(
        *[F.col(f"q.{c}") for c in ODDS_COLUMNS])


def run_waiting_quotes(spark: SparkSession, polls_path: str, pages_path: str, teams: DataFrame, odds_path: str,
                       checkpoint: str, max_wait: str = "400 days", max_files_per_trigger: int = 100) -> None:
    """Join all polls and pages landed since the last run, add the quotes to the odds table, then stop.

    The table keeps one quote for each key, so a batch that is replayed after a failure, and a page
    fetched again, add nothing. A restart goes on from ``checkpoint``.
    """
    teams = cut_lineage(teams.select("full_name", "code"))

    def landed(schema: StructType, path: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option(
            "recursiveFileLookup", "true").parquet(path)

    def promote(found: DataFrame, batch_id: int) -> None:
        # Computed once, up front: two tasks must not open the same state at the same time.
        found = found.persist()
        if found.count():
            promote_staged_odds(found, found, odds_path)
        found.unpersist()

    with _settings(spark, ROCKSDB):
        query = (quotes_with_games(landed(POLL_SCHEMA, polls_path), landed(PAGE_SCHEMA, pages_path), teams, max_wait)
                 .writeStream.foreachBatch(promote).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
