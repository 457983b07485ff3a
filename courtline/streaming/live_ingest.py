"""Live odds ingest as a Structured Streaming job over landed poll files.

Each micro-batch flattens and prepares its polls, stages every prepared quote,
writes an audit row per poll file and promotes its quotes whose game log exists.
The others wait in staging until :func:`load_game_logs` brings their game.
``foreachBatch`` may replay a batch after a failure: staging replaces the batch's
own partitions (``batch_id``), its first audit stays, and promotion skips keys
already stored. A restart resumes from the checkpoint without re-reading
committed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from courtline.functions import NEW_YORK, PACIFIC, local_date, parse_instant, season_end_year
from courtline.operators.audit import AUDIT_COLUMNS, audit_from_tagged, tag_quotes
from courtline.operators.common import first_per_key
from courtline.operators.game_logs import page_team_logs
from courtline.schemas import GAME_LOG_COLUMNS, GAME_LOG_KEY, ODDS, ODDS_COLUMNS, ODDS_KEY
from courtline.session import cut_lineage
from courtline.sinks.store import (
    ODDS_STORED, insert_game_logs_if_absent, promote_staged_odds, read_game_logs, read_odds,
    read_or_empty, stored_keys,
)

#: Columns of a landed live poll (all text).
POLL_COLUMNS = ["file_name", "id", "sport_key", "sport_title", "commence_time", "home_team",
                "away_team", "bookmakers", "snapshot_time_pacific", "snapshot_time_utc"]
POLL_SCHEMA = StructType([StructField(c, StringType()) for c in POLL_COLUMNS])

STREAM_STAGING = StructType(ODDS.fields + [
    StructField("snapshot_day", DateType()),
    StructField("batch_id", LongType()),
])


@dataclass(frozen=True)
class LiveStore:
    """Folders of the live ingest: staging, odds, game logs, audit and the stream checkpoint."""

    staging: str
    odds: str
    game_logs: str
    audit: str
    checkpoint: str


def read_stream_staging(spark: SparkSession, store: LiveStore) -> DataFrame:
    """Every staged quote (13 odds columns)."""
    return read_or_empty(spark, store.staging, STREAM_STAGING).select(*ODDS_COLUMNS)


def read_audit(spark: SparkSession, store: LiveStore) -> DataFrame:
    """Audit rows of all batches."""
    schema = StructType([StructField("file_name", StringType())]
                        + [StructField(c, LongType()) for c in AUDIT_COLUMNS[1:-1]]
                        + [StructField("odds_outcome", StringType()),
                           StructField("batch_id", LongType())])
    return read_or_empty(spark, store.audit, schema)


def process_batch(polls: DataFrame, batch_id: int, teams: DataFrame, store: LiveStore) -> None:
    """Stage, audit and promote one micro-batch of poll rows (safe to replay)."""
    spark = polls.sparkSession
    # The micro-batch is read several times (tagging, ordering, seasons); keep it cached
    # for the batch. Its source files are immutable, so a lost block is simply re-read.
    polls = polls.select(*POLL_COLUMNS).persist()
    parents = read_game_logs(spark, store.game_logs)
    # Parse the batch once: the tagged rows feed the audit, staging and promotion.
    tagged = tag_quotes(polls, teams, parents).persist()
    quotes = tagged.filter("_prepped").select(*ODDS_COLUMNS)
    (quotes.withColumns({"snapshot_day": local_date("snapshot_time_pacific", PACIFIC),
                         "batch_id": F.lit(batch_id).cast("long")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "snapshot_day").parquet(store.staging))
    # The audit compares with the odds stored before the batch, so it comes before promotion,
    # and a replay, which may find the batch's own quotes there, leaves it as it is.
    if read_audit(spark, store).filter(F.col("batch_id") == batch_id).isEmpty():
        # Only the seasons this batch's games fall in can hold colliding keys.
        seasons = [r[0] for r in polls.select(season_end_year(
            local_date(parse_instant("commence_time"), NEW_YORK)).alias("s")).distinct().collect()]
        stored_before = stored_keys(spark, store.odds, ODDS_STORED, ODDS_KEY, seasons)
        (audit_from_tagged(tagged, polls, stored_before).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(store.audit))
    promote_staged_odds(quotes, parents, store.odds)
    tagged.unpersist()
    polls.unpersist()


def load_game_logs(logs: DataFrame, store: LiveStore) -> tuple[int, int]:
    """Insert new team-games and promote the staged quotes that waited for them, however long.

    Returns the numbers of team-games inserted and quotes promoted. After a failure between the
    two steps, :func:`promote_pending` promotes what the interrupted load left behind.
    """
    spark = logs.sparkSession
    stored = read_game_logs(spark, store.game_logs).select(*GAME_LOG_KEY)
    new = cut_lineage(logs.join(stored, GAME_LOG_KEY, "left_anti"))
    inserted, _ = insert_game_logs_if_absent(new, store.game_logs)
    _, promoted = promote_staged_odds(read_stream_staging(spark, store), new, store.odds)
    return inserted, promoted


def load_pages_by_day(pages: DataFrame, store: LiveStore) -> DataFrame:
    """Catch up on game-log pages with the result of one :func:`load_game_logs` per UTC day of fetch.

    All days are loaded in one pass: a team-game is taken from the first day that shows it, and
    promotes the quotes that waited for it. Returns for each ``load_day`` the team-games
    ``inserted``, the staged quotes ``promoted`` and how many quote keys were still ``waiting``.
    """
    spark = pages.sparkSession
    day = F.to_date("fetched_at").alias("load_day")
    shown = first_per_key(page_team_logs(pages).select("*", day), GAME_LOG_KEY, [
        F.col("load_day").asc(), F.col("fetched_at").desc(), F.col("url").asc(), F.col("row_no").asc()])
    new = cut_lineage(shown.join(read_game_logs(spark, store.game_logs).select(*GAME_LOG_KEY), GAME_LOG_KEY, "left_anti"))
    staged = read_stream_staging(spark, store)
    waiting = staged.select(*ODDS_KEY, "team").distinct().join(
        read_odds(spark, store.odds).select(*ODDS_KEY), ODDS_KEY, "left_anti")
    per_day = cut_lineage(waiting.join(new.select(*GAME_LOG_KEY, "load_day"), GAME_LOG_KEY, "left")
                          .groupBy("load_day").agg(F.count("*").alias("promoted")))
    insert_game_logs_if_absent(new.select(*GAME_LOG_COLUMNS), store.game_logs)
    promote_staged_odds(staged, new, store.odds)
    total = per_day.agg(F.coalesce(F.sum("promoted"), F.lit(0))).first()[0]
    so_far = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    return (pages.select(day).distinct()
            .join(new.groupBy("load_day").agg(F.count("*").alias("inserted")), "load_day", "left")
            .join(per_day, "load_day", "left").na.fill(0, ["inserted", "promoted"])
            .select("load_day", "inserted", "promoted", (F.lit(total) - F.sum("promoted").over(so_far)).alias("waiting")))


def promote_pending(spark: SparkSession, store: LiveStore, start=None, end=None) -> tuple[int, int]:
    """Promote every staged quote whose game log exists and whose key is not stored yet."""
    staging = read_or_empty(spark, store.staging, STREAM_STAGING)
    return promote_staged_odds(staging.select(*ODDS_COLUMNS, "snapshot_day"),
                               read_game_logs(spark, store.game_logs), store.odds, start, end)


def run_live_ingest(spark: SparkSession, landing_path: str, teams: DataFrame, store: LiveStore,
                    max_files_per_trigger: int = 1) -> None:
    """Consume every poll file landed so far, then stop (``availableNow``)."""
    teams = cut_lineage(teams.select("full_name", "code"))
    stream = (spark.readStream.schema(POLL_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true")
              .parquet(landing_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, teams, store))
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
