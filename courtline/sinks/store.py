"""Keyed Parquet tables: insert-if-absent, strict append, staging, promotion, exports.

Parquet has no keys, so each writer enforces them with joins before writing.
These writers assume one writer per table at a time. Batches that are checked
and then written are first materialized in the checkpoint folder, so the checks
and the write see the same rows and the source is not recomputed.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from courtline.functions import PACIFIC, local_date, season_end_year, snapshot_file_parts
from courtline.operators.common import first_per_key
from courtline.operators.odds import first_quote_per_key
from courtline.operators.profile import season_sketches
from courtline.schemas import (
    FOLD_RESULT, GAME_LOG_COLUMNS, GAME_LOG_KEY, GAME_LOGS, ODDS, ODDS_COLUMNS, ODDS_KEY,
    PROCESSED_ODDS, SEASON_SKETCHES,
)
from courtline.session import cut_lineage

GAME_LOGS_STORED = StructType(GAME_LOGS.fields + [StructField("season", IntegerType())])
ODDS_STORED = StructType(ODDS.fields + [StructField("season", IntegerType())])
STAGING_STORED = StructType(ODDS.fields + [StructField("snapshot_day", DateType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``, or an empty frame when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _count_while_writing(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def _game_season(game_id_col: str = "game_id"):
    return season_end_year(F.to_date(F.substring(F.col(game_id_col), 1, 10)))


def _seasons_of(batch: DataFrame, season: F.Column) -> list:
    """Distinct seasons a batch touches (a handful of values, collected to prune partitions)."""
    return [r[0] for r in batch.select(season.alias("s")).distinct().collect()]


def stored_keys(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                seasons: list | None = None) -> DataFrame:
    """Key columns of a season-partitioned table, read only from ``seasons`` when given."""
    table = read_or_empty(spark, path, schema)
    if seasons is not None:
        table = table.filter(F.col("season").isin([s for s in seasons if s is not None])
                             | (F.col("season").isNull() if None in seasons else F.lit(False)))
    return table.select(*keys)


# --------------------------------------------------------------------------- game_logs


def read_game_logs(spark: SparkSession, path: str) -> DataFrame:
    """The stored game_logs table (28 columns), empty when absent."""
    return read_or_empty(spark, path, GAME_LOGS_STORED).select(*GAME_LOG_COLUMNS)


def insert_game_logs_if_absent(batch: DataFrame, target_path: str) -> tuple[int, int]:
    """Append team-games whose (game_id, team) is not stored yet; first write wins.

    Returns (inserted, total rows afterwards). Replaying a batch inserts nothing.
    """
    spark = batch.sparkSession
    order = "line_no" if "line_no" in batch.columns else "date"
    batch = first_per_key(batch, GAME_LOG_KEY, [F.col(order).asc_nulls_last()])
    batch = cut_lineage(batch)
    existing = stored_keys(spark, target_path, GAME_LOGS_STORED, GAME_LOG_KEY,
                           _seasons_of(batch, season_end_year("date")))
    new = batch.join(existing, GAME_LOG_KEY, "left_anti").select(
        *GAME_LOG_COLUMNS, season_end_year("date").alias("season"))
    new, obs = _count_while_writing(new, "game_logs_inserted")
    new.write.mode("append").partitionBy("season").parquet(target_path)
    inserted = int(obs.get.get("n", 0))
    total = read_or_empty(spark, target_path, GAME_LOGS_STORED).count()
    return inserted, total


# --------------------------------------------------------------------------- odds


def read_odds(spark: SparkSession, path: str) -> DataFrame:
    """The stored odds table (13 columns), empty when absent."""
    return read_or_empty(spark, path, ODDS_STORED).select(*ODDS_COLUMNS)


class KeyViolation(ValueError):
    """A batch would break the odds table's key or its parent reference."""


def append_odds_strict(batch: DataFrame, parents: DataFrame, target_path: str) -> int:
    """Append prepared odds; fail, writing nothing, on a repeated or existing key or a missing parent.

    ``parents`` holds (game_id, team) of stored game logs. Returns rows appended.
    """
    spark = batch.sparkSession
    batch = cut_lineage(batch.select(*ODDS_COLUMNS))
    dups = batch.groupBy(*ODDS_KEY).count().filter(F.col("count") > 1)
    if not dups.isEmpty():
        raise KeyViolation("odds batch repeats a (game_id, bookmaker_key, snapshot_time_pacific) key")
    existing = stored_keys(spark, target_path, ODDS_STORED, ODDS_KEY,
                           _seasons_of(batch, _game_season()))
    if not batch.join(existing, ODDS_KEY, "left_semi").isEmpty():
        raise KeyViolation("odds batch holds keys that are already stored")
    keys = parents.select(*GAME_LOG_KEY).distinct()
    if not batch.join(keys, GAME_LOG_KEY, "left_anti").isEmpty():
        raise KeyViolation("odds batch holds quotes whose game log is missing")
    out, obs = _count_while_writing(batch.withColumn("season", _game_season()), "odds_appended")
    out.write.mode("append").partitionBy("season").parquet(target_path)
    return int(obs.get.get("n", 0))


def append_staging(batch: DataFrame, staging_path: str, extra_partition: str | None = None) -> int:
    """Append prepared quotes to staging unchecked, partitioned by Pacific snapshot day.

    Returns the number of rows appended.
    """
    out = batch.select(*ODDS_COLUMNS).withColumn(
        "snapshot_day", local_date("snapshot_time_pacific", PACIFIC))
    parts = ["snapshot_day"]
    if extra_partition:
        parts.append(extra_partition)
    out, obs = _count_while_writing(out, "staged")
    out.write.mode("append").partitionBy(*parts).parquet(staging_path)
    return int(obs.get.get("n", 0))


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table (13 odds columns plus ``snapshot_day``), empty when absent."""
    return read_or_empty(spark, path, STAGING_STORED)


def promote_staged_odds(staging: DataFrame, parents: DataFrame, target_path: str,
                        start=None, end=None) -> tuple[int, int]:
    """Copy staged quotes with ``start <= snapshot_time_pacific < end`` and a parent game log.

    Keys already in the odds table are skipped; one quote per key, the first by
    point then price. Returns (eligible rows including repeats, promoted rows).
    Staging is left as it is, so quotes without a parent wait for a later run.
    """
    spark = staging.sparkSession
    s = staging
    # Staging is partitioned by Pacific snapshot day: bound the day too, so a
    # window reads only its own partitions (one day of slack on each side).
    has_day = "snapshot_day" in staging.columns
    if start is not None:
        s = s.filter(F.col("snapshot_time_pacific") >= F.lit(start).cast("timestamp"))
        if has_day:
            s = s.filter(F.col("snapshot_day") >= F.date_sub(F.to_date(F.lit(start).cast("timestamp")), 1))
    if end is not None:
        s = s.filter(F.col("snapshot_time_pacific") < F.lit(end).cast("timestamp"))
        if has_day:
            s = s.filter(F.col("snapshot_day") <= F.date_add(F.to_date(F.lit(end).cast("timestamp")), 1))
    keys = parents.select(*GAME_LOG_KEY).distinct()
    eligible = cut_lineage(s.select(*ODDS_COLUMNS).join(keys, GAME_LOG_KEY, "left_semi"))
    n_eligible = eligible.count()
    existing = stored_keys(spark, target_path, ODDS_STORED, ODDS_KEY,
                           _seasons_of(eligible, _game_season()))
    new = first_quote_per_key(eligible).join(existing, ODDS_KEY, "left_anti")
    out, obs = _count_while_writing(new.withColumn("season", _game_season()), "promoted")
    out.write.mode("append").partitionBy("season").parquet(target_path)
    return n_eligible, int(obs.get.get("n", 0))


# --------------------------------------------------------------------------- exports

SNAPSHOT_STORE = StructType([
    StructField("file_name", StringType()),
    StructField("payload", StringType()),
    StructField("n_rows", LongType()),
    StructField("mode", StringType()),
    StructField("prefix", StringType()),
    StructField("day", DateType()),
    StructField("hhmm", StringType()),
])

#: Writes that share the days of a snapshot store and run at the same time.
SLOT_WRITES = 8


def write_snapshots(landed: DataFrame, store_path: str) -> None:
    """Store raw snapshot rows by mode, league prefix, day and HHMM slot.

    ``landed`` has mode, file_name and payload (plus any columns that identify a
    row). A file landed twice is stored once (its rows are copies), and writing a
    slot again replaces it: partitions are overwritten dynamically, so other
    slots are untouched. Spark's driver moves the finished slots of a write into
    place one by one, so the days are divided among :data:`SLOT_WRITES` writes.
    """
    parts = snapshot_file_parts("file_name")
    # One shuffle by (mode, file_name): the set of a file's distinct rows is built
    # map-side (repeated landings collapse before the exchange), so a group never
    # holds more than one landing of one file, and each slot is written by one task.
    row_cols = [c for c in landed.columns if c not in ("mode", "file_name")]
    per_file = landed.groupBy("mode", "file_name").agg(
        F.collect_set(F.struct(*row_cols)).alias("_rows"))
    out = per_file.select("mode", "file_name", F.size("_rows").cast("long").alias("n_rows"),
                          F.explode("_rows").alias("_r")).select(
        "file_name", F.col("_r.payload").alias("payload"), "n_rows", "mode",
        parts["prefix"].alias("prefix"), parts["file_date"].alias("day"),
        parts["hhmm"].alias("hhmm")).filter(F.col("prefix").isNotNull())
    # All slots of a day go to one task, which makes the day's folder once.
    day = ["mode", "prefix", "day"]
    shared = cut_lineage(out.repartition(*day).withColumn("_write", F.pmod(F.xxhash64(*day), F.lit(SLOT_WRITES))))

    def write(number: int) -> None:
        (shared.filter(F.col("_write") == number).drop("_write").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("mode", "prefix", "day", "hhmm").parquet(store_path))

    with ThreadPoolExecutor(SLOT_WRITES) as pool:
        list(pool.map(write, range(SLOT_WRITES)))


def read_snapshots(spark: SparkSession, store_path: str) -> DataFrame:
    """The snapshot store: mode, prefix, day, hhmm, file_name, payload, n_rows."""
    return read_or_empty(spark, store_path, SNAPSHOT_STORE).select(
        "mode", "prefix", "day", "hhmm", "file_name", "payload", "n_rows")


def write_processed_odds(flat: DataFrame, path: str) -> None:
    """Export flat odds as Parquet partitioned by season and phase."""
    out = spread_for_write(flat.select(*PROCESSED_ODDS.fieldNames()), ["season", "phase"])
    out.write.mode("overwrite").partitionBy("season", "phase").parquet(path)


def read_processed_export(spark: SparkSession, path: str) -> DataFrame:
    """A processed odds export written by :func:`write_processed_odds`, columns in export order."""
    return spark.read.schema(PROCESSED_ODDS).parquet(path).select(*PROCESSED_ODDS.fieldNames())


def write_json_records(df: DataFrame, path: str) -> None:
    """Export rows as JSON records (one object per line)."""
    df.write.mode("overwrite").json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records back with an explicit schema (absent fields are null)."""
    return spark.read.schema(schema).json(path)


# --------------------------------------------------------------------------- evaluation results

EVAL_STORED = StructType(
    [StructField("run_id", IntegerType())] + FOLD_RESULT.fields + [
        StructField("config", StringType()),
        StructField("created_at", TimestampType()),
        StructField("market_n", LongType()),
        StructField("market_bias", FOLD_RESULT["mae"].dataType),
        StructField("market_mae", FOLD_RESULT["mae"].dataType),
        StructField("market_rmse", FOLD_RESULT["mae"].dataType),
    ]
)


def store_eval_results(results: DataFrame, config: dict, market: DataFrame, store_path: str,
                       created_at: dt.datetime | None = None) -> int:
    """Append one evaluation run under run number ``1 + highest stored`` (1 when empty).

    Each fold-metric row carries the run's configuration as JSON, its creation
    time and the one-row market benchmark. Earlier runs are not touched. A
    ``created_at`` without a time zone is in UTC.
    Returns the new run number.
    """
    spark = results.sparkSession
    stored = read_or_empty(spark, store_path, EVAL_STORED)
    last = stored.agg(F.max("run_id")).first()[0]
    run_id = int(last or 0) + 1
    created = created_at or dt.datetime.now(dt.timezone.utc)
    created = created if created.tzinfo else created.replace(tzinfo=dt.timezone.utc)
    m = market.select(F.col("n").alias("market_n"), F.col("bias").alias("market_bias"),
                      F.col("mae").alias("market_mae"), F.col("rmse").alias("market_rmse"))
    out = _attach_one_row(results.select(*FOLD_RESULT.fieldNames()), m)
    out = out.select(
        F.lit(run_id).cast("int").alias("run_id"), *FOLD_RESULT.fieldNames(),
        F.lit(json.dumps(config, sort_keys=True)).alias("config"),
        F.lit(created).cast("timestamp").alias("created_at"),
        "market_n", "market_bias", "market_mae", "market_rmse")
    out.write.mode("append").partitionBy("run_id").parquet(store_path)
    return run_id


def _attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row frame to every row (values become literals)."""
    row = one_row.first()
    cols = [F.lit(row[c] if row is not None else None).cast(one_row.schema[c].dataType).alias(c)
            for c in one_row.columns]
    return df.select("*", *cols)


def read_eval_results(spark: SparkSession, store_path: str) -> DataFrame:
    """All stored evaluation runs, columns in result order."""
    return read_or_empty(spark, store_path, EVAL_STORED).select(*EVAL_STORED.fieldNames())


def spread_for_write(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Bring the rows of each output partition together, in as many tasks as their size needs.

    Adaptive execution splits large partitions and joins small ones.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def add_season_profiles(df: DataFrame, path: str) -> list[int]:
    """Store the column sketches of every season of ``df`` that the store lacks; returns those seasons.

    Stored seasons are filtered out in the scan, so only new seasons' rows are read. A season is
    stored once, so add it when it is complete. Rows without a season are left out.
    """
    spark = df.sparkSession
    known = [r.season for r in read_season_profiles(spark, path).select("season").distinct().collect()]
    new = df.where(F.col("season").isNotNull() & ~F.col("season").isin(known))
    sketches = cut_lineage(season_sketches(new))
    added = sorted(r.season for r in sketches.select("season").distinct().collect())
    if added:
        sketches.repartition("season").write.mode("append").partitionBy("season").parquet(path)
    return added


def read_season_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The stored column sketches, one row per season and column (empty if none are stored)."""
    return read_or_empty(spark, path, SEASON_SKETCHES)
