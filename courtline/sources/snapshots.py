"""Landed odds snapshots: API payloads and snapshot CSV files of either shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtline.functions.time import PACIFIC, local_wall_time, offset_text
from courtline.operators.common import small_side
from courtline.operators.odds import (
    flatten_historical_odds, flatten_live_odds_with_file, prepare_odds, snapshot_file_window,
)
from courtline.schemas import GAMES, ODDS_COLUMNS

#: Columns of a live-shape snapshot file: the seven game fields, then the snapshot times.
LIVE_COLUMNS = ["id", "sport_key", "sport_title", "commence_time", "home_team", "away_team",
                "bookmakers", "snapshot_time_pacific", "snapshot_time_utc"]
#: Columns of a historical-shape snapshot file (one row holding every game in ``data``).
HISTORICAL_COLUMNS = ["timestamp", "previous_timestamp", "next_timestamp", "data",
                      "snapshot_time_pacific", "snapshot_time_utc"]

_HISTORICAL_PAYLOAD = StructType([
    StructField("timestamp", StringType()),
    StructField("previous_timestamp", StringType()),
    StructField("next_timestamp", StringType()),
    StructField("data", GAMES),
])


def snapshot_rows_from_payloads(payloads: DataFrame, live: bool = True) -> DataFrame:
    """Landed API responses (JSON text in ``body``) as snapshot rows with typed games.

    ``payloads`` also carries ``snapshot_time_pacific`` and ``snapshot_time_utc``
    (when the snapshot was taken) and may carry ``file_name``. A live response is
    a list of games and gives one row per game; a historical response gives one
    row whose ``data`` holds the games, and responses whose ``data`` is empty are
    skipped. Unparseable bodies give no rows.
    """
    stamp = [c for c in ("file_name", "snapshot_time_pacific", "snapshot_time_utc")
             if c in payloads.columns]
    if live:
        games = payloads.select(*stamp, F.explode(F.from_json("body", GAMES)).alias("g"))
        return games.select(*[F.col(f"g.{c}").alias(c) for c in GAMES.elementType.fieldNames()],
                            *stamp)
    parsed = payloads.select(*stamp, F.from_json("body", _HISTORICAL_PAYLOAD).alias("p"))
    return parsed.filter(F.size("p.data") > 0).select(
        F.col("p.timestamp").alias("timestamp"),
        F.col("p.previous_timestamp").alias("previous_timestamp"),
        F.col("p.next_timestamp").alias("next_timestamp"),
        F.col("p.data").alias("data"), *stamp)


def ingest_odds_payloads(payloads: DataFrame, store_path: str) -> DataFrame:
    """Write landed API responses to the raw store at ``store_path``, one row per game; read it back.

    ``payloads`` has ``file_name``, ``body`` (JSON text: a list of games when live, an object
    around them when historical) and ``snapshot_time_utc``, the instant of the request, which
    the rows carry as text in UTC and with the Pacific offset of that day.
    """
    taken = F.col("snapshot_time_utc")
    stamped = payloads.select("file_name", "body", F.concat(
        F.date_format(local_wall_time(taken, PACIFIC), "yyyy-MM-dd'T'HH:mm:ss"), offset_text(taken, PACIFIC)
    ).alias("snapshot_time_pacific"), F.date_format(taken, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("snapshot_time_utc"))
    is_list = F.ltrim("body").startswith("[")
    live = snapshot_rows_from_payloads(stamped.filter(is_list)).withColumns(
        {"mode": F.lit("live"), "timestamp": F.lit(None).cast("string")})
    historical = snapshot_rows_from_payloads(stamped.filter(~is_list), live=False).withColumns(
        {"mode": F.lit("historical"), "game": F.explode("data")}).select("*", "game.*")
    columns = ["mode", "file_name", "timestamp", *GAMES.elementType.fieldNames(),
               "snapshot_time_pacific", "snapshot_time_utc"]
    rows = live.select(*columns).unionByName(historical.select(*columns))
    rows.write.mode("append").partitionBy("mode").parquet(store_path)
    return payloads.sparkSession.read.schema(rows.schema).parquet(store_path).select(*columns)


def scan_snapshots(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """Read snapshot CSVs of both shapes, routing each file by its header row.

    All files are read with one set of nameless columns, and the rows then follow the header
    of their file: ``live`` and ``historical`` have its columns and ``file_name``, ``unknown``
    the paths of files with another header. Rows that a file repeats, or that lie in several
    files of one name, count once. A file with a header and no rows contributes nothing.
    """
    cells = [f"cell{i}" for i in range(len(LIVE_COLUMNS) + 1)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in cells)).option("multiLine", True)
            .option("escape", '"').csv(list(paths))
            .select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name")))

    def is_header(columns: list[str]) -> Column:
        names = F.array(*map(F.lit, columns))
        return F.array_compact(F.array(*cells)) == names

    shape = F.when(is_header(LIVE_COLUMNS), "live").when(is_header(HISTORICAL_COLUMNS), "historical")
    rows = rows.withColumn("header", shape)
    shapes = small_side(rows.groupBy("path").agg(F.max("header").alias("shape")))
    routed = rows.filter("header IS NULL").join(shapes, "path")
    out = {name: routed.filter(F.col("shape") == name).select(
        *[F.col(cell).alias(c) for cell, c in zip(cells, columns)], "file_name").distinct()
        for name, columns in (("live", LIVE_COLUMNS), ("historical", HISTORICAL_COLUMNS))}
    return out | {"unknown": shapes.filter("shape IS NULL").select("path")}


def prepared_snapshot_quotes(spark: SparkSession, paths: Sequence[str], teams: DataFrame) -> DataFrame:
    """Keyed home-side quotes of all snapshot CSVs under ``paths``, with their ``file_name``."""
    files = scan_snapshots(spark, paths)
    quotes = [prepare_odds(flat, teams, keep=("file_name",)) for flat in (
        flatten_historical_odds(files["historical"]), flatten_live_odds_with_file(files["live"]))]
    return quotes[0].unionByName(quotes[1]).select("file_name", *ODDS_COLUMNS)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Full scan of a database table, split into ranges of ``partition_column`` when given.

    Each of ``num_partitions`` tasks reads one range, so a large table is read in
    parallel; filters and column selections on the result are pushed into the
    generated SQL by Spark's JDBC source.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


def snapshot_files_in_window(spark: SparkSession, folder: str, since, until) -> DataFrame:
    """Snapshot files directly in ``folder`` whose name's date lies in ``[since, until]``.

    Lists the folder (not its subfolders) with a name filter; only file
    metadata is read, never the contents. Columns: path, file_name, file_date,
    hhmm.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*odds_*.csv")
               .option("recursiveFileLookup", "false").load(folder)
               .select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name")))
    window = snapshot_file_window(listing.select("file_name"), since, until)
    return listing.join(window, "file_name").select("path", "file_name", "file_date", "hhmm")
