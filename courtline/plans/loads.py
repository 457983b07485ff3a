"""Load jobs: keyed game_logs and odds tables from exports, raw snapshots and pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import NEW_YORK, local_date, season_end_year
from courtline.operators.common import first_per_key
from courtline.operators.game_logs import game_log_backfill
from courtline.operators.keys import odds_fk_filter, odds_fk_missing_keys
from courtline.operators.odds import (
    first_quote_per_key, flatten_historical_odds, odds_coverage, parse_snapshot_games,
    prepare_odds, snapshot_file_window,
)
from courtline.schemas import GAME_LOG_COLUMNS, GAME_LOG_KEY, ODDS_COLUMNS, ODDS_KEY
from courtline.session import cut_lineage
from courtline.sinks.store import (
    append_odds_strict, insert_game_logs_if_absent, read_game_logs, read_odds, spread_for_write,
)
from courtline.sources.tables import scan_game_logs_csv


@dataclass(frozen=True)
class TablePaths:
    """Where the keyed tables live."""

    game_logs: str
    odds: str


@dataclass
class LoadReport:
    """Counters of one load."""

    game_logs_inserted: int = 0
    odds_inserted: int = 0
    missing_parent_keys: int = 0


def odds_bulk_load(flat: DataFrame, log_records: DataFrame, teams: DataFrame, paths: TablePaths,
                   since=None, until=None) -> tuple[DataFrame, LoadReport, DataFrame]:
    """Load processed odds and the game logs they need; keep only quotes whose game exists.

    Odds are windowed on the New York date of tip-off. Game logs are loaded for
    the dates the kept odds cover, before the odds. Fails, writing nothing, when
    no game log or no quote with a parent remains. Returns the odds table, the
    counters and the missing parent keys.
    """
    odds = prepare_odds(flat, teams)
    ny = local_date("commence_time", NEW_YORK)
    if since is not None:
        odds = odds.filter(ny >= F.lit(str(since)).cast("date"))
    if until is not None:
        odds = odds.filter(ny <= F.lit(str(until)).cast("date"))
    odds = cut_lineage(odds)
    cov = odds_coverage(odds).first()
    if cov is None or cov["first_date"] is None:
        raise ValueError("no prepared odds in the window")
    logs = cut_lineage(scan_game_logs_csv(log_records, cov["first_date"], cov["last_date"]))
    if logs.isEmpty():
        raise ValueError("no game logs for the dates the odds cover")
    kept = first_quote_per_key(odds_fk_filter(odds, logs))
    if kept.isEmpty():
        raise ValueError("no prepared quote has a game log")
    missing = odds_fk_missing_keys(odds, logs)
    report = LoadReport(missing_parent_keys=missing.count())
    report.game_logs_inserted, _ = insert_game_logs_if_absent(logs, paths.game_logs)
    spark = flat.sparkSession
    report.odds_inserted = append_odds_strict(kept, read_game_logs(spark, paths.game_logs),
                                              paths.odds)
    return read_odds(spark, paths.odds), report, missing


def odds_warehouse_build(quotes: Sequence[DataFrame], log_records: DataFrame, pages: DataFrame,
                         paths: TablePaths) -> tuple[DataFrame, LoadReport, DataFrame]:
    """Bring the game_logs and odds tables up to date with every landed source.

    Game logs come from the CSV export, then from pages. ``quotes`` are prepared odds, the most
    trusted source first: of several quotes for one key its quote counts, then the lowest by
    point, price and the other columns. Stored rows stay, so running it again adds nothing.
    Returns the odds table, the counters and the keys of quotes that have no game log.
    """
    spark = log_records.sparkSession
    report = LoadReport()
    for logs in (scan_game_logs_csv(log_records), game_log_backfill(pages)):
        report.game_logs_inserted += insert_game_logs_if_absent(logs, paths.game_logs)[0]
    parents = read_game_logs(spark, paths.game_logs)
    landed = cut_lineage(reduce(DataFrame.unionByName, [
        q.select(*ODDS_COLUMNS, F.lit(i).alias("source")) for i, q in enumerate(quotes)]))
    missing = odds_fk_missing_keys(landed, parents)
    report.missing_parent_keys = missing.count()
    order = ["source", "point", "price", *[c for c in ODDS_COLUMNS if c not in ("point", "price")]]
    kept = first_per_key(odds_fk_filter(landed, parents), ODDS_KEY, [F.col(c).asc_nulls_last() for c in order])
    new = kept.join(read_odds(spark, paths.odds).select(*ODDS_KEY), ODDS_KEY, "left_anti")
    report.odds_inserted = append_odds_strict(new, parents, paths.odds)
    return read_odds(spark, paths.odds), report, missing


def all_game_logs(log_records: DataFrame, pages: DataFrame, older_records: DataFrame | None = None) -> DataFrame:
    """Every landed game log, one row per (game_id, team): from the newer export, else pages, else the older export."""
    exports = [(log_records, 0)] + ([(older_records, 2)] if older_records is not None else [])
    landed = [scan_game_logs_csv(records).select(*GAME_LOG_COLUMNS, F.lit(source).alias("_src"), F.col("line_no").alias("_pos"))
              for records, source in exports]
    web = game_log_backfill(pages).select(*GAME_LOG_COLUMNS, F.lit(1).alias("_src"), F.lit(None).cast("long").alias("_pos"))
    return first_per_key(reduce(DataFrame.unionByName, landed, web), GAME_LOG_KEY,
                         [F.col("_src"), F.col("_pos").asc_nulls_last()]).select(*GAME_LOG_COLUMNS)


def combined_game_logs(log_records: DataFrame, pages: DataFrame, cutoff) -> DataFrame:
    """Game logs from the CSV export up to ``cutoff`` and from stored pages after it.

    One row per (game_id, team); the CSV row wins when both have a key.
    """
    cut = F.lit(str(cutoff)).cast("date")
    csv = scan_game_logs_csv(log_records, max_date=cutoff).select(
        *GAME_LOG_COLUMNS, F.lit(0).alias("_src"), F.col("line_no").alias("_pos"))
    web = (game_log_backfill(pages).filter(F.col("date") > cut)
           .select(*GAME_LOG_COLUMNS, F.lit(1).alias("_src"), F.lit(None).cast("long").alias("_pos")))
    both = csv.unionByName(web)
    return first_per_key(both, GAME_LOG_KEY, [F.col("_src"), F.col("_pos").asc_nulls_last()]) \
        .select(*GAME_LOG_COLUMNS)


def raw_snapshot_backfill(days: DataFrame, log_records: DataFrame, pages: DataFrame,
                          teams: DataFrame, paths: TablePaths, since, until,
                          cutoff="2026-04-06") -> tuple[DataFrame, LoadReport]:
    """Backfill game logs (CSV before ``cutoff``, pages after), then odds from raw daily snapshots.

    Snapshot files are chosen by the date in their name within ``[since,
    until]``; none raises. Quotes keep the file's feed timestamp, need a parent
    game log and are deduplicated per odds key (first by point then price).
    Snapshot times differ between files, so per-file appends and one checked
    append of all files store the same rows; one append is used.
    """
    files = snapshot_file_window(days.select("file_name"), since, until)
    if files.isEmpty():
        raise ValueError(f"no snapshot file dated between {since} and {until}")
    logs = cut_lineage(combined_game_logs(log_records, pages, cutoff))
    report = LoadReport()
    report.game_logs_inserted, _ = insert_game_logs_if_absent(logs, paths.game_logs)
    chosen = days.join(files.select("file_name"), "file_name", "left_semi")
    odds = prepare_odds(flatten_historical_odds(chosen), teams)
    spark = days.sparkSession
    parents = read_game_logs(spark, paths.game_logs)
    kept = first_quote_per_key(odds_fk_filter(odds, parents))
    report.odds_inserted = append_odds_strict(kept, parents, paths.odds)
    return read_odds(spark, paths.odds), report


def season_odds_rows(days: DataFrame, start, end, phase: str = "reg"
                     ) -> tuple[DataFrame, DataFrame]:
    """Flat odds of the daily snapshots dated in ``[start, end]``, and the rejected files.

    Rows carry ``fetch_date`` (the date in the file name), ``season`` and
    ``phase``. A file whose data is ``[]`` or does not parse gives no rows and
    one reject (file_name, reason 'empty' or 'unparseable').
    """
    files = snapshot_file_window(days.select("file_name"), start, end)
    chosen = parse_snapshot_games(days.join(files, "file_name", "inner"))
    status = (F.when(F.col("games").isNull(), "unparseable")
              .when(F.size("games") == 0, "empty"))
    chosen = chosen.withColumn("_status", status)
    rejects = chosen.filter(F.col("_status").isNotNull()).select(
        "file_name", F.col("_status").alias("reason"))
    good = chosen.filter(F.col("_status").isNull()).drop("_status")
    rows = flatten_historical_odds(good.drop("file_date", "hhmm")).join(
        files.select("file_name", F.col("file_date").alias("fetch_date")), "file_name")
    rows = rows.withColumn("season", season_end_year("fetch_date")).withColumn(
        "phase", F.lit(phase))
    return rows, rejects


SEASON_ODDS_COLUMNS = [
    "file_name", "timestamp", "previous_timestamp", "next_timestamp", "id", "commence_time",
    "home_team", "away_team", "snapshot_time_pacific", "snapshot_time_utc", "bookmaker_key",
    "bookmaker_title", "bookmaker_last_update", "market_last_update", "name", "price", "point",
    "fetch_date", "season", "phase",
]


def season_odds_backfill(days: DataFrame, out_path: str, rejects_path: str, start, end,
                         phase: str = "reg") -> DataFrame:
    """Write a date range of flattened daily snapshots partitioned by season and phase.

    Returns the written rows read back; rejected files go to ``rejects_path``.
    """
    rows, rejects = season_odds_rows(days, start, end, phase)
    spread_for_write(rows.select(*SEASON_ODDS_COLUMNS), ["season", "phase"]).write.mode("overwrite").partitionBy("season", "phase") \
        .parquet(out_path)
    rejects.write.mode("overwrite").parquet(rejects_path)
    spark = days.sparkSession
    schema = rows.select(*SEASON_ODDS_COLUMNS).schema
    return spark.read.schema(schema).parquet(out_path).select(*SEASON_ODDS_COLUMNS)


def refresh_recent_game_logs(pages: DataFrame, target_path: str, as_of=None, days_back: int = 2
                             ) -> tuple[str | None, int]:
    """Re-read stored pages for games in ``[as_of - days_back, as_of]`` and insert new keys.

    ``as_of`` defaults to the newest game with a result. Games without both scores are held back:
    a stored key is never overwritten, so a blank result would keep a later one out. Returns
    the last day read and the number of rows inserted.
    """
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    played = game_log_backfill(pages).filter("tm_score IS NOT NULL AND opp_score IS NOT NULL")
    if as_of is None:
        as_of = played.agg(F.max("date")).first()[0]
    if as_of is None:
        return None, 0
    last = F.lit(str(as_of)).cast("date")
    inserted, _ = insert_game_logs_if_absent(
        played.filter(F.col("date").between(F.date_sub(last, days_back), last)), target_path)
    return str(as_of), inserted
