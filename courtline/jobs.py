"""Runnable jobs: each reads the source tables under a folder and returns one DataFrame.

Every job has the signature ``(spark, base_dir)``; ``base_dir`` holds one Parquet
table per name (``flat_odds.parquet``, ``log_records.parquet``, ...). Jobs that
write tables put them in a fresh folder under the session's checkpoint root
and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import audit as audit_ops
from courtline.operators import betting as bets
from courtline.operators import features as feat
from courtline.operators import game_logs as gl
from courtline.operators import keys as key_ops
from courtline.operators import market as mkt
from courtline.operators import models as mdl
from courtline.operators import odds as od
from courtline.operators import players as pl
from courtline.operators import profile as prof
from courtline.operators.common import preview_rows, repeatable_sample
from courtline.operators.folds import assign_folds, fold_extents, fold_order_check
from courtline.plans import loads
from courtline.session import read_table, work_dir
from courtline.sinks import store
from courtline.sources import player_stats as ps
from courtline.sources.html import extract_html_table as _extract_html_table
from courtline.sources.tables import scan_game_logs_csv, stack_processed_odds
from courtline.streaming.live_ingest import LiveStore, load_pages_by_day


# --------------------------------------------------------------------------- shared inputs

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def game_logs_from_export(spark: SparkSession, base: str) -> DataFrame:
    """The keyed game logs of the CSV export (no date bounds)."""
    return scan_game_logs_csv(_t(spark, base, "log_records"))


def prepared_odds(spark: SparkSession, base: str) -> DataFrame:
    """Flat odds exports prepared to the keyed odds schema."""
    return od.prepare_odds(_t(spark, base, "flat_odds"), _t(spark, base, "team_names"))


def staged_live_odds(spark: SparkSession, base: str) -> DataFrame:
    """Live polls flattened and prepared: what staging holds."""
    return od.prepare_odds(od.flatten_live_odds(_t(spark, base, "odds_polls")),
                           _t(spark, base, "team_names"))


def page_game_logs(spark: SparkSession, base: str) -> DataFrame:
    """Game logs from all stored advanced game-log pages."""
    return gl.game_log_backfill(_t(spark, base, "log_pages"))


def residuals(spark: SparkSession, base: str) -> DataFrame:
    """Market residuals of the exported game logs against the prepared odds."""
    return mkt.residuals_from_tables(game_logs_from_export(spark, base), prepared_odds(spark, base))


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """The strict model table (defaults) built from the CSV export, cached for reuse."""
    m, _ = feat.matchup_features_strict(game_logs_from_export(spark, base))
    return m.persist()


def evaluation_table(spark: SparkSession, base: str) -> DataFrame:
    """The strict model table of the older seasons' export, the one long enough to evaluate on."""
    logs = scan_game_logs_csv(_t(spark, base, "season_logs"))
    return feat.matchup_features_strict(logs)[0].persist()


def _snapshot_names(spark: SparkSession, base: str) -> DataFrame:
    return (_t(spark, base, "odds_days").select("file_name")
            .unionByName(_t(spark, base, "odds_polls").select("file_name")))


def _date_span(names: DataFrame):
    from courtline.functions import snapshot_file_parts
    row = names.select(snapshot_file_parts("file_name")["file_date"].alias("d")).agg(
        F.min("d"), F.max("d")).first()
    return row[0], row[1]


# --------------------------------------------------------------------------- odds

def prepare_odds(spark, base):
    """Flat odds exports as keyed home-side quotes (13 columns)."""
    return prepared_odds(spark, base)


def flatten_live_odds(spark, base):
    """Live polls flattened to one row per game, book and outcome."""
    return od.flatten_live_odds(_t(spark, base, "odds_polls"))


def flatten_historical_odds(spark, base):
    """Daily snapshot files flattened to one row per game, book and outcome."""
    return od.flatten_historical_odds(_t(spark, base, "odds_days"))


def parse_bookmakers_literal(spark, base):
    """Each live poll's bookmakers text parsed into a typed list, with parse_ok."""
    return od.parse_bookmakers(_t(spark, base, "odds_polls"))


def team_code_lookup(spark, base):
    """Every team name the feed uses with its code (null when unmapped)."""
    return od.team_code_lookup(_t(spark, base, "flat_odds"), _t(spark, base, "team_names"))


def snapshot_file_window(spark, base, since=None, until=None):
    """Snapshot file names dated in [since, until] (default: the whole span)."""
    names = _snapshot_names(spark, base)
    if since is None or until is None:
        lo, hi = _date_span(names)
        since, until = since or lo, until or hi
    return od.snapshot_file_window(names, since, until)


def scan_processed_odds(spark, base):
    """The processed odds exports stacked by name with typed numbers."""
    return stack_processed_odds([_t(spark, base, "flat_odds")])


def outcome_key(spark, base):
    """Flat quotes with their game_id_bookmaker_name outcome key."""
    return od.outcome_key(_t(spark, base, "flat_odds"))


def latest_quote(spark, base):
    """The newest prepared quote per game, bookmaker and team."""
    return od.latest_quote(prepared_odds(spark, base))


def odds_coverage(spark, base):
    """First and last tip-off and number of Pacific fetch days of the prepared odds."""
    return od.odds_coverage(prepared_odds(spark, base))


def quotes_after_tipoff(spark, base):
    """Per bookmaker, prepared quotes taken at or after tip-off and their share."""
    return od.quotes_after_tipoff(prepared_odds(spark, base))


def odds_profile_by_season(spark, base, path: str | None = None):
    """Bring the stored season profiles up to date and return the profile per season and of all seasons.

    Keep ``path`` from run to run, and each run reads only the seasons that it finds new.
    """
    path = path or f"{work_dir(spark, 'profiles')}/flat_odds"
    store.add_season_profiles(_t(spark, base, "flat_odds"), path)
    return prof.profile_from_sketches(store.read_season_profiles(spark, path))


def flatten_stage_counts(spark, base):
    """Row counts after each flattening level of the daily snapshots."""
    return od.flatten_stage_counts(_t(spark, base, "odds_days"))


def missing_snapshot_days(spark, base, since=None, until=None):
    """League days without a 09:00 Pacific snapshot file (default: whole span)."""
    names = _t(spark, base, "odds_days").select("file_name")
    if since is None or until is None:
        lo, hi = _date_span(names)
        since, until = since or lo, until or hi
    return od.missing_snapshot_days(names, since, until)


def snapshots_per_pacific_day(spark, base):
    """Live poll rows and files per Pacific day with the day's UTC bounds."""
    return od.snapshots_per_pacific_day(_t(spark, base, "odds_polls"))


def column_profile(spark, base):
    """Null count and exact distinct count of every flat odds column."""
    return prof.column_profile(_t(spark, base, "flat_odds"))


def column_profile_approx(spark, base):
    """Null count and estimated distinct count of every flat odds column."""
    return prof.column_profile_approx(_t(spark, base, "flat_odds"))


# --------------------------------------------------------------------------- market

def home_game_rows(spark, base):
    """One home row per game: team, date and home margin."""
    return gl.home_game_rows(game_logs_from_export(spark, base))


def market_residuals(spark, base):
    """Each game's home row against every bookmaker's latest home line."""
    return residuals(spark, base)


def residual_sample(spark, base):
    """Twenty market residuals from all over the table, the same ones on every run, to check by eye."""
    return repeatable_sample(residuals(spark, base), ["game_id", "bookmaker_key"])


def bookmaker_miss_report(spark, base):
    """Per bookmaker: count, bias, MAE and RMSE of the latest home line's miss."""
    return mkt.bookmaker_miss_report(residuals(spark, base))


def bookmaker_bias_interval(spark, base):
    """Per bookmaker and for all together, the average miss with a 95 % interval."""
    return mkt.bookmaker_bias_interval(residuals(spark, base))


def market_benchmark(spark, base):
    """One-row miss statistics over all game and bookmaker pairs."""
    return mkt.market_benchmark(residuals(spark, base))


def qualified_books(spark, base, min_n: int = 500):
    """Bookmakers with at least ``min_n`` scored games, by bias."""
    return mkt.qualified_books(mkt.bookmaker_miss_report(residuals(spark, base)), min_n)


def book_error_by_season(spark, base):
    """Bookmaker miss statistics per season."""
    return mkt.book_error_by_season(residuals(spark, base))


def consensus_line(spark, base):
    """Per game: the spread of the books' latest lines and the mean line's miss."""
    return mkt.consensus_line(residuals(spark, base))


def line_movement(spark, base):
    """Opening and closing pre-tip-off home line per game and bookmaker."""
    return mkt.line_movement(prepared_odds(spark, base))


def cover_rates(spark, base):
    """How often the home side beat, pushed or failed against each book's latest line."""
    return mkt.cover_rates(residuals(spark, base))


# --------------------------------------------------------------------------- game logs

def schedule_features(spark, base):
    """Rest days, back-to-back flags and schedule density per team-game."""
    return feat.schedule_features(game_logs_from_export(spark, base))


def rest_advantage(spark, base):
    """Home margin by the difference in rest days between home and away teams."""
    return feat.rest_advantage(game_logs_from_export(spark, base))


def game_pair_check(spark, base):
    """Games whose home and away rows do not mirror each other."""
    return gl.game_pair_check(game_logs_from_export(spark, base))


def season_game_counts(spark, base):
    """Games and team-game rows per season."""
    return gl.season_game_counts(game_logs_from_export(spark, base))


def key_cardinality_check(spark, base):
    """Keys that repeat in the game-log export or the prepared odds."""
    return key_ops.key_cardinality_check(_t(spark, base, "log_records"), prepared_odds(spark, base))


def odds_fk_filter(spark, base):
    """Prepared quotes whose (game_id, team) has a game log."""
    return key_ops.odds_fk_filter(prepared_odds(spark, base), game_logs_from_export(spark, base))


def odds_fk_missing_keys(spark, base):
    """(game_id, team) of prepared quotes with no game log, with quote counts."""
    return key_ops.odds_fk_missing_keys(prepared_odds(spark, base),
                                        game_logs_from_export(spark, base))


def missing_parent_preview(spark, base):
    """The first ten (game_id, team) keys that :func:`odds_fk_missing_keys` lists, for a load report."""
    return preview_rows(odds_fk_missing_keys(spark, base), key_ops.GAME_LOG_KEY)


def extract_html_table(spark, base):
    """Body rows of the advanced game-log table of every stored page."""
    return _extract_html_table(_t(spark, base, "log_pages"))


def late_result_updates(spark, base):
    """Team-games blank in an earlier page fetch and filled in a later one."""
    return gl.late_result_updates(_t(spark, base, "log_pages"))


def game_log_backfill(spark, base):
    """Game logs from all stored pages, newest fetch winning per key."""
    return page_game_logs(spark, base)


def log_pages_to_fetch(spark, base, since=None, until=None):
    """Teams, seasons and phases that still lack a readable game-log page."""
    return gl.log_pages_to_fetch(_t(spark, base, "log_pages"), _t(spark, base, "team_names"), since, until)


def orphan_quote_backlog(spark, base):
    """Per Pacific day, staged live quotes still without a game log."""
    return audit_ops.orphan_quote_backlog(staged_live_odds(spark, base), page_game_logs(spark, base))


def ingest_audit(spark, base):
    """Per live poll file, raw, prepared, staged, eligible and promoted counts."""
    return audit_ops.audit_batches(_t(spark, base, "odds_polls"), _t(spark, base, "team_names"),
                                   page_game_logs(spark, base))


# --------------------------------------------------------------------------- folds and models

def walk_forward_folds(spark, base):
    """The walk-forward folds of the model table (defaults)."""
    return mdl.fixed_folds(evaluation_table(spark, base), mdl.FoldConfig())


def assign_folds_job(spark, base):
    """Each game's role (train or test) in every fold it belongs to."""
    m = evaluation_table(spark, base)
    return assign_folds(m, mdl.fixed_folds(m, mdl.FoldConfig()))


def fold_extents_job(spark, base):
    """First and last date and game count of each fold's train and test sets."""
    return fold_extents(assign_folds_job(spark, base))


def fold_order_check_job(spark, base):
    """Per fold (and overall) whether training games precede test games."""
    return fold_order_check(fold_extents_job(spark, base))


def walk_forward_baselines(spark, base):
    """MAE, RMSE and bias of the three baselines per fold and overall."""
    return mdl.walk_forward_baselines(evaluation_table(spark, base))


def ridge_walk_forward(spark, base):
    """Per-fold ridge regression scored like the baselines."""
    return mdl.ridge_walk_forward(evaluation_table(spark, base))


def model_vs_market(spark, base):
    """Season by season, ridge fitted on earlier seasons against the bookmakers' average line."""
    newer, older = (scan_game_logs_csv(_t(spark, base, name)) for name in ("log_records", "season_logs"))
    logs = newer.unionByName(older.join(newer.select("game_id", "team"), ["game_id", "team"], "left_anti"))
    return mdl.model_vs_market(feat.matchup_features_strict(logs)[0], consensus_line(spark, base))


def _all_game_logs(spark, base):
    return loads.all_game_logs(*[_t(spark, base, name) for name in ("log_records", "log_pages", "season_logs")])


def spread_bet_backtest(spark, base):
    """Profit of bets on spreads that a model of earlier seasons disagrees with, by threshold, season and bookmaker."""
    return bets.spread_bet_backtest(feat.matchup_features_strict(_all_game_logs(spark, base))[0],
                                    bets.quotes_before_tipoff(_t(spark, base, "flat_odds"), _t(spark, base, "team_names")))


def unusual_line_payoff(spark, base):
    """Profit of bets on lines that stand out from the other bookmakers', by threshold and bookmaker."""
    logs = loads.all_game_logs(_t(spark, base, "log_records"), _t(spark, base, "log_pages"))
    return bets.unusual_line_payoff(bets.quotes_before_tipoff(_t(spark, base, "flat_odds"), _t(spark, base, "team_names")),
                                    gl.home_game_rows(logs))


def tune_ridge_penalty(spark, base, holdout_start="2023-04-14"):
    """Ridge penalties by walk-forward error over all landed seasons, and the chosen one's holdout error."""
    return mdl.tune_ridge_penalty(feat.matchup_features_strict(_all_game_logs(spark, base))[0].persist(), holdout_start)


def gbt_walk_forward(spark, base):
    """Per-fold boosted trees with the three presets, scored like the baselines."""
    return mdl.gbt_walk_forward(evaluation_table(spark, base))


def walk_forward_train_eval(spark, base):
    """Baselines, ridge and boosted trees on the same folds."""
    return mdl.walk_forward_train_eval(evaluation_table(spark, base))


def score_games(spark, base):
    """Ridge predictions for the last fold's test games."""
    return mdl.score_games(evaluation_table(spark, base))


def model_matrix(spark, base):
    """Label and fixed-order feature array per game of the model table."""
    return feat.model_matrix(model_table(spark, base))


def matchup_features(spark, base):
    """The strict model table (defaults), cached."""
    return model_table(spark, base)


def matchup_features_lenient(spark, base):
    """The exported one-row-per-game table with lenient prior features (post-game columns kept)."""
    logs = game_logs_from_export(spark, base).drop("line_no")
    if logs.filter("home").isEmpty() or logs.filter("NOT home").isEmpty():
        raise ValueError("game logs need both home and away rows")
    return feat.matchup_features_lenient(logs)


def refresh_recent_game_logs(spark, base, as_of=None, days_back: int = 2):
    """Insert new (game_id, team) keys of recent stored pages into a game_logs table already
    loaded from the CSV export; ``as_of`` defaults to the newest game with a result."""
    pages = _t(spark, base, "log_pages")
    target = f"{work_dir(spark, 'refresh')}/game_logs"
    before, _ = store.insert_game_logs_if_absent(game_logs_from_export(spark, base), target)
    as_of, inserted = loads.refresh_recent_game_logs(pages, target, as_of, days_back)
    total = store.read_game_logs(spark, target).count()
    return spark.createDataFrame([(as_of, days_back, before, inserted, total)],
                                 "as_of string, days_back int, loaded bigint, inserted bigint, "
                                 "total bigint")


def eval_results_store(spark, base, store_path: str | None = None):
    """Store this evaluation run (baselines, config, market benchmark); return the store."""
    cfg = mdl.FoldConfig()
    results = walk_forward_baselines(spark, base)
    config = {"n_splits": cfg.n_splits, "test_days": cfg.test_days,
              "min_train_days": cfg.min_train_days,
              "holdout_start": feat.DEFAULT_HOLDOUT_START, "windows": list(feat.DEFAULT_WINDOWS)}
    path = store_path or work_dir(spark, "eval_results")
    store.store_eval_results(results, config, market_benchmark(spark, base), path)
    return store.read_eval_results(spark, path)


# --------------------------------------------------------------------------- loads and sinks

def _paths(spark, label):
    root = work_dir(spark, label)
    return loads.TablePaths(game_logs=f"{root}/game_logs", odds=f"{root}/odds")


def odds_bulk_load(spark, base, since=None, until=None):
    """Load processed odds and the game logs they need into keyed tables; return odds."""
    table, _, _ = loads.odds_bulk_load(_t(spark, base, "flat_odds"), _t(spark, base, "log_records"),
                                       _t(spark, base, "team_names"), _paths(spark, "bulk_load"),
                                       since, until)
    return table


def odds_warehouse_build(spark, base):
    """Build the game_logs and odds tables from exports, daily snapshots, polls and pages; return odds."""
    daily = od.prepare_odds(od.flatten_historical_odds(_t(spark, base, "odds_days")), _t(spark, base, "team_names"))
    table, _, _ = loads.odds_warehouse_build(
        [prepared_odds(spark, base), daily, staged_live_odds(spark, base)], _t(spark, base, "log_records"),
        _t(spark, base, "log_pages"), _paths(spark, "warehouse"))
    return table


def promote_after_log_load(spark, base):
    """Stage all live quotes, then load game-log pages day by day; what each load promoted."""
    root = work_dir(spark, "log_loads")
    tables = LiveStore(**{name: f"{root}/{name}" for name in ("staging", "odds", "game_logs", "audit", "checkpoint")})
    store.append_staging(staged_live_odds(spark, base), tables.staging)
    return load_pages_by_day(_t(spark, base, "log_pages"), tables)


def raw_snapshot_backfill(spark, base, since=None, until=None, cutoff="2026-04-06"):
    """Backfill game logs and odds from raw daily snapshots; return odds."""
    days = _t(spark, base, "odds_days")
    if since is None or until is None:
        lo, hi = _date_span(days.select("file_name"))
        since, until = since or lo, until or hi
    table, _ = loads.raw_snapshot_backfill(days, _t(spark, base, "log_records"),
                                           _t(spark, base, "log_pages"), _t(spark, base, "team_names"),
                                           _paths(spark, "raw_backfill"), since, until, cutoff)
    return table


def season_odds_backfill(spark, base, start=None, end=None, phase="reg"):
    """Flatten daily snapshots of a date range and write them by season and phase."""
    days = _t(spark, base, "odds_days")
    if start is None or end is None:
        lo, hi = _date_span(days.select("file_name"))
        start, end = start or lo, end or hi
    root = work_dir(spark, "season_odds")
    return loads.season_odds_backfill(days, f"{root}/flat_odds", f"{root}/rejects", start, end,
                                      phase)


def insert_game_logs_if_absent(spark, base):
    """Insert the exported game logs into an empty game_logs table; counts."""
    target = f"{work_dir(spark, 'game_logs')}/game_logs"
    inserted, total = store.insert_game_logs_if_absent(game_logs_from_export(spark, base), target)
    return spark.createDataFrame([(inserted, total)], "inserted bigint, total bigint")


def append_odds_strict(spark, base):
    """Append the parented, deduplicated prepared odds to an empty odds table."""
    target = f"{work_dir(spark, 'odds')}/odds"
    logs = game_logs_from_export(spark, base)
    batch = od.first_quote_per_key(key_ops.odds_fk_filter(prepared_odds(spark, base), logs))
    store.append_odds_strict(batch, logs, target)
    return store.read_odds(spark, target)


def append_odds_staging(spark, base):
    """Append the prepared live quotes to staging; the number appended."""
    target = f"{work_dir(spark, 'staging')}/odds_staging"
    n = store.append_staging(staged_live_odds(spark, base), target)
    return spark.createDataFrame([(n,)], "appended bigint")


def promote_staged_odds(spark, base, start=None, end=None):
    """Promote staged live quotes whose game log exists; eligible and promoted."""
    target = f"{work_dir(spark, 'promote')}/odds"
    eligible, promoted = store.promote_staged_odds(staged_live_odds(spark, base),
                                                   page_game_logs(spark, base), target, start, end)
    return spark.createDataFrame([(eligible, promoted)], "eligible bigint, promoted bigint")


def write_snapshots(spark, base):
    """Store raw snapshot files by mode, prefix, day and slot; the store read back."""
    path = f"{work_dir(spark, 'snapshots')}/store"
    days = _t(spark, base, "odds_days")
    polls = _t(spark, base, "odds_polls")
    hist = days.select(F.lit("historical").alias("mode"), "file_name",
                       F.col("data").alias("payload"),
                       F.to_json(F.struct(*days.columns)).alias("_row"))
    live = polls.select(F.lit("live").alias("mode"), "file_name",
                        F.col("bookmakers").alias("payload"),
                        F.to_json(F.struct(*polls.columns)).alias("_row"))
    store.write_snapshots(hist.unionByName(live), path)
    return store.read_snapshots(spark, path)


def write_processed_odds(spark, base):
    """Export flat odds by season and phase; the export read back."""
    path = f"{work_dir(spark, 'processed')}/flat_odds"
    store.write_processed_odds(stack_processed_odds([_t(spark, base, "flat_odds")]), path)
    return store.read_processed_export(spark, path)


def write_player_json(spark, base):
    """Export the player id list as JSON records; the records read back."""
    ids = _t(spark, base, "player_ids")
    path = f"{work_dir(spark, 'players')}/player_ids"
    store.write_json_records(ids, path)
    return store.read_json_records(spark, path, ids.schema).select(*ids.columns)


# --------------------------------------------------------------------------- legacy player tables

def player_id_lookup(spark, base, site="stats"):
    """Site id of every injured player name."""
    return pl.player_id_lookup(_t(spark, base, "injury_rows"), _t(spark, base, "player_ids"), site)


def consolidate_injuries(spark, base):
    """Injury report rows without all-null columns."""
    return pl.consolidate_injuries([_t(spark, base, "injury_rows")])


def clean_player_log(spark, base):
    """Legacy player game logs, typed."""
    return pl.clean_player_log(_t(spark, base, "player_logs"))


def scan_player_stats(spark, base, start=None, stop=None, team=None):
    """Player season statistics of all landed responses, one row per record (default: all seasons and teams)."""
    return ps.scan_player_stats(_t(spark, base, "player_stats"), start, stop, team)


def player_stats_rejects(spark, base):
    """Landed statistics responses that could not be read, with the reason."""
    return ps.player_stats_rejects(_t(spark, base, "player_stats"))


def player_season_profiles(spark, base, start=None, stop=None, team=None):
    """One row per player, season and team with totals, rates and playoff totals side by side.

    The profiles are written by season, next to a table of the responses that could not be read.
    """
    root = work_dir(spark, "player_seasons")
    player_stats_rejects(spark, base).write.parquet(f"{root}/rejects")
    profiles = pl.player_season_profiles(scan_player_stats(spark, base, start, stop, team))
    store.spread_for_write(profiles, ["season"]).write.partitionBy("season").parquet(f"{root}/profiles")
    return spark.read.schema(profiles.schema).parquet(f"{root}/profiles").select(*profiles.columns)
