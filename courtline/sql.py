"""DuckDB statements that state the result of the jobs where SQL can, keyed by job name.

The statements read the source tables registered as views under their table
names; tests compare each job with its statement.
"""

from __future__ import annotations

from courtline.operators import features, game_logs, keys, market, odds, players, profile
from courtline.sources import player_stats, tables


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    return {
        "prepare_odds": market.PREPARE_ODDS_SQL,
        "latest_quote": market.LATEST_QUOTE_QUERY_SQL,
        "home_game_rows": market.HOME_GAME_ROWS_SQL,
        "market_residuals": market.MARKET_RESIDUALS_SQL,
        "bookmaker_miss_report": market.BOOKMAKER_MISS_REPORT_SQL,
        "market_benchmark": market.MARKET_BENCHMARK_SQL,
        "qualified_books": market.QUALIFIED_BOOKS_SQL,
        "book_error_by_season": market.BOOK_ERROR_BY_SEASON_SQL,
        "consensus_line": market.CONSENSUS_LINE_SQL,
        "line_movement": market.LINE_MOVEMENT_SQL,
        "cover_rates": market.COVER_RATES_SQL,
        "team_code_lookup": odds.TEAM_CODE_LOOKUP_SQL,
        "outcome_key": odds.OUTCOME_KEY_SQL,
        "odds_coverage": odds.ODDS_COVERAGE_SQL,
        "quotes_after_tipoff": odds.QUOTES_AFTER_TIPOFF_SQL,
        "snapshot_file_window": odds.SNAPSHOT_FILE_WINDOW_SQL,
        "missing_snapshot_days": odds.MISSING_SNAPSHOT_DAYS_SQL,
        "snapshots_per_pacific_day": odds.SNAPSHOTS_PER_PACIFIC_DAY_SQL,
        "scan_processed_odds": tables.SCAN_PROCESSED_ODDS_SQL,
        "write_processed_odds": tables.SCAN_PROCESSED_ODDS_SQL,
        "season_game_counts": game_logs.SEASON_GAME_COUNTS_SQL,
        "game_pair_check": game_logs.GAME_PAIR_CHECK_SQL,
        "schedule_features": features.SCHEDULE_FEATURES_SQL,
        "rest_advantage": features.REST_ADVANTAGE_SQL,
        "odds_fk_filter": keys.ODDS_FK_FILTER_SQL,
        "odds_fk_missing_keys": keys.ODDS_FK_MISSING_KEYS_SQL,
        "append_odds_strict": keys.KEYED_ODDS_LOAD_SQL,
        "odds_bulk_load": keys.KEYED_ODDS_LOAD_SQL,
        "key_cardinality_check": keys.KEY_CARDINALITY_CHECK_SQL,
        "column_profile": profile.FLAT_ODDS_COLUMN_PROFILE_SQL,
        "player_id_lookup": players.PLAYER_ID_LOOKUP_SQL,
        "consolidate_injuries": players.CONSOLIDATE_INJURIES_SQL,
        "scan_player_stats": player_stats.SCAN_PLAYER_STATS_SQL,
        "player_season_profiles": players.PLAYER_SEASON_PROFILES_SQL,
        "write_player_json": players.PLAYER_IDS_ROUND_TRIP_SQL,
    }
