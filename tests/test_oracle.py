"""Each job with a DuckDB statement gives the same rows as DuckDB over the same tables."""

import pytest

from courtline import jobs
from courtline.sql import oracle_queries
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

JOBS = {
    "prepare_odds": jobs.prepare_odds,
    "latest_quote": jobs.latest_quote,
    "home_game_rows": jobs.home_game_rows,
    "market_residuals": jobs.market_residuals,
    "bookmaker_miss_report": jobs.bookmaker_miss_report,
    "market_benchmark": jobs.market_benchmark,
    "qualified_books": jobs.qualified_books,
    "book_error_by_season": jobs.book_error_by_season,
    "consensus_line": jobs.consensus_line,
    "line_movement": jobs.line_movement,
    "cover_rates": jobs.cover_rates,
    "team_code_lookup": jobs.team_code_lookup,
    "outcome_key": jobs.outcome_key,
    "odds_coverage": jobs.odds_coverage,
    "quotes_after_tipoff": jobs.quotes_after_tipoff,
    "snapshot_file_window": jobs.snapshot_file_window,
    "missing_snapshot_days": jobs.missing_snapshot_days,
    "snapshots_per_pacific_day": jobs.snapshots_per_pacific_day,
    "scan_processed_odds": jobs.scan_processed_odds,
    "write_processed_odds": jobs.write_processed_odds,
    "season_game_counts": jobs.season_game_counts,
    "game_pair_check": jobs.game_pair_check,
    "schedule_features": jobs.schedule_features,
    "rest_advantage": jobs.rest_advantage,
    "odds_fk_filter": jobs.odds_fk_filter,
    "odds_fk_missing_keys": jobs.odds_fk_missing_keys,
    "append_odds_strict": jobs.append_odds_strict,
    "odds_bulk_load": jobs.odds_bulk_load,
    "key_cardinality_check": jobs.key_cardinality_check,
    "column_profile": jobs.column_profile,
    "player_id_lookup": jobs.player_id_lookup,
    "consolidate_injuries": jobs.consolidate_injuries,
    "scan_player_stats": jobs.scan_player_stats,
    "player_season_profiles": jobs.player_season_profiles,
    "write_player_json": jobs.write_player_json,
}


def test_every_statement_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    got = rows_of_spark(JOBS[name](spark, sf001))
    want = rows_of_sql(duck(sf001), oracle_queries()[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = rows_of_spark(JOBS[name](spark, odd_dir))
    want = rows_of_sql(duck(odd_dir), oracle_queries()[name])
    assert got == want, diff(got, want)
