"""Plans stay in the JVM; features never see the game they describe or later games."""

import datetime as dt

import pytest

from courtline import jobs

PLAN_JOBS = ["prepare_odds", "flatten_live_odds", "flatten_historical_odds", "bookmaker_miss_report",
             "schedule_features", "matchup_features", "game_log_backfill", "extract_html_table",
             "column_profile", "column_profile_approx", "flatten_stage_counts", "ingest_audit",
             "player_id_lookup", "late_result_updates", "missing_snapshot_days"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_model_table_has_one_window_exchange_per_side(spark, sf001):
    m = jobs.model_table(spark, sf001)
    plan = m._jdf.queryExecution().executedPlan().toString()
    # One shuffle for the dedupe of the export, one for the team windows, one to pair sides.
    assert plan.count("Exchange hashpartitioning") <= 3


def _logs(spark, rows):
    return spark.createDataFrame(rows, "game_id string, team string, opp string, date date, home boolean, "
                                       "home_margin smallint, ortg double, drtg double, pace double")


def _season(k_changed=None):
    rows = []
    for d in range(30):
        gid = f"g{d:02d}"
        date = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        ortg = 100.0 + d + (50.0 if d == k_changed else 0.0)
        rows.append((gid, "ALC", "BOW", date, True, d % 7 - 3, ortg, 99.0, 98.0))
        rows.append((gid, "BOW", "ALC", date, False, d % 7 - 3, 95.0 + d, 97.0, 96.0))
    return rows
