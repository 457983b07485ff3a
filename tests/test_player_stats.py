"""Player season statistics against a plain Python reading of the landed bodies."""

import json
import os

import pyarrow.parquet as pq
import pytest

from courtline import jobs
from courtline.operators.players import player_season_profiles
from courtline.sources.player_stats import player_stats_rejects, scan_player_stats

STATS = ["games", "minutesPlayed", "points", "totalRb", "assists", "tsPercent", "usagePercent", "winShares"]
RESPONSES = "response_no long, kind string, season int, team string, body string"


def plain_records(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r["response_no"]):
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(body, list):
            latest[r["kind"], r["season"], r["team"]] = (r["response_no"], body)
    return sorted((no, *key, i, record.get("playerId"), record.get("playerName"), *[record.get(s) for s in STATS])
                  for key, (no, body) in latest.items() for i, record in enumerate(body))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_records_and_rejects_of_all_responses(spark, folder):
    rows = pq.read_table(os.path.join(folder, "player_stats.parquet")).to_pylist()
    got = sorted(map(tuple, jobs.scan_player_stats(spark, folder).collect()))
    want = plain_records(rows)
    assert got == want and {r[1] for r in got} == {"advanced", "totals", "playoff_totals"}
    read = lambda body: body.startswith("[") and body.endswith("]")
    rejects = {r.response_no: r.reason for r in jobs.player_stats_rejects(spark, folder).collect()}
    assert set(rejects) == {r["response_no"] for r in rows if not read(r["body"])}
    assert set(rejects.values()) == {"cut short", "Too many requests"}


def test_seasons_and_team(spark, folder):
    all_rows = jobs.scan_player_stats(spark, folder).collect()
    team = min(r.team for r in all_rows)
    got = jobs.scan_player_stats(spark, folder, 2021, 2022, team).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(r) for r in all_rows if r.season in (2021, 2022) and r.team == team)
    assert got


def test_odd_bodies(spark):
    """Made-up responses: odd types, missing fields, repeated players and responses landed twice."""
    bodies = [
        (1, "totals", '[{"playerId": "a", "games": 1}]'),
        (5, "totals", '[{"playerId": "a", "playerName": "A", "games": 3, "points": null}, {"playerId": "b", "games": "x"},'
                      ' {"playerId": "a", "playerName": "Á", "games": 4, "minutesPlayed": 10.0}, {"games": 9}, 7, null]'),
        (6, "totals", '[{"playerId": "a", "ga'), (7, "totals", '{"message": "no"}'), (8, "advanced", '"text"'), (9, "advanced", ""),
        (10, "playoff_totals", '[{"playerId": "c", "playerName": "C", "games": 2, "extra": [1]}]'), (11, "playoff_totals", None),
    ]
    df = spark.createDataFrame([(no, kind, 2024, "T", body) for no, kind, body in bodies], RESPONSES)
    records = scan_player_stats(df)
    assert [(r.response_no, r.player_id, r.games) for r in records.orderBy("kind", "position").collect()] == [
        (10, "c", 2), (5, "a", 3), (5, "b", None), (5, "a", 4), (5, None, 9), (5, None, None), (5, None, None)]
    assert {r.response_no: r.reason for r in player_stats_rejects(df).collect()} == {
        6: "cut short", 7: "no", 8: "not a list", 9: "cut short", 11: "cut short"}
    profiles = {r.player_id: r for r in player_season_profiles(records).collect()}
    assert set(profiles) == {"a", "b", "c"}
    assert (profiles["a"].player_name, profiles["a"].games, profiles["a"].minutes_played, profiles["a"].win_shares) == ("Á", 4, 10, None)
    assert (profiles["c"].player_name, profiles["c"].games, profiles["c"].playoff_games) == ("C", None, 2)
    assert scan_player_stats(df.where("false")).collect() == [] == player_season_profiles(records.where("false")).collect()


def test_rejects_are_stored_next_to_the_profiles(spark, folder):
    profiles = jobs.player_season_profiles(spark, folder)
    root = os.path.dirname(profiles.inputFiles()[0]).split("/profiles")[0]
    assert spark.read.parquet(f"{root}/rejects").count() == jobs.player_stats_rejects(spark, folder).count() > 0
