"""Snapshot files and payloads: header routing, round trips, payload shapes, calendars."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from courtline.functions import snapshot_calendar
from courtline.operators.odds import flatten_historical_odds
from courtline.sources.snapshots import (
    HISTORICAL_COLUMNS, LIVE_COLUMNS, scan_snapshots, snapshot_rows_from_payloads,
)


def test_csv_files_of_both_shapes_are_routed_by_header(spark, sf001):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    days = pq.read_table(os.path.join(sf001, "odds_days.parquet")).to_pandas()
    polls = pq.read_table(os.path.join(sf001, "odds_polls.parquet")).to_pandas()
    for name, part in list(days.groupby("file_name"))[:5]:
        part[HISTORICAL_COLUMNS].to_csv(os.path.join(folder, name), index=False)
    for name, part in list(polls.groupby("file_name"))[:5]:
        part[LIVE_COLUMNS].to_csv(os.path.join(folder, "live-" + name), index=False)
    # A landed file with a header and no rows.
    days.head(0)[HISTORICAL_COLUMNS].to_csv(os.path.join(folder, "empty.csv"), index=False)
    got = scan_snapshots(spark, [folder])
    hist = got["historical"].toPandas()
    want = days[days.file_name.isin(sorted(days.file_name.unique())[:5])]
    assert sorted(hist["data"]) == sorted(want["data"])
    live = got["live"].toPandas()
    assert len(live) == sum(len(p) for _, p in list(polls.groupby("file_name"))[:5])
    assert got["unknown"].count() == 0
    assert flatten_historical_odds(got["historical"]).count() > 0


def test_payloads_live_and_historical(spark):
    # A made-up API response: invented teams, ids and lines.
    game = {"id": "g1", "sport_key": "k", "sport_title": "K", "commence_time": "2024-01-10T01:30:00Z",
            "home_team": "Alpha Cats", "away_team": "Beta Owls",
            "bookmakers": [{"key": "bk", "title": "Bk", "last_update": "t", "markets": [
                {"key": "spreads", "last_update": "t",
                 "outcomes": [{"name": "Alpha Cats", "price": 1.9, "point": -2.5}]}]}]}
    rows = [(json.dumps([game, dict(game, id="g2")]), "2024-01-09T09:00:00-08:00", "2024-01-09T17:00:00Z")]
    live = snapshot_rows_from_payloads(spark.createDataFrame(
        rows, "body string, snapshot_time_pacific string, snapshot_time_utc string"), live=True)
    assert sorted(r["id"] for r in live.collect()) == ["g1", "g2"]
    hist_rows = [(json.dumps({"timestamp": "a", "previous_timestamp": "b", "next_timestamp": "c",
                              "data": [game]}), "x", "y"),
                 (json.dumps({"timestamp": "a", "data": []}), "x", "y")]
    hist = snapshot_rows_from_payloads(spark.createDataFrame(
        hist_rows, "body string, snapshot_time_pacific string, snapshot_time_utc string"), live=False)
    got = hist.collect()
    assert len(got) == 1 and got[0]["data"][0]["bookmakers"][0]["key"] == "bk"


def test_snapshot_calendar_across_clock_changes(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 9),), (dt.date(2024, 3, 10),), (dt.date(2024, 11, 3),)],
                                 "day date")
    got = {r["day"].isoformat(): r for r in snapshot_calendar(days).collect()}
    assert got["2024-03-09"]["snapshot_local_iso"] == "2024-03-09T09:00:00-08:00"
    assert got["2024-03-10"]["snapshot_local_iso"] == "2024-03-10T09:00:00-07:00"
    assert got["2024-03-10"]["snapshot_utc"] == dt.datetime(2024, 3, 10, 16, 0)
    assert got["2024-11-03"]["snapshot_utc"] == dt.datetime(2024, 11, 3, 17, 0)
    assert got["2024-11-03"]["hhmm"] == "0900"


def test_snapshot_files_in_window_lists_only_matching_names(spark):
    from courtline.sources.snapshots import snapshot_files_in_window
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up landed file names; contents are irrelevant to the listing.
    for name in ["xl1odds_2024-01-01_0900.csv", "xl1odds_2024-01-05_0900.csv",
                 "xl1odds_2024-01-09_1230.csv", "XLodds_2024-01-05_0900.csv", "notes.txt"]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x\n")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "xl1odds_2024-01-06_0900.csv"), "w") as fh:
        fh.write("x\n")
    got = snapshot_files_in_window(spark, folder, "2024-01-02", "2024-01-09")
    assert sorted(r["file_name"] for r in got.collect()) == [
        "xl1odds_2024-01-05_0900.csv", "xl1odds_2024-01-09_1230.csv"]
