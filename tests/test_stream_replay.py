"""A replayed micro-batch changes nothing; a quote waits in staging for its game log."""

import datetime as dt
import os
import tempfile

import pytest

from courtline.schemas import GAME_LOGS
from courtline.sinks.store import read_odds
from courtline.streaming import live_ingest
from courtline.streaming.live_ingest import (
    LiveStore, load_game_logs, process_batch, promote_pending, read_audit, read_stream_staging,
)

# Made-up teams, games and bookmaker lines.
BOOKS = ("[{'key': 'bk', 'title': 'Bk', 'last_update': '2024-01-09T20:00:00Z', 'markets': [{'key': "
         "'spreads', 'last_update': '2024-01-09T20:00:00Z', 'outcomes': [{'name': 'Alpha Cats', "
         "'price': 1.9, 'point': -2.5}, {'name': 'Beta Owls', 'price': 1.9, 'point': 2.5}]}]}]")


def _store():
    root = tempfile.mkdtemp(prefix="stream-replay-")
    return LiveStore(*(os.path.join(root, n) for n in ("staging", "odds", "game_logs", "audit", "ckpt")))


def _polls(spark):
    cols = ["file_name", "id", "sport_key", "sport_title", "commence_time", "home_team", "away_team",
            "bookmakers", "snapshot_time_pacific", "snapshot_time_utc"]
    row = ("xodds_2024-01-09_1230.csv", "g1", "k", "K", "2024-01-10T01:30:00Z", "Alpha Cats",
           "Beta Owls", BOOKS, "2024-01-09T12:30:00-08:00", "2024-01-09T20:30:00Z")
    return spark.createDataFrame([row, row], ", ".join(f"{c} string" for c in cols))


def _teams(spark):
    return spark.createDataFrame([("Alpha Cats", "ALC"), ("Beta Owls", "BOW")], "full_name string, code string")


def _game_log(spark):
    row = {f.name: None for f in GAME_LOGS.fields}
    row.update(game=1, date=dt.date(2024, 1, 9), home=True, opp="BOW", team="ALC",
               game_id="2024-01-09-ALC-BOW")
    return spark.createDataFrame([tuple(row[f.name] for f in GAME_LOGS.fields)], GAME_LOGS)


def test_replay_and_late_parent(spark):
    store = _store()
    polls, teams = _polls(spark), _teams(spark)
    process_batch(polls, 0, teams, store)
    process_batch(polls, 0, teams, store)
    assert read_stream_staging(spark, store).count() == 2
    assert read_odds(spark, store.odds).count() == 0
    logs = _game_log(spark)
    # Months later the game log arrives, and the waiting quote moves without another call.
    assert load_game_logs(logs, store) == (1, 1)
    assert load_game_logs(logs, store) == (0, 0)
    assert promote_pending(spark, store) == (2, 0)
    process_batch(polls, 0, teams, store)
    assert read_odds(spark, store.odds).count() == 1
    assert read_stream_staging(spark, store).count() == 2


def test_replay_keeps_the_audit(spark, monkeypatch):
    store = _store()
    polls, teams = _polls(spark), _teams(spark)
    load_game_logs(_game_log(spark), store)

    def stop(*args):
        raise RuntimeError("stopped before promotion")

    with monkeypatch.context() as patched:
        patched.setattr(live_ingest, "promote_staged_odds", stop)
        with pytest.raises(RuntimeError):
            process_batch(polls, 0, teams, store)
    first = read_audit(spark, store).collect()
    assert [r.promoted_odds_rows for r in first] == [1] and read_odds(spark, store.odds).count() == 0
    for _ in range(2):
        process_batch(polls, 0, teams, store)
        assert read_audit(spark, store).collect() == first
        assert read_odds(spark, store.odds).count() == 1
