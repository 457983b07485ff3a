"""Bets on spreads against a plain Python reading of the same quotes. Quotes and results are made up."""

import datetime as dt
import random
import statistics

import pytest

from courtline.operators import betting
from courtline.plans.loads import all_game_logs
from courtline.session import read_table

TEAMS = {"Ash Owls": "ASH", "Bay Rams": "BAY", "Elm Foxes": "ELM"}


def landed_quotes():
    """Flat quotes with copies, two offers in one snapshot, late ones, gaps and unknown teams."""
    rng = random.Random(5)
    rows = []
    for game in range(12):
        home, away = rng.sample(sorted(TEAMS), 2)
        day = dt.datetime(2021, 1, 1 + game, 20)
        for hour in (-5, -3, -1, 0, 1):
            for book in "abcdef"[:rng.randint(2, 6)]:
                for name in (home, away + " "):
                    point = rng.choice([None, *[x / 2 for x in range(-12, 13)]])
                    row = [day.strftime("%Y-%m-%dT%H:%M:%SZ"), home, away, (day + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                           book, name, rng.choice([1.8, 1.9, 2.0]), point]
                    rows += [row] * rng.randint(1, 2)
                    if rng.random() < 0.2 and point is not None:
                        rows.append([*row[:7], point - 1])
    rows += [[*rows[0][:4], None, *rows[0][5:]], [*rows[0][:5], "Over", 1.9, 3.0], [*rows[0][:5], None, 1.9, 3.0],
             [rows[0][0], "Nobody", *rows[0][2:5], "Nobody", 1.9, 3.0]]
    return rows


SCHEMA = ("commence_time string, home_team string, away_team string, snapshot_time_utc string, bookmaker_key string, "
          "name string, price double, point double")


def frames(spark, rows):
    flat = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "snapshot_time_utc AS snapshot_time_pacific", "bookmaker_key AS bookmaker_title",
        "snapshot_time_utc AS bookmaker_last_update")
    return flat, spark.createDataFrame(list(TEAMS.items()), "full_name string, code string")


def plain_quotes(rows):
    """(game, book, team, snapshot) to (point, price, for_home)."""
    best = {}
    for start, home, away, taken, book, name, price, point in rows:
        if None in (book, name, price, point) or taken >= start or home not in TEAMS or name.strip() not in (home, away):
            continue
        game = f"{start[:10]}-{TEAMS[home]}-{TEAMS[away]}"
        key = (game, book, TEAMS[name.strip()], taken)
        best[key] = min(best.get(key, (99, 99, 0)), (point, price, name.strip() == home))
    return best


def plain_record(values, margins, thresholds, group):
    """``values`` maps a quote's key to its worth; bets on the earliest quote that reaches a threshold."""
    record = {}
    for threshold in thresholds:
        done = set()
        for (game, book, team, taken), (value, point, price, for_home) in sorted(values.items(), key=lambda kv: kv[0][3]):
            if value < threshold or (game, book, team) in done or margins.get(game) is None:
                continue
            done.add((game, book, team))
            outcome = (margins[game] if for_home else -margins[game]) + point
            held = record.setdefault((threshold, *group(game, book)), [0, 0, 0, 0.0])
            held[0] += 1
            held[1] += outcome > 0
            held[2] += outcome == 0
            held[3] += price - 1 if outcome > 0 else 0 if outcome == 0 else -1
    return record


def assert_same(rows, keys, expected):
    got = {tuple(r[k] for k in keys): (r.bets, r.won, r.pushed, r.profit) for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, figures in expected.items():
        assert got[key] == pytest.approx(tuple(figures))
    assert all(r.roi == pytest.approx(r.profit / r.bets) for r in rows)


def test_unusual_lines_pay_what_a_plain_reading_says(spark):
    rows = landed_quotes()
    quotes = plain_quotes(rows)
    games = sorted({k[0] for k in quotes})
    margins = {g: (i * 7) % 13 - 6 for i, g in enumerate(games)} | {games[0]: None}
    values = {}
    for (game, book, team, taken), (point, price, for_home) in quotes.items():
        others = [q[0] for k, q in quotes.items() if (k[0], k[2], k[3]) == (game, team, taken) and k[1] != book]
        if len(others) >= 3:
            values[game, book, team, taken] = (point - statistics.median(others), point, price, for_home)
    expected = plain_record(values, margins, (1.0, 2.0, 3.0), lambda game, book: (book,))
    assert len(expected) > 10
    results = spark.createDataFrame(list(margins.items())[:-1], "game_id string, home_margin int")
    del margins[games[-1]]
    expected = plain_record(values, margins, (1.0, 2.0, 3.0), lambda game, book: (book,))
    landed = betting.quotes_before_tipoff(*frames(spark, rows))
    assert_same(betting.unusual_line_payoff(landed, results).collect(), ["threshold", "bookmaker_key"], expected)
    assert betting.unusual_line_payoff(landed.where("false"), results).collect() == []
