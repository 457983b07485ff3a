"""Literal parsing, flattening and stage counts against Python's own literal parser."""

import ast
import os

import pyarrow.parquet as pq

from courtline.operators import odds as od
from courtline.session import read_table


def _parse(text):
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    return v if isinstance(v, list) else None


def _books_rows(books):
    rows = []
    for b in books or [None]:
        markets = (b or {}).get("markets") or [None]
        for m in markets:
            outcomes = (m or {}).get("outcomes") or [None]
            for o in outcomes:
                rows.append((b and b.get("key"), o and o.get("name"), o and o.get("point")))
    return rows


def test_live_parse_and_flatten(spark, sf001):
    polls = pq.read_table(os.path.join(sf001, "odds_polls.parquet")).to_pylist()
    parsed = [_parse(p["bookmakers"]) for p in polls]
    df = read_table(spark, sf001, "odds_polls")
    got_ok = sorted((r["file_name"], r["id"], r["parse_ok"]) for r in od.parse_bookmakers(df).collect())
    want_ok = sorted((p["file_name"], p["id"], v is not None) for p, v in zip(polls, parsed))
    assert got_ok == want_ok
    want = sorted([row for v in parsed for row in _books_rows(v)], key=repr)
    got = sorted(((r["bookmaker_key"], r["name"], r["point"]) for r in od.flatten_live_odds(df).collect()),
                 key=repr)
    assert got == want


def test_historical_flatten_and_stage_counts(spark, sf001):
    days = pq.read_table(os.path.join(sf001, "odds_days.parquet")).to_pylist()
    games = [_parse(d["data"]) or [] for d in days]
    want_rows = sorted((row for gs in games for g in gs for row in _books_rows(g.get("bookmakers"))),
                       key=repr)
    df = read_table(spark, sf001, "odds_days")
    got_rows = sorted(((r["bookmaker_key"], r["name"], r["point"])
                       for r in od.flatten_historical_odds(df).collect()), key=repr)
    assert got_rows == want_rows

    def level_counts(gs):
        g_rows = gs or [None]
        books = [b for g in g_rows for b in ((g or {}).get("bookmakers") or [None])]
        markets = [m for b in books for m in ((b or {}).get("markets") or [None])]
        outcomes = [o for m in markets for o in ((m or {}).get("outcomes") or [None])]
        return len(g_rows), len(books), len(markets), len(outcomes)

    totals = [sum(x) for x in zip(*(level_counts(gs) for gs in games))]
    got = od.flatten_stage_counts(df).first()
    assert [got["files"], got["games"], got["books"], got["markets"], got["outcomes"]] == \
        [len(days)] + totals


def test_season_backfill_rows_and_rejects(spark, sf001):
    import datetime as dt
    import re
    import tempfile

    from courtline.plans.loads import season_odds_backfill

    days = pq.read_table(os.path.join(sf001, "odds_days.parquet")).to_pylist()
    lo, hi = dt.date(2021, 1, 1), dt.date(2021, 12, 31)
    pattern = re.compile(r"^[a-z0-9]+odds_(\d{4}-\d{2}-\d{2})_\d{4}\.csv$")
    want_rows, want_rejects = {}, {}
    for d in days:
        m = pattern.match(d["file_name"])
        if not m:
            continue
        try:
            day = dt.date.fromisoformat(m.group(1))
        except ValueError:
            continue
        if not lo <= day <= hi:
            continue
        games = _parse(d["data"])
        if not games:
            want_rejects[d["file_name"]] = "unparseable" if games is None else "empty"
            continue
        n = sum(len(_books_rows(g.get("bookmakers"))) for g in games)
        season = day.year + (1 if day.month >= 7 else 0)
        want_rows[(d["file_name"], day, season)] = n
    root = tempfile.mkdtemp(prefix="season-backfill-")
    out = season_odds_backfill(read_table(spark, sf001, "odds_days"), f"{root}/rows",
                               f"{root}/rejects", lo, hi)
    got = {}
    for r in out.groupBy("file_name", "fetch_date", "season").count().collect():
        got[(r["file_name"], r["fetch_date"], r["season"])] = r["count"]
    assert got == want_rows
    assert {r["phase"] for r in out.select("phase").distinct().collect()} <= {"reg"}
    rejects = {r["file_name"]: r["reason"] for r in spark.read.parquet(f"{root}/rejects").collect()}
    assert rejects == want_rejects
