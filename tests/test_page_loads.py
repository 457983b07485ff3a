"""Game logs from pages: short pages, long team codes, results that arrive late; player minutes."""

import datetime as dt
import os
import tempfile

from courtline.operators.game_logs import TABLE_HEADER, game_log_backfill
from courtline.operators.players import clean_player_log, player_season_stats
from courtline.plans.loads import refresh_recent_game_logs
from courtline.sinks.store import read_game_logs

# Made-up pages and players.


def _page(team, fetched, *games):
    rows = "".join("<tr><th>{}</th><td>{}</td><td>{}</td><td></td><td>{}</td><td>W</td><td>{}</td><td>{}</td><td></td>{}</tr>"
                   .format(n, n, day, opp, ours, theirs, "<td>.5</td>" * 18)
                   for n, (day, opp, ours, theirs) in enumerate(games, 1))
    header = "".join(f"<th>{text}</th>" for text in TABLE_HEADER)
    html = f'<table id="team_game_log_adv_reg"><thead><tr>{header}</tr></thead><tbody>{rows}</tbody></table>'
    return f"https://site.example/{team}", team, 2024, "reg", fetched, html


def _pages(spark, *pages):
    return spark.createDataFrame(list(pages), "url string, team string, season int, phase string, "
                                              "fetched_at timestamp, html string")


def test_page_with_one_game_counts(spark):
    pages = _pages(spark, _page("ALC", dt.datetime(2024, 1, 10), ("2024-01-09", "BOW", 100, 90)))
    row, = game_log_backfill(pages).collect()
    assert (row.game_id, row.home_margin) == ("2024-01-09-ALC-BOW", 10)


def test_codes_that_share_letters_stay_apart(spark):
    day = dt.datetime(2024, 1, 10)
    pages = _pages(spark, _page("ALCA", day, ("2024-01-09", "BOWL", 100, 90)),
                   _page("ALCB", day, ("2024-01-09", "BOWS", 80, 90)))
    assert {(r.game_id, r.team) for r in game_log_backfill(pages).collect()} == {
        ("2024-01-09-ALCA-BOWL", "ALCA"), ("2024-01-09-ALCB-BOWS", "ALCB")}


def test_blank_result_is_stored_once_filled(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "game_logs")
    first = _page("ALC", dt.datetime(2024, 1, 9, 12), ("2024-01-08", "DEF", 90, 95), ("2024-01-09", "BOW", "", ""))
    later = _page("ALC", dt.datetime(2024, 1, 10, 12), ("2024-01-08", "DEF", 90, 95), ("2024-01-09", "BOW", 100, 90))
    assert refresh_recent_game_logs(_pages(spark, first), path) == ("2024-01-08", 1)
    assert refresh_recent_game_logs(_pages(spark, first, later), path) == ("2024-01-09", 1)
    scores = {r.game_id: r.tm_score for r in read_game_logs(spark, path).collect()}
    assert scores == {"2024-01-08-ALC-DEF": 90, "2024-01-09-ALC-BOW": 100}
    assert refresh_recent_game_logs(_pages(spark), path) == (None, 0)


def test_player_without_minutes_has_no_rates(spark):
    columns = ["rk", "g", "date", "age", "tm", "venue", "opp", "result", "gs", "mp", "ts_pct", "efg_pct", "orb_pct",
               "drb_pct", "trb_pct", "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ortg", "drtg", "gmsc", "bpm", "pm"]
    row = ("p1", 2024, "1", "1", "2024-01-09", "25-001", "ALC", "", "BOW", "W (+7)", "0", "0:00", *["1.0"] * 15)
    logs = spark.createDataFrame([row], "player_site_id string, season int, " + ", ".join(f"{c} string" for c in columns))
    stats = player_season_stats(clean_player_log(logs)).filter("kind = 'advanced'").collect()
    assert [(r.games, r.ts_pct) for r in stats] == [(1, None)]
