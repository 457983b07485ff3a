"""The joined streams of polls and game-log pages give the odds table of a batch over all of them."""

import os
import tempfile

from pyspark.sql import functions as F

from courtline import jobs
from courtline.operators.keys import odds_fk_filter
from courtline.operators.odds import first_quote_per_key
from courtline.session import read_table
from courtline.sinks.store import read_odds
from courtline.streaming.waiting_quotes import ROCKSDB, run_waiting_quotes


def test_quotes_appear_once_their_game_does(spark, sf0001):
    root = tempfile.mkdtemp(prefix="waiting-")
    polls_path, pages_path, odds_path = (os.path.join(root, name) for name in ("polls", "pages", "odds"))
    polls, pages, teams = (read_table(spark, sf0001, name) for name in ("odds_polls", "log_pages", "team_names"))
    early = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0

    def run():
        run_waiting_quotes(spark, polls_path, pages_path, teams, odds_path, os.path.join(root, "checkpoint"))
        return sorted(map(str, read_odds(spark, odds_path).collect()))

    def wanted(polls, pages):
        quotes = jobs.od.prepare_odds(jobs.od.flatten_live_odds(polls), teams)
        return sorted(map(str, first_quote_per_key(odds_fk_filter(quotes, jobs.gl.game_log_backfill(pages))).collect()))

    # The whole season's polls are there before the first page.
    polls.where(early).coalesce(2).write.parquet(f"{polls_path}/1")
    pages.where("false").write.parquet(f"{pages_path}/1")
    assert run() == []
    # Pages arrive months later, after a restart.
    some = pages.where("phase = 'reg'")
    some.coalesce(2).write.parquet(f"{pages_path}/2")
    first = run()
    assert first == wanted(polls.where(early), some) and first
    # Polls for known games, more pages, and pages fetched again.
    polls.where(~early).coalesce(1).write.parquet(f"{polls_path}/2")
    pages.coalesce(1).write.parquet(f"{pages_path}/3")
    assert run() == wanted(polls, pages) == run()
    assert all(spark.conf.get(key, None) != value for key, value in ROCKSDB.items())
