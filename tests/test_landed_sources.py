"""Jobs that combine landed sources, against step-by-step versions and hand-made rows."""

from pyspark.sql import functions as F

from courtline import jobs
from courtline.operators.game_logs import game_log_backfill, log_pages_to_fetch
from courtline.plans.loads import TablePaths, odds_warehouse_build
from courtline.session import read_table
from courtline.sinks.store import append_staging, read_odds
from courtline.sources.snapshots import ingest_odds_payloads, scan_snapshots
from courtline.streaming.live_ingest import LiveStore, load_game_logs, load_pages_by_day


def test_one_pass_over_pages_equals_a_load_a_day(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "log_pages").withColumn(
        "fetched_at", F.expr("timestamp'2024-01-01 12:00:00' + make_interval(0, 0, 0, cast(pmod(xxhash64(url, fetched_at), 3) as int))"))
    stores = [LiveStore(**{n: str(tmp_path / f"{n}{i}") for n in ("staging", "odds", "game_logs", "audit", "checkpoint")})
              for i in range(2)]
    staged = jobs.staged_live_odds(spark, sf001)
    for store in stores:
        append_staging(staged, store.staging)
    keys = staged.select("game_id", "bookmaker_key", "snapshot_time_pacific").distinct().count()
    want = []
    for (day,) in pages.select(F.to_date("fetched_at")).distinct().orderBy(F.to_date("fetched_at")).collect():
        inserted, promoted = load_game_logs(game_log_backfill(pages.filter(F.to_date("fetched_at") == F.lit(day))), stores[0])
        keys -= promoted
        want.append((day, inserted, promoted, keys))
    assert [tuple(r) for r in load_pages_by_day(pages, stores[1]).orderBy("load_day").collect()] == want
    assert sum(r[2] for r in want) > 0
    assert sorted(map(str, read_odds(spark, stores[0].odds).collect())) == sorted(map(str, read_odds(spark, stores[1].odds).collect()))
    again = load_pages_by_day(pages, stores[1]).agg(F.sum("inserted"), F.sum("promoted"), F.min("waiting")).first()
    assert tuple(again) == (0, 0, keys)


def test_warehouse_prefers_the_first_source_and_can_run_again(spark, sf001, tmp_path):
    quotes = jobs.prepared_odds(spark, sf001)
    worse = quotes.withColumn("point", F.lit(-99.0))
    tables = read_table(spark, sf001, "log_records"), read_table(spark, sf001, "log_pages")
    paths = TablePaths(str(tmp_path / "logs"), str(tmp_path / "odds"))
    odds, report, missing = odds_warehouse_build([quotes, worse], *tables, paths)
    first = sorted(map(str, odds.collect()))
    assert first and odds.filter("point = -99").isEmpty() and report.odds_inserted == len(first)
    assert report.missing_parent_keys == missing.count()
    odds, report, _ = odds_warehouse_build([worse], *tables, paths)
    assert (report.odds_inserted, report.game_logs_inserted) == (0, 0) and sorted(map(str, odds.collect())) == first


def test_pages_to_fetch(spark, sf001):
    # Made-up fetches: a stored page with games, and two without the table.
    html = read_table(spark, sf001, "log_pages").filter(F.col("html").contains("<td")).orderBy(
        F.length("html").desc()).first().html
    pages = spark.createDataFrame([("AAA", 2024, "reg", html, "u1"), ("AAA", 2024, "post", "<p>busy</p>", "u2"),
                                   ("AAA", 2024, "post", "<p>busy</p>", "u3")],
                                  "team string, season int, phase string, html string, url string").withColumn(
        "fetched_at", F.expr("timestamp'2024-05-01 00:00:00'"))
    teams = spark.createDataFrame([("AAA",), ("AAA",), ("BBB",)], "code string")
    got = sorted((r.team, r.season, r.phase, r.attempts) for r in log_pages_to_fetch(pages, teams).collect())
    assert got == [("AAA", 2024, "post", 2), ("BBB", 2024, "post", 0), ("BBB", 2024, "reg", 0)]
    assert log_pages_to_fetch(pages, teams, "2023-06-30", "2023-07-01").count() == 7
    assert log_pages_to_fetch(pages, teams, "2024-03-02", "2024-03-01").count() == 0


def test_payload_rows_keep_games_and_stamp_both_zones(spark, tmp_path):
    # Made-up API responses.
    rows = [("live.csv", '[{"id":"g1","bookmakers":[]},{"id":"g2"}]'), ("day.csv", '{"timestamp":"t","data":[{"id":"g3"}]}'),
            ("none.csv", '{"timestamp":"t","data":[]}'), ("bad.csv", "oops")]
    payloads = spark.createDataFrame(rows, "file_name string, body string").withColumn(
        "snapshot_time_utc", F.expr("timestamp'2021-07-05 17:00:00'"))
    got = ingest_odds_payloads(payloads, str(tmp_path / "raw")).orderBy("id").collect()
    assert [(r.mode, r.file_name, r.timestamp, r.id, r.bookmakers) for r in got] == [
        ("live", "live.csv", None, "g1", []), ("live", "live.csv", None, "g2", None), ("historical", "day.csv", "t", "g3", None)]
    assert {(r.snapshot_time_pacific, r.snapshot_time_utc) for r in got} == {("2021-07-05T10:00:00-07:00", "2021-07-05T17:00:00Z")}


def test_files_with_other_headers_and_repeated_landings(spark, tmp_path):
    header = "timestamp,previous_timestamp,next_timestamp,data,snapshot_time_pacific,snapshot_time_utc\r\n"
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "day.csv").write_text(header + 't,,,"[1,\n ""x""]",p,u\r\n')
    (tmp_path / "a" / "other.csv").write_text("x,y\n1,2\n")
    got = scan_snapshots(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert [(r.timestamp, r.next_timestamp, r.data.replace("\r", ""), r.file_name) for r in got["historical"].collect()] == [
        ("t", None, '[1,\n "x"]', "day.csv")]
    assert got["live"].isEmpty() and [r.path[-9:] for r in got["unknown"].collect()] == ["other.csv"]
