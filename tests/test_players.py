"""Legacy player tables against plain Python readings of the same rows."""

import os
import re

import pyarrow.parquet as pq

from courtline.operators.players import PLAYER_LOG_NUMBERS, clean_player_log
from courtline.session import read_table


def _num(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


def _minutes(text):
    m = re.fullmatch(r"(\d+):(\d{1,2})", (text or "").strip())
    return int(m.group(1)) + int(m.group(2)) / 60.0 if m else None


def test_clean_player_log_matches_plain_python(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "player_logs.parquet")).to_pylist()
    want = []
    for r in rows:
        if r["rk"] == "Rk":
            continue
        venue = (r["venue"] or "").strip()
        m = re.search(r"\(\s*([+-]?\d+)\s*\)", r["result"] or "")
        nums = [_minutes(r["mp"]) if c == "mp" else _num(r[c]) for c in PLAYER_LOG_NUMBERS]
        want.append((r["player_site_id"], {"": "Home", "@": "Away"}.get(venue),
                     (r["result"] or "").split("(")[0].strip(), int(m.group(1)) if m else None,
                     (r["g"] or "").strip() != "", *nums))
    got = [(r["player_site_id"], r["home_away"], r["result"], r["margin"], r["played"],
            *[r[c] for c in PLAYER_LOG_NUMBERS])
           for r in clean_player_log(read_table(spark, odd_dir, "player_logs")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_player_id_lookup_league_site_and_last_duplicate(spark):
    from courtline.operators.players import player_id_lookup

    # Made-up names and ids.
    ids = spark.createDataFrame(
        [(1, "Ada Quill", "quillad01", "1600001.0"), (2, "ADA QUILL ", "quillad02", "1600002.0"),
         (3, "Bo Renn", "rennbo01", None)],
        "row_no bigint, name string, stats_site_id string, league_site_id string")
    injuries = spark.createDataFrame([("Quill, Ada",), ("Renn,Bo",), ("Nobody, Known",), ("Quill, Ada",)],
                                     "player_name string")
    league = {r["player_name"]: r for r in player_id_lookup(injuries, ids, "league").collect()}
    assert league["Quill, Ada"]["site_id"] == "1600002" and league["Quill, Ada"]["lookup_name"] == "Ada Quill"
    assert league["Renn,Bo"]["site_id"] is None and league["Nobody, Known"]["site_id"] is None
    stats = {r["player_name"]: r["site_id"] for r in player_id_lookup(injuries, ids).collect()}
    assert stats == {"Quill, Ada": "quillad02", "Renn,Bo": "rennbo01", "Nobody, Known": None}


def test_consolidate_injuries_trims_names_and_drops_empty_columns(spark):
    from courtline.operators.players import consolidate_injuries

    # Made-up report pages: padded headers, a column that is empty on every page.
    a = spark.createDataFrame([("Quill, Ada", " Out", None)], "` player_name ` string, status string, notes string")
    b = spark.createDataFrame([("Renn, Bo", "Probable", None, "x")],
                              "player_name string, status string, notes string, extra string")
    out = consolidate_injuries([a, b])
    assert out.columns == ["player_name", "status", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [("Quill, Ada", " Out", None), ("Renn, Bo", "Probable", "x")]
