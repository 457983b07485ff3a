"""Late result updates against a direct reading of the pages; boosted trees on a planted signal."""

import datetime as dt
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtline.operators import game_logs as gl
from courtline.session import read_table
from tests.conftest import data_root


def _page_scores(html):
    table = re.search(r'(?is)<table[^>]*id="team_game_log_adv_(?:reg|post)"[^>]*>(.*?)</table>', html)
    if not table:
        return {}
    body = re.search(r"(?is)<tbody[^>]*>(.*?)</tbody>", table.group(1))
    out = {}
    for row in re.findall(r"(?is)<tr[^>]*>(.*?)</tr>", body.group(1) if body else ""):
        cells = [re.sub(r"<[^>]*>", "", c).strip() for c in re.findall(r"(?is)<t[hd][^>]*>(.*?)</t[hd]>", row)]
        if len(cells) < 9 or cells[0] == "Rk" or cells[3] not in ("", "@"):
            continue
        out[(cells[2], cells[3], cells[4])] = (cells[6], cells[7])
    return out


def test_late_result_updates_brute_force(spark):
    base = os.path.join(data_root(), "sf0.1")
    pages = pq.read_table(os.path.join(base, "log_pages.parquet")).to_pylist()
    by_url = {}
    for p in pages:
        by_url.setdefault(p["url"], []).append(p)
    want = set()
    for url, fetches in by_url.items():
        fetches.sort(key=lambda p: p["fetched_at"])
        scores = [(p["fetched_at"], _page_scores(p["html"])) for p in fetches]
        for key in {k for _, s in scores for k in s}:
            blank = [t for t, s in scores if key in s and "" in s[key]]
            if not blank:
                continue
            filled = [(t, s[key]) for t, s in scores if key in s and "" not in s[key] and t > blank[0]]
            if filled:
                want.add((url, key[0], int(filled[0][1][0]), int(filled[0][1][1])))
    got = {(r["url"], r["game_id"][:10], r["tm_score"], r["opp_score"])
           for r in gl.late_result_updates(read_table(spark, base, "log_pages")).collect()}
    assert got == want and len(got) > 0
