"""Table extraction against the standard library's HTML parser, page by page."""

import datetime as dt
import os
from html.parser import HTMLParser

import pyarrow.parquet as pq
from courtline.session import read_table

WANTED = {"team_game_log_adv_reg", "team_game_log_adv_post"}


class _Rows(HTMLParser):
    """Cell texts of tbody rows of the first wanted table."""

    def __init__(self):
        super().__init__()
        self.depth, self.in_wanted, self.done, self.in_body = 0, False, False, False
        self.rows, self.row, self.cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.depth += 1
            if not self.in_wanted and not self.done and dict(attrs).get("id") in WANTED:
                self.in_wanted, self.table_depth = True, self.depth
        if not self.in_wanted:
            return
        if tag == "tbody":
            self.in_body = True
        elif tag == "tr" and self.in_body:
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "table":
            if self.in_wanted and self.depth == self.table_depth:
                self.in_wanted, self.done = False, True
            self.depth -= 1
        if not self.in_wanted:
            return
        if tag == "tbody":
            self.in_body = False
        elif tag in ("td", "th") and self.cell is not None:
            self.row.append("".join(self.cell).strip())
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _num(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _int(text):
    v = _num(text)
    return None if v is None else int(v)


def test_game_log_backfill_matches_plain_python(spark, sf001):
    import datetime as dt

    from courtline.operators.game_logs import game_log_backfill

    pages = pq.read_table(os.path.join(sf001, "log_pages.parquet")).to_pylist()
    best = {}
    for p in pages:
        parser = _Rows()
        parser.feed(p["html"])
        for i, c in enumerate(parser.rows, start=1):
            if c[0] == "Rk":
                continue
            venue = c[3].strip()
            if venue not in ("", "@"):
                continue
            try:
                date = dt.datetime.strptime(c[2].strip(), "%Y-%m-%d").date()
            except ValueError:
                continue
            home = venue == ""
            tm, op = _int(c[6]), _int(c[7])
            margin = None if tm is None or op is None else (tm - op if home else op - tm)
            team, opp = p["team"], c[4].strip()
            gid = f"{c[2].strip()}-{team}-{opp}" if home else f"{c[2].strip()}-{opp}-{team}"
            row = (gid, team, date, home, opp, tm, op, c[8].strip() == "OT", margin,
                   _num(c[9]), _num(c[-1]))
            rank = (-p["fetched_at"].timestamp(), p["url"], i)
            if (gid, team) not in best or rank < best[(gid, team)][0]:
                best[(gid, team)] = (rank, row)
    want = sorted(v[1] for v in best.values())
    got = sorted(
        (r["game_id"], r["team"], r["date"], r["home"], r["opp"], r["tm_score"], r["opp_score"],
         r["ot"], r["home_margin"], r["ortg"], r["opp_ft_per_fga"])
        for r in game_log_backfill(read_table(spark, sf001, "log_pages")).collect())
    assert got == want and len(got) > 0


def _page(header, rows):
    """A made-up page with one game-log table."""
    cells = lambda tag, texts: "<tr>" + "".join(f"<{tag}>{t}</{tag}>" for t in texts) + "</tr>"
    return (f'<table id="team_game_log_adv_reg"><thead>{cells("th", header)}</thead>'
            f'<tbody>{"".join(cells("td", r) for r in rows)}</tbody></table>')
