"""Backtests of spread bets: which quotes would have been bet on, and what those bets paid.

A quote offers ``point`` extra points to the team it names. The bet wins if that team's margin
plus ``point`` is above zero, and is returned at exactly zero. Only what was known at the quote's
snapshot decides whether to bet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import season_end_year
from courtline.functions.text import strip_ws
from courtline.operators.common import finite
from courtline.operators.models import feature_arrays, season_models
from courtline.operators.odds import prepare_odds
from courtline.operators.ridge import predicted
from courtline.session import cut_lineage

#: What makes two quotes offers of the same bet at different moments.
BET = ["game_id", "bookmaker_key", "team"]


def quotes_before_tipoff(flat: DataFrame, teams: DataFrame) -> DataFrame:
    """Complete quotes for either team, taken before tip-off: the columns of :data:`BET`,
    ``snapshot_time_utc``, ``for_home``, ``point`` and ``price``.

    A bookmaker has one quote per team and snapshot, the lowest by point, then price. Team names
    and game ids are read as in :func:`prepare_odds`.
    """
    name, home = strip_ws("name"), strip_ws("home_team")
    # Preparation keeps quotes that name the home team, so the side is noted first.
    sides = flat.where((name == home) | (name == strip_ws("away_team"))).withColumn(
        "for_home", name == home).withColumn("name", F.col("home_team"))
    odds = prepare_odds(sides, teams, keep=("for_home",)).where(
        (F.col("snapshot_time_utc") < F.col("commence_time")) & F.col("bookmaker_key").isNotNull()
        & finite(F.col("point")) & finite(F.col("price")))
    return odds.withColumn("team", F.when(F.col("for_home"), F.col("home_team")).otherwise(F.col("away_team"))).groupBy(
        *BET, "snapshot_time_utc", "for_home").agg(F.min(F.struct("point", "price")).alias("quote")).select(
        *BET, "snapshot_time_utc", "for_home", "quote.*")


def first_bets(quotes: DataFrame, value: Column, thresholds: Sequence[float], keep: Sequence[str] = ()) -> DataFrame:
    """For each threshold, the earliest quote of each bet whose ``value`` reaches it.

    Returns ``threshold``, the columns of :data:`BET`, ``for_home``, ``point``, ``price`` and ``keep``.
    """
    held = F.struct("for_home", "point", "price", *keep)
    firsts = quotes.withColumn("_value", value).groupBy(*BET).agg(*[
        F.min_by(held, F.when(F.col("_value") >= t, F.col("snapshot_time_utc"))).alias(f"_bet{i}")
        for i, t in enumerate(thresholds)])
    bets = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_bet{i}").alias("bet")) for i, t in enumerate(thresholds)])
    return firsts.select(*BET, F.inline(F.filter(bets, lambda b: b["bet"].isNotNull()))).select("threshold", *BET, "bet.*")


def betting_record(bets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bets, wins, returned stakes, profit and profit per bet in each group, one unit staked each time.

    ``bets`` have the game's ``home_margin``; those without one are left out.
    """
    outcome = F.when(F.col("for_home"), F.col("home_margin")).otherwise(-F.col("home_margin")) + F.col("point")
    paid = F.when(F.col("outcome") > 0, F.col("price") - 1).when(F.col("outcome") == 0, 0.0).otherwise(-1.0)
    return bets.where("home_margin is not null").withColumn("outcome", outcome).groupBy(*by).agg(
        F.count("*").alias("bets"), F.count_if(F.col("outcome") > 0).alias("won"), F.count_if(F.col("outcome") == 0).alias("pushed"),
        F.sum(paid).alias("profit")).withColumn("roi", F.col("profit") / F.col("bets"))


def spread_bet_backtest(model_table: DataFrame, quotes: DataFrame, thresholds: Sequence[float] = (1.0, 3.0, 5.0),
                        alpha: float = 5.0) -> DataFrame:
    """What it pays to bet where a ridge model sees a team ``threshold`` points or more above a spread.

    Each season's games are predicted by a model of all earlier seasons. ``quotes`` come from
    :func:`quotes_before_tipoff`. One row per threshold, season and bookmaker with bets.
    """
    games = cut_lineage(feature_arrays(model_table).withColumn("season", season_end_year("date")))
    models = season_models(games, alpha)
    expected = games.join(F.broadcast(models), "season").select("game_id", "season", "home_margin", predicted().alias("prediction"))
    edge = F.when(F.col("for_home"), F.col("prediction")).otherwise(-F.col("prediction")) + F.col("point")
    bets = first_bets(quotes.join(expected, "game_id"), edge, thresholds, keep=("season", "home_margin"))
    return betting_record(bets, ["threshold", "season", "bookmaker_key"])


def against_other_books(quotes: DataFrame, min_others: int = 3) -> DataFrame:
    """``quotes`` with ``market``, the median point of the other bookmakers for that team and snapshot.

    Quotes with fewer than ``min_others`` others are left out. A group holds one quote per
    bookmaker, so its size doesn't grow with the data.
    """
    moments = quotes.groupBy("game_id", "team", "snapshot_time_utc", "for_home").agg(
        F.array_sort(F.collect_list(F.struct("point", "bookmaker_key", "price"))).alias("books")).where(F.size("books") > min_others)
    each = moments.select("*", F.posexplode("books").alias("place", "own"))
    others = F.size("books") - 1

    def other(rank: Column) -> Column:
        # Among the others, ranks from the quote's own place on are one further in the whole list.
        return F.get("books", (rank + (rank >= F.col("place")).cast("int")).cast("int"))["point"]

    return each.select("game_id", "team", "snapshot_time_utc", "for_home", "own.*", (
        (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2).alias("market"))


def unusual_line_payoff(quotes: DataFrame, home_rows: DataFrame, thresholds: Sequence[float] = (1.0, 2.0, 3.0)) -> DataFrame:
    """What it pays to bet on lines that offer ``threshold`` points or more above the other bookmakers'.

    ``quotes`` come from :func:`quotes_before_tipoff` and ``home_rows`` (``game_id``, ``home_margin``)
    settle the bets. One row per threshold and bookmaker with bets.
    """
    bets = first_bets(against_other_books(quotes), F.col("point") - F.col("market"), thresholds)
    return betting_record(bets.join(home_rows.select("game_id", "home_margin"), "game_id"), ["threshold", "bookmaker_key"])
