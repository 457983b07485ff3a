"""Expanding walk-forward folds over distinct game dates, and their summaries.

Fold boundaries are a handful of rows (one per split), so they are broadcast
to the game rows; the only driver-side values are the number of distinct game
days and the split positions computed from it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import FOLD_RESULT


def split_positions(n_days: int, n_splits: int = 6, test_days: int = 30,
                    min_train_days: int = 240) -> list[int]:
    """0-based positions of each test window's first day among ``n_days`` sorted game days.

    Evenly spaced from ``min_train_days`` to ``n_days - test_days`` (the last is
    pinned to the end), computed in double precision and floored.
    """
    if n_days < min_train_days + test_days + 1 or n_days - test_days <= min_train_days:
        raise ValueError(
            f"not enough game days for walk-forward evaluation: have {n_days}, need at least "
            f"{min_train_days + test_days + 1} (min_train_days={min_train_days}, "
            f"test_days={test_days})")
    if n_splits == 1:
        return [min_train_days]
    stop = n_days - test_days
    step = (stop - min_train_days) / (n_splits - 1)
    pos = [int(math.floor(k * step + min_train_days)) for k in range(n_splits)]
    pos[-1] = stop
    return pos


def walk_forward_folds(model_table: DataFrame, n_splits: int = 6, test_days: int = 30,
                       min_train_days: int = 240) -> DataFrame:
    """fold, test_start, test_end of each kept window (numbered from 1).

    Windows with no earlier game day (no training games) are skipped; raises
    when the timeline is too short or no window is kept.
    """
    spark = model_table.sparkSession
    days = model_table.select("date").distinct()
    n_days = days.count()
    starts = split_positions(n_days, n_splits, test_days, min_train_days)
    windows = [(k, s, min(s + test_days - 1, n_days - 1)) for k, s in enumerate(starts) if s > 0]
    if not windows:
        raise ValueError("no walk-forward fold has both training and test games")
    # One row per calendar day with games; an unpartitioned window is bounded by the
    # length of the calendar, not by the data volume.
    indexed = days.withColumn("idx", (F.row_number().over(Window.orderBy("date")) - 1).cast("int"))
    spec = spark.createDataFrame(windows, "k int, s int, e int")
    folds = (spec.join(indexed.select(F.col("idx").alias("s"), F.col("date").alias("test_start")), "s")
             .join(indexed.select(F.col("idx").alias("e"), F.col("date").alias("test_end")), "e"))
    return folds.select(
        F.row_number().over(Window.orderBy("k")).cast("int").alias("fold"),
        "test_start", "test_end")


def assign_folds(model_table: DataFrame, folds: DataFrame, extra_cols: list[str] | None = None
                 ) -> DataFrame:
    """(fold, game_id, date, role) for every fold a game belongs to (train or test)."""
    cols = ["game_id", "date"] + list(extra_cols or [])
    joined = model_table.select(*cols).join(
        F.broadcast(folds), F.col("date") <= F.col("test_end"))
    role = F.when(F.col("date") < F.col("test_start"), "train").otherwise("test")
    return joined.select("fold", *cols, role.alias("role"))


def fold_extents(assigned: DataFrame) -> DataFrame:
    """Per fold: first/last date and number of its train and test games."""
    train, test = F.col("role") == "train", F.col("role") == "test"
    return assigned.groupBy("fold").agg(
        F.min(F.when(train, F.col("date"))).alias("train_start"),
        F.max(F.when(train, F.col("date"))).alias("train_end"),
        F.min(F.when(test, F.col("date"))).alias("test_start"),
        F.max(F.when(test, F.col("date"))).alias("test_end"),
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_test"),
    )


def fold_order_check(extents: DataFrame) -> DataFrame:
    """ok = train_end < test_start per fold, plus a fold 'all' row that is true only if all are."""
    per_fold = extents.select(F.col("fold").cast("string").alias("fold"),
                              F.coalesce(F.col("train_end") < F.col("test_start"), F.lit(False))
                              .alias("ok"))
    overall = per_fold.agg(F.coalesce(F.bool_and("ok"), F.lit(True)).alias("ok")) \
        .select(F.lit("all").alias("fold"), "ok")
    return per_fold.unionByName(overall)


def fold_metrics(predictions: DataFrame, extents: DataFrame) -> DataFrame:
    """Per model and fold MAE, RMSE and bias (prediction minus truth), plus 'overall' rows.

    ``predictions`` needs model, fold, prediction and home_margin. The overall
    row spans the folds' extents, sums their counts and takes the unweighted
    mean of the fold metrics. Both levels come from one ``rollup`` over the
    per-fold table, so the predictions are computed once.
    """
    e = F.col("prediction") - F.col("home_margin")
    per_fold = (predictions.groupBy("model", "fold")
                .agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                     F.avg(e).alias("bias"))
                .join(F.broadcast(extents), "fold"))
    levels = per_fold.rollup("model", "fold").agg(
        F.min("train_start").alias("train_start"), F.max("train_end").alias("train_end"),
        F.min("test_start").alias("test_start"), F.max("test_end").alias("test_end"),
        F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"),
        F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"), F.avg("bias").alias("bias"),
    ).filter(F.col("model").isNotNull())
    levels = levels.withColumn(
        "fold", F.coalesce(F.col("fold").cast("string"), F.lit("overall")))
    return levels.select(*[F.col(f.name).cast(f.dataType) for f in FOLD_RESULT.fields])
