"""Boosted regression trees on binned features, many models at once.

Boosting a model is a long chain of small steps, while the models of a walk-forward evaluation do
not depend on each other. So Spark finds the bins of all games, and each model is then fitted in one
task that holds a byte for each game and feature. That holds while a model's games fit in a task (:data:`TASK_GAMES`); callers fit larger ones with
MLlib, which spreads every step over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.folds import assign_folds
from courtline.operators.ridge import feature_matrix, first_model

#: Games of one model that a task may hold.
TASK_GAMES = 1_500_000

#: Bins of a feature, divided at the quantiles of the training games.
BINS = 32

#: Games counted in one step: few enough for a processor's cache.
COUNTED_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class GbtPreset:
    """Settings of a boosted-tree model; the last three apply to every tree or leaf."""

    name: str
    max_iter: int
    step_size: float
    max_depth: int
    min_instances_per_node: int
    subsampling_rate: float
    feature_subset_strategy: str
    seed: int = 7
    l2: float = 0.0


def feature_cuts(column: np.ndarray) -> np.ndarray:
    """Upper limits of a feature's bins but the last, from its values in the training games."""
    return np.quantile(column, np.arange(1, BINS) / BINS)


def binned(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The bin of each value, one byte each; ``x`` and ``cuts`` have a row for each feature."""
    return np.stack([np.searchsorted(limits, column).astype(np.uint8) for limits, column in zip(cuts, x)])


def boosted_predictions(train: np.ndarray, label: np.ndarray, test: np.ndarray, preset: GbtPreset) -> np.ndarray:
    """Predictions for ``test`` of squared-error trees fitted to ``train`` and ``label``."""
    cuts = np.stack([feature_cuts(column) for column in train.T])
    return boosted(binned(np.concatenate([train, test]).T, cuts), label, preset)


def boosted(bins: np.ndarray, label: np.ndarray, preset: GbtPreset) -> np.ndarray:
    """Predictions of squared-error trees for the games without a label, which come last in ``bins``.

    ``bins`` has a row for each feature. A tree grows level by level, each node splitting where the
    squared error falls most, or not at all. Equal gains go to the first feature and the lowest cut.
    """
    rng = np.random.default_rng(preset.seed)
    bins = np.ascontiguousarray(bins)  # features are read one at a time
    size, every = len(label), np.arange(bins.shape[1])
    share = 1.0 if preset.feature_subset_strategy == "all" else float(preset.feature_subset_strategy)
    n_used = max(1, round(share * len(bins)))
    scores = np.full(len(every), label.mean())
    pairs = np.empty(((n_used + 1) // 2, size), np.uint16)
    for _ in range(preset.max_iter):
        drawn = rng.random(size) < preset.subsampling_rate
        used = np.sort(rng.choice(len(bins), n_used, replace=False))
        missed = np.where(drawn, label - scores[:size], 0.0)
        packed, unit = _packed(missed, drawn)
        _pair(bins[:, :size], used, pairs)
        node, sums = np.zeros(len(every), np.uint16), None
        for level in range(preset.max_depth):
            sums = _histograms(pairs, packed, drawn, node[:size], sums, n_used)
            counts = np.round(sums / unit)
            feature, cut = _best_splits(np.stack([sums - counts * unit, counts]), preset)
            node = 2 * node + (bins.take((used[feature] * len(every))[node] + every) > cut[node])
        held = np.bincount(node[:size], drawn, 1 << preset.max_depth) + preset.l2
        total = np.bincount(node[:size], missed, 1 << preset.max_depth)
        scores += (preset.step_size * np.divide(total, held, out=np.zeros_like(total), where=held > 0))[node]
    return scores[size:]


def _packed(missed: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, float]:
    """Each drawn value plus the unit, so that one sum holds both the count and the sum of its games; 0 for others.

    Values are rounded so far that every sum is exact, in whatever order: by less than a
    ten-millionth of their average for 10,000 games, by a thousandth for a million.
    """
    bits = np.ceil(np.log2(np.count_nonzero(drawn) + 1))
    step = 2.0 ** (np.ceil(np.log2(np.abs(missed).sum() + 1e-30)) + bits - 50)
    unit = 2.0 ** (52 - bits) * step
    return np.where(drawn, np.round(missed / step) * step + unit, 0.0), unit


def _pair(bins: np.ndarray, used: np.ndarray, pairs: np.ndarray) -> None:
    """Write the bins of every two used features as one number, which halves the counting; an odd last one is paired with itself."""
    for pair, first, second in zip(pairs, used[::2], [*used[1::2], used[-1]]):
        np.multiply(bins[first], BINS, out=pair, dtype=np.uint16)
        pair += bins[second]


def _histograms(pairs: np.ndarray, packed: np.ndarray, drawn: np.ndarray, node: np.ndarray, above: np.ndarray | None,
                n_used: int) -> np.ndarray:
    """Packed sum for each node, feature and bin; of two siblings only the smaller one is counted.

    Games are counted in the order of their nodes, so the sums that grow at a time fit a processor's cache.
    """
    nodes = 1 if above is None else len(above)
    sums = np.zeros((len(pairs), nodes * BINS * BINS))
    if above is None:
        steps = [(slice(start, start + COUNTED_AT_ONCE), np.zeros(1, np.int64)) for start in range(0, len(node), COUNTED_AT_ONCE)]
    else:
        left, right = np.bincount(node, drawn, 2 * nodes).reshape(-1, 2).T
        smaller = right <= left
        counted = np.flatnonzero(np.stack([~smaller, smaller], axis=1).ravel()[node] & drawn)
        counted = counted[np.argsort(node[counted], kind="stable")]
        steps = [(games, node[games] // 2 * np.int64(BINS * BINS))
                 for games in np.split(counted, range(COUNTED_AT_ONCE, len(counted), COUNTED_AT_ONCE)) if len(games)]
    for games, at in steps:
        reached = slice(at[0], at[-1] + BINS * BINS)
        value, at = packed[games], at - at[0]
        for total, pair in zip(sums, pairs):
            held = pair[games] if above is None else pair.take(games)
            total[reached] += np.bincount(held + at, value, reached.stop - reached.start)
    both = sums.reshape(len(pairs), nodes, BINS, BINS)
    sums = np.stack([both.sum(-1), both.sum(-2)], axis=1).reshape(-1, nodes, BINS)[:n_used].swapaxes(0, 1)
    if above is None:
        return sums
    is_right = smaller[:, None, None]
    return np.stack([np.where(is_right, above - sums, sums), np.where(is_right, sums, above - sums)], axis=1).reshape(2 * nodes, n_used, BINS)


def _best_splits(sums: np.ndarray, preset: GbtPreset) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and the last bin that goes left; all bins do where no split helps."""
    left = sums.cumsum(-1)
    whole, left = left[..., -1:], left[..., :-1]
    right = whole - left
    fits = (left[1] >= preset.min_instances_per_node) & (right[1] >= preset.min_instances_per_node)
    gain = np.where(fits, sum(s * s / np.maximum(n + preset.l2, 1e-12) for s, n in (left, right)), -np.inf)
    gain = gain.reshape(len(gain), -1)
    best = gain.argmax(1)
    total, held = whole[:, :, 0, 0]
    helps = gain[np.arange(len(gain)), best] > total * total / np.maximum(held + preset.l2, 1e-12) + 1e-9
    return best // (BINS - 1), np.where(helps, best % (BINS - 1), BINS)


def boost_folds(games: DataFrame, folds: DataFrame, presets: Sequence[GbtPreset]) -> DataFrame:
    """Fit every preset on each fold's training games and score its test games.

    ``games`` has ``game_id``, ``date``, ``home_margin`` and features ``x``; ``folds`` come from
    :func:`~courtline.operators.folds.walk_forward_folds`. Returns ``model``, ``fold``, ``game_id``,
    ``date``, ``prediction`` and ``home_margin``. Results do not depend on the order or division of
    the games. Bins are found before the games are dealt out, so a model's task gets a byte for
    each feature. The largest models start first.
    """
    windows = folds.orderBy("fold").collect()
    cuts = dict(zip([w.fold for w in windows], fold_cuts(games, [w.test_start for w in windows])))
    assigned = assign_folds(games, folds, ["home_margin", "x"]).mapInArrow(
        _binner(cuts), "fold int, game_id string, date date, home_margin double, role string, bins binary")
    models = assigned.withColumn("preset", F.explode(F.sequence(F.lit(0), F.lit(len(presets) - 1))))
    number = (F.lit(max(cuts)) - F.col("fold")) * len(presets) + F.col("preset")
    return models.withColumn("number", number.cast("int")).repartitionById(len(cuts) * len(presets), "number").mapInArrow(
        _fitter(presets), "model string, fold int, game_id string, date date, prediction double, home_margin double")


def fold_cuts(games: DataFrame, starts: Sequence) -> np.ndarray:
    """Cuts by fold and feature, each from all games before the fold's start; ``starts`` ascend.

    Every feature is a group of its own, so no task needs more than one column of the games.
    """
    columns = games.select(first_model(F.col("date"), starts).alias("first"), "x").where("first is not null").mapInArrow(
        _columns, "feature int, first int, held array<double>")

    def cut(column: pa.Table) -> pa.Table:
        trained = [pc.list_flatten(column.filter(pc.field("first") <= fold)["held"]).to_numpy() for fold in range(len(starts))]
        return pa.table({"feature": column["feature"][:1], "cuts": [np.concatenate([feature_cuts(t) for t in trained])]})

    found = columns.groupBy("feature").applyInArrow(cut, "feature int, cuts array<double>").orderBy("feature").collect()
    return np.array([r.cuts for r in found]).reshape(len(found), len(starts), -1).swapaxes(0, 1)


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, first = feature_matrix(batch.column("x")).T, batch.column("first").to_numpy()
        for fold in np.unique(first):
            yield pa.RecordBatch.from_pydict({"feature": np.arange(len(x), dtype=np.int32), "first": np.full(len(x), fold, np.int32),
                                              "held": pa.array(list(x[:, first == fold]))})


def _binner(cuts: dict[int, np.ndarray]) -> Callable:
    def with_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for fold in np.unique(batch.column("fold").to_numpy()):
                held = table.filter(pc.field("fold") == fold).combine_chunks()
                bins = binned(feature_matrix(held["x"].chunk(0)).T, cuts[fold])
                rows = pa.array([row.tobytes() for row in np.ascontiguousarray(bins.T)], pa.binary())
                yield from held.select(["fold", "game_id", "date", "home_margin", "role"]).append_column("bins", rows).to_batches()
    return with_bins


def _fitter(presets: Sequence[GbtPreset]) -> Callable:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bins = [], []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.drop_columns(["bins"]))
                bins.append(np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(batch.num_rows, -1).T)
        if not held:
            return
        games = pa.Table.from_batches(held)
        order = pc.sort_indices(games, [("role", "descending"), ("game_id", "ascending"), ("date", "ascending")])  # training games first
        games, bins = games.take(order), np.concatenate(bins, axis=1)[:, order.to_numpy()]
        size = pc.sum(pc.equal(games["role"], "train")).as_py()
        preset, test = presets[games["preset"][0].as_py()], games.slice(size)
        columns = {"model": pa.array([preset.name] * len(test)), "fold": test["fold"], "game_id": test["game_id"], "date": test["date"],
                   "prediction": pa.array(boosted(bins, games["home_margin"].to_numpy()[:size], preset)), "home_margin": test["home_margin"]}
        yield from pa.table(columns).to_batches()
    return fit
