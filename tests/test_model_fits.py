"""Ridge models from running sums and boosted trees, against plain NumPy and plain Python."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from courtline.operators import trees
from courtline.operators.trees import BINS, GbtPreset, boosted_predictions


def closed_form(x, y, alpha):
    """Ridge with a free intercept, solved on centred values."""
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return y.mean() - x.mean(0) @ w, w


def plain_boosting(train, label, test, preset):
    """Trees grown node by node, trying every cut of every feature."""
    cuts = np.quantile(train, np.arange(1, BINS) / BINS, axis=0)
    score = lambda rows, r: r[rows].sum() ** 2 / (len(rows) + preset.l2)

    def grow(rows, r, depth):
        best, found = score(rows, r) + 1e-9, None
        if depth:
            for feature in range(train.shape[1]):
                for cut in cuts[:, feature]:
                    left, right = rows[train[rows, feature] <= cut], rows[train[rows, feature] > cut]
                    if min(len(left), len(right)) >= preset.min_instances_per_node and score(left, r) + score(right, r) > best + 1e-9:
                        best, found = score(left, r) + score(right, r), (feature, cut, left, right)
        if not found:
            value = r[rows].sum() / (len(rows) + preset.l2)
            return lambda row: value
        feature, cut, left, right = found
        low, high = grow(left, r, depth - 1), grow(right, r, depth - 1)
        return lambda row: low(row) if row[feature] <= cut else high(row)

    fitted, wanted = np.full(len(train), label.mean()), np.full(len(test), label.mean())
    for _ in range(preset.max_iter):
        tree = grow(np.arange(len(train)), label - fitted, preset.max_depth)
        fitted = fitted + preset.step_size * np.array([tree(row) for row in train])
        wanted = wanted + preset.step_size * np.array([tree(row) for row in test])
    return wanted


@pytest.mark.parametrize("depth,least,l2", [(1, 1, 0.0), (3, 4, 2.5), (4, 20, 0.001)])
def test_trees_equal_plain_growing(depth, least, l2):
    rng = np.random.default_rng(depth)
    train, test = rng.normal(size=(90, 4)), rng.normal(size=(30, 4))
    train[:, 3] = train[:, 3].round()
    label = 4 * np.sign(train[:, 0]) * train[:, 1] + rng.normal(size=90)
    preset = GbtPreset("small", 6, 0.3, depth, least, 1.0, "all", l2=l2)
    assert boosted_predictions(train, label, test, preset) == pytest.approx(plain_boosting(train, label, test, preset))


def test_games_are_counted_in_steps(monkeypatch):
    rng = np.random.default_rng(3)
    train, test, label = rng.normal(size=(150, 5)), rng.normal(size=(20, 5)), rng.normal(size=150)
    preset = GbtPreset("small", 4, 0.3, 3, 2, 1.0, "all", l2=1.0)
    monkeypatch.setattr(trees, "COUNTED_AT_ONCE", 7)
    assert boosted_predictions(train, label, test, preset) == pytest.approx(plain_boosting(train, label, test, preset))


def test_boosting_holds_few_bytes_for_each_game():
    n, rng = 50_000, np.random.default_rng(5)
    bins, label = rng.integers(0, BINS, (138, n), np.uint8), rng.normal(size=n)
    tracemalloc.start()
    trees.boosted(bins, label, GbtPreset("small", 2, 0.1, 4, 30, 1.0, "all"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak / n < 500


def test_games_are_counted_node_by_node(monkeypatch):
    n, rng, count, reached = 6_400, np.random.default_rng(6), np.bincount, []
    bins = rng.integers(0, BINS, (2, n), np.uint8)
    label = bins[0] % 8 + bins[1] % 4 + rng.normal(size=n)

    def counting(x, weights=None, minlength=0):
        if minlength >= BINS * BINS:
            reached.append(minlength // BINS ** 2)
        return count(x, weights, minlength)

    monkeypatch.setattr(trees, "COUNTED_AT_ONCE", 100)
    monkeypatch.setattr(np, "bincount", counting)
    trees.boosted(bins, label, GbtPreset("small", 1, 0.1, 6, 30, 1.0, "all"))
    assert len(reached) > 100 and np.mean(reached) < 3


def test_features_lie_together_while_trees_grow(monkeypatch):
    n, rng, pair, steps = 500, np.random.default_rng(7), trees._pair, []
    bins, label = rng.integers(0, BINS, (5, n), np.uint8), rng.normal(size=n - 50)
    preset = GbtPreset("small", 3, 0.3, 3, 5, 0.7, "0.7")
    wanted = trees.boosted(bins, label, preset)
    monkeypatch.setattr(trees, "_pair", lambda held, *others: (steps.append(held.strides[1]), pair(held, *others)))
    assert trees.boosted(np.asfortranarray(bins), label, preset).tolist() == wanted.tolist()
    assert steps == [1] * 3


def made_up_games(spark, partitions):
    rng = np.random.default_rng(8)
    rows = [(f"g{d}-{k}", dt.date(2024, 1, 1) + dt.timedelta(days=d), "ALC", "BOW", float(8 * x + rng.normal()), float(x), float(rng.normal()))
            for d in range(40) for k, x in enumerate(rng.normal(size=5))]
    rng.shuffle(rows)
    return spark.createDataFrame([(a, b, c, d, float(e), float(f), float(g)) for a, b, c, d, e, f, g in rows],
                                 "game_id string, date date, team string, opp string, home_margin double, "
                                 "diff_home_margin_roll10 double, noise double").repartition(partitions)
