"""Jointly grown boosted trees against a plain version that grows one tree after the other (all rows are made up)."""

import numpy as np
import pytest

from cohortlab.operators import boosting
from cohortlab.operators.boosting import UNIT, BoostedTrees, Growth, grow
from cohortlab.operators.models import to_features

GROWTH = Growth(rounds=4, depth=3, rate=0.4, bins=8)


def plain_margins(x, codes, cuts, classes, growth, to_score):
    """Margins of ``to_score`` from trees grown recursively on ``x``."""
    margins, scored = np.zeros((len(x), classes)), np.zeros((len(to_score), classes))
    for _ in range(growth.rounds):
        p = np.exp(margins - margins.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        step = np.zeros_like(margins)
        for c in range(classes):
            g, h = np.rint((p[:, c] - (codes == c)) * UNIT) / UNIT, np.rint(2 * p[:, c] * (1 - p[:, c]) * UNIT) / UNIT

            def split(own, other, depth):
                score = lambda rows: g[rows].sum() ** 2 / (h[rows].sum() + growth.penalty)
                best = (1e-6, None)
                for f in range(x.shape[1]) if depth else ():
                    for cut in cuts[f]:
                        left, right = own[x[own, f] <= cut], own[x[own, f] > cut]
                        if min(h[left].sum(), h[right].sum()) >= growth.least_weight:
                            gain = score(left) + score(right) - score(own)
                            best = max(best, (gain, (f, cut)), key=lambda b: b[0])
                if best[1] is None:
                    value = -growth.rate * g[own].sum() / (h[own].sum() + growth.penalty)
                    step[own, c] += value
                    scored[other, c] += value
                    return
                f, cut = best[1]
                split(own[x[own, f] <= cut], other[to_score[other, f] <= cut], depth - 1)
                split(own[x[own, f] > cut], other[to_score[other, f] > cut], depth - 1)

            split(np.arange(len(x)), np.arange(len(to_score)), growth.depth)
        margins += step
    return scored


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(8)
    codes, folds = rng.integers(0, 3, 160), np.arange(160) % 2
    x = rng.normal(size=(160, 5)) + 1.2 * (codes[:, None] == np.arange(5))
    x[:, 4] = np.rint(x[:, 4])  # a feature with many equal values
    rows = [(row.tolist(), int(c), int(f)) for row, c, f in zip(x, codes, folds)]
    return spark.createDataFrame(rows, "z array<double>, code int, fold int").withColumn("features", to_features("z")), x, codes, folds


@pytest.mark.parametrize("complete_rows", [20_000, 30, 0])
def test_joint_fits_equal_separate_plain_ones(data, monkeypatch, complete_rows):
    monkeypatch.setattr(boosting, "COMPLETE_ROWS", complete_rows)
    monkeypatch.setattr(boosting, "ROUNDS_PER_WRITE", 3)
    rows, x, codes, folds = data
    cuts = boosting.quantile_cuts(rows, 5, GROWTH.bins)
    models = grow(rows, 3, 5, GROWTH, [None, 0, 1], tasks=3)
    for fold, model in zip((None, 0, 1), models):
        own = folds != fold if fold is not None else np.ones(len(x), bool)
        expected = plain_margins(x[own], codes[own], cuts, 3, GROWTH, x)
        assert model.margins(x) == pytest.approx(expected, abs=1e-9)
        assert (model.feature >= 0).sum() > 20


def test_layout_and_other_fits_change_nothing(data):
    rows = data[0]
    together, alone = grow(rows, 3, 5, GROWTH, [0, None])[1], grow(rows.repartition(7), 3, 5, GROWTH)[0]
    for part in ("feature", "cut", "value", "weight"):
        assert (getattr(together, part) == getattr(alone, part)).all()


def test_saved_trees_are_read_back(spark, data, tmp_path):
    model = grow(data[0], 3, 5, GROWTH)[0]
    model.save(spark, str(tmp_path / "trees"))
    again = BoostedTrees.load(spark, str(tmp_path / "trees"))
    assert (again.margins(data[1]) == model.margins(data[1])).all() and (again.feature == model.feature).all()
