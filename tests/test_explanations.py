"""Contributions of features to forecasts, against all orders in which the features can become known."""

from itertools import permutations

import numpy as np
import pytest

from sitecast.config import Params
from sitecast.operators import explanations as ex
from sitecast.operators import model as md
from sitecast.plans import audit
from tests.test_modeling_jobs import SMALL

FEATURES = ["a", "b", "c", "flat"]


def _output(node, row, known):
    """A tree's output when only some features are known."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    feature, left, right = node.split().featureIndex(), node.leftChild(), node.rightChild()
    if feature in known:
        return _output(left if row[feature] <= node.split().threshold() else right, row, known)
    n, m = left.impurityStats().count(), right.impurityStats().count()
    return (n * _output(left, row, known) + m * _output(right, row, known)) / (n + m)


def test_contributions_equal_the_mean_over_all_orders(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)).round(1)
    y = 3 * x[:, 0] + x[:, 1] * x[:, 2] + (x[:, 0] > 0) * x[:, 1]
    rows = [(f"S{i:03}", 2020, *map(float, r), 1.0, float(t)) for i, (r, t) in enumerate(zip(x, y))]
    data = spark.createDataFrame(rows, "location_name string, year int, a double, b double, c double, flat double, label double")
    model = md.fit_gbt(data, FEATURES, Params(gbt_rounds=4, gbt_depth=4, gbt_learning_rate=0.5, log_target=False))
    found = {(r.location_name, r.feature): r for r in ex.explain(model, data.filter("location_name < 'S006'")).collect()}
    assert len(found) == 6 * len(FEATURES)
    trees = [(t._java_obj.rootNode(), w) for t, w in zip(model.stages[1].trees, model.stages[1].treeWeights)]
    for name, _, *row, _ in rows[:6]:
        outputs = {}
        gains = np.zeros(len(FEATURES))
        for order in permutations(range(len(FEATURES))):
            for k, feature in enumerate(order):
                before, after = frozenset(order[:k]), frozenset(order[: k + 1])
                for known in (before, after):
                    if known not in outputs:
                        outputs[known] = sum(w * _output(t, row, known) for t, w in trees)
                gains[feature] += (outputs[after] - outputs[before]) / 24
        assert [found[name, f].contribution for f in FEATURES] == pytest.approx(gains, abs=1e-9)
        assert [found[name, f].value for f in FEATURES] == row
        assert found[name, "a"].raw_prediction == pytest.approx(outputs[frozenset(range(4))])
        assert found[name, "flat"].contribution == 0


def test_contributions_add_up_to_each_forecast(spark, smoke_dir):
    rows = audit.explain_forecasts(spark, smoke_dir, SMALL).toPandas()
    assert not rows.duplicated(["location_name", "feature"]).any() and rows.notna().all(axis=None)
    per_location = rows.groupby("location_name").agg(raw=("raw_prediction", "first"), total=("contribution", "sum"), n=("feature", "size"))
    rest = per_location.raw - per_location.total
    assert rest.max() - rest.min() < 1e-6 and set(per_location.n) == {SMALL.n_features}
