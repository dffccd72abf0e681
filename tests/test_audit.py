"""Model audits: laws, a planted signal, and brute force on small tables."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from sitecast.config import Params
from sitecast.operators import audit as au
from sitecast.operators import model as md
from sitecast.plans import audit
from tests.oracle import assert_same_rows
from tests.test_modeling_jobs import SMALL


def test_feature_shift_equals_the_statement(spark, smoke_dir):
    shift = audit.feature_shift(spark, smoke_dir, SMALL)
    assert_same_rows(shift, audit.FEATURE_SHIFT_SQL, smoke_dir)
    rows = shift.collect()
    assert len(rows) == 66 and [(-r.distance, r.feature) for r in rows] == sorted((-r.distance, r.feature) for r in rows)


@pytest.mark.parametrize("pieces", [2, 100])
def test_distance_over_many_pieces(spark, pieces):
    rng = np.random.default_rng(1)
    old, new = rng.normal(size=3000).round(2), rng.normal(0.4, 1.2, size=900).round(2)
    rows = lambda x: spark.createDataFrame([(float(v), 1.0, float(v)) for v in x], "a double, b double, c double")
    got = {r.feature: (r.distance, r.zero_filled) for r in au.distribution_distance(rows(old), rows(new).drop("c"), ["a", "b", "c"], pieces).collect()}
    share = lambda x, at: (x[None, :] <= at[:, None]).mean(axis=1)
    at = np.unique(np.concatenate((old, new, [0.0])))
    assert got["a"][0] == pytest.approx(abs(share(old, at) - share(new, at)).max()) and got["b"] == (0.0, False)
    assert got["c"][0] == pytest.approx(abs(share(old, at) - (at >= 0)).max()) and got["c"][1]


def test_planted_signal_ranks_first(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(f"L{i}", 2024, int(n), float(n), float(noise), 1.0) for i, (n, noise) in enumerate(zip(rng.integers(0, 90, 400), rng.normal(size=400)))]
    table = spark.createDataFrame(rows, "location_name string, year int, incident_count bigint, signal double, noise double, constant double")
    model = md.fit_gbt(md.with_label(table), ["constant", "noise", "signal"], Params(gbt_rounds=15, gbt_learning_rate=0.3))
    for bucket_rows in (100_000, 50):
        monkeypatch.setattr(au, "BUCKET_ROWS", bucket_rows)
        found = au.permutation_importance(model, table).collect()
        assert [r.rank for r in found] == [1, 2, 3] and found[0].feature == "signal" and found[0].importance > 10
        assert {r.feature: r.importance for r in found}["constant"] == 0


def test_groups_equal_a_search_by_least_squares(spark):
    rng = np.random.default_rng(3)
    a, b, c, d, e = rng.normal(size=(5, 200))
    columns = {"a": a, "b": b, "diff": a - b, "c": c, "sum": 3 * c + d + 5, "d": d, "copy": 2 * a, "e": e, "constant": 0 * a + 4}
    target = a + 2 * b + 1  # by a + b, diff + a, diff + b, and the same with the copy
    names = list(columns)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(target, *columns.values())], ["y", *names])
    expected = []
    for size in range(1, 5):
        for group in combinations(names, size):
            x = np.column_stack([np.ones(200), *[columns[n] for n in group]])
            open_ = ((target - x @ np.linalg.lstsq(x, target, rcond=None)[0]) ** 2).sum() / ((target - target.mean()) ** 2).sum()
            if open_ <= 1e-9 and not any(set(g) <= set(group) for g in expected):
                expected.append(group)
    assert au.giveaway_groups(rows, names, "y") == sorted(tuple(sorted(g)) for g in expected) and len(expected) == 5
    assert au.giveaway_groups(rows.withColumn("y", rows.constant), names, "y") == []


def test_known_leaks_are_named(spark, smoke_dir):
    found = {r.features for r in audit.joint_leakage_audit(spark, smoke_dir, SMALL).collect()}
    assert "incident_count_lag1 + incident_trend" in found and "q1_count + q2_count + q3_count + q4_count" in found


def test_distance_places_each_value_in_one_set_of_ranges(spark):
    both = [np.random.default_rng(seed).normal(seed / 20, 1, 40_000) for seed in (1, 2)]
    old, new = [spark.createDataFrame(pd.DataFrame({"a": values})).repartition(7) for values in both]
    found = au.distribution_distance(old, new, ["a"])
    at = np.concatenate(both)
    shares = [np.searchsorted(np.sort(values), at, side="right") / len(values) for values in both]
    assert found.first()["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)
    # The ranges are approximate quantiles: found twice, they could differ.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("percentile_approx(") == 1
