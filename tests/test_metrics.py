"""Metric, count-conversion, summary and tier rules on small hand-built pairs."""

import math

from pyspark.sql import functions as F

from sitecast.functions.numeric import count_from_score
from sitecast.operators import forecasts as fc
from sitecast.operators import metrics as mt


def _pairs(spark, actual, predicted, group="r"):
    return spark.createDataFrame([(group, a, p) for a, p in zip(actual, predicted)], "g string, actual long, predicted long")


def test_metrics_of_four_pairs(spark):
    row = mt.all_metrics(_pairs(spark, [0, 10, 20, 50], [0, 12, 15, 53]), ["g"]).first()
    assert math.isclose(row.R2, 0.972857, abs_tol=1e-6)
    assert row.MAE == 2.5 and row.Median_AE == 2.5
    assert math.isclose(row.RMSE, 3.082207, abs_tol=1e-6)
    assert math.isclose(row.sMAPE, 17.526163, abs_tol=1e-6)
    assert row.Baseline_MAE == 15.0
    assert math.isclose(row.Improvement_vs_Baseline, 83.333333, abs_tol=1e-6)
    assert row.pairs == 4


def test_all_zero_pairs(spark):
    row = mt.all_metrics(_pairs(spark, [0, 0], [0, 0])).first()
    assert row.sMAPE == 0.0 and row.R2 == 1.0 and row.Improvement_vs_Baseline is None


def test_constant_actuals_and_single_pair(spark):
    row = mt.all_metrics(_pairs(spark, [5, 5], [4, 6])).first()
    assert row.R2 == 0.0
    single = mt.all_metrics(_pairs(spark, [5], [4])).first()
    assert single.R2 is None


def test_metrics_match_brute_force_per_group(spark):
    import random

    rnd = random.Random(7)
    data = [(f"g{rnd.randint(0, 3)}", rnd.randint(0, 40), rnd.randint(0, 40)) for _ in range(300)]
    df = spark.createDataFrame(data, "g string, actual long, predicted long")
    got = {r.g: r for r in mt.all_metrics(df, ["g"]).collect()}
    for g in {d[0] for d in data}:
        a = [d[1] for d in data if d[0] == g]
        p = [d[2] for d in data if d[0] == g]
        e = [x - y for x, y in zip(a, p)]
        mean = sum(a) / len(a)
        ae = sorted(abs(v) for v in e)
        mid = len(ae) // 2
        median = ae[mid] if len(ae) % 2 else (ae[mid - 1] + ae[mid]) / 2
        assert math.isclose(got[g].MAE, sum(map(abs, e)) / len(e))
        assert math.isclose(got[g].Median_AE, median)
        assert math.isclose(got[g].Baseline_MAE, sum(abs(x - mean) for x in a) / len(a))
        sst = sum((x - mean) ** 2 for x in a)
        assert math.isclose(got[g].R2, 1 - sum(v * v for v in e) / sst)


def test_approx_median_rank_bound(spark):
    import random

    rnd = random.Random(3)
    data = [("r", rnd.randint(0, 1000), rnd.randint(0, 1000)) for _ in range(2001)]
    df = spark.createDataFrame(data, "g string, actual long, predicted long")
    v = mt.approx_median_ae(df, ["g"]).first().approx_median_ae
    errs = [abs(a - p) for _, a, p in data]
    n = len(errs)
    assert sum(e <= v for e in errs) >= int(0.49 * n) and sum(e >= v for e in errs) >= int(0.49 * n)


def test_residual_histogram_bins(spark):
    df = spark.createDataFrame([("r", float(x)) for x in [-3, -1, 0, 0, 2, 7]], "g string, residual double")
    rows = mt.residual_histogram(df, ["g"]).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r.pairs for r in rows) == 6
    assert rows[-1].pairs == 1 and rows[0].lower == -3.0 and math.isclose(rows[-1].upper, 7.0)
    const = spark.createDataFrame([("r", 4.0), ("r", 4.0)], "g string, residual double")
    rows = mt.residual_histogram(const, ["g"]).orderBy("bin").collect()
    assert rows[0].lower == 3.5 and math.isclose(rows[-1].upper, 4.5) and sum(r.pairs for r in rows) == 2


def test_scores_to_counts(spark):
    scores = [-0.7, 0.5, 1.5, 2.5, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    raw = [r.c for r in df.select(count_from_score(F.col("s"), False).alias("c")).collect()]
    assert raw == [0, 0, 2, 2, None, None, None, None]
    logged = [r.c for r in df.select(count_from_score(F.col("s"), True).alias("c")).collect()]
    assert logged[:4] == [0, 1, 3, 11]


def test_latest_restatement_wins(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    issued = spark.createDataFrame(
        [
            (1, 9, "A", 2025, 1.0, t),
            (2, 9, "A", 2025, 2.0, t + dt.timedelta(days=3)),
            (3, 9, "A", 2025, 3.0, t + dt.timedelta(days=3)),
            (4, 9, "B", 2025, None, t),
        ],
        "forecast_id long, run_id long, location_name string, target_year int, score double, issued_at timestamp",
    )
    runs = spark.createDataFrame([(9, False)], "run_id long, log_target boolean")
    got = {r.location_name: (r.forecast_id, r.predicted) for r in fc.predict_counts(issued, runs).collect()}
    assert got == {"A": (3, 3), "B": (4, None)}


def test_summary_and_tiers(spark):
    values = [0, 19, 20, 49, 50, 99, 100, 199, 200]
    df = spark.createDataFrame([("r", v) for v in values], "g string, predicted long")
    s = fc.forecast_summary(df, ["g"]).first()
    assert (s.total, s.locations, s.mean, s.median, s.std, s.min, s.max) == (736, 9, 81.8, 50.0, 74.9, 0, 200)
    tiers = [(r.tier_order, r.tier, r.locations) for r in fc.forecast_tiers(df, ["g"]).orderBy("tier_order").collect()]
    assert [t[2] for t in tiers] == [1, 2, 2, 2, 2]
    assert tiers[0][1] == "200+ incidents" and tiers[-1][1] == "<20 incidents"


def test_ranked_csv_round_trip(spark, scratch):
    # Made-up names with a comma, a quote and surrounding spaces.
    df = spark.createDataFrame(
        [("b", 5), ("a", 5), ('c, "east"', 9), (" d ", 0)], "Location string, Predicted_Incidents_2026 long"
    )
    path = f"{scratch}/out"
    fc.write_ranked_csv(df, "Predicted_Incidents_2026", path)
    fc.write_ranked_csv(df, "Predicted_Incidents_2026", path)
    back = fc.read_ranked_csv(spark, path, "Location string, Predicted_Incidents_2026 bigint").collect()
    assert [(r.Location, r.Predicted_Incidents_2026) for r in back] == [('c, "east"', 9), ("a", 5), ("b", 5), (" d ", 0)]


def test_ranked_csv_single_file(spark, scratch):
    import os

    df = spark.createDataFrame([(f"L{i:03d}", i % 7) for i in range(50)], "Location string, Predicted_Incidents_2026 long")
    path = f"{scratch}/one"
    fc.write_ranked_csv(df, "Predicted_Incidents_2026", path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = [(r.Predicted_Incidents_2026, r.Location) for r in fc.read_ranked_csv(spark, path, "Location string, Predicted_Incidents_2026 bigint").collect()]
    assert back == sorted(back, key=lambda t: (-t[0], t[1]))
