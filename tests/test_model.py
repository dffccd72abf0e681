"""Model behaviour on a planted signal: fit quality, importances, save and load."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitecast.config import Params
from sitecast.operators import metrics as mt
from sitecast.operators import model as md
from sitecast.operators import selection as sel

SMALL = Params(gbt_rounds=25, forest_trees=12, forest_depth=5)


@pytest.fixture(scope="module")
def planted(spark):
    """120 locations x 6 years with a count driven by the location and the year index,
    plus a constant column and a hashed-noise column."""
    grid = spark.range(120).withColumnRenamed("id", "i").crossJoin(spark.range(6).withColumnRenamed("id", "t"))
    count = F.lit(5) + 2 * F.col("i") + F.col("t") * (F.col("i") % 5) + ((7 * F.col("i") + 3 * F.col("t")) % 4)
    df = grid.select(
        F.format_string("L%03d", F.col("i")).alias("location_name"),
        (F.lit(2020) + F.col("t")).cast("int").alias("year"),
        count.cast("bigint").alias("incident_count"),
    )
    w = Window.partitionBy("location_name").orderBy("year")
    df = df.withColumns(
        {
            "incident_count_lag1": F.coalesce(F.lag("incident_count", 1).over(w), F.lit(0)),
            "constant": F.lit(1.0),
            "noise": (F.abs(F.hash("location_name", "year")) % 1000).cast("double"),
        }
    )
    return df.cache()


FEATURES = ["incident_count_lag1", "constant", "noise"]


def test_model_beats_mean_and_ranks_signal(spark, planted):
    data = md.with_label(md.temporal_split(planted), True)
    model = md.fit_gbt(data.filter("split = 'train'"), FEATURES, SMALL)
    scored = md.score(model, data.filter("split = 'test'"))
    m = mt.all_metrics(scored.select(F.col("incident_count").alias("actual"), F.col(md.COUNT_COL).alias("predicted"))).first()
    assert m.MAE < m.Baseline_MAE
    imp = {r.feature: r.importance for r in md.model_importance(model).collect()}
    assert imp["constant"] == 0.0
    assert imp["incident_count_lag1"] > imp["noise"]
    assert abs(sum(imp.values()) - 1.0) < 1e-9


def test_forest_importances(spark, planted):
    rows = md.warmup_rows(planted)
    for randomized in (False, True):
        imp = sel.forest_importances(rows, FEATURES, SMALL, randomized=randomized)
        assert imp[1] == 0.0
        assert abs(sum(imp) - 1.0) < 1e-9
        assert imp[0] > imp[2]


def test_selection_ranks_and_ties(spark):
    full, top = sel.selection_table(spark, ["b", "a", "c"], [0.5, 0.5, 0.0], [0.1, 0.1, 1.0], 2)
    assert [(r.feature, r.rank) for r in top.orderBy("rank").collect()] == [("c", 1), ("a", 2)]
    assert full.count() == 3


def test_save_load_scores_identically(spark, planted, scratch):
    data = md.with_label(md.temporal_split(planted), True)
    model = md.fit_gbt(data.filter("split = 'train'"), FEATURES, SMALL)
    path = f"{scratch}/model"
    md.save_model(model, path)
    md.save_model(model, path)
    loaded, meta = md.load_model(spark, path)
    assert meta == {"log_target": True, "features": FEATURES, "target": "incident_count"}
    test = data.filter("split = 'test'")
    a = md.score(model, test).select("location_name", F.col(md.COUNT_COL).alias("x"))
    b = md.score(loaded, test).select("location_name", F.col(md.COUNT_COL).alias("y"))
    assert a.join(b, "location_name").filter("x <> y").count() == 0
    assert [r.feature for r in md.model_importance(loaded).collect()][0] == "incident_count_lag1"


def test_split_needs_three_years(spark, planted):
    with pytest.raises(ValueError, match="training split would be empty"):
        md.temporal_split(planted.filter("year >= 2024"))


def test_leakage_audit_flags_copies_of_target(spark, planted):
    df = planted.withColumn("copy", F.col("incident_count") * 2.0)
    got = {r.feature: (r.correlation, r.leaky) for r in sel.leakage_audit(df, ["copy", "constant", "noise"]).collect()}
    assert got["copy"][1] is True and abs(got["copy"][0] - 1.0) < 1e-9
    assert got["constant"] == (None, False)
    assert got["noise"][1] is False


def test_fits_are_repeatable(spark, planted):
    data = md.with_label(md.temporal_split(planted), True)
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    first = md.score(md.fit_gbt(train, FEATURES, SMALL), test).select("location_name", F.col(md.RAW_COL).alias("a"))
    second = md.score(md.fit_gbt(train.repartition(3), FEATURES, SMALL), test).select(
        "location_name", F.col(md.RAW_COL).alias("b")
    )
    assert first.join(second, "location_name").filter("a <> b").count() == 0


def test_large_training_tables_get_more_partitions(spark):
    rows = spark.range(1_100_000).selectExpr("CAST(id AS STRING) AS location_name", "2020 AS year")
    assert md.stable_order(rows).rdd.getNumPartitions() == 5
    assert md.stable_order(rows.limit(10)).rdd.getNumPartitions() == 4


def test_boosting_spreads_large_training_tables_further(spark, monkeypatch):
    class Recorder:
        def fit(self, data):
            return data.rdd.getNumPartitions()

    monkeypatch.setattr(md, "gbt_pipeline", lambda cols, params: Recorder())
    rows = spark.range(600_000).selectExpr("CAST(id AS STRING) AS location_name", "2020 AS year", "1D AS x", "0D AS label")
    assert md.fit_gbt(rows, ["x"]) == 10
    assert md.fit_gbt(rows.limit(10), ["x"]) == 4


def test_forests_spread_large_training_tables_further(spark):
    rows = spark.range(640_000).selectExpr("CAST(id AS STRING) AS location_name", "2020 AS year", "1D AS x", "0 AS incident_count")
    dealt = lambda df: sel._assembled(df, ["x"], "incident_count", Params()).rdd.getNumPartitions()
    assert dealt(rows) == 8
    assert dealt(rows.limit(10)) == 4
    assert sel.forest_rows_each(0) == 1 and sel.forest_rows_each(10**9) == md.ROWS_PER_PARTITION
