"""Checks of a model and its inputs: what it relies on, what gives the target away, what has shifted."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecast.config import LOCATION_COL
from sitecast.operators import model as md

BUCKET_ROWS = 100_000  # rows that exchange their values with each other


def permutation_importance(model: PipelineModel, rows: DataFrame, seed: int = 42) -> DataFrame:
    """How much the mean absolute error grows when a feature's values are exchanged at random among the rows.

    rows: feature-table rows. Returns feature, importance and rank, most important first, ties by name.
    Rows are dealt at random into buckets and put in random order there; each takes the next one's value.
    So every value occurs as often as before and no task orders all rows. All features are scored in one
    job: each row appears once for every feature, and once unchanged.
    """
    names = md.model_features(model)
    buckets = rows.count() // BUCKET_ROWS + 1
    turns = rows.select(
        LOCATION_COL,
        "incident_count",
        F.array(*[F.col(n).cast("double") for n in names]).alias("own"),
        F.explode(F.array(*map(F.lit, range(len(names) + 1)))).alias("exchanged"),  # 0: none
    ).withColumn("draw", F.xxhash64(LOCATION_COL, "exchanged", F.lit(seed)))
    bucket = Window.partitionBy("exchanged", F.pmod(F.xxhash64("draw"), F.lit(buckets)))
    order = bucket.orderBy("draw", LOCATION_COL)
    value = F.try_element_at("own", F.greatest("exchanged", F.lit(1)))
    first = F.first(value).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    given = turns.withColumn("given", F.coalesce(F.lead(value).over(order), first))
    inputs = [F.when(F.col("exchanged") == i, F.col("given")).otherwise(F.col("own")[i - 1]).alias(n) for i, n in enumerate(names, 1)]
    actual = F.col("incident_count").alias("actual")
    scored = md.score(model, given.select("exchanged", actual, *inputs))
    errors = scored.groupBy("exchanged").agg(F.sum(F.abs(F.col("actual") - F.col(md.COUNT_COL))).alias("error"), F.count(F.lit(1)).alias("n"))
    found = {r["exchanged"]: r for r in errors.collect()}  # one row per model feature
    if not found:
        raise ValueError("no rows to score")
    grown = [(found[i]["error"] - found[0]["error"]) / found[0]["n"] for i in range(1, len(names) + 1)]
    return md.importance_table(rows.sparkSession, names, grown)


def distribution_distance(old: DataFrame, new: DataFrame, columns: list[str], pieces: int = 100) -> DataFrame:
    """For each column the largest difference, over all numbers x, between the shares of rows with a value of at most x.

    A column that `new` lacks is 0 there (`zero_filled`). Returns feature, distance and zero_filled.
    Equal values are counted together first. A column's distinct values are then cut into about `pieces`
    ranges. The shares summed up within a range are all off by the same amount, the total of the ranges
    before it, so only the values at which they lie furthest apart, either way, leave a range.
    """
    missing = [c for c in columns if c not in new.columns]
    sides = [
        df.select(*[(F.lit(0.0) if c not in df.columns else F.col(c).cast("double")).alias(c) for c in columns])
        .unpivot([], columns, "feature", "x")
        .select("feature", "x", F.lit(1 - side).alias("old"), F.lit(side).alias("new"))
        for side, df in enumerate((old, new))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy("feature", "x").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("x", [i / pieces for i in range(1, pieces)], 10 * pieces).alias("cuts"), *[F.sum(s).alias(f"all_{s}") for s in ("old", "new")]
    )
    placed = counts.join(cuts, "feature").withColumn("piece", F.size(F.filter("cuts", lambda c: c < F.col("x")))).drop("cuts")
    upto = Window.partitionBy("feature", "piece").orderBy("x")
    summed = placed.withColumns({s: F.sum(s).over(upto) for s in ("old", "new")})
    gap = F.struct((F.col("old") / F.col("all_old") - F.col("new") / F.col("all_new")).alias("gap"), "old", "new")
    ranges = summed.groupBy("feature", "piece", "all_old", "all_new").agg(
        F.array(F.max(gap), F.min(gap)).alias("ends"), *[F.max(s).alias(f"sum_{s}") for s in ("old", "new")]
    )
    earlier = Window.partitionBy("feature").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({f"before_{s}": F.coalesce(F.sum(f"sum_{s}").over(earlier), F.lit(0)) for s in ("old", "new")})
    share = lambda s: (F.col(f"before_{s}") + F.col(f"end.{s}")) / F.col(f"all_{s}")
    steps = ranges.withColumn("end", F.explode("ends")).select("feature", F.abs(share("old") - share("new")).alias("distance"))
    return steps.groupBy("feature").agg(F.max("distance").alias("distance")).withColumn("zero_filled", F.col("feature").isin(missing))


def giveaway_groups(rows: DataFrame, candidates: list[str], target: str, largest: int = 4, tolerance: float = 1e-9) -> list[tuple[str, ...]]:
    """Smallest groups of features of which a weighted sum, plus a constant, reproduces the target.

    At the best weights the squared errors may sum to at most `tolerance` of the target's squared deviations.
    One pass over the rows yields the correlations of all pairs of columns. Groups are searched in that
    small table; those that come close are then checked on the rows themselves.
    """
    columns = [target, *candidates]
    spread = rows.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in columns], *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns]).first()
    if not spread[target]:
        return []
    varied = [c for c in candidates if spread[c]]
    scaled = rows.select(*[((F.col(c) - spread[f"mean_{c}"]) / spread[c]).alias(c) for c in [target, *varied]])
    assembled = VectorAssembler(inputCols=[target, *varied], outputCol="all").transform(scaled)
    table = Correlation.corr(assembled, "all").first()[0].toArray()
    found: list[set[str]] = []
    for size in range(1, largest + 1):
        near = [g for g in _near_groups(table, size) if not any(f <= {varied[i] for i in g[0]} for f in found)]
        for start in range(0, len(near), 200):
            part = near[start : start + 200]
            fitted = [reduce(lambda a, b: a + b, [F.col(varied[i]) * float(w) for i, w in zip(*g)]) for g in part]
            # The columns are scaled, so the mean squared error is its share of the target's variance.
            errors = scaled.agg(*[F.avg((F.col(target) - f) ** 2).alias(str(n)) for n, f in enumerate(fitted)]).first()
            found += [{varied[i] for i in g[0]} for g, error in zip(part, errors) if error <= tolerance]
    return sorted(tuple(sorted(g)) for g in found)


def _near_groups(table: np.ndarray, size: int, slack: float = 1e-6) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of `size` columns, and their weights, that by a table of correlations leave hardly anything of the first column open."""
    groups = np.array(list(combinations(range(1, len(table)), size)), int).reshape(-1, size)
    near = []
    for part in np.array_split(groups, len(groups) // 100_000 + 1):
        among = table[part[:, :, None], part[:, None, :]] + 1e-13 * np.eye(size)  # solvable even if one column repeats another
        weights = np.linalg.solve(among, table[0][part][:, :, None])[:, :, 0]
        open_ = 1 - (weights * table[0][part]).sum(axis=1)
        near += [(g - 1, w) for g, w in zip(part[np.abs(open_) <= slack], weights[np.abs(open_) <= slack])]
    return near
