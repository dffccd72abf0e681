"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitecast.llm.hard_negatives import Mining, hard_negatives, packed_scores


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for width, size in ((1, 1), (64, 300), (7, 100_000), (3, 2**22)):
        a, c = rng.integers(-size, size + 1, (9, width)), rng.integers(-size, size + 1, (23, width))
        assert (packed_scores(a, c) == a @ c.T).all()
    assert (packed_scores(np.full((2, 4), -5), np.full((3, 4), 7)) == -140).all()
    with pytest.raises(ValueError):
        packed_scores(np.full((1, 4), 2**30), np.full((1, 4), 2**30))


def _slow(rows, is_anchor, mining):
    finite = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(x * 256) for x in v], y) for i, v, y in rows if i is not None and y is not None and finite(v)]
    for n, (anchor, a, label) in enumerate(kept):
        if not is_anchor(anchor):
            continue
        others = [(-sum(x * y for x, y in zip(a, v)), i, y) for m, (i, v, y) in enumerate(kept) if m != n and len(v) == len(a)]
        others.sort(key=lambda r: r[:2])
        for p, positive, _ in [r for r in others if r[2] == label][: mining.positives]:
            fits = [r for r in others if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p]
            for rank, (s, negative, _) in enumerate(fits[: mining.negatives], 1):
                yield anchor, positive, rank, negative, -p, -s


@pytest.mark.parametrize("block", [3, 4096])
def test_equals_a_search_over_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 8))
    vectors = (centre[rng.integers(0, 6, 300)] + rng.normal(scale=0.5, size=(300, 8))).round(1)
    vectors[100:200] = vectors[100]  # a third of the rows are one vector
    rows = [(i, v.tolist(), int(i % 4)) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (401, [float("nan")] * 8, 1), (402, [None] * 8, 1), (403, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    rows += [(404, [], 0), (405, [], 0), (406, [], 1), (407, [1.0, 2.0], 0), (410, [1.0, 1.0], 0), (409, [0.5, 1.0], 1), (410, [1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS row", "2 AS parts")
    mining = Mining(block=block)
    got = sorted(map(tuple, hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0, mining=mining).collect()))
    assert got == sorted(_slow(rows, lambda i: i % 10 == 0, mining)) and len(got) > 300


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1e9], 1), (50, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.col("vec_id") == 50).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 7).count() == 0
    assert hard_negatives(table.limit(0), F.col("vec_id") == 50).count() == 0
