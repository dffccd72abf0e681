"""How much each feature raises or lowers a boosted model's output for a row: exact Shapley values.

A leaf's share in the output is a product with one factor per feature on its path: 1 or 0 where the
feature is known, else the fraction of training rows that went the leaf's way at that feature's splits.
So each leaf is worked out alone, over the few features of its path, for a whole batch of rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from sitecast.config import LOCATION_COL
from sitecast.operators import model as md


class Leaf(NamedTuple):
    """A leaf's weighted output, and per feature on its path (low, high] and the fraction of rows that go its way."""

    output: float
    path: dict[int, tuple[float, float, float]]


def model_leaves(model: PipelineModel) -> list[Leaf]:
    """All leaves of the boosted trees. Their number depends on the model's size alone."""
    found: list[Leaf] = []

    def walk(node, weight: float, path: dict[int, tuple[float, float, float]]) -> None:
        if node.getClass().getSimpleName() == "LeafNode":
            found.append(Leaf(weight * node.prediction(), path))
            return
        feature, at = node.split().featureIndex(), node.split().threshold()
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        rows = node.impurityStats().count()
        for child, bounds in ((node.leftChild(), (low, min(high, at))), (node.rightChild(), (max(low, at), high))):
            walk(child, weight, path | {feature: (*bounds, share * child.impurityStats().count() / rows)})

    trees = model.stages[1]
    for tree, weight in zip(trees.trees, trees.treeWeights):
        walk(tree._java_obj.rootNode(), weight, {})
    return found


def shapley_values(x: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """Contribution of every feature (column) to the output for every row."""
    total = np.zeros(x.shape)
    for output, path in leaves:
        n = len(path)
        known = {f: ((x[:, f] > low) & (x[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
        for feature, (_, _, share) in path.items():
            # Summed over all sets of k other features that are known: the product of the others' factors.
            by_size = np.zeros((n, len(x)))
            by_size[0] = 1.0
            for other, (_, _, unknown) in path.items():
                if other != feature:
                    by_size[1:] = by_size[1:] * unknown + by_size[:-1] * known[other]
                    by_size[0] *= unknown
            orders = np.array([factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)])
            total[:, feature] += output * (known[feature] - share) * (by_size * orders[:, None]).sum(axis=0)
    return total


def explain(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row per location and model feature: its value, its contribution and the location's raw prediction.

    `rows` holds one row per location with the model's features.
    """
    features, leaves = md.model_features(model), model_leaves(model)

    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            yield pd.DataFrame(
                {
                    LOCATION_COL: batch[LOCATION_COL].repeat(len(features)).to_numpy(),
                    "feature": features * len(batch),
                    "value": x.ravel(),
                    "contribution": shapley_values(x, leaves).ravel(),
                    "raw_prediction": batch[md.RAW_COL].repeat(len(features)).to_numpy(),
                }
            )

    scored = md.score(model, rows).select(LOCATION_COL, *features, md.RAW_COL)
    return scored.mapInPandas(
        explained, f"{LOCATION_COL} string, feature string, value double, contribution double, raw_prediction double"
    )
