"""Near-duplicate embeddings within a label, found through an inverted multi-index.

Two small codebooks, one for each half of the vector, span a grid of cells. Every vector
is stored in its nearest cell and visits the nearest cells in the order of their distance;
vectors that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.llm.components import connected_components, spanning_links
from sitecast.llm.storage import stored


PER_CENTROID = 20


@dataclass(frozen=True)
class IndexParams:
    """similarity: least cosine of a link. recall: share of the pairs right at that cosine that
    must meet, from which the number of visited cells follows (closer pairs meet more often).
    sample: vectors that the codebooks are fitted to and tried on, at least; PER_CENTROID for each centroid of
    a half if that is more. cell_rows: vectors a cell should hold on
    average. block: most vectors compared with as many others in one task."""

    similarity: float = 0.93
    recall: float = 0.98
    sample: int = 5000
    cell_rows: int = 1000
    block: int = 512
    seed: int = 5


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, and how many cells each vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The `count` cells nearest to each vector, nearest first.

        Multi-sequence traversal: with the centroids of each half sorted by distance, the cell
        of ranks (i, j) comes after all cells of lower ranks in both, so only those with
        (i + 1) * (j + 1) <= count can be among the nearest.
        """
        half = self.first.shape[1]
        a, b = _distances(vectors[:, :half], self.first), _distances(vectors[:, half:], self.second)
        order_a, order_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        a, b = np.take_along_axis(a, order_a, 1), np.take_along_axis(b, order_b, 1)
        ranks = np.array([(i, j) for i in range(a.shape[1]) for j in range(min(b.shape[1], count // (i + 1)))])
        near = np.argsort(a[:, ranks[:, 0]] + b[:, ranks[:, 1]], axis=1, kind="stable")[:, :count]
        cells = order_a[:, ranks[:, 0]] * len(self.second) + order_b[:, ranks[:, 1]]
        return np.take_along_axis(cells, near, 1)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * x @ centroids.T


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centroids."""
    centroids = x[rng.choice(len(x), size, replace=False)]
    for _ in range(10):
        nearest = _distances(x, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=size)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def _centroids(total: int, params: IndexParams) -> int:
    """Centroids of either half, so that the cells of `total` vectors hold `cell_rows` on average."""
    return round((total / params.cell_rows) ** 0.5)


def fit_index(sample: np.ndarray, total: int, params: IndexParams) -> MultiIndex:
    """Fit codebooks to unit vectors and choose the number of cells to visit.

    total: vectors to be indexed. A fifth of the sample is left out of the fit, as most indexed vectors
    are. For each of these a neighbour at exactly the least similarity is made up; the number of visits
    is the smallest with which the wanted share of these pairs meets, one visiting the other's cell.
    """
    rng = np.random.default_rng(params.seed)
    tried, sample = sample[: -(-len(sample) // 5)], sample[-(-len(sample) // 5) :]
    size = max(1, min(_centroids(total, params), len(sample)))
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng))
    noise = rng.normal(size=tried.shape)
    noise -= (noise * tried).sum(axis=1)[:, None] * tried
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    partner = params.similarity * tried + (1 - params.similarity**2) ** 0.5 * noise
    count = 1
    while count < size * size:
        mine, theirs = index.nearest_cells(tried, count), index.nearest_cells(partner, count)
        met = (mine == theirs[:, :1]).any(axis=1) | (theirs == mine[:, :1]).any(axis=1)
        if met.mean() >= params.recall:
            break
        count += max(1, count // 4)
    return MultiIndex(index.first, index.second, min(count, size * size))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def near_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    params: IndexParams = IndexParams(),
) -> DataFrame:
    """Links between vectors of equal label, summed up for every vector.

    Two vectors are linked when their cosine, in double precision, is at least the wanted
    similarity. Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest id reachable through links) and kept (whether that is its own).
    A null label or vector, one that is empty, all zero or holds a null, NaN or infinite
    component links with nothing. Vectors of different lengths are not linked; each length has an
    index of its own.
    The codebooks grow with the square root of the table. With fewer than 2,250 vectors of a length there is
    one cell, and all are compared. Equal vectors are compared once, so a large group of copies costs no more than one vector.
    """
    valid = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    rows = table.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("valid", valid)
    distinct = stored(
        rows.filter("valid").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    totals = {r["width"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("width")).count().collect()}
    if not totals:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    indexes = {width: _index_of(distinct.filter(F.size("vector") == width), width, total, params) for width, total in totals.items()}

    met = stored(_compare(distinct, indexes, params), "vector-links")
    counts = met.filter("other IS NULL").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(met.filter("other IS NOT NULL"), "id", "other")
    summed = (
        distinct.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("label").alias("to_label"),
            F.col("vector").alias("to_vector"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = (
        rows.filter("valid")
        .join(summed, (F.col("label") == F.col("to_label")) & (F.col("vector") == F.col("to_vector")))
        .select("vec_id", "n_links", "component_id")
    )
    alone = rows.filter("NOT valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _index_of(vectors: DataFrame, width: int, total: int, params: IndexParams) -> MultiIndex:
    """Index for `total` vectors of one length; so few that they fill a single cell need no sample."""
    if _centroids(total, params) <= 1:
        return MultiIndex(np.zeros((1, width // 2)), np.zeros((1, width - width // 2)))
    chosen = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(max(params.sample, PER_CENTROID * _centroids(total, params))).toPandas()["vector"]
    return fit_index(_unit(chosen), total, params)


def _compare(distinct: DataFrame, indexes: dict[int, MultiIndex], params: IndexParams) -> DataFrame:
    """Compare the vectors that meet in a cell of the index for their length: rows (id, links) to be summed, and links (id, other)
    that connect whatever is linked.

    A cell's residents and visitors are dealt into blocks, and every block of visitors meets every
    block of residents in a task of its own, so no task grows with the cell. A pair that meets in
    both vectors' cells counts in the lower-numbered one.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(indexes)

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                unit, index = _unit(same["vector"]), shared.value[width]
                cells = index.nearest_cells(unit, index.visits).astype("<i4")
                yield pd.DataFrame(
                    {
                        "label": same["label"],
                        "width": width,
                        "id": same["id"],
                        "copies": same["copies"],
                        "unit": [u.tobytes() for u in unit],
                        "visits": [c.tobytes() for c in cells],
                        "cells": list(cells),
                    }
                )

    label_type = distinct.schema["label"].dataType.simpleString()
    placed = stored(
        distinct.mapInPandas(
            visiting, f"label {label_type}, width int, id long, copies long, unit binary, visits binary, cells array<int>"
        ),
        "placed-vectors",
    )
    calls = placed.select("label", "width", F.posexplode("cells").alias("rank", "cell"))
    blocks = lambda n: F.ceil(n / params.block).cast("int")
    sizes = calls.groupBy("label", "width", "cell").agg(
        blocks(F.count("*")).alias("visitor_blocks"), blocks(F.count_if(F.col("rank") == 0)).alias("resident_blocks")
    )
    sizes = sizes.filter("resident_blocks > 0")
    visitors = placed.select("label", "width", "id", "copies", "unit", "visits", F.posexplode("cells").alias("rank", "cell")).join(
        sizes, ["label", "width", "cell"]
    )
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    other = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "width", "cell", "id", "copies", "unit", "visits"]
    meeting = visitors.select(*columns, F.lit(False).alias("resident"), own("visitor_blocks").alias("v"), other("resident_blocks").alias("r")).unionByName(
        visitors.filter("rank = 0").select(*columns, F.lit(True).alias("resident"), own("resident_blocks").alias("r"), other("visitor_blocks").alias("v"))
    )

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        here = group["cell"].iloc[0]
        residents, guests = group[group["resident"]], group[~group["resident"]]
        if residents.empty or guests.empty:
            return pd.DataFrame({"id": [], "other": [], "links": []})
        read = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
        x, y = read(guests["unit"], "<f8"), read(residents["unit"], "<f8")
        g, r = np.nonzero(x @ y.T >= params.similarity)
        guest, resident = guests["id"].to_numpy()[g], residents["id"].to_numpy()[r]
        home = read(guests["visits"], "<i4")[:, 0][g]
        returned = (read(residents["visits"], "<i4")[r] == home[:, None]).any(axis=1)
        once = np.where(home == here, guest < resident, ~returned | (here < home))
        g, r, guest, resident = g[once], r[once], guest[once], resident[once]
        ids = np.concatenate((guest, resident))
        links = np.concatenate((residents["copies"].to_numpy()[r], guests["copies"].to_numpy()[g]))
        sums = pd.Series(links).groupby(ids).sum()
        joined = spanning_links(guest, resident)
        return pd.DataFrame(
            {
                "id": np.concatenate((sums.index.to_numpy(np.int64), joined[0])),
                "other": pd.array([None] * len(sums) + joined[1].tolist(), "Int64"),
                "links": np.concatenate((sums.to_numpy(np.int64), np.zeros(len(joined[0]), np.int64))),
            }
        )

    return meeting.groupBy("label", "width", "cell", "v", "r").applyInPandas(compared, "id long, other long, links long")
