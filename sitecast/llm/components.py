"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.llm.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest id reachable from every linked id.

    links: one row per link between two long ids; direction, repeats, self-links and
    links with a null end do not matter. Returns (node, component) for every node that
    is not itself the smallest of its component; an id that is absent stands alone or
    is its component's smallest.

    Alternates two contractions until nothing changes: every node hands its larger
    neighbours over to its smallest neighbour, then its smaller ones. The number of
    passes grows with the logarithm of the longest chain. A node with very many links
    is pre-aggregated per task, and its join partition can be split at run time.

    Tables of ids shrink to little on disk but not in memory, so their joins ask for a merge: by its
    size on disk Spark would gather such a table on the driver to send it around.
    """
    ends = links.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
    stars = stored(ends.filter("low < high").distinct(), "links")
    state = _checksum(stars)
    while state[0]:
        both = stars.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            stars.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.min("other").alias("best"))
        outward = (
            both.join(smallest.hint("merge"), "node")
            .filter("other > node")
            .select(F.least("best", "node").alias("low"), F.col("other").alias("high"))
        )
        lowest = outward.groupBy("high").agg(F.min("low").alias("best"))
        inward = outward.join(lowest.hint("merge"), "high").select(
            F.explode(
                F.array(
                    F.struct(F.col("best").alias("low"), F.col("high").alias("high")),
                    F.struct(F.col("best").alias("low"), F.col("low").alias("high")),
                )
            ).alias("link")
        )
        stars = stored(inward.select("link.*").filter("low < high").distinct(), "links")
        before, state = state, _checksum(stars)
        if state == before:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _checksum(stars: DataFrame) -> tuple:
    """Row count and an order-free hash of the table, to tell whether a pass changed it."""
    mixed = F.xxhash64("low", "high")
    return tuple(stars.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the given ones connect: every id with the smallest of its group.

    For links found within one task, before they leave it.
    """
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    rest = root != np.arange(len(ids))
    return ids[rest], ids[root[rest]]
