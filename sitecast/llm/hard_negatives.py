"""Hard negatives: for an anchor and a similar vector of its label, the most similar ones of other labels.

Vectors are compared as whole numbers, so scores are exact and ties are real ties. Several candidates
are packed into the separate fields of one wide number, component by component; one multiplication by
an anchor's component then serves them all, and the fields of the sum hold their scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecast.llm.storage import stored
from sitecast.sources.tables import work_dir

EXACT_BITS = 52  # whole numbers of so many bits are exact in double precision, in which matrices multiply fast
NONE = np.iinfo(np.int64).min
ROWS = 1024  # candidates compared with a block of anchors at once


@dataclass(frozen=True)
class Mining:
    """scale: components are multiplied by this and rounded down. positives: how many per anchor; negatives:
    how many for each. A negative scores at least `lowest` and at most `highest` percent of its positive.
    block: anchors that all tasks compare with their rows at a time."""

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    lowest: int = 50
    highest: int = 95
    block: int = 4096


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all candidates, both given as rows of whole numbers.

    All components are first raised to zero or more, so that no field of a packed number borrows from
    the next; what that adds to the products is taken off again.
    """
    count, width = candidates.shape
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    a, c = anchors - low_a, candidates - low_c
    bits = max(1, (width * int(a.max(initial=0)) * int(c.max(initial=0))).bit_length())
    fields = EXACT_BITS // bits
    if not fields:
        raise ValueError("components are too large for exact products")
    groups = -(-count // fields)
    spread = np.zeros((groups * fields, width), np.int64)
    spread[:count] = c
    shifts = bits * np.arange(fields)
    packed = (spread.reshape(groups, fields, width) << shifts[None, :, None]).sum(axis=1)
    sums = (a.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    raised = ((sums[:, :, None] >> shifts) & ((1 << bits) - 1)).reshape(len(a), -1)[:, :count]
    return raised + low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1)[None, :] + width * low_a * low_c


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every row the `count` highest scores, ties by smaller id, and their ids. NONE stands for no score."""
    if scores.shape[1] > 4 * count:
        # Only scores that reach the count-th highest can be chosen; rows with many ties keep the smallest ids.
        columns = np.argsort(ids[0], kind="stable")
        scores, ids = scores[:, columns], ids[:, columns]
        least = np.partition(scores, -count, axis=1)[:, -count][:, None]
        above, equal = scores > least, scores == least
        chosen = above | (equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1)[:, None]))
        scores, ids = scores[chosen].reshape(-1, count), ids[chosen].reshape(-1, count)
    order = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=1)[:, :count]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _scan(batches: Iterator[pd.DataFrame], anchors: np.ndarray, keys: int, count: int, allowed: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The best `count` candidates for each of `keys` searches over all rows of a task.

    allowed: from the scores and rows of a chunk, a score for every search and row, NONE where the row is out.
    """
    scores, ids = np.full((keys, count), NONE), np.zeros((keys, count), np.int64)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.iloc[start : start + ROWS]
            parts = np.stack([np.asarray(p, np.int64) for p in rows["parts"]])
            found = allowed(packed_scores(anchors, parts), rows)
            new = np.broadcast_to(rows["id"].to_numpy(), found.shape)
            new_scores, new_ids = _best(found, new, count)
            scores, ids = _best(np.hstack((scores, new_scores)), np.hstack((ids, new_ids)), count)
    return scores, ids


def _table(scores: np.ndarray, ids: np.ndarray, **keys: np.ndarray) -> pd.DataFrame:
    """One row per chosen candidate; keys: a value for each search."""
    search, place = np.nonzero(scores != NONE)
    return pd.DataFrame({n: v[search] for n, v in keys.items()} | {"id": ids[search, place], "score": scores[search, place]})


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best rows of all tasks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    mining: Mining = Mining(),
) -> DataFrame:
    """For every anchor and each of its positives, the best negatives.

    is_anchor: which rows of the table are anchors. A row's score is the inner product of its vector with
    the anchor's, both in whole numbers; higher scores come first, ties by smaller id. Positives are the
    best other rows of the anchor's label; negatives the best rows of other labels whose score lies in
    the wanted share of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without negatives has no row.

    Rows with a null id or label, a null vector, or a null or non-finite component take no part; nor do
    vectors so large that scores would pass 2^52. Only vectors of equal length are compared. Repeated rows
    are rows of their own.

    Every block of anchors meets all rows where they lie: a task keeps the best few per anchor, and
    only those are shuffled. A label or vector that a third of the rows share changes nothing in that.
    """
    spark = table.sparkSession
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors = stored(_whole_numbers(table.withColumn("is_anchor", is_anchor), id_col, vector_col, label_col, mining), "vectors")
    anchors = vectors.filter("is_anchor").withColumn("width", F.size("parts"))
    path, done = work_dir(spark, "negatives"), 0
    for width, total in sorted(anchors.groupBy("width").count().collect()):
        blocks = -(-total // mining.block)
        same = vectors.filter(F.size("parts") == width)
        for block in range(blocks):
            here = (F.col("width") == width) & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)
            chosen = anchors.filter(here).select("row", "id", "label", "parts").toPandas()
            if len(chosen):
                _mine(same, chosen, mining).write.parquet(f"{path}/{done}")
                done += 1
    if not done:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("recursiveFileLookup", True).parquet(path)


def _whole_numbers(table: DataFrame, id_col: str, vector_col: str, label_col: str, mining: Mining) -> DataFrame:
    """The rows that take part: row (a number of its own), id, label, parts and is_anchor."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.coalesce(F.array_max(F.transform("parts", F.abs)), F.lit(0)).cast("double")
    return (
        table.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"),
        )
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .withColumn("parts", F.transform("vector", lambda x: F.floor(x * mining.scale)))
        .filter(4 * F.size("parts") * largest * largest < 2.0**EXACT_BITS)
        .select(F.monotonically_increasing_id().alias("row"), "id", "label", "parts", "is_anchor")
    )


def _mine(vectors: DataFrame, anchors: pd.DataFrame, mining: Mining) -> DataFrame:
    """Negatives for one block of anchors, whose vectors have the length of all the given ones."""
    context = vectors.sparkSession.sparkContext
    parts = np.stack([np.asarray(p, np.int64) for p in anchors["parts"]])
    shared = context.broadcast((anchors["row"].to_numpy(), anchors["id"].to_numpy(), anchors["label"].to_numpy(), parts))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, _, labels, parts = shared.value

        def same_label(scores: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
            fits = (labels[:, None] == rows["label"].to_numpy()) & (own[:, None] != rows["row"].to_numpy())
            return np.where(fits, scores, NONE)

        yield _table(*_scan(batches, parts, len(own), mining.positives, same_label), anchor=np.arange(len(own)))

    found = vectors.mapInPandas(nearest, "anchor long, id long, score long")
    positives = _first(found, ["anchor"], mining.positives).select("anchor", "id", "score").toPandas()
    wanted = context.broadcast(tuple(positives[c].to_numpy(np.int64) for c in ("anchor", "id", "score")))

    def confusing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (_, ids, labels, parts), (anchor, positive, score) = shared.value, wanted.value
        low, high = -(-mining.lowest * score // 100), mining.highest * score // 100

        def within(scores: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
            scores = np.where(labels[:, None] != rows["label"].to_numpy(), scores, NONE)[anchor]
            return np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, NONE)

        best = _scan(batches, parts, len(anchor), mining.negatives, within)
        yield _table(*best, search=np.arange(len(anchor)), anchor_id=ids[anchor], positive_id=positive, positive_score=score)

    found = vectors.mapInPandas(confusing, "search long, anchor_id long, positive_id long, positive_score long, id long, score long")
    return _first(found, ["search"], mining.negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
