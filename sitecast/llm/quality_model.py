"""Document quality classifier on learned subword embeddings.

Every word and every character n-gram of a text is hashed to a row of an embedding
table; a document is the mean of its rows and a softmax over two outputs gives the
probability of good quality. The table and the output layer are fitted by stochastic
gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrainingParams:
    """max_documents bounds the labelled sample that reaches the driver (its feature counts,
    not its texts); everything else sets the model's size and its fitting."""

    max_documents: int = 4000
    bucket_bits: int = 17
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (2, 3)
    epochs: int = 6
    learning_rate: float = 0.5
    seed: int = 7


BLOCK_CHARS = 1 << 18  # characters hashed at a time, so that a very long text needs bounded memory
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, one for each character of a block."""
    factors = np.full(BLOCK_CHARS + 3, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


def _whole_words(codes: np.ndarray) -> Iterator[np.ndarray]:
    """The text in blocks that end where a word does; only a word longer than a block is cut."""
    at = 0
    while at < len(codes):
        block = codes[at : at + BLOCK_CHARS]
        if at + BLOCK_CHARS < len(codes):
            spaces = np.flatnonzero((block == 32) | ((block >= 9) & (block <= 13)))
            block = block[: spaces[-1] + 1] if len(spaces) else block
        yield block
        at += len(block)


def subword_buckets(text: str | None, params: TrainingParams) -> Iterator[np.ndarray]:
    """Embedding rows of a text's words and character n-grams, with repeats, block by block.

    Case counts. An n-gram may begin or end with the white space around a word, which
    marks the word's edge, but never spans two words. A word equal to the one before it
    counts as one common "repeated" word, whatever it says, and gives no n-grams.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint64(64 - params.bucket_bits)
    for part in _whole_words(codes):
        block = np.pad(part, 1, constant_values=32).astype(np.uint64)
        space = (block == 32) | ((block >= 9) & (block <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        if not len(starts):
            continue
        sums = np.cumsum(block * _POWERS[: len(block)], dtype=np.uint64)
        words = (sums[ends - 1] - sums[starts - 1]) * _INVERSES[starts]
        again = np.concatenate(([False], words[1:] == words[:-1]))
        words[again] = 1
        yield (words * _MIX) >> shift
        if again.any():
            change = np.zeros(len(block) + 1, np.int8)
            change[starts[again]] += 1
            change[ends[again]] -= 1
            new = np.cumsum(change[:-1], dtype=np.int8) == 0
            block, space = block[new], space[new]
        block[space] = 32
        rolling, crossing = block, np.zeros(len(block), bool)
        for n in range(2, max(params.ngram_lengths) + 1):
            rolling = rolling[:-1] * _BASE + block[n - 1 :]
            crossing = crossing[:-1] | space[n - 2 : -1] if n > 2 else space[:-1] & space[1:]
            if n in params.ngram_lengths:
                yield ((rolling[~crossing] + np.uint64(n)) * _MIX) >> shift


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. With two outputs, the log odds of a document are the mean over
    its subwords of one number per embedding row, so `weights` holds just that number."""

    weights: np.ndarray
    bias: float
    params: TrainingParams

    def score(self, text: str | None) -> float:
        """Probability of good quality; 0 for a text without words, and for null."""
        total, count = 0.0, 0
        for rows in subword_buckets(text, self.params):
            total += float(self.weights[rows].sum(dtype=np.float64))
            count += len(rows)
        return float(1 / (1 + np.exp(-np.clip(total / count + self.bias, -500, 500)))) if count else 0.0


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, params: TrainingParams = TrainingParams()):
    """Fit the classifier on labelled documents.

    docs: (doc_id, text); labels: (doc_id, quality) with quality 1 for good and 0 for
    bad. At most `max_documents` labels, chosen by a hash of the id, are used; labels or
    ids that are null or repeated within the sample, and texts without words, teach nothing
    new and are skipped. Without any usable label every text scores 0.5.
    """
    wanted = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select(F.col("doc_id"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(params.max_documents)
        .dropDuplicates(["doc_id"])
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("doc_id", "text", "quality")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                rows = list(subword_buckets(text, params))
                ids, counts = np.unique(np.concatenate(rows) if rows else np.array([], np.uint64), return_counts=True)
                found.append((ids.astype("<i4").tobytes(), (counts / max(counts.sum(), 1)).astype("<f4").tobytes()))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "quality": batch["quality"],
                    "rows": [a for a, _ in found],
                    "shares": [b for _, b in found],
                }
            )

    sample = examples.mapInPandas(counted, "doc_id long, quality int, rows binary, shares binary")
    kept = [r for r in sample.toLocalIterator() if r["rows"]]
    kept.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["rows"])))
    data = [(np.frombuffer(r["rows"], "<i4"), np.frombuffer(r["shares"], "<f4"), r["quality"]) for r in kept]
    return _descend(data, params)


def _descend(data: list[tuple[np.ndarray, np.ndarray, int]], params: TrainingParams) -> QualityModel:
    """Stochastic gradient descent on the softmax loss, one document at a time."""
    rng = np.random.default_rng(params.seed)
    table = rng.uniform(-1, 1, (1 << params.bucket_bits, params.dimensions)).astype(np.float32) / params.dimensions
    output = np.zeros((params.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    seen = np.full(1 << params.bucket_bits, 1e-12, np.float32)  # squared gradients so far, per row
    steps, step = params.epochs * len(data), 0
    for _ in range(params.epochs):
        for i in rng.permutation(len(data)):
            rows, shares, label = data[i]
            rate = params.learning_rate * (1 - step / steps)
            step += 1
            hidden = shares @ table[rows]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * error
            # A subword's share of a long text is tiny, so rows move by their gradient relative to its usual size.
            size = seen[rows] + (shares * shares) * float(back @ back)
            seen[rows] = size
            table[rows] -= (rate * shares / np.sqrt(size))[:, None] * back
    weights = (table @ (output[:, 1] - output[:, 0])).astype(np.float32)
    return QualityModel(weights, float(bias[1] - bias[0]), params)


def score_column(spark: SparkSession, model: QualityModel) -> Callable[[str], Column]:
    """Column function giving the quality score of a text column; the model is sent to each executor once."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return quality
