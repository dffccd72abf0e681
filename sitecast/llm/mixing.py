"""Sampling a corpus to target weights by iterative proportional fitting."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sitecast.llm.storage import stored

log = logging.getLogger(__name__)

# Raking ends when PATIENCE sweeps in a row have not lowered the largest error by LEAST_GAIN of it.
LEAST_GAIN = 0.001
PATIENCE = 3
LISTED = 20  # missed targets that are logged

# First match names a document's topic; all else is prose.
TOPICS = {
    "legal": r"(?i)licen[sc]ed? under|all rights reserved|copyright",
    "contact": r"@[A-Za-z0-9-]+\.|\+[0-9]|<EMAIL>|<PHONE>",  # as written, or redacted
    "table": r"\x20\|\x20",
}


def topic(text: Column) -> Column:
    """Coarse topic of a text by its tell-tale phrases; null and empty texts are prose."""
    cases = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in TOPICS.items()]
    return F.coalesce(*cases, F.lit("prose"))


def _key(value: Column) -> Column:
    """A text that tells null from every value, so that it can be joined on."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def calibrate(
    docs: DataFrame,
    dimensions: dict[str, Column],
    tokens: Column,
    keep: float = 0.7,
    evenness: float = 0.3,
    tolerance: float = 0.02,
) -> DataFrame:
    """Sampling probability of every combination of the dimensions' values.

    Targets: of all tokens the share `keep` is wanted; within a dimension a value's share is
    proportional to its tokens to the power 1 - evenness, so that rare values gain, up to all they have. The tokens
    of every combination are raked to these marginals, one dimension after the other, never above
    what there is, until none is off by more than `tolerance` when its turn comes. Targets that contradict each
    other cannot all be met: raking then ends when the largest error no longer shrinks, and the
    targets missed most are logged.

    Returns one row per combination: key_<dimension> for each, tokens, wanted and probability.
    Null is a value like any other. Combinations without tokens are kept whole. The table of
    combinations stays in Spark throughout, however many sources there are.
    """
    keys = [f"key_{name}" for name in dimensions]
    counted = docs.select(*[_key(c).alias(k) for k, c in zip(keys, dimensions.values())], tokens.cast("double").alias("tokens"))
    cells = stored(counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mixture").withColumn(
        "wanted", F.col("tokens") * keep
    )
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    for key in keys:
        values = cells.groupBy(key).agg(F.sum("tokens").alias("has"))
        cells = cells.join(_targets(values, total * keep, 1 - evenness).withColumnRenamed("target", _target(key)), key)
    cells = stored(cells, "mixture")
    best, stalled = float("inf"), 0
    while True:
        error = 0.0
        for key in keys:
            cells, off = _adjusted(cells, key)
            error = max(error, off)
        stalled = 0 if error < best * (1 - LEAST_GAIN) else stalled + 1
        best = min(best, error)
        if error <= tolerance or stalled == PATIENCE:
            break
    if error > tolerance:
        missed = reduce(DataFrame.unionByName, [_marginals(cells, key) for key in keys]).filter(F.col("error") > tolerance)
        for row in missed.orderBy(F.desc("error")).limit(LISTED).collect():
            log.warning("Target of %s %s cannot be met: %.0f tokens wanted, %.0f sampled", row["key"], row["value"], row["target"], row["now"])
    return cells.select(*keys, "tokens", "wanted", F.coalesce(F.try_divide("wanted", "tokens"), F.lit(1.0)).alias("probability"))


def _target(key: str) -> str:
    return key.replace("key_", "target_", 1)


def _marginals(cells: DataFrame, key: str) -> DataFrame:
    """For every value of one dimension: its target, what is wanted of it now, and how far that is off, as a share of the target."""
    sums = cells.groupBy(F.col(key).alias("value")).agg(F.max(_target(key)).alias("target"), F.sum("wanted").alias("now"))
    off = F.coalesce(F.abs(F.try_divide("now", "target") - 1), F.lit(0.0))
    return sums.select(F.lit(key.removeprefix("key_")).alias("key"), "value", "target", "now", off.alias("error"))


def _adjusted(cells: DataFrame, key: str) -> tuple[DataFrame, float]:
    """Scale the cells to the targets of one dimension; also returns how far the worst value was off.

    Written after every dimension: each later one reads the cells twice, which would double the work before it.
    """
    factors = _marginals(cells, key).select(
        F.col("value").alias(key), F.coalesce(F.try_divide("target", "now"), F.lit(1.0)).alias("factor"), "error"
    )
    worst = Observation()
    scaled = cells.join(factors, key).observe(worst, F.max("error").alias("error"))
    scaled = scaled.withColumn("wanted", F.least("tokens", F.col("wanted") * F.col("factor"))).select(*cells.columns)
    return stored(scaled, "mixture"), worst.get["error"] or 0.0


def _targets(values: DataFrame, total: float, power: float) -> DataFrame:
    """Tokens wanted of each value: in proportion to a power of what it has, at most all of it, `total` together.

    What full values leave over is spread over the others until nothing is left over.
    """
    values = stored(values.withColumn("share", F.pow("has", F.lit(power))), "mixture-values")
    scale = 0.0
    while True:
        open_ = F.col("share") * scale < F.col("has")
        row = values.agg(
            F.sum(F.when(open_, F.col("share")).otherwise(0)).alias("share"),
            F.sum(F.when(open_, 0).otherwise(F.col("has"))).alias("full"),
        ).first()
        wider = (total - row["full"]) / row["share"] if row["share"] else scale
        if wider <= scale * (1 + 1e-6):
            break
        scale = wider
    key = values.columns[0]
    return values.select(key, F.least("has", F.col("share") * scale).alias("target"))


def with_probability(docs: DataFrame, mixture: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """All columns of the documents under `doc`, and the sampling probability of each."""
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), *[_key(c).alias(f"key_{n}") for n, c in dimensions.items()])
    keys = [f"key_{n}" for n in dimensions]
    return keyed.join(mixture.select(*keys, "probability"), keys).select("doc", "probability")


def drawn(identity: Column, probability: Column, seed: int = 1) -> Column:
    """Whether a row is sampled. Decided by a hash of its id: the same on every run and after every retry."""
    uniform = F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 11).cast("double") / float(1 << 53)
    return uniform < probability


def document_dimensions() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.coalesce(F.col("text"), F.lit("")))}


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its source, language, topic and tokens, the calibrated probability, the weight
    1 / probability that makes sums over the sample unbiased, and whether it is sampled."""
    rows = stored(
        docs.select("doc_id", *[c.alias(n) for n, c in document_dimensions().items()], word_count(F.col("text")).alias("tokens")),
        "mixture-documents",
    )
    dimensions = {n: F.col(n) for n in ("source", "lang", "topic")}
    mixture = calibrate(rows, dimensions, F.col("tokens"))
    return with_probability(rows, mixture, dimensions).select(
        "doc.*",
        "probability",
        F.try_divide(F.lit(1.0), F.col("probability")).alias("weight"),
        drawn(F.col("doc.doc_id"), F.col("probability")).alias("sampled"),
    )


def sample_mixture(docs: DataFrame, keep: float = 0.7) -> DataFrame:
    """The sampled documents, all columns unchanged."""
    dimensions = document_dimensions()
    mixture = calibrate(docs, dimensions, word_count(F.col("text")), keep)
    rows = with_probability(docs, mixture, dimensions)
    return rows.filter(drawn(F.col("doc.doc_id"), F.col("probability"))).select("doc.*")
