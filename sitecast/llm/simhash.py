"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecast.llm.components import connected_components, spanning_links
from sitecast.llm.storage import stored

HASH_SEED = 42
SEGMENT_BITS = 32  # two segments: of two differing bits, at most one falls into one of them
PAIRWISE_LIMIT = 8  # fingerprints under one key whose pairs are joined; those of fuller keys are compared in blocks
BLOCK = 512
SHINGLES_AT_ONCE = 1 << 14  # of a text, so that a very long one needs little memory beside itself


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Each run of
    `shingle_words` words, repeats included, is hashed with XXH64; a bit is set when it
    is set in more than half of the hashes. A shorter text is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    del words
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(starts))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprint_column(shingle_words: int = 3) -> Callable[[str], Column]:
    """Column function giving the fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash


def near_links(prints: DataFrame) -> DataFrame:
    """Links that connect every two fingerprints at most two bits apart.

    prints: (print, id), one row per distinct fingerprint. Returns (left, right) ids.

    A fingerprint is cut into two halves. Two bits of difference leave at least one
    half with at most one, so both fingerprints share a variant of that half with one
    bit blanked: each half is indexed under its 32 variants, equal variants are joined
    and the pairs verified by their number of differing bits. Under a key shared by many
    fingerprints (large groups of near copies) the pairs are not written out: its
    fingerprints are dealt into blocks, a task compares two blocks at a time, and only
    as many links leave it as connect what it found.

    All joins are merges: these tables are many times larger in memory than on disk, by which
    Spark would judge whether to gather one on the driver and send it around.
    """
    position = F.explode(F.sequence(F.lit(0), F.lit(2 * SEGMENT_BITS - 1)))
    half = F.expr(f"shiftrightunsigned(print, CASE WHEN at >= {SEGMENT_BITS} THEN {SEGMENT_BITS} ELSE 0 END)")
    blank = F.expr(f"~shiftleft(1L, at % {SEGMENT_BITS})")
    variant = half.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).bitwiseAND(blank)
    # Each fingerprint becomes 64 entries: dealt anew, as run-time merging leaves the small table in very few tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = prints.repartition(tasks, "id").withColumn("at", position).select(
        variant.bitwiseOR(F.expr(f"shiftleft(CAST(at AS BIGINT), {SEGMENT_BITS})")).alias("key"), "print", "id"
    )
    fill = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(entries.join(fill.hint("merge"), "key"), "simhash-index")

    few = shared.filter(F.col("n") <= PAIRWISE_LIMIT)
    pairs = (
        few.select("key", F.col("print").alias("p1"), F.col("id").alias("left"))
        .join(few.select("key", F.col("print").alias("p2"), F.col("id").alias("right")).hint("merge"), "key")
        .filter("left < right AND bit_count(p1 ^ p2) <= 2")
        .select("left", "right")
    )

    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    crowded = (
        shared.filter(F.col("n") > PAIRWISE_LIMIT)
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .select("key", "print", "id", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "print", "id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )
    return pairs.unionByName(crowded.groupBy("key", "a", "b").applyInPandas(_compared, "left long, right long"))


def _compared(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the fingerprints of one task that lie within two bits."""
    prints, ids = group["print"].to_numpy(np.int64).view(np.uint64), group["id"].to_numpy()
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    high, low = spanning_links(ids[a], ids[b])
    return pd.DataFrame({"left": low, "right": high})


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint, component_id) for every input row: the fingerprint as
    16 hexadecimal digits and the smallest id of the group. Copies share a fingerprint
    and are compared once. A null or empty text has fingerprint 0 and is linked like
    any other; rows repeating an id are one document with several texts, each row
    reported; a row without an id is reported with its fingerprint and its group's
    smallest id, but never names a group. An empty table gives an empty result.
    Other columns are ignored.
    """
    simhash = fingerprint_column(shingle_words)
    prints = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), simhash(F.col(text_col)).alias("print")), "simhash"
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id"))
    groups = connected_components(near_links(distinct.filter("id IS NOT NULL")), "left", "right")
    named = distinct.join(groups.hint("merge"), distinct["id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Documents without their near duplicates: of each group the smallest id stays.

    All columns are kept. Rows repeating the surviving id are reduced to one; rows
    without an id cannot be told apart and stay. The ids to drop are joined by a merge,
    as the tables of ids before them.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, shingle_words), "simhash-groups")
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    rest = docs.join(dropped.hint("merge"), id_col, "left_anti").select(docs.columns)
    repeats = groups.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 AND doc_id IS NOT NULL")
    if repeats.isEmpty():
        return rest
    named = rest.filter(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return named.unionByName(rest.filter(F.col(id_col).isNull()))
