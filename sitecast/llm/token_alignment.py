"""How the tokens of two tokenizers line up: groups that cover the same bytes, and which tokens go together.

Both token sequences tile the same bytes. Tokens that overlap, directly or through others, form a
group. To label all groups at once, every token points to the farthest-right token that it overlaps;
pointers are then doubled, each taking over its target's target, until all lead to the last token of
their group.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.llm.byte_pieces import BYTE_LETTERS, PieceSplitter
from sitecast.llm.storage import stored

REMEMBERED = 300_000  # merged pieces that a task keeps
CHUNK_CHARS = 1_000_000  # characters worked on at a time, at least one text
FREQUENT = 1 << 18  # pairs whose counts every executor holds, 24 bytes each; all others are joined


class TokenizerPair:
    """A byte-level BPE tokenizer and a SentencePiece model, and the bytes that each of their ids stands for.

    Special tokens' strings in a text are plain text for both.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.first = PieceSplitter(byte_file)
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.merged: dict[str, list[int]] = {}
        byte_of = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
        tokens = map(self.first.tokenizer.id_to_token, range(self.first.tokenizer.get_vocab_size()))
        self.first_bytes = [bytes(map(byte_of.__getitem__, t)) for t in tokens]
        pieces = enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of every text, led by a space, in both tokenizers; none where their bytes do not give it back."""
        pairs = []
        for text, b in zip(texts, self.second.encode(texts, num_threads=1)):
            a, data = self._encode_first(" " + text), b" " + text.encode()
            same = text and data == b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b))
            pairs.append((a, b) if same else ([], []))
        return pairs

    def _encode_first(self, text: str) -> list[int]:
        pieces = self.first.split(text)
        if pieces is None:
            self.first.tokenizer.encode_special_tokens = True
            return self.first.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        for piece in set(pieces).difference(self.merged):
            self.merged[piece] = self.first.merge(piece)
        return list(chain.from_iterable(map(self.merged.__getitem__, pieces)))


@dataclass(frozen=True)
class Alignment:
    """Of two sequences of token ends over the same bytes. first_last, second_last: the last first-sequence
    token of each token's group. begin, end: for every token of the first, the range of overlapping ones of the second."""

    first_last: np.ndarray
    second_last: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def align(first_ends: np.ndarray, second_ends: np.ndarray) -> Alignment:
    """Groups and overlaps of two token sequences, given by where each token ends; both end at the same byte."""
    count = len(first_ends)
    starts = np.concatenate(([0], first_ends))[:count]
    begin = np.searchsorted(second_ends, starts, side="right")
    end = np.searchsorted(second_ends, first_ends, side="left") + 1
    # Tokens of the first sequence come first in `after`. Where both end at one byte, the first's is the farthest.
    reach = end - 1
    done = second_ends[reach] == first_ends if count else np.zeros(0, bool)
    after = np.concatenate((np.where(done, np.arange(count), count + reach), np.searchsorted(first_ends, second_ends, side="left")))
    while True:
        farther = after[after]
        if (farther == after).all():
            break
        after = farther
    return Alignment(after[:count], after[count:], begin, end)


PAIR = 1 << 32  # a pair of ids is written as one number: the first times this, plus the second


def _rows(texts: list[str], tokenizers: TokenizerPair, written: np.ndarray) -> list[pa.Array]:
    """Tokens of either kind, groups, links, digest and distinct pairs with their numbers of links, for every text.

    written: ids as text with a comma, bar or semicolon behind.
    """
    encoded = tokenizers.encode(texts)
    sizes = np.array([(len(a), len(b)) for a, b in encoded])
    first, second = (np.fromiter(chain.from_iterable(e[k] for e in encoded), np.int64, sizes[:, k].sum()) for k in (0, 1))
    widths = [np.array(list(map(len, table))) for table in (tokenizers.first_bytes, tokenizers.second_bytes)]
    found = align(np.cumsum(widths[0][first]), np.cumsum(widths[1][second]))

    # Groups in order, in each first the one and then the other tokenizer's tokens.
    group = np.concatenate((found.first_last, found.second_last))
    order = np.argsort(group, kind="stable")
    side = order >= len(first)
    last = np.append(group[order][1:] != group[order][:-1], True)[: len(order)]
    turn = np.append(side[1:] != side[:-1], True)[: len(order)] & ~last
    names = written[turn + 2 * last, np.concatenate((first, second))[order]].tolist()
    ends = np.cumsum(sizes.sum(axis=1))
    digests = [hashlib.sha256("".join(names[e - n : e])[:-1].encode()).hexdigest() if n else "" for e, n in zip(ends, sizes.sum(axis=1))]

    text = np.repeat(np.arange(len(texts)), sizes[:, 0])
    times = found.end - found.begin
    partner = np.repeat(found.begin - np.cumsum(times) + times, times) + np.arange(times.sum())
    pairs = np.repeat(first * PAIR, times) + second[partner]
    owner = np.repeat(text, times)
    by_pair = np.lexsort((pairs, owner))
    pairs, owner = pairs[by_pair], owner[by_pair]
    heads = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1]))[: len(pairs)])
    bounds = pa.array(np.searchsorted(owner[heads], np.arange(len(texts) + 1)), pa.int32())
    per_text = lambda owners: pa.array(np.bincount(owners, minlength=len(texts)), pa.int64())
    return [
        *(pa.array(n, pa.int64()) for n in sizes.T),
        per_text(text[found.first_last == np.arange(len(first))]),
        per_text(owner),
        pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(bounds, pa.array(pairs[heads])),
        pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(heads, len(pairs))))),
    ]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
NAMES = [c.split()[0] for c in ALIGNED.split(", ")]


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Line up every document's tokens in two tokenizers, and judge each link by how common it is in the corpus.

    docs: (doc_id, text). The files default to byte_bpe_50k.json (A) and piece_bpe_32k.model (B) in the
    folder that TOKENIZER_DIR names. A encodes the text led by a space, B adds that space itself. A link is
    a pair of overlapping tokens; its count is the number of documents that hold the pair of ids linked.
    Returns one row per row: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is the highest
    of their A id), count_sum (over the links) and groups_sha256, a digest of the groups written as
    a1,a2|b1;a3|b2.

    A text that is null or empty, or that a tokenizer does not give back byte by byte, has no tokens: all
    numbers are 0 and the digest is empty. Null ids stay null, repeated rows count as documents of
    their own, other columns are ignored.

    The counts of the FREQUENT most common pairs, which make up most links, are sent to all executors;
    the links of all other pairs meet their counts in a join.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_file or os.path.join(folder, "byte_bpe_50k.json"), piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    tokenizers = TokenizerPair(*files)
    size = max(len(tokenizers.first_bytes), len(tokenizers.second_bytes))
    written = np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizers, written))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        for batch in batches:
            ids, texts, held, start = batch["doc_id"], [], 0, 0
            for n, text in enumerate(batch["text"].to_pylist(), 1):
                texts.append(text)
                held += len(text)
                if held >= CHUNK_CHARS or n == len(batch):
                    yield pa.RecordBatch.from_arrays([ids.slice(start, len(texts)), *_rows(texts, *shared.value)], ["doc_id", *NAMES])
                    texts, held, start = [], 0, n

    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(aligned, f"doc_id {id_type}, {ALIGNED}").withColumn("row", F.monotonically_increasing_id())
    return _judged(stored(found, "aligned-tokens"))


def _judged(aligned: DataFrame) -> DataFrame:
    """Sum up the counts of every document's links."""
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times").withColumnRenamed("pairs", "pair")
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    token = F.shiftright("pair", PAIR.bit_length() - 1)
    highest = counts.groupBy(token.alias("token")).agg(F.max("documents").alias("highest"))
    judged = stored(
        counts.withColumn("token", token).join(highest, "token").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")),
        "judged-pairs",
    )
    frequent = F.broadcast(judged.orderBy(F.desc("documents"), "pair").limit(FREQUENT))
    met = links.join(frequent, "pair").unionByName(links.join(frequent.select("pair"), "pair", "left_anti").join(judged, "pair"))
    sums = met.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("documents") * F.col("times")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )
