"""Sampled SentencePiece segmentations: the k most likely of all, after Gumbel noise, without repeats.

A text's segmentations form a lattice over the pieces of a vocabulary. Each has the product
of its pieces' probabilities. Adding Gumbel noise to every log probability and taking the k
largest is sampling k distinct segmentations without replacement. The noise need not be drawn
for each: the largest noisy value of a subtree of choices follows from the subtree's total
probability, so a best-first search opens only the subtrees that hold the next winner.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"  # stands for a space in pieces
CHUNK_CHARS = 100_000  # characters worked on at a time, at least one text
NOISE_SPAN = 41.0  # no two Gumbel draws made from 53 random bits are further apart


def _salt(n: int) -> np.uint64:
    """Far-apart offsets for the seeds of draw number n."""
    return np.uint64(n * 0x9E3779B97F4A7C15 % (1 << 64))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as a trie: `ascii` leads from (node, character) to a node, or to -1; for other characters the
    sorted `keys` lead to `nodes`. `piece` is the id that ends at a node, or -1. `score` is each id's log
    probability, `unknown` that of a byte; `texts` the bytes an id stands for, also one after the other in
    `letters`, from `offsets`."""

    ascii: np.ndarray
    keys: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    unknown: float
    first_byte: int
    texts: list[bytes]
    letters: np.ndarray
    offsets: np.ndarray
    longest: int

    def follow(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The node that each character leads to, or -1."""
        wide = np.flatnonzero(code > 127)
        found = self.ascii[(node << 7) | (code & 127)]
        if len(wide):
            key = (node[wide].astype(np.int64) << 21) | code[wide]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[wide] = np.where(self.keys[slot] == key, self.nodes[slot], -1)
        return found


def load_vocabulary(model_file: str, smoothing: float = 1.0) -> Vocabulary:
    """Read the pieces of a SentencePiece model with byte fallback.

    Pieces of a merge-based model carry their rank instead of a probability; a probability in
    proportion to 1 / (rank + 3) stands in. `smoothing` is the power it is raised to: lower values
    make the samples more diverse.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    rank = np.minimum(-np.array([model.get_score(i) for i in range(size)]), size)
    score = -smoothing * np.log(rank + 3)
    score -= np.log(np.exp(score).sum())
    steps: dict[tuple[int, int], int] = {}
    piece, texts, first_byte, longest = [-1], [], -1, 1
    for i in range(size):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            first_byte = i if first_byte < 0 else first_byte
            texts.append(bytes([int(text[3:5], 16)]))
            continue
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
            continue
        text = text.replace(SPACE, " ")
        texts.append(text.encode())
        longest, node = max(longest, len(text)), 0
        for c in text:
            if (node, ord(c)) not in steps:
                steps[node, ord(c)] = len(piece)
                piece.append(-1)
            node = steps[node, ord(c)]
        piece[node] = i
    if first_byte < 0:
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    edges = np.array([(n, c, to) for (n, c), to in steps.items()])
    narrow = edges[:, 1] < 128
    ascii_ = np.full(len(piece) << 7, -1, np.int32)
    ascii_[(edges[narrow, 0] << 7) | edges[narrow, 1]] = edges[narrow, 2]
    # The last key is one that no text has, so that there is always one to compare with.
    keys = np.append((edges[~narrow, 0] << 21) | edges[~narrow, 1], np.iinfo(np.int64).max)
    order = np.argsort(keys)
    return Vocabulary(
        ascii=ascii_,
        keys=keys[order],
        nodes=np.append(edges[~narrow, 2], -1)[order],
        piece=np.array(piece),
        score=score,
        unknown=float(score.min()) - 1,
        first_byte=first_byte,
        texts=texts,
        letters=np.frombuffer(b"".join(texts), np.uint8),
        offsets=np.cumsum([0, *map(len, texts)]),
        longest=longest,
    )


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a segmentation."""
    return _bytes(ids, vocabulary).decode("utf-8", "replace")[1:]


def _bytes(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    begin = vocabulary.offsets[ids]
    sizes = vocabulary.offsets[ids + 1] - begin
    ends = np.cumsum(sizes)
    return vocabulary.letters[np.repeat(begin - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


def _distinct_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Characters and sizes of all distinct words, and each text's words by number.

    A space precedes every text; a word is a run of spaces with what follows up to the next one.
    """
    codes = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    heads = np.cumsum([0, *[len(t) + 1 for t in texts]])
    begins = codes == 32
    begins[1:] &= codes[:-1] != 32
    begins[heads[:-1]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(starts, append=len(codes))
    factor = np.uint64(0x9E3779B97F4A7C15)
    while True:
        # Sums of characters, each mixed with its place in the word, tell words apart; should two agree, mix anew.
        place = (np.arange(len(codes)) - np.repeat(starts, sizes)).astype(np.uint64)
        mixed = ((place << np.uint64(32)) | codes) * factor
        mixed = (mixed ^ (mixed >> np.uint64(29))) * factor
        sums = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
        _, example, number = np.unique(sums, return_index=True, return_inverse=True)
        like = starts[example[number]]
        if (sizes[example[number]] == sizes).all() and (codes[np.repeat(like, sizes) + place.astype(np.int64)] == codes).all():
            break
        factor += np.uint64(2)
    kept = sizes[example]
    ends = np.cumsum(kept)
    letters = codes[np.repeat(starts[example] - ends + kept, kept) + np.arange(kept.sum())]
    return letters.astype(np.int64), kept, np.split(number, np.searchsorted(starts, heads[1:-1]))


class Lattice:
    """Segmentations of many words at once. A node is a character position; its options are the pieces
    that start there. Options of a node are adjacent: `first` is the first one, `share` their conditional
    probabilities given all ways to finish the word, `upto` the running total."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary):
        self.end = np.repeat(np.cumsum(sizes), sizes)
        self.start = np.cumsum(sizes) - sizes
        at, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        self.count = np.zeros(len(codes), np.int64)
        for length in range(1, vocabulary.longest + 1):
            node = vocabulary.follow(node, codes[at + length - 1])
            there = np.flatnonzero(node >= 0)
            at, node = at[there], node[there]
            ids = vocabulary.piece[node]
            ends = ids >= 0
            begin = at[ends]
            found.append((begin, np.full(len(begin), length), ids[ends], self.count[begin]))
            self.count[begin] += 1
            more = at + length < self.end[at]
            at, node = at[more], node[more]
            if not len(at):
                break
        known = np.zeros(len(codes), bool)
        known[found[0][0]] = True
        strange = np.flatnonzero(~known)  # written as bytes: one id if it is one byte, else minus the character for now
        code = codes[strange]
        as_bytes = np.where(code < 0x80, vocabulary.first_byte + code, -code - 1)
        found.append((strange, np.ones(len(strange), np.int64), as_bytes, self.count[strange]))
        self.count[strange] += 1
        begin, length, ids, nth = (np.concatenate(x) for x in zip(*found))
        width = 1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
        score = vocabulary.score[np.maximum(ids, 0)]
        score[len(score) - len(strange) :] = vocabulary.unknown * width

        # Positions nearest their word's end come first; each one's options lie side by side.
        left = self.end - np.arange(len(codes))
        by_left = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        heads = np.cumsum(self.count[by_left]) - self.count[by_left]
        self.first = np.empty(len(codes), np.int64)
        self.first[by_left] = heads
        order = np.empty(len(begin), np.int64)
        order[self.first[begin] + nth] = np.arange(len(begin))
        self.begin, self.length, self.ids, score = begin[order], length[order], ids[order], score[order]
        left = left[self.begin]
        rest = np.zeros(len(codes) + 1)  # log probability of all ways from a position to its word's end
        value = np.empty(len(order))
        after = self.begin + self.length
        inside = after < self.end[self.begin]
        levels = np.concatenate((np.flatnonzero(np.diff(left, prepend=-1)), [len(order)]))
        level_heads = np.searchsorted(heads, levels)
        for a, b, ha, hb in zip(levels[:-1], levels[1:], level_heads[:-1], level_heads[1:]):
            v = score[a:b] + np.where(inside[a:b], rest[after[a:b]], 0.0)
            own = heads[ha:hb] - a
            top = np.maximum.reduceat(v, own)
            sizes_ = np.diff(own, append=b - a)
            total = top + np.log(np.add.reduceat(np.exp(v - np.repeat(top, sizes_)), own))
            rest[self.begin[heads[ha:hb]]] = total
            value[a:b] = v - np.repeat(total, sizes_)
        self.log_share = np.minimum(value, 0.0)
        self.log_share[self.count[self.begin] == 1] = 0.0
        self.share = np.exp(self.log_share)
        with np.errstate(divide="ignore"):
            self.log_others = np.log(-np.expm1(self.log_share))
        running = np.cumsum(self.share)
        self.upto = running - (running - self.share)[self.first[self.begin]]
        self.upto[np.append(heads[1:], len(order)) - 1] = 2.0

    def draw(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each position to its word's end: options taken, and how many for each."""
        taken, active, step = [], np.arange(len(at)), 0
        counts = np.zeros(len(at), np.int64)
        at = at.copy()
        while len(active):
            u = _uniform(seeds[active] + _salt(step))
            option = self.first[at]
            late = np.flatnonzero(u >= self.upto[option])
            while len(late):
                option[late] += 1
                late = late[u[late] >= self.upto[option[late]]]
            taken.append((active, option))
            counts[active] += 1
            after = at + self.length[option]
            more = after < self.end[at]
            active, at, step = active[more], after[more], step + 1
        offsets = np.cumsum(counts) - counts
        options = np.empty(counts.sum(), np.int64)
        for step, (who, option) in enumerate(taken):
            options[offsets[who] + step] = option
        return options, counts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds alone."""
    return ((_mixed(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


@dataclass
class _Path:
    """A finished segmentation: its options and their words. `noisy` holds, for each decision in `forks`, the
    largest noisy value among the ways that differ first there; `closed` the options used up at decision
    `since`, where this way left an earlier one."""

    options: np.ndarray
    words: np.ndarray
    before: np.ndarray  # log probability of all decisions before each one
    forks: np.ndarray
    noisy: np.ndarray
    since: int
    value: float
    closed: set[int]

    def log_probability(self, lattice: Lattice) -> float:
        return float(self.before[-1] + lattice.log_share[self.options[-1]]) if len(self.options) else 0.0


def sample_segmentations(texts: list[str], seeds: np.ndarray, k: int, vocabulary: Vocabulary) -> list[list[tuple]]:
    """For every text up to k distinct segmentations as (ids, log probability, log inclusion probability),
    in the order of their noisy log probability.

    The inclusion probability is that of a noisy value above the threshold, the first value left
    out; probability / inclusion probability weighs a sample for unbiased sums.
    """
    letters, sizes, words_of = _distinct_words(texts)
    lattice = Lattice(letters, sizes, vocabulary)
    starts = [lattice.start[numbers] for numbers in words_of]
    paths: list[list[_Path]] = [[] for _ in texts]
    forks: list[tuple[int, _Path | None, int, int, float]] = [(i, None, -1, -1, 0.0) for i in range(len(texts))]
    for round_ in range(k):
        # Where each new path leaves its parent, and the positions it still has to be drawn from.
        open_, fresh, names = [], [], []
        for i, parent, fork, option, _ in forks:
            if parent is None:
                open_.append(starts[i])
                names.append(np.arange(len(starts[i])))
            else:
                word = parent.words[fork]
                after = lattice.begin[option] + lattice.length[option]
                rest = after < lattice.end[lattice.begin[option]]
                open_.append(np.concatenate(([after] if rest else [], starts[i][word + 1 :])).astype(np.int64))
                names.append(np.arange(word + (not rest), len(starts[i])))
            fresh.append(_mixed(seeds[i : i + 1] + np.uint64(round_ + 1)) + names[-1].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        options, counts = lattice.draw(np.concatenate(open_), np.concatenate(fresh))
        words = np.repeat(np.concatenate(names), counts)
        ends = np.cumsum(counts)[np.cumsum([len(x) for x in open_]) - 1]
        log_share = lattice.log_share[options]
        others = lattice.log_others[options]
        a = 0
        for (i, parent, fork, option, value), b in zip(forks, ends.tolist()):
            own, own_words, own_others = options[a:b], words[a:b], others[a:b]
            shares, closed = log_share[a:b], set()
            a = b
            if parent is None:
                value = float(-np.log(-np.log(_uniform(seeds[i : i + 1])))[0])
                before = np.cumsum(shares) - shares
            else:
                closed = {option, *(parent.closed if fork == parent.since else ()), int(parent.options[fork])}
                left = 1 - sum(lattice.share[o] for o in closed)
                left = left if len(closed) < lattice.count[lattice.begin[option]] and left > 0 else 0.0
                own = np.concatenate((parent.options[:fork], [option], own))
                own_words = np.concatenate((parent.words[: fork + 1], own_words))
                shares = np.concatenate(([lattice.log_share[option]], shares))
                before = np.concatenate((parent.before[:fork], parent.before[fork] + np.cumsum(shares) - shares))
                own_others = np.concatenate(([np.log(left) if left else -np.inf], own_others))
            since = max(fork, 0)
            at, noisy = _beside(before[since:] + own_others, value, _mixed(seeds[i : i + 1] ^ _salt(round_ + 1)), k)
            paths[i].append(_Path(own, own_words, before, since + at, noisy, since, value, closed))
        forks = []
        for i, found in enumerate(paths):
            if len(found) == round_ + 1:
                best = max(found, key=lambda p: p.noisy.max(initial=-np.inf))
                if best.noisy.max(initial=-np.inf) > -np.inf:
                    forks.append(_fork(i, best, lattice, seeds[i : i + 1] ^ np.uint64(round_ + 1), round_ + 1 < k))
        if not forks:
            break
    thresholds = {i: value for i, *_, value in forks}
    return [[_result(p, thresholds.get(i), lattice, vocabulary) for p in found] for i, found in enumerate(paths)]


def _beside(likely: np.ndarray, value: float, seed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest noisy value in each subtree beside a path, given that it lies below the path's own `value`.

    likely: log probability of each subtree. At most k of them are ever opened, best first, so one that
    the noise cannot lift above k others is left out. Returns the subtrees' places and values.
    """
    least = np.partition(likely, -k)[-k] - NOISE_SPAN if len(likely) > k else -np.inf
    at = np.flatnonzero(likely >= least)
    noise = np.log(-np.log(_uniform(seed + at.astype(np.uint64) * _salt(1))))
    return at, -np.logaddexp(-value, noise - likely[at])


def _fork(i: int, path: _Path, lattice: Lattice, seed: np.ndarray, take: bool) -> tuple[int, _Path, int, int, float]:
    """Open the best subtree beside a path: pick another option there in proportion to the rest."""
    place = int(path.noisy.argmax())
    value, fork = float(path.noisy[place]), int(path.forks[place])
    chosen = int(path.options[fork])
    if take:
        closed = {chosen, *(path.closed if fork == path.since else ())}
        first = int(lattice.first[lattice.begin[chosen]])
        options = [o for o in range(first, first + int(lattice.count[lattice.begin[chosen]])) if o not in closed]
        shares = np.cumsum(lattice.share[options])
        chosen = options[min(int(np.searchsorted(shares, _uniform(seed)[0] * shares[-1])), len(options) - 1)]
        path.noisy[place] = -np.inf
    return i, path, fork, chosen, value


def _result(path: _Path, threshold: float | None, lattice: Lattice, vocabulary: Vocabulary) -> tuple:
    ids = lattice.ids[path.options]
    if len(ids) and ids.min() < 0:
        pieces = []
        for x in ids.tolist():
            code = -x - 1
            raw = chr(code).encode("utf-8", "surrogatepass") if x < 0 else b""
            pieces += [vocabulary.first_byte + b for b in raw] if x < 0 else [x]
        ids = np.array(pieces)
    log_p = path.log_probability(lattice)
    if threshold is None:
        return ids, log_p, 0.0
    above = log_p - threshold
    return ids, log_p, above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 30)))))


OUTPUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("sample", pa.int32()),
        ("tokens", pa.list_(pa.int32())),
        ("n_tokens", pa.int32()),
        ("log_probability", pa.float64()),
        ("log_inclusion", pa.float64()),
        ("exact", pa.bool_()),
    ]
)


def encode_samples(
    docs: DataFrame, model_file: str | None = None, k: int = 2, smoothing: float = 1.0, seed: int = 1
) -> DataFrame:
    """k distinct sampled segmentations of every document's whole text.

    docs: (doc_id, text). model_file: a SentencePiece model with byte pieces, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Returns one row per document and
    sample: doc_id, sample (from 1), tokens, n_tokens, log_probability, log_inclusion and exact
    (decoding the tokens gives the text back). The draw depends on doc_id and `seed` alone, so
    repeated rows get equal samples; a null id counts as one id. A text with fewer than k
    segmentations has them all. Null and empty texts have one: the piece for the space that
    precedes every text. Other columns are ignored. A task holds the lattice of about a hundred
    thousand characters, or of one text if that is longer.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(file, smoothing))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seeds, texts, held = [], [], [], 0
            for row in zip(batch["doc_id"].to_pylist(), batch["seed"].to_pylist(), batch["text"].to_pylist()):
                ids.append(row[0])
                seeds.append(row[1])
                texts.append(row[2])
                held += len(row[2])
                if held >= CHUNK_CHARS:
                    yield _rows(ids, seeds, texts, k, shared.value)
                    ids, seeds, texts, held = [], [], [], 0
            if ids:
                yield _rows(ids, seeds, texts, k, shared.value)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("doc_id", F.lit(seed)).alias("seed"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    return rows.mapInArrow(
        encoded,
        "doc_id long, sample int, tokens array<int>, n_tokens int, log_probability double, log_inclusion double, exact boolean",
    )


def _rows(ids: list, seeds: list[int], texts: list[str], k: int, vocabulary: Vocabulary) -> pa.RecordBatch:
    found = sample_segmentations(texts, np.array(seeds, np.int64).view(np.uint64), k, vocabulary)
    flat = [(i, n + 1, s, t) for i, t, samples in zip(ids, texts, found) for n, s in enumerate(samples)]
    sizes = np.array([len(s[0]) for _, _, s, _ in flat])
    tokens = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
        pa.array(np.concatenate([s[0] for _, _, s, _ in flat]).astype(np.int32)),
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array([i for i, *_ in flat], pa.int64()),
            pa.array([n for _, n, *_ in flat], pa.int32()),
            tokens,
            pa.array(sizes, pa.int32()),
            pa.array([s[1] for _, _, s, _ in flat], pa.float64()),
            pa.array([s[2] for _, _, s, _ in flat], pa.float64()),
            pa.array([_bytes(s[0], vocabulary) == b" " + t.encode() for _, _, s, t in flat], pa.bool_()),
        ],
        schema=OUTPUT,
    )
