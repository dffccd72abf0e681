"""Token groups and links against a plain walk over the bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from sitecast.llm import token_alignment

# Includes strings of special tokens and, last, the mark that pieces hold for a space: texts with it do not come back as they were.
PARTS = [" the", " a", "b", "incident", "é", "中文", "😀", "\n", "\t", "  ", "<|endoftext|>", "<s>", "<0x41>", "ﬁ", "12", ".", "Ünïcode", "\x00", "▁"]


def _slow(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {chr(letter): byte for byte, letter in token_alignment.BYTE_LETTERS.items()}
    pieces, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        b = b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            pieces.append(None)
            continue
        spans = [(list(np.cumsum([0, *map(len, x)])), ids) for x, ids in ((a_bytes, a.ids), (b_bytes, b))]
        links = [(i, j) for i in range(len(a.ids)) for j in range(len(b)) if max(spans[0][0][i], spans[1][0][j]) < min(spans[0][0][i + 1], spans[1][0][j + 1])]
        shared = sorted(set(spans[0][0]) & set(spans[1][0]))
        groups = []
        for low, high in zip(shared, shared[1:]):
            groups.append("|".join(",".join(str(t) for at, t in zip(s, ids) if low <= at < high) for s, ids in spans))
        named = [(a.ids[i], b[j]) for i, j in links]
        counts.update(set(named))
        pieces.append((len(a.ids), len(b), len(groups), named, ";".join(groups)))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    for found in pieces:
        if found is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, n_groups, named, groups = found
            best = sum(counts[p] == highest[p[0]] for p in named)
            yield n_a, n_b, n_groups, len(named), best, sum(counts[p] for p in named), hashlib.sha256(groups.encode()).hexdigest()


def test_equals_a_walk_over_the_bytes(spark, monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS[: -1 if i % 5 else None], k=rng.randrange(1, 40))) for i in range(300)] + [None, "", " ", "x", "\x00", "word " * 300]
    texts += texts[:5]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    want = dict(enumerate(_slow(texts)))
    assert sum(w[0] > 0 for w in want.values()) > 200
    for frequent in (token_alignment.FREQUENT, 20):
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
        assert got == want
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_pointers_reach_the_end_of_long_groups():
    """Tokens of three bytes against tokens that start one byte later: a single group of thousands."""
    first = np.arange(3, 30_001, 3)
    second = np.append(np.arange(1, 29_999, 3), 30_000)
    found = token_alignment.align(first, second)
    assert set(found.first_last) == set(found.second_last) == {len(first) - 1}
