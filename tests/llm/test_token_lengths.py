"""Token counts against the tokenizer itself."""

import os
import random

from tokenizers import Tokenizer

from sitecast.llm import token_lengths

# Contractions, spaces of all kinds, a special token's string, characters that only some versions of Unicode know.
PARTS = ["'s", "'", "don't", " ", "  ", "\n", "a", "é", "1", "½", "!", "<|endoftext|>", "՘", "ß", "中", "　", "\x1f", "\x85", "\xa0", "😀", "\U000323b0", " the", " zyxw"]


def test_counts_equal_the_tokenizers(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(3000)]
    texts += [None, "", "a b " * 300_000, "x" * 5000, texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_lengths.count_tokens(docs).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (tokens, len((text or "").encode()), tokens > 1024), text
    assert got[None].n_tokens == 2
    assert token_lengths.count_tokens(docs.limit(0)).count() == 0


def test_blocks_do_not_change_counts():
    counter = token_lengths.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(PARTS, k=40))
        assert counter.count(text, 5) == counter.count(text)
