"""Token counts of whole texts without encoding most of their words.

Many of the pieces that a byte-level BPE tokenizer cuts a text into are entries of its vocabulary that
come out of the merges as one token. Which entries do is proved once, before any text is read; such
pieces then count as one, and only the rest are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import filterfalse

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.llm.byte_pieces import PIECES, PieceSplitter

# No piece spans such a place.
BORDER = regex.compile(r"(?<=[!-~])(?= )")
BLOCK_CHARS = 1_000_000
REMEMBERED = 500_000  # merged pieces and their counts that a task keeps; none longer than PIECE_CHARS
PIECE_CHARS = 64


class TokenCounter:
    """Counts tokens as the tokenizer of a file gives them. whole: pieces proved to be one token."""

    def __init__(self, tokenizer_file: str):
        self.splitter = PieceSplitter(tokenizer_file)
        tokenizer = self.splitter.tokenizer
        entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=True)
        self.whole = frozenset(e for e in entries if e and PIECES.fullmatch(e) and len(self.splitter.merge(e)) == 1)
        self.merged: dict[str, int] = {}

    def count(self, text: str, block_chars: int = BLOCK_CHARS) -> int:
        """Tokens of a text, worked through in blocks."""
        return sum(self._count(block) for block in blocks(text, block_chars))

    def _count(self, text: str) -> int:
        pieces = None if any(mark in text for mark in self.splitter.special) else self.splitter.split(text)
        if pieces is None:
            return len(self.splitter.tokenizer.encode(text, add_special_tokens=False))
        rest = list(filterfalse(self.whole.__contains__, pieces))
        new = set(rest).difference(self.merged)
        self.merged.update((piece, len(self.splitter.merge(piece))) for piece in new)
        tokens = len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest))
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        for piece in new:
            if len(piece) > PIECE_CHARS:
                self.merged.pop(piece, None)
        return tokens


def blocks(text: str, size: int) -> Iterator[str]:
    """The text in blocks of about `size` characters, cut only where no piece is; longer where there is no such place."""
    start = 0
    while len(text) - start > size:
        border = BORDER.search(text, start + size)
        if border is None:
            break
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Number of tokens of every document's whole text, special tokens at its ends not included.

    docs: (doc_id, text). tokenizer_file: by default byte_bpe_50k.json in the folder that TOKENIZER_DIR
    names. Returns one row per row: doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit
    (more than `limit` tokens). The string of a special token inside a text counts as that token.
    A null text counts as empty and has no tokens; a null id stays null; repeated rows are each
    counted; other columns are ignored. Tasks hold about a million characters of a text at a time.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(file))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = shared.value
        for batch in batches:
            tokens = pa.array([counter.count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
