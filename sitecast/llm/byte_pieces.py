"""Byte-level BPE, piece by piece.

Such a tokenizer first cuts a text into short pieces, mostly words, and then merges the bytes of each.
A piece has the same tokens wherever it stands, so they need to be found only once.
"""

from __future__ import annotations

import json

import regex
from tokenizers import Tokenizer

# The split rule of byte-level BPE tokenizers that follow the GPT-2 convention: words, numbers, English endings, other marks, spaces.
PIECES = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[sdmt]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# Vocabularies write every byte as a visible character: most as themselves, the others as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class PieceSplitter:
    """Cuts texts into pieces as `tokenizer` does, and merges single pieces."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer that leaves texts as they are")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in settings["added_tokens"]]
        self._settled: dict[str, bool] = {}

    def split(self, text: str) -> list[str] | None:
        """The pieces of a text; None if it holds a character that the tokenizer's version of Unicode sees differently."""
        return PIECES.findall(text) if all(map(self._agreed, set(text))) else None

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece."""
        return [t.id for t in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]

    def _agreed(self, character: str) -> bool:
        known = self._settled.get(character)
        if known is None:
            # A letter, digit, space and other character each cut this text in a way of their own.
            probe = f"a{character}{character}1 {character}b"
            own = [m.span() for m in PIECES.finditer(probe)]
            known = own == [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            self._settled[character] = known
        return known
