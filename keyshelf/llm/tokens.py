"""Token ids of whole texts under a byte-level BPE vocabulary.

White space only ever joins the word behind it, so in a text without two white-space characters in a
row, every piece between single spaces has the same ids wherever it stands. Those ids are remembered;
other texts are encoded as a whole. A text that spells out one of the vocabulary's added tokens goes
through the vocabulary's own tokenizer, which gives that string its single id.
"""

from __future__ import annotations

import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

GAPS = re.compile(r"\s\s")
# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary by token bytes. It spells each unprintable byte as a character from 256 on."""
    hidden = [b for b in range(256) if b not in PRINTABLE]
    byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = tokenizer.get_vocab(with_added_tokens=True)
    return {bytes(byte_of[c] for c in word): rank for word, rank in words.items() if word not in special}


class TokenBytes(dict):
    """Maps a space-led piece to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, held: int = 200_000) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.added = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        self.tokenizer = tiktoken.Encoding(
            path, pat_str=SPLIT, mergeable_ranks=byte_ranks(self.exact), special_tokens={}
        )
        self.held = held

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.held:
            self.clear()
        found = self[piece] = self.whole(" " + piece)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, with one id for each added token that it spells out."""
        if any(token in text for token in self.added):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if not text or GAPS.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))
