"""Token ids by a byte-level BPE vocabulary that keeps case and spaces."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .word_ids import byte_letters

# how such a vocabulary cuts a text into parts that are encoded one by one
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s\s{999}")  # more than the fast encoder can take


class ByteEncoder:
    """Encodes texts with the tokenizer file ``path``, whose merges must have ascending ids.

    With ``plain``, names of special tokens in a text are text like any other.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        with open(path, encoding="utf-8") as file:
            added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        bytes_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes([bytes_of[c] for c in token]): i for token, i in self.tokenizer.get_vocab().items() if token not in added}
        self.special = [] if plain else list(added)
        self.fast = tiktoken.Encoding(path, pat_str=PARTS, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; none for null and empty texts."""
        text = text or ""
        if LONG_SPACE.search(text) or any(name in text for name in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


@functools.cache
def byte_encoder(path: str, plain: bool = False) -> ByteEncoder:
    """One encoder per Python worker, tokenizer file and treatment of special tokens."""
    return ByteEncoder(path, plain)
