"""Token ids of whole texts, encoded word by word with a memory of words seen.

Made for byte-level BPE tokenizer files that put texts in lower case and never
join characters across white space, or letters with what is no letter.  Such a
tokenizer gives a text the ids of its words one after another, and running
text repeats its words.  Plain Latin words go straight to the BPE model;
everything else takes the tokenizer's whole path.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

MOST_WORDS = 500_000  # remembered per Python worker
LONGEST_WORD = 64  # longer ones are encoded each time
PLAIN = re.compile(r"[a-zß-öø-ÿ]+")
MARKED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#%&*$]*)")
# Texts without these keep their ids if put in lower case here and if marks are set apart from words.
# The tokenizer takes underscores and the separators 1C to 1F for marks.
UNUSUAL = re.compile(r"[^\x00-\xff]|(?:[^\w\s]|[_\x1c-\x1f]){2}")


def default_tokenizer() -> str:
    """The word-based BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with the tokenizer file ``path`` into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _new(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and len(word) <= LONGEST_WORD:
            shown = word if word.isascii() else "".join([self.letters[b] for b in word.encode()])
            found = np.array([t.id for t in self.tokenize(shown)], "<u4").tobytes()
        elif (parts := MARKED.fullmatch(word)) and parts[0] != parts[1].lower():
            found = b"".join([self.known.get(w) or self._new(w) for w in (parts[1].lower(), parts[2]) if w])
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self.known) >= MOST_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null and empty texts."""
        text = (text or "").replace("\n", " ")
        if not UNUSUAL.search(text):
            text = f"{text.lower()} ".replace(", ", " , ").replace(". ", " . ")
        known, new = self.known.get, self._new
        return b"".join([known(w) or new(w) for w in text.split(" ") if w])


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer file."""
    return WordEncoder(path)
