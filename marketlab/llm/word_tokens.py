"""Fast ids of a word-end BPE vocabulary, with merges done by a compiled library.

The library merges bytes by the rank of what they form.  A vocabulary whose words end in
a marked letter fits that scheme once each word carries the mark as one more byte: joining
the mark to the last letter comes before every other merge.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import numpy as np
import tiktoken

from marketlab.llm.bpe import Tokenizer

# Stands behind each word; texts that hold it themselves take the slower way.
MARK = "\x00"
# The vocabulary's split pattern for texts of the first 256 characters, for the faster engine.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
LATIN_WORD = re.compile(rf"[{LETTERS}]+|[{DIGITS}]|'(?:s|t|re|ve|m|ll|d)|[^{LETTERS}{DIGITS}\x09-\x0d\x20\x85\xa0]+")
# The others; some may be newer than the vocabulary, which then doesn't know them as letters or digits.
WIDER = re.compile(r"[^\x00-\xff]")


class WordEncoder:
    """Encodes texts as :class:`~marketlab.llm.bpe.Tokenizer` does for vocabularies with word ends."""

    def __init__(self, description: str):
        self.plain = plain = Tokenizer(description)
        by_letter = {c: b for b, c in enumerate(plain.letters)}
        spelled = lambda token: bytes(by_letter[c] for c in token.removesuffix(plain.end)) + MARK.encode() * token.endswith(plain.end)
        ids = {bytes([b]): i for b, i in enumerate(plain.byte_ids)}
        ids |= {bytes([b]) + MARK.encode(): i for b, i in enumerate(plain.last_ids)}
        # Merges are listed by rank; their tokens follow the single letters.
        ids |= {spelled(plain.pieces[i].decode()): i for i in plain.merged}
        self.ids = np.array(list(ids.values()), "<u4")
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks={t: r for r, t in enumerate(ids)}, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null."""
        if not text:
            return self.ids[:0]
        special, wide = self.plain.special, not text.isascii() and WIDER.search(text)
        if MARK in text or special and special.search(text) or wide and any(unicodedata.category(c) == "Cn" for c in {*WIDER.findall(text)}):
            return np.frombuffer(self.plain.encode(text), "<u4")
        if wide:
            words = self.plain.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        else:
            words = LATIN_WORD.findall(text.lower())
        return self.ids[self.merger.encode_to_numpy(MARK.join([*words, ""]))]


@functools.lru_cache(maxsize=1)
def word_encoder(description: str) -> WordEncoder:
    """The encoder of a vocabulary, built once per worker process."""
    return WordEncoder(description)
