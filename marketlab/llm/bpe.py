"""Byte-pair encoding of whole texts in constant memory, and the way back.

Words are encoded by a streaming transducer.  Appending text can only change the
tokens near the end of what has been read, and :func:`sufficient_lookahead` works
out from the merge list how far back such a change can reach.  Tokens that end
further back than that are final, so a word of any length needs a buffer of fixed
size.  Decoding feeds token bytes through an incremental byte-to-text machine.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from marketlab.llm.frames import add_columns
from marketlab.tables import table

# Unicode white space.
SPACE = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters that str.split() takes for white space besides those.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
# Words kept with their tokens in each worker; longer chunks are never kept.
CACHED_WORDS, CACHED_LENGTH = 300_000, 48
# Characters read beyond the lookahead before the next tokens are emitted.
STRIDE = 512
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The visible letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], end: str = "") -> int:
    """Letters from the end of a text beyond which appended text changes no token.

    Compare the merges made in a text and in its continuation.  Their common part
    shrinks only when a merge ``(a, b)`` crosses its right edge; the edge then moves
    left by ``a``.  The next such merge has a later rank, and its right half starts
    with that ``a``.  The longest chain of merges of this kind bounds the change.
    """
    size = lambda token: len(token.removesuffix(end)) if end else len(token)
    lefts: dict[str, set[str]] = {}
    for a, b in merges:
        lefts.setdefault(a + b, set()).add(a)
    reach: dict[str, int] = {}

    def behind(token: str) -> int:
        return max([reach.get(token, 0), *(behind(a) for a in lefts.get(token, ()))])

    for a, b in merges:
        reach[a] = max(reach.get(a, 0), size(a) + behind(b))
    return max([1, *reach.values()])


class Tokenizer:
    """Encoder and decoder for a ``tokenizers`` JSON description of a BPE vocabulary.

    Two kinds are understood: lower-cased words whose last letter carries an end
    mark, and byte-level BPE over text with its white space.
    """

    def __init__(self, description: str):
        d = json.loads(description)
        vocab, merges = d["model"]["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in d["model"]["merges"]]
        self.end = d["model"].get("end_of_word_suffix") or ""
        self.letters = byte_letters()
        self.byte_ids = [vocab[c] for c in self.letters]
        self.last_ids = [vocab[c + self.end] for c in self.letters]
        self.shift = max(vocab.values()).bit_length()
        self.rank = {vocab[a] << self.shift | vocab[b]: r for r, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        # A letter behind the held ones also takes away the end mark that the last of them would get.
        self.lookahead = sufficient_lookahead(merges, self.end) + bool(self.end)
        specials = {t["content"]: t["id"] for t in d.get("added_tokens", ())}
        self.specials = {s: array("I", [i]).tobytes() for s, i in specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        if self.end:
            self.chunk = regex.compile(f"[^{SPACE}]+")
            self.word = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
        else:
            self.chunk = self.word = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
        self.cache: dict[str, bytes] = {}
        # What each token adds to a decoded text, and what stands between two tokens.
        by_letter = {c: b for b, c in enumerate(self.letters)}
        byte_level = (d.get("decoder") or {}).get("type") == "ByteLevel"
        self.between = b"" if byte_level else b" "
        self.pieces = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for token, i in vocab.items():
            plain = byte_level and token not in specials
            self.pieces[i] = bytes(by_letter[c] for c in token) if plain else token.encode()
        for token, i in specials.items():
            self.pieces[i] = token.encode()

    def _merge(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, lowest rank first and leftmost among equals."""
        rank, shift = self.rank, self.shift
        ranks = [rank.get(a << shift | b, NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get(ids[i - 1] << shift | ids[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank.get(ids[i] << shift | ids[i + 1], NEVER)
        return ids

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Token ids of one word, given as a stream of bytes, each emitted once it is stable."""
        held: list[int] = []
        for b in data:
            held.append(b)
            if len(held) > self.lookahead + STRIDE:
                done = 0
                for token in self._merge([self.byte_ids[x] for x in held]):
                    size = self._width(token)
                    if done + size > len(held) - self.lookahead:
                        break
                    done += size
                    yield token
                held = held[done:]
        if held:
            yield from self._merge([*(self.byte_ids[x] for x in held[:-1]), self.last_ids[held[-1]]])

    def _width(self, token: int) -> int:
        """Bytes that a token without end mark stands for."""
        return len(self.pieces[token]) if not self.between else len(self.pieces[token].decode())

    def _encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a stretch of text that no token crosses."""
        if self.special and self.special.search(chunk):
            return b"".join(self.specials.get(p) or self._encode_plain(p) for p in self.special.split(chunk) if p)
        return self._encode_plain(chunk)

    def _encode_plain(self, chunk: str) -> bytes:
        if not self.end:
            return self._encode_word(chunk)
        # Letter by letter, a capital sigma has one lower-case form.
        folded = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        if folded.isalpha() and folded.isascii():
            return self._encode_word(folded) if folded == chunk else self._remembered(folded, self._encode_word)
        # Characters newer than the vocabulary count as symbols.
        shape = folded if folded.isascii() else "".join("\u00a7" if unicodedata.category(c) == "Cn" else c for c in folded)
        words = [folded[m.start() : m.end()] for m in self.word.finditer(shape)]
        if words == [chunk]:
            return self._encode_word(chunk)
        return b"".join([self._remembered(w, self._encode_word) for w in words])

    def _encode_word(self, word: str) -> bytes:
        """Packed ids of one word as the vocabulary's split pattern cuts it."""
        data = word.encode("utf-8", "replace")
        if len(data) > STRIDE:
            return array("I", self.stream(data)).tobytes()
        ids = [self.byte_ids[x] for x in data]
        ids[-1] = self.last_ids[data[-1]]
        return array("I", self._merge(ids)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as packed little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if not self.end and self.special:  # white space belongs to tokens, so special strings are cut out first
            return b"".join(self.specials.get(p) or self._join(p) for p in self.special.split(text) if p)
        return self._join(text)

    def _join(self, text: str) -> bytes:
        plain = self.end and not any(c in text for c in SEPARATORS)
        chunks = text.split() if plain else self.chunk.findall(text)
        out = list(map(self.cache.get, chunks))
        if None in out:
            out = [self._remembered(c, self._encode_chunk) if ids is None else ids for ids, c in zip(out, chunks)]
        return b"".join(out)

    def _remembered(self, key: str, make) -> bytes:
        """``make(key)``, kept for the next time if ``key`` is short."""
        ids = self.cache.get(key)
        if ids is None:
            ids = make(key)
            if len(key) <= CACHED_LENGTH:
                if len(self.cache) >= CACHED_WORDS:
                    self.cache.clear()
                self.cache[key] = ids
        return ids

    def decode_stream(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids that arrive in parts; a character is emitted once its last byte is there."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        pieces, first = self.pieces, True
        for part in parts:
            ids = np.frombuffer(part, "<u4").tolist()
            if ids:
                data = self.between.join([pieces[i] for i in ids])
                yield machine.decode(data if first else self.between + data)
                first = False
        yield machine.decode(b"", True)

    def decode(self, ids: bytes | None, step: int = 1 << 18) -> str:
        """Text of packed ids, special tokens included; empty for null."""
        ids = ids or b""
        return "".join(self.decode_stream(ids[i : i + step] for i in range(0, len(ids), step)))


def _shared(spark: SparkSession, path: str | None):
    """A function that gives the tokenizer in ``path`` on any executor, built once per worker.

    The file (a few MB) is read where the job starts and broadcast, so executors
    need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        sent = spark.sparkContext.broadcast(f.read())

    return lambda: _built(sent.value)


@functools.lru_cache(maxsize=1)
def _built(description: str) -> Tokenizer:
    return Tokenizer(description)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Null and empty
    texts get an empty value; repeated rows stay; a column named ``ids`` is replaced.
    """
    get = _shared(docs.sparkSession, tokenizer)
    return add_columns(docs, [text], [StructField(ids, BinaryType())], lambda: lambda t, e=get(): (e.encode(t),))


def decode_texts(docs: DataFrame, tokenizer: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that packed token ids stand for; null ids give an empty text."""
    get = _shared(docs.sparkSession, tokenizer)
    return add_columns(docs, [ids], [StructField(text, StringType())], lambda: lambda t, e=get(): (e.decode(t),))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them.

    Comparing digests between two runs, or with another encoder, shows every
    document whose tokens differ without moving the tokens.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    done = decode_texts(encode_texts(docs).select("doc_id", "token_ids"))
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
