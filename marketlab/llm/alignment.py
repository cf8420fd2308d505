"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes.  Two pointers walk along them: each step
links the two tokens under the pointers and moves on the one that ends first, or both where
they end together, which is a cut.  The pointers of all texts of a block are one pair of
NumPy vectors, so every step serves all texts at once, and finished ones drop out.

How telling a link is depends on how many documents of the corpus hold the same pair.  Blocks
of documents therefore list their pairs once, the lists are added up, and each block gets back
the totals of its own pairs only.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.llm.frames import stored
from marketlab.session import fresh_path
from marketlab.tables import small, table

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens of the first tokenizer that are aligned together.
BLOCK_TOKENS = 1_000_000
# Tokens after which a long text is cut, at the next cut of both sides, into stretches that are walked side by side.
STRETCH = 256
RESULTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class TokenizerPair:
    """A byte-level vocabulary (a ``tiktoken`` rank file) and a ``sentencepiece`` model."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.pieces = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.a_sizes[i] = len(token)
        self.b_sizes = np.array([len(p) for p in self.pieces])
        # Ids as text with what follows them: within a group, behind its A ids, behind its B ids.
        n, m = len(self.a_sizes), len(pieces)
        self.shown = [b"%d%s" % (i, s) for k, s in ((n, b","), (n, b"|"), (m, b","), (m, b";")) for i in range(k)]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for each text behind a space; none for null, empty and texts that B changes."""
        found = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            a = []
            if text and b"".join(map(self.pieces.__getitem__, b)) == f" {text}".encode():
                a = self.a.encode_to_numpy(f" {text}")
            found.append((np.array(a, np.int64), np.array(b if len(a) else [], np.int64)))
        return found


def walk(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two tokenizations of the same bytes as token numbers (a, b), and whether both end there.

    ``a_ends`` and ``b_ends`` are the byte positions where tokens end.  The walk begins at the
    A tokens ``starts``, the first of which is 0; there a B token must begin, too.
    """
    a, stop = starts, np.append(starts[1:], len(a_ends))
    b = np.append(0, np.searchsorted(b_ends, a_ends[starts[1:] - 1]) + 1)
    links = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        left = a < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    return tuple(map(np.concatenate, zip(*links)))


def align(pair: TokenizerPair, encoded: list[tuple[np.ndarray, np.ndarray]], show: Callable[[bytes], str], stretch: int = STRETCH) -> dict:
    """Alignment of a block of texts: columns with a value per text, and its pairs of linked ids.

    ``pair`` lists the different pairs (A id x size of B + B id) and ``held`` the number of texts
    that hold each.  ``place`` and ``times`` say, text after text, which pairs it holds and how
    often; ``kinds`` is how many these are.
    """
    n_a, n_b = (np.array([len(x[k]) for x in encoded]) for k in (0, 1))
    size, docs = len(encoded), np.repeat(np.arange(len(encoded)), n_a)
    out = {"n_a": n_a, "n_b": n_b}
    if not n_a.any():
        none = np.zeros(size, np.int64)
        return out | dict.fromkeys(("n_groups", "n_links", "kinds"), none) | dict.fromkeys(("pair", "held", "place", "times"), none[:0]) | {"groups": [""] * size}
    a_ids, b_ids = (np.concatenate([x[k] for x in encoded]) for k in (0, 1))
    a_ends, b_ends = np.cumsum(pair.a_sizes[a_ids]), np.cumsum(pair.b_sizes[b_ids])
    every = np.arange(stretch, len(a_ids), stretch)
    shared = every[b_ends[np.searchsorted(b_ends, a_ends[every - 1])] == a_ends[every - 1]]
    starts = (np.cumsum(n_a) - n_a)[n_a > 0]
    a, b, cut = walk(a_ends, b_ends, np.unique(np.concatenate([starts, shared])))

    out |= {"n_groups": np.bincount(docs[a[cut]], minlength=size), "n_links": np.bincount(docs[a], minlength=size)}
    codes = len(pair.a_sizes) * len(pair.b_sizes)
    held, times = np.unique(docs[a] * codes + a_ids[a] * len(pair.b_sizes) + b_ids[b], return_counts=True)
    pairs, place, holders = np.unique(held % codes, return_inverse=True, return_counts=True)
    out |= {"kinds": np.bincount(held // codes, minlength=size), "pair": pairs, "held": holders, "place": place, "times": times}

    # Each group's A ids stand before its B ids, so a token moves back by the other side's tokens before it.
    a_last, b_last = np.sort(a[cut]), np.sort(b[cut])
    a_cut, b_cut = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_cut[a_last], b_cut[b_last] = 1, 1
    text = np.empty(len(a_ids) + len(b_ids), np.int64)
    text[np.arange(len(a_ids)) + np.append(0, b_last + 1)[np.cumsum(a_cut) - a_cut]] = a_ids + a_cut * len(pair.a_sizes)
    text[np.arange(len(b_ids)) + a_last[np.cumsum(b_cut) - b_cut] + 1] = b_ids + b_cut * len(pair.b_sizes) + 2 * len(pair.a_sizes)
    ends = np.cumsum(n_a + n_b)
    out["groups"] = [show(b"".join(map(pair.shown.__getitem__, text[e - n : e].tolist()))[:-1]) if n else "" for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
    return out


@functools.lru_cache(maxsize=1)
def _built(ranks: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, model)


def align_texts(
    docs: DataFrame, ranks: str | None = None, model: str | None = None, text: str = "text", doc_id: str = "doc_id", show: Callable[[bytes], str] = bytes.decode
) -> DataFrame:
    """How the tokens of two tokenizers line up in each text of ``docs``.

    ``ranks`` is a ``tiktoken`` rank file (A) and ``model`` a ``sentencepiece`` model (B), by default
    those of the folder that TOKENIZER_DIR names.  A reads the text behind a space, as B does by
    itself.  Returned per row: ``doc_id``, the numbers of tokens, of groups between places where both
    end a token, and of links (tokens that share bytes), and ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``, passed through ``show``.  ``n_best`` counts the links whose pair of ids
    occurs in as many documents as any pair of its A id, and ``count_sum`` adds up these document
    counts over all links.  Null and empty texts, and texts that B changes (it may normalise
    characters), have zeros and an empty string.  Repeated rows count and return one by one.
    """
    spark = docs.sparkSession
    files = []
    for path, name in ((ranks, "byte_bpe_50k.tiktoken"), (model, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    sent = spark.sparkContext.broadcast(tuple(files))
    id_type = docs.schema[doc_id].dataType.simpleString()
    per_text = ("n_a", "n_b", "n_groups", "n_links", "kinds")
    schema = f"doc_id array<{id_type}>, block long, {', '.join(f'{c} array<long>' for c in per_text)}, groups array<string>, pair array<long>, held array<long>, place binary, times binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _built(*sent.value), TaskContext.get().partitionId() << 32
        ids, encoded, tokens = [], [], 0

        def block() -> pa.RecordBatch:
            got = align(pair, encoded, show)
            lists = [pa.array([got[c]]) for c in (*per_text, "groups", "pair", "held")]
            packed = [pa.array([got[c].astype("<u4").tobytes()]) for c in ("place", "times")]
            names = ["doc_id", "block", *per_text, "groups", "pair", "held", "place", "times"]
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(kind)), pa.array([number]), *lists, *packed], names=names)

        for batch in batches:
            kind = batch.column(0).type
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                ids += part.column(0).to_pylist()
                encoded += (new := pair.encode(part.column(1).to_pylist()))
                tokens += sum(len(a) for a, _ in new)
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    ids, encoded, tokens, number = [], [], 0, number + 1
        if ids:
            yield block()

    # Written once, so that no text is encoded again for its totals.
    path = fresh_path(spark, "aligned")
    docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(blocks, schema).write.parquet(path)
    done = spark.read.parquet(path)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    totals = done.select(F.explode(F.arrays_zip("pair", "held")).alias("p")).groupBy("p.pair").agg(F.sum("p.held").alias("n"))
    # One A id has as many pairs as B has ids at most.
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    totals = stored(totals.select("pair", "n", (F.col("n") == most).alias("best")))
    own = done.select("block", F.posexplode("pair").alias("at", "pair")).join(small(totals), "pair")
    own = own.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("own"))
    joined = done.drop("pair", "held").join(own, "block", "left").select("*", "own.n", "own.best").drop("own", "block")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            value = lambda c: row.column(c)[0]
            kept = {c: value(c).values for c in ("doc_id", *per_text[:4], "groups")}
            ends = np.append(0, np.cumsum(value("kinds").values.to_numpy()))
            place, times = (np.frombuffer(value(c).as_py(), "<u4") for c in ("place", "times"))
            for c, name in (("best", "n_best"), ("n", "count_sum")):
                each = value(c).values.to_numpy(zero_copy_only=False).astype(np.int64)[place] * times if len(place) else times.astype(np.int64)
                kept[name] = pa.array(np.diff(np.append(0, np.cumsum(each))[ends]))
            names = ["doc_id", *(f.split()[0] for f in RESULTS.split(", "))]
            yield pa.RecordBatch.from_arrays([kept[c] for c in names], names=names)

    return joined.mapInArrow(sums, f"doc_id {id_type}, {RESULTS}")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment figures of every document, with a digest of its groups instead of the groups."""
    done = align_texts(table(spark, folder, "documents"), show=lambda groups: hashlib.sha256(groups).hexdigest())
    return done.withColumnRenamed("groups", "groups_sha256")
