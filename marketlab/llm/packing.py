"""Packing token sequences of documents into as few training sequences as possible.

Only the number of pieces of each length matters for how they fit together, so the plan is
made from one count per length.  Combinations of one, two or three lengths that exactly fill
what a started sequence leaves free are used up in bulk; what finds no exact partner goes
where it leaves the smallest gap.  The plan names, for each length, which pieces (by number)
go where, and every task places its own pieces from it.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from marketlab.llm.frames import add_columns
from marketlab.llm.word_tokens import word_encoder
from marketlab.session import fresh_path
from marketlab.tables import small, table

SEQUENCE_TOKENS = 4096
# Stands behind the tokens of every document.
END_ID = 1


class LengthIndex:
    """How many pieces of each length are left, and in how many ways two lengths make each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = np.zeros(len(counts), np.int64)
        self.pairs = np.zeros(len(counts), np.int64)
        for length in np.flatnonzero(counts):
            self.add(int(length), int(counts[length]))

    def _sums(self, length: int, by: int) -> None:
        """Count the sums of ``length`` with every other length that is left."""
        others = np.flatnonzero(self.counts[: len(self.pairs) - length] > 0)
        self.pairs[length + others[others != length]] += by

    def add(self, length: int, n: int) -> None:
        """Change the number of pieces of ``length`` by ``n``."""
        before, after = self.counts[length], self.counts[length] + n
        if (before > 0) != (after > 0):
            self._sums(length, 1 if after > 0 else -1)
        if (before > 1) != (after > 1) and 2 * length < len(self.pairs):
            self.pairs[2 * length] += 1 if after > 1 else -1
        self.counts[length] = after

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to ``gap``, the longest first."""
        if self.counts[gap]:
            return (gap,)
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, ...] | None:
        if not self.pairs[gap]:
            return None
        longer = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (self.counts[longer] > 0) & (self.counts[gap - longer] > (longer * 2 == gap))
        return (int(longer[fits.argmax()]), gap - int(longer[fits.argmax()])) if fits.any() else None

    def _triple(self, gap: int) -> tuple[int, ...] | None:
        first = np.arange(gap - 2, (gap - 1) // 3, -1)
        for a in first[(self.counts[first] > 0) & (self.pairs[gap - first] > 0)]:
            self.add(int(a), -1)
            rest = self._pair(gap - int(a))
            self.add(int(a), 1)
            if rest:
                return (int(a), *rest)
        return None


def fill_exactly(counts: np.ndarray) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Sequences without a gap as (lengths, how often), and the counts of the pieces left over.

    Each sequence starts with the longest piece left.  While no exact filling is found, the
    longest piece that fits joins it.
    """
    capacity = len(counts) - 1
    index, plan, left = LengthIndex(counts), [], np.zeros(len(counts), np.int64)
    while (present := np.flatnonzero(index.counts)).size:
        top = int(present[-1])
        taken, gap = [], capacity
        while gap:
            start = int(np.flatnonzero(index.counts[: gap + 1] > 0)[-1]) if (index.counts[: gap + 1] > 0).any() else 0
            found = index.exact(gap) if taken else None
            if not found and not start:
                break
            for length in found or (start,):
                index.add(length, -1)
                taken.append(length)
                gap -= length
        for length in taken:
            index.add(length, 1)
        if gap:
            left[top] += index.counts[top]
            index.add(top, -int(index.counts[top]))
            continue
        need = Counter(taken)
        times = min(int(index.counts[length]) // n for length, n in need.items())
        for length, n in need.items():
            index.add(length, -n * times)
        plan.append((tuple(taken), times))
    return plan, left


def fit_best(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for pieces without exact partners: the longest first, each where it leaves the smallest gap."""
    capacity = len(counts) - 1
    started: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []

    def put(gap: int, lengths: tuple[int, ...], times: int) -> None:
        if gap not in started:
            gaps.insert(bisect_left(gaps, gap), gap)
        started.setdefault(gap, []).append((lengths, times))

    for length in map(int, np.flatnonzero(counts)[::-1]):
        n = int(counts[length])
        while n:
            at = bisect_left(gaps, length)
            gap, lengths, times = capacity, (), n
            if at < len(gaps):
                gap = gaps[at]
                lengths, times = started[gap].pop()
                if not started[gap]:
                    del started[gap], gaps[at]
            each = min(gap // length, n)
            used = min(times, n // each)
            if lengths and times > used:
                put(gap, lengths, times - used)
            put(gap - each * length, (*lengths, *[length] * each), used)
            n -= each * used
    return [p for rows in started.values() for p in rows]


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first, sequence, offset).

    ``counts[n]`` is the number of pieces of length n, and the last length is the capacity.  The
    pieces of a length are numbered from 0; from number ``first`` up to the next row's, they go to
    sequences ``sequence``, ``sequence`` + 1 and so on, each at ``offset``.  The size of the plan
    depends on the capacity and not on the number of pieces.
    """
    exact, left = fill_exactly(counts)
    used, rows, sequence = [0] * len(counts), [], 0
    for lengths, times in [*exact, *fit_best(left)]:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Sequences hold at most ``capacity`` tokens and have no gaps before their end; sequence ids
    are 0, 1 and so on.  Pieces without a length between 1 and ``capacity`` take no part and get
    nulls.  Repeated rows are packed one by one.  Columns with the added names are replaced.
    """
    spark = pieces.sparkSession
    kept = [f for f in pieces.schema.fields if f.name.lower() not in ("sequence_id", "offset")]
    place = pieces.schema.fieldNames().index(length)
    source = pieces.select(F.coalesce(F.col(f"`{length}`").cast("long"), F.lit(0)).alias("__length"), *(F.col(f"`{f.name}`") for f in kept))
    numbered = StructType([StructField("__task", LongType()), StructField("__nth", LongType()), StructField("__length", LongType()), *kept])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the task."""
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            sizes = np.where((sizes > 0) & (sizes <= capacity), sizes, 0)
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=capacity + 1)
            task = np.full(len(sizes), TaskContext.get().partitionId(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(nth), pa.array(sizes), *batch.columns[1:]], names=numbered.names)

    # Written once: the numbers must stay as they are when a task is repeated later.
    path = fresh_path(spark, "pieces")
    source.mapInArrow(number, numbered).write.parquet(path)
    rows = spark.read.parquet(path)
    runs = rows.groupBy("__length", "__task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in runs.filter("__length > 0").groupBy("__length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[r[0]] = r.n
    plan = spark.sparkContext.broadcast(packing_plan(counts))
    before = F.sum("n").over(Window.partitionBy("__length").orderBy("__task")) - F.col("n")
    starts = runs.select("__length", "__task", before.alias("__first"))
    joined = rows.join(small(starts), ["__length", "__task"])
    ready = joined.select((F.col("__first") + F.col("__nth")).alias("__nth"), "__length", *(F.col(f"`{f.name}`") for f in kept))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, offsets = plan.value.T
        key = lengths << 48 | firsts
        for batch in batches:
            nth, size = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            none = size == 0
            slot = np.maximum(np.searchsorted(key, size << 48 | nth, "right") - 1, 0)
            pick = lambda column, more: pa.array(column[slot] + more if len(column) else np.zeros(len(slot), np.int64), mask=none)
            made = [pick(sequences, nth - firsts[slot] if len(firsts) else 0), pick(offsets, 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *made], names=[*(f.name for f in kept), "sequence_id", "offset"])

    return ready.mapInArrow(put, StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def cut_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", most: int = SEQUENCE_TOKENS, end: int = END_ID) -> DataFrame:
    """The tokens of ``docs`` in pieces of at most ``most``, one row each; the text itself is left out.

    A document's tokens are followed by ``end``, so null and empty texts make one piece of one
    token.  Added columns: ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.
    ``tokenizer`` is a ``tokenizers`` JSON file with word ends, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        description = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encoder, last = word_encoder(description.value), np.array([end], "<u4")

        def pieces(value: str | None) -> tuple[list[bytes]]:
            ids = np.concatenate([encoder.encode(value), last]).astype("<u4").tobytes()
            return ([ids[i : i + 4 * most] for i in range(0, len(ids), 4 * most)],)

        return pieces

    added = ("piece", "start", "length", "token_ids")
    rows = add_columns(docs, [text], [StructField("__pieces", ArrayType(BinaryType()))], make, drop=(text, *added))
    cut = rows.select("*", F.posexplode("__pieces").alias("piece", "token_ids")).drop("__pieces")
    size = F.octet_length("token_ids") / 4
    return cut.withColumns({"start": F.col("piece").cast("long") * most, "length": size.cast("long")})


def pack_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of ``docs``: their token pieces with a ``sequence_id`` and ``offset`` each."""
    return pack_pieces(cut_texts(docs, tokenizer, text, capacity), "length", capacity)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its tokens instead of the tokens."""
    pieces = cut_texts(table(spark, folder, "documents").select("doc_id", "text"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack_pieces(narrow).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
