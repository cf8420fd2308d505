"""Similarity join of texts by the Jaccard index of their word n-grams.

Texts that share a bucket of MinHash values are candidates.  A pair's MinHash values are
compared a few at a time, and it is dropped as soon as the posterior probability that its
similarity reaches the threshold is negligible.  The pairs that remain link texts into
groups, and within each group similarities are computed exactly.  Results are one row per
document, never one per pair, so thousands of near copies stay cheap to report.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from marketlab.llm.components import component_roots, connected_components
from marketlab.llm.frames import add_columns, broadcast_if_small, stored
from marketlab.tables import table

NGRAM, THRESHOLD = 5, 0.8
# A pair at the threshold misses all bands with probability (1 - 0.8^4)^20, below 0.00003.
BANDS, ROWS = 20, 4
# MinHash values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
# Texts in a bucket that are compared pair by pair; larger buckets go to the exact stage whole.
PAIRED = 64
# Texts, and characters, in a block of the exact stage.
BLOCK, BLOCK_CHARACTERS = 600, 8_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """Whether each code point is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def ngram_hashes(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words in a text, case and punctuation aside.

    A text with fewer words is one run; a text without words has none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _word_characters()[points]
    start = inside & ~np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(start[inside])
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = points[inside].astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    words = mixed(np.add.reduceat(mixed(letters + place.astype(np.uint64) * MIX), starts))
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = runs * MIX + words[i : i + len(runs)]
    return np.unique(mixed(runs))


@lru_cache(maxsize=4)
def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(1).integers(0, 1 << 32, (2, count), np.uint32) | np.array([[1], [0]], np.uint32)


def min_hashes(hashes: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """The smallest of ``hashes`` under each of ``count`` random orders."""
    factor, shift = _factors(count)
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(count, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        least = np.minimum(least, (short[i : i + 4096, None] * factor + shift).min(axis=0))
    return least


def sketch(text: str | None, n: int = NGRAM) -> tuple[bytes | None, list[int] | None]:
    """One byte of each MinHash value of a text, and its bucket in each band; nulls without words."""
    hashes = ngram_hashes(text, n)
    if not len(hashes):
        return None, None
    least = min_hashes(hashes)
    bands = least.reshape(BANDS, ROWS).astype(np.uint64)
    bucket = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        bucket = mixed(bucket * MIX + column)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes(), bucket.view(np.int64).tolist()


@lru_cache(maxsize=64)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matches among ``compared`` MinHash values below which a pair is hopeless.

    With a uniform prior, the probability that the similarity reaches ``threshold`` after m
    matches is that of at most m successes in ``compared`` + 1 trials at that rate.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def promising_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """Numbers of the pairs (a, b) of rows of ``values`` that survive the stepwise comparison."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i in range(0, values.shape[1], STEP):
        part = values[:, i : i + STEP]
        matches = matches + (part[a[left]] == part[b[left]]).sum(axis=1)
        keep = matches >= least_matches(min(i + STEP, values.shape[1]), threshold, tolerance)
        left, matches = left[keep], matches[keep]
    return left


def link_buckets(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links (a, b) between the texts of each bucket that may be similar; ``rows`` are whole sorted buckets."""
    copy, bucket = rows["copy"].to_numpy(), rows["bucket"].to_numpy()
    values = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    start = np.searchsorted(bucket, bucket)
    before = np.arange(len(rows)) - start
    a = np.repeat(np.arange(len(rows)), before)
    b = np.repeat(start, before) + np.arange(len(a)) - np.repeat(np.cumsum(before) - before, before)
    left = promising_pairs(values, a, b, threshold)
    root = component_roots(len(rows), a[left], b[left])
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"a": copy[linked], "b": copy[root[linked]]})


def similar_pairs(sets: list[np.ndarray], threshold: float, split: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b), a < b, of sets of hashes whose Jaccard index reaches ``threshold``.

    With ``split`` only pairs of a set before it and one from it on are looked at.
    Intersections are counted for all pairs at once, by products of incidence matrices.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # a hash in one set only is in no intersection
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    cut = len(sets) if split is None else split
    common = np.zeros((cut, len(sets) - (split or 0)), np.float32)
    width = max(256, 4_000_000 // len(sets))
    for first in range(0, int(shared.sum()), width):
        at = slice(*np.searchsorted(column, (first, first + width)))
        hits = np.zeros((len(sets), width), np.float32)
        hits[owner[at], column[at] - first] = 1
        common += hits[:cut] @ hits[split or 0 :].T
    union = sizes[:cut, None] + sizes[None, split or 0 :] - common
    a, b = np.nonzero(common >= threshold * union - 1e-6)
    b = b + (split or 0)
    return a[a < b], b[a < b]


def link_tile(rows: pd.DataFrame, threshold: float, n: int) -> pd.DataFrame:
    """Exact links of the texts in a tile: to how many documents, and the smallest text linked to it.

    A tile holds whole families, or one or two blocks of a large family.  With two blocks
    only pairs across them count.
    """
    out = [pd.DataFrame({"copy": [], "root": [], "links": []}).astype("int64")]
    for _, part in rows.groupby("family"):
        part = part.sort_values(["block", "copy"])
        cross = int((part["block"] == part["block"].iloc[0]).sum()) if part["i"].iloc[0] < part["j"].iloc[0] else None
        if cross == len(part):
            continue
        a, b = similar_pairs([ngram_hashes(t, n) for t in part["text"]], threshold, cross)
        copies, copy = part["copies"].to_numpy(), part["copy"].to_numpy()
        links = np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
        found = pd.DataFrame({"copy": copy, "root": copy[component_roots(len(part), a, b)], "links": links.astype(np.int64)})
        out.append(found[links > 0])
    return pd.concat(out)


def candidate_families(texts: DataFrame, threshold: float) -> DataFrame:
    """(copy, family) of texts that may be similar to another, grouped by promising links."""
    rows = texts.select("copy", F.explode("buckets").alias("bucket"))
    full = rows.groupBy("bucket").agg(F.min("copy").alias("first"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(rows.join(full, "bucket"))
    whole = shared.filter(F.col("n") > PAIRED).select(F.col("copy").alias("a"), F.col("first").alias("b"))

    def pairs(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            done = int(np.searchsorted(rest["bucket"].to_numpy(), rest["bucket"].iloc[-1])) if len(rest) else 0
            if done:
                yield link_buckets(rest.iloc[:done], threshold)
                rest = rest.iloc[done:]
        if rest is not None and len(rest):
            yield link_buckets(rest, threshold)

    paired = shared.filter(F.col("n") <= PAIRED).select("copy", "bucket").join(texts.select("copy", "sketch"), "copy")
    near = paired.repartition("bucket").sortWithinPartitions("bucket", "copy").mapInPandas(pairs, "a long, b long")
    return connected_components(whole.union(near)).select(F.col("node").alias("copy"), F.col("root").alias("family"))


def similarity_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """Per document: doc_id, the class of texts it belongs to, and its number of links.

    Two documents are linked if the Jaccard index of their ``n``-word runs reaches
    ``threshold``; case and punctuation don't count.  A class is what links connect, named
    by its smallest doc_id.  ``copy`` is the same for equal texts.  Texts without any word
    have no links and are classes of their own, as are all others without a similar text.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    fields = [StructField("sketch", BinaryType()), StructField("buckets", ArrayType(LongType()))]
    sketched = stored(add_columns(source.withColumn("size", F.length("text")), ["text"], fields, lambda: lambda t: sketch(t, n), drop=("text",)))
    texts = stored(
        sketched.filter("buckets IS NOT NULL").groupBy("copy").agg(F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets"))
    )
    members = texts.select("copy", "copies", "size").join(candidate_families(texts, threshold), "copy")
    families = members.groupBy("family").agg(F.count("*").alias("texts"), F.sum("size").alias("size"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK), F.ceil(F.col("size") / BLOCK_CHARACTERS)).cast("int")
    members = stored(members.drop("size").join(families.select("family", blocks.alias("blocks")), "family"))
    bins = max(1, members.filter("blocks = 1").count() // BLOCK)

    # One text for each member, however many copies there are.
    chosen = source.select("copy", "text").join(broadcast_if_small(members, 1_000_000), "copy")
    chosen = chosen.groupBy("copy", "copies", "family", "blocks").agg(F.first("text").alias("text"))
    block = F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int")
    chosen = chosen.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    home = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family"))
    tiles = chosen.select("copy", "copies", "family", "text", "block", home.alias("home"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found = stored(tiles.groupBy("home", "i", "j").applyInPandas(lambda rows: link_tile(rows, threshold, n), "copy long, root long, links long"))
    links = found.groupBy("copy").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("copy").alias("a"), F.col("root").alias("b")))
    linked = links.join(linked.withColumnRenamed("node", "copy"), "copy", "left")
    copies = texts.select("copy", "copies").filter("copies > 1").join(linked, "copy", "full")
    known = stored(copies.select("copy", F.coalesce("root", "copy").alias("root"), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links")))

    placed = sketched.select("doc_id", "copy", F.when(F.col("buckets").isNotNull(), F.col("copy")).alias("node"))
    placed = placed.join(broadcast_if_small(known.withColumnRenamed("copy", "node"), 1_000_000), "node", "left").drop("node")
    names = placed.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("name"))
    named = placed.join(broadcast_if_small(stored(names), 1_000_000), "root", "left")
    return named.select("doc_id", F.coalesce("name", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copy")


def keep_one_per_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document left of each class of similar texts, that with the smallest id.

    Of rows that repeat both id and text one stays.  Rows without id stay.
    """
    judged = stored(similarity_classes(docs, text, doc_id))
    surplus = judged.filter("doc_id <> class_id").select(F.col("doc_id").alias("__id"), F.col("copy").alias("__copy")).distinct()
    again = judged.filter("doc_id = class_id").groupBy(F.col("doc_id").alias("__id"), F.col("copy").alias("__copy")).count().filter("count > 1").drop("count")
    same = (F.col(doc_id) == F.col("__id")) & F.xxhash64(text).eqNullSafe(F.col("__copy"))
    kept = docs.join(broadcast_if_small(stored(surplus), 1_000_000), same, "left_anti")
    again = stored(again)
    if again.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(again, 1_000_000), same, "left_semi").dropDuplicates([doc_id, text])
    return kept.join(broadcast_if_small(again, 1_000_000), same, "left_anti").unionByName(once)


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, at five-word runs and a similarity of 0.8."""
    return similarity_classes(table(spark, folder, "documents")).select("doc_id", "class_id", "links")
