"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams by rank.  A document is ranked
the same way, and the language whose profile is least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from marketlab.llm.frames import add_columns
from marketlab.tables import table

UNKNOWN = "und"
# N-grams in a profile, and documents per language (in the mean) that profiles are learned from.
PROFILE_SIZE, TRAINING_DOCUMENTS = 300, 2000
# Letters counted at a time in a long text.
PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, packed 21 bits a character, with their counts.

    Letters are lower-cased and each run of other characters becomes one blank.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.where(letter, points, 32).astype(np.int64)
    points = np.concatenate([[32], points[letter | np.concatenate([[True], letter[:-1]])], [32]])
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    parts = []
    for start in range(0, len(points), PIECE):
        one = points[start : start + PIECE + 2]
        two = one[:-1] << 21 | one[1:]
        grams = np.concatenate([one[:PIECE][one[:PIECE] != 32], two[:PIECE], (two[:-1] << 21 | one[2:])[:PIECE]])
        parts.append(np.unique(grams, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def top_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in rank order, ties by n-gram."""
    if len(grams) > 4 * size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass
class Profiles:
    """Rank of each known n-gram in each language; ``size`` where a language lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a text, and one less its out-of-place distance as a share of the largest possible."""
        top = top_ngrams(*ngram_counts(text or ""), self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top).clip(max=len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], self.size)
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (self.size * len(top)))


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS) -> Profiles:
    """Profiles of the languages in ``docs`` from a repeatable sample of about ``documents`` texts each.

    Equal texts of a language count once, so a language with few texts is learned from all
    of them and copies don't weigh.  Rows without text or language are left out.  N-grams are counted by Spark; only
    the ``size`` most frequent of each language reach the calling process.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h")).dropna()
    sizes = {r[0]: r[1] for r in docs.select("lang", "h").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.empty(0, np.int64), np.empty((0, 0), np.int64), size)
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents / n))))
    chosen = docs.filter(F.pmod("h", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).dropDuplicates(["lang", "h"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, texts in b.groupby("lang")["text"]:
                parts = [ngram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                yield pd.DataFrame({"lang": name, "gram": grams, "n": np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    top: dict[str, list[int]] = {name: [] for name in sorted(sizes)}
    for row in best.orderBy("lang", "place").collect():
        top[row.lang].append(row.gram)
    grams = np.unique(np.concatenate([np.array(g, np.int64) for g in top.values()]))
    ranks = np.full((len(top), len(grams)), size, np.int64)
    for i, known in enumerate(top.values()):
        ranks[i, np.searchsorted(grams, known)] = np.arange(len(known))
    return Profiles(list(top) if len(grams) else [], grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter gets ``und`` and 0.  Ties go to the language
    that sorts first.  Columns with the added names are replaced.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return add_columns(docs, [text], fields, lambda: profiles.predict)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, judged by its text alone.

    Profiles come from documents with a known language outside the held-out quarter,
    so accuracy can be measured on the rest.
    """
    docs = table(spark, folder, "documents")
    profiles = learn_profiles(docs.filter(~held_out()))
    done = identify_languages(docs.select("doc_id", "text"), profiles)
    return done.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
