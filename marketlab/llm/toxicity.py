"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Documents are described by the beginnings of the words they contain, and by all short runs
of characters where words aren't set apart by spaces.  A linear model is fitted with the non-negative positive-unlabelled risk: unlabelled text
stands for the whole corpus, the share of toxic documents (the class prior) says how
much of its loss is due to toxic texts, and the corrected loss on clean text is kept
from falling below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from marketlab.llm.frames import add_columns, stored
from marketlab.llm.language import held_out
from marketlab.tables import table

# Bounds of the training sample, and of the vocabulary.
TOXIC_EXAMPLES, UNLABELLED_EXAMPLES, FEATURES = 5000, 20000, 2048
# A document with at least this score counts as toxic.
TOXIC_SCORE = 0.3
# Highest score of a text without any telling word: the share of toxic labels alone rejects nothing.
UNKNOWN_SCORE = 0.2
# Likelihood ratio below which a word beginning may be more frequent in toxic texts by chance.
CHANCE = 12.0
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 6)
# Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")
# Lengths of the runs taken from such scripts, whose words are short.
RUNS = (1, 2, 3)
# A longer run of other letters is taken for several words.
LONGEST_WORD = 24
# Word beginnings counted before a task hands its counts on.
COUNTED = 500_000


def _runs(letters: str, lengths: tuple[int, ...]) -> set[str]:
    """All runs of the given lengths in some letters."""
    return {letters[i : i + n] for n in lengths for i in range(len(letters) - n + 1)}


def stems(text: str | None) -> set[str]:
    """Beginnings of four and six letters of the words in a text; shorter words whole.

    Where words run together, a word can begin at any letter, so every run is taken.
    """
    text = (text or "").lower()
    found = set()
    if not text.isascii() and UNSPACED.search(text):
        for letters in set(UNSPACED.findall(text)):
            found |= _runs(letters, RUNS)
        text = UNSPACED.sub(" ", text)
    words = set(WORD.findall(text))
    found.update(w[:n] for w in words for n in STEMS)
    for w in words:
        if len(w) > LONGEST_WORD:
            found |= _runs(w, STEMS)
    return found


def _loss_slope(z: np.ndarray) -> np.ndarray:
    """Slope of the logistic loss log(1 + exp(-z))."""
    return -1 / (1 + np.exp(np.clip(z, -500, 500)))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the bias last) that minimise the non-negative positive-unlabelled risk.

    Each example is an array of feature numbers.  When the estimated loss on clean text
    falls below zero, a step goes against its slope instead, which undoes overfitting.
    """
    def packed(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return at, np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64), max(len(rows), 1)

    p, u = packed(positive), packed(unlabelled)
    w, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    w[-1] = np.log(prior / (1 - prior))

    def scores(x):
        return np.bincount(x[0], w[x[1]], x[2]) + w[-1]

    def slope(x, by_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(x[1], by_row[x[0]], features), by_row.sum()) / x[2]

    for step in range(1, steps + 1):
        fp, fu = scores(p), scores(u)
        clean = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        clean_slope = slope(u, -_loss_slope(-fu)) - prior * slope(p, -_loss_slope(-fp))
        g = -clean_slope if clean < 0 else prior * slope(p, _loss_slope(fp)) + clean_slope
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


@dataclass
class ToxicityModel:
    """Weight of each known word beginning, and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> tuple[float]:
        """Probability that a text is toxic; that of a text without known words if it is null or empty."""
        known = self.weights
        z = self.bias + sum(known[s] for s in sorted(stems(text) & known.keys()))
        return (float(1 / (1 + np.exp(-np.clip(z, -500, 500)))),)


def learn_toxicity(docs: DataFrame, labels: DataFrame, positives: int = TOXIC_EXAMPLES, unlabelled: int = UNLABELLED_EXAMPLES, features: int = FEATURES) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and the ``labels`` (doc_id, toxic) that may be learned from.

    At most ``positives`` toxic documents and ``unlabelled`` documents, chosen by a hash
    of their ids, are read for it.  Without any toxic example every score is 0.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
    share = known.agg(F.avg("toxic")).first()[0]
    if not share:
        return ToxicityModel({}, -500.0)
    prior = min(max(share, 1e-6), 0.5)

    def some(ids: DataFrame, n: int, toxic: int) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).select("doc_id", F.lit(toxic).alias("is_toxic"))

    # Both lists of ids are bounded above, so they can be sent to every executor.
    chosen = stored(some(known.filter("toxic = 1"), positives, 1).union(some(docs.filter("doc_id IS NOT NULL"), unlabelled, 0)))
    read = {r[0]: r[1] for r in chosen.groupBy("is_toxic").count().collect()}
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("is_toxic", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            both = [*(seen[0].keys() | seen[1].keys())]
            return pd.DataFrame({"stem": both, "u": [seen[0][s] for s in both], "p": [seen[1][s] for s in both]}).astype({"stem": "object", "u": "int64", "p": "int64"})

        seen = (Counter(), Counter())
        for b in batches:
            for toxic, text in zip(b["is_toxic"], b["text"]):
                seen[toxic].update(stems(text))
                if len(seen[0]) + len(seen[1]) > COUNTED:
                    yield counted()
                    seen = (Counter(), Counter())
        yield counted()

    counts = sample.mapInPandas(count, "stem string, u long, p long").groupBy("stem").agg(F.sum("u").alias("u"), F.sum("p").alias("p"))
    # Word beginnings that toxic examples hold more often than the corpus does, most telling first.
    expected = (F.col("u") + 1) * (read.get(1, 0) / read.get(0, 1))
    telling = 2 * (F.col("p") * F.log(F.col("p") / expected) - (F.col("p") - expected))
    chance = (F.col("p") <= expected) | (telling < CHANCE)
    top = [r.stem for r in counts.filter(~chance).orderBy(F.desc(telling), "stem").limit(features).collect()]
    number = {s: i for i, s in enumerate(top)}

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"is_toxic": b["is_toxic"], "ids": [sorted(number[s] for s in stems(t) & number.keys()) for t in b["text"]]})

    rows = sample.mapInPandas(numbers, "is_toxic int, ids array<int>").collect()
    split = [[np.array(r.ids, np.int64) for r in rows if r.is_toxic == k] for k in (0, 1)]
    w = fit_positive_unlabelled(split[1], split[0], len(top), prior)
    return ToxicityModel(dict(zip(top, w[:-1].tolist())), min(float(w[-1]), float(np.log(UNKNOWN_SCORE / (1 - UNKNOWN_SCORE)))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1; a column named ``score`` is replaced."""
    return add_columns(docs, [text], [StructField(score, DoubleType())], lambda: model.score)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = learn_toxicity(docs.filter(~held_out()), labels.filter(~held_out()))
    done = score_toxicity(docs.select("doc_id", "text"), model)
    return done.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic; all columns stay as they are."""
    model = learn_toxicity(docs.filter(~held_out()), labels.filter(~held_out()))
    return score_toxicity(docs, model, score="__toxicity").filter(F.col("__toxicity") < TOXIC_SCORE).drop("__toxicity")
