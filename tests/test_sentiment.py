"""Tagging, dates, lexicon, word counts, features and the return model."""

import numpy as np
import pytest

from marketlab.operators import model as M
from marketlab.operators import sentiment as S
from marketlab.plans import sentiment as plans

# Made-up companies and lexicon for the small cases.
COMPANIES = [("google", 1, "GOOG"), ("intel", 4, "INTC")]
LEXICON = [("good", 1), ("gain", 1), ("loss", -1)]


def test_hand_worked_features(spark):
    posts = spark.createDataFrame(
        [(1, None, "Google reports good gain despite loss"), (2, None, "intel: good, gain"), (3, None, " google  good")],
        "post_id long, post_date date, text string",
    )
    companies = spark.createDataFrame(COMPANIES, "name string, stock_id int, symbol string")
    lex = spark.createDataFrame(LEXICON, "word string, polarity int")
    tagged = S.tag_companies(posts, companies)
    assert sorted(tagged.select("post_id", "stock_id").collect()) == [(1, 1), (3, 1)]
    counts = S.sentiment_counts(tagged.withColumn("ret", tagged.stock_id * 0.0 + 0.01), lex)
    feats = {r.post_id: r for r in S.sentiment_features(counts, 9).collect()}
    f = feats[1].features
    assert len(f) == 18 and f[2] == pytest.approx(2 / 7) and f[3] == pytest.approx(1 / 7)
    assert sum(f) == pytest.approx(3 / 7)
    # " google  good" has tokens '', 'google', '', 'good': four tokens, one positive.
    assert feats[3].features[2] == pytest.approx(1 / 5)
    first = S.tag_companies(posts, companies, first_token=True).select("post_id").collect()
    assert [r.post_id for r in first] == [1]


def test_post_dates(spark):
    rows = [
        (1, "Tue Feb 05 14:00:00 +0000 2013"),
        (2, "Wed Feb 05 23:30:00 -0200 2013"),  # weekday is not checked; next day in UTC
        (3, "Tue Feb 30 14:00:00 +0000 2013"),
        (4, "2013-02-20 06:41:29"),
        (5, ""),
        (6, None),
        (7, "Tue Feb 05 14:00"),
        (8, "Sun Jun 30 23:59:59 +0000 2013"),
    ]
    df = spark.createDataFrame(rows, "post_id long, created_at string")
    got = {r.post_id: r.post_date for r in S.with_dates(df).collect()}
    assert str(got[1]) == "2013-02-05" and str(got[2]) == "2013-02-06" and str(got[8]) == "2013-06-30"
    assert all(got[i] is None for i in (3, 4, 5, 6, 7))


def test_lexicon_rules(spark):
    master = spark.createDataFrame(
        [("GOOD", 1, "2009", "0"), ("Both", 2, "2009", "2009"), ("LATE ", 3, "0", "2009"), ("OLD", 4, "2011", "0"),
         ("dup", 5, "2009", "0"), ("DUP", 6, "0", "2009")],
        "word string, seq_num long, positive string, negative string",
    )
    got = {r.word: r.polarity for r in S.build_lexicon(master).collect()}
    assert got == {"good": 1, "both": 1, "late ": -1, "dup": -1}


def test_model_fits_match_numpy(spark, small_tables):
    inst = plans.instances(spark, small_tables).toPandas()
    X = np.array(inst.features.tolist())
    y = inst.label.to_numpy()
    w = np.linalg.lstsq(X, y, rcond=None)[0]
    got = plans.return_model_fit(spark, small_tables).toPandas().sort_values("feature_idx").weight.to_numpy()
    assert np.allclose(got, w, atol=1e-10)
    assert np.all(got[np.all(X == 0, axis=0)] == 0)
    g = np.zeros(X.shape[1])
    for t in range(1, 101):
        g = g - (0.1 / np.sqrt(t)) * X.T @ (X @ g - y) / len(y)
    sgd = plans.return_model_sgd(spark, small_tables).toPandas().sort_values("feature_idx").weight.to_numpy()
    assert np.allclose(sgd, g, atol=1e-15)


def test_empty_training_gives_zero_weights(spark):
    empty = spark.createDataFrame([], "label double, features array<double>")
    g = M.gram(empty, 4)
    assert list(M.least_squares(g)) == [0, 0, 0, 0] and list(M.gradient_steps(g)) == [0, 0, 0, 0]


def test_train_and_predict_jobs(spark, small_tables, tmp_path):
    weights = plans.sentiment_train_run(spark, small_tables, str(tmp_path / "train")).toPandas()
    fit = plans.return_model_fit(spark, small_tables).toPandas()
    assert np.allclose(weights.sort_values("feature_idx").weight, fit.sort_values("feature_idx").weight)
    # A second run resumes from the finished stages and gives the same weights.
    again = plans.sentiment_train_run(spark, small_tables, str(tmp_path / "train")).toPandas()
    assert np.allclose(again.sort_values("feature_idx").weight, weights.sort_values("feature_idx").weight)
    preds = plans.sentiment_predict_run(spark, small_tables, str(tmp_path / "train" / "model"), str(tmp_path / "pred"))
    assert preds.count() == plans.company_tags(spark, small_tables).count()


def test_top_words_rank_ties_by_word(spark):
    mentions = spark.createDataFrame(
        [(1, 0, "b a a c"), (2, 0, "b d")], "post_id long, stock_id int, text string"
    )
    lex = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 1)], "word string, polarity int")
    got = [(r["rank"], r.word, r.uses) for r in S.top_words(mentions, lex, k=3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
