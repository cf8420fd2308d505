"""Sentiment jobs over a folder holding posts, companies, return_matrix and master_words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab import schemas
from marketlab.operators import daily_returns as R
from marketlab.operators import model as M
from marketlab.operators import sentiment as S
from marketlab.session import fresh_path
from marketlab.sources.csv_files import path_exists
from marketlab.sources.text_files import load_model, save_model, write_lexicon
from marketlab.tables import read_declared, table


def load_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "posts", schemas.POSTS)


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, folder, "companies", schemas.COMPANIES)


def n_stocks(companies: DataFrame) -> int:
    """Feature slots come in pairs, one pair per stock id 0..max."""
    top = companies.agg(F.max("stock_id")).first()[0]
    return 0 if top is None else int(top) + 1


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_lexicon(read_declared(spark, folder, "master_words", schemas.MASTER_WORDS))


def returns_long(spark: SparkSession, folder: str) -> DataFrame:
    return R.unpivot_returns(table(spark, folder, "return_matrix"), load_companies(spark, folder))


def english_dated(spark: SparkSession, folder: str) -> DataFrame:
    return S.with_dates(S.english(load_posts(spark, folder)))


def mentions(spark: SparkSession, folder: str, first_token: bool = False) -> DataFrame:
    return S.tag_companies(english_dated(spark, folder), load_companies(spark, folder), first_token)


def labelled(spark: SparkSession, folder: str, horizon: int = 0) -> DataFrame:
    return R.label_mentions(mentions(spark, folder), returns_long(spark, folder), horizon)


def instances(spark: SparkSession, folder: str) -> DataFrame:
    counts = S.sentiment_counts(labelled(spark, folder), lexicon(spark, folder))
    return S.sentiment_features(counts, n_stocks(load_companies(spark, folder)))


# --- queries -----------------------------------------------------------------


def post_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post with the number of copies delivered."""
    return S.post_copies(load_posts(spark, folder))


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that were reposted, with how far and how fast they spread."""
    return S.repost_cascades(S.dedup_posts(load_posts(spark, folder)))


def post_language_filter(spark: SparkSession, folder: str) -> DataFrame:
    """English posts (language code containing 'en'): post_id, created_at, text."""
    return S.english(load_posts(spark, folder))


def post_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of each post, null when its time stamp cannot be read."""
    return S.with_dates(S.dedup_posts(load_posts(spark, folder))).select("post_id", "post_date")


def company_tags(spark: SparkSession, folder: str) -> DataFrame:
    """English posts tagged with every company named as a whole token."""
    return mentions(spark, folder)


def company_tags_first_token(spark: SparkSession, folder: str) -> DataFrame:
    """English posts tagged only by their first token."""
    return mentions(spark, folder, first_token=True)


def lexicon_build(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Word polarity lexicon from the master word list; written as a tab-separated file."""
    lex = lexicon(spark, folder).checkpoint()
    write_lexicon(lex, out_path or fresh_path(spark, "lexicon"))
    return lex


def returns_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """The wide return file as one row per date and tracked company."""
    return returns_long(spark, folder)


def mention_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions labelled with the company's return on the post's date."""
    return labelled(spark, folder)


def mention_returns_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions labelled with the company's next available return after the post's date."""
    return labelled(spark, folder, horizon=1)


def post_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token, positive and negative word counts of each labelled mention."""
    counts = S.sentiment_counts(labelled(spark, folder), lexicon(spark, folder))
    return counts.select("post_id", "stock_id", "n_tokens", "n_pos", "n_neg")


def sentiment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training instances: label and the stock's two word ratios in an 18-slot vector."""
    return instances(spark, folder)


def _gram(spark: SparkSession, folder: str) -> M.Gram:
    companies = load_companies(spark, folder)
    return M.gram(instances(spark, folder), 2 * n_stocks(companies))


def return_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares weights without intercept (minimum norm when not unique)."""
    return M.weights_frame(spark, M.least_squares(_gram(spark, folder)))


def return_model_sgd(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after 100 full-batch gradient steps of size 0.1 / sqrt(t)."""
    return M.weights_frame(spark, M.gradient_steps(_gram(spark, folder)))


def training_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of the least-squares model on its training instances."""
    inst = instances(spark, folder).checkpoint()
    companies = load_companies(spark, folder)
    w = M.least_squares(M.gram(inst, 2 * n_stocks(companies)))
    return M.mse(inst, list(w))


def return_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled mentions scored with the least-squares weights."""
    inst = instances(spark, folder).checkpoint()
    companies = load_companies(spark, folder)
    w = M.least_squares(M.gram(inst, 2 * n_stocks(companies)))
    return M.predict(inst, list(w)).select("post_id", "stock_id", "label", "prediction")


def mention_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct English posts naming each company per day (null dates form their own row)."""
    return mentions(spark, folder).groupBy("post_date", "stock_id").agg(
        F.count_distinct("post_id").alias("mentions")
    )


def company_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean positive, negative and net ratios of each company's English mentions."""
    counts = S.sentiment_counts(mentions(spark, folder), lexicon(spark, folder))
    return S.daily_sentiment(counts).select("post_date", "stock_id", "mentions", "pos_ratio", "neg_ratio", "net")


def sentiment_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, correlation of daily net sentiment with the same day's return."""
    daily = company_daily_sentiment(spark, folder)
    return S.sentiment_return_correlation(daily, returns_long(spark, folder))


def mention_distinct_posts_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posts of any language naming each company (HyperLogLog++ sketch)."""
    posts = load_posts(spark, folder).withColumn("post_date", F.lit(None).cast("date"))
    tagged = S.tag_companies(posts, load_companies(spark, folder))
    return tagged.groupBy("stock_id").agg(F.approx_count_distinct("post_id", rsd).alias("posts_est"))


def company_top_sentiment_words(spark: SparkSession, folder: str) -> DataFrame:
    """The five most used lexicon words per company and polarity in its English mentions."""
    return S.top_words(mentions(spark, folder), lexicon(spark, folder))


# --- whole jobs ----------------------------------------------------------------


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """A stage table: read when a finished copy exists, else built, written and read back.

    A stage counts as finished once its ``_SUCCESS`` marker is written, so a
    restarted job resumes after the last completed stage.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def input_digest(spark: SparkSession, folder: str) -> str:
    """A digest of the rows that training reads; it changes with any of them, not with their order."""
    total = 0
    for name in ("posts", "companies", "return_matrix", "master_words"):
        rows = table(spark, folder, name)
        count, marks = rows.agg(F.count("*"), F.sum(F.xxhash64(F.lit(name), *(F.col(f"`{c}`") for c in rows.columns)).cast("decimal(38,0)"))).first()
        total += count + int(marks or 0)
    return f"{total % (1 << 64):016x}"


def sentiment_train_run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Posts to saved model weights, writing every stage under ``work``.

    Stage tables lie in a folder named by a digest of the inputs: a restarted run
    goes on from its last complete stage, and a run over new tables starts afresh.
    Stages: lexicon (also as a tab-separated file), mentions, labelled mentions,
    instances, then the model.  Each stage reads the previous stage's table.
    """
    work = work or fresh_path(spark, "sentiment-train")
    model_dir, work = f"{work}/model", f"{work}/inputs-{input_digest(spark, folder)}"
    companies = load_companies(spark, folder)
    lex = _stage(spark, f"{work}/lexicon", lambda: lexicon(spark, folder))
    if not path_exists(spark, f"{work}/lexicon_tsv/_SUCCESS"):
        write_lexicon(lex, f"{work}/lexicon_tsv")
    ment = _stage(
        spark,
        f"{work}/mentions",
        lambda: S.tag_companies(S.with_dates(S.english(load_posts(spark, folder))), companies),
    )
    lab = _stage(spark, f"{work}/labelled", lambda: R.label_mentions(ment, returns_long(spark, folder)))
    width = n_stocks(companies)
    inst = _stage(spark, f"{work}/instances", lambda: S.sentiment_features(S.sentiment_counts(lab, lex), width))
    weights = M.weights_frame(spark, M.least_squares(M.gram(inst, 2 * width)))
    save_model(weights, model_dir)
    return load_model(spark, model_dir)


def with_predictions(mentions_df: DataFrame, lex: DataFrame, weights: list[float]) -> DataFrame:
    """Mentions with prediction = w[2s] * pos + w[2s + 1] * neg and the word counts behind it."""
    r = S.ratios(S.sentiment_counts(mentions_df, lex))
    w = F.array(*[F.lit(float(v)) for v in weights])
    s = F.col("stock_id")
    pred = F.element_at(w, 2 * s + 1) * F.col("pos") + F.element_at(w, 2 * s + 2) * F.col("neg")
    return r.withColumn("prediction", pred)


def predict_mentions(mentions_df: DataFrame, lex: DataFrame, weights: list[float]) -> DataFrame:
    """post_id, stock_id and prediction of each mention."""
    return with_predictions(mentions_df, lex, weights).select("post_id", "stock_id", "prediction")


def sentiment_predict_run(
    spark: SparkSession, folder: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """English mentions scored with a saved model; predictions written as a table.

    Without ``model_dir`` the training job runs first and its model is used.
    """
    if model_dir is None:
        work = fresh_path(spark, "sentiment-train")
        sentiment_train_run(spark, folder, work)
        model_dir = f"{work}/model"
    weights = M.weights_array(load_model(spark, model_dir))
    preds = predict_mentions(mentions(spark, folder), lexicon(spark, folder), weights)
    out_dir = out_dir or fresh_path(spark, "predictions")
    preds.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- round trips of the jobs' own files ---------------------------------------


def lexicon_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon written as a tab-separated file by the lexicon job, read back as a typed table."""
    from marketlab.sources.text_files import read_lexicon

    path = fresh_path(spark, "lexicon")
    lexicon_build(spark, folder, path)
    return read_lexicon(spark, path)


def labeled_points_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Training instances written as space-separated lines and read back: label and features."""
    from marketlab.sources.text_files import read_labeled_points, write_labeled_points

    path = fresh_path(spark, "instances")
    write_labeled_points(instances(spark, folder), path)
    return read_labeled_points(spark, path)


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares weights saved to a fresh folder (twice, the second replacing the first) and restored."""
    path = fresh_path(spark, "model")
    weights = return_model_fit(spark, folder)
    save_model(weights, path)
    save_model(weights, path)
    return load_model(spark, path)
