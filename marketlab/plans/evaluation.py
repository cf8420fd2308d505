"""What the sentiment model is worth: scoring stage files, errors on unseen months, and a portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.operators import daily_returns as R
from marketlab.operators import model as M
from marketlab.operators import sentiment as S
from marketlab.plans import sentiment as jobs
from marketlab.session import fresh_path, work_dir
from marketlab.sources import stage_files
from marketlab.sources.posts import scan_posts
from marketlab.sources.text_files import load_model, read_return_file
from marketlab.tables import small


def score_stage_files(spark: SparkSession, mentions: str, returns: DataFrame, lexicon: DataFrame, model_dir: str, out: str | None = None) -> DataFrame:
    """Mentions in a tab-separated stage file, labelled with returns and scored with a saved model.

    ``mentions`` names files of date, stock id and text.  Each line takes the return (trade_date,
    stock_id, ret) of its day; lines without one are dropped and repeated lines kept.  Below ``out``
    are written: ``rejects`` (lines that are no mentions), ``reject_count``, ``labelled`` (date,
    stock id, return, text) and ``predictions`` (stock id, predicted return), all as text.
    """
    out = (out or fresh_path(spark, "stage-scores")).rstrip("/")
    weights = M.weights_array(load_model(spark, model_dir))
    stocks = len(weights) // 2
    read, rejected = stage_files.read_stage_text(spark, mentions, stage_files.MENTIONS, stocks, f"{out}/rejects")
    spark.range(1).select(F.lit(str(rejected)).alias("value")).write.mode("overwrite").text(f"{out}/reject_count")
    labels = small(returns.filter("ret IS NOT NULL").withColumnRenamed("trade_date", "post_date"))
    columns = stage_files.LABELLED.fieldNames()
    stage_files.write_stage_text(read.join(labels, ["post_date", "stock_id"]), columns, f"{out}/labelled")
    labelled, _ = stage_files.read_stage_text(spark, f"{out}/labelled", stage_files.LABELLED, stocks)
    # The lines bear no post id, so each gets a number to count its words by.
    numbered = labelled.withColumn("post_id", F.monotonically_increasing_id()).checkpoint()
    scored = jobs.with_predictions(numbered, lexicon, weights).select(*columns, "prediction").checkpoint()
    stage_files.write_stage_text(scored, ["stock_id", "prediction"], f"{out}/predictions")
    return scored


def monthly_errors(dated: DataFrame, width: int, weights_dir: str) -> DataFrame:
    """Error in each month of a model fitted on everything before it, next to that of predicting 0.

    ``dated`` has post_date, label and features.  Sums per month are formed in one read; the
    model of a month comes from those of all earlier months.  Its weights are written to
    ``weights_dir`` (month, feature_idx, weight).  The first month with instances has no model
    and no row: month, train_n, test_n, mse, base_mse.
    """
    spark = dated.sparkSession
    work_dir(spark)
    rows = dated.select(F.trunc("post_date", "month").alias("month"), "label", "features").checkpoint()
    past = M.before_each(M.grams(rows, width, "month"))
    fits = [(month, g.n, M.least_squares(g).tolist()) for month, g in past.items()]
    models = spark.createDataFrame(fits, "month date, train_n long, w array<double>")
    models.select("month", F.posexplode("w").alias("feature_idx", "weight")).write.mode("overwrite").parquet(weights_dir)
    guess = F.aggregate(F.zip_with("features", "w", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return (
        rows.join(small(models), "month")
        .groupBy("month")
        .agg(F.first("train_n").alias("train_n"), F.count("*").alias("test_n"), F.avg(F.pow(F.col("label") - guess, 2)).alias("mse"), F.avg(F.pow("label", F.lit(2))).alias("base_mse"))
    )


def walk_forward(spark: SparkSession, posts: str, returns: str, companies: DataFrame, lexicon: DataFrame, out: str | None = None) -> DataFrame:
    """Monthly errors of the sentiment model on posts it hasn't seen, from post files and a return file.

    ``posts`` is a folder of JSON lines, also compressed, and ``returns`` a wide CSV file.  Below
    ``out`` are written ``rejects`` and ``reject_count`` (unreadable post lines) and ``weights``.
    """
    out = (out or fresh_path(spark, "walk-forward")).rstrip("/")
    read, rejected = scan_posts(spark, posts, f"{out}/rejects")
    spark.range(1).select(F.lit(str(rejected)).alias("value")).write.mode("overwrite").text(f"{out}/reject_count")
    labels = R.unpivot_returns(read_return_file(spark, returns), companies)
    labelled = R.label_mentions(S.tag_companies(S.with_dates(S.english(read)), companies), labels)
    stocks = jobs.n_stocks(companies)
    dated = S.sentiment_features(S.sentiment_counts(labelled, lexicon), stocks, keep=("post_date",))
    return monthly_errors(dated, 2 * stocks, f"{out}/weights")


def trading_days(returns: DataFrame) -> DataFrame:
    """(post_date, trade_date): for each calendar day the next trading day, on which its posts count.

    Days before the first trading day have none; gaps such as weekends and holidays may have any length.
    """
    dates = returns.select("trade_date").distinct()
    # One row per trading day of the calendar.
    before = dates.withColumn("before", F.lag("trade_date").over(Window.orderBy("trade_date"))).filter("before IS NOT NULL")
    return before.select(F.explode(F.sequence("before", F.date_sub("trade_date", 1))).alias("post_date"), "trade_date")


def positions(counts: DataFrame, returns: DataFrame) -> DataFrame:
    """trade_date, stock_id, score, side, ret: companies with a return, held by their posts' tone.

    ``score`` is positive minus negative words in mentions (post_date, stock_id, n_pos, n_neg) since
    the trading day before; ``side`` is its sign.  A company without mentions has no row.
    """
    daily = counts.groupBy("post_date", "stock_id").agg(F.sum(F.col("n_pos") - F.col("n_neg")).alias("score"))
    scores = daily.join(small(trading_days(returns)), "post_date").groupBy("trade_date", "stock_id").agg(F.sum("score").alias("score"))
    return scores.join(small(returns.filter("ret IS NOT NULL")), ["trade_date", "stock_id"]).select("trade_date", "stock_id", "score", F.signum("score").cast("int").alias("side"), "ret")


def sentiment_portfolio_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Wealth from holding companies long or short by the tone of posts since the last trading day.

    The positions are written to ``out`` as a table.  Each trading day but the first has a row; on
    a day without positions the return is 0.
    """
    out = out or fresh_path(spark, "positions")
    returns = jobs.returns_long(spark, folder).checkpoint()
    counts = S.sentiment_counts(jobs.mentions(spark, folder), jobs.lexicon(spark, folder))
    positions(counts, returns).write.mode("overwrite").parquet(out)
    held = spark.read.parquet(out).filter("side <> 0").groupBy("trade_date")
    days = held.agg(F.count_if(F.col("side") > 0).alias("longs"), F.count_if(F.col("side") < 0).alias("shorts"), F.avg(F.col("side") * F.col("ret")).alias("ret"))
    every = trading_days(returns).select("trade_date").distinct().join(days, "trade_date", "left").fillna(0, ["longs", "shorts", "ret"])
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.withColumn("wealth", F.product(F.col("ret") + 1).over(so_far)).select("trade_date", "longs", "shorts", "ret", "wealth")
