"""Posts to company mentions, word counts against a lexicon, and per-mention features.

Tokens are the lower-cased text split on the single space character: tabs,
newlines and punctuation stay inside tokens (``keltrix,`` is not ``keltrix``),
and empty tokens from doubled, leading or trailing spaces still count towards
the token total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.tables import small

# The layout of a post's time stamp: weekday, month, day, clock, offset, year.
CREATED_AT_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
)
# The same layout without the weekday, which Spark does not parse.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
BASE_YEAR = "2009"


def tokens(text: Column) -> Column:
    """Lower-cased text split on single spaces, empty tokens kept."""
    return F.split(F.lower(text), " ", -1)


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id; repeated deliveries are identical rows."""
    return posts.dropDuplicates(["post_id"])


def post_copies(posts: DataFrame) -> DataFrame:
    """post_id, created_at, lang, text and the number of rows delivered with that id."""
    return posts.groupBy("post_id").agg(
        F.any_value("created_at").alias("created_at"),
        F.any_value("lang").alias("lang"),
        F.any_value("text").alias("text"),
        F.count(F.lit(1)).alias("copies"),
    )


def english(posts: DataFrame, code: str = "en") -> DataFrame:
    """Deduplicated posts whose language code contains ``code`` (case-sensitive): post_id, created_at, text."""
    # Copies of a post are equal rows, so whole rows can be compared, and only those kept.
    return posts.filter(F.col("lang").contains(code)).select("post_id", "created_at", "text").distinct()


def post_seconds(created_at: Column) -> Column:
    """Seconds since the epoch of ``EEE MMM dd HH:mm:ss Z yyyy``; null for any other layout or an impossible date."""
    instant = F.try_to_timestamp(F.right(created_at, F.length(created_at) - 4), F.lit(CREATED_AT_FORMAT))
    return F.when(created_at.rlike(CREATED_AT_PATTERN), F.unix_seconds(instant))


def post_date(created_at: Column) -> Column:
    """UTC date of a post's time stamp; null when ``post_seconds`` is."""
    return F.date_from_unix_date(F.floor(post_seconds(created_at) / F.lit(86_400)).cast("int"))


# One or more repost marks at the start of a text; possessive, so long runs take no stack.
REPOST_MARKS = r"^(?:RT @[^ :]++: )++"


def repost_cascades(posts: DataFrame) -> DataFrame:
    """One row per text that was reposted: who had it first, how often, how deep and for how long it spread.

    ``root_text`` is a text without its leading ``RT @name: `` marks and depth their number;
    each mark holds exactly one colon.  ``posts`` has one row per post_id.
    """
    root = F.regexp_replace("text", REPOST_MARKS, "")
    marks = F.substring(F.col("text"), F.lit(1), F.length("text") - F.length("root_text"))
    depth = F.length(marks) - F.length(F.replace(marks, F.lit(":"), F.lit("")))
    traced = posts.withColumn("root_text", root).select("root_text", "post_id", depth.alias("depth"), post_seconds(F.col("created_at")).alias("_s"))
    return (
        traced.groupBy("root_text")
        .agg(
            F.count_if(F.col("depth") == 0).alias("originals"),
            F.count_if(F.col("depth") > 0).alias("reposts"),
            F.max("depth").alias("max_depth"),
            F.min(F.when(F.col("depth") == 0, F.col("post_id"))).alias("first_post_id"),
            (F.max("_s") - F.min("_s")).alias("spread_seconds"),
        )
        .filter(F.col("reposts") > 0)
    )


def with_dates(posts: DataFrame) -> DataFrame:
    return posts.withColumn("post_date", post_date(F.col("created_at")))


def tag_companies(posts: DataFrame, companies: DataFrame, first_token: bool = False) -> DataFrame:
    """One row per post and company named by a whole token: post_id, post_date, stock_id, text.

    ``posts`` carries post_id, post_date and text.  With ``first_token`` only the
    text up to its first space counts.  Distinct tokens are exploded and joined
    to the broadcast company list, so a company named twice gives one row.
    """
    names = small(companies.select("name", "stock_id"))
    if first_token:
        cand = posts.withColumn("_tok", F.substring_index(F.lower("text"), " ", 1))
    else:
        cand = posts.withColumn("_tok", F.explode(F.array_distinct(tokens(F.col("text")))))
    return cand.join(names, F.col("_tok") == F.col("name")).select("post_id", "post_date", "stock_id", "text")


def build_lexicon(master: DataFrame, flag: str = BASE_YEAR) -> DataFrame:
    """word (lower-cased, untrimmed) and polarity: 1 when ``positive == flag``, else -1 when ``negative == flag``.

    A word flagged both ways is positive; when two entries give the same word the
    one with the larger seq_num wins.
    """
    pol = F.when(F.col("positive") == flag, F.lit(1)).when(F.col("negative") == flag, F.lit(-1))
    return (
        master.select(F.lower("word").alias("word"), "seq_num", pol.alias("polarity"))
        .filter(F.col("polarity").isNotNull())
        .groupBy("word")
        .agg(F.max_by("polarity", "seq_num").cast("int").alias("polarity"))
    )


def sentiment_counts(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mentions (one row per post_id and stock_id) with n_tokens, n_pos and n_neg of their text.

    The token total is computed in place.  Only tokens found in the broadcast
    lexicon leave the map side: they are grouped per mention (combined before
    the shuffle) and joined back, so text-bearing rows are shuffled once.
    """
    lex = small(lexicon.select("word", "polarity"))
    hits = (
        mentions.select("post_id", "stock_id", F.explode(tokens(F.col("text"))).alias("_tok"))
        .join(lex, F.col("_tok") == F.col("word"))
        .groupBy("post_id", "stock_id")
        .agg(
            F.count_if(F.col("polarity") == 1).alias("_pos"),
            F.count_if(F.col("polarity") == -1).alias("_neg"),
        )
    )
    return (
        mentions.withColumn("n_tokens", F.size(tokens(F.col("text"))).cast("long"))
        .join(hits, ["post_id", "stock_id"], "left")
        .withColumn("n_pos", F.coalesce("_pos", F.lit(0)).cast("long"))
        .withColumn("n_neg", F.coalesce("_neg", F.lit(0)).cast("long"))
        .drop("_pos", "_neg")
    )


def ratios(counts: DataFrame) -> DataFrame:
    """Add pos and neg: word counts over (1 + tokens)."""
    den = F.col("n_tokens") + 1
    return counts.withColumn("pos", F.col("n_pos") / den).withColumn("neg", F.col("n_neg") / den)


def feature_vector(stock_id: Column, pos: Column, neg: Column, n_stocks: int) -> Column:
    """``2 * n_stocks`` doubles: pos and neg in the stock's two slots, zeros elsewhere."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(2 * n_stocks - 1)),
        lambda i: F.when(i == 2 * stock_id, pos.cast("double"))
        .when(i == 2 * stock_id + 1, neg.cast("double"))
        .otherwise(F.lit(0.0)),
    )


def sentiment_features(counts: DataFrame, n_stocks: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """post_id, stock_id, label (the mention's return) and features, behind the columns ``keep``."""
    r = ratios(counts)
    return r.select(
        *keep,
        "post_id",
        "stock_id",
        F.col("ret").alias("label"),
        feature_vector(F.col("stock_id"), F.col("pos"), F.col("neg"), n_stocks).alias("features"),
    )


def daily_sentiment(counts: DataFrame) -> DataFrame:
    """Per post_date and stock_id: mentions and mean positive, negative and net ratios."""
    r = ratios(counts).filter(F.col("post_date").isNotNull())
    return (
        r.groupBy("post_date", "stock_id")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.avg("pos").alias("pos_ratio"),
            F.avg("neg").alias("neg_ratio"),
        )
        .withColumn("net", F.col("pos_ratio") - F.col("neg_ratio"))
    )


def sentiment_return_correlation(daily: DataFrame, returns: DataFrame, min_days: int = 3) -> DataFrame:
    """Per stock: joined days and the Pearson correlation of daily net sentiment with that day's return."""
    joined = daily.join(
        returns.withColumnRenamed("trade_date", "post_date"), ["post_date", "stock_id"]
    )
    stats = joined.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("net", "ret").alias("_c"),
        F.var_pop("net").alias("_vn"),
        F.var_pop("ret").alias("_vr"),
    )
    ok = (F.col("days") >= min_days) & (F.col("_vn") > 0) & (F.col("_vr") > 0)
    return stats.select("stock_id", "days", F.when(ok, F.col("_c")).alias("corr"))


def top_words(mentions: DataFrame, lexicon: DataFrame, k: int = 5) -> DataFrame:
    """Per stock and polarity, the ``k`` lexicon words used most in the mentions' texts.

    Counts every occurrence; ties go to the word first in code-point order.
    """
    lex = small(lexicon.select("word", "polarity"))
    uses = (
        mentions.select("stock_id", F.explode(tokens(F.col("text"))).alias("_tok"))
        .join(lex, F.col("_tok") == F.col("word"))
        .groupBy("stock_id", "polarity", "word")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    w = Window.partitionBy("stock_id", "polarity").orderBy(F.col("uses").desc(), F.col("word").asc())
    return (
        uses.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("stock_id", F.col("polarity").cast("int"), "rank", "word", "uses")
    )


# Check SQL (DuckDB) for the post and lexicon jobs.
POST_COPIES_SQL = """
SELECT post_id, any_value(created_at) AS created_at, any_value(lang) AS lang,
       any_value(text) AS text, count(*) AS copies
FROM posts GROUP BY post_id
"""

ENGLISH_POSTS_SQL = """
SELECT DISTINCT post_id, created_at, text FROM posts WHERE strpos(lang, 'en') > 0
"""

POST_DATE_SQL_EXPR = (
    "CASE WHEN regexp_matches(created_at, '" + CREATED_AT_PATTERN + "') THEN "
    "CAST(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS DATE) END"
)

POST_DATES_SQL = f"""
SELECT DISTINCT post_id, {POST_DATE_SQL_EXPR} AS post_date FROM posts
"""

LEXICON_SQL = """
SELECT lower(word) AS word, CAST(arg_max(pol, seq_num) AS INTEGER) AS polarity
FROM (SELECT word, seq_num,
             CASE WHEN positive = '2009' THEN 1 WHEN negative = '2009' THEN -1 END AS pol
      FROM master_words)
WHERE pol IS NOT NULL
GROUP BY lower(word)
"""

COMPANY_TAGS_SQL = f"""
WITH p AS (SELECT DISTINCT post_id, created_at, text FROM posts WHERE strpos(lang, 'en') > 0)
SELECT p.post_id, {POST_DATE_SQL_EXPR.replace('created_at', 'p.created_at')} AS post_date, c.stock_id, p.text
FROM p JOIN companies c ON list_contains(string_split(lower(p.text), ' '), c.name)
"""

MENTION_DAILY_COUNTS_SQL = f"""
SELECT post_date, stock_id, count(DISTINCT post_id) AS mentions FROM ({COMPANY_TAGS_SQL}) GROUP BY 1, 2
"""
