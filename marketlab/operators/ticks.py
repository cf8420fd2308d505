"""Raw tick lines to typed ticks, a signal/noise verdict per line, and time-scaled returns.

Scrub rules, per feed in arrival (``seq``) order with malformed lines removed:

* ``in_range``: ``0 < price < 20000`` and ``0 < volume < 10^7``, all bounds exclusive;
* ``vote``: at least 7 of the next 9 lines lie strictly within 2 s of the line,
  or, when fewer than 9 lines follow, at least 8 of the previous 10 do (a
  missing neighbour is not close);
* ``near``: within 2 s (inclusive) of the latest earlier *signal* line;
* ``signal = in_range and (vote or near)``; everything else parsed is noise.

A line that is in range and voted is signal whatever came before; call it an
anchor.  Only in-range lines without the vote depend on earlier verdicts, and
only back to the previous anchor, so the recurrence shrinks to short runs
between anchors.  Votes and anchors come from windows over blocks of arrival
positions (see ``operators.sequence``); runs end at block bounds too, so a feed
without anchors is still judged by many tasks (see ``operators.tick_chains``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlab.functions.ticks import plain_number, stamp_micros, trimmed, utc_date
from marketlab.operators.sequence import framed, last_before, number_rows
from marketlab.operators.tick_chains import block_entries, judge_runs
from marketlab.session import work_dir

TOLERANCE_US = 2_000_000
PRICE_BOUNDS = (0.0, 20_000.0)
VOLUME_BOUNDS = (0.0, 10_000_000.0)
AHEAD = (9, 7)  # rows looked at, rows that must be close
BEHIND = (10, 8)
RETURN_GAP_US = (50_000, 1_000_000)


def parse_ticks(lines: DataFrame, years: tuple[int, int] = (2001, 2015)) -> DataFrame:
    """Typed ticks: seq, feed, raw, ts, trade_date, price, volume, status, ``_t`` (UTC microseconds).

    ``status`` is ``malformed`` (fewer than three fields or a bad time stamp),
    ``valid`` (price and volume inside the exclusive bounds) or ``out_of_range``
    (which includes a price or volume that is not a plain number).
    """
    # Each stage is its own projection: a costly value used several times in the
    # next stage is computed once, and every stage stays inside generated code.
    fields = lines.select("seq", "feed", "raw", F.split(F.col("raw"), ",", -1).alias("_f"))
    texts = fields.select(
        "seq",
        "feed",
        "raw",
        F.size("_f").alias("_nf"),
        trimmed(F.get(F.col("_f"), 0)).alias("_s0"),
        trimmed(F.get(F.col("_f"), 1)).alias("_s1"),
        trimmed(F.get(F.col("_f"), 2)).alias("_s2"),
    )
    split = texts.select(
        "seq",
        "feed",
        "raw",
        F.when(F.col("_nf") >= 3, stamp_micros(F.col("_s0"), years)).alias("_t"),
        plain_number(F.col("_s1")).alias("_p"),
        plain_number(F.col("_s2")).alias("_v"),
    )
    well_formed = F.col("_t").isNotNull()
    return split.select(
        "seq",
        "feed",
        "raw",
        F.timestamp_micros("_t").alias("ts"),
        utc_date(F.col("_t")).alias("trade_date"),
        F.when(well_formed, F.col("_p")).alias("price"),
        F.when(well_formed, F.col("_v")).alias("volume"),
        F.when(~well_formed, F.lit("malformed"))
        .when(_open_range("_p", PRICE_BOUNDS) & _open_range("_v", VOLUME_BOUNDS), F.lit("valid"))
        .otherwise(F.lit("out_of_range"))
        .alias("status"),
        "_t",
    )


def _open_range(c: str, bounds: tuple[float, float]):
    return F.coalesce((F.col(c) > bounds[0]) & (F.col(c) < bounds[1]), F.lit(False))


def range_check():
    return _open_range("price", PRICE_BOUNDS) & _open_range("volume", VOLUME_BOUNDS)


def range_flags(parsed: DataFrame) -> DataFrame:
    """seq, feed, price_ok, volume_ok, in_range for every line that is not malformed.

    Flags and status are computed in one pass and stored; malformed lines are
    dropped from the stored rows.  Filtering the parse directly would let the
    optimizer copy the whole parse into the filter and run it twice per line.
    """
    flagged = parsed.select(
        "seq",
        "feed",
        "status",
        _open_range("price", PRICE_BOUNDS).alias("price_ok"),
        _open_range("volume", VOLUME_BOUNDS).alias("volume_ok"),
        range_check().alias("in_range"),
    ).checkpoint()
    return flagged.filter(F.col("status") != "malformed").drop("status")


def numbered_lines(parsed: DataFrame, years: tuple[int, int] = (2001, 2015), raw: bool = True) -> DataFrame:
    """All lines numbered per feed in ``seq`` order, well-formed and malformed lines separately.

    ``_wf`` marks well-formed lines; ``pos`` and ``n`` count within ``(feed, _wf)``,
    so well-formed lines are numbered as if malformed ones were removed.  The raw
    lines are range-partitioned on ``(feed, seq)`` and parsed after the shuffle,
    so the parse runs once per line; the numbering is checkpointed and the
    well-formedness split happens after it.  ``raw`` keeps the text of the lines.
    """

    def parse(lines: DataFrame) -> DataFrame:
        ticks = parse_ticks(lines, years).withColumn("_wf", F.col("status") != "malformed").drop("ts", "trade_date")
        return ticks if raw else ticks.drop("raw")

    lines = parsed.select("seq", "feed", "raw")
    return number_rows(lines, ["feed", "_wf"], ["seq"], range_on=["feed", "seq"], derive=parse)


def neighbour_vote(parsed: DataFrame, tolerance_us: int = TOLERANCE_US, numbered: DataFrame | None = None) -> DataFrame:
    """Well-formed lines with ``pos``, ``_blk``, ``n``, ``ahead``, ``behind`` and ``vote``.

    Lines are numbered per feed in ``seq`` order; each block of positions is
    windowed together with the 10 lines before it and the 9 after it.
    """
    if numbered is None:
        numbered = numbered_lines(parsed, raw=False)
    rows = numbered.filter(F.col("_wf")).drop("_wf")
    halo = framed(rows, before=BEHIND[0], after=AHEAD[0])
    w = Window.partitionBy("feed", "_blk").orderBy("pos")

    def close(other: Column) -> Column:
        return F.coalesce(F.abs(other - F.col("_t")) < tolerance_us, F.lit(False)).cast("int")

    ahead = sum(close(F.lead("_t", k).over(w)) for k in range(1, AHEAD[0] + 1))
    behind = sum(close(F.lag("_t", k).over(w)) for k in range(1, BEHIND[0] + 1))
    voted = (
        halo.withColumn("ahead", ahead)
        .withColumn("behind", behind)
        .filter(F.col("_home"))
        .drop("_home")
    )
    return voted.withColumn(
        "vote",
        F.when(F.col("pos") + AHEAD[0] <= F.col("n") - 1, F.col("ahead") >= AHEAD[1]).otherwise(
            F.col("behind") >= BEHIND[1]
        ),
    )


def scrub_voted(
    voted: DataFrame, tolerance_us: int = TOLERANCE_US, initial: DataFrame | None = None
) -> DataFrame:
    """Add ``verdict`` (signal or noise) to voted lines.

    Anchors (in range and voted) are signal.  Each other in-range line continues from the
    latest anchor before it in its block or, before the block's first anchor, from the
    latest signal line of the blocks before (see ``operators.tick_chains``).  The voted
    lines are stored once, so their votes aren't taken again for each step.

    ``initial`` (feed, at) gives, for a feed whose earlier lines were judged
    before, the time of its latest signal line.
    """
    work_dir(voted.sparkSession)
    in_range = F.col("status") == "valid"
    earlier = Window.partitionBy("feed", "_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    lines = (
        voted.drop("verdict")
        .withColumn("_anchor", in_range & F.col("vote"))
        .withColumn("_open", in_range & ~F.col("vote"))
        .withColumn("_from", F.last(F.when(F.col("_anchor"), F.struct("pos", "_t")), ignorenulls=True).over(earlier))
        .checkpoint()
    )
    entries = block_entries(lines, tolerance_us, initial)
    settled = lines.filter(~F.col("_open")).withColumn("verdict", F.when(F.col("_anchor"), "signal").otherwise("noise"))
    # Undecided lines are few; they travel whole through the pass, so the judged rows
    # are a union and the full table is never joined back or shuffled again.
    runs = (
        lines.filter("_open")
        .join(entries, ["feed", "_blk"])
        .withColumn("_run", F.coalesce("_from.pos", F.lit(-1)))
        .withColumn("_at", F.coalesce("_from._t", "_entry"))
        .drop("_from", "_entry")
        .repartition("feed", "_blk", "_run")
        .sortWithinPartitions("feed", "_blk", "_run", "pos")
    )
    schema = T.StructType(runs.schema.fields + [T.StructField("verdict", T.StringType())])
    judged = runs.mapInPandas(judge_runs(tolerance_us), schema).drop("_run", "_at")
    return settled.drop("_from").unionByName(judged).drop("_anchor", "_open")


def scrub_ticks(parsed: DataFrame, tolerance_us: int = TOLERANCE_US, raw: bool = True) -> DataFrame:
    """Every line with its verdict: ``signal``, ``noise`` or ``malformed``.

    Columns: seq, feed, raw, verdict, status, _t, price, volume, plus ``pos``
    and ``_blk`` (null for malformed lines).  Without ``raw`` the text of the
    lines is left out of the stored steps and of the result.
    """
    numbered = numbered_lines(parsed, raw=raw)
    columns = ["seq", "feed", *(["raw"] if raw else []), "verdict", "status", "_t", "price", "volume", "pos", "_blk"]
    judged = scrub_voted(neighbour_vote(parsed, tolerance_us, numbered), tolerance_us)
    nowhere = F.lit(None).cast("long")
    malformed = numbered.filter(~F.col("_wf")).withColumns({"verdict": F.lit("malformed"), "pos": nowhere, "_blk": nowhere})
    return judged.select(*columns).unionByName(malformed.select(*columns))


def tick_returns(scrubbed: DataFrame, gap_us: tuple[int, int] = RETURN_GAP_US) -> DataFrame:
    """feed, seq, ret: each signal line against the previous signal line of its feed.

    ``ret = (p_later - p_earlier) / p_earlier / sqrt(d)``, earlier and later by
    time stamp, for gaps ``d`` (microseconds) inside ``gap_us`` inclusive.
    """
    signal = scrubbed.filter(F.col("verdict") == "signal")
    paired = last_before(
        signal, ["feed"], F.struct(F.col("_t").alias("t"), F.col("price").alias("p")), F.lit(True), "_prev"
    )
    d = F.abs(F.col("_t") - F.col("_prev.t"))
    forward = F.col("_prev.t") <= F.col("_t")
    change = F.when(
        forward, (F.col("price") - F.col("_prev.p")) / F.col("_prev.p")
    ).otherwise((F.col("_prev.p") - F.col("price")) / F.col("price"))
    return paired.filter(d.between(gap_us[0], gap_us[1])).select(
        "feed", "seq", (change / F.sqrt(d.cast("double"))).alias("ret")
    )


def noise_summary(parsed: DataFrame, scrubbed: DataFrame) -> DataFrame:
    """Per feed and trade date: lines, signal, noise by cause, malformed and immediate repeats.

    A repeat is a line whose raw text equals that of the line just before it in
    its feed (malformed lines included).  Malformed lines have no date and form
    their own row per feed.
    """
    numbered = number_rows(parsed.select("feed", "seq", "raw", "trade_date"), ["feed"], ["seq"])
    halo = framed(numbered, before=1, after=0)
    w = Window.partitionBy("feed", "_blk").orderBy("pos")
    repeats = (
        halo.withColumn("_rep", F.coalesce(F.lag("raw").over(w) == F.col("raw"), F.lit(False)))
        .filter(F.col("_home"))
        .select("seq", "feed", "trade_date", "_rep")
    )
    verdicts = scrubbed.select("seq", "verdict", "status")
    rows = repeats.join(verdicts, "seq")
    v, s = F.col("verdict"), F.col("status")
    return rows.groupBy("feed", "trade_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v == "signal").alias("signal"),
        F.count_if((v == "noise") & (s == "out_of_range")).alias("noise_range"),
        F.count_if((v == "noise") & (s == "valid")).alias("noise_time"),
        F.count_if(v == "malformed").alias("malformed"),
        F.count_if(F.col("_rep")).alias("repeats"),
    )


def daily_ohlcv(scrubbed: DataFrame) -> DataFrame:
    """Per feed and UTC date of the signal ticks: open, high, low, close, volume, ticks."""
    order = F.struct(F.col("_t"), F.col("seq"))
    return (
        scrubbed.filter(F.col("verdict") == "signal")
        .withColumn("trade_date", utc_date(F.col("_t")))
        .groupBy("feed", "trade_date")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )


GAP_LEVELS = (0.5, 0.9, 0.99)


def gap_profile(scrubbed: DataFrame, levels: tuple[float, ...] = GAP_LEVELS, accuracy: int = 10_000) -> DataFrame:
    """Per feed and UTC day: the number of gaps between consecutive signal ticks and their quantiles.

    A gap is the absolute time difference (microseconds) between a signal tick
    and the previous signal tick of its feed in arrival order; it is dated by
    the later tick.  The previous tick comes from the per-block carry, and the
    quantiles from a mergeable sketch, so no feed is gathered in one task.
    """
    signal = scrubbed.filter(F.col("verdict") == "signal")
    paired = last_before(signal, ["feed"], F.col("_t"), F.lit(True), "_prev_t")
    gaps = paired.filter(F.col("_prev_t").isNotNull()).select(
        "feed", utc_date(F.col("_t")).alias("trade_date"), F.abs(F.col("_t") - F.col("_prev_t")).alias("gap_us")
    )
    qs = [float(q) for q in levels]
    out = gaps.groupBy("feed", "trade_date").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap_us", qs, accuracy).alias("_q"),
        F.max("gap_us").alias("max_us"),
    )
    names = [f"p{round(q * 100):d}_us" for q in qs]
    return out.select(
        "feed", "trade_date", "gaps", *[F.element_at("_q", i + 1).alias(n) for i, n in enumerate(names)], "max_us"
    )
