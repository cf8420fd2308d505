"""The part of the tick scrub that depends on earlier verdicts, judged block by block.

A line in range without the time vote is signal when it lies within the tolerance of the
latest earlier signal line.  Within a block of arrival positions that is a plain pass,
once the time of the latest signal line before the block is known.  To find it without
reading the blocks one after another, every block first states where it leaves the
scrub for each time it may be entered with.  Entries that accept the same line go on
alike, and times that no earlier line has can't be met, so a few ranges describe a block,
also in a feed whose lines lie too far apart to accept one another.  Tables of neighbouring
blocks are combined in a tree until one task can follow those of a feed; the entry times then
go down the same tree, and all blocks are judged in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stand-ins for "no signal line yet" and for the end of time, in microseconds.
NEVER, FOREVER = -(1 << 61), 1 << 61
KEYS = ["feed", "_blk"]
# Blocks, or groups of them, that one task follows or combines.
FAN = 1024


def _claim(starts: list[int], ends: list[int], lo: int, hi: int) -> list[tuple[int, int]]:
    """Add ``lo..hi`` to disjoint sorted ranges; return the parts that none of them held."""
    a, b = bisect_left(ends, lo), bisect_right(starts, hi)
    free, at = [], lo
    for start, end in zip(starts[a:b], ends[a:b]):
        if start > at:
            free.append((at, start - 1))
        at = end + 1
    if at <= hi:
        free.append((at, hi))
    if a < b:
        lo, hi = min(lo, starts[a]), max(hi, ends[b - 1])
    starts[a:b], ends[a:b] = [lo], [hi]
    return free


def combine(steps: Iterable[list[tuple[int, int, int]]]) -> list[tuple[int, int, int]]:
    """What several steps do one after another, as ranges ``(lo, hi, leaves)`` of entry times in order of ``lo``.

    Each step is given in the same way: entered with a signal time in ``lo..hi`` it is left with
    ``leaves``, and with any other time it is left as it was entered.
    """
    starts: list[int] = []
    ends: list[int] = []
    standing: list[int] = []  # sorted times of the latest signal line, over all entries met so far
    entered: dict[int, list[tuple[int, int]]] = {}
    for step in steps:
        moved = []
        for lo, hi, leaves in step:
            if lo > hi:
                continue
            ranges = _claim(starts, ends, lo, hi)
            i, j = bisect_left(standing, lo), bisect_right(standing, hi)
            for s in standing[i:j]:
                few, ranges = sorted((entered.pop(s), ranges), key=len)
                ranges.extend(few)
            del standing[i:j]
            if ranges:
                moved.append((leaves, ranges))
        for leaves, ranges in moved:
            if leaves not in entered:
                insort(standing, leaves)
            entered.setdefault(leaves, []).extend(ranges)
    found: list[tuple[int, int, int]] = []
    for lo, hi, leaves in sorted((lo, hi, t) for t, ranges in entered.items() for lo, hi in ranges):
        if found and found[-1][1] + 1 == lo and found[-1][2] == leaves:
            found[-1] = (found[-1][0], hi, leaves)
        else:
            found.append((lo, hi, leaves))
    return found


def outcomes(times: list[int], tolerance_us: int) -> list[tuple[int, int, int]]:
    """Ranges ``(lo, hi, leaves)`` of entry times that accept some of ``times``, in order of ``lo``."""
    return combine([(t - tolerance_us, t + tolerance_us, t)] for t in times)


def _accept(times: list[int], state: int, tolerance_us: int) -> int:
    """The latest signal time after ``times``, starting from ``state``."""
    for t in times:
        if abs(t - state) <= tolerance_us:
            state = t
    return state


def _block_outcomes(tolerance_us: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def describe(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        times, anchor = rows["_t"].tolist(), int(rows["_last"].iloc[0])
        if anchor == NEVER:
            low, high = int(rows["_low"].iloc[0]), int(rows["_high"].iloc[0])
            found = [r for r in outcomes(times, tolerance_us) if r[0] <= high and r[1] >= low]
        else:
            found = [(NEVER, FOREVER, _accept(times, anchor, tolerance_us))]
        out = pd.DataFrame(found, columns=["lo", "hi", "leaves"], dtype="int64")
        return out.assign(feed=rows["feed"].iloc[0], _blk=rows["_blk"].iloc[0])

    return describe


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk the blocks of each group in order, holding the latest signal time; one row per block."""
    block = group = None
    state = 0
    for rows in batches:
        found = []
        for feed, part, blk, seed, lo, hi, leaves in rows[["feed", "_group", "_blk", "_seed", "lo", "hi", "leaves"]].itertuples(index=False):
            if (feed, part) != group:
                group, block, state = (feed, part), None, seed
            if blk != block:
                block, entry = blk, state
                found.append((feed, blk, entry))
            if lo <= entry <= hi:
                state = leaves
        yield pd.DataFrame(found, columns=["feed", "_blk", "_entry"])


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    """The table of a group of blocks; a group that changes nothing keeps one empty range."""
    rows = rows.sort_values(["_blk", "lo"])
    steps = (list(zip(r["lo"], r["hi"], r["leaves"])) for _, r in rows.groupby("_blk", sort=False))
    out = pd.DataFrame(combine(steps) or [(FOREVER, NEVER, NEVER)], columns=["lo", "hi", "leaves"], dtype="int64")
    return out.assign(feed=rows["feed"].iloc[0], _blk=rows["_group"].iloc[0])


def follow_blocks(steps: DataFrame, seeds: DataFrame, fan: int = FAN) -> DataFrame:
    """feed, _blk, _entry: the signal time that each block is entered with.

    ``steps`` (feed, _blk, lo, hi, leaves) holds each block's table and ``seeds`` (feed, _seed) what
    the first block of a feed is entered with, ``NEVER`` if absent.  A task holds the tables of
    ``fan`` blocks; longer feeds are first followed in groups of that many.
    """
    grouped = steps.withColumn("_group", F.floor(F.col("_blk") / fan))
    if (steps.agg(F.max("_blk")).first()[0] or 0) >= fan:
        tables = grouped.groupBy("feed", "_group").applyInPandas(_combined, "lo long, hi long, leaves long, feed string, _blk long").checkpoint()
        entries = follow_blocks(tables, seeds, fan)
        seeds = entries.select("feed", F.col("_blk").alias("_group"), F.col("_entry").alias("_seed"))
    entered = grouped.join(seeds, [c for c in ("feed", "_group") if c in seeds.columns], "left").withColumn("_seed", F.coalesce("_seed", F.lit(NEVER)))
    ordered = entered.repartition("feed", "_group").sortWithinPartitions("feed", "_group", "_blk", "lo")
    return ordered.mapInPandas(_follow, "feed string, _blk long, _entry long")


def block_tables(lines: DataFrame, tolerance_us: int, seeds: DataFrame) -> DataFrame:
    """feed, _blk, lo, hi, leaves: how each block of ``lines`` is left, by the signal time it is entered with.

    A block without undecided lines behind its last anchor is left with that anchor or, without
    one, as it was entered; it has a single range, of all times or of none.
    """
    at_anchor = F.when(F.col("_anchor"), F.col("pos"))
    in_range = F.when(F.col("_anchor") | F.col("_open"), F.col("_t"))
    blocks = lines.groupBy(*KEYS).agg(
        F.coalesce(F.max_by("_t", at_anchor), F.lit(NEVER)).alias("_last"),
        F.coalesce(F.max(at_anchor), F.lit(-1)).alias("_last_pos"),
        F.min(in_range).alias("_least"),
        F.max(in_range).alias("_most"),
    )
    # Between these bounds lie all signal times of earlier blocks.
    earlier = Window.partitionBy("feed").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.join(seeds, "feed", "left").select(
        *KEYS, "_last", "_last_pos",
        F.coalesce(F.least(F.min("_least").over(earlier), "_seed"), F.lit(FOREVER)).alias("_low"),
        F.coalesce(F.greatest(F.max("_most").over(earlier), "_seed"), F.lit(NEVER)).alias("_high"),
    )
    undecided = lines.filter("_open").select(*KEYS, "pos", "_t", F.coalesce("_from.pos", F.lit(-1)).alias("_last_pos"))
    tails = undecided.join(blocks, [*KEYS, "_last_pos"])
    moves = tails.groupBy(*KEYS).applyInPandas(_block_outcomes(tolerance_us), "lo long, hi long, leaves long, feed string, _blk long")
    anchored = F.col("_last") != NEVER
    return blocks.join(moves, KEYS, "left").select(
        *KEYS,
        F.coalesce("lo", F.when(anchored, F.lit(NEVER)), F.lit(FOREVER)).alias("lo"),
        F.coalesce("hi", F.when(anchored, F.lit(FOREVER)), F.lit(NEVER)).alias("hi"),
        F.coalesce("leaves", "_last").alias("leaves"),
    )


def block_entries(lines: DataFrame, tolerance_us: int, initial: DataFrame | None = None, fan: int | None = None) -> DataFrame:
    """feed, _blk, _entry: the latest signal time before each block, ``NEVER`` when there is none.

    ``lines`` has feed, _blk, pos, _t, ``_anchor`` (signal whatever came before), ``_open``
    (in range, no vote) and ``_from`` (pos and _t of the latest anchor before the line in
    its block).  ``initial`` (feed, at) is the latest signal time before all of ``lines``.
    """
    if initial is None:
        initial = lines.sparkSession.createDataFrame([], "feed string, at long")
    seeds = initial.select("feed", F.col("at").alias("_seed"))
    return follow_blocks(block_tables(lines, tolerance_us, seeds).checkpoint(), seeds, fan or FAN)


def judge_runs(tolerance_us: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Judge undecided lines sorted by run: signal when within tolerance of the latest signal time.

    A run (feed, _blk, _run) starts from the signal time ``_at``; one time stamp of state is held.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, state = None, 0
        for rows in batches:
            verdicts = np.full(len(rows), "noise", dtype=object)
            columns = (rows[c].tolist() for c in ("feed", "_blk", "_run", "_at", "_t"))
            for i, (feed, blk, start, at, t) in enumerate(zip(*columns)):
                if (feed, blk, start) != run:
                    run, state = (feed, blk, start), at
                if abs(t - state) <= tolerance_us:
                    verdicts[i], state = "signal", t
            yield rows.assign(verdict=verdicts)

    return judge
