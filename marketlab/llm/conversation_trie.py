"""A prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A container holds the suffixes of all conversations that begin alike.  A container with too many
turns for one task bursts: its conversations are dealt by their next turn to a node each, and what
follows goes to new containers under these nodes.  Containers that fit are spread over shards,
where their suffixes are sorted and swept into nodes.  Conversations that are equal throughout
enter as one with a number, so copies never make a container burst.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.llm.frames import stored
from marketlab.operators.sequence import number_rows
from marketlab.tables import table

# Turns that one container may hold; a turn takes about 100 bytes there, whatever its text.
CONTAINER_TURNS = 100_000
# Conversations share openings within families of this many ids, of this many turns less one at most.
FAMILY, OPENINGS = 100, 6
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_ids(conversations: DataFrame) -> DataFrame:
    """Turns as (conv_id, pos, n, turn, size): place from 0, number of turns, content digest, code points.

    Turns follow one another by ``turn``, null first, and by content where they tie.  A null role
    or text counts as empty; rows without ``conv_id`` take no part.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), digest.alias("turn"), F.length(text).cast("long").alias("size"))
    return number_rows(rows, ["conv_id"], ["at", "turn"]).drop("at")


def share_openings(turns: DataFrame) -> DataFrame:
    """``turns`` with the first turns of each conversation replaced by those of the first of its family.

    Conversation c takes over as many as a checksum of its id says, 0 to 5, or all if there are
    fewer.  A conversation without any turn afterwards has one row without ``pos``.
    """
    own = F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS
    turns = turns.withColumns({"own": own, "family": F.col("conv_id") - F.col("conv_id") % FAMILY})
    openings = turns.filter((F.col("conv_id") == F.col("family")) & (F.col("pos") < OPENINGS - 1))
    taken = openings.filter("pos = 0").select("family", F.col("n").alias("first"))
    moved = F.col("pos") - F.col("own") + F.least("own", F.coalesce("first", F.lit(0)))
    rest = turns.filter("pos >= own").join(taken, "family", "left").select("conv_id", moved.alias("pos"), "turn", "size")
    every = turns.filter("pos = 0").select("conv_id", "own", "family", "n")
    begun = every.join(openings.select("family", "pos", "turn", "size"), "family").filter("pos < own").select("conv_id", "pos", "turn", "size")
    bare = every.filter("n <= own").join(taken, "family", "left").filter("own = 0 OR first IS NULL")
    return rest.union(begun).union(bare.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in (("pos", "long"), ("turn", "binary"), ("size", "long")))))


def equal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, same, turns): each conversation, the smallest that equals it throughout, and its number of turns."""
    mark = lambda k: F.coalesce(F.bit_xor(F.when(F.col("pos").isNotNull(), F.xxhash64(F.lit(k), "pos", "turn"))), F.lit(0)).alias(f"mark{k}")
    marks = stored(turns.groupBy("conv_id").agg(F.count("pos").alias("turns"), mark(0), mark(1)))
    keys = ["turns", "mark0", "mark1"]
    return marks.join(marks.groupBy(keys).agg(F.min("conv_id").alias("same")), keys).select("conv_id", "same", "turns")


def id_digests(members: DataFrame) -> DataFrame:
    """(same, digest): SHA-256 of the comma-joined ids of all ``members`` (conv_id, same) with one ``same``, in ascending order.

    Ids are joined per range first, so the single task that a digest needs reads few rows and
    holds one stretch at a time, however many members there are.
    """
    ranges = members.repartitionByRange("same", "conv_id").groupBy("same", F.spark_partition_id().alias("part"))
    parts = ranges.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for same, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if same == last:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((last, state.hexdigest()))
                last, state = same, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in ((0, pa.int64()), (1, pa.string()))], names=["same", "digest"])
        if state:
            yield pa.RecordBatch.from_pydict({"same": [last], "digest": [state.hexdigest()]})

    return parts.repartition("same").sortWithinPartitions("same", "part").select("same", "ids").mapInArrow(digests, "same long, digest string")


def sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of some containers, from rows (depth, head, conv_id, pos, turn, size, copies)."""
    rows = rows.sort_values(["depth", "head", "conv_id", "pos"])
    number = np.unique(np.array(rows.turn.tolist(), "V16"), return_inverse=True)[1].tolist() if len(rows) else []
    sizes = rows["size"].tolist()
    first = np.flatnonzero((rows[["depth", "head", "conv_id"]] != rows[["depth", "head", "conv_id"]].shift()).any(axis=1)).tolist()
    heads = rows.iloc[first][["depth", "head", "conv_id", "copies"]].itertuples(index=False, name=None)
    suffixes = sorted((depth, head, number[a:b], conv, copies, sizes[a:b]) for (depth, head, conv, copies), a, b in zip(heads, first, [*first[1:], len(rows)]))

    nodes, path, before = [], [], (None, None, [])
    for depth, head, turns, conv, copies, lengths in suffixes:
        alike = 0
        if before[:2] == (depth, head):
            alike = next((k for k, (x, y) in enumerate(zip(before[2], turns)) if x != y), min(len(before[2]), len(turns)))
        del path[alike:]
        for k in range(alike, len(turns)):
            # conv_id, depth, above, n_convs, n_children, n_leaves, saved_tokens, size, ends, top, head
            nodes.append([conv, depth + k + 1, path[-1] if path else None, 0, 0, 0, 0, lengths[k], None, depth, head])
            path.append(len(nodes) - 1)
        nodes[path[-1]][3], nodes[path[-1]][8] = copies, conv
        nodes[path[-1]][0] = min(nodes[path[-1]][0], conv)
        before = (depth, head, turns)
    for node in reversed(nodes):  # each node stands behind the one above it
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[7]
        if node[2] is not None:
            above = nodes[node[2]]
            above[0] = min(above[0], node[0])
            above[3] += node[3]
            above[4] += 1
            above[5] += node[5]
            above[6] += node[6]
    for node in nodes:
        node[2] = node[10] if node[2] is None else nodes[node[2]][0]
    return pd.DataFrame([n[:7] + n[8:10] for n in nodes], columns=[*NODE, "ends", "top"]).astype({"ends": "Int64"})


def lone_chains(rows: DataFrame) -> DataFrame:
    """The nodes of containers with a single conversation: a chain, one node a turn."""
    later = F.sum("size").over(Window.partitionBy("conv_id").orderBy(F.desc("pos")))
    return rows.select(
        "conv_id",
        (F.col("pos") + 1).alias("depth"),
        F.when(F.col("pos") == F.col("depth"), F.col("head")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("copies").alias("n_convs"),
        (F.col("pos") + 1 < F.col("turns")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("copies") - 1) * later).alias("saved_tokens"),
        F.when(F.col("pos") + 1 == F.col("turns"), F.col("conv_id")).alias("ends"),
        F.col("depth").alias("top"),
    )


def prefix_trie(turns: DataFrame, limit: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, pos, turn, size).

    A node stands for the conversations that begin with the same ``depth`` turns, the root for all.
    Returned are its smallest conversation, that of the node above, the numbers of conversations,
    of nodes right below and of childless nodes in its subtree, the code points that the subtree
    saves if each node's last turn is kept once, and a digest of the ids of the conversations that
    end there.  Without conversations there is no node.  ``limit`` is the number of turns from
    which a container bursts.
    """
    turns = stored(turns)
    classes = stored(equal_conversations(turns))
    single = classes.groupBy("same", "turns").agg(F.count("*").alias("copies"))
    items = turns.filter("pos IS NOT NULL").join(single.withColumnRenamed("same", "conv_id"), "conv_id")
    root = classes.agg(F.min("conv_id"), F.count("*"), F.min(F.when(F.col("turns") == 0, F.col("conv_id")))).first()

    spark, depth, ready, chains = turns.sparkSession, 0, [], []
    tops = [spark.createDataFrame([(root[0], None, root[1], 0, root[2])], "conv_id long, parent_conv_id long, n_convs long, size long, ends long").filter("n_convs > 0")]
    live = stored(items.withColumns({"head": F.lit(root[0]).cast("long"), "depth": F.lit(0).cast("long")}))
    while True:
        sizes = stored(live.groupBy("head").agg((F.count("*") > limit).alias("over"), (F.min("conv_id") < F.max("conv_id")).alias("several")))
        burst = sizes.filter("over AND several")
        kinds = {(r.over, r.several) for r in sizes.select("over", "several").distinct().collect()}
        if not kinds & {(True, True)}:
            ready.append(live.join(sizes.filter("NOT over"), "head"))
            if (True, False) in kinds:
                chains.append(live.join(sizes.filter("over"), "head"))
            break
        ready.append(live.join(sizes.filter("NOT over"), "head"))
        chains.append(live.join(sizes.filter("over AND NOT several"), "head"))
        moving = live.join(burst.select("head"), "head")
        step = moving.filter(F.col("pos") == depth)
        ends = F.min(F.when(F.col("turns") == depth + 1, F.col("conv_id")))
        nodes = stored(step.groupBy("head", "turn").agg(F.min("conv_id").alias("next"), F.sum("copies").alias("n_convs"), F.max("size").alias("size"), ends.alias("ends")))
        tops.append(nodes.select(F.col("next").alias("conv_id"), F.col("head").alias("parent_conv_id"), "n_convs", "size", "ends"))
        dealt = step.select("head", "turn", "conv_id").join(nodes.select("head", "turn", "next"), ["head", "turn"]).select("conv_id", "next")
        depth += 1
        live = moving.filter(F.col("pos") >= depth).join(dealt, "conv_id").drop("head").withColumnRenamed("next", "head").withColumn("depth", F.lit(depth).cast("long"))
        live = stored(live)

    columns = ["depth", "head", "conv_id", "pos", "turn", "size", "copies"]
    waiting = reduce(DataFrame.union, (r.select(columns) for r in ready))
    shards = waiting.count() // limit + 1
    schema = ", ".join(f"{c} long" for c in (*NODE, "ends", "top"))
    swept = waiting.groupBy(F.pmod(F.xxhash64("depth", "head"), F.lit(shards)).alias("shard")).applyInPandas(lambda rows: sweep(rows), schema)
    found = stored(reduce(DataFrame.union, [swept, *(lone_chains(c) for c in chains)]))

    # From the deepest burst node up, each adds up what stands right below it.
    sums = (F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    below = stored(found.filter("depth = top + 1").groupBy("top", F.col("parent_conv_id").alias("conv_id")).agg(*sums))
    done, upper = [], None
    for level in range(len(tops) - 1, -1, -1):
        under = below.filter(F.col("top") == level).drop("top")
        if upper is not None:
            under = under.union(upper.groupBy(F.col("parent_conv_id").alias("conv_id")).agg(*sums))
        own = (F.col("n_convs") - 1) * F.col("size") + F.coalesce("saved_tokens", F.lit(0))
        node = tops[level].join(under, "conv_id", "left").withColumns({"depth": F.lit(level).cast("long"), "saved_tokens": own, "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.coalesce("n_leaves", F.lit(1))})
        upper = stored(node.select(*NODE, "ends"))
        done.append(upper)
    every = reduce(DataFrame.union, [found.select(*NODE, "ends"), *done])
    digests = id_digests(classes.select("conv_id", "same"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return every.join(digests, F.col("ends") == F.col("same"), "left").select(*NODE, F.coalesce("digest", nothing).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations after families of them have been given shared openings."""
    return prefix_trie(share_openings(turn_ids(table(spark, folder, "conversations"))))
