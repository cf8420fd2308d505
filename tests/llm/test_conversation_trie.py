"""The prefix trie against a direct count of every opening."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlab.llm import conversation_trie as trie


def direct(conversations: dict[int, list]) -> set:
    """Nodes of conversations given as lists of (role, text), by listing all openings."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    below = {p: [q for q in members if len(q) >= len(p) and q[: len(p)] == p] for p in members}
    childless = {p for p in members if len(below[p]) == 1}
    saved = {p: (len(m) - 1) * len(p[-1][1]) if p else 0 for p, m in members.items()}
    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), sum(len(q) == len(p) + 1 for q in below[p]),
            sum(q in childless for q in below[p]), sum(saved[q] for q in below[p]), sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def rebuilt(rows) -> dict[int, list]:
    """Conversations of (conv_id, turn, role, text) with shared openings."""
    turns = defaultdict(list)
    for r in rows:
        turns[r.conv_id].append(((r.turn is not None, r.turn or 0), (r.role or "", r.text or "")))
    plain = {c: [t for _, t in sorted(x, key=lambda y: y[0])] for c, x in turns.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in plain}
    return {c: plain.get(c - c % 100, [])[: taken[c]] + x[taken[c] :] for c, x in plain.items()}


@pytest.mark.parametrize("limit", [3, 40, 10**6])
def test_made_up_conversations(spark, limit):
    """Made-up turns of one letter: copies, openings of each other, one long and one empty conversation."""
    texts = ["", "ab", "ab", "abc", "abd", "abde", "b", "ba", "ab", "c" * 60, "c" * 60, "abdf", "bbbbbb"]
    rows = [(i, k, c) for i, t in enumerate(texts) for k, c in enumerate(t)] + [(0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, pos long, c string").select("conv_id", "pos", F.unhex(F.md5("c")).alias("turn"), F.ascii("c").cast("long").alias("size"))
    got = [tuple(r) for r in trie.prefix_trie(turns, limit).collect()]
    want = direct({i: [("", " " * ord(c)) for c in t] for i, t in enumerate(texts)})
    assert len(got) == len(want) and set(got) == want


def test_stored_conversations(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/conversations.parquet").collect()
    done = trie.conversation_trie(spark, small_tables)
    assert done.columns == [*trie.NODE, "ends_sha256"]
    got = [tuple(r) for r in done.collect()]
    want = direct(rebuilt(rows))
    assert len(got) == len(want) and set(got) == want


def test_odd_rows(spark, tmp_path):
    """Made-up rows: nulls everywhere, repeated rows, families without a first conversation."""
    rows = [(0, 1, "u", "x"), (0, None, None, "y"), (0, 2, "u", None), (7, 1, "u", "x"), (7, 1, "u", "x"), (103, 5, None, None), (205, 1, "u", "z"), (205, 2, "u", "z")]
    rows += [(c, t, "u", "x" * t) for c in range(300, 330) for t in range(c % 7 + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("pos", F.lit("a name used inside"))
    frame.write.parquet(str(tmp_path / "conversations.parquet"))
    got = [tuple(r) for r in trie.conversation_trie(spark, str(tmp_path)).collect()]
    want = direct(rebuilt(frame.collect()))
    assert len(got) == len(want) and set(got) == want
    assert trie.prefix_trie(trie.share_openings(trie.turn_ids(frame.limit(0)))).count() == 0
