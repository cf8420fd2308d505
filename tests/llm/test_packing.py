"""Packing against the tokenizers library and against every way to pack a few pieces."""

import os
import random
import zlib
from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlab.llm import packing
from marketlab.llm.word_tokens import WordEncoder


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The smallest number of sequences, by trying every set that may share one with the first piece."""

    @lru_cache(None)
    def best(rest):
        if not rest:
            return 0
        first, others = rest[0], rest[1:]
        sets = (c for k in range(len(others) + 1) for c in combinations(range(len(others)), k))
        return 1 + min(best(tuple(x for i, x in enumerate(others) if i not in c)) for c in sets if first + sum(others[i] for i in c) <= capacity)

    return best(tuple(sorted(lengths, reverse=True)))


def test_plans_are_complete_and_near_the_fewest_sequences():
    r, over = random.Random(5), 0
    for _ in range(150):
        lengths = tuple(r.randrange(1, 21) for _ in range(r.randrange(1, 9)))
        counts = np.bincount(lengths, minlength=21)
        exact, left = packing.fill_exactly(counts)
        rest = packing.fit_best(left)
        assert all(sum(s) == 20 for s, _ in exact) and all(sum(s) <= 20 for s, _ in rest)
        assert sum((np.bincount(s, minlength=21) * n for s, n in exact + rest), np.zeros(21, int)).tolist() == counts.tolist()
        over += sum(n for _, n in exact + rest) - fewest(lengths, 20)
    assert over <= 3


def check_sequences(rows, capacity):
    """Every sequence holds its pieces one after another from 0 and not too many tokens; returns the number of sequences."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_of_documents_equal_the_library(spark, odd_tables):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.document_packing(spark, odd_tables).collect()
    want = set()
    for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect():
        ids = np.array([*theirs.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(r.doc_id, i // 4096, i, len(ids[i : i + 4096]), zlib.crc32(ids[i : i + 4096].tobytes())) for i in range(0, len(ids), 4096)}
    assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
    assert check_sequences(rows, 4096) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_rows_of_one_length_are_spread_over_sequences(spark):
    pieces = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 9 + 1).cast("int").alias("length"), F.lit("x").alias("offset"), F.lit(1).alias("__n"))
    rows = packing.pack_pieces(pieces.repartition(7), capacity=16).collect()
    assert len(rows) == 5000 and rows[0].asDict().keys() == {"length", "__n", "sequence_id", "offset"}
    assert check_sequences(rows, 16) == -(-sum(r.length for r in rows) // 16)


def test_odd_pieces_and_empty_tables(spark):
    pieces = spark.createDataFrame([(None, 1), (0, 2), (17, 3), (16, 4), (16, 4), (3, None)], "length int, k int")
    rows = {(r.length, r.k, r.sequence_id is None) for r in packing.pack_pieces(pieces, capacity=16).collect()}
    assert rows == {(None, 1, True), (0, 2, True), (17, 3, True), (16, 4, False), (3, None, False)}
    assert packing.pack_pieces(pieces.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, None, 1), (2, "", 2), (2, "", 2)], "doc_id long, text string, piece int")
    made = packing.pack_texts(docs).collect()
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in made] == [[1]] * 3 and {r.sequence_id for r in made} == {0}
    assert packing.pack_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "a\x00b c", "Don't <|endoftext|> STOP", "ΑΣ ß é́ ͸x", "x" * 9000, "!?" * 3000, "日本語 \x1c 1234"])
def test_fast_encoding_equals_plain_encoding(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    assert encoder.encode(text).tobytes() == encoder.plain.encode(text)
