"""Alignment against a direct statement: compare every two tokens of a text by their bytes."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlab.llm import alignment
from marketlab.llm.bpe import byte_letters


def spans(tokens):
    end, out = 0, []
    for t in tokens:
        out.append((end, end := end + len(t)))
    return out


def direct(rows):
    """Expected columns of each (doc_id, text) by comparing all tokens of a text."""
    folder = os.environ["TOKENIZER_DIR"]
    a_lib = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: b for b, c in enumerate(byte_letters())}
    piece = lambda i: bytes([int(b_lib.id_to_piece(i)[1:-1], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode()
    links, groups, holders = {}, {}, Counter()
    for k, (_, text) in enumerate(rows):
        a, b = (a_lib.encode(" " + text, add_special_tokens=False).ids, b_lib.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [bytes(letters[c] for c in a_lib.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            links[k], groups[k] = [], ([], [], [])
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links[k] = [(i, j) for i, s in zip(a, a_spans) for j, t in zip(b, b_spans) if s[0] < t[1] and t[0] < s[1]]
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        inside = lambda ids, places, lo, hi: ",".join(str(i) for i, s in zip(ids, places) if lo <= s[0] < hi)
        groups[k] = a, b, [f"{inside(a, a_spans, lo, hi)}|{inside(b, b_spans, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)]
        holders.update(set(links[k]))
    top = defaultdict(int)
    for (i, _), n in holders.items():
        top[i] = max(top[i], n)
    for k, (doc_id, _) in enumerate(rows):
        a, b, g = groups[k]
        best = sum(holders[x] == top[x[0]] for x in links[k])
        yield doc_id, len(a), len(b), len(g), len(links[k]), best, sum(holders[x] for x in links[k]), ";".join(g)


# Texts made up for the test.
ODD = [None, "", " ", "a", "it's <|endoftext|> <s> 12345", "ﬁ ½ Ａ", "a  b\n\n c\t", "▁x", "日本語のテキスト 👩‍👩‍👧", "naïve café " * 40, "\x00\x85\x1c z", "unbelievablyunbelievable" * 30]


def test_odd_texts_equal_the_direct_statement(spark):
    rows = [(i, t) for i, t in enumerate([*ODD, "the cat sat", "the cat sat", "the dog"])] + [(None, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        got = sorted(map(tuple, alignment.align_texts(docs.repartition(parts)).collect()), key=str)
        assert got == sorted(direct(rows), key=str)
    assert alignment.align_texts(docs.limit(0)).count() == 0
    assert alignment.align_texts(docs.filter("text IS NULL")).collect()[0].n_links == 0


def test_long_texts_may_be_walked_in_stretches():
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(*(open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    encoded = pair.encode([t and t * 9 for t in ODD])
    whole, cut = (alignment.align(pair, encoded, bytes.decode, stretch=n) for n in (10**9, 5))
    assert all(list(whole[c]) == list(cut[c]) for c in whole)


def test_documents_of_many_blocks_equal_the_direct_statement(spark, odd_tables, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").filter("length(text) < 800 OR text IS NULL").withColumn("pair", F.lit("a name used inside"))
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", 3000)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = sorted(((*r[:7], sha256(r[7].encode()).hexdigest() if r[7] else "") for r in direct(rows)), key=str)
    done = alignment.document_alignment(spark, str(tmp_path))
    assert done.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, done.collect()), key=str) == want


