"""Encoding, language and toxicity against the tokenizers library, exact round trips and held-out rows."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlab.llm import bpe, language, toxicity

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Texts made up for the test.
ODD = ["", "  ", "\x1c\x1d a\x85b\xa0c", "ΑΣ Σ İstanbul ß ﬁ", "it's we'll I'D 123 4½ ٣", "é <|endoftext|>foo <|endoftext|", "日本語 👩‍👩‍👧", "ab" * 3000, "!?" * 2000, "thethethe" * 1000, "\n\n a\t b \n"]


def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        return Tokenizer.from_file(path), bpe.Tokenizer(f.read())


@pytest.mark.parametrize("name", FILES)
def test_encoding_and_decoding_equal_the_library(name):
    theirs, ours = both(name)
    r = random.Random(3)
    texts = ODD + ["".join(r.choice("etaoinshr ,.'\nABÉé1") for _ in range(r.randrange(400))) for _ in range(500)]
    texts += ["".join(r.choice("etaoinshr") for _ in range(6000)) for _ in range(5)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        packed = ours.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert ours.decode(packed, step=12) == theirs.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_exact():
    ours = both("byte_bpe_50k.json")[1]
    assert all(ours.decode(ours.encode(t), step=4) == t for t in ODD)


def test_tokens_are_emitted_while_a_word_is_still_read():
    ours = both("byte_bpe_50k.json")[1]
    read = 0

    def letters():
        nonlocal read
        for c in b"thermodynamically" * 1000:
            read += 1
            yield c

    next(ours.stream(letters()))
    assert read <= ours.lookahead + bpe.STRIDE + 1


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "a b", "y"), (3, "a b", "y")], "doc_id long, text string, token_ids string")
    rows = bpe.decode_texts(bpe.encode_texts(docs)).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [(1, ""), (2, ""), (3, "a</w> b</w>"), (3, "a</w> b</w>")]
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_languages_of_held_out_rows(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        known = {r.doc_id: (r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = language.document_languages(spark, folder).collect()
        assert len(rows) == len(known) and all(0 <= r.score <= 1 for r in rows)
        judged = [r for r in rows if r.held_out and known[r.doc_id][1] and r.lang_pred != "und"]
        assert sum(r.lang_pred == known[r.doc_id][1] for r in judged) >= 0.97 * len(judged)
        assert all(r.lang_pred == "und" for r in rows if not any(c.isalpha() for c in known[r.doc_id][0] or ""))


def test_counts_of_long_texts_match_short_pieces(monkeypatch):
    text = "The quick, brown fox; " * 50
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "PIECE", 17)
    cut = language.ngram_counts(text)
    assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()


def test_languages_without_training_rows(spark):
    docs = spark.createDataFrame([("abc", None), (None, "en")], "text string, lang string")
    profiles = language.learn_profiles(docs)
    assert [r.lang_pred for r in language.identify_languages(docs, profiles).collect()] == ["und", "und"]


def test_positive_unlabelled_fit_finds_hidden_positives():
    r = np.random.default_rng(0)
    toxic = lambda: np.unique(np.append(r.integers(5, 50, 5), r.integers(0, 5)))
    clean = lambda: np.unique(r.integers(5, 50, 5))
    w = toxicity.fit_positive_unlabelled([toxic() for _ in range(100)], [toxic() if i % 10 == 0 else clean() for i in range(1000)], 50, 0.1)
    score = lambda x: w[x].sum() + w[-1]
    assert np.mean([score(toxic()) > 0 for _ in range(200)]) > 0.95 and np.mean([score(clean()) < 0 for _ in range(200)]) > 0.95


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "fine words"), (2, "fine words")], "doc_id long, text string")
    labels = spark.createDataFrame([(2, None)], "doc_id long, toxic int")
    assert sorted(toxicity.drop_toxic(docs, labels).collect(), key=str) == sorted(docs.collect(), key=str)
    assert toxicity.drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_copies_neither_hide_a_language_nor_fill_its_profile(spark):
    # Made-up texts: each language has one or two of them, copied far beyond the size of the sample.
    texts = [(f"{a}{b} {b}{a}{a}", a) for a in "abcdefgh" for b in "xy"[: 1 + (a > "d")]]
    docs = spark.createDataFrame(texts, "text string, lang string")
    copied = docs.join(spark.range(50), how="cross").select("text", "lang")
    few, many = (language.learn_profiles(d, documents=5) for d in (docs, copied))
    assert (few.grams == many.grams).all() and (few.ranks == many.ranks).all()
    assert all((ranks < many.size).any() for ranks in many.ranks)


def test_toxic_words_inside_clauses_without_spaces(spark):
    # Made-up clauses: the abusive word always stands behind the sixth character.
    clause = lambda i: "".join("山川花鳥風月雨雪春夏秋冬"[(i * k + k * k) % 12] for k in range(1, 11))
    docs = spark.createDataFrame([(i, clause(i) + ("馬鹿野郎" if i % 5 == 0 else "") + clause(i + 7)) for i in range(300)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()) == [i for i in range(300) if i % 5]
    assert "idio" in toxicity.stems("you" * 9 + "idiot")


@pytest.mark.parametrize("end", ["", "</w>"])
def test_streamed_words_of_random_vocabularies_equal_plain_merging(end, monkeypatch):
    """Made-up vocabularies of a few letters, whose merges reach far, read with the smallest buffer."""
    monkeypatch.setattr(bpe, "STRIDE", 0)
    r = random.Random(8)
    for size in (3, 6, 12, 25) * 40:
        letters = r.choice(["ab", "abc"])
        tokens = {c: i for i, c in enumerate(dict.fromkeys(x + e for x in bpe.byte_letters() for e in ("", end)))}
        merges, usable = [], list(dict.fromkeys([*letters, *(x + end for x in letters)]))
        for _ in range(200):
            a, b = r.choice(usable), r.choice(usable)
            if len(merges) < size and not (end and a.endswith(end)) and a + b not in tokens:
                tokens[a + b] = len(tokens)
                merges.append([a, b])
                usable.append(a + b)
        ours = bpe.Tokenizer(json.dumps({"model": {"vocab": tokens, "merges": merges, "end_of_word_suffix": end}, "decoder": {"type": "" if end else "ByteLevel"}}))
        for _ in range(40):
            word = bytes(r.choice(letters.encode()) for _ in range(r.randrange(1, 40)))
            plain = ours._merge([*(ours.byte_ids[x] for x in word[:-1]), ours.last_ids[word[-1]]])
            assert list(ours.stream(word)) == plain
