"""The corpus pipeline on tables made up for the test: each stage's decision shows in the result."""

import random
import struct

import corpus_pipeline
from marketlab.llm import toxicity

WORDS = "river stone maple harbor lantern meadow copper violet thunder pepper willow garden silver candle orchard saddle".split()


def _text(i, n=40):
    rng = random.Random(i)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_stages_keep_clean_texts_and_act_on_the_rest(spark, tmp_path):
    # Every tenth document is abusive, 200 repeats 1, and 201 holds an invented password.
    rows = [(i, ("vile scum filth " * 12 if i % 10 == 0 else "") + _text(i), "en", f"s{i % 2}", 0) for i in range(1, 200)]
    rows += [(200, rows[0][1], "en", "s1", 0), (201, _text(201) + " password=hunter2hunter2", None, None, 0), (202, None, None, None, None), (203, "", "en", "s0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 10 == 0)) for i in range(1, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = docs
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "near_copies", "secrets"):
        kept = stages[name](spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not any(i % 10 == 0 for i in texts if i < 200)
    assert len({1, 200} & set(texts)) == 1 and {2, 3, 5, 201} <= set(texts)
    assert "hunter2" not in texts[201]

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= set(texts)
    assert all(len(struct.unpack(f"<{r.n_tokens}I", r.token_ids)) == r.n_tokens for r in out)


def test_a_few_toxic_labels_reject_no_clean_text(spark):
    """Too few examples to tell toxic words apart: nothing is rejected, however high their share."""
    docs = spark.createDataFrame([(i, _text(i)) for i in range(12)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 12
