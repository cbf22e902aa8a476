from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages, run
from marquee.llm.bpe import coder_of, default_tokenizer
from tests.llm.corpus import SCHEMA

PROSE = "the quick brown fox number {0} jumps over a lazy dog while {0} birds watch it from tree {0} near river {0}"


def test_each_stage_takes_effect(spark, scratch_dir):
    passage = " ".join(f"item{i}" for i in range(20))
    texts = {
        0: PROSE.format("one"), 1: "12345 !!", 2: None,  # no language
        3: PROSE.format("two") + "\n" + PROSE.format("one"),  # repeats a line
        4: passage,  # a benchmark item
        5: "\n".join(PROSE.format(f"n{i}") for i in range(40)) + "\nx y " + passage,  # holds one, in much other text
        6: PROSE.format("one"),  # an exact copy
    }
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    coder = coder_of(default_tokenizer())
    got = {r["doc_id"]: coder.decode(np.array(r["ids"]), np.array([len(r["ids"])])).to_pylist()[0]
           for r in run(spark, scratch_dir).collect()}
    assert set(got) == {0, 3, 5}
    assert got[0] == texts[0] and got[3] == PROSE.format("two")
    assert "item" not in got[5] and "n39" in got[5]


def test_language_stage_follows_the_prediction(spark, sf0001):
    """A made-up sentence in a language without labels goes; without any labels nothing does."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    greek = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "lang": F.lit(None).cast("string"),
                                       "text": F.lit("Η γλώσσα είναι το κύριο μέσο επικοινωνίας των ανθρώπων " * 4)})
    kept = keep_known_languages(spark, docs.union(greek), sf0001)
    assert kept.where("doc_id = -1").count() == 0 and kept.count() >= 0.97 * docs.count()
    unlabelled = docs.union(greek).withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, unlabelled, sf0001).count() >= kept.count() + 1


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    """Whatever they are called."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns(
        {name: F.lit(i) for i, name in enumerate(["a-b", "a b", "a.b", "_", "none", "carried", "key", "n", "words", "kept"])})
    for name, stage in STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert 0 < out.count() <= docs.count()
