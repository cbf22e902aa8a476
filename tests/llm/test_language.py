from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from marquee.llm.language import (
    BUCKETS,
    EVIDENCE_BYTES,
    UNKNOWN,
    LanguageModel,
    _margins,
    codewords,
    held_out,
    identify_languages,
    language_job,
    learn_languages,
)
from marquee.llm.word_arrays import blocks
from tests.llm.corpus import ODD_TEXTS, documents


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = language_job(spark, sf001).where("held_out").join(documents, "doc_id").select("lang", "lang_pred").collect()
    assert len(rows) > 150
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_mixed_and_unlearned_languages_are_flagged(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = learn_languages(docs.where(~held_out()))
    clean = identify_languages(docs.where(held_out()), model)
    assert clean.where("ambiguous").count() <= 0.01 * clean.count()
    own = {lang: [r["text"][:400] for r in docs.where((docs.lang == lang) & (docs.n_chars > 600)).limit(10).collect()]
           for lang in ("en", "fr", "de")}
    mixed = [" ".join(pair) for a, b in (("en", "fr"), ("de", "en"), ("fr", "de")) for pair in zip(own[a], own[b])]
    foreign = ["Η γλώσσα είναι το κύριο μέσο επικοινωνίας των ανθρώπων " * 3, "Ez egy magyar nyelvű szöveg, amely elég hosszú " * 3]
    flagged = identify_languages(documents(spark, mixed + foreign), model).where("ambiguous").select("doc_id").collect()
    assert len(flagged) >= 0.9 * len(mixed) + 2 and {len(mixed), len(mixed) + 1} <= {r["doc_id"] for r in flagged}


def test_a_long_text_is_judged_like_its_parts(spark):
    sample = documents(spark, ["the cat and the dog", "le chat et la souris"] * 5, ["en", "fr"] * 5)
    rows = identify_languages(documents(spark, ["the cat and " * 400_000, "the cat and " * 40]), learn_languages(sample)).collect()
    assert abs(rows[0]["fit"] - rows[1]["fit"]) < 0.01 and rows[0]["lang_pred"] == rows[1]["lang_pred"] == "en"


def test_codewords_correct_an_error():
    for languages in (4, 6, 30):
        codes = codewords(languages)
        apart = [int((a != b).sum()) for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= 3
        assert np.all(codes.min(axis=0) < codes.max(axis=0))


def test_odd_texts_and_models(spark):
    docs = documents(spark, ODD_TEXTS + ["123 456 !?"])
    # Made-up two-language sample.
    sample = documents(spark, ["the cat and the dog", "le chat et la souris"] * 5 + [None], ["en", "fr"] * 5 + ["en"])
    for model in (learn_languages(sample), learn_languages(sample.where("lang = 'en'")), learn_languages(sample.limit(0))):
        rows = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
        assert len(rows) == len(ODD_TEXTS) + 1
        for i, text in enumerate(ODD_TEXTS + ["123 456 !?"]):
            if not any(map(str.isalpha, text or "")) or not model.languages:
                assert (rows[i]["lang_pred"], rows[i]["score"]) == (UNKNOWN, 0.0)
            else:
                assert rows[i]["lang_pred"] in model.languages and 0 < rows[i]["score"] <= 1
    assert identify_languages(docs.limit(0), learn_languages(sample)).count() == 0


def test_carried_columns(spark):
    docs = documents(spark, ["a b", None])
    model = learn_languages(docs)
    rows = identify_languages(docs, model, carry=["lang", "source"]).orderBy("doc_id").collect()
    assert rows[0]["text"] == "a b" and rows[1]["text"] is None and rows[1]["carried"]["source"] == "src1"


def test_evidence_of_few_texts_is_in_memory_at_once():
    taken = []

    class Weights(np.ndarray):
        def take(self, indices, **how):
            taken.append(len(indices))
            return np.asarray(self).take(indices, **how)

    model = LanguageModel(["de", "en"], codewords(2), np.ones((BUCKETS, 1), np.float32).view(Weights))
    block = next(blocks(pa.array(["", *["some text " * 50] * 1500, ""])))
    assert _margins(model, block)[:, 0].tolist() == [0, *[1] * 1500, 0]
    assert sum(taken) == 1500 * 500 and max(taken) <= EVIDENCE_BYTES + 500
