from __future__ import annotations

import re

from marquee.llm.contamination import mark_benchmark_passages
from tests.llm.corpus import ODD_TEXTS, documents, passage_texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width):
    own, hit, names = words(text), set(), set()
    for item, told in items:
        told = words(told)
        n = min(width, len(told))
        for at in range(len(told) - n + 1 if n else 0):
            for i in range(len(own) - n + 1):
                if own[i:i + n] == told[at:at + n]:
                    hit.update(range(i, i + n))
                    names.add(str(item))
    return len(own), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(own)


def test_matches_brute_force(spark):
    texts = passage_texts(5, documents=40, words=5) + ODD_TEXTS
    items = [(1, "W1, w2 w3"), (2, texts[7]), (10, texts[9]), (3, "word"), (4, None), (5, "..."), (6, "É é"),
             (1, "w1 w2 w3"), (8, " ".join(f"w{i % 5}" for i in range(30)))]
    got = mark_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 6)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == {
        i: expected(t, items, 6) for i, t in enumerate(texts)}


def test_parts_and_tasks_change_nothing(spark, monkeypatch):
    """Twelve small automata and few stretches for each task; repeated ids with other texts, a missing id."""
    texts = passage_texts(7, documents=60, words=6) + ["w1"]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:12])] + [(99, "w2"), (98, "w3 w4")], "item_id long, text string")
    docs = spark.createDataFrame([(None if i == 20 else i // 2, t) for i, t in enumerate(texts + texts[:9])], "doc_id long, text string")
    one = sorted(map(str, mark_benchmark_passages(docs, items, 5).collect()))
    monkeypatch.setattr("marquee.llm.contamination.AUTOMATON_BYTES", 100)
    monkeypatch.setattr("marquee.llm.contamination.STRETCHES", 7)
    assert sorted(map(str, mark_benchmark_passages(docs, items, 5).collect())) == one
    assert len(one) == len(texts) + 9


def test_cut_text_and_carried_columns(spark):
    docs = documents(spark, ["keep, One two THREE. four keep", None])
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    rows = mark_benchmark_passages(docs, items, 3, carry=["lang", "n_chars"]).orderBy("doc_id").collect()
    assert rows[0]["text"] == "keep,  keep" and rows[0]["carried"]["lang"] == "en"
    assert rows[1]["text"] is None


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert mark_benchmark_passages(documents(spark, ["a b"]), items).first()["contaminated"] is False
    assert mark_benchmark_passages(documents(spark, []), items).count() == 0
