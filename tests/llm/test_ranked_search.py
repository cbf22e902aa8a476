from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm.ranked_search import index_terms, search_index
from tests.llm.corpus import ODD_TEXTS, documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(texts, items, k):
    counts = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    rows = set()
    for item in {i for i, _ in items}:
        scores = []
        for doc, own in counts.items():
            m = 10 + 90 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in {t for i, text in items if i == item for t in terms(text)} if own[t])
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("terms_at_once", [1_000_000, 150])
def test_like_scoring_every_document(spark, terms_at_once):
    """Frequent and rare words, copies that tie, odd texts, repeated items and an item without words."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    odds = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, odds, k=rng.randrange(80))) for _ in range(400)]
    texts += texts[:30] + ODD_TEXTS + ["The É é, THE ÀÉ's x_y a.b 12"]
    items = [(i, " ".join(rng.choices(words, odds, k=rng.randrange(1, 25)))) for i in range(40)]
    items += [(3, "w250 w1"), (50, "w0"), (51, "..."), (52, None), (53, "é THE 12 the")]
    found = search_index(index_terms(documents(spark, texts)), spark.createDataFrame(items, "item_id long, text string"),
                         k=7, terms_at_once=terms_at_once).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == by_hand(texts, items, 7)


def test_named_items_and_empty_tables(spark):
    docs = index_terms(documents(spark, ["one two", "two three"]))
    items = spark.createDataFrame([("a", "two one"), (None, "two")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search_index(docs, items).orderBy("rank").collect()] == [("a", 1, 0), ("a", 2, 1)]
    assert search_index(docs, items.where("false")).count() == 0
    assert search_index(docs.where("false"), items).count() == 0
