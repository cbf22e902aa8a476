"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up odd texts: missing, empty, blank, one word, mixed white space, upper case, accents.
ODD_TEXTS = [None, "", "   ", "\n\n", "word", "Word", "a\tb\x0bc\r\nd  e", "É é ÀÉ çA", "x" * 5000, "a " * 3000,
             "　 wide space", "🙂 🙂🙂 ok", "A.B,C;d-e_f"]


def documents(spark, texts, lang=None, **extra):
    """A documents table with ids 0, 1, ... in the order of ``texts``, dealt over partitions."""
    rows = [(i, t, lang[i] if lang else "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.repartition(3) if rows else df


def passage_texts(seed: int, documents: int = 60, words: int = 12, length: int = 60) -> list[str]:
    """Texts from few words, so that windows repeat, some holding passages of earlier ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(words)]
    texts: list[list[str]] = []
    for _ in range(documents):
        own = rng.choices(vocabulary, k=rng.randrange(length))
        if texts and rng.random() < 0.7:
            other = rng.choice(texts)
            start = rng.randrange(len(other) + 1)
            at = rng.randrange(len(own) + 1)
            own[at:at] = other[start:start + rng.randrange(40)]
        texts.append(own)
    return [rng.choice([" ", "\n", "  "]).join(t) for t in texts]
