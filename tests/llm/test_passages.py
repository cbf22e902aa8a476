from __future__ import annotations

import re

import pyarrow as pa
import pytest

from marquee.llm.passages import level_lengths, remove_repeated_passages
from marquee.llm.word_arrays import blocks, words_of
from tests.llm.corpus import ODD_TEXTS, documents, passage_texts


def expected(texts, width):
    """Brute force over all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for doc, own in enumerate(words):
        for i in range(len(own) - width + 1):
            first.setdefault(tuple(own[i:i + width]), doc)
    out = {}
    for doc, own in enumerate(words):
        gone = set()
        for i in range(len(own) - width + 1):
            if first[tuple(own[i:i + width])] < doc:
                gone.update(range(i, i + width))
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


@pytest.mark.parametrize("width", [3, 13])
def test_matches_brute_force(spark, width):
    texts = passage_texts(width) + ODD_TEXTS + ODD_TEXTS
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(documents(spark, texts), width).collect()}
    assert got == expected(texts, width)


def test_levels_about_double():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(50) == [7, 13, 25, 50]
    assert level_lengths(3) == [3]


def test_empty_table_and_clashing_columns(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    clash = documents(spark, ["a b c"]).selectExpr("*", "1 AS keys", "2 AS key", "3 AS n_words")
    assert remove_repeated_passages(clash).first()["text"] == "a b c"


def test_words_of_a_long_text_are_found_in_slices():
    """Also where a slice would end inside a long word."""
    text = ("one two  three\n" * 30_000 + "x" * 3_000_000 + " four " * 200_000).encode()
    found = words_of(next(blocks(pa.array([text.decode()]))))
    assert [text[a:b] for a, b in zip(found.starts, found.ends)] == text.split()
    assert found.bounds.tolist() == [0, len(text.split())]
    short = words_of(next(blocks(pa.array(["four one"]))))
    assert short.hashes.tolist() == [found.hashes[-1], found.hashes[0]]
