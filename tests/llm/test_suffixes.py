from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.suffixes import _sides, _stretches, remove_repeated_strings
from marquee.llm.word_arrays import blocks
from tests.llm.corpus import ODD_TEXTS, documents, passage_texts


def expected(texts, length):
    """Brute force over all strings."""
    data, first, out = [(t or "").encode() for t in texts], {}, {}
    for doc, own in enumerate(data):
        for i in range(len(own) - length + 1):
            first.setdefault(own[i:i + length], doc)
    for doc, own in enumerate(data):
        gone = bytearray(len(own))
        for i in range(len(own) - length + 1):
            if first[own[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (len(own), sum(gone), runs, bytes(b for b, g in zip(own, gone) if not g))
    return out


@pytest.mark.parametrize("length, sampled, words", [(50, 20, 40), (12, 5, 12), (9, 4, 3)])
def test_matches_brute_force(spark, length, sampled, words):
    texts = passage_texts(length, documents=80, words=words) + ODD_TEXTS + ["é" * 40, "aé" * 30, "é" * 41] + ODD_TEXTS
    got = remove_repeated_strings(documents(spark, texts), length, sampled).collect()
    assert {r["doc_id"]: (*tuple(r)[1:4], bytes(r["kept"])) for r in got} == expected(texts, length)


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0


def test_only_sides_that_a_string_reaches_over_are_named():
    """A text of exactly one string has no string with half of its other bytes on the short side."""
    text = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=50))
    block = next(blocks(pa.array(["-" * 40 + text + "+" * 40])))
    stretches = _stretches(block, 50, 20)
    one = np.flatnonzero((stretches.first <= 40) & (stretches.last >= 40))
    alone = stretches._replace(first=np.array([40]), last=np.array([40]), texts=np.array([0]), leaders=stretches.leaders[one])
    at = int(np.flatnonzero(stretches.tuples[40:71].view(np.int64) == alone.leaders)[0])
    left, right, again = _sides(alone, np.array([0]), 50, 20)
    assert [left[0].is_valid, right[0].is_valid, again[0].as_py()] == [at >= 15, at <= 15, False]
