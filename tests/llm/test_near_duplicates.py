from __future__ import annotations

import random
import re

import pytest

from marquee.llm.near_duplicates import group_near_duplicates
from tests.llm.corpus import ODD_TEXTS, documents


def expected(texts, size, percent):
    """All pairs compared, and links followed."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = []
    for _ in range(150):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 90))]
        if texts and rng.random() < 0.75:
            words = (rng.choice(texts) or "x").split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"W{rng.randrange(500)}"
        texts.append(" ".join(words))
    texts += ODD_TEXTS + ODD_TEXTS
    got = {r["doc_id"]: tuple(r)[1:] for r in group_near_duplicates(documents(spark, texts), size, percent).collect()}
    assert got == expected(texts, size, percent)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_copies_that_changed_in_their_own_ways(spark):
    """Copies of one text around the limit; some took over the changes of another copy."""
    rng = random.Random(11)
    base = [f"b{i}" for i in range(200)]
    texts = []
    for i in range(120):
        words = list(base) if i % 4 else (texts[rng.randrange(len(texts))].split() if texts else list(base))
        for _ in range(rng.choice([2, 5, 6, 7]) if i % 4 else 3):
            words[rng.randrange(len(words))] = f"own{i}-{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    got = {r["doc_id"]: tuple(r)[1:] for r in group_near_duplicates(documents(spark, texts), 3, 85).collect()}
    want = expected(texts, 3, 85)
    assert len({component for _, component, _ in want.values()}) > 10
    assert got == want
