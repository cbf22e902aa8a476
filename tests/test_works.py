from __future__ import annotations

import random
from collections import defaultdict

from marquee.plans.works import merge_duplicate_titles
from marquee.schemas import ALL_TABLES


def test_works_equal_joining_all_pairs(spark):
    """Chains of duplicates, a host on everything, accents and letter case, and unrated titles."""
    rng = random.Random(6)
    names = ["Ape", " ape", "APE  ", "Élan", "élan", "Bee", "Bee two", "bee  Two"]
    basics = [(f"tt{i:03}", rng.choice(["movie", "short"]), rng.choice(names), "x", 0, rng.choice(["2000", "2001"]), None, 9, None)
              for i in range(150)]
    basics += basics[:20] + [("tt001", "movie", "Bee", "x", 0, "2000", None, 9, None)]
    credits = [(f"tt{i:03}", 1, "host", "self", None, None) for i in range(0, 160, 9)]
    credits += [(f"tt{rng.randrange(160):03}", 2, f"nm{rng.randrange(60)}", "actor", None, None) for _ in range(300)]
    ratings = [(f"tt{rng.randrange(150):03}", rng.randrange(0, 100) / 10, rng.randrange(0, 900)) for _ in range(120)]
    ratings += ratings[:30]

    people, keys, parent = defaultdict(set), defaultdict(set), {}
    for tconst, _, who, *_ in credits:
        people[tconst].add(who)
    for tconst, kind, name, _, _, year, *_ in basics:
        keys[tconst].add((" ".join(name.lower().split()), year, kind))
        parent[tconst] = tconst

    def root(t):
        return t if parent[t] == t else root(parent[t])

    for a in keys:
        for b in keys:
            if keys[a] & keys[b] and people[a] & people[b]:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    want = defaultdict(list)
    for t in sorted(parent):
        want[root(t)].append(t)
    assert max(map(len, want.values())) > 5
    valid = {r for r in ratings if r[1] > 0 and r[2] > 0}
    got = merge_duplicate_titles(*(spark.createDataFrame(rows, ALL_TABLES[t]) for t, rows in (
        ("title_basics", basics), ("title_principals", credits), ("title_ratings", ratings)))).collect()
    assert {r["work_id"]: r["tconsts"] for r in got} == want and len(got) == len(want)
    for row in got:
        own = [r for r in valid if r[0] in row["tconsts"]]
        votes = sum(r[2] for r in own)
        assert row["votes"] == (votes or None)
        assert row["weighted_rating"] is None if not own else abs(row["weighted_rating"] - sum(r[1] * r[2] for r in own) / votes) < 1e-9
