from __future__ import annotations

import random
import re
from itertools import permutations

from marquee.llm.filter_audit import FILTERS, FailureDiagram, adjacent_swaps, audit_filters, count_failures
from tests.llm.corpus import ODD_TEXTS, documents


def failures(doc_id, text, texts):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    told = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": text in texts[:doc_id]}
    return {name for name, fails in told.items() if fails}


def by_hand(texts, langs, labels):
    texts, rows = [t or "" for t in texts], {}
    failed = [failures(i, t, texts) for i, t in enumerate(texts)]
    for part in {lang or "" for lang in langs}:
        own = [i for i, lang in enumerate(langs) if (lang or "") == part]
        removed = {}
        for order in map("".join, permutations(FILTERS)):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                removed[order, name] = len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(name in failed[i] for i in own) - len(gone),
                    sum(failed[i] == {name} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (_, order, step), row in rows.items():
            if _ == part:
                row.append(sum(n for (_, name), n in removed.items() if name == order[step - 1]))
    return {key: tuple(row) for key, row in rows.items()}


def test_like_running_every_order(spark):
    rng = random.Random(2)
    words = ["one", "Two", "three", "FOUR", "five#", "six", "é", *(f"w{i}" for i in range(400))]
    texts = [rng.choice([" ", "\n"]).join(rng.choices(words[:rng.choice([5, 400])], k=rng.randrange(150, 450)))
             for _ in range(120)]
    texts += rng.choices(texts, k=40) + ODD_TEXTS + ODD_TEXTS[:5]
    langs = rng.choices(["en", "de", None, ""], k=len(texts))
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}
    table = spark.createDataFrame([(i, *told) for i, told in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(count_failures(documents(spark, texts, langs), table)).collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(row)[:3]: tuple(row)[3:] for row in got} == by_hand(texts, langs, labels)


def test_swaps_visit_every_order_and_keep_the_diagram_right():
    rng = random.Random(4)
    counts = {mask: (rng.randrange(4),) for mask in range(16) if rng.random() < 0.7}
    diagram, seen = FailureDiagram("ABCD", counts), set()
    for place in (None, *adjacent_swaps(4)):
        if place is not None:
            diagram.swap(place)
        seen.add("".join(diagram.order))
        gone = 0
        for name, kept, removed in diagram.steps():
            bit = 1 << "ABCD".index(name)
            assert removed[0] == sum(n for mask, (n,) in counts.items() if mask & bit and not mask & gone)
            gone |= bit
            assert kept[0] == sum(n for mask, (n,) in counts.items() if not mask & gone)
    assert len(seen) == 24


def test_repeated_rows_and_empty_tables(spark):
    docs, labels = documents(spark, ["a", "b"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    twice = audit_filters(count_failures(docs.union(docs), labels))
    assert {r["removed"] for r in twice.where("filter_order = 'EABCD' AND step = 1").collect()} == {2}
    assert audit_filters(count_failures(docs.where("false"), labels)).count() == 0
