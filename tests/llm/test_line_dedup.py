from __future__ import annotations

import random
import re

from marquee.llm.line_dedup import LEAST_WORDS, _lines, remove_repeated_lines
from tests.llm.corpus import ODD_TEXTS, documents


def one_edit(a, b):
    """At most one word inserted, deleted or replaced, by trying each place."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts):
    seen, out = [], {}
    for doc, text in enumerate(texts):
        if text is None:
            out[doc] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = line.split()
            gone = words in seen or len(words) >= LEAST_WORDS and any(
                one_edit(words, s) for s in seen if len(s) >= LEAST_WORDS)
            if words:
                seen.append(words)
            if not gone:
                kept.append(line)
        out[doc] = "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(7)
    lines, texts = [], []
    for _ in range(60):
        own = []
        for _ in range(rng.randrange(8)):
            words = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 14))]
            if lines and rng.random() < 0.6:
                words = list(rng.choice(lines))
                for _ in range(rng.randrange(3)):
                    at = rng.randrange(len(words) + 1)
                    words[at:at + rng.randrange(2)] = [f"w{rng.randrange(40)}"] * rng.randrange(2)
            lines.append(words)
            own.append(rng.choice([" ", "  ", "\t"]).join(words))
        texts.append("\n".join(own))
    texts += [t for t in ODD_TEXTS if t is None or "　" not in t] + ["a b c d e f"] * 3
    rows = remove_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == expected(texts)
    assert all(r["lines_removed"] == len((texts[r["doc_id"]] or "").split("\n")) - len(r["text"].split("\n"))
               for r in rows if r["text"])


def test_copies_of_short_lines_go_and_blank_lines_stay(spark):
    texts = ["All rights reserved.\n\none two", "one  two\n\nAll rights reserved.\none three"]
    rows = {r["doc_id"]: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i]["text"] for i in (0, 1)] == [texts[0], "\none three"]
    assert [rows[i]["lines_removed"] for i in (0, 1)] == [0, 2]


def test_scripts_without_spaces(spark):
    # Made-up lines: a first one, its copy, one with a letter replaced, and one of other words.
    texts = ["今天我们在公园里看见了一只白猫。", "今天我们在公园里看见了一只白猫。", "今天我们在公园里看见了一只黑猫。", "明天他想去图书馆借两本新书。",
             "วันนี้เราเห็นแมวสีขาวในสวน", "วันนี้เราเห็นแมวสีขาวในสวน", "วันนี้เราเห็นแมวสีขาวในสวย", "พรุ่งนี้เขาจะไปห้องสมุด",
             "カードを机の上に置いてください", "カードを机の下に置いてください", "第一章", "第二章", "第一章"]
    rows = remove_repeated_lines(documents(spark, texts)).where("lines_removed = 1").collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 5, 6, 9, 12}


def test_repeated_rows_clashing_names_and_empty_table(spark):
    docs = documents(spark, ["a b c d e f\nx", "a b c d e g\ny"]).selectExpr("*", "1 AS line_key", "2 AS d")
    rows = remove_repeated_lines(docs.unionByName(docs)).collect()
    assert sorted(r["text"] for r in rows) == ["a b c d e f\nx"] * 2 + ["y"] * 2
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_white_space_is_tidied_within_lines(spark):
    texts = ["  a  b\t c \n\n \t d\r\ne\x0bf ", "a b   c\n d", "a b\nc d", "a \u2028 b\x85 c", "", " ", "\n \n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["line_no"]): (r["line"], r["words"]) for r in _lines(rows).collect()}
    lines = {(i, n): [w for w in re.split(r"[ \t\x0b\f\r]+", line) if w]
             for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"))}
    assert got == {place: (" ".join(words), len(words)) for place, words in lines.items()}
