"""What each quality filter removes, in every order in which the filters can run.

A document's failures are a mask with a bit for each filter.  The masks of a part of the
corpus make a decision diagram with a level for each filter, whose nodes hold the number of
documents below them.  In the order of the levels, the path on which every filter is passed
tells what each step keeps and removes.  Swapping two adjacent levels gives the diagram of
another order from the one before, and a chain of such swaps visits them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stages import read_documents, stored
from marquee.llm.word_arrays import blocks, words_of
from marquee.sources.tables import table_path

#: A too short, B repetitive, C shouting, D markup signs, E a copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 3
SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
COPY = 1 << FILTERS.index("E")
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def _distinct_words(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Number of different words of each text."""
    shift = np.uint64(64 - texts.bit_length())
    keys = np.sort(owner.astype(np.uint64) << shift | hashes & (np.uint64(1) << shift) - np.uint64(1))
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return np.bincount((keys[first] >> shift).astype(np.int64), minlength=texts)


def _find_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            texts, data, offsets = block.last - block.first, block.data, block.offsets
            words = words_of(block)
            n_words = np.diff(words.bounds)

            def count(of_byte: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(of_byte)])[offsets])

            distinct = _distinct_words(words.hashes, words.text_of_each(), texts)
            failed = (n_words < LEAST_WORDS) * 1
            failed |= (100 * distinct < LEAST_DISTINCT_PERCENT * n_words) * 2
            capitals = count((data >= ord("A")) & (data <= ord("Z")))
            failed |= (100 * capitals > MOST_CAPITAL_PERCENT * count(data & 0xC0 != 0x80)) * 4
            failed |= (count(SIGNS[data]) > 0) * 8
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
            own = batch.slice(block.first, texts)
            yield pa.RecordBatch.from_arrays(
                [own["doc_id"], own["part"], pa.array(failed.astype(np.int32)), pa.array(digests, pa.binary())],
                ["doc_id", "part", "failed", "digest"])


def count_failures(documents: DataFrame, labels: DataFrame, part_column: str = "lang") -> DataFrame:
    """Documents of each ``part`` by the mask of filters that they fail: ``n``, ``good``, ``toxic``.

    The filters are ``FILTERS`` on whole texts; a null text counts as empty and a null part
    as the empty string.  A text is a copy if a smaller ``doc_id`` has the same one, in any
    part; of rows that share id and text, one is the original.  Of several labels of a
    document the highest counts, and without one it is neither good nor toxic.
    """
    found = documents.select("doc_id", F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), "text")
    found = found.mapInArrow(_find_failures, "doc_id long, part string, failed int, digest binary")
    labels = labels.groupBy("doc_id").agg(*(
        F.max((F.col(told) == 1).cast("int")).alias(name) for name, told in (("good", "quality"), ("toxic", "toxic"))))
    marked = stored(found.join(labels, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    # All but the first of equal texts are copies: take each as one, then put the first ones right.
    told = ["part", "failed", "good", "toxic"]
    every = marked.groupBy(*told).agg(F.count("*").alias("n"))
    firsts = (marked.groupBy("digest").agg(F.min(F.struct("doc_id", *told)).alias("first"))
              .groupBy(*(F.col(f"first.{c}").alias(c) for c in told)).agg(F.count("*").alias("n")))
    as_copies = every.union(firsts.withColumn("n", -F.col("n"))).withColumn("failed", F.col("failed").bitwiseOR(COPY))
    return as_copies.union(firsts).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


class Node:
    """Documents that took one way down to a level; ``passed`` and ``failed`` are its nodes below."""

    __slots__ = ("passed", "failed", "total")

    def __init__(self, passed, failed, total: tuple[int, ...]):
        self.passed, self.failed, self.total = passed, failed, total


class FailureDiagram:
    """Decision diagram of failure masks; equal nodes of a level are one."""

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        nothing = (0,) * len(next(iter(counts.values())))
        ends = {}
        row = [ends.setdefault(total, Node(None, None, total))
               for total in (counts.get(mask, nothing) for mask in range(1 << len(filters)))]
        self.levels: list[dict[tuple[int, int], Node]] = []
        # From the last filter up, each level joins the masks that differ in its bit only.
        for _ in filters:
            half, level = len(row) // 2, {}
            row = [self._node(level, row[i], row[half + i]) for i in range(half)]
            self.levels.insert(0, level)
        self.root = row[0]

    @staticmethod
    def _node(level: dict, passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in level:
            level[key] = Node(passed, failed, tuple(a + b for a, b in zip(passed.total, failed.total)))
        return level[key]

    def swap(self, at: int) -> None:
        """Exchange the filters of levels ``at`` and ``at + 1``; nodes above stay as they are."""
        upper, lower = {}, {}
        for node in self.levels[at].values():
            low, high = node.passed, node.failed
            node.passed = self._node(lower, low.passed, high.passed)
            node.failed = self._node(lower, low.failed, high.failed)
            upper[id(node.passed), id(node.failed)] = node
        self.levels[at:at + 2] = upper, lower
        self.order[at], self.order[at + 1] = self.order[at + 1], self.order[at]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the totals it keeps and removes."""
        node = self.root
        for name in self.order:
            yield name, node.passed.total, node.failed.total
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places of the adjacent swaps that lead through all orders of ``n`` things."""
    if n < 2:
        return
    down, inner = True, adjacent_swaps(n - 1)
    while True:
        # The last thing walks through all the others, then those change places once.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        place = next(inner, None)
        if place is None:
            return
        yield place + 1 if down else place
        down = not down


def _audit(part: pd.DataFrame) -> pd.DataFrame:
    counts = {int(row.failed): (int(row.n), int(row.good), int(row.toxic)) for row in part.itertuples()}
    diagram = FailureDiagram(FILTERS, counts)
    rows, fails, alone, shapley = [], {}, {}, dict.fromkeys(FILTERS, 0)
    for place in (None, *adjacent_swaps(len(FILTERS))):
        if place is not None:
            diagram.swap(place)
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((order, step, name, kept[0], *removed))
            shapley[name] += removed[0]
            if step == 1:
                fails[name] = removed[0]
            if step == len(FILTERS):
                alone[name] = removed[0]
    audited = pd.DataFrame(rows, columns=["filter_order", "step", "name", "kept", "removed", "good_lost", "toxic_lost"])
    audited["redundant"] = audited["name"].map(fails) - audited["removed"]
    audited["unique_fails"], audited["shapley"] = audited["name"].map(alone), audited["name"].map(shapley)
    return audited.drop(columns="name").assign(part=part["part"].iloc[0])


def audit_filters(failures: DataFrame) -> DataFrame:
    """What each step removes and keeps, for each part and each order of the filters.

    ``failures`` has ``part``, ``failed``, ``n``, ``good`` and ``toxic``, a row for each mask at
    most.  Each part gives all orders, five steps each: documents ``kept`` after the step and
    ``removed`` in it; ``redundant``, which fail its filter but went before; ``unique_fails``,
    which fail no other; good and toxic documents lost; and ``shapley``, what the filter
    removes summed over all orders.  A table without parts gives no rows.
    """
    return failures.groupBy("part").applyInPandas(_audit, STEPS)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five quality filters interact on the documents of each language."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return audit_filters(count_failures(read_documents(spark, tables_dir), labels))
