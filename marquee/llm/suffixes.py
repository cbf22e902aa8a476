"""Remove byte strings that an earlier document already holds.

Two documents share a string of ``length`` bytes when two of their suffixes begin alike.
Sorting all suffixes would move every byte several times over, so only sampled ones are
named, as in a difference cover: a sample such that two equal strings are both sampled at
the same distance from their start.  Here the content chooses it.  Each string is led by
the smallest hash among its ``SAMPLED``-byte substrings, which its neighbours mostly share.

1. Name the sampled tuples, and keep those that occur in two documents.
2. Name the longer stretch around each, made of all strings that one tuple leads.  Most
   repeats are whole stretches and are settled here.
3. Where two different stretches agree around their tuple far enough to share a string, a
   repeat begins or ends between them.  Only there the remaining strings are named one by
   one and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stages import discard, read_documents, session_conf, stored
from marquee.llm.word_arrays import (
    BYTE_VALUES,
    MIX,
    SMALL_BLOCK_BYTES,
    Block,
    blocks,
    every_window,
    sliding_min,
    whole_windows,
    window_hashes,
)

LENGTH = 50
SAMPLED = 20
#: Joins whose partitions all stay below this size are hashed, not sorted.
HASHED_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB"}
#: Stretches whose surroundings are searched at once.
STRETCHES_AT_ONCE = 2048


class Stretches(NamedTuple):
    """Runs of string starts, ``first`` to ``last``, led by one sampled tuple."""

    texts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaders: np.ndarray
    values: np.ndarray
    tuples: np.ndarray

    def names(self, length: int) -> np.ndarray:
        return window_hashes(self.values, self.first, self.last + length).view(np.int64)


def _stretches(block: Block, length: int, sampled: int) -> Stretches:
    values = BYTE_VALUES[block.data]
    tuples = every_window(values, sampled)
    leaders = sliding_min(tuples, length - sampled + 1)
    whole = whole_windows(block.offsets, length, len(leaders))
    begins = whole.copy()
    begins[1:] &= (leaders[1:] != leaders[:-1]) | ~whole[:-1]
    # Texts that touch never share a run: the strings across their border are not whole.
    ends = whole.copy()
    ends[:-1] &= begins[1:] | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    texts = np.searchsorted(block.offsets, first, side="right") - 1
    return Stretches(texts, first, last, leaders[first].view(np.int64), values, tuples)


def _lists(column: pa.Array) -> list[np.ndarray | None]:
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] if b > a else None for a, b in zip(offsets[:-1], offsets[1:])]


def _listed(texts: np.ndarray, keys: np.ndarray, lists: list[np.ndarray | None]) -> np.ndarray:
    """Which keys are in the list of their text; ``texts`` ascend."""
    out = np.zeros(len(keys), bool)
    cuts = np.searchsorted(texts, np.arange(len(lists) + 1))
    for a, b, own in zip(cuts[:-1].tolist(), cuts[1:].tolist(), lists):
        if own is not None and b > a:
            own = np.sort(own)
            out[a:b] = own.take(own.searchsorted(keys[a:b]), mode="clip") == keys[a:b]
    return out


def _distinct(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each combination of text and key occurs, once, in the order of the texts."""
    order = np.argsort(keys.view(np.uint64) + texts.astype(np.uint64) * MIX)
    new = np.ones(len(order), bool)
    new[1:] = (texts[order[1:]] != texts[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
    return np.sort(order[new])


def _sides(s: Stretches, chosen: np.ndarray, length: int, sampled: int) -> list[pa.Array]:
    """Names of each stretch's tuple with the bytes to its left, and with those to its right.

    A string around the tuple holds half of its other bytes on one side at least, so
    stretches that share a string share one of these names.  A side that no string of the
    stretch reaches over has no name.  Last comes whether the tuple comes up again in the
    stretch, which then has no such names.
    """
    first, last, leaders = s.first[chosen], s.last[chosen], s.leaders[chosen].view(np.uint64)
    more, room = (length - sampled + 1) // 2, length - sampled
    steps = np.arange(2 * room + 1)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([s.tuples, np.zeros(len(steps), np.uint64)]), len(steps))
    at, seen = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    for some in (slice(i, i + STRETCHES_AT_ONCE) for i in range(0, len(first), STRETCHES_AT_ONCE)):
        here = (around[first[some]] == leaders[some, None]) & (steps <= (last - first)[some, None] + room)
        at[some] = first[some] + here.argmax(axis=1)
        seen[some] = np.count_nonzero(here, axis=1)
    several = (seen != 1) | (last - first > room)
    names = []
    for begin, end in ((at - more, at + sampled), (at, at + sampled + more)):
        inside = ~several & (begin >= first) & (end <= last + length)
        name = np.zeros(len(first), np.int64)
        name[inside] = window_hashes(s.values, begin[inside], end[inside]).view(np.int64)
        names.append((name, inside))
    return [*(pa.array(name, mask=~known) for name, known in names), pa.array(several)]


def _strings(stretches: Stretches, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and name of every string of the chosen stretches."""
    first, sizes = stretches.first[chosen], (stretches.last - stretches.first + 1)[chosen]
    starts = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    return (np.repeat(stretches.texts[chosen], sizes), starts,
            window_hashes(stretches.values, starts, starts + length).view(np.int64))


def _ask(step: str, length: int, sampled: int):
    """Task function: the keys that each document asks for in a step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            lists = _lists(batch["keys"]) if step != "tuples" else None
            for block in blocks(batch["text"], SMALL_BLOCK_BYTES):
                own = ids[block.first:block.last]
                s = _stretches(block, length, sampled)
                if step == "tuples":
                    one = _distinct(s.texts, s.leaders)
                    columns = [own[s.texts[one]], s.leaders[one]]
                elif step == "stretches":
                    kept = np.flatnonzero(_listed(s.texts, s.leaders, lists[block.first:block.last]))
                    names = s.names(length)
                    kept = kept[_distinct(s.texts[kept], names[kept])]
                    columns = [own[s.texts[kept]], names[kept], s.leaders[kept], *_sides(s, kept, length, sampled)]
                else:
                    chosen = _listed(s.texts, s.names(length), lists[block.first:block.last])
                    texts, _, names = _strings(s, chosen, length)
                    one = _distinct(texts, names)
                    columns = [own[texts[one]], names[one]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                    ["doc_id", "key", "leader", "left", "right", "again"][:len(columns)])

    return run


def _cut(length: int, sampled: int):
    """Task function: the bytes left of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, open_ones, repeated = (_lists(batch[c]) for c in ("known", "open", "strings"))
            for block in blocks(batch["text"], SMALL_BLOCK_BYTES):
                rows = slice(block.first, block.last)
                s = _stretches(block, length, sampled)
                names = s.names(length)
                whole = _listed(s.texts, names, known[rows])
                texts, starts, strings = _strings(s, _listed(s.texts, names, open_ones[rows]), length)
                starts = starts[_listed(texts, strings, repeated[rows])]
                steps = np.zeros(len(block.data) + 1, np.int64)
                for begin, end in ((s.first[whole], s.last[whole] + length), (starts, starts + length)):
                    steps[begin] += 1  # no two runs begin or end at the same byte
                    steps[end] -= 1
                gone = np.cumsum(steps)[:-1] > 0
                out = []
                for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                    own = gone[a:b]
                    spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
                    out.append((b - a, int(own.sum()), spans, block.data[a:b][~own].tobytes() if spans else
                                block.data[a:b].tobytes()))
                sizes, removed, spans, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def _holders(asked: DataFrame, *more) -> DataFrame:
    """Per key the smallest and largest document that has it, summed up before the shuffle."""
    return asked.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), *more)


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, sampled: int = SAMPLED) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte of the UTF-8 text goes when a string of ``length`` bytes that covers it also
    starts in a document with a smaller ``doc_id``.  Strings are judged on the input and do
    not cross documents; ``n_spans`` counts the maximal runs removed.  What is kept may cut
    a character, so it is binary.

    A null text counts as empty, and repeats inside one document stay.  Rows that share an
    id are judged as one document, and rows without id are left out.  An empty table gives
    no rows.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    with session_conf(docs.sparkSession, HASHED_JOINS):
        decided = _decided(docs, length, sampled)
    return docs.join(decided, "doc_id", "left").mapInArrow(
        _cut(length, sampled), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _decided(docs: DataFrame, length: int, sampled: int) -> DataFrame:
    """Per document the names of its ``known`` and ``open`` stretches and repeated ``strings``."""
    tuples = stored(docs.mapInArrow(_ask("tuples", length, sampled), "doc_id long, key long"), "tuples")
    shared = stored(_holders(tuples).where("low < high").select("key"), "shared-tuples")
    found = stored(tuples.join(shared, "key").groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "found-tuples")
    discard(tuples, shared)

    asked = stored(docs.join(found, "doc_id").mapInArrow(
        _ask("stretches", length, sampled), "doc_id long, key long, leader long, left long, right long, again boolean"),
        "stretches")
    discard(found)
    firsts = stored(_holders(asked, *(F.first(c).alias(c) for c in ("leader", "left", "right", "again"))), "first-stretches")
    sides = firsts.select("low", "key", F.explode(F.array("left", "right")).alias("side")).where("side IS NOT NULL")
    agreeing = sides.groupBy("side").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("side")
    unclear = firsts.where("again").select("leader").distinct()
    open_keys = (sides.join(agreeing, "side", "left_semi").select("low", "key")
                 .unionByName(firsts.join(unclear, "leader", "left_semi").select("low", "key"))
                 .distinct().withColumnRenamed("low", "doc_id").select("doc_id", "key"))
    known = asked.join(firsts.where("low < high").select("key", "low"), "key").where("low < doc_id").select("doc_id", "key")
    settled = stored(known.withColumn("settled", F.lit(True)).unionByName(open_keys.withColumn("settled", F.lit(False)))
                     .groupBy("doc_id").agg(F.collect_list(F.when(F.col("settled"), F.col("key"))).alias("known"),
                                            F.collect_list(F.when(~F.col("settled"), F.col("key"))).alias("open")), "settled")
    discard(asked, firsts)

    strings = stored(docs.join(settled.where(F.size("open") > 0).select("doc_id", F.col("open").alias("keys")), "doc_id")
                     .mapInArrow(_ask("strings", length, sampled), "doc_id long, key long"), "strings")
    earlier = stored(_holders(strings).where("low < high").select("key", "low"), "earlier-strings")
    repeated = strings.join(earlier, "key").where("low < doc_id").groupBy("doc_id").agg(F.collect_list("key").alias("strings"))
    decided = stored(settled.join(repeated, "doc_id", "left"), "decided")
    discard(strings, earlier, settled)
    return decided


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once byte strings of earlier documents are taken out."""
    cut = remove_repeated_strings(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
