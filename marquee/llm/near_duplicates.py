"""Near-duplicate documents: similar sets of word shingles, found by MinHash signatures.

A signature has ``SYMBOLS`` symbols of 16 bits, each the smallest of the set's shingles
under its own hash.  Two sets at the least similarity differ in so few symbols that more
than ``DISTANCE`` differences are next to impossible.  Signatures are cut into chunks; of
two signatures within that distance, some chunk differs in one symbol at most (pigeonhole).
So each chunk gives one key for every symbol it may lack, and such a pair shares a key.
Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.stages import read_documents, stored
from marquee.llm.word_arrays import (
    BASE,
    LOWER,
    SMALL_BLOCK_BYTES,
    U64,
    Block,
    blocks,
    every_window,
    mixed,
    window_hashes,
    words_of,
)
from marquee.operators.graph import link_components

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
SYMBOLS, DISTANCE = 64, 27
CHUNKS = np.array_split(np.arange(SYMBOLS), DISTANCE // 2 + 1)


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    words = words_of(block, letters=LOWER)
    shingles = every_window(words.hashes, size)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(shingles[a:b - size + 1]))
        else:
            sets.append(window_hashes(words.hashes[a:b], np.array([0]), np.array([b - a])) if b > a else words.hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``SYMBOLS`` 16-bit symbols for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for k in range(SYMBOLS):
        factor = U64((BASE * (2 * k + 1) ** 5 | 1) % 2**64)
        out[:, k] = mixed(np.minimum.reduceat((joined ^ U64(k * 0x5851F42D4C957F2D % 2**64)) * factor, starts)) >> U64(48)
    return out


def _sketch(size: int):
    """Task function: size, two digests and the signature of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], SMALL_BLOCK_BYTES):
                sets = shingle_sets(block, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                digests, marks = np.zeros((2, len(sets)), np.int64), [None] * len(sets)
                if full:
                    starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
                    joined = np.concatenate([sets[i] for i in full])
                    for row, salt in zip(digests, (U64(0x1234567), U64(0x89ABCDEF01))):
                        row[full] = np.add.reduceat(mixed(joined ^ salt), starts).view(np.int64)
                    for i, row in zip(full, signatures([sets[i] for i in full])):
                        marks[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.last], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests[0]), pa.array(digests[1]), pa.array(marks, pa.binary())],
                    ["doc_id", "n_shingles", "digest_1", "digest_2", "signature"])

    return run


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each signature, a key for every chunk and every symbol left out of it."""
    for batch in batches:
        if batch.num_rows:
            rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(U64)
            keys = []
            for chunk in CHUNKS:
                weighed = mixed(rows[:, chunk] + (chunk.astype(U64) << U64(20)))
                # The sum without one symbol, told apart by the symbol that is missing.
                keys.append(mixed(weighed.sum(axis=1, keepdims=True) - weighed + chunk.astype(U64)))
            ids = np.repeat(batch["doc_id"].to_numpy(), SYMBOLS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.concatenate(keys, axis=1).reshape(-1).view(np.int64))], ["doc_id", "key"])


def _within_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, SYMBOLS) for c in ("mark_a", "mark_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a != b).sum(axis=1) <= DISTANCE))


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], SMALL_BLOCK_BYTES):
                sets = shingle_sets(block, size)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.last], pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "shingles"])

    return run


def _similar(least_percent: int):
    """Task function: the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(s.as_buffer(), U64) for s in (a, b))
                joined = np.sort(np.concatenate([a, b]))
                common = int((joined[1:] == joined[:-1]).sum())
                linked.append(100 * common >= least_percent * (len(joined) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, told: DataFrame, column: str, name: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(told.select(F.col("doc_id").alias(side), F.col(column).alias(f"{name}_{side}")), side)
    return pairs.select("a", "b", f"{name}_a", f"{name}_b")


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their shingle sets' intersection is at least
    ``least_percent`` of their union; ``component_id`` is the smallest id reachable over
    links, and that document is kept.  Words are separated by ASCII white space, with A-Z
    lower-cased.  A text of fewer words than a shingle is one shingle; a text that is null
    or has no words has none and is linked with nothing.  Documents with equal sets are
    worked as one.  Repeated rows of an id are judged alike, and an empty table gives no
    rows.
    """
    docs = documents.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketch(shingle_words), "doc_id long, n_shingles long, digest_1 long, digest_2 long, signature binary"), "sketches")
    sets = sketches.where("n_shingles > 0")
    classes = stored(sets.groupBy("digest_1", "digest_2").agg(F.min("doc_id").alias("class_id")), "same-sets")
    marks = stored(sets.join(classes, F.col("doc_id") == F.col("class_id"), "left_semi")
                   .select("doc_id", "signature").dropDuplicates(["doc_id"]), "signatures")
    links = _links(docs, marks, shingle_words, least_percent)
    components = link_components(links)
    return (sketches.join(classes, ["digest_1", "digest_2"], "left")
            .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(
                "component", F.when(F.col("n_shingles") > 0, F.col("class_id")), "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _links(docs: DataFrame, marks: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Links that connect the same documents as all links would."""
    keys = stored(marks.mapInArrow(_chunk_keys, "doc_id long, key long"), "signature-keys")
    spread = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = stored(keys.join(spread.select("key", "first"), "key"), "shared-keys")
    shingles = stored(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                      .mapInArrow(_shingles(shingle_words), "doc_id long, shingles binary"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        near = _with_both(pairs.distinct(), marks, "signature", "mark").mapInArrow(_within_distance, "a long, b long")
        return stored(_with_both(stored(near, "near-pairs"), shingles, "shingles", "set")
                      .mapInArrow(_similar(least_percent), "a long, b long"), "links")

    # Most groups hold together by their first member; the rest is compared across groups.
    links = confirmed(shared.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = link_components(links)
    others = shared.where("first < doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    others = stored(others.select("key", "doc_id", "first", F.coalesce("component", "doc_id").alias("group")), "grouped-keys")
    apart = others.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = others.join(apart.select("key"), "key", "left_semi").select("first", "doc_id", "group").distinct()
    return links.unionByName(confirmed(_across_groups(left, shingles, least_percent)))


def _across_groups(members: DataFrame, shingles: DataFrame, least_percent: int) -> DataFrame:
    """Candidate pairs (a, b) of different groups among the ``members`` of the same ``first``.

    Each member is told by its difference from the first one: the shingles that only one of
    the two has.  Two members differ in what their differences do not share, so similar
    ones either differ little from the first, or share part of their differences.  The
    former are compared with the nearest member alone.  The latter meet at a shared
    shingle, from rare to frequent, that leaves enough others to share.  Copies that each
    changed in their own way share next to nothing, however many they are.
    """
    sets = members.join(shingles.select(F.col("doc_id").alias("first"), F.col("shingles").alias("set_first")), "first")
    each = stored(sets.join(shingles, "doc_id").select("first", "doc_id", "group", "set_first", "shingles").mapInArrow(
        _differences(least_percent), "first long, doc_id long, group long, excess long, size long, shingle long"), "differences")
    nearest = stored(each.groupBy("first").agg(
        F.min("excess").alias("least"), F.min_by("doc_id", "excess").alias("nearest")), "nearest-members")
    close = (each.select("first", "doc_id", "excess").distinct().join(nearest, "first")
             .where("excess + least <= 0 AND doc_id != nearest")
             .select(F.least("doc_id", "nearest").alias("a"), F.greatest("doc_id", "nearest").alias("b")))

    counts = each.groupBy("first", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    rank = F.row_number().over(Window.partitionBy("first", "doc_id").orderBy("n", "shingle"))
    shares = 2 * (100 + least_percent)
    ranked = stored(each.join(counts, ["first", "shingle"]).withColumn("most", shares * (F.col("size") - rank + 1))
                    .where("low < high").join(nearest, "first").where("most >= excess + least")
                    .select("first", "shingle", "doc_id", "group", "excess", "most"), "shared-differences")
    a, b = (ranked.select("first", "shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "group", "excess", "most")))
            for side in "ab")
    return close.unionByName(a.join(b, ["first", "shingle"]).where(
        "doc_id_a < doc_id_b AND group_a != group_b AND least(most_a, most_b) >= excess_a + excess_b"
    ).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")))


def _differences(least_percent: int):
    """Task function: a row for each shingle that only one of a member and its first has.

    Two members are similar when ``2 * (100 + least_percent)`` times the number of shingles
    that their differences share is at least the sum of their ``excess``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, own = (np.frombuffer(batch[c][i].as_buffer(), np.int64) for c in ("set_first", "shingles"))
                differing = np.setxor1d(first, own, assume_unique=True)
                excess = (100 + least_percent) * len(differing) - (100 - least_percent) * len(own)
                told = [batch["first"][i].as_py(), batch["doc_id"][i].as_py(), batch["group"][i].as_py(), excess, len(differing)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(len(differing), v, np.int64)) for v in told), pa.array(differing)],
                    ["first", "doc_id", "group", "excess", "size", "shingle"])

    return run


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return group_near_duplicates(read_documents(spark, tables_dir), shingle_words=3, least_percent=85)
