"""Remove passages that an earlier document already holds.

A passage is a window of ``width`` consecutive words.  Searching all windows of the corpus
at full length would shuffle one row per word, so the search goes level by level: lengths
about double from a short one up to ``width``.  At each level a window is represented by
the smallest hash among its sub-windows of that length, which neighbouring windows mostly
share.  Only windows whose representative occurs in two documents go on to the next length;
an equal full window has equal representatives at every level, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stages import read_documents, stored
from marquee.llm.word_arrays import (
    Words, blocks, covered, every_window, sliding_min, whole_windows, words_of,
)

WIDTH = 13
SHORTEST_LEVEL = 6


def level_lengths(width: int, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Sub-window lengths, each at most twice the one before, ending at ``width``."""
    lengths = [width]
    while (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _representatives(words: Words, width: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each window that fits its text: its start, and its smallest sub-window hash."""
    smallest = sliding_min(every_window(words.hashes, length), width - length + 1)
    starts = np.flatnonzero(whole_windows(words.bounds, width, len(smallest)))
    return starts, smallest[starts].view(np.int64)


def _alive(words: Words, width: int, length: int, found: list[np.ndarray | None]) -> np.ndarray:
    """Starts of the windows whose representative is among the keys found for their text."""
    starts, keys = _representatives(words, width, length)
    cuts = np.searchsorted(starts, words.bounds)
    kept = [starts[a:b][np.isin(keys[a:b], own)]
            for a, b, own in zip(cuts[:-1], cuts[1:], found) if own is not None and b > a]
    return np.concatenate(kept) if kept else np.zeros(0, np.int64)


def _lists(column: pa.Array) -> list[np.ndarray | None]:
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] if b > a else None for a, b in zip(offsets[:-1], offsets[1:])]


def _keys(width: int, length: int, before: int | None):
    """Task function: (doc_id, key) of each document's distinct representatives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = _lists(batch["keys"]) if before else None
            for block in blocks(batch["text"]):
                words = words_of(block)
                starts, keys = _representatives(words, width, length)
                if before:
                    alive = _alive(words, width, before, found[block.first:block.last])
                    keep = np.isin(starts, alive, assume_unique=True)
                    starts, keys = starts[keep], keys[keep]
                texts = words.text_of_each()[starts]
                order = np.lexsort((keys, texts))
                texts, keys = texts[order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[block.first:block.last][texts[new]]), pa.array(keys[new])], ["doc_id", "key"])

    return run


def _shared_keys(asked: DataFrame, later_only: bool) -> DataFrame:
    """Per document the keys that another document has too, or only those of a smaller one.

    A key of very many documents is summed up before the shuffle, and the join that tells
    each document can be split by adaptive execution.
    """
    spread = asked.groupBy("key").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    told = asked.join(spread.where("_first < _last").drop("_last"), "key")
    if later_only:
        told = told.where("_first < doc_id")
    return told.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _with_keys(docs: DataFrame, found: DataFrame | None) -> DataFrame:
    return docs if found is None else docs.join(found, "doc_id", "left")


def _cut(width: int):
    """Task function: the words left of each text after its repeated windows are taken out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _lists(batch["keys"])
            for block in blocks(batch["text"]):
                words = words_of(block)
                gone = covered(_alive(words, width, width, found[block.first:block.last]), width, len(words.starts))
                total = np.diff(words.bounds)
                sums = np.concatenate([[0], np.cumsum(gone)])
                removed = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
                texts = []
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    own = block.data[a:b].tobytes().split()
                    if removed[i]:
                        own = compress(own, (~gone[words.bounds[i]:words.bounds[i + 1]]).tolist())
                    texts.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.last], pa.array(total, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left.

    A word goes when a window of ``width`` words that covers it also starts in a document
    with a smaller ``doc_id``.  Windows are judged on the input, never on what is left, and
    do not cross documents.  Words are separated by ASCII white space and compared as they
    are; the words left are joined by one space.

    A null or empty text has no words.  Repeats inside one document stay.  An empty table
    gives an empty result.  Rows without ``doc_id`` have no place in the order: they are
    left out.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    found, before = None, None
    for length in level_lengths(width):
        asked = _with_keys(docs, found).mapInArrow(_keys(width, length, before), "doc_id long, key long")
        found = stored(_shared_keys(stored(asked, "passage-keys"), later_only=length == width), "passages")
        before = length
    return _with_keys(docs, found).mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are taken out."""
    cut = remove_repeated_passages(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
