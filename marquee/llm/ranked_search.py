"""Ranked search: the documents that score highest for each of many texts.

Documents are indexed once (:func:`index_terms`): their terms, as hashes, with counts.  A
search reads the index and works term at a time, rarest first.  A document gets an
accumulator when a term first meets it.  Once the most that the remaining terms can add is
less than the k-th best partial score, no new document can be among the best: from then on
only the documents that still can are updated, and their scores come out exact.

Each task searches its own documents and returns its best ones, so no list of a frequent
term is ever shuffled, and what reaches the last ranking does not grow with the documents'
texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.contamination import NO_WORD
from marquee.llm.merge_trees import ranges
from marquee.llm.stages import read_documents, stored
from marquee.llm.word_arrays import LOWER, blocks, words_of
from marquee.sources.tables import table_path

BEST = 10
#: Item terms searched in one pass over the index; more items are taken in several passes.
TERMS_AT_ONCE = 1_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            words = words_of(block, NO_WORD, LOWER)
            owner = words.text_of_each()
            order = np.lexsort((words.hashes, owner))
            terms, owner = words.hashes[order], owner[order]
            first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))[:len(terms)])
            offsets = pa.array(np.searchsorted(owner[first], np.arange(block.last - block.first + 1)).astype(np.int32))
            counts = np.diff(np.append(first, len(terms))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(block.first, block.last - block.first), pa.array(np.diff(words.bounds)),
                 pa.ListArray.from_arrays(offsets, pa.array(terms[first].view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts))], ["id", "n_terms", "terms", "counts"])


def index_terms(texts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per text its ``id``, ``n_terms``, its different ``terms`` (hashes) and their ``counts``.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z lower-cased.  A
    null text has none.  Rows are independent, and other columns are not read.
    """
    texts = texts.select(F.col(id_column).alias("id"), "text")
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_count_terms, f"id {kind}, n_terms long, terms array<long>, counts array<int>")


class Searched(NamedTuple):
    """Items to search for; ``own[bounds[i]:bounds[i + 1]]`` are the i-th item's terms."""

    ids: pa.Array
    bounds: np.ndarray
    own: np.ndarray      # places in ``terms``, rarest first
    terms: np.ndarray    # sorted hashes
    weights: np.ndarray
    documents: int
    all_terms: int


def _postings(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in ``terms`` and count of each term that is one of ``terms``."""
    lists, counts = batch["terms"], batch["counts"]
    found = lists.flatten().to_numpy()
    at = np.searchsorted(terms, found)
    at[at == len(terms)] = 0
    known = np.flatnonzero(terms[at] == found) if len(terms) else np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
    return rows[known], at[known], counts.flatten().to_numpy()[known].astype(np.int64)


def _count_documents(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in batches:
            counts += np.bincount(_postings(batch, terms)[1], minlength=len(terms))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])

    return run


class _Best:
    """The best documents so far for each item."""

    def __init__(self, searched: Searched, k: int):
        self.searched, self.k = searched, k
        self.scores = [np.zeros(0, np.int64)] * len(searched.ids)
        self.documents = [np.zeros(0, np.int64)] * len(searched.ids)

    def search(self, batch: pa.RecordBatch) -> None:
        told = self.searched
        rows, places, counts = _postings(batch, told.terms)
        order = np.argsort(places, kind="stable")
        rows, places, counts = rows[order], places[order], counts[order]
        length = 10 + 90 * batch["n_terms"].to_numpy() * told.documents // max(1, told.all_terms)
        gains = told.weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * length[rows]))
        starts = np.searchsorted(places, np.arange(len(told.terms) + 1))
        most = np.zeros(len(told.terms), np.int64)
        np.maximum.at(most, places, gains)
        ids = batch["id"].to_numpy(zero_copy_only=False)
        scores = np.zeros(len(batch), np.int64)
        for item in range(len(told.ids)):
            own = told.own[told.bounds[item]:told.bounds[item + 1]]
            own = own[most[own] > 0]
            if len(own):
                scores[:] = 0
                found = self._accumulate(item, own, most[own], starts, rows, gains, scores)
                self._keep(item, scores[found], ids[found])

    def _accumulate(self, item: int, own: np.ndarray, most: np.ndarray, starts: np.ndarray, rows: np.ndarray,
                    gains: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Rows that may be among the best, whose ``scores`` are then complete."""
        least = int(self.scores[item][-1]) if len(self.scores[item]) == self.k else 1
        remaining = np.cumsum(most[::-1])[::-1].tolist()
        begins, ends = starts[own].tolist(), starts[own + 1].tolist()
        alive = None
        for begin, end, left in zip(begins, ends, remaining):
            if alive is None and (left < least or left < scores.max()):
                touched = np.flatnonzero(scores)
                if len(touched) >= self.k:
                    least = max(least, int(np.partition(scores[touched], -self.k)[-self.k]))
                if left < least:
                    alive = touched
            if alive is None:
                scores[rows[begin:end]] += gains[begin:end]
                continue
            alive = alive[scores[alive] + left >= least]
            if not len(alive):
                break
            at = begin + np.searchsorted(rows[begin:end], alive)
            at[at == end] = begin
            met = rows[at] == alive
            scores[alive[met]] += gains[at[met]]
        return np.flatnonzero(scores) if alive is None else alive

    def _keep(self, item: int, scores: np.ndarray, documents: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores])
        documents = np.concatenate([self.documents[item], documents])
        best = np.lexsort((documents, -scores))[:self.k]
        self.scores[item], self.documents[item] = scores[best], documents[best]


def _search(searched: Searched, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(searched, k)
        for batch in batches:
            best.search(batch)
        if len(searched.ids):
            items = np.repeat(np.arange(len(searched.ids)), list(map(len, best.scores)))
            yield pa.RecordBatch.from_arrays(
                [searched.ids.take(pa.array(items)), pa.array(np.concatenate(best.documents).astype(np.int64)),
                 pa.array(np.concatenate(best.scores))], ["item_id", "doc_id", "score"])

    return run


def _in_blocks(item_terms: DataFrame, most: int) -> Iterator[DataFrame]:
    """Items dealt by a hash of their id into blocks of about ``most`` terms or fewer."""
    blocks, items = 1, item_terms.agg(F.countDistinct("item_id")).first()[0]
    while True:
        block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
        largest = item_terms.groupBy(block.alias("block")).count().agg(F.max("count")).first()[0] or 0
        if largest <= most or blocks > items:
            break
        blocks *= 2
    return (item_terms.where(block == b) for b in range(blocks))


def search_index(index: DataFrame, items: DataFrame, k: int = BEST, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` best indexed documents for each text of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Rare terms, and many of
    them in a short document, score high; documents that score nothing are left out.  Equal
    scores rank by ascending ``doc_id``.  Items that share an id count as one with the terms
    of all; an item without terms, or with a null id, finds nothing.  A row that repeats in
    the index is found as often.  The terms of at most ``terms_at_once`` (or of one item) are
    sent to the tasks at a time.
    """
    total = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    documents, all_terms = total[0], total[1] or 0
    item_terms = stored(index_terms(items.where("item_id IS NOT NULL"), "item_id").select(
        F.col("id").alias("item_id"), F.explode("terms").alias("term")).distinct(), "search-items")
    found = []
    for block in _in_blocks(item_terms, terms_at_once):
        own = block.toArrow()
        terms, place = np.unique(own["term"].to_numpy(), return_inverse=True)
        with_term = np.zeros(len(terms), np.int64)
        counted = (index.mapInArrow(_count_documents(terms), "place long, n long")
                   .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
        with_term[counted["place"]] = counted["n"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term.tolist()],
                           np.int64)
        codes = own["item_id"].combine_chunks().dictionary_encode()
        item = codes.indices.to_numpy()
        order = np.lexsort((place, with_term[place], item))
        searched = Searched(codes.dictionary, np.searchsorted(item[order], np.arange(len(codes.dictionary) + 1)),
                            place[order], terms, weights, documents, all_terms)
        kind = item_terms.schema["item_id"].dataType.simpleString()
        scored = index.mapInArrow(_search(searched, k), f"item_id {kind}, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        found.append(stored(scored.withColumn("rank", rank).where(F.col("rank") <= k), "search-results"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    index = stored(index_terms(read_documents(spark, tables_dir)), "search-index")
    return search_index(index, spark.read.parquet(table_path(tables_dir, "benchmark")))
