"""Find and cut benchmark passages in training documents.

The benchmark items, as sequences of normalised words, make generalised suffix automata, each
of one part of the benchmark.  Document words run through them, and at each word an automaton
knows the longest stretch ending there that some item holds.

Few document words need that.  A filter of fixed size knows every pair of neighbouring words of
the benchmark, and only stretches made of such pairs can match.  They are sent to the parts
that share a passage's anchor, its pair of words with the least hash.  Automata are built in
the tasks that use them, so neither the benchmark nor the documents pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marquee.llm.stages import carried, discard, read_documents, stored
from marquee.llm.word_arrays import LOWER, blocks, every_window, sliding_min, words_of
from marquee.sources.tables import table_path

WIDTH = 13
#: A document is contaminated when at least one word in so many is in a benchmark passage.
COVERAGE = 20
#: Benchmark text that goes into one automaton.
AUTOMATON_BYTES = 1 << 20
#: Stretches of documents that one task runs through an automaton.
STRETCHES = 50_000
#: The filter of known word pairs has 2 ** so many bits (8 MB), however large the benchmark is.
#: A fuller filter lets more stretches through, which the automata then find to be clean.
FILTER_BITS = 26

#: Words are runs of ASCII letters and digits and of bytes outside ASCII.
NO_WORD = np.ones(256, bool)
NO_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class ItemAutomaton:
    """Suffix automaton of several word sequences, which tells the items a passage is from."""

    def __init__(self, items: dict[str, np.ndarray], width: int):
        self.width = width
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = {}       # by the state of a passage of ``width`` words
        self.short: dict[int, dict[int, set[str]]] = {}  # whole shorter items: by state, then length
        items = {item: words.tolist() for item, words in items.items() if len(words)}
        for words in items.values():
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The nearest state up the suffix links, itself included, that reaches the width.
        for item, words in items.items():
            for end, size, state in self.run(words):
                if len(words) >= width and size >= width:
                    self.items.setdefault(self._at_width(state), set()).add(item)
                elif len(words) < width and end == len(words):
                    self.short.setdefault(state, {}).setdefault(size, set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        follow, link, length = self.next, self.link, self.length
        if word in follow[last]:
            known = follow[last][word]
            return known if length[known] == length[last] + 1 else self._clone(last, word, known)
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            known = follow[state][word]
            link[new] = known if length[known] == length[state] + 1 else self._clone(state, word, known)
        return new

    def _clone(self, state: int, word: int, known: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _at_width(self, state: int) -> int:
        while self.length[self.link[state]] >= self.width:
            state = self.link[state]
        return state

    def run(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its end, the longest stretch matched there, and the state."""
        state = size = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            yield end, size, state

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of each passage of ``width`` words, or shorter whole item."""
        for end, size, state in self.run(words):
            if size >= self.width:
                yield end - self.width, end, self.items.get(self._at_width(state), set())
            while self.short and state > 0:
                for own, items in self.short.get(state, {}).items():
                    if own <= size:
                        yield end - own, end, items
                state = self.link[state]


def _anchors(words: np.ndarray, size: int) -> np.ndarray:
    """The least pair hash of each ``size`` consecutive words (of single words, their hash)."""
    return np.unique(every_window(words, 1) if size == 1 else sliding_min(every_window(words, 2), size - 1))


def _read_items(width: int):
    """Words of each item, the length of its passages, and the hashes that find them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                words = words_of(block, NO_WORD, LOWER)
                rows = []
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    own, size = words.hashes[a:b], min(b - a, width)
                    if size:
                        rows.append({"item": batch["item"][block.first + i].as_py(), "part": batch["part"][block.first + i].as_py(),
                                     "words": own.view(np.int64), "size": size,
                                     "known": every_window(own, min(size, 2)).view(np.int64),
                                     "anchors": _anchors(own, size).view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, ITEMS)

    return run


ITEMS = pa.schema([("item", pa.string()), ("part", pa.int64()), ("words", pa.list_(pa.int64())), ("size", pa.int64()),
                   ("known", pa.list_(pa.int64())), ("anchors", pa.list_(pa.int64()))])
STRETCH = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("first", pa.int64()),
                     ("words", pa.list_(pa.int64())), ("anchors", pa.list_(pa.int64()))])
FOUND = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()),
                   ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))])


def _filter(items: DataFrame) -> np.ndarray:
    """Bits of the known word pairs, by the leading bits of their hashes."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    pages = items.select(F.explode("known").alias("hash")).select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    known = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page in pages:
        at = (page["page"] - 1) * len(page["bits"])
        known[at:at + len(page["bits"])] = np.frombuffer(page["bits"], np.uint8)
    return known


def _stretches(known: np.ndarray, sizes: list[int]):
    """The stretches of each text that may hold a passage of one of ``sizes``."""
    def is_known(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def candidates(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        if 1 in sizes:
            yield from ((i, i + 1) for i in np.flatnonzero(is_known(every_window(hashes, 1))).tolist())
        if max(sizes, default=1) > 1:
            pairs = is_known(every_window(hashes, 2))
            pairs[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hashes))] - 1] = False
            steps = np.diff(np.concatenate([[0], pairs.astype(np.int8), [0]]))
            first, last = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) + 1
            enough = last - first >= min(size for size in sizes if size > 1)
            yield from zip(first[enough].tolist(), last[enough].tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                words = words_of(block, NO_WORD, LOWER)
                rows = []
                for a, b in candidates(words.hashes, words.bounds):
                    text = int(np.searchsorted(words.bounds, a, side="right")) - 1
                    own = words.hashes[a:b]
                    anchors = np.concatenate([_anchors(own, size) for size in sizes if size <= b - a])
                    rows.append({"doc_id": batch["doc_id"][block.first + text].as_py(),
                                 "text_hash": batch["text_hash"][block.first + text].as_py(),
                                 "first": a - int(words.bounds[text]), "words": own.view(np.int64), "anchors": anchors.view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, STRETCH)

    return run


def _search(width: int):
    """Runs stretches of documents through the automaton of one part of the benchmark."""
    def run(stretches: pa.Table, items: pa.Table) -> pa.Table:
        # An id may come with several texts; each counts as an item of that id.
        automaton = ItemAutomaton({f"{i}\0{row['item']}": np.array(row["words"], np.int64)
                                   for i, row in enumerate(items.select(["item", "words"]).to_pylist())}, width)
        rows = []
        for row in stretches.to_pylist():
            spans: list[dict[str, int]] = []
            names: set[str] = set()
            for a, b, found in automaton.passages(row["words"]):
                a, b = a + row["first"], b + row["first"]
                if spans and spans[-1]["first"] <= a <= spans[-1]["last"]:
                    spans[-1]["last"] = max(b, spans[-1]["last"])
                else:
                    spans.append({"first": a, "last": b})
                names |= found
            if spans:
                rows.append({"doc_id": row["doc_id"], "text_hash": row["text_hash"], "spans": spans,
                             "items": sorted({name.partition("\0")[2] for name in names} - {""})})
        return pa.Table.from_pylist(rows, FOUND)

    return run


def _found_passages(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """For each text with benchmark passages, their places among its words, and their items."""
    told = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where(
        "text IS NOT NULL").distinct()
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("text"), F.lit(max(1, -(-total // AUTOMATON_BYTES))))
    items = stored(told.withColumn("part", part).mapInArrow(_read_items(width), from_arrow_schema(ITEMS)), "benchmark_items")
    sizes = sorted(items.agg(F.collect_set("size")).first()[0])
    stretches = docs.select("doc_id", "text", "text_hash").mapInArrow(_stretches(_filter(items), sizes), from_arrow_schema(STRETCH))
    parts = items.select(F.explode("anchors").alias("anchor"), "part").distinct()
    place = ["part", "doc_id", "text_hash", "first"]
    # Of two stretches that start at one word, the longer holds the other.
    sent = stored(stretches.withColumn("anchor", F.explode("anchors")).join(parts, "anchor")
                  .groupBy(*place).agg(F.max_by("words", F.size("words")).alias("words")), "benchmark_stretches")
    # A part that many stretches go to is searched by several tasks, each with its own automaton.
    tasks = sent.groupBy(F.col("part").alias("of_part")).agg(F.ceil(F.count("*") / STRETCHES).alias("tasks"))
    left = sent.join(tasks, F.col("part") == F.col("of_part")).select(
        *sent.columns, F.expr("pmod(xxhash64(doc_id, text_hash, first), tasks)").alias("task"))
    right = items.join(tasks, F.col("part") == F.col("of_part")).select(
        "part", "item", "words", F.explode(F.expr("sequence(0L, tasks - 1)")).alias("task"))
    found = left.groupBy("part", "task").cogroup(right.groupBy("part", "task")).applyInArrow(_search(width), from_arrow_schema(FOUND))
    merged = stored(found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")), "benchmark_passages")
    discard(items, sent)
    return merged


def _judge(with_text: bool):
    """Counts the words of each text and those in its ``spans``, and cuts these out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                words = words_of(block, NO_WORD, LOWER)
                own = batch.slice(block.first, block.last - block.first)
                hit = np.zeros(len(words.hashes), bool)
                for i in np.flatnonzero(own["spans"].is_valid().to_numpy(zero_copy_only=False)):
                    for span in own["spans"][int(i)].as_py():
                        hit[words.bounds[i] + span["first"]:words.bounds[i] + span["last"]] = True
                sums = np.concatenate([[0], np.cumsum(hit)])
                columns = [own["doc_id"], pa.array(np.diff(words.bounds), pa.int64()),
                           pa.array(sums[words.bounds[1:]] - sums[words.bounds[:-1]], pa.int64()), own["items"]]
                if with_text:
                    columns += [_without(own["text"], block, words, hit), own["carried"]]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "n_words", "n_hit", "items", "text", "carried"][:len(columns)])

    return run


def _without(texts: pa.Array, block, words, hit: np.ndarray) -> pa.Array:
    """The block's texts with each stretch of hit words cut out."""
    if not hit.any():
        return texts
    out = texts.to_pylist()
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if hit[a:b].any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
            at, parts = block.offsets[i], []
            for first, last in edges.reshape(-1, 2):
                parts.append(block.data[at:words.starts[a + first]].tobytes())
                at = words.ends[a + last - 1]
            out[i] = b"".join([*parts, block.data[at:block.offsets[i + 1]].tobytes()]).decode()
    return pa.array(out, pa.string())


def mark_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                            carry: list[str] | None = None) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_hit``, the ``items`` found, and ``contaminated``.

    A word is hit when it lies in a passage of ``width`` words of a benchmark item, or in a
    whole shorter item.  A document is contaminated when hit words make up at least one in
    ``COVERAGE``.  With ``carry``, the result also has the ``text`` without its hit stretches
    and a struct ``carried`` of the named columns.

    Null texts have no words and items without words match nothing.  Repeated items count
    once, and an item without id hits words but is not named.  Rows are independent:
    repeated documents are judged alike.  Empty tables give no rows or no hits.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()),
                         StructField("n_hit", LongType()), StructField("items", ArrayType(StringType()))])
    docs = documents.select(F.col("doc_id").cast("long"), "text", *([] if carry is None else [carried(carry)]))
    if carry is not None:
        schema = StructType([*schema, *docs.schema[1:]])
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    found = _found_passages(docs, benchmark, width)
    judged = docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    marked = judged.drop("found_id", "found_hash", "text_hash").withColumn(
        "items", F.coalesce("items", F.array().cast("array<string>"))).mapInArrow(_judge(carry is not None), schema)
    return marked.withColumn("contaminated", F.expr(f"n_hit > 0 AND {COVERAGE} * n_hit >= n_words"))


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and the verdict."""
    marked = mark_benchmark_passages(
        read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
