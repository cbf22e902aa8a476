"""Token counts that follow edits without encoding the whole text again.

Each document keeps the token count of each of its pieces, of one or a few pre-tokens, under
a segment tree whose nodes hold sums.  An edit encodes the pieces it touches, a little
context before them, and what follows up to the next place where old and new pre-tokens
begin together; then it updates the sums above those leaves.

The leaves are columns of a table (:func:`count_pieces`).  Written once, it takes any number
of rounds of edits (:func:`edit_counted`), of which none encodes a whole text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from marquee.llm.bpe import (
    PIECES_AT_ONCE,
    PRE_TOKEN,
    TEXTS_AT_ONCE,
    BytePairCoder,
    coder_of,
    cut_text,
    default_tokenizer,
    slices,
)
from marquee.llm.stages import parts_of, read_documents

#: A pre-token's end depends on at most so many characters after it.
LOOK_AHEAD = 3
EDITS = ArrayType(StructType().add("start", "integer").add("end", "integer").add("replacement", "string"))

#: Secrets and personal data, each with the text that takes its place.
PRIVATE = {
    r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+": "<email>",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])": "<address>",
    r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])[0-9a-f]{32,}(?![0-9A-Za-z])": "<secret>",
    r"(?<!\d)\d{9,19}(?!\d)": "<number>",
}
#: Every private string has one of these characters.
PRIVATE_SIGN = re.compile(r"@|\d")
PRIVATE_PATTERN = re.compile("|".join(f"({p})" for p in PRIVATE))
REPLACEMENTS = list(PRIVATE.values())


class CountTree:
    """Sums over a fixed row of leaves, each changed in a logarithmic number of steps."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        width = 1 << max(0, self.size - 1).bit_length()
        levels = [np.zeros(width, np.int64)]
        levels[0][:self.size] = counts
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
        self.levels = levels

    @property
    def total(self) -> int:
        return int(self.levels[-1][0])

    def put(self, leaf: int, count: int) -> None:
        change = count - self.levels[0][leaf]
        if change:
            for level in self.levels:
                level[leaf] += change
                leaf >>= 1


class CountedText:
    """A text with the sizes in characters and the token counts of its pieces."""

    def __init__(self, text: str, sizes: np.ndarray, counts: np.ndarray, coder: BytePairCoder):
        self.text, self.coder = text, coder
        # A text without pieces has one empty leaf for what an edit adds.
        self.bounds = np.concatenate([[0], np.cumsum(sizes)]) if len(sizes) else np.zeros(2, np.int64)
        self.tree = CountTree(counts if len(counts) else np.zeros(1, np.int64))

    def _encode_region(self, first: int, last: int, begins: list[int], words: list[str], end: int) -> None:
        """Deal new pre-tokens over the leaves from ``first`` to before ``last``."""
        leaves = last - first
        counts = self.coder.pieces.counts_of(words).tolist()
        if len(counts) > leaves:
            counts[leaves - 1:] = [sum(counts[leaves - 1:])]
        begins = begins[:leaves]
        self.bounds[first + 1:last] = [*begins[1:], *[end] * (leaves - max(1, len(begins)))]
        for leaf in range(leaves):
            self.tree.put(first + leaf, counts[leaf] if leaf < len(counts) else 0)

    def edit(self, edits: list[tuple[int, int, str]]) -> int:
        """Apply ``edits``, (start, end, replacement) in order and apart; characters encoded."""
        if not edits:
            return 0
        parts, at = [], 0
        for start, end, replacement in edits:
            parts += [self.text[at:start], replacement]
            at = end
        new = "".join([*parts, self.text[at:]])
        old_bounds, leaves = self.bounds.copy(), self.tree.size
        encoded, shift, i, moved = 0, 0, 0, 0
        while i < len(edits):
            first = int(np.searchsorted(old_bounds, edits[i][0] - LOOK_AHEAD, side="right")) - 1
            first = min(max(0, first), leaves - 1)
            begin = at = int(old_bounds[first]) + shift
            self.bounds[moved:first + 1] = old_bounds[moved:first + 1] + shift
            begins, words, end = [], [], edits[i][1]
            shift += len(edits[i][2]) - (end - edits[i][0])
            i += 1
            for match in PRE_TOKEN.finditer(new, begin):
                # Context that reaches the next edit takes it in.
                while i < len(edits) and match.start() - shift >= edits[i][0] - LOOK_AHEAD:
                    end = edits[i][1]
                    shift += len(edits[i][2]) - (end - edits[i][0])
                    i += 1
                old = match.start() - shift
                last = int(np.searchsorted(old_bounds, old))
                if old >= end and first < last < leaves and old_bounds[last] == old:
                    break
                begins.append(match.start())
                words.append(match.group())
                at = match.end()
            else:  # encoded to the end of the text, with every edit left
                last, i, shift = leaves, len(edits), len(new) - len(self.text)
            self._encode_region(first, last, begins, words, at)
            encoded += at - begin
            moved = last
        self.bounds[moved:] = old_bounds[moved:] + shift
        self.text = new
        return encoded

    @property
    def total(self) -> int:
        return self.tree.total

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and token counts of the pieces that are not empty."""
        sizes = np.diff(self.bounds)
        kept = sizes > 0
        return sizes[kept], self.tree.levels[0][:self.tree.size][kept]


def _find_private(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))
    for batch in parts_of(batches, TEXTS_AT_ONCE):
        edits = [[(*m.span(), REPLACEMENTS[m.lastindex - 1]) for m in PRIVATE_PATTERN.finditer(text)]
                 if text and PRIVATE_SIGN.search(text) else [] for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)], [*batch.schema.names, "edits"])


def private_data_edits(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``edits`` that put a placeholder for each e-mail address, network
    address, long hexadecimal secret and long number.

    A null text has none.  Other columns stay; one named ``edits`` is replaced.
    """
    documents = documents.drop("edits")
    return documents.mapInArrow(_find_private, StructType([*documents.schema, StructField("edits", EDITS)]))


PIECES = "sizes array<int>, counts array<int>"


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0), *rows]).astype(np.int32)))


def _count_batches(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_json)
        for part in parts_of(batches, TEXTS_AT_ONCE):
            cut = [list(filter(None, chain.from_iterable(map(cut_text, slices(text or "")))))
                   for text in part["text"].to_pylist()]
            pieces = list(chain.from_iterable(cut))
            counts = [coder.pieces.counts_of(pieces[i:i + PIECES_AT_ONCE])
                      for i in range(0, len(pieces), PIECES_AT_ONCE)]
            offsets = pa.array(np.cumsum([0, *map(len, cut)], dtype=np.int32))
            sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
            counts = np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text"], pa.ListArray.from_arrays(offsets, pa.array(sizes)),
                 pa.ListArray.from_arrays(offsets, pa.array(counts))], ["doc_id", "text", "sizes", "counts"])

    return run


def count_pieces(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``text``, and the ``sizes`` in characters and token ``counts`` of its pieces.

    The pieces make up the text, and the counts add up to its tokens; strings of special
    tokens count as ordinary text.  A null text has no pieces.  Rows are independent, and
    other columns are not read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _count_batches(tokenizer_json), f"doc_id long, text string, {PIECES}")


def _edit_batches(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_json)
        for part in parts_of(batches, TEXTS_AT_ONCE):
            texts, sizes, counts, told = [], [], [], []
            for text, own_sizes, own_counts, edits in zip(
                    part["text"].to_pylist(), part["sizes"], part["counts"], part["edits"].to_pylist()):
                counted = CountedText(text or "", own_sizes.values.to_numpy().astype(np.int64),
                                      own_counts.values.to_numpy().astype(np.int64), coder)
                before = counted.total
                edits = sorted((e["start"], e["end"], e["replacement"] or "") for e in edits or [])
                encoded = counted.edit(edits)
                told.append((before, len(edits), counted.total, encoded))
                texts.append(None if text is None and not edits else counted.text)
                for row, column in zip(counted.pieces(), (sizes, counts)):
                    column.append(row)
            columns = [pa.array(c, pa.int64()) for c in zip(*told)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(texts, pa.string()), _lists(sizes), _lists(counts), *columns],
                ["doc_id", "text", "sizes", "counts", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"])

    return run


def edit_counted(edited: DataFrame, tokenizer_json: str) -> DataFrame:
    """Counted documents after their ``edits``, counted again where the edits reach.

    ``edited`` has the columns of :func:`count_pieces` and ``edits``, non-overlapping
    character ranges of ``text`` with their replacements.  The result has the new ``text``,
    ``sizes`` and ``counts``, ready for more edits, and ``n_tokens``, ``n_edits``,
    ``n_tokens_edited`` and ``n_chars_encoded``, the characters that were encoded again.  A
    null text counts as empty, null edits as none and a null replacement as a deletion.  Rows
    are independent, and other columns are not read.
    """
    return edited.select("doc_id", "text", "sizes", "counts", "edits").mapInArrow(
        _edit_batches(tokenizer_json),
        f"doc_id long, text string, {PIECES}, n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded long")


def redacted_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What redacting secrets and personal data does to each document's token count."""
    tokenizer = default_tokenizer()
    counted = count_pieces(read_documents(spark, tables_dir), tokenizer)
    return edit_counted(private_data_edits(counted), tokenizer).drop("text", "sizes", "counts")
