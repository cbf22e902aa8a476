"""Byte-level BPE: encode texts to token ids and decode ids to texts.

A text is split into pre-tokens, and each pre-token is merged on its own, with a segment tree
over its adjacent pairs (see :mod:`marquee.llm.merge_trees`).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.merge_trees import MergedPieces, MergeTable, ranges
from marquee.llm.stages import parts_of, read_documents

PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Two white-space characters in a row, whose split depends on what follows them.
WHITE_RUN = re.compile(r"\s\s")
#: A white-space character between others.
LONE_SPACE = re.compile(r"(?<=\S)[ \n](?=\S)")
#: Texts are worked in slices of about so many characters, and so many texts or pieces at
#: once, which bounds the memory of a task.
SLICE_CHARS, TEXTS_AT_ONCE, PIECES_AT_ONCE = 1 << 20, 250, 200_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def cut_text(text: str) -> list[str]:
    """``text`` cut at places where pre-tokens begin, in one or a few pre-tokens a piece."""
    if WHITE_RUN.search(text) or "\0" in text:
        return PRE_TOKEN.findall(text)
    # A single white-space character between others always begins a pre-token.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def slices(text: str, place: re.Pattern = LONE_SPACE) -> Iterator[str]:
    """``text`` in slices of bounded length, each cut before the next ``place``, if there is one."""
    at = 0
    while len(text) - at > SLICE_CHARS and (cut := place.search(text, at + SLICE_CHARS)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class Vocabulary:
    """The bytes that token ids stand for."""

    def __init__(self, tokens: dict[int, bytes]):
        sizes = np.zeros(max(tokens) + 1, np.int64)
        sizes[list(tokens)] = list(map(len, tokens.values()))
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes

    def bytes_of(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of texts of ``counts`` ids each, joined, and where each text begins and ends."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        parts = [self.data[ranges(self.starts[some], self.sizes[some])]
                 for some in np.split(ids, range(SLICE_CHARS, len(ids), SLICE_CHARS))]
        return np.concatenate(parts), ends[np.concatenate([[0], np.cumsum(counts)])]


def strings(data: np.ndarray, offsets: np.ndarray, broken=lambda part: part.decode(errors="replace")) -> pa.Array:
    """The UTF-8 texts between ``offsets``; those that are no valid UTF-8 are made by ``broken``."""
    begins = offsets[:-1][offsets[:-1] < len(data)]
    try:
        str(data.data, "utf-8")
        whole = not (data[begins] & 0xC0 == 0x80).any()
    except UnicodeDecodeError:
        whole = False
    if whole:
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
    rows = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
    return pa.array([broken(row) for row in rows], pa.string())


class BytePairCoder:
    """Encoder and decoder of one vocabulary, from the JSON text of its tokenizer file."""

    def __init__(self, tokenizer_json: str):
        told = json.loads(tokenizer_json)
        vocabulary = told["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int32)
        values = {c: b for b, c in enumerate(letters)}
        tokens = {i: bytes(map(values.__getitem__, token)) for token, i in vocabulary.items()}
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in told["model"]["merges"]]
        left, right = (np.array([vocabulary[pair[side]] for pair in merges]) for side in (0, 1))
        merged = np.array([vocabulary[a + b] for a, b in merges])
        self.table = MergeTable(left, right, np.arange(len(merges)), merged)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.vocabulary = Vocabulary(tokens | {i: content.encode() for content, i in self.special.items()})
        whole = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = regex.compile(f"({whole})") if whole else None
        self.pieces = MergedPieces(self._merge)

    def _merge(self, pieces: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pieces, each cut into its pre-tokens; an id stands for itself."""
        cut = [[p] if p.__class__ is int else PRE_TOKEN.findall(p) for p in pieces]
        places: dict[str | int, int] = {}
        own = np.fromiter((places.setdefault(w, len(places)) for w in chain.from_iterable(cut)), np.int64)
        data = [b"\0" if w.__class__ is int else w.encode() for w in places]
        ids, lengths = self.table.merge(self.byte_ids[np.frombuffer(b"".join(data), np.uint8)],
                                        np.fromiter(map(len, data), np.int64, len(data)))
        starts = np.cumsum(lengths) - lengths
        for place, word in enumerate(places) if self.special else ():
            if word.__class__ is int:
                ids[starts[place]] = word
        ends = np.concatenate([[0], np.cumsum(lengths[own])])[np.cumsum([0, *map(len, cut)])]
        return ids[ranges(starts[own], lengths[own])], np.diff(ends)

    def _cut(self, text: str) -> Iterator[list[str | int]]:
        """``text`` cut where pre-tokens begin, with the ids of special tokens between."""
        special = any(map(text.__contains__, self.special))
        for part in self.special_pattern.split(text) if special else [text]:
            if special and part in self.special:
                yield [self.special[part]]
            else:
                yield from map(cut_text, slices(part))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and the number of each text; special tokens are recognised."""
        return encode_cut(self.pieces, map(self._cut, texts), len(texts))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of ``counts`` token ids each; bytes that form no character become U+FFFD."""
        return strings(*self.vocabulary.bytes_of(ids, counts))


def encode_cut(known: MergedPieces, cut_texts: Iterator[Iterator[list]], texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts given as lists of pieces, joined, and the number of each text."""
    made, counts = [np.zeros(0, np.int32)], np.zeros(texts, np.int64)
    pieces, owners, sizes = [], [], []

    def work() -> None:
        ids, lengths = known.ids_of(pieces)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *sizes])]
        np.add.at(counts, owners, np.diff(ends))
        made.append(ids)
        for told in (pieces, owners, sizes):
            told.clear()

    for row, parts in enumerate(cut_texts):
        for part in parts:
            pieces += part
            owners.append(row)
            sizes.append(len(part))
            if len(pieces) > PIECES_AT_ONCE:
                work()
    if pieces:
        work()
    return np.concatenate(made), counts


_CODERS: dict[int, BytePairCoder] = {}


def coder_of(tokenizer_json: str) -> BytePairCoder:
    """The coder of this worker process for a tokenizer; made once."""
    key = hash(tokenizer_json)
    if key not in _CODERS:
        _CODERS[key] = BytePairCoder(tokenizer_json)
    return _CODERS[key]


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _encode_batches(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_json)
        for part in parts_of(batches, TEXTS_AT_ONCE):
            ids, counts = coder.encode([text or "" for text in part["text"].to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                 coder.decode(ids, counts)], ["doc_id", "ids", "text"])

    return run


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document ``doc_id``, its token ``ids``, and the ``text`` decoded from them.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file; it goes to the
    tasks with the code, so executors need no copy of the file.  Whole texts are encoded
    without added begin or end tokens.  A null text counts as empty and gives no ids.  Rows
    are independent: repeated rows, ties and null ids pass through, and other columns are
    not read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _encode_batches(tokenizer_json), "doc_id long, ids array<int>, text string")


def token_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_and_decode(read_documents(spark, tables_dir), default_tokenizer())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
