"""SentencePiece BPE: encode texts to token ids with their places in the source, and back.

A text is first normalised through the model's character map: at each place the longest
prefix that the map knows is replaced.  Every normalised character keeps the source byte it
came from, so each token is projected to the bytes of the original text that it stands for.
The normalised text is then merged with a segment tree over its adjacent pairs (see
:mod:`marquee.llm.merge_trees`); characters outside the vocabulary become byte tokens.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import TEXTS_AT_ONCE, Vocabulary, encode_cut, slices, strings
from marquee.llm.merge_trees import MergedPieces, MergeTable, ranges
from marquee.llm.stages import parts_of, read_documents

SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
BPE_MODEL = 2
ANY_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LONE_SPACE = re.compile(f"(?<=[^{SPACE}]){SPACE}(?=[^{SPACE}])")

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 2: None, 5: 4}[key & 7]
        size = number() if size is None else size
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """Replacements of character sequences, from the compiled map of a model file.

    The map is a double-array trie over UTF-8 keys; a key's value is the place of its
    replacement in a block of zero-terminated texts.
    """

    def __init__(self, compiled: bytes):
        self.replacements: dict[str, str] = {}
        if compiled:
            size = struct.unpack_from("<I", compiled)[0]
            self._read(np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:])
        self.longest = max(map(len, self.replacements), default=0)
        first = sorted({key[0] for key in self.replacements})
        self.starter = re.compile("[" + "".join(map(re.escape, first)) + "]") if first else None

    def _read(self, units: np.ndarray, texts: bytes) -> None:
        """All keys of the trie, one byte longer in each step."""
        offsets = (units >> 10) << ((units & 1 << 9) >> 6)
        labels, leaf = units & (1 << 31 | 0xFF), units >> 8 & 1 == 1
        nodes, keys = offsets[:1], [b""]
        letters = np.arange(1, 256)
        while len(nodes):
            below = nodes[:, None] ^ letters
            inside = below < len(units)
            parent, letter = np.nonzero(inside & (labels[np.where(inside, below, 0)] == letters))
            at = below[parent, letter]
            keys = [keys[p] + bytes((c,)) for p, c in zip(parent.tolist(), letters[letter].tolist())]
            nodes = at ^ offsets[at]
            for i in np.flatnonzero(leaf[at]).tolist():
                start = int(units[nodes[i]] & (1 << 31) - 1)
                self.replacements[keys[i].decode()] = texts[start:texts.index(b"\0", start)].decode()

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the source byte."""
        data = np.frombuffer(text.encode(), np.uint8)
        begins = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        if not self.starter or not self.starter.search(text):
            return text, begins
        made, sources, at = [], [], 0
        while found := self.starter.search(text, at):
            start = found.start()
            made.append(text[at:start])
            sources.append(begins[at:start])
            for size in range(min(self.longest, len(text) - start), 0, -1):
                if (new := self.replacements.get(text[start:start + size])) is not None:
                    break
            else:
                size, new = 1, text[start]
            made.append(new)
            sources.append(np.full(len(new), begins[start]))
            at = start + size
        return "".join([*made, text[at:]]), np.concatenate([*sources, begins[at:]])


class PieceCoder:
    """Encoder and decoder of one model, from the bytes of its file."""

    def __init__(self, model: bytes):
        pieces, trainer, rules = [], {}, {}
        for field, value in _fields(model):
            if field == 1:
                own = dict(_fields(value))
                pieces.append((own[1].decode(), struct.unpack("<f", own.get(2, bytes(4)))[0], own.get(3, NORMAL)))
            elif field == 2:
                trainer |= dict(_fields(value))
            elif field == 3:
                rules |= dict(_fields(value))
        kinds = {kind for _, _, kind in pieces}
        if trainer.get(3, 1) != BPE_MODEL or BYTE not in kinds or kinds & {USER_DEFINED, UNUSED} or trainer.get(24, 0):
            raise ValueError("needs a BPE model with byte tokens, and without user-defined or unused pieces")
        self.map = CharacterMap(rules.get(2, b""))
        self.dummy_prefix, self.tidy_spaces, self.escaped = (bool(rules.get(f, 1)) for f in (3, 4, 5))
        self._read_pieces(pieces, trainer.get(44, " ⁇ ".encode()))
        self.known = MergedPieces(self._merge)

    def _read_pieces(self, pieces: list[tuple[str, float, int]], unknown: bytes) -> None:
        symbols = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        tokens, self.is_byte = {}, np.zeros(len(pieces), bool)
        for i, (piece, _, kind) in enumerate(pieces):
            tokens[i] = {CONTROL: b"", UNKNOWN: unknown}.get(kind, piece.replace(SPACE, " ").encode())
            if kind == BYTE:
                tokens[i] = bytes((int(piece[3:5], 16),))
                self.byte_ids[tokens[i][0]], self.is_byte[i] = i, True
        self.vocabulary = Vocabulary(tokens)
        self.spaced = np.array([kind == NORMAL and piece[:1] == SPACE for piece, _, kind in pieces])
        self.follows = np.array([self.is_byte[i] and tokens[i][0] & 0xC0 == 0x80 for i in range(len(pieces))])
        self.chars = np.array([len(piece) if kind == NORMAL else 1 for piece, _, kind in pieces])
        # Pieces are merged from single characters, some of which may be no pieces themselves.
        for char in sorted({c for piece in symbols for c in piece if c not in symbols}):
            symbols[char] = len(symbols) + len(pieces)
        self.outside = len(symbols) + len(pieces)
        self.symbol_of = np.full(0x110000, self.outside, np.int32)
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = symbol
        scores = sorted({score for _, score, _ in pieces}, reverse=True)
        ranks = dict(zip(scores, range(len(scores))))
        merges = [(symbols[piece[:cut]], symbols[piece[cut:]], ranks[score], i)
                  for i, (piece, score, kind) in enumerate(pieces) if kind == NORMAL
                  for cut in range(1, len(piece)) if piece[:cut] in symbols and piece[cut:] in symbols]
        self.table = MergeTable(*np.array(merges, np.int64).reshape(-1, 4).T)
        joined = {c for piece in symbols if len(piece) > 1 for c in piece}
        self.cuts_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in symbols)
        self.cuts_at_lines = "\n" not in joined

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is merged, and for each of its characters and its end the source byte."""
        made, source = self.map.apply(text)
        if self.tidy_spaces:
            ends = f" {SPACE}" if self.escaped else " "
            first, last = len(made) - len(made.lstrip(" ")), max(len(made.rstrip(ends)), 0)
            if last <= first:
                return "", source[-1:]
            made, source = made[first:last], source[first:last + 1]
            if "  " in made:
                letters = np.frombuffer(made.encode("utf-32-le"), np.uint32)
                kept = np.append(True, (letters[1:] != 0x20) | (letters[:-1] != 0x20))
                made, source = letters[kept].tobytes().decode("utf-32-le"), source[np.append(kept, True)]
        if not made:
            return "", source[-1:]
        if self.dummy_prefix:
            made, source = " " + made, np.concatenate([source[:1], source])
        return made.replace(" ", SPACE) if self.escaped else made, source

    def _cut(self, text: str) -> Iterator[list[str]]:
        """``text`` cut where no piece reaches across."""
        if not self.cuts_at_spaces:
            yield [text]
            return
        for part in slices(text, LONE_SPACE):
            if "\0" in part or SPACE * 2 in part:
                yield ANY_WORD.findall(part)
            else:
                part = part.replace(SPACE, "\0" + SPACE)
                yield (part.replace("\n", "\0\n\0") if self.cuts_at_lines else part).split("\0")

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pieces of normalised text, joined, and the number of each."""
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols, lengths = self.table.merge(self.symbol_of[letters], np.fromiter(map(len, pieces), np.int64, len(pieces)))
        chars = np.ones(len(symbols), np.int64)
        whole = symbols < len(self.chars)
        chars[whole] = self.chars[symbols[whole]]
        if whole.all():
            return symbols, lengths
        # A character that no piece holds becomes its bytes.
        lost = letters[(np.cumsum(chars) - chars)[~whole]]
        sizes = np.ones(len(symbols), np.int64)
        sizes[~whole] += (lost >= 0x80).astype(np.int64) + (lost >= 0x800) + (lost >= 0x10000)
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(sizes.sum(), np.int32)
        ids[starts[whole]] = symbols[whole]
        data = np.frombuffer(lost.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[ranges(starts[~whole], sizes[~whole])] = self.byte_ids[data]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]
        return ids, np.diff(ends)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts, joined; the number of each text; and their places.

        The places of a text are one number more than its tokens: token i stands for the
        source bytes from the i-th number to the next.  Of the byte tokens of a character,
        the last one stands for all of it.
        """
        normal = [self.normalise(text) for text in texts]
        ids, counts = encode_cut(self.known, (self._cut(text) for text, _ in normal), len(texts))
        chars = self.chars[ids]
        begins = np.cumsum(counts) - counts
        unfinished = np.append(self.follows[ids[1:]], False)[:len(ids)]
        unfinished[(begins + counts - 1)[counts > 0]] = False
        chars[unfinished] = 0
        # Each text has a place for its start, then one for the end of each token.
        steps = np.insert(chars, begins, 0) if len(texts) else chars
        first = begins + np.arange(len(texts))
        total = np.cumsum(steps)
        sizes = np.array([len(source) for _, source in normal], np.int64)
        starts = np.cumsum(sizes) - sizes
        at = total + np.repeat(starts - total[first], counts + 1)
        return ids, counts, np.concatenate([np.zeros(0, np.int64), *(source for _, source in normal)])[at]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of ``counts`` token ids each; a byte that is part of no character becomes U+FFFD."""
        data, offsets = self.vocabulary.bytes_of(ids, counts)
        if self.dummy_prefix or self.tidy_spaces:
            # The first token that has a text loses the space it begins with.
            filled = np.flatnonzero(self.vocabulary.sizes[ids] > 0)
            ends = np.cumsum(counts)
            at = np.searchsorted(filled, ends - counts)
            first = filled[at[at < len(filled)]]
            rows = np.flatnonzero(at < len(filled))
            rows = rows[(first < ends[rows]) & self.spaced[ids[first]]]
            kept = np.ones(len(data), bool)
            kept[offsets[rows]] = False
            gone = np.zeros(len(offsets), np.int64)
            gone[rows + 1] = 1
            data, offsets = data[kept], offsets - np.cumsum(gone)
        return strings(data, offsets, lambda part: part.decode(errors="replace-each-byte"))


_CODERS: dict[int, PieceCoder] = {}


def _encode_batches(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (key := hash(model)) not in _CODERS:
            _CODERS[key] = PieceCoder(model)
        coder = _CODERS[key]
        for part in parts_of(batches, TEXTS_AT_ONCE):
            ids, counts, places = coder.encode([text or "" for text in part["text"].to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            more = offsets + np.arange(len(offsets), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                 pa.ListArray.from_arrays(pa.array(more), pa.array(places.astype(np.int32))),
                 coder.decode(ids, counts)], ["doc_id", "ids", "places", "text"])

    return run


def default_model() -> bytes:
    """The piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_to_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document ``doc_id``, its token ``ids``, their ``places``, and the ``text`` decoded.

    ``model`` is the content of a BPE model file; it goes to the tasks with the code.
    ``places`` has one number more than ``ids``: token i stands for the bytes of the original
    text (in UTF-8) from ``places[i]`` to before ``places[i + 1]``, and of the byte tokens of
    one character the last stands for all of it.  Whole texts are encoded without begin or
    end tokens.  A null text counts as empty and gives no ids.  Rows are independent:
    repeated rows, ties and null ids pass through, and other columns are not read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _encode_batches(model), "doc_id long, ids array<int>, places array<int>, text string")


def piece_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, and the source bytes that the
    tokens stand for, for every document."""
    coded = encode_to_pieces(read_documents(spark, tables_dir), default_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        (F.element_at("places", -1) - F.element_at("places", 1)).cast("long").alias("n_bytes"))
