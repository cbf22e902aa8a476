from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm.bpe import TEXTS_AT_ONCE, BytePairCoder, default_tokenizer, encode_and_decode
from marquee.llm.edit_counts import _find_private, count_pieces, edit_counted, private_data_edits
from marquee.llm.merge_trees import MergedPieces
from tests.llm.corpus import ODD_TEXTS, documents

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "a", "b", "é", "'s", "'re", "'", "1", "²", "!", "...",
          "<|endoftext|>", "🙂", "́", "中", "\0", "the", "ing"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PIECES, k=rng.randrange(20))) for _ in range(1500)]
    long_words = ["".join(rng.choices("abcdefghinorst", k=rng.randrange(300))) for _ in range(200)]
    return made + long_words + ODD_TEXTS


def test_same_ids_as_the_tokenizers_library_and_exact_round_trip(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = encode_and_decode(documents(spark, texts), default_tokenizer()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def random_edits(rng, text):
    cuts = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(4)))
    edits = [(a, b, "".join(rng.choices(PIECES, k=rng.randrange(4)))) for a, b in zip(cuts[::2], cuts[1::2])]
    return [e for e, later in zip(edits, [*edits[1:], None]) if later is None or e[1] < later[0]]


def test_every_round_of_edits_counts_like_a_full_encoding(spark, texts, scratch_dir):
    """Also for insertions at either end, and on counts that were written and read back."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rng, tokenizer = random.Random(5), default_tokenizer()
    counted = count_pieces(documents(spark, texts), tokenizer)
    current = dict(enumerate(texts))
    for turn in range(3):
        made = {i: random_edits(rng, text or "") for i, text in current.items()}
        edits = spark.createDataFrame(
            [(i, e or None) for i, e in made.items()],
            "doc_id long, edits array<struct<start: int, end: int, replacement: string>>")
        edit_counted(counted.join(edits, "doc_id"), tokenizer).write.parquet(f"{scratch_dir}/{turn}")
        counted = spark.read.parquet(f"{scratch_dir}/{turn}")
        for row in counted.collect():
            before = after = current[row["doc_id"]] or ""
            for a, b, new in reversed(made[row["doc_id"]]):
                after = after[:a] + new + after[b:]
            assert (row["text"] or "") == after
            assert row["n_tokens"] == len(library.encode(before, add_special_tokens=False).ids)
            assert row["n_tokens_edited"] == sum(row["counts"]) == len(library.encode(after, add_special_tokens=False).ids)
            assert sum(row["sizes"]) == len(after)
            current[row["doc_id"]] = after


def test_a_small_edit_encodes_little_of_a_long_text(spark):
    text = "one two three " * 50_000
    edits = spark.createDataFrame([(0, [(350_000, 350_003, "x y")]), (1, [(7, 7, "z")])],
                                  "doc_id long, edits array<struct<start: int, end: int, replacement: string>>")
    counted = count_pieces(documents(spark, [text, text]), default_tokenizer())
    for row in edit_counted(counted.join(edits, "doc_id"), default_tokenizer()).collect():
        assert row["n_chars_encoded"] < 40


def test_texts_longer_than_a_slice(spark):
    text = "Some words, and  more\n\nof them <|endoftext|> é " * 60_000
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    row = encode_and_decode(documents(spark, [text]), default_tokenizer()).first()
    assert row["ids"] == library.encode(text, add_special_tokens=False).ids and row["text"] == text


def test_pieces_are_forgotten_and_merged_again():
    coder = BytePairCoder(default_tokenizer())
    small = MergedPieces(coder._merge, pieces=40, ids=200)
    rng = random.Random(1)
    for _ in range(30):
        pieces = [f" word{rng.randrange(90)}" for _ in range(25)]
        ids, counts = small.ids_of(pieces)
        want = [coder.pieces.ids_of([p])[0].tolist() for p in pieces]
        assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))
        assert len(small.slots) <= 65
    assert small.counts_of([f" new{i}" for i in range(5000)]).all()  # room grows in the call


def test_many_new_pieces_are_merged_in_bounded_groups(monkeypatch):
    coder = BytePairCoder(default_tokenizer())
    pieces = [f" some{i}thing" for i in range(3000)]
    want = coder.pieces.ids_of(pieces)
    groups, merge = [], coder.table._merge_short

    def counted(symbols, lengths, width):
        groups.append(len(lengths) * width)
        return merge(symbols, lengths, width)

    monkeypatch.setattr("marquee.llm.merge_trees.SYMBOLS_AT_ONCE", 4096)
    monkeypatch.setattr(coder.table, "_merge_short", counted)
    got = MergedPieces(coder._merge).ids_of(pieces)
    assert all(map(np.array_equal, got, want))
    assert max(groups) <= 4096


def test_private_data_is_sought_in_few_texts_at_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(3 * TEXTS_AT_ONCE + 1), "text": ["on 12.5"] * (3 * TEXTS_AT_ONCE + 1)})
    found = list(_find_private(iter([batch])))
    assert max(part.num_rows for part in found) == TEXTS_AT_ONCE
    assert pa.Table.from_batches(found)["doc_id"].to_pylist() == batch["doc_id"].to_pylist()


def test_private_data_is_found(spark):
    # Made-up addresses and secrets.
    text = "mail a.b@example.org from 10.0.0.1 key " + "0af3" * 10 + " call 4785380592391139 on 12.5"
    edits = private_data_edits(documents(spark, [text, None])).orderBy("doc_id").collect()
    assert [e["replacement"] for e in edits[0]["edits"]] == ["<email>", "<address>", "<secret>", "<number>"]
    assert edits[1]["edits"] == []


def test_empty_table(spark):
    assert encode_and_decode(documents(spark, []), default_tokenizer()).count() == 0
    counted = count_pieces(documents(spark, []), default_tokenizer())
    assert edit_counted(private_data_edits(counted), default_tokenizer()).count() == 0
