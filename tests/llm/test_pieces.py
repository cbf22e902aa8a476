from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from marquee.llm.pieces import PieceCoder, default_model, encode_to_pieces
from tests.llm.corpus import ODD_TEXTS, documents

PARTS = [" ", "  ", "\n", "\t", "▁", "▁▁", "\0", "　", "a", "the", "ing", "é", "é", "ﬁ", "①", "Ａ", "ｶﾞ", "中文", "🙂", "'s",
         ".", "...", "1", "½", "​", "­", "Z", "벨", "\x85", "한"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(1500)]
    long_words = ["".join(rng.choices("abcdefghinorst", k=rng.randrange(300))) for _ in range(200)]
    return made + long_words + ODD_TEXTS


def model_with_rules(rules: str) -> bytes:
    """The default model, normalising by named rules; a later field of a model overrides the same field before."""
    return default_model() + sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()


def assert_like_the_library(model: bytes, texts: list[str | None]) -> None:
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
    texts = [text or "" for text in texts]
    ids, counts, places = coder.encode(texts)
    decoded = coder.decode(ids, counts).to_pylist()
    at = 0
    for i, text in enumerate(texts):
        own, bounds = ids[at:at + counts[i]].tolist(), places[at + i:at + i + counts[i] + 1].tolist()
        at += counts[i]
        assert own == library.encode(text)
        assert decoded[i] == library.decode(own)
        spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(bounds, bounds[1:])) == spans


def test_same_ids_texts_and_places_as_the_library(texts):
    assert_like_the_library(default_model(), texts)


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_character_maps_are_followed(texts, rules):
    assert_like_the_library(model_with_rules(rules), texts)


def test_broken_bytes_and_control_tokens_decode_like_the_library():
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=default_model()), PieceCoder(default_model())
    rng = random.Random(3)
    for _ in range(500):
        ids = rng.choices([1, 2, *range(3, 259), *range(259, 700), 20_000], k=rng.randrange(12))
        assert coder.decode(np.array(ids, np.int32), np.array([len(ids)])).to_pylist() == [library.decode(ids)]


def test_documents(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=default_model())
    texts = [*texts, "Some words, and  more\n\nof them é " * 60_000]
    rows = encode_to_pieces(documents(spark, texts), default_model()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text)
        assert row["text"] == library.decode(row["ids"])
        assert row["places"][0] == 0 and row["places"][-1] == len(text.encode())


def test_empty_table(spark):
    assert encode_to_pieces(documents(spark, []), default_model()).count() == 0
