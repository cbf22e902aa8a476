"""Prepare a document corpus for training, one stage after another.

Each stage takes the documents that the stage before it kept, as written to Parquet, and
returns the documents it keeps with its changes made; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import default_tokenizer, encode_and_decode
from marquee.llm.contamination import mark_benchmark_passages
from marquee.llm.language import LEAST_NGRAMS, UNKNOWN, identify_languages, learn_languages
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.near_duplicates import group_near_duplicates
from marquee.llm.stages import column, read_documents, stored
from marquee.sources.tables import table_path

#: A text whose evidence is this far from any learned language (clean texts reach 1) is in none.
FOREIGN_FIT = 0.3


def _with_carried(judged: DataFrame, columns: list[str], changed: dict | None = None) -> DataFrame:
    """The columns of the documents, from an operator's result that carried them along."""
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), **(changed or {})}
    return judged.select(*((changed[c] if c in changed else F.col("carried")[c]).alias(c) for c in columns))


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and longer ones that fit no language of the labelled ones.

    Without any labelled document, all texts with letters stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model, carry=_others(docs))
    foreign = (F.col("n_ngrams") >= LEAST_NGRAMS) & (F.col("fit") < FOREIGN_FIT)
    return _with_carried(judged.where((F.col("lang_pred") != UNKNOWN) & ~foreign), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that nearly repeat earlier ones; documents left without text go."""
    left = remove_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return _measured(left, docs.columns)


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents whose ``n_chars``, where they have it, is that of the text they have now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*map(column, columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*map(column, docs.columns))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and cut benchmark passages from the others."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    judged = mark_benchmark_passages(docs, benchmark, carry=_others(docs)).where(~F.col("contaminated"))
    return _measured(_with_carried(judged, docs.columns), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_and_decode(docs, default_tokenizer()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", remove_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage.

    Documents with a null or empty text go in the first stage.  Rows that repeat whole are near
    duplicates of each other; those that also share a ``doc_id`` stay or go together.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
