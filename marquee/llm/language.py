"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over byte
n-grams learns to tell the languages that have the bit set from the others.  A text takes
the language whose codeword has the least loss against all classifiers' margins, so one
classifier may err and the others still correct it.  Margins are means over a text's n-grams,
scaled on the labelled texts: they say how pure a text is, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from marquee.llm.stages import carried, read_documents
from marquee.llm.word_arrays import BLOCK_BYTES, LOWER, Block, blocks

UNKNOWN = "und"
#: Labelled documents to learn from; of more, about so many are taken, spread evenly.
TRAINING_ROWS = 100_000
BUCKETS = 1 << 15
#: The evidence for every bit is in memory for texts of about so many bytes at once.
EVIDENCE_BYTES = 1 << 17
#: Languages up to which every way of parting them has its bit.
EXHAUSTIVE = 6
#: Two best languages closer than these odds make a text ambiguous.
AMBIGUOUS_ODDS = 20.0
#: Weight of a clean text's mean margin in the loss.
SURE = 3.0
#: Share of labelled texts that may fit their language worse than any that is taken for known.
MISFITS = 0.001
#: A text that fits this well is always taken for known.
LARGEST_LEAST_FIT = 0.6
#: Texts with fewer n-grams than this are too short to tell that they fit no language.
LEAST_NGRAMS = 100

#: Lower-case letters and bytes outside ASCII as they are; all else is a space.
LETTERS = np.where((LOWER >= ord("a")) & (LOWER <= ord("z")) | (LOWER >= 0x80), LOWER, 0x20).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; no two columns part the languages alike."""
    if languages <= EXHAUSTIVE:
        parts = np.arange(1, 1 << max(0, languages - 1))
        bits = parts[None, :] >> np.arange(languages)[:, None] & 1
    else:
        drawn = np.random.Generator(np.random.PCG64(languages)).integers(0, 2, (languages, 15 * languages.bit_length()))
        drawn = np.unique(drawn ^ drawn[-1:], axis=1)
        bits = drawn[:, drawn.any(axis=0)]
    return bits * 2 - 1


def _ngrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that begin at each byte."""
    buckets = np.empty(len(data), np.int32)
    for at in range(0, len(data), EVIDENCE_BYTES):
        letters = np.concatenate([LETTERS[data[at:at + EVIDENCE_BYTES + 2]], [0x20, 0x20]])
        joined = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        buckets[at:at + EVIDENCE_BYTES] = ((joined * 0x9E3779B1 >> 13) % BUCKETS)[:EVIDENCE_BYTES]
    return buckets


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray    # languages x bits
    weights: np.ndarray  # buckets x bits: evidence of an n-gram for a set bit, 1 or -1 in a clean text
    least_fit: float = 0.0

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Loss of each text's mean margins against each codeword."""
        return np.logaddexp(0, -SURE * margins[:, None, :] * self.codes[None]).sum(axis=2)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].to_pylist()
        for block in blocks(batch["text"]):
            grams = _ngrams(block.data)
            for i, language in enumerate(languages[block.first:block.last]):
                own = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                own += np.bincount(grams[block.offsets[i]:block.offsets[i + 1]], minlength=BUCKETS)
    for language, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used])],
            ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model of the ``lang`` values of ``labelled``, from its texts.

    Rows without text or language teach nothing.  Of more than ``training_rows`` rows about
    that many are used, chosen by a hash of their id.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    total = rows.count()
    if total > training_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < training_rows)
    counted = (rows.select("lang", "text").mapInArrow(_count_ngrams, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, counted["lang"]) if languages else [], counted["bucket"]] += counted["n"]
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if not codes.size:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 0), np.float32))
    weights = np.stack([np.log(share[bit > 0].mean(axis=0) / share[bit < 0].mean(axis=0)) for bit in codes.T], axis=1)
    # Put each bit's mean margin of the languages with and without it, at the least, at 1 and -1.
    typical = share @ weights
    above = np.where(codes > 0, typical, np.inf).min(axis=0)
    below = np.where(codes < 0, typical, -np.inf).max(axis=0)
    weights = (weights - (above + below) / 2) / np.maximum((above - below) / 2, 1e-9)
    model = LanguageModel(languages, codes, weights.astype(np.float32))
    fits = identify_languages(rows, model).where(F.col("n_ngrams") >= LEAST_NGRAMS)
    least = fits.agg(F.percentile_approx("fit", MISFITS, 10_000)).first()[0]
    return model._replace(least_fit=min(least, LARGEST_LEAST_FIT) if least is not None else 0.0)


def _margins(model: LanguageModel, block: Block) -> np.ndarray:
    """Mean evidence of each text's n-grams for each bit; long texts are added up in slices."""
    margins = np.zeros((block.last - block.first, model.codes.shape[1]))
    if not margins.size or not len(block.data):
        return margins
    if len(margins) == 1:
        for at in range(0, len(block.data), BLOCK_BYTES):
            size = min(BLOCK_BYTES, len(block.data) - at)
            counts = np.bincount(_ngrams(block.data[at:at + BLOCK_BYTES + 2])[:size], minlength=BUCKETS)
            margins[0] += counts @ model.weights
    else:
        full = np.flatnonzero(np.diff(block.offsets))
        grams, starts = _ngrams(block.data), block.offsets[full]
        for some in np.split(full, np.flatnonzero(np.diff(starts // EVIDENCE_BYTES)) + 1):
            first, last = block.offsets[some[0]], block.offsets[some[-1] + 1]
            evidence = model.weights.take(grams[first:last], axis=0)
            margins[some] = np.add.reduceat(evidence, block.offsets[some] - first, axis=0, dtype=np.float64)
    return margins / np.maximum(np.diff(block.offsets), 1)[:, None]


def _predict(model: LanguageModel):
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch["has_letters"].to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch["text"]):
                own = batch.slice(block.first, block.last - block.first)
                known = letters[block.first:block.last] & bool(model.languages)
                size = np.diff(block.offsets)
                best, score, fit = np.full(len(known), len(model.languages)), np.zeros(len(known)), np.zeros(len(known))
                unclear = np.zeros(len(known), bool)
                if model.languages:
                    margins = _margins(model, block)
                    losses = model.losses(margins)
                    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
                    nearest = losses.argmin(axis=1)
                    best = np.where(known, nearest, best)
                    score = np.where(known, 1 / odds.sum(axis=1), 0.0)
                    fit[:] = 1.0  # a single language has nothing to differ from
                    if margins.shape[1]:
                        fit = np.clip(margins * model.codes[nearest], -1, 1).mean(axis=1)
                        second = np.sort(odds, axis=1)[:, -2]
                        strange = (fit < model.least_fit) & (size >= LEAST_NGRAMS)
                        unclear = known & (second * AMBIGUOUS_ODDS > 1) | known & strange
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(unclear),
                     pa.array(fit), pa.array(size), own["text"], own["carried"]],
                    ["doc_id", "lang_pred", "score", "ambiguous", "fit", "n_ngrams", "text", "carried"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """Per document ``doc_id``, ``lang_pred``, ``score`` from 0 to 1, ``ambiguous``, and more.

    ``lang_pred`` is ``und`` with score 0 when the text is null or has no letters, or when
    the model knows no language.  ``ambiguous`` marks texts between two languages, and longer
    ones that fit none: ``fit`` is 1 for a clean text of the language and about 0 for one that
    has nothing to do with it.  The whole text counts, and only the text.  With ``carry``, the
    result also has ``text`` and a struct ``carried`` of the named columns.  Rows are
    independent, so repeated rows are judged alike.
    """
    docs = documents.select(
        "doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"), "text",
        carried(carry or []))
    told = (StructType().add("doc_id", LongType()).add("lang_pred", StringType()).add("score", DoubleType())
            .add("ambiguous", BooleanType()).add("fit", DoubleType()).add("n_ngrams", LongType()))
    judged = docs.mapInArrow(_predict(model), StructType([*told, *docs.schema[2:]]))
    return judged if carry is not None else judged.drop("text", "carried")


def held_out():
    """Documents kept for testing: a quarter, by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents not held out."""
    documents = read_documents(spark, tables_dir)
    model = learn_languages(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
