"""Choosing one version per key by an ordered preference, as an aggregation.

``max(struct(a, b, c))`` compares field by field, so it picks the row with the largest
``a``, then ``b``, then ``c``.  Unlike a window with ``row_number`` it is a partial
aggregate: each task keeps one candidate per key before the shuffle, so a key with very
many rows costs no more than one with few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str], carry: Sequence[str] = (),
                 where: Column | None = None) -> DataFrame:
    """One row per key: the row maximal in ``prefer`` (compared in order), with ``carry``.

    With ``where``, only rows satisfying it compete; keys without such a row are absent.
    """
    fields = [*prefer, *[c for c in carry if c not in prefer]]
    packed = F.struct(*[F.col(c) for c in fields])
    if where is not None:
        packed = F.when(where, packed)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best")).where(F.col("_best").isNotNull())
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
