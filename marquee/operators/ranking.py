"""Ranking, top-k and sampling per group without funnelling a whole group into one task.

A window partitioned by a category (``titleType``) sorts every row of that category in a
single task; the largest type holds over half of all titles.  These operators avoid that:

* :func:`top_k_per_group` keeps the best ``k`` of each (group, salt) slice first, so the
  final per-group window sees at most ``k * salt_buckets`` rows.
* :func:`rank_by_histogram` ranks through a histogram of distinct sort values per group,
  which is as small as the number of distinct values, and joins the ranks back.
* :func:`stratified_sample` finds each group's cut-off in the hash order from a bucket
  histogram, then orders only the one bucket that straddles the cut-off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_cols: Sequence[str] | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered 1..k.

    Phase one ranks within (group, salt) where the salt hashes ``salt_cols`` (all columns by
    default); phase two ranks the at most ``k * salt_buckets`` survivors of each group.
    """
    salt_on = [F.col(c) for c in (salt_cols or df.columns)]
    salt = F.pmod(F.xxhash64(*salt_on), F.lit(salt_buckets))
    slice_window = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (df.withColumn("_salt", salt)
                 .withColumn("_slice_rank", F.row_number().over(slice_window))
                 .where(F.col("_slice_rank") <= k)
                 .drop("_salt", "_slice_rank"))
    final_window = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final_window))
            .where(F.col(rank_col) <= k))


def rank_by_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      rank_col: str = "rank", size_col: str = "group_size") -> DataFrame:
    """Competition rank by ``value_col`` descending within each group (ties share a rank),
    plus the group's row count.

    rank = 1 + number of rows in the group with a strictly greater value.
    """
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    ranks = hist.select(*group_cols, value_col,
                        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias(rank_col),
                        F.sum("_n").over(whole).alias(size_col))
    return df.join(ranks, [*group_cols, value_col], "inner")


def stratified_sample(df: DataFrame, group_col: str, id_cols: Sequence[str], fraction: float,
                      seed: int, bucket_bits: int = 16) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` rows of every group, drawn uniformly without replacement.

    Each row gets a seeded 64-bit hash of its ids; a group's sample is the rows with the
    smallest hashes (ties broken by the ids).  Rows are bucketed by the top ``bucket_bits``
    bits of the hash: buckets fully below the cut-off are taken whole, and only the single
    straddling bucket per group is ordered row by row.  ``df`` must have distinct rows.
    """
    shift = 64 - bucket_bits
    keyed = (df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]))
             .withColumn("_b", F.shiftright("_h", shift)))
    hist = keyed.groupBy(group_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(group_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group_col)
    cut = (hist.withColumn("_upto", F.sum("_n").over(w_cum))
           .withColumn("_size", F.sum("_n").over(w_all))
           .withColumn("_want", F.ceil(F.col("_size") * F.lit(fraction)).cast("long"))
           .withColumn("_before", F.col("_upto") - F.col("_n"))
           .where(F.col("_before") < F.col("_want"))
           .select(group_col, "_b", "_before", "_want",
                   (F.col("_upto") <= F.col("_want")).alias("_whole")))
    chosen = keyed.join(cut, [group_col, "_b"], "inner")
    whole = chosen.where("_whole")
    edge = chosen.where(~F.col("_whole"))
    w_edge = Window.partitionBy(group_col, "_b").orderBy("_h", *id_cols)
    edge = (edge.withColumn("_pos", F.row_number().over(w_edge))
            .where(F.col("_before") + F.col("_pos") <= F.col("_want")).drop("_pos"))
    return whole.unionByName(edge).drop("_h", "_b", "_before", "_want", "_whole")
