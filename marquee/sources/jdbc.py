"""Relational databases as staging source and sink, through Spark's JDBC data source.

Reading a whole table in one JDBC partition funnels it through one task.  For a numeric
key Spark's own ``partitionColumn``/``lowerBound``/``upperBound`` split applies; for a text
key that may repeat (title ids) :func:`string_range_predicates` builds one predicate per
range.  The predicates are disjoint and together cover every value, NULL included, so
each row is read by exactly one task and repeated keys stay in one range.

Writing appends in parallel: one database connection per partition, rows sent in batches
of ``batch_size``, each partition committed as one transaction where the database has them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def string_range_predicates(column: str, split_points: Sequence[str]) -> list[str]:
    """WHERE clauses splitting ``column`` at the sorted ``split_points``:
    ``< p1``, ``>= p1 AND < p2``, ..., ``>= pk``, and ``IS NULL``."""
    points = sorted(set(split_points))
    if not points:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_quote(points[0])}"]
    for lo, hi in zip(points, points[1:]):
        preds.append(f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}")
    preds.append(f"{column} >= {_quote(points[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def id_split_points(prefix: str, alphabet: str = "0123456789", depth: int = 1) -> list[str]:
    """Split points for ids of the form prefix + digits: every ``depth``-character
    continuation after the first (``tt1``, ``tt2``, ... for depth 1)."""
    points = [""]
    for _ in range(depth):
        points = [p + ch for p in points for ch in alphabet]
    return [prefix + p for p in points[1:]]


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, split_points: Sequence[str] | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table in parallel parts.

    With ``split_points`` the text ``partition_column`` is split into ranges; with numeric
    bounds Spark strides the numeric column; with neither the table is read by one task.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column and split_points is not None:
        return spark.read.jdbc(url, table, predicates=string_range_predicates(partition_column, split_points),
                               properties=props)
    if partition_column and lower_bound is not None and upper_bound is not None and num_partitions:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` with one connection per partition, in batches.

    ``num_partitions`` caps concurrent connections (partitions are coalesced, not
    reshuffled).  A task retried after a lost executor may re-send its batches, so loads
    that must be exactly-once should target an empty per-run table and be swapped in by
    the database afterwards.
    """
    out = df if num_partitions is None else df.coalesce(num_partitions)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
