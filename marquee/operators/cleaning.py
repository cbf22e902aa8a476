"""Casting, null handling, validity filters and deduplication.

Every operator here is a narrow transformation except :func:`gather_by_key`,
:func:`distinct_rows` and :func:`collect_by_key`, which shuffle.  Filters are plain
predicates so Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import NULL_MARKER, marker_to_null, parse_int, reads_as_nan


def _names(cols: Iterable[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def cast_flags(df: DataFrame, cols: Iterable[str] | str) -> DataFrame:
    """Integer flags to boolean: 0 is false, any other number true, NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast(T.BooleanType()) for c in _names(cols)})


def cast_integers(df: DataFrame, cols: Iterable[str] | str) -> DataFrame:
    """Text to int by the strict rule of :func:`marquee.functions.parse_int`; bad text gives NULL."""
    return df.withColumns({c: parse_int(c) for c in _names(cols)})


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL in the named columns with the given constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def sentinel_to_null(df: DataFrame, cols: Iterable[str] | None = None,
                     marker: str = NULL_MARKER) -> DataFrame:
    """Turn text exactly equal to the null marker into NULL (all string columns by default)."""
    targets = _names(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: marker_to_null(c, marker) for c in targets})


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*_names(cols))


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.select(*_names(cols))


def quarantine_nulls(df: DataFrame, col: str) -> DataFrame:
    """The rows set aside because ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def require_not_null(df: DataFrame, cols: Iterable[str] | str) -> DataFrame:
    cond: Column = F.lit(True)
    for c in _names(cols):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_ordered(df: DataFrame, low: str, high: str) -> DataFrame:
    """Keep rows where ``low < high`` strictly; NULL on either side fails."""
    return df.where(F.col(low) < F.col(high))


def require_text(df: DataFrame, cols: Iterable[str] | str) -> DataFrame:
    """Keep rows whose text columns are not NULL and do not read as NaN."""
    cond: Column = F.lit(True)
    for c in _names(cols):
        cond = cond & F.col(c).isNotNull() & ~reads_as_nan(c)
    return df.where(cond)


def require_positive(df: DataFrame, cols: Iterable[str] | str) -> DataFrame:
    """Keep rows where every named measure is > 0; NULL fails; no upper bound."""
    cond: Column = F.lit(True)
    for c in _names(cols):
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def exclude_value(df: DataFrame, col: str, value: object) -> DataFrame:
    """Drop rows where ``col`` equals ``value`` exactly (NULL rows are dropped too, as with !=)."""
    return df.where(F.col(col) != F.lit(value))


def gather_by_key(df: DataFrame, key: str, rows_per_partition: int = 500_000) -> DataFrame:
    """The rows of each ``key`` in one partition, and about ``rows_per_partition`` rows in each.

    A task that then groups its rows holds a bounded number of them, however many there are in
    all.  Counting the rows of stored tables reads none of their columns.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_partition))
    return df.repartition(parts, key)


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Collapse rows equal in all (or the named) columns; NULLs compare equal."""
    return df.distinct() if cols is None else df.dropDuplicates(_names(cols))


def collect_by_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """One row per key with the list of its values, repeats kept, sorted ascending.

    Sorting makes the list repeatable across runs; the aggregate is partial on the map
    side, so only one partial list per key and task crosses the shuffle.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(alias or value))
