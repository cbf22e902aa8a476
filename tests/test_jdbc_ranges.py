"""The range predicates used for parallel JDBC reads split a text key without losing or
repeating a row; checked by applying them as filters to the staged titles."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame

from marquee.sources.jdbc import id_split_points, string_range_predicates
from marquee.sources.tables import read_table


def test_predicates_partition_rows_exactly(spark, odd):
    basics = read_table(spark, odd, "title_basics")
    # a few made-up keys for the edge cases: NULL, a quote, and text below every split point
    extra = spark.createDataFrame([(None,) + (None,) * 8, ("it's",) + (None,) * 8, ("",) + (None,) * 8],
                                  basics.schema)
    rows = basics.unionByName(extra)
    preds = string_range_predicates("tconst", id_split_points("tt0000", depth=1) + ["it's"])
    parts = [rows.where(p) for p in preds]
    combined = reduce(DataFrame.unionByName, parts)
    assert Counter(map(tuple, combined.collect())) == Counter(map(tuple, rows.collect()))
    assert sum(1 for p in parts if p.count() > 0) > 3


def test_split_points_are_sorted_and_distinct():
    points = id_split_points("tt", depth=2)
    assert points == sorted(points) and len(points) == len(set(points)) == 99
