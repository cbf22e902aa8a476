"""Loads that stop and resume, and streams that restart, append every row exactly once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans.history import WEEKLY_ARRIVALS_SQL, LATEST_VALID_RATINGS_SQL
from marquee.plans.landing import INGESTED_ROWS_SQL, staged_row_counts
from marquee.sources.landed import parse_landed
from marquee.sources.staging import StagingWarehouse
from marquee.sources.tables import read_table
from marquee.streaming.landing import start_landed_ingest
from marquee.streaming.ratings import (
    read_latest_ratings,
    read_weekly_arrivals,
    start_latest_ratings,
    start_weekly_arrivals,
)
from tests.compare import assert_same_rows, rows_of_sql


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return read_table(spark, sf0001, "tsv_lines")


def _expected_rows(tables_dir):
    return {r[0]: r[1] for r in rows_of_sql(tables_dir, INGESTED_ROWS_SQL)}


def _counts(df):
    return {r["table_name"]: r["rows"] for r in df.collect()}


def test_plain_load_appends_again(spark, lines, sf0001, scratch_dir):
    wh = StagingWarehouse(spark, os.path.join(scratch_dir, "wh"))
    first = _counts(wh.load(lines))
    assert first == _expected_rows(sf0001)
    wh.load(lines)
    assert _counts(staged_row_counts(wh)) == {t: 2 * n for t, n in first.items()}


def test_stopped_load_resumes_exactly_once(spark, lines, sf0001, scratch_dir):
    wh = StagingWarehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.create_tables()
    routed = wh.pending_files(lines, resume=False).orderBy("file_path").collect()
    cut_file, cut_table = routed[0]
    in_table = [r["file_path"] for r in routed if r["table_name"] == cut_table]
    wh.load(lines.where(~F.col("file_path").isin(in_table)), load_id="stopped")
    begun = lines.where((F.col("file_path") == cut_file) & (F.col("line_no") <= 3))
    wh.write_rows(parse_landed(begun, cut_table), cut_table, "stopped")
    assert _counts(staged_row_counts(wh)) == _expected_rows(sf0001) | {cut_table: 0}
    resumed = _counts(wh.load(lines, resume=True))
    assert {t for t, n in resumed.items() if n} == {cut_table}
    assert _counts(staged_row_counts(wh)) == _expected_rows(sf0001)
    assert _counts(wh.load(lines, resume=True)) == {t: 0 for t in _expected_rows(sf0001)}
    assert _counts(staged_row_counts(wh)) == _expected_rows(sf0001)
    staged = wh.read("title_basics", lineage=True)
    assert staged.count() == staged.select("file_path", "line_no").distinct().count()


def _split_into_files(spark, df, folder, order_col, pieces):
    """Write ``df`` as ``pieces`` Parquet files in arrival order (for the stream to pick up)."""
    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(
            os.path.join(folder, f"piece-{i:03d}"))


def test_latest_ratings_stream_survives_restart(spark, sf0001, scratch_dir):
    updates = read_table(spark, sf0001, "rating_updates")
    land = os.path.join(scratch_dir, "arrivals")
    _split_into_files(spark, updates, land, "loaded_at", 6)
    schema = updates.schema
    out, ckpt = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "ckpt")

    def run(paths):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(paths)
        start_latest_ratings(stream, out, ckpt).awaitTermination()

    run(os.path.join(land, "piece-00[1-3]"))
    run(os.path.join(land, "piece-00[1-6]"))
    run(os.path.join(land, "piece-00[1-6]"))
    assert_same_rows(read_latest_ratings(spark, out), sf0001, LATEST_VALID_RATINGS_SQL)


def test_weekly_arrivals_stream_survives_restart(spark, sf0001, scratch_dir):
    updates = read_table(spark, sf0001, "rating_updates")
    land = os.path.join(scratch_dir, "arrivals")
    _split_into_files(spark, updates, land, "loaded_at", 4)
    out, ckpt = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "ckpt")
    for pattern in ("piece-00[1-2]", "piece-00[1-4]"):
        stream = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(land, pattern))
        start_weekly_arrivals(stream, out, ckpt).awaitTermination()
    assert_same_rows(read_weekly_arrivals(spark, out), sf0001, WEEKLY_ARRIVALS_SQL)


def test_landed_stream_loads_each_file_once(spark, lines, sf0001, scratch_dir):
    land = os.path.join(scratch_dir, "landed")
    _split_into_files(spark, lines, land, "file_path", 3)
    wh = StagingWarehouse(spark, os.path.join(scratch_dir, "wh"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    for pattern in ("piece-00[1-1]", "piece-00[1-3]", "piece-00[1-3]"):
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(land, pattern))
        start_landed_ingest(stream, wh, ckpt).awaitTermination()
    assert _counts(staged_row_counts(wh)) == _expected_rows(sf0001)
    # A stream that starts anew adds its rows to those of the first.
    again = spark.readStream.schema(lines.schema).parquet(os.path.join(land, "piece-00[1-3]"))
    start_landed_ingest(again, wh, os.path.join(scratch_dir, "new-ckpt")).awaitTermination()
    assert _counts(staged_row_counts(wh)) == {t: 2 * n for t, n in _expected_rows(sf0001).items()}
