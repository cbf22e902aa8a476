"""Landed files on disk: listing and routing, a folder load that equals the line-based load,
and the whole run from raw files to the six datasets."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from marquee.plans.catalog import join_partitions, refresh_catalog
from marquee.plans.pipeline import ingest_directory, run_pipeline
from marquee.schemas import STAGING
from marquee.sources.landed import list_landed_files, parse_landed
from marquee.sources.staging import StagingWarehouse
from marquee.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def landing(spark, lines_dir, tmp_path_factory):
    """The landed lines of the small tables written back out as files under a folder."""
    root = str(tmp_path_factory.mktemp("landing") / "with space")
    files: dict[str, list[tuple[int, str]]] = {}
    for r in read_table(spark, lines_dir, "tsv_lines").collect():
        files.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    for path, lines in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    return root


def test_listing_routes_files(spark, landing, lines_dir):
    listed = {r["file_path"]: r["table_name"] for r in list_landed_files(spark, landing).collect()}
    lines = read_table(spark, lines_dir, "tsv_lines")
    assert set(listed) == {r["file_path"] for r in lines.select("file_path").distinct().collect()}
    assert {t for t in listed.values() if t} == set(STAGING)
    assert any(t is None for t in listed.values())


def test_folder_load_equals_line_load(spark, landing, lines_dir, tmp_path):
    counts = {r["table_name"]: r["rows"] for r in ingest_directory(spark, landing, str(tmp_path / "wh")).collect()}
    lines = read_table(spark, lines_dir, "tsv_lines")
    wh = StagingWarehouse(spark, str(tmp_path / "wh"))
    for table in STAGING:
        want = Counter(map(tuple, parse_landed(lines, table).drop("file_path", "line_no").collect()))
        got = Counter(map(tuple, wh.read(table).collect()))
        assert got == want, table
        assert counts[table] == sum(want.values())
    again = {r["table_name"]: r["rows"] for r in StagingWarehouse(spark, str(tmp_path / "wh"))
             .load_folder(landing, resume=True).collect()}
    assert set(again.values()) == {0}


def test_pipeline_from_raw_files(spark, landing, lines_dir, tmp_path):
    result = run_pipeline(spark, landing, str(tmp_path / "wh"), str(tmp_path / "out"))
    lines = read_table(spark, lines_dir, "tsv_lines")
    direct = refresh_catalog(spark, parse_landed(lines, "title_basics").drop("file_path", "line_no"),
                             parse_landed(lines, "title_ratings").drop("file_path", "line_no"),
                             parse_landed(lines, "title_akas").drop("file_path", "line_no"), str(tmp_path / "direct"))
    for name in ("basics", "ratings", "akas", "basics_ratings", "basics_akas", "basics_akas_ratings"):
        assert Counter(map(str, result.read(spark, name).collect())) == \
            Counter(map(str, direct.read(spark, name).collect())), name
    assert result.read(spark, "basics").count() > 0


def test_join_partitions_follow_the_largest_dataset(spark):
    slots = spark.sparkContext.defaultParallelism
    assert join_partitions(spark, spark.range(5), spark.range(0)) == slots
    assert join_partitions(spark, spark.range(5), spark.range(1001), rows_per_partition=10) == 101
