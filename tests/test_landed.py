"""Landed files: routing by path, positional parsing of odd lines, bad-line reasons, and
the direct split scan of real tab-separated files."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from marquee.functions.text import route_table_name
from marquee.schemas import TSV_LINES
from marquee.sources.landed import bad_lines, file_manifest, parse_landed, scan_tsv

T = "\t"


def test_routing_by_first_qualifying_segment(spark):
    paths = ["title.basics.tsv", "title.akas.tsv/data.tsv", "name.basics.tsv/part-0.tsv",
             "landing/p001/title.ratings.tsv", "notes.txt", "README", "landing/Title.Basics.tsv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = {r["p"]: r["t"] for r in df.select("p", route_table_name("p").alias("t")).collect()}
    assert got == {"title.basics.tsv": "title_basics", "title.akas.tsv/data.tsv": "title_akas",
                   "name.basics.tsv/part-0.tsv": "name_basics", "landing/p001/title.ratings.tsv": "title_ratings",
                   "notes.txt": None, "README": None, "landing/Title.Basics.tsv": None}


def _lines(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)], TSV_LINES)


def test_parse_ratings_lines_edge_cases(spark):
    # made-up landed lines for the test, one per edge case
    lines = _lines(spark, "land/title.ratings.tsv", [
        "tconst\taverageRating\tnumVotes",
        f"tt1{T}7.3{T}10",
        f"tt2{T}\\N{T}\\N",
        f"tt3{T}n/a{T}5",
        f"tt4{T}1e1{T} 7\r",
        "tt5",
        f"tt6{T}8.0{T}1{T}extra",
        "",
        f"tt7{T}9.5{T}99999999999",
    ])
    rows = {r["tconst"]: (r["averageRating"], r["numVotes"], r["line_no"])
            for r in parse_landed(lines, "title_ratings").collect()}
    assert rows == {"tt1": (7.3, 10, 2), "tt2": (None, None, 3), "tt3": (None, 5, 4), "tt4": (10.0, 7, 5),
                    "tt5": (None, None, 6), "tt6": (8.0, 1, 7), "tt7": (9.5, None, 9)}
    reasons = {r["line_no"]: r["reason"] for r in bad_lines(lines).collect()}
    assert reasons == {4: "bad_number", 6: "field_count", 7: "field_count", 9: "bad_number"}


def test_parse_basics_keeps_text_exactly(spark):
    lines = _lines(spark, "land/title.basics.tsv/part-0.tsv", [
        "header",
        f'tt1{T}movie{T}"open{T}{T}0{T}2001{T}\\N{T}90{T}Drama\r',
        f"tt2{T}short{T}a\\tb{T}Été 東京{T}x{T} 1999{T}{T}{T}\\N",
    ])
    rows = {r["tconst"]: r for r in parse_landed(lines, "title_basics").collect()}
    assert rows["tt1"]["primaryTitle"] == '"open' and rows["tt1"]["originalTitle"] == ""
    assert rows["tt1"]["endYear"] is None and rows["tt1"]["genres"] == "Drama\r"
    assert rows["tt2"]["primaryTitle"] == "a\\tb" and rows["tt2"]["originalTitle"] == "Été 東京"
    assert rows["tt2"]["isAdult"] is None and rows["tt2"]["startYear"] == " 1999"
    assert rows["tt2"]["endYear"] == "" and rows["tt2"]["runtimeMinutes"] is None and rows["tt2"]["genres"] is None


def test_manifest_counts_every_line(spark):
    lines = _lines(spark, "land/notes.txt", ["a", "b", ""]).unionByName(
        _lines(spark, "land/name.basics.tsv/part-1.tsv", ["h", "nm1\tA\t\\N\t\\N\tactor\t\\N"]))
    got = {r["file_path"]: (r["table_name"], r["lines"]) for r in file_manifest(lines).collect()}
    assert got == {"land/notes.txt": (None, 3), "land/name.basics.tsv/part-1.tsv": ("name_basics", 2)}


def test_scan_tsv_reads_split_files_and_skips_each_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "name.basics.tsv")
    os.makedirs(folder)
    header = "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles\n"
    with open(os.path.join(folder, "part-0.tsv"), "w", encoding="utf-8") as fh:
        fh.write(header + 'nm1\t"open\t1950\t\\N\tactor\ttt1\n' + "nm2\t\t\\N\tbad\t\\N\t\\N\n")
    with open(os.path.join(folder, "part-1.tsv"), "w", encoding="utf-8") as fh:
        fh.write(header + "nm3\tÉté 東京\t1960\n")
    rows = {r["nconst"]: r for r in scan_tsv(spark, folder, "name_basics").collect()}
    assert set(rows) == {"nm1", "nm2", "nm3"}
    assert rows["nm1"]["primaryName"] == '"open' and rows["nm1"]["birthYear"] == 1950
    assert rows["nm2"]["primaryName"] == "" and rows["nm2"]["deathYear"] is None
    assert rows["nm2"]["primaryProfession"] is None
    assert rows["nm3"]["primaryName"] == "Été 東京" and rows["nm3"]["knownForTitles"] == ""
    assert all(r["file_path"].endswith(".tsv") for r in rows.values())


def test_scan_tsv_treats_blank_lines_as_the_line_parser_does(spark, scratch_dir):
    """Many small splits and files: first lines are headers whatever they hold, tab-only lines are rows."""
    header = "tconst\taverageRating\tnumVotes"
    files = {
        "a.tsv": [header, "tt1\t7.5\t3", "\t\t", "", " ", header] + [f"tt{i}\t5.0\t{i}" for i in range(400)],
        "b.tsv": ["", "tt2\t1.0\t1", "\t"],
        "c.tsv": ["\t\t", "tt3\t1.0\t1"],
        "d.tsv": [header],
    }
    folder = os.path.join(scratch_dir, "title.ratings.tsv")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    table = [(f"title.ratings.tsv/{name}", i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    want = parse_landed(spark.createDataFrame(table, TSV_LINES), "title_ratings").drop("file_path", "line_no")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = scan_tsv(spark, folder, "title_ratings").drop("file_path", "line_no")
        assert Counter(got.collect()) == Counter(want.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_parse_matches_scan_on_landed_sample(spark, sf0001):
    from marquee.sources.tables import read_table

    lines = read_table(spark, sf0001, "tsv_lines")
    parsed = parse_landed(lines, "title_basics")
    assert parsed.count() == lines.where(
        F.col("file_path").contains("title.basics.tsv") & (F.col("line_no") > 1) & (F.col("line") != "")).count()
