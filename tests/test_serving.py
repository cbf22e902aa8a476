from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans.serving import TITLE_DOCUMENTS_SQL, title_documents_job, title_name_index, title_name_index_job
from marquee.plans.titles import clean_basics, clean_ratings
from marquee.schemas import ALL_TABLES
from marquee.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_title_documents_follow_the_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(title_documents_job(spark, folder), folder, TITLE_DOCUMENTS_SQL)


def index_by_hand(basics, akas, ratings):
    names, votes = defaultdict(set), defaultdict(int)
    for row in clean_basics(basics).collect():
        names[row["tconst"]] |= {(row["primaryTitle"], "primary"), (row["originalTitle"], "original")}
    for row in akas.collect():
        if row["titleId"] in names:
            names[row["titleId"]].add((row["title"], "alternate"))
    for row in clean_ratings(ratings).collect():
        votes[row["tconst"]] = max(votes[row["tconst"]], row["numVotes"])
    index = defaultdict(lambda: defaultdict(set))
    for tconst, own in names.items():
        for text, source in own:
            name = " ".join(unicodedata.normalize("NFC", text).lower().split())
            if text != "\\N" and name:
                index[name][tconst].add(source)
    return {(name, tconst, tuple(sorted(titles[tconst])), votes[tconst], position)
            for name, titles in index.items()
            for position, tconst in enumerate(sorted(titles, key=lambda t: (-votes[t], t)), 1)}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_name_index_by_hand(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = rows_of_spark(title_name_index_job(spark, folder))
    assert set(rows.values()) == {1}
    assert set(rows) == index_by_hand(*(read_table(spark, folder, t) for t in ("title_basics", "title_akas", "title_ratings")))


def test_a_very_common_name_is_counted_across_parts_and_lies_in_few_files(spark, scratch_dir):
    basics = spark.createDataFrame(
        [(f"tt{i:05}", "movie", "Pilot" if i % 3 else f"Name {i}", "Pilot", 0, "2000", None, 9, None) for i in range(3000)],
        ALL_TABLES["title_basics"])
    akas = spark.createDataFrame([], ALL_TABLES["title_akas"])
    ratings = spark.createDataFrame([(f"tt{i:05}", 5.0, i % 50 + 1) for i in range(3000)], ALL_TABLES["title_ratings"])
    index = title_name_index(basics, akas, ratings, f"{scratch_dir}/names")
    pilots = index.where("name = 'pilot'").orderBy("position").collect()
    assert [r["position"] for r in pilots] == list(range(1, 3001))
    assert pilots == sorted(pilots, key=lambda r: (-r["votes"], r["tconst"]))
    rare = index.where("name = 'name 300'").select(F.col("_metadata.file_path"))
    assert rare.count() == 1
