"""Hand-written staged rows that pin every cleaning rule, including the odd ones:
repeats kept (or collapsed with dedupe), the 2200 end-year filler, strict year order,
NaN-like titles, flag casts before deduplication and the null marker after it."""

from __future__ import annotations

from collections import Counter

import pytest

from marquee.plans.reports import title_counts_rollup
from marquee.plans.titles import (
    clean_akas,
    clean_basics,
    clean_ratings,
    join_basics_akas,
    join_basics_akas_ratings,
    join_basics_ratings,
    quarantine_missing_start,
    typed_basics,
)
from marquee.schemas import TITLE_AKAS, TITLE_BASICS, TITLE_RATINGS

M = "\\N"

BASICS = [
    ("tt01", "movie", "Alpha", "Alpha", 0, "1994", None, 142, "Drama"),
    ("tt02", "tvSeries", "Beta", "Beta", 0, "2008", "2013", 49, "Crime,Drama"),
    ("tt02", "tvSeries", "Beta", "Beta", 0, "2008", "2013", 49, "Crime,Drama"),
    ("tt03", "tvSeries", "Gamma", "Gamma", 0, "2019", "2019", 60, "Drama"),
    ("tt04", "tvSeries", "Delta", "Delta", 0, "2010", "2005", 30, "Comedy"),
    ("tt05", "movie", "Epsilon", "Epsilon", 0, None, None, 90, "Drama"),
    ("tt06", "movie", "Zeta", "Zeta", 0, M, M, 90, "Drama"),
    ("tt07", None, "Eta", "Eta", 0, "2000", None, 90, "Drama"),
    ("tt08", "movie", None, "Theta", 0, "2000", None, 90, "Drama"),
    ("tt09", "movie", "Iota", "Nan", 0, "2000", None, 90, "Drama"),
    ("tt10", "short", "Nancy", "Nancy", 2, "1999", None, None, None),
    ("tt11", "movie", "Kappa", "Kappa", 1, "2200", None, 90, "Drama"),
    ("tt12", "movie", "", "", None, "2001", None, 90, "Drama"),
    ("tt13", "movie", "NaN", "Mu", 0, "2000", None, 90, "Drama"),
    ("tt14", "movie", "Nu", None, 0, "2000", None, 90, "Drama"),
    ("tt15", "movie", "Xi", "Xi", 0, " 2004", None, 90, "Drama"),
    ("tt16", "movie", "Omicron", "Omicron", 0, "19.7", None, 90, "Drama"),
    ("tt17", "movie", " nan ", "Pi", 0, "2000", None, 90, "Drama"),
]
RATINGS = [
    ("tt01", 9.3, 2000), ("tt02", 8.5, 100), ("tt02", 8.5, 100), ("tt03", 7.0, 10), ("tt04", None, 3),
    ("tt10", 0.0, 5), ("tt11", 6.0, 0), ("tt12", 5.7, 1), ("tt99", 4.0, 7), ("tt15", 10.5, 3),
]
AKAS = [
    ("tt01", 1, "Alpha", "US", None, "festival", None, 0),
    ("tt01", 1, "Alpha", "US", None, "festival", None, 0),
    ("tt01", 1, "Alpha", "US", "es", "festival", None, 0),
    ("tt01", 2, "Alpha", None, None, "original", None, 1),
    ("tt01", 3, "Alfa", "DE", None, M, None, 0),
    ("tt01", 4, "Alfa", "FR", None, None, None, 0),
    ("tt02", 1, "Beta", M, None, "working", None, 0),
    ("tt02", 1, "Beta", None, None, "working", None, 0),
    ("tt10", 1, "Nancy", "US", None, "dvd", None, 1),
    ("tt10", 1, "Nancy", "US", None, "dvd", None, 2),
    ("tt10", 2, "Nancy", "GB", None, "Original", None, 0),
    ("tt12", 1, "Lambda", None, None, "original", None, 1),
    (M, 1, "Lost", "US", None, "tv", None, 0),
]


@pytest.fixture(scope="module")
def staged(spark):
    return (spark.createDataFrame(BASICS, TITLE_BASICS), spark.createDataFrame(RATINGS, TITLE_RATINGS),
            spark.createDataFrame(AKAS, TITLE_AKAS))


def ids(df, col="tconst"):
    return Counter(r[0] for r in df.select(col).collect())


def test_clean_basics_keeps_repeats_and_applies_every_rule(staged):
    basics, _, _ = staged
    out = clean_basics(basics)
    assert ids(out) == Counter({"tt01": 1, "tt02": 2, "tt10": 1, "tt12": 1, "tt15": 1})
    rows = {r["tconst"]: r for r in out.collect()}
    assert rows["tt01"]["endYear"] == 2200
    assert rows["tt10"]["isAdult"] is True
    assert rows["tt12"]["isAdult"] is None
    assert rows["tt15"]["startYear"] == 2004


def test_dedupe_collapses_exact_repeats_only(staged):
    basics, ratings, _ = staged
    assert ids(clean_basics(basics, dedupe=True)) == Counter({"tt01": 1, "tt02": 1, "tt10": 1, "tt12": 1, "tt15": 1})
    assert ids(clean_ratings(ratings, dedupe=True)) == Counter(
        {"tt01": 1, "tt02": 1, "tt03": 1, "tt12": 1, "tt99": 1, "tt15": 1})


def test_quarantine_splits_input_exactly(staged):
    basics, _, _ = staged
    q = quarantine_missing_start(basics)
    assert ids(q) == Counter({"tt05": 1, "tt06": 1, "tt16": 1})
    assert {r["endYear"] for r in q.collect()} == {2200}
    with_start = typed_basics(basics).where("startYear IS NOT NULL").count()
    assert q.count() + with_start == basics.count()


def test_clean_ratings_has_no_upper_bound(staged):
    _, ratings, _ = staged
    assert ids(clean_ratings(ratings)) == Counter(
        {"tt01": 1, "tt02": 2, "tt03": 1, "tt12": 1, "tt99": 1, "tt15": 1})


def test_clean_akas_order_of_rules(staged):
    _, _, akas = staged
    lists = {r["titleId"]: r["types"] for r in clean_akas(akas).collect()}
    assert lists == {"tt01": ["festival", "festival"], "tt02": ["working", "working"],
                     "tt10": ["Original", "dvd"], None: ["tv"]}


def test_joins_multiply_repeats(staged):
    basics, ratings, akas = staged
    b, r, a = clean_basics(basics), clean_ratings(ratings), clean_akas(akas)
    assert ids(join_basics_ratings(b, r)) == Counter({"tt01": 1, "tt02": 4, "tt12": 1, "tt15": 1})
    assert ids(join_basics_akas(b, a)) == Counter({"tt01": 1, "tt02": 2, "tt10": 1})
    assert ids(join_basics_akas_ratings(b, a, r)) == Counter({"tt01": 1, "tt02": 4})
    bd, rd = clean_basics(basics, dedupe=True), clean_ratings(ratings, dedupe=True)
    assert ids(join_basics_akas_ratings(bd, a, rd)) == Counter({"tt01": 1, "tt02": 1})


def test_cleaning_twice_changes_nothing(staged, spark):
    _, ratings, _ = staged
    once = clean_ratings(ratings)
    assert Counter(clean_ratings(once).collect()) == Counter(once.collect())


def _frozen(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def test_results_do_not_depend_on_partitioning(staged):
    basics, ratings, akas = staged
    a = _frozen(join_basics_akas_ratings(clean_basics(basics), clean_akas(akas), clean_ratings(ratings)))
    b = _frozen(join_basics_akas_ratings(clean_basics(basics.repartition(7)), clean_akas(akas.repartition(5)),
                                         clean_ratings(ratings.repartition(3))))
    assert a == b


def test_rollup_of_no_titles_has_a_grand_total(spark):
    rolled = title_counts_rollup(spark.createDataFrame([], TITLE_BASICS)).collect()
    assert [tuple(row) for row in rolled] == [("all", None, None, 0)]
