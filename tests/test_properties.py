"""Laws of the cleaning rules over generated staged rows full of odd values: NULLs, the
null marker, padded and fractional years, NaN-like titles, repeated rows and flags 0/1/2."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.cleaning import sentinel_to_null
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
ids = st.sampled_from(["tt01", "tt02", "tt03", "tt04", "tt05", M])
years = st.sampled_from([None, M, "", "1999", " 2004", "2010", "19.7", "2200", "+2001", "abc", "2005\r"])
titles = st.sampled_from([None, "", "Alpha", "NaN", " nan ", "Nancy", "Infinity", "Été"])
types_ = st.sampled_from([None, M, "original", "Original", "dvd", "tv", "working\x02dvd"])
basics_row = st.tuples(ids, st.sampled_from([None, "movie", "tvSeries"]), titles, titles,
                       st.sampled_from([None, 0, 1, 2]), years, years, st.sampled_from([None, 0, 90]),
                       st.sampled_from([None, M, "Drama", "Comedy,Drama"]))
ratings_row = st.tuples(ids, st.sampled_from([None, 0.0, 5.5, 10.5, -1.0]), st.sampled_from([None, -1, 0, 3]))
akas_row = st.tuples(ids, st.integers(1, 3), titles.map(lambda t: t or ""), st.sampled_from([None, M, "US"]),
                     st.sampled_from([None, M, "en"]), types_, st.sampled_from([None, M]),
                     st.sampled_from([None, 0, 1, 2]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@SETTINGS
@given(st.lists(basics_row, max_size=25).map(lambda rs: rs + rs[:3]),
       st.lists(ratings_row, max_size=15).map(lambda rs: rs + rs[:2]),
       st.lists(akas_row, max_size=25).map(lambda rs: rs + rs[:3]))
def test_cleaning_laws(spark, basics_rows, ratings_rows, akas_rows):
    basics = spark.createDataFrame(basics_rows, TITLE_BASICS)
    ratings = spark.createDataFrame(ratings_rows, TITLE_RATINGS)
    akas = spark.createDataFrame(akas_rows, TITLE_AKAS)
    b, r, a = clean_basics(basics), clean_ratings(ratings), clean_akas(akas)

    # the quarantine and the rows with a start year split the input exactly
    typed_with_start = typed_basics(basics).where("startYear IS NOT NULL")
    assert quarantine_missing_start(basics).count() + typed_with_start.count() == len(basics_rows)

    # cleaning is idempotent where its output has the input's shape
    assert _rows(clean_ratings(r)) == _rows(r)

    # list lengths add up to the rows that survive the alternate-title rules
    survivors = (sentinel_to_null(akas.withColumn("isOriginalTitle", F.col("isOriginalTitle").cast("boolean"))
                                  .distinct()).where(F.col("types").isNotNull() & (F.col("types") != "original")))
    total = a.agg(F.coalesce(F.sum(F.size("types")), F.lit(0))).first()[0]
    assert total == survivors.count()

    # the flagship's titles are exactly those in both pair joins
    def keys(df):
        return {row[0] for row in df.select("tconst").distinct().collect()}

    assert keys(join_basics_akas_ratings(b, a, r)) == keys(join_basics_ratings(b, r)) & keys(join_basics_akas(b, a))


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    from marquee.sources.tables import read_table

    basics, ratings, akas = (read_table(spark, odd, t) for t in ("title_basics", "title_ratings", "title_akas"))

    def run():
        return _rows(join_basics_akas_ratings(clean_basics(basics), clean_akas(akas), clean_ratings(ratings)))

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = run()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = run()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient and sum(strict.values()) > 0
