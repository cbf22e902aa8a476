"""Datasets for search and serving: whole title records, and an index of their names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import NULL_MARKER, marker_to_null, normalise_text, split_list
from marquee.operators.cleaning import cast_flags, sentinel_to_null
from marquee.plans.people import clean_names
from marquee.plans.sql_text import MARKER, with_cleaned
from marquee.plans.titles import clean_basics, clean_ratings
from marquee.schemas import CLEAN_BASICS_COLUMNS, TITLE_AKAS
from marquee.session import new_work_dir
from marquee.sources.tables import read_table


def title_documents(basics: DataFrame, ratings: DataFrame, akas: DataFrame, principals: DataFrame,
                    names: DataFrame) -> DataFrame:
    """One nested record per valid title row: its genres, rating, alternate titles and credits.

    The rows of all tables are brought together by title in a single shuffle, where exact
    repeats collapse; only the people's names are joined before, by person.  A title stored
    with conflicting rows gives a record for each.  The rating is that of most votes.  Lists
    are sorted, and empty where nothing belongs in them.
    """
    person = clean_names(names).groupBy("nconst").agg(F.min("primaryName").alias("primaryName"))
    credits = sentinel_to_null(principals).join(person, "nconst", "left")
    parts = {
        "title": clean_basics(basics).select("tconst", F.struct(*CLEAN_BASICS_COLUMNS[1:]).alias("title")),
        "rating": clean_ratings(ratings).select("tconst", F.struct("numVotes", "averageRating").alias("rating")),
        "alias": cast_flags(akas, "isOriginalTitle").select(
            F.col("titleId").alias("tconst"), F.struct(*TITLE_AKAS.fieldNames()[1:]).alias("alias")),
        "credit": credits.select("tconst", F.struct(
            "ordering", "nconst", "primaryName", "category", "job", "characters").alias("credit")),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts.values())
    together = rows.groupBy("tconst").agg(
        F.collect_set("title").alias("titles"), F.max("rating").alias("rating"),
        F.collect_set("alias").alias("aliases"), F.collect_set("credit").alias("credits"))
    # The rules of the cleaned alternate titles, on each title's distinct rows.
    typed = F.filter("aliases", lambda a: a["types"].isNotNull() & ~a["types"].isin(NULL_MARKER, "original"))
    aliases = F.transform(typed, lambda a: F.struct(
        a["ordering"].alias("ordering"), marker_to_null(a["title"]).alias("title"),
        marker_to_null(a["region"]).alias("region"), a["types"].alias("types")))
    genres = split_list(marker_to_null("title.genres"))
    return together.withColumn("title", F.explode("titles")).select(
        "tconst", *(f"title.{c}" for c in CLEAN_BASICS_COLUMNS[1:-1]),
        F.coalesce(genres, F.array().cast("array<string>")).alias("genres"), "rating.averageRating", "rating.numVotes",
        F.sort_array(aliases).alias("aliases"), F.sort_array("credits").alias("credits"))


def name_entries(basics: DataFrame, akas: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every name of every valid title, once: ``name``, ``tconst``, ``sources``, ``votes``."""
    titles = clean_basics(basics).select("tconst", "primaryTitle", "originalTitle")
    own = titles.select("tconst", F.inline(F.array(
        F.struct(F.col("primaryTitle").alias("text"), F.lit("primary").alias("source")),
        F.struct(F.col("originalTitle").alias("text"), F.lit("original").alias("source")))))
    other = (akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("text"), F.lit("alternate").alias("source"))
             .join(titles.select("tconst"), "tconst", "left_semi"))
    named = own.union(other).where(F.col("text") != NULL_MARKER).distinct()
    named = named.select("tconst", normalise_text("text").alias("name"), "source").where("name != ''")
    votes = clean_ratings(ratings).groupBy("tconst").agg(F.max("numVotes").alias("votes"))
    return (named.groupBy("name", "tconst").agg(F.sort_array(F.collect_set("source")).alias("sources"))
            .join(votes, "tconst", "left").select("name", "tconst", "sources", F.coalesce("votes", F.lit(0)).alias("votes")))


def title_name_index(basics: DataFrame, akas: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Write the names of all valid titles to ``path``, sorted by name, most voted titles first.

    A name is in Unicode NFC, lower-cased, with white space tidied.  ``position`` counts the
    titles of a name.  Entries are dealt by ranges of name and votes, so a very common name
    lies in several parts: each part counts its own, and the parts before it are added.  A
    look-up by name opens few files, since each holds one range of names.
    """
    spark = basics.sparkSession
    order = [F.desc("votes"), F.col("tconst")]
    parts = f"{new_work_dir(spark, 'name_index')}/entries"
    entries = name_entries(basics, akas, ratings)
    # Written once, so that every later step sees the same parts.
    entries.repartitionByRange(F.col("name"), *order).withColumn("part", F.spark_partition_id()).write.parquet(parts)
    entries = spark.read.parquet(parts)
    sizes = entries.groupBy("name", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("before", F.sum("n").over(before)).where("before IS NOT NULL").drop("n")
    within = F.row_number().over(Window.partitionBy("name", "part").orderBy(*order))
    placed = entries.withColumn("within", within).join(offsets, ["name", "part"], "left").select(
        "name", "tconst", "sources", "votes", (F.col("within") + F.coalesce("before", F.lit(0))).cast("int").alias("position"))
    placed.repartitionByRange("name", "position").sortWithinPartitions("name", "position").write.mode("overwrite").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def title_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the title records, replacing them whole, and return them."""
    tables = ("title_basics", "title_ratings", "title_akas", "title_principals", "name_basics")
    records = title_documents(*(read_table(spark, tables_dir, t) for t in tables))
    path = f"{new_work_dir(spark, 'title_documents')}/records"
    records.write.mode("overwrite").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def title_name_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("title_basics", "title_akas", "title_ratings"))
    return title_name_index(*tables, f"{new_work_dir(spark, 'title_name_index')}/names")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the job in the tests.

TITLE_DOCUMENTS_SQL = with_cleaned(f"""
SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.isAdult, b.startYear, b.endYear, b.runtimeMinutes,
  CASE WHEN b.genres IS NULL OR b.genres = {MARKER} THEN [] ELSE string_split(b.genres, ',') END AS genres,
  r.averageRating, r.numVotes, coalesce(a.aliases, []) AS aliases, coalesce(c.credits, []) AS credits
FROM clean_basics_deduped b
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) AS place
           FROM clean_ratings) r ON r.tconst = b.tconst AND r.place = 1
LEFT JOIN (SELECT titleId, list(row(ordering, nullif(title, {MARKER}), nullif(region, {MARKER}), types)
                  ORDER BY ordering, nullif(title, {MARKER}) NULLS FIRST, nullif(region, {MARKER}) NULLS FIRST, types) AS aliases
           FROM akas_flagged WHERE types IS NOT NULL AND types NOT IN ({MARKER}, 'original') GROUP BY 1) a
  ON a.titleId = b.tconst
LEFT JOIN (SELECT tconst, list(row(ordering, nconst, name, category, job, characters)
                  ORDER BY ordering, nconst, name NULLS FIRST, category NULLS FIRST, job NULLS FIRST,
                           characters NULLS FIRST) AS credits
           FROM (SELECT p.*, (SELECT min(n.primaryName) FROM clean_names n WHERE n.nconst = p.nconst) AS name
                 FROM clean_principals p) GROUP BY 1) c
  ON c.tconst = b.tconst""")
