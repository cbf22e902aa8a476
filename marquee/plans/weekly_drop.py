"""The incremental weekly run: landed rows replace the staged rows of the same ids.

A drop brings whole records: all staged rows of an id that it names go, and all its rows come
in.  The five staging tables, the quarantine of bad lines and the six published datasets are
written as one version of a store and become visible together, so a run that stops leaves the
last version, and running it again, or applying the same drop twice, gives the same tables.

The landed lines are read once: they are judged, split by table and stored, and each table
then reads its own part.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.catalog import refresh_catalog
from marquee.plans.landing import bad_line_select, parse_select
from marquee.plans.sql_text import CLEANED, LANDED
from marquee.plans.titles import clean_akas, clean_basics, clean_ratings, join_basics_akas_ratings
from marquee.schemas import BASICS_AKAS_RATINGS, PUBLISHED, STAGING
from marquee.session import new_work_dir
from marquee.sources.landed import judged_lines, parse_fields
from marquee.sources.parquet import publish, read_published, run_together
from marquee.sources.store import VersionedStore
from marquee.sources.tables import read_table

QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("table_name", T.StringType()), T.StructField("reason", T.StringType())])
_JUDGED = T.StructType([*QUARANTINE, T.StructField("_fields", T.ArrayType(T.StringType()))])
#: Tables whose rows make up the flagship records, with the column that names the title.
FLAGSHIP_TABLES = {"title_basics": "tconst", "title_ratings": "tconst", "title_akas": "titleId"}


def replace_by_key(staged: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """``staged`` without the rows whose key ``landed`` has, and all rows of ``landed``.

    A NULL key counts as equal to another; repeated rows stay repeated.
    """
    keys = landed.select(F.col(key).alias("_landed_key")).distinct()
    kept = staged.join(keys, F.col(key).eqNullSafe(F.col("_landed_key")), "left_anti")
    return kept.unionByName(landed.select(*staged.columns))


def staged_tables(store: VersionedStore) -> dict[str, DataFrame]:
    """The staging tables as the last drop left them."""
    return {table: store.read(f"tables/{table}", schema) for table, schema in STAGING.items()}


def read_dataset(store: VersionedStore, name: str) -> DataFrame:
    """A published dataset as of the newest committed version."""
    version = store.latest()
    return read_published(store.spark, store.path(version, f"datasets/{name}"), *PUBLISHED[name])


def apply_drop(store: VersionedStore, staged: dict[str, DataFrame], lines: DataFrame) -> int:
    """Bring landed ``lines`` into the ``staged`` tables and publish anew; the version made.

    ``staged`` are the tables to start from: any for the first drop, then ``staged_tables``.
    Lines that do not fit their table go to the quarantine and replace nothing.
    """
    spark, version = store.spark, store.next()
    path = partial(store.path, version)
    judged_lines(lines).write.partitionBy("table_name").parquet(path("landed"))
    landed = spark.read.schema(_JUDGED).parquet(path("landed"))

    def write(table: str) -> None:
        rows = parse_fields(landed.where((F.col("table_name") == table) & F.col("reason").isNull()), table)
        key = STAGING[table].fieldNames()[0]
        replace_by_key(staged[table], rows.select(*STAGING[table].fieldNames()), key).write.parquet(path(f"tables/{table}"))

    bad = landed.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())
    run_together(lambda: bad.write.parquet(path("quarantine")), *(partial(write, table) for table in STAGING))
    basics, ratings, akas = (spark.read.schema(STAGING[t]).parquet(path(f"tables/{t}"))
                             for t in ("title_basics", "title_ratings", "title_akas"))
    refresh_catalog(spark, basics, ratings, akas, path("datasets"))
    store.commit(version, [*(f"tables/{t}" for t in STAGING), "quarantine", *(f"datasets/{d}" for d in PUBLISHED)])
    return version


def landed_titles(store: VersionedStore) -> DataFrame:
    """Distinct ids of titles that the last drop's good lines touch."""
    landed = store.read("landed", _JUDGED).where(
        F.col("reason").isNull() & F.col("table_name").isin(*FLAGSHIP_TABLES))
    first = F.try_element_at("_fields", F.lit(1))
    return landed.select(F.when(first != "\\N", first).alias("tconst")).where("tconst IS NOT NULL").distinct()


def record_changes(old: DataFrame, new: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles whose records differ: ``tconst``, ``change`` and all their new ``records``, sorted.

    ``titles`` are the ids that may have changed; the records of all others are not compared.
    ``change`` is ``added``, ``removed`` or ``changed``; a different number of equal records
    is a change.
    """
    fields = [c for c in BASICS_AKAS_RATINGS.fieldNames() if c != "tconst"]

    def grouped(records: DataFrame, name: str) -> DataFrame:
        return (records.join(titles, "tconst", "left_semi").groupBy("tconst")
                .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name)))

    both = grouped(old, "before").join(grouped(new, "records"), "tconst", "full")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("records").isNull(), "removed").otherwise("changed"))
    empty = F.array().cast(both.schema["records"].dataType)
    return both.where(~F.col("before").eqNullSafe(F.col("records"))).select(
        "tconst", change.alias("change"), F.coalesce("records", empty).alias("records"))


def _dropped(spark: SparkSession, tables_dir: str, name: str) -> tuple[VersionedStore, dict[str, DataFrame]]:
    store = VersionedStore(spark, new_work_dir(spark, name))
    staged = {table: read_table(spark, tables_dir, table) for table in STAGING}
    apply_drop(store, staged, read_table(spark, tables_dir, "tsv_lines"))
    return store, staged


def refresh_from_weekly_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the landed files into the staged tables, publish anew, return the flagship rows."""
    store, _ = _dropped(spark, tables_dir, "weekly_drop")
    return read_dataset(store, "basics_akas_ratings")


def catalog_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write, and return, the flagship records that the landed files add, change or remove."""
    store, staged = _dropped(spark, tables_dir, "catalog_changes")
    titles = landed_titles(store)
    # Only touched titles are cleaned and joined; their rows move by title once.
    basics, ratings, akas = (staged[table].join(titles.withColumnRenamed("tconst", key), key, "left_semi")
                             for table, key in FLAGSHIP_TABLES.items())
    old = join_basics_akas_ratings(clean_basics(basics), clean_akas(akas), clean_ratings(ratings))
    changes = record_changes(old, read_dataset(store, "basics_akas_ratings"), titles)
    path = f"{new_work_dir(spark, 'catalog_changes')}/changes"
    publish(changes, path)
    return spark.read.schema(changes.schema).parquet(path)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the staged tables), compared with the jobs in the tests.


def _updated(table: str) -> str:
    names = ", ".join(f'"{c}"' for c in STAGING[table].fieldNames())
    key = STAGING[table].fieldNames()[0]
    return f"""
new_{table} AS (SELECT {names} FROM ({parse_select(table)}) p
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.file_path = p.file_path AND b.line_no = p.line_no)),
{table} AS (
  SELECT {names} FROM main.{table} s
  WHERE NOT EXISTS (SELECT 1 FROM new_{table} n WHERE n.{key} IS NOT DISTINCT FROM s.{key})
  UNION ALL SELECT {names} FROM new_{table})"""


_FLAGSHIP = """
SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.startYear, b.endYear,
       r.averageRating, r.numVotes, a.types
FROM clean_basics b JOIN clean_akas a ON a.titleId = b.tconst JOIN clean_ratings r ON r.tconst = b.tconst"""
REFRESH_FROM_WEEKLY_DROP_SQL = f"""WITH {LANDED.strip()}, bad AS ({bad_line_select()}),
{','.join(map(_updated, STAGING))},
{CLEANED.strip()}
{_FLAGSHIP}"""
