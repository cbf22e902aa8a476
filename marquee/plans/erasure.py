"""Erase people who ask for it from the staged tables and from the landed files.

Erasing only the staged rows would not last: the landed lines that hold the same people would
bring them back with the next load.  So the lines go too, judged by the very rules that load
them.  Only rows that stay are written, so no erased row is left in anything made here.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import NULL_MARKER
from marquee.schemas import ALL_TABLES, STAGING
from marquee.sources.landed import with_routes
from marquee.sources.parquet import run_together
from marquee.sources.store import VersionedStore

#: The staged tables that hold people, and the landed lines that load into them.
PEOPLE_TABLES = ("name_basics", "title_principals")
LANDED = "tsv_lines"
ERASED_FROM = (*PEOPLE_TABLES, LANDED)


def landed_person(lines: DataFrame) -> Column:
    """The person that a landed line of ``with_routes(lines)`` loads, NULL if it loads none."""
    fields, person = F.split("line", "\t", -1), F.lit(None).cast("string")
    for table in PEOPLE_TABLES:
        at = STAGING[table].fieldNames().index("nconst") + 1
        field = F.coalesce(F.try_element_at(fields, F.lit(at)), F.lit(""))
        person = F.when(F.col("table_name") == table, field).otherwise(person)
    return F.when((F.col("line_no") != 1) & (F.col("line") != "") & (person != NULL_MARKER), person)


def without_people(tables: dict[str, DataFrame], people: DataFrame) -> dict[str, DataFrame]:
    """``tables`` (named as in ``ERASED_FROM``) without the rows of the listed ``nconst`` values.

    Ids compare exactly.  All other rows stay as they are: repeats, rows without an id, headers,
    bad lines and files that load nowhere.
    """
    listed = people.select(F.col("nconst").alias("_person")).where("_person IS NOT NULL").distinct()
    kept = {name: tables[name].join(listed, F.col("nconst") == F.col("_person"), "left_anti") for name in PEOPLE_TABLES}
    lines = with_routes(tables[LANDED])
    lines = lines.withColumn("_loads", landed_person(lines))
    kept[LANDED] = lines.join(listed, F.col("_loads") == F.col("_person"), "left_anti").select(*tables[LANDED].columns)
    return kept


def erase_people(store: VersionedStore, tables: dict[str, DataFrame], people: DataFrame) -> DataFrame:
    """Write ``tables`` without the listed ``people`` as one new version; rows erased and remaining.

    The three tables become visible together.  A run that stops leaves the version before it,
    and running again gives the same tables.  Once readers have moved on, the owner of the
    source tables and of older versions deletes those: they still hold the erased rows.
    """
    spark, version = store.spark, store.next()
    kept = without_people(tables, people)
    run_together(*(partial(kept[name].write.parquet, store.path(version, name)) for name in ERASED_FROM))
    store.commit(version, list(ERASED_FROM))
    counts = []
    for name in ERASED_FROM:
        before = tables[name].select(F.lit(1).alias("was"), F.lit(0).alias("remains"))
        after = spark.read.schema(ALL_TABLES[name]).parquet(store.path(version, name)).select(F.lit(0), F.lit(1))
        total = before.union(after).agg(F.coalesce(F.sum("was"), F.lit(0)).alias("was"), F.coalesce(F.sum("remains"), F.lit(0)).alias("remaining"))
        counts.append(total.select(F.lit(name).alias("table_name"), (F.col("was") - F.col("remaining")).alias("erased"), "remaining"))
    return counts[0].union(counts[1]).union(counts[2])
