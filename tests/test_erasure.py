from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans.erasure import ERASED_FROM, PEOPLE_TABLES, erase_people
from marquee.schemas import ALL_TABLES
from marquee.sources.landed import parse_landed
from marquee.sources.store import VersionedStore
from marquee.sources.tables import read_table


def _counts(df):
    return {r["table_name"]: (r["erased"], r["remaining"]) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_erased_people_never_come_back(spark, request, scratch_dir, tables):
    """Everyone whose id ends in 7 asks to be erased; a second run finds nothing more."""
    folder = request.getfixturevalue(tables)
    before = {name: read_table(spark, folder, name) for name in ERASED_FROM}
    ids = [before[name].select("nconst") for name in PEOPLE_TABLES] + [
        parse_landed(before["tsv_lines"], name).select("nconst") for name in PEOPLE_TABLES]
    people = ids[0].union(ids[1]).union(ids[2]).union(ids[3]).where("nconst LIKE '%7'")
    store = VersionedStore(spark, f"{scratch_dir}/erased")
    counts = _counts(erase_people(store, before, people))
    after = {name: store.read(name, ALL_TABLES[name]) for name in ERASED_FROM}

    for name in PEOPLE_TABLES:
        want = Counter(map(str, before[name].where("nconst IS NULL OR nconst NOT LIKE '%7'").collect()))
        assert Counter(map(str, after[name].collect())) == want
        assert counts[name] == (before[name].count() - sum(want.values()), sum(want.values()))
    gone = {(r["file_path"], r["line_no"]) for name in PEOPLE_TABLES
            for r in parse_landed(before["tsv_lines"], name).where("nconst LIKE '%7'").collect()}
    want = Counter(map(str, (r for r in before["tsv_lines"].collect() if (r["file_path"], r["line_no"]) not in gone)))
    assert Counter(map(str, after["tsv_lines"].collect())) == want
    assert counts["tsv_lines"][0] > 0 and sum(counts["tsv_lines"]) == before["tsv_lines"].count()
    assert {erased for erased, _ in _counts(erase_people(store, after, people)).values()} == {0}


def test_no_requests_and_empty_tables(spark, scratch_dir, sf0001):
    store = VersionedStore(spark, f"{scratch_dir}/none")
    tables = {name: read_table(spark, sf0001, name) for name in ERASED_FROM}
    nobody = spark.createDataFrame([(None,)], "nconst string")
    assert _counts(erase_people(store, tables, nobody)) == {name: (0, df.count()) for name, df in tables.items()}
    empty = {name: df.where(F.lit(False)) for name, df in tables.items()}
    assert _counts(erase_people(store, empty, nobody)) == {name: (0, 0) for name in ERASED_FROM}
