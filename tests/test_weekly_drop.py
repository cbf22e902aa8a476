"""The weekly drop against its SQL, with stops at every write, repeats and later drops."""

from __future__ import annotations

from collections import Counter

import pytest

from marquee.plans import weekly_drop
from marquee.plans.titles import BASICS_AKAS_RATINGS_SQL, basics_akas_ratings_job
from marquee.plans.weekly_drop import REFRESH_FROM_WEEKLY_DROP_SQL, apply_drop, read_dataset, staged_tables
from marquee.schemas import STAGING
from marquee.sources.store import VersionedStore
from marquee.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_flagship_rows_follow_the_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(weekly_drop.refresh_from_weekly_drop_job(spark, folder), folder, REFRESH_FROM_WEEKLY_DROP_SQL)


def contents(store):
    return {t: rows_of_spark(df) for t, df in staged_tables(store).items()} | {
        "flagship": rows_of_spark(read_dataset(store, "basics_akas_ratings"))}


def test_a_stop_leaves_the_last_version_and_a_repeat_changes_nothing(spark, sf0001, scratch_dir, monkeypatch):
    store = VersionedStore(spark, scratch_dir)
    staged = {t: read_table(spark, sf0001, t) for t in STAGING}
    lines = read_table(spark, sf0001, "tsv_lines")
    apply_drop(store, staged, lines.where("false"))
    assert_same_rows(read_dataset(store, "basics_akas_ratings"), sf0001, BASICS_AKAS_RATINGS_SQL)
    before = contents(store)
    for step in ("run_together", "refresh_catalog"):
        with monkeypatch.context() as patched:
            original = getattr(weekly_drop, step)

            def stop_after(*args, original=original, **more):
                original(*args, **more)
                raise KeyboardInterrupt

            patched.setattr(weekly_drop, step, stop_after)
            with pytest.raises(KeyboardInterrupt):
                apply_drop(store, staged_tables(store), lines)
        assert contents(store) == before
    apply_drop(store, staged_tables(store), lines)
    after = contents(store)
    assert after != before
    assert_same_rows(read_dataset(store, "basics_akas_ratings"), sf0001, REFRESH_FROM_WEEKLY_DROP_SQL)
    apply_drop(store, staged_tables(store), lines.orderBy("line"))
    assert contents(store) == after


def test_changes_turn_the_old_records_into_the_new(spark, sf001):
    changes = {r["tconst"]: r for r in weekly_drop.catalog_changes_job(spark, sf001).collect()}
    old = rows_of_spark(basics_akas_ratings_job(spark, sf001))
    new = rows_of_spark(weekly_drop.refresh_from_weekly_drop_job(spark, sf001))
    followed = Counter({row: n for row, n in old.items() if row[0] not in changes})
    for tconst, change in changes.items():
        followed.update((tconst, *(tuple(v) if isinstance(v, list) else v for v in record)) for record in change["records"])
    assert followed == new
    by_title = {side: {row[0] for row in rows} for side, rows in (("old", old), ("new", new))}
    assert {c["change"] for c in changes.values()} <= {"added", "removed", "changed"}
    for tconst, change in changes.items():
        assert (change["change"] == "added") == (tconst not in by_title["old"])
        assert (change["change"] == "removed") == (tconst not in by_title["new"]) == (not change["records"])
        pick = [Counter({r: n for r, n in rows.items() if r[0] == tconst}) for rows in (old, new)]
        assert pick[0] != pick[1]


def test_only_touched_titles_are_cleaned_again(spark, sf0001, monkeypatch):
    cleaned, clean = [], weekly_drop.clean_akas

    def counted(akas):
        cleaned.append(akas.select("titleId").distinct().count())
        return clean(akas)

    monkeypatch.setattr(weekly_drop, "clean_akas", counted)
    weekly_drop.catalog_changes_job(spark, sf0001)
    assert 0 < cleaned[0] < read_table(spark, sf0001, "title_akas").select("titleId").distinct().count()
