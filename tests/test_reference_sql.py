"""Every job with an exactly stated result agrees with its reference SQL, on the regular
test tables and on the small copy full of NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from marquee.plans import catalog, estimates, history, landing, network, people, publishing, quality, reports
from marquee.plans import steps, streams, titles
from tests.compare import assert_same_rows

CASES = [
    (catalog.catalog_refresh_job, catalog.CATALOG_REFRESH_SQL),
    (catalog.catalog_refresh_deduped_job, catalog.CATALOG_REFRESH_DEDUPED_SQL),
    (titles.clean_basics_job, titles.CLEAN_BASICS_SQL),
    (titles.quarantine_missing_start_job, titles.QUARANTINE_MISSING_START_SQL),
    (titles.clean_ratings_job, titles.CLEAN_RATINGS_SQL),
    (titles.clean_akas_job, titles.CLEAN_AKAS_SQL),
    (titles.basics_ratings_job, titles.BASICS_RATINGS_SQL),
    (titles.basics_akas_job, titles.BASICS_AKAS_SQL),
    (titles.basics_akas_ratings_job, titles.BASICS_AKAS_RATINGS_SQL),
    (titles.clean_basics_deduped_job, titles.CLEAN_BASICS_DEDUPED_SQL),
    (titles.clean_ratings_deduped_job, titles.CLEAN_RATINGS_DEDUPED_SQL),
    (titles.basics_akas_ratings_deduped_job, titles.BASICS_AKAS_RATINGS_DEDUPED_SQL),
    (landing.ingest_landed_files_job, landing.INGESTED_ROWS_SQL),
    (landing.landed_file_manifest_job, landing.LANDED_FILE_MANIFEST_SQL),
    (landing.parse_title_basics_lines_job, landing.PARSE_TITLE_BASICS_LINES_SQL),
    (landing.parse_title_ratings_lines_job, landing.PARSE_TITLE_RATINGS_LINES_SQL),
    (landing.parse_title_akas_lines_job, landing.PARSE_TITLE_AKAS_LINES_SQL),
    (landing.parse_name_basics_lines_job, landing.PARSE_NAME_BASICS_LINES_SQL),
    (landing.parse_title_principals_lines_job, landing.PARSE_TITLE_PRINCIPALS_LINES_SQL),
    (landing.quarantine_bad_lines_job, landing.QUARANTINE_BAD_LINES_SQL),
    (publishing.publish_single_file_job, publishing.PUBLISH_SINGLE_FILE_SQL),
    (publishing.published_partition_read_job, publishing.PUBLISHED_PARTITION_READ_SQL),
    (people.clean_names_job, people.CLEAN_NAMES_SQL),
    (people.clean_principals_job, people.CLEAN_PRINCIPALS_SQL),
    (quality.data_quality_profile_job, quality.DATA_QUALITY_PROFILE_SQL),
    (quality.duplicate_row_report_job, quality.DUPLICATE_ROW_REPORT_SQL),
    (quality.conflicting_title_rows_job, quality.CONFLICTING_TITLE_ROWS_SQL),
    (quality.orphan_ratings_job, quality.ORPHAN_RATINGS_SQL),
    (quality.unrated_titles_job, quality.UNRATED_TITLES_SQL),
    (quality.orphan_principals_job, quality.ORPHAN_PRINCIPALS_SQL),
    (people.title_credits_job, people.TITLE_CREDITS_SQL),
    (people.person_credit_counts_job, people.PERSON_CREDIT_COUNTS_SQL),
    (people.person_filmography_job, people.PERSON_FILMOGRAPHY_SQL),
    (people.known_for_titles_job, people.KNOWN_FOR_TITLES_SQL),
    (people.known_for_without_credit_job, people.KNOWN_FOR_WITHOUT_CREDIT_SQL),
    (reports.genre_title_counts_job, reports.GENRE_TITLE_COUNTS_SQL),
    (reports.genre_rating_summary_job, reports.GENRE_RATING_SUMMARY_SQL),
    (reports.titles_per_year_job, reports.TITLES_PER_YEAR_SQL),
    (reports.top_rated_per_type_job, reports.TOP_RATED_PER_TYPE_SQL),
    (reports.akas_region_language_counts_job, reports.AKAS_REGION_LANGUAGE_COUNTS_SQL),
    (reports.alias_type_counts_job, reports.ALIAS_TYPE_COUNTS_SQL),
    (reports.runtime_summary_by_type_job, reports.RUNTIME_SUMMARY_BY_TYPE_SQL),
    (reports.open_series_job, reports.OPEN_SERIES_SQL),
    (people.director_rating_summary_job, people.DIRECTOR_RATING_SUMMARY_SQL),
    (network.collaboration_pairs_job, network.COLLABORATION_PAIRS_SQL),
    (people.crew_size_per_title_job, people.CREW_SIZE_PER_TITLE_SQL),
    (people.person_lifespan_check_job, people.PERSON_LIFESPAN_CHECK_SQL),
    (people.top_credited_people_job, people.TOP_CREDITED_PEOPLE_SQL),
    (history.current_snapshot_versions_job, history.CURRENT_SNAPSHOT_VERSIONS_SQL),
    (history.merge_rating_updates_job, history.MERGE_RATING_UPDATES_SQL),
    (history.rating_history_intervals_job, history.RATING_HISTORY_INTERVALS_SQL),
    (streams.stream_latest_ratings_job, history.LATEST_VALID_RATINGS_SQL),
    (streams.stream_weekly_arrivals_job, history.WEEKLY_ARRIVALS_SQL),
    (history.rating_change_alerts_job, history.RATING_CHANGE_ALERTS_SQL),
    (history.ratings_as_of_job, history.RATINGS_AS_OF_SQL),
    (streams.stream_landed_ingest_job, landing.INGESTED_ROWS_SQL),
    (estimates.frequent_people_job, estimates.FREQUENT_PEOPLE_SQL),
    (people.people_per_profession_job, people.PEOPLE_PER_PROFESSION_SQL),
    (reports.credits_by_category_pivot_job, reports.CREDITS_BY_CATEGORY_PIVOT_SQL),
    (reports.title_counts_rollup_job, reports.TITLE_COUNTS_ROLLUP_SQL),
    (reports.rating_rank_within_type_job, reports.RATING_RANK_WITHIN_TYPE_SQL),
    (reports.original_flag_mismatch_job, reports.ORIGINAL_FLAG_MISMATCH_SQL),
    (steps.cast_flags_job, steps.CAST_FLAGS_SQL),
    (steps.cast_integers_job, steps.CAST_INTEGERS_SQL),
    (steps.fill_nulls_job, steps.FILL_NULLS_SQL),
    (steps.sentinel_to_null_job, steps.SENTINEL_TO_NULL_SQL),
    (steps.drop_columns_job, steps.DROP_COLUMNS_SQL),
    (steps.select_columns_job, steps.SELECT_COLUMNS_SQL),
    (steps.require_not_null_job, steps.REQUIRE_NOT_NULL_SQL),
    (steps.require_ordered_job, steps.REQUIRE_ORDERED_SQL),
    (steps.require_text_job, steps.REQUIRE_TEXT_SQL),
    (steps.exclude_value_job, steps.EXCLUDE_VALUE_SQL),
    (steps.distinct_rows_job, steps.DISTINCT_ROWS_SQL),
    (steps.require_positive_job, steps.REQUIRE_POSITIVE_SQL),
    (steps.collect_by_key_job, steps.COLLECT_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
