"""Each job against the SQL statement of its result, run by DuckDB over the same tables, on two data sets.

``sf0.01`` is the regular test scale; ``odd`` holds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest
from helpers import duckdb_views, rows_of, sql_rows

from rehome.plans import cutover, documents, emails, files, hospitality, marketing, reports, servers, staffing
from rehome.streaming import jobs as streams

CASES = [
    (staffing.remap_desired_locations, staffing.REMAP_DESIRED_LOCATIONS_SQL),
    (staffing.remap_desired_locations_distinct, staffing.REMAP_DESIRED_LOCATIONS_DISTINCT_SQL),
    (staffing.remap_client_contact_locations, staffing.REMAP_CLIENT_CONTACT_LOCATIONS_SQL),
    (staffing.apply_location_remap, staffing.APPLY_LOCATION_REMAP_SQL),
    (staffing.explode_desired_locations, staffing.EXPLODE_DESIRED_LOCATIONS_SQL),
    (staffing.merge_skill_lists, staffing.MERGE_SKILL_LISTS_SQL),
    (staffing.unmapped_location_items, staffing.UNMAPPED_LOCATION_ITEMS_SQL),
    (staffing.repair_resume_text, staffing.REPAIR_RESUME_TEXT_SQL),
    (staffing.backfill_company_url, staffing.BACKFILL_COMPANY_URL_SQL),
    (staffing.duplicate_person_names, staffing.DUPLICATE_PERSON_NAMES_SQL),
    (staffing.column_max_lengths, staffing.COLUMN_MAX_LENGTHS_SQL),
    (marketing.quote_contact_places, marketing.QUOTE_CONTACT_PLACES_SQL),
    (marketing.normalize_contact_places, marketing.NORMALIZE_CONTACT_PLACES_SQL),
    (files.attach_resumes_last_first, files.ATTACH_RESUMES_LAST_FIRST_SQL),
    (files.attach_resumes_first_last, files.ATTACH_RESUMES_FIRST_LAST_SQL),
    (files.files_without_person, files.FILES_WITHOUT_PERSON_SQL),
    (files.parse_file_paths, files.PARSE_FILE_PATHS_SQL),
    (files.duplicate_file_listings, files.DUPLICATE_FILE_LISTINGS_SQL),
    (streams.stream_match_new_files, files.ATTACH_RESUMES_LAST_FIRST_SQL),
    (documents.search_documents, documents.SEARCH_DOCUMENTS_SQL),
    (marketing.extract_url_params, marketing.EXTRACT_URL_PARAMS_SQL),
    (emails.load_valid_emails, emails.LOAD_VALID_EMAILS_SQL),
    (streams.stream_valid_emails, emails.STREAM_VALID_EMAILS_SQL),
    (emails.wanted_emails_missing, emails.WANTED_EMAILS_MISSING_SQL),
    (marketing.latest_score_per_address, marketing.LATEST_SCORE_PER_ADDRESS_SQL),
    (marketing.address_score_pivot, marketing.ADDRESS_SCORE_PIVOT_SQL),
    (marketing.model_name_list, marketing.MODEL_NAME_LIST_SQL),
    (marketing.write_scores_clustered, marketing.WRITE_SCORES_CLUSTERED_SQL),
    (streams.stream_latest_scores, marketing.LATEST_SCORES_SQL),
    (marketing.dedupe_permissions, marketing.DEDUPE_PERMISSIONS_SQL),
    (streams.stream_dedupe_permissions, marketing.DEDUPE_PERMISSIONS_SQL),
    (marketing.household_phone_list, marketing.HOUSEHOLD_PHONE_LIST_SQL),
    (marketing.household_phone_two_slots, marketing.HOUSEHOLD_PHONE_TWO_SLOTS_SQL),
    (marketing.latest_household_activity, marketing.LATEST_HOUSEHOLD_ACTIVITY_SQL),
    (marketing.export_contacts_tsv, marketing.EXPORT_CONTACTS_SQL),
    (marketing.export_contacts_utf16, marketing.EXPORT_CONTACTS_SQL),
    (hospitality.extract_due_arrivals, hospitality.EXTRACT_DUE_ARRIVALS_SQL),
    (hospitality.arrivals_per_property, hospitality.ARRIVALS_PER_PROPERTY_SQL),
    (hospitality.append_new_reservations, hospitality.APPEND_NEW_RESERVATIONS_SQL),
    (hospitality.property_stay_share, hospitality.PROPERTY_STAY_SHARE_SQL),
    (hospitality.properties_without_stays, hospitality.PROPERTIES_WITHOUT_STAYS_SQL),
    (hospitality.property_usage_by_code, hospitality.PROPERTY_USAGE_BY_CODE_SQL),
    (hospitality.parse_booking_julian, hospitality.PARSE_BOOKING_JULIAN_SQL),
    (hospitality.format_booking_dates, hospitality.FORMAT_BOOKING_DATES_SQL),
    (hospitality.booking_period_bounds, hospitality.BOOKING_PERIOD_BOUNDS_SQL),
    (hospitality.longest_open_stays, hospitality.LONGEST_OPEN_STAYS_SQL),
    (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    (reports.product_sales_summary, reports.PRODUCT_SALES_SUMMARY_SQL),
    (reports.running_total_by_date, reports.RUNNING_TOTAL_BY_DATE_SQL),
    (reports.running_total_by_row, reports.RUNNING_TOTAL_BY_ROW_SQL),
    (reports.latest_size_reading, reports.LATEST_SIZE_READING_SQL),
    (files.suggest_file_owners, files.SUGGEST_FILE_OWNERS_SQL),
    (marketing.refresh_score_view, marketing.REFRESH_SCORE_VIEW_SQL),
    (servers.blocking_pairs, servers.BLOCKING_PAIRS_SQL),
    (servers.head_blockers, servers.HEAD_BLOCKERS_SQL),
    (servers.index_drift, servers.INDEX_DRIFT_SQL),
    (servers.align_client_indexes, servers.ALIGN_CLIENT_INDEXES_SQL),
    (marketing.household_profiles, marketing.HOUSEHOLD_PROFILES_SQL),
    (reports.broken_references, reports.BROKEN_REFERENCES_SQL),
    (cutover.cutover_change_log, cutover.CUTOVER_CHANGE_LOG_SQL),
    (documents.find_applicant_mentions, documents.FIND_APPLICANT_MENTIONS_SQL),
]

DATASETS = ["sf0.01", "odd"]
_CONNECTIONS: dict[str, object] = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_views(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, data_root, dataset, job, sql):
    folder = os.path.join(data_root, dataset)
    got = job(spark, folder)
    cols, expected = sql_rows(_con(folder), sql)
    assert got.columns == cols
    actual = rows_of(got)
    assert len(actual) == len(expected)
    assert actual == expected
