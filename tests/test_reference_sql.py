"""Every report against its DuckDB statement of the same result, on two table sets.

``small`` is an ordinary table set; ``odd`` repeats rows and keys and adds
NULLs, which is where most rules about repeats and NULLs show.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duck
from weekpulse.plans import activity as A
from weekpulse.plans import growth as G, housekeeping as HK, ingest, logreports as LR, retention as R, roundtrips as RT, upsert

CASES = {
    "activation_funnel": (G.activation_funnel, G.ACTIVATION_FUNNEL_SQL),
    "next_week_rate": (R.next_week_rate, R.NEXT_WEEK_RATE_SQL),
    "next_week_rate_year_week": (R.next_week_rate_year_week, R.NEXT_WEEK_RATE_YEAR_WEEK_SQL),
    "first_pair_per_user": (R.first_pair_per_user, R.FIRST_PAIR_PER_USER_SQL),
    "user_next_week_status": (R.user_next_week_status, R.USER_NEXT_WEEK_STATUS_SQL),
    "next_week_rate_by_cohort_week": (R.next_week_rate_by_cohort_week, R.NEXT_WEEK_RATE_BY_COHORT_WEEK_SQL),
    "next_week_rate_by_channel": (R.next_week_rate_by_channel, R.NEXT_WEEK_RATE_BY_CHANNEL_SQL),
    "next_week_rate_by_first_device": (R.next_week_rate_by_first_device, R.NEXT_WEEK_RATE_BY_FIRST_DEVICE_SQL),
    "first_load_week_offsets": (R.first_load_week_offsets, R.FIRST_LOAD_WEEK_OFFSETS_SQL),
    "users_without_load": (R.users_without_load, R.USERS_WITHOUT_LOAD_SQL),
    "loads_before_registration": (R.loads_before_registration, R.LOADS_BEFORE_REGISTRATION_SQL),
    "event_year": (R.event_year, R.EVENT_YEAR_SQL),
    "event_iso_week": (R.event_iso_week, R.EVENT_ISO_WEEK_SQL),
    "join_side_projection": (R.join_side_projection, R.JOIN_SIDE_PROJECTION_SQL),
    "next_week_rate_all_history": (R.next_week_rate_all_history, R.NEXT_WEEK_RATE_ALL_HISTORY_SQL),
    "next_week_rate_as_of": (R.next_week_rate_as_of, R.NEXT_WEEK_RATE_AS_OF_SQL),
    "json_event_scan": (LR.json_event_scan, LR.JSON_EVENT_SCAN_SQL),
    "json_dirty_lines": (LR.json_dirty_lines, LR.JSON_DIRTY_LINES_SQL),
    "normalize_event_time": (LR.normalize_event_time, LR.NORMALIZE_EVENT_TIME_SQL),
    "normalize_event_time_noon_as_midnight": (
        LR.normalize_event_time_noon_as_midnight,
        LR.NORMALIZE_EVENT_TIME_NOON_AS_MIDNIGHT_SQL,
    ),
    "filter_registered": (LR.filter_registered, LR.FILTER_REGISTERED_SQL),
    "filter_app_loaded": (LR.filter_app_loaded, LR.FILTER_APP_LOADED_SQL),
    "registration_channel": (LR.registration_channel, LR.REGISTRATION_CHANNEL_SQL),
    "channel_device_conflicts": (LR.channel_device_conflicts, LR.CHANNEL_DEVICE_CONFLICTS_SQL),
    "event_name_variants": (LR.event_name_variants, LR.EVENT_NAME_VARIANTS_SQL),
    "event_type_counts": (LR.event_type_counts, LR.EVENT_TYPE_COUNTS_SQL),
    "extra_field_inventory": (LR.extra_field_inventory, LR.EXTRA_FIELD_INVENTORY_SQL),
    "timestamp_parse_failures": (LR.timestamp_parse_failures, LR.TIMESTAMP_PARSE_FAILURES_SQL),
    "event_table_counts": (LR.event_table_counts, LR.EVENT_TABLE_COUNTS_SQL),
    "log_file_inventory": (LR.log_file_inventory, LR.LOG_FILE_INVENTORY_SQL),
    "quarantine_bad_lines": (LR.quarantine_bad_lines, LR.QUARANTINE_BAD_LINES_SQL),
    "late_arriving_lines": (LR.late_arriving_lines, LR.LATE_ARRIVING_LINES_SQL),
    "redelivered_lines": (LR.redelivered_lines, LR.REDELIVERED_LINES_SQL),
    "registration_load_join": (A.registration_load_join, A.REGISTRATION_LOAD_JOIN_SQL),
    "next_week_flag": (A.next_week_flag, A.NEXT_WEEK_FLAG_SQL),
    "next_week_flag_year_week": (A.next_week_flag_year_week, A.NEXT_WEEK_FLAG_YEAR_WEEK_SQL),
    "pairs_chronological": (A.pairs_chronological, A.PAIRS_CHRONOLOGICAL_SQL),
    "daily_event_counts": (A.daily_event_counts, A.DAILY_EVENT_COUNTS_SQL),
    "weekly_active_users": (A.weekly_active_users, A.WEEKLY_ACTIVE_USERS_SQL),
    "top_users_by_loads": (A.top_users_by_loads, A.TOP_USERS_BY_LOADS_SQL),
    "cohort_retention_matrix": (A.cohort_retention_matrix, A.COHORT_RETENTION_MATRIX_SQL),
    "time_to_first_load_by_month": (A.time_to_first_load_by_month, A.TIME_TO_FIRST_LOAD_BY_MONTH_SQL),
    "device_mix_by_week": (A.device_mix_by_week, A.DEVICE_MIX_BY_WEEK_SQL),
    "registrations_by_channel_week": (A.registrations_by_channel_week, A.REGISTRATIONS_BY_CHANNEL_WEEK_SQL),
    "hourly_load_profile": (A.hourly_load_profile, A.HOURLY_LOAD_PROFILE_SQL),
    "app_version_adoption": (A.app_version_adoption, A.APP_VERSION_ADOPTION_SQL),
    "load_sessions": (A.load_sessions, A.LOAD_SESSIONS_SQL),
    "any_load_next_week_rate": (A.any_load_next_week_rate, A.ANY_LOAD_NEXT_WEEK_RATE_SQL),
    "loads_without_registration": (A.loads_without_registration, A.LOADS_WITHOUT_REGISTRATION_SQL),
    "repeat_registrations": (A.repeat_registrations, A.REPEAT_REGISTRATIONS_SQL),
    "duplicate_event_rows": (A.duplicate_event_rows, A.DUPLICATE_EVENT_ROWS_SQL),
    "status_counts": (A.status_counts, A.STATUS_COUNTS_SQL),
    "truncated_percentage": (A.truncated_percentage, A.TRUNCATED_PERCENTAGE_SQL),
    "parquet_event_sink": (RT.parquet_event_sink, RT.PARQUET_EVENT_SINK_SQL),
    "parquet_event_scan": (RT.parquet_event_scan, RT.PARQUET_EVENT_SCAN_SQL),
    "csv_status_scan": (RT.csv_status_scan, RT.CSV_STATUS_SCAN_SQL),
    "incremental_log_ingest": (ingest.ingest_log_in_windows, LR.PARSED_LOG_ROWS_SQL),
    "user_first_events_upsert": (upsert.upsert_history_then_log, upsert.USER_FIRST_EVENTS_SQL),
    "next_week_rate_trend": (R.next_week_rate_trend, R.NEXT_WEEK_RATE_TREND_SQL),
    "weekly_growth_accounting": (G.weekly_growth_accounting, G.WEEKLY_GROWTH_ACCOUNTING_SQL),
    "weekly_next_week_rate_trend": (G.weekly_next_week_rate_trend, G.WEEKLY_NEXT_WEEK_RATE_TREND_SQL),
    "next_week_rate_by_locale": (G.next_week_rate_by_locale, G.NEXT_WEEK_RATE_BY_LOCALE_SQL),
    "erase_monitoring_account": (HK.erase_monitoring_account, HK.ERASE_MONITORING_ACCOUNT_SQL),
    "merge_event_history": (HK.merge_event_history, HK.MERGE_EVENT_HISTORY_SQL),
    "collector_health": (LR.collector_health, LR.COLLECTOR_HEALTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same_rows(query(spark, root), duck(root), sql)
