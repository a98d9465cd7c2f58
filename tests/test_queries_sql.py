"""Every job that SQL can state is compared with its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from aerofare.plans import analysis, drift, fares, features, itineraries, model_table, models, quality, tuning
from aerofare.streaming import prepare as stream_prepare
from conftest import assert_same_rows, duckdb_rows

CASES = {
    "model_table_build": (model_table.model_table_build, model_table.MODEL_TABLE_SQL),
    "split_counts": (model_table.split_counts, model_table.SPLIT_COUNTS_SQL),
    "calendar_features": (quality.calendar_features, quality.CALENDAR_FEATURES_SQL),
    "duration_minutes": (quality.duration_minutes, quality.DURATION_MINUTES_SQL),
    "duration_rejects": (quality.duration_rejects, quality.DURATION_REJECTS_SQL),
    "date_text_rejects": (quality.date_text_rejects, quality.DATE_TEXT_REJECTS_SQL),
    "fill_numeric_nulls": (quality.fill_numeric_nulls, quality.FILL_NUMERIC_NULLS_SQL),
    "drop_unused_columns": (quality.drop_unused_columns, quality.DROP_UNUSED_COLUMNS_SQL),
    "duplicate_itinerary_report": (quality.duplicate_itinerary_report, quality.ITINERARY_COPIES_SQL),
    "model_input_null_report": (quality.model_input_null_report, quality.MODEL_INPUT_NULLS_SQL),
    "fare_preview": (quality.fare_preview, quality.FARE_PREVIEW_SQL),
    "latest_price_per_search": (quality.latest_price_per_search, quality.LATEST_PRICE_PER_SEARCH_SQL),
    "unknown_airport_rows": (quality.unknown_airport_rows, quality.UNKNOWN_AIRPORT_CODES_SQL),
    "split_assignment": (features.split_assignment, features.SPLIT_ASSIGNMENT_SQL),
    "fold_assignment": (features.fold_assignment, features.FOLD_ASSIGNMENT_SQL),
    "holdout_assignment": (features.holdout_assignment, features.HOLDOUT_ASSIGNMENT_SQL),
    "destination_dictionary": (features.destination_dictionary, features.DESTINATION_DICTIONARY_SQL),
    "destination_index_train_only": (features.destination_index_train_only, features.DESTINATION_INDEX_TRAIN_ONLY_SQL),
    "assemble_features": (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    "minmax_ranges": (features.minmax_ranges, features.MINMAX_RANGES_SQL),
    "minmax_scale": (features.minmax_scale, features.MINMAX_SCALE_SQL),
    "feature_profile": (features.feature_profile, features.FEATURE_PROFILE_SQL),
    "feature_label_correlation": (features.feature_label_correlation, features.FEATURE_LABEL_CORRELATION_SQL),
    "unlabelled_rows": (features.unlabelled_rows, features.UNLABELLED_ROWS_SQL),
    "mean_predictor_metrics": (features.mean_predictor_metrics, features.MEAN_PREDICTOR_METRICS_SQL),
    "metrics_by_destination": (features.metrics_by_destination, features.METRICS_BY_DESTINATION_SQL),
    "tuning_candidates": (tuning.tuning_candidates, tuning.TUNING_CANDIDATES_SQL),
    "max_bins_check": (models.max_bins_check, models.MAX_BINS_CHECK_SQL),
    "forest_stump": (models.forest_stump, models.STUMP_PREDICTIONS_SQL),
    "boosted_stump": (models.boosted_stump, models.STUMP_PREDICTIONS_SQL),
    "stump_test_metrics": (models.stump_test_metrics, models.STUMP_TEST_METRICS_SQL),
    "cross_validation_stump": (models.cross_validation_stump, models.CROSS_VALIDATION_STUMP_SQL),
    "cross_validation_stump_folds": (models.cross_validation_stump_folds, models.CROSS_VALIDATION_STUMP_FOLDS_SQL),
    "holdout_stump": (models.holdout_stump, models.HOLDOUT_STUMP_SQL),
    "feed_message_rejects": (fares.feed_message_rejects, fares.FEED_MESSAGE_REJECTS_SQL),
    "fare_update_orphans": (fares.fare_update_orphans, fares.FARE_UPDATE_ORPHANS_SQL),
    "fare_feed_late_messages": (fares.fare_feed_late_messages, fares.LATE_MESSAGES_SQL),
    "fare_update_merge": (fares.fare_update_merge, fares.FARE_UPDATE_MERGE_SQL),
    "fare_merge_summary": (fares.fare_merge_summary, fares.FARE_MERGE_SUMMARY_SQL),
    "clean_itinerary_append": (stream_prepare.clean_itinerary_append, stream_prepare.CLEAN_ROWS_SQL),
    "fare_by_lead_time": (analysis.fare_by_lead_time, analysis.FARE_BY_LEAD_TIME_SQL),
    "flight_segments_build": (itineraries.flight_segments_build, itineraries.FLIGHT_SEGMENTS_SQL),
    "itinerary_repair_build": (itineraries.itinerary_repair_build, itineraries.REPAIRED_ITINERARIES_SQL),
    "fare_history_build": (itineraries.fare_history_build, itineraries.FARE_HISTORY_SQL),
    "fare_known_at_search": (itineraries.fare_known_at_search, itineraries.KNOWN_AT_SEARCH_SQL),
    "destination_fare_encoding": (features.destination_fare_encoding, features.DESTINATION_FARE_ENCODING_SQL),
    "fare_drift_report": (drift.fare_drift_report, drift.FARE_DRIFT_SQL),
    "route_fare_summary": (analysis.route_fare_summary, analysis.ROUTE_FARE_SUMMARY_SQL),
}

ODD_CASES = [n for n in CASES if n != "clean_itinerary_append"]


@pytest.mark.parametrize("name", list(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir).collect(), duckdb_rows(small_dir, sql))


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))
