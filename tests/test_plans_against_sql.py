"""Tests that every built-in query expressible in SQL returns the same rows as its reference SQL."""

from pathlib import Path

import pytest

from pricewright.plans import (
    fitting,
    fitting_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.scan_csv_strings: ingestion_sql.CSV_RECORD_TEXTS,
    ingestion.audit_csv_files: ingestion_sql.CSV_FILE_AUDIT,
    ingestion.load_history_table: ingestion_sql.TYPED_CSV_RECORDS,
    ingestion.cast_columns: ingestion_sql.TYPED_RECORDS,
    ingestion.cast_strict_rejects: ingestion_sql.REJECTED_VALUES,
    ingestion.parse_feed_lines: ingestion_sql.FEED_NUMBERS,
    ingestion.export_history_lines: ingestion_sql.RECORD_LINES,
    ingestion.line_roundtrip_mismatches: ingestion_sql.ROUNDTRIP_MISMATCHES,
    preparation.drop_missing_price: preparation_sql.PRICED_OFFERS,
    preparation.split_by_key: preparation_sql.KEYED_SPLIT,
    preparation.training_readiness: preparation_sql.TRAINING_READINESS,
    preparation.impute_mean: preparation_sql.MEAN_IMPUTED_OFFERS,
    preparation.assemble_features: preparation_sql.FEATURE_ARRAYS,
    preparation.standardize_features: preparation_sql.STANDARDIZED_OFFERS,
    preparation.prepare_training_features: preparation_sql.PREPARED_RECORDS,
    fitting.train_and_evaluate_csv: fitting_sql.CSV_TRAINING_REPORT,
    fitting.train_save_and_batch_score: fitting_sql.OFFERS_PRICED_FROM_RECORDS,
    fitting.challenge_newest_model: fitting_sql.STORED_VS_RETRAINED_MODEL,
    fitting.fit_price_model: fitting_sql.MODEL_TERMS,
    fitting.predict_test_rows: fitting_sql.TEST_PREDICTIONS,
    fitting.estimate_missing_prices: fitting_sql.MISSING_PRICE_ESTIMATES,
    fitting.fit_per_brand: fitting_sql.PER_BRAND_PREDICTIONS,
    fitting.fit_with_brand: fitting_sql.BRAND_INTERCEPT_PREDICTIONS,
    fitting.fit_log_price: fitting_sql.LOG_MODEL_REPORT,
    validation.cross_validate: validation_sql.FOLD_METRICS,
    validation.tune_ridge_penalty: validation_sql.RIDGE_ERRORS,
    validation.learning_curve: validation_sql.LEARNING_CURVE,
    validation.weekly_backtest: validation_sql.WEEKLY_BACKTEST,
    validation.prediction_intervals: validation_sql.PREDICTION_INTERVALS,
    scoring.batch_score: scoring_sql.OFFER_PREDICTIONS,
    scoring.explain_predictions: scoring_sql.FEATURE_EFFECTS,
    scoring.row_errors: scoring_sql.ROW_ERRORS,
    scoring.preview_predictions: scoring_sql.FIRST_POSITIVE_PREDICTIONS,
    scoring.evaluate_stored_models: scoring_sql.STORED_MODEL_METRICS,
    scoring.metrics_by_brand: scoring_sql.BRAND_METRICS,
    scoring.largest_errors_by_brand: scoring_sql.LARGEST_ERRORS,
    scoring.calibration_by_decile: scoring_sql.DECILE_CALIBRATION,
    scoring.brand_error_trend: scoring_sql.BRAND_ERROR_TREND,
    scoring.served_model_error: scoring_sql.DEPLOYED_MODEL_METRICS,
    scoring.replayed_vs_fresh_error: scoring_sql.ERROR_BY_NOVELTY,
    scoring.comparable_offers: scoring_sql.NEAREST_PRICED_OFFERS,
    profiling.profile_columns: profiling_sql.COLUMN_PROFILE,
    profiling.feature_correlations: profiling_sql.PAIRWISE_CORRELATIONS,
    profiling.feature_drift: profiling_sql.STABILITY_INDEX,
    profiling.feed_outages: profiling_sql.FEED_OUTAGES,
    streams.train_then_score_stream: streams_sql.FEED_PRICED_FROM_CSV,
    streams.score_stream: streams_sql.FEED_PREDICTIONS,
    streams.score_exported_lines: streams_sql.EXPORTED_LINE_PREDICTIONS,
    streams.score_stream_restart: streams_sql.PREDICTIONS_WITH_DUPLICATES,
    streams.stream_archive_lines: streams_sql.ARCHIVED_LINES,
    streams.stream_quarantine_lines: streams_sql.LINE_STATUSES,
    streams.stream_score_once: streams_sql.DEDUPLICATED_PREDICTIONS,
    streams.stream_model_rollover: streams_sql.DEPLOYED_MODEL_PREDICTIONS,
    streams.stream_upsert_latest_price: streams_sql.LATEST_OFFERS,
    streams.stream_running_metrics: streams_sql.FEED_METRICS,
    streams.stream_feature_shift: streams_sql.FEATURE_SHIFT_BY_WINDOW,
    streams.stream_hourly_error: streams_sql.HOURLY_ERROR,
    streams.stream_refit_model: streams_sql.FEED_MODEL_TERMS,
    streams.stream_match_later_prices: streams_sql.PREDICTIONS_WITH_LATER_PRICES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_score_once,
        streams.stream_upsert_latest_price,
        streams.stream_running_metrics,
        streams.stream_feature_shift,
        streams.stream_hourly_error,
        streams.score_stream_restart,
        streams.stream_match_later_prices,
        streams.stream_refit_model,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.usefixtures("one_file_per_batch")
def test_stream_matches_reference_sql_with_out_of_order_micro_batches(
    spark, awkward_tables, query
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    commits_before = len(list(checkpoint_dir.glob("**/commits/2")))
    assert_matches_sql(
        query(spark, awkward_tables), awkward_tables, SQL_BY_QUERY[query]
    )
    assert len(list(checkpoint_dir.glob("**/commits/2"))) == commits_before + 1


@pytest.mark.parametrize(
    "query",
    [scoring.comparable_offers, profiling.feed_outages],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_when_lookups_use_shuffle_joins(
    spark, awkward_tables, tiny_broadcasts, query
):
    assert_matches_sql(
        query(spark, awkward_tables), awkward_tables, SQL_BY_QUERY[query]
    )
