"""Every job with reference SQL gives the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from staffcast.plans import audits, features, forecast, queue_daily, roster, volume_series
from tests.oracle import assert_same

# (job, reference SQL, whether it depends on the standard column mapping)
CASES = [
    (queue_daily.conform_queue_exports, queue_daily.CONFORMED_EXPORTS_SQL, True),
    (queue_daily.daily_rollup_sparse, queue_daily.SPARSE_ROLLUP_SQL, True),
    (queue_daily.queue_daily_volume, queue_daily.QUEUE_DAILY_VOLUME_SQL, True),
    (queue_daily.queue_series_bounds, queue_daily.QUEUE_SERIES_BOUNDS_SQL, True),
    (queue_daily.daily_total_excluding_brand, queue_daily.DAILY_TOTAL_EXCLUDING_BRAND_SQL, True),
    (queue_daily.queue_monthly_totals, queue_daily.QUEUE_MONTHLY_TOTALS_SQL, True),
    (queue_daily.holiday_adjustment, queue_daily.HOLIDAY_ADJUSTMENT_SQL, True),
    (queue_daily.operating_hours, queue_daily.OPERATING_HOURS_SQL, True),
    (queue_daily.queue_prior_year_comparison, queue_daily.QUEUE_PRIOR_YEAR_COMPARISON_SQL, True),
    (queue_daily.daily_service_quality, queue_daily.DAILY_SERVICE_QUALITY_SQL, False),
    (features.calendar_indicators, features.CALENDAR_INDICATORS_SQL, False),
    (audits.unmapped_queues, audits.UNMAPPED_QUEUES_SQL, False),
    (audits.directory_fanout, audits.DIRECTORY_FANOUT_SQL, False),
    (audits.rows_per_source_file, audits.ROWS_PER_SOURCE_FILE_SQL, False),
    (audits.late_export_rows, audits.LATE_EXPORT_ROWS_SQL, False),
    (audits.restated_intervals, audits.RESTATED_INTERVALS_SQL, False),
    (audits.export_validation, audits.EXPORT_VALIDATION_SQL, False),
    (audits.column_map_audit, audits.COLUMN_MAP_AUDIT_SQL, False),
    (audits.holiday_factor_conflicts, audits.HOLIDAY_FACTOR_CONFLICTS_SQL, False),
    (roster.active_roster, roster.ACTIVE_ROSTER_SQL, False),
    (roster.roster_headcount, roster.ROSTER_HEADCOUNT_SQL, False),
    (roster.roster_duplicates, roster.ROSTER_DUPLICATES_SQL, False),
    (roster.unknown_agents, roster.UNKNOWN_AGENTS_SQL, False),
    (volume_series.load_staff_volume, volume_series.LOAD_STAFF_VOLUME_SQL, False),
    (volume_series.daily_volume_series, volume_series.DAILY_VOLUME_SERIES_SQL, False),
    (volume_series.date_bounds_horizon, volume_series.DATE_BOUNDS_HORIZON_SQL, False),
    (volume_series.series_diagnostics, volume_series.SERIES_DIAGNOSTICS_SQL, False),
    (volume_series.interpolate_missing, volume_series.INTERPOLATE_MISSING_SQL, False),
    (volume_series.weekday_moving_average, volume_series.WEEKDAY_MOVING_AVERAGE_SQL, False),
    (volume_series.future_frame, volume_series.FUTURE_FRAME_SQL, False),
    (volume_series.fill_from_previous, volume_series.FILL_FROM_PREVIOUS_SQL, False),
    (volume_series.weekday_aligned_dates, volume_series.WEEKDAY_ALIGNED_DATES_SQL, False),
    (volume_series.prior_year_volume, volume_series.PRIOR_YEAR_VOLUME_SQL, False),
    (volume_series.volume_measures_long, volume_series.VOLUME_MEASURES_LONG_SQL, False),
    (volume_series.monthly_totals, volume_series.MONTHLY_TOTALS_SQL, False),
    (volume_series.log_volume_target, volume_series.LOG_VOLUME_TARGET_SQL, False),
    (volume_series.time_series_split, volume_series.TIME_SERIES_SPLIT_SQL, False),
    (volume_series.attach_daily_driver, volume_series.ATTACH_DAILY_DRIVER_SQL, False),
    (features.calendar_signature, features.CALENDAR_SIGNATURE_SQL, False),
    (features.fourier_features, features.FOURIER_FEATURES_SQL, False),
    (features.normalized_time_features, features.NORMALIZED_TIME_FEATURES_SQL, False),
    (features.series_levels, features.SERIES_LEVELS_SQL, False),
    (forecast.baseline_accuracy, forecast.BASELINE_ACCURACY_SQL, False),
    (forecast.baseline_intervals, forecast.BASELINE_INTERVALS_SQL, False),
    (forecast.baseline_ensemble_leaderboard, forecast.BASELINE_ENSEMBLE_LEADERBOARD_SQL, False),
    (forecast.adjust_forecast, forecast.ADJUST_FORECAST_SQL, False),
    (forecast.final_forecast_table, forecast.FINAL_FORECAST_TABLE_SQL, False),
    (forecast.forecast_comparison, forecast.FORECAST_COMPARISON_SQL, False),
]


@pytest.mark.parametrize("job,sql,_", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, _):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


ODD_CASES = [c for c in CASES if not c[2]]


@pytest.mark.parametrize("job,sql,_", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql, _):
    """The copy with NULLs, repeated rows and repeated keys gives the same answers too."""
    assert_same(job(spark, odd), odd, sql)
