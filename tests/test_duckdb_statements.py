"""Timetable jobs against independently written DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from fragility.plans import calendar as calendar_jobs
from fragility.plans import climate as climate_jobs
from fragility.plans import duckdb_sql
from fragility.plans import events as event_jobs
from fragility.plans import reports as report_jobs
from fragility.plans import timetable as timetable_jobs
from tests.conftest import duckdb_over
from tests.helpers import rows, sql_rows

CASES = [
    (timetable_jobs.clock_text_audit, duckdb_sql.CLOCK_TEXT_AUDIT_SQL),
    (timetable_jobs.stop_region_assignment, duckdb_sql.STOP_REGION_ASSIGNMENT_SQL),
    (timetable_jobs.route_headway_medians, duckdb_sql.ROUTE_HEADWAY_MEDIANS_SQL),
    (timetable_jobs.daily_route_headway_medians, duckdb_sql.DAILY_ROUTE_HEADWAY_MEDIANS_SQL),
    (timetable_jobs.network_headway_indicator, duckdb_sql.NETWORK_HEADWAY_INDICATOR_SQL),
    (calendar_jobs.service_days, duckdb_sql.SERVICE_DAYS_2024_SQL),
    (timetable_jobs.mode_headway_medians, duckdb_sql.MODE_HEADWAY_MEDIANS_SQL),
    (timetable_jobs.weekday_headway_indicator, duckdb_sql.WEEKDAY_HEADWAY_INDICATOR_SQL),
    (timetable_jobs.typical_weekday_headway_indicator, duckdb_sql.TYPICAL_WEEKDAY_HEADWAY_INDICATOR_SQL),
    (timetable_jobs.daily_headway_breakdown, duckdb_sql.DAILY_HEADWAY_BREAKDOWN_SQL),
    (timetable_jobs.daily_headway_percentiles, duckdb_sql.DAILY_HEADWAY_PERCENTILES_SQL),
    (timetable_jobs.stop_headway_medians, duckdb_sql.STOP_HEADWAY_MEDIANS_SQL),
    (climate_jobs.region_extent, duckdb_sql.REGION_EXTENT_SQL),
    (climate_jobs.daily_cell_max, duckdb_sql.DAILY_CELL_MAX_SQL),
    (climate_jobs.daily_area_heat_stats, duckdb_sql.DAILY_AREA_HEAT_STATS_SQL),
    (climate_jobs.heat_event_impacts, duckdb_sql.HEAT_EVENT_IMPACTS_SQL),
    (calendar_jobs.candidate_service_days, duckdb_sql.CANDIDATE_SERVICE_DAYS_SQL),
    (calendar_jobs.best_service_days, duckdb_sql.BEST_SERVICE_DAYS_SQL),
    (calendar_jobs.pick_service_day, duckdb_sql.PICK_SERVICE_DAY_SQL),
    (report_jobs.route_median_report, duckdb_sql.ROUTE_MEDIAN_REPORT_SQL),
    (report_jobs.typical_route_median_report, duckdb_sql.TYPICAL_ROUTE_MEDIAN_REPORT_SQL),
    (report_jobs.route_delta_comparison, duckdb_sql.ROUTE_DELTA_COMPARISON_SQL),
    (report_jobs.route_delta_summary, duckdb_sql.ROUTE_DELTA_SUMMARY_SQL),
    (report_jobs.route_delta_top_changes, duckdb_sql.ROUTE_DELTA_TOP_CHANGES_SQL),
    (report_jobs.route_median_histogram, duckdb_sql.ROUTE_MEDIAN_HISTOGRAM_SQL),
    (event_jobs.event_transport_summary, duckdb_sql.EVENT_TRANSPORT_SUMMARY_SQL),
    (event_jobs.event_effects, duckdb_sql.EVENT_EFFECTS_SQL),
    (report_jobs.timetable_key_audit, duckdb_sql.TIMETABLE_KEY_AUDIT_SQL),
    (timetable_jobs.yearly_daily_network_headway, duckdb_sql.YEARLY_DAILY_NETWORK_HEADWAY_SQL),
    (event_jobs.event_transport_summary_fallback_only, duckdb_sql.EVENT_TRANSPORT_SUMMARY_FALLBACK_ONLY_SQL),
    (timetable_jobs.headway_funnel_counts, duckdb_sql.HEADWAY_FUNNEL_COUNTS_SQL),
    (event_jobs.event_stage_counts, duckdb_sql.EVENT_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, mid_dir, job, sql):
    got = job(spark, mid_dir)
    cols, want = sql_rows(duckdb_over(mid_dir), sql)
    assert got.columns == cols
    assert rows(got) == want
