"""Tests that compare query results with their reference `.sql` statements run in DuckDB."""

from functools import partial

import pytest

from meterlake.analytics import queries as analytics
from meterlake.operators.joins import possible_matches
from meterlake.plans import corrections
from meterlake.plans import queries as plans
from meterlake.quality import billing
from meterlake.quality import queries as quality
from meterlake.sources import queries as sources
from meterlake.statements import load_statement
from meterlake.streaming import queries as streaming
from tests.support import assert_matches_sql

STATEMENTS = {
    plans.silver_refresh_path: "plans/silver_trips",
    plans.gold_refresh_path: "plans/gold_buckets",
    plans.full_refresh_report: "plans/published_row_counts",
    plans.full_refresh_restart: "plans/published_trip_counts",
    plans.incremental_refresh: "plans/extended_monthly_gold",
    plans.refresh_rollback: "plans/published_trip_counts",
    plans.silver_compaction: "plans/monthly_file_summary",
    plans.silver_refresh_table: "plans/trips_per_file",
    plans.gold_refresh_table_monthly: "plans/monthly_presentation",
    plans.gold_refresh_table_hourly: "plans/hourly_presentation",
    plans.publish_replaces_schema: "plans/silver_columns",
    plans.gold_monthly_amount: "plans/monthly_gold",
    plans.gold_may_hourly_passengers: "plans/hourly_gold",
    plans.view_monthly_amount: "plans/monthly_view",
    plans.view_may_hourly_passengers: "plans/hourly_view",
    plans.dashboard_total_trips: "plans/total_trips",
    plans.dashboard_trips_by_month: "plans/trips_by_month",
    plans.dashboard_amount_by_month: "plans/amount_by_month",
    plans.dashboard_passengers_by_hour: "plans/passengers_by_hour",
    plans.silver_from_text_files: "plans/resent_silver_trips",
    plans.silver_mapped_source: "plans/fleet_file_summary",
    plans.silver_month_reload: "plans/reloaded_silver_trips",
    plans.gold_month_upsert: "plans/upserted_monthly_gold",
    plans.resent_month_diff: "plans/resent_differences",
    plans.late_trip_merge: "plans/recovered_late_trips",
    plans.silver_quarantine: "plans/rejected_rows",
    plans.silver_deduplicate: "plans/repeat_effects",
    plans.published_table_rows: "plans/rows_of_all_layers",
    plans.declared_gold_build: "plans/payments_by_period",
    plans.trip_version_history: "plans/trip_versions",
    sources.landing_union_normalized: "sources/normalized_landing",
    quality.landing_setup_audit: "quality/landing_audit",
    quality.required_columns_check: "quality/required_columns",
    quality.landing_schema_drift: "quality/schema_drift",
    quality.landing_column_profile: "quality/column_profile",
    quality.landing_expectations: "quality/expectation_results",
    quality.stray_pickups_by_month: "quality/stray_pickups",
    quality.layer_reconciliation: "quality/row_accounts",
    quality.reversal_matching: "quality/matched_reversals",
    quality.fare_component_check: "quality/charge_mismatches",
    quality.vendor_reporting_gaps: "quality/reporting_gaps",
    quality.amount_outliers: "quality/outlying_amounts",
    quality.amount_distribution_drift: "quality/distribution_drift",
    analytics.monthly_trend: "analytics/month_over_month",
    analytics.daily_moving_average: "analytics/daily_series",
    analytics.weekday_hour_demand: "analytics/weekly_profile",
    analytics.gold_cube: "analytics/measure_cube",
    analytics.passenger_count_shares: "analytics/party_size_shares",
    analytics.monthly_percentiles: "analytics/amount_and_duration_percentiles",
    analytics.peak_concurrent_trips: "analytics/daily_peaks",
    analytics.occupied_time_by_hour: "analytics/hourly_occupancy",
    analytics.zone_monthly_amount: "analytics/amount_by_zone",
    analytics.top_routes_by_month: "analytics/busiest_routes",
    streaming.stream_gold_refresh: "streaming/streamed_gold_buckets",
    streaming.stream_landing_readiness: "streaming/folder_readiness",
    streaming.stream_sliding_demand: "streaming/sliding_hours",
    streaming.stream_feed_to_silver: "streaming/message_statuses",
    streaming.stream_feed_upsert: "streaming/current_trips",
    streaming.stream_provisional_gold: "streaming/provisional_monthly_gold",
    streaming.stream_feed_lateness: "streaming/report_lateness",
    streaming.stream_cab_shifts: "streaming/cab_shifts",
}

ORDERED_QUERIES = {
    plans.silver_refresh_table,
    plans.gold_refresh_table_monthly,
    plans.gold_refresh_table_hourly,
    plans.dashboard_trips_by_month,
    plans.dashboard_amount_by_month,
    plans.dashboard_passengers_by_hour,
    quality.landing_setup_audit,
}

parametrize_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


def check(spark, query, data_dir):
    result = query(spark, data_dir)
    assert_matches_sql(
        result,
        load_statement(STATEMENTS[query]),
        data_dir,
        ordered=query in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("query", [quality.reversal_matching, plans.late_trip_merge])
def test_matches_sql_when_keys_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, query
):
    for module in (billing, corrections):
        monkeypatch.setattr(
            module, "possible_matches", partial(possible_matches, max_keys=0)
        )

    check(spark, query, odd_dir)
