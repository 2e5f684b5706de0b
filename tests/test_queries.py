"""Tests comparing built-in queries with their DuckDB reference SQL, where available."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.operators.skew import HOT_KEY_ROWS_CONF
from daybook.queries import (
    bronze,
    bronze_sql,
    corrections,
    corrections_sql,
    generation,
    generation_sql,
    gold,
    gold_sql,
    lifecycle,
    lifecycle_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    silver,
    silver_sql,
    streaming,
    streaming_sql,
)
from tests.comparing import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    bronze.bronze_ingest_inferred: bronze_sql.BRONZE_INGEST_INFERRED,
    bronze.bronze_ingest_items: bronze_sql.BRONZE_INGEST_ITEMS,
    bronze.bronze_ingest_orders: bronze_sql.BRONZE_INGEST_ORDERS,
    bronze.bronze_replace_redelivered_day: bronze_sql.BRONZE_REPLACE_REDELIVERED_DAY,
    bronze.bronze_schema_evolution: bronze_sql.BRONZE_SCHEMA_EVOLUTION,
    corrections.customer_erasure: corrections_sql.CUSTOMER_ERASURE,
    corrections.history_rule_change_diff: corrections_sql.HISTORY_RULE_CHANGE_DIFF,
    corrections.quarantine_replay: corrections_sql.QUARANTINE_REPLAY,
    corrections.run_rollback: corrections_sql.RUN_ROLLBACK,
    generation.lookback_open_orders: generation_sql.LOOKBACK_OPEN_ORDERS,
    generation.lookback_update_candidates: generation_sql.LOOKBACK_UPDATE_CANDIDATES,
    gold.gold_daily_revenue: gold_sql.GOLD_DAILY_REVENUE,
    gold.gold_revenue_restatement: gold_sql.GOLD_REVENUE_RESTATEMENT,
    gold.net_revenue_after_returns: gold_sql.NET_REVENUE_AFTER_RETURNS,
    gold.revenue_revisions: gold_sql.REVENUE_REVISIONS,
    gold.sales_fact: gold_sql.SALES_FACT,
    lifecycle.open_backlog_daily: lifecycle_sql.OPEN_BACKLOG_DAILY,
    lifecycle.orders_as_of: lifecycle_sql.ORDERS_AS_OF,
    lifecycle.order_change_log: lifecycle_sql.ORDER_CHANGE_LOG,
    lifecycle.order_funnel_daily: lifecycle_sql.ORDER_FUNNEL_DAILY,
    lifecycle.order_milestones: lifecycle_sql.ORDER_MILESTONES,
    lifecycle.status_transition_audit: lifecycle_sql.STATUS_TRANSITION_AUDIT,
    lifecycle.stuck_orders: lifecycle_sql.STUCK_ORDERS,
    lifecycle.version_conflicts: lifecycle_sql.VERSION_CONFLICTS,
    loads.daily_load_end_to_end: loads_sql.DAILY_LOAD_END_TO_END,
    loads.drops_to_daily_revenue: loads_sql.DROPS_TO_DAILY_REVENUE,
    loads.gold_incremental_update: loads_sql.GOLD_INCREMENTAL_UPDATE,
    loads.load_restart_after_stop: loads_sql.LOAD_RESTART_AFTER_STOP,
    models.demand_forecast: models_sql.DEMAND_FORECAST,
    quality.bronze_quarantine: quality_sql.BRONZE_QUARANTINE,
    quality.catalog_price_mismatches: quality_sql.CATALOG_PRICE_MISMATCHES,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.dq_results: quality_sql.DQ_RESULTS,
    quality.feed_gaps_and_spikes: quality_sql.FEED_GAPS_AND_SPIKES,
    quality.feed_summary: quality_sql.FEED_SUMMARY,
    quality.item_arrival_delays: quality_sql.ITEM_ARRIVAL_DELAYS,
    quality.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.normalize_timestamps: quality_sql.NORMALIZE_TIMESTAMPS,
    quality.referential_integrity: quality_sql.REFERENTIAL_INTEGRITY,
    quality.repeated_keys: quality_sql.REPEATED_KEYS,
    quality.run_log_reconciliation: quality_sql.RUN_LOG_RECONCILIATION,
    quality.schema_drift_report: quality_sql.SCHEMA_DRIFT_REPORT,
    quality.stray_spellings: quality_sql.STRAY_SPELLINGS,
    sales.cohort_retention: sales_sql.COHORT_RETENTION,
    sales.customer_value: sales_sql.CUSTOMER_VALUE,
    sales.frequent_product_sets: sales_sql.FREQUENT_PRODUCT_SETS,
    sales.linked_customer_accounts: sales_sql.LINKED_CUSTOMER_ACCOUNTS,
    sales.product_pairs: sales_sql.PRODUCT_PAIRS,
    sales.revenue_rollup: sales_sql.REVENUE_ROLLUP,
    sales.revenue_trend: sales_sql.REVENUE_TREND,
    sales.top_products_by_category: sales_sql.TOP_PRODUCTS_BY_CATEGORY,
    silver.history_rebuild_overwrite: silver_sql.HISTORY_REBUILD_OVERWRITE,
    silver.history_retention: silver_sql.HISTORY_RETENTION,
    silver.order_validity_intervals: silver_sql.ORDER_VALIDITY_INTERVALS,
    silver.silver_current_orders: silver_sql.SILVER_CURRENT_ORDERS,
    silver.silver_history_composite_key: silver_sql.SILVER_HISTORY_COMPOSITE_KEY,
    silver.silver_history_items: silver_sql.SILVER_HISTORY_ITEMS,
    silver.silver_history_orders: silver_sql.SILVER_HISTORY_ORDERS,
    silver.silver_items_merge: silver_sql.SILVER_ITEMS_MERGE,
    silver.silver_orders_upsert: silver_sql.SILVER_ORDERS_UPSERT,
    silver.version_audit: silver_sql.VERSION_AUDIT,
    silver.version_audit_preview: silver_sql.VERSION_AUDIT_PREVIEW,
    streaming.stream_bronze_ingest: streaming_sql.STREAM_BRONZE_INGEST,
    streaming.stream_current_orders: streaming_sql.STREAM_CURRENT_ORDERS,
    streaming.stream_daily_revenue: streaming_sql.STREAM_DAILY_REVENUE,
    streaming.stream_dedup_items: streaming_sql.STREAM_DEDUP_ITEMS,
    streaming.stream_hourly_status_counts: streaming_sql.STREAM_HOURLY_STATUS_COUNTS,
    streaming.stream_order_item_join: streaming_sql.STREAM_ORDER_ITEM_JOIN,
    streaming.stream_silver_history: streaming_sql.STREAM_SILVER_HISTORY,
    streaming.stream_unpaid_alerts: streaming_sql.STREAM_UNPAID_ALERTS,
}


def check(spark, query, data_dir):
    result_df = query(spark, data_dir)
    if "_loaded_at" in result_df.columns:
        assert result_df.filter(F.isnull("_loaded_at")).isEmpty()
    assert_matches_sql(result_df.drop("_loaded_at"), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, small, query):
    check(spark, query, small)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_table_plans(
    spark, odd, set_conf, query
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf(HOT_KEY_ROWS_CONF, "20")
    check(spark, query, odd)


@pytest.mark.parametrize(
    "query",
    [
        generation.sample_orders_exact,
        generation.inject_duplicates,
        generation.order_next_versions,
        lifecycle.open_backlog_daily,
        lifecycle.stuck_orders,
        models.product_recommendations,
        models.unusual_order_scores,
        quality.approx_distinct_keys,
        quality.feed_gaps_and_spikes,
        sales.customer_value,
        sales.revenue_trend,
        silver.version_audit_preview,
    ],
)
def test_physical_plan_has_no_cross_joins_or_python_udfs(spark, small, query):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(query(spark, small))
    )


def test_fingerprints_cover_every_ingest_date_of_both_feeds(spark, small):
    counts_sql = """
        SELECT 'orders' AS dataset, ingest_date, count(*) AS row_count FROM order_feed GROUP BY ALL
        UNION ALL SELECT 'order_items', ingest_date, count(*) FROM item_feed GROUP BY ALL
    """
    result_df = quality.day_fingerprints(spark, small)
    assert_matches_sql(result_df.drop("fingerprint"), small, counts_sql)
    assert result_df.select("fingerprint").distinct().count() == result_df.count()
