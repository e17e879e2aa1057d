"""Test that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from stowline.plans import (
    audits,
    audits_sql,
    booking,
    booking_sql,
    capacity,
    capacity_sql,
    categories,
    categories_sql,
    documents,
    documents_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    placement,
    placement_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    booking.receipt_append: booking_sql.RECEIPTS_AFTER_APPEND,
    booking.inventory_posting: booking_sql.POSTED_STOCK,
    booking.assignment_update: booking_sql.RECEIPTS_AFTER_UPDATES,
    documents.extract_receipt_fields: documents_sql.RECEIPT_FIELDS,
    documents.resolve_product_names: documents_sql.NAME_RESOLUTIONS,
    documents.rejected_scans: documents_sql.REJECTED_TEXTS,
    documents.resent_documents: documents_sql.DUPLICATE_FILES,
    documents.loose_match_audit: documents_sql.EXTRACTION_ERRORS,
    documents.unknown_name_suggestions: documents_sql.CLOSEST_NAMES,
    documents.document_reconciliation: documents_sql.DOCUMENTED_DELIVERIES,
    placement.pending_backlog: placement_sql.BACKLOG,
    placement.unplaceable_receipts: placement_sql.UNPLACEABLE,
    placement.capacity_check: placement_sql.CAPACITY_CHECKS,
    placement.best_warehouse_by_history: placement_sql.BEST_BY_HISTORY,
    placement.fallback_warehouses: placement_sql.FALLBACKS,
    capacity.placement_headroom: capacity_sql.HEADROOM,
    capacity.rejection_summary: capacity_sql.REJECTIONS,
    capacity.joint_overfill: capacity_sql.OVERFILLED_PAIRS,
    capacity.occupancy_limit_sweep: capacity_sql.PLACEABLE_BY_LIMIT,
    capacity.warehouse_outage_impact: capacity_sql.STRANDED_BY_OUTAGE,
    capacity.capacity_shortfall: capacity_sql.SHORTFALLS,
    capacity.warehouse_occupancy: capacity_sql.OCCUPANCY,
    capacity.below_minimum_stock: capacity_sql.BELOW_MINIMUM,
    categories.normalize_categories: categories_sql.TOKEN_COUNTS,
    categories.category_token: categories_sql.MODEL_TOKENS,
    categories.category_list_change_impact: categories_sql.LIST_CHANGES,
    categories.category_near_misses: categories_sql.NEAR_MISSES,
    audits.repeated_pair_audit: audits_sql.DUPLICATE_PAIRS,
    audits.dangling_id_audit: audits_sql.DANGLING_IDS,
    audits.duplicate_receipts: audits_sql.DUPLICATE_BOOKINGS,
    audits.unreachable_products: audits_sql.UNBOOKABLE_PRODUCTS,
    audits.past_assignment_audit: audits_sql.PLACEMENT_VALIDATIONS,
    audits.update_request_audit: audits_sql.REQUEST_VALIDATIONS,
    features.training_set: features_sql.TRAINING_ROWS,
    features.candidate_features: features_sql.CANDIDATE_ROWS,
    features.class_weights: features_sql.LABEL_DICTIONARY,
    features.fit_preprocessor: features_sql.FITTED_FEATURES,
    features.feature_matrix: features_sql.TRAINING_VECTORS,
    features.apply_preprocessor: features_sql.CANDIDATE_VECTORS,
    profiles.training_sales_skew: profiles_sql.SALES_INFLATION,
    profiles.feature_drift: profiles_sql.DRIFT,
    profiles.label_leak_audit: profiles_sql.LOOKUP_ACCURACY,
    evaluation.history_baseline_report: evaluation_sql.BASELINE_REPORT,
    streams.stream_assignment_updates: streams_sql.CURRENT_RECEIPTS,
    streams.stream_sales_totals: streams_sql.SALES_TOTALS,
    streams.stream_training_set: features_sql.NARROW_TRAINING_ROWS,
    streams.stream_daily_intake: streams_sql.DAILY_INTAKE,
    streams.stream_category_alerts: streams_sql.CATEGORY_ALERTS,
    streams.stream_time_to_assignment: streams_sql.WAITING_TIMES,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_DEFINITIONS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_DEFINITIONS[query])


@parametrize_queries
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_DEFINITIONS[query])
