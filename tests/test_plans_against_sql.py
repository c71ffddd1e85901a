"""Check each cleaning, loading, auditing and maintenance job against its reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from tiffin.plans import (
    cleaning,
    cleaning_steps,
    duckdb_sql,
    feed_quality,
    history,
    key_audits,
    rehearsals,
)

REFERENCE_SQL = {
    cleaning.clean_feed: duckdb_sql.CLEAN_FEED,
    cleaning.clean_funnel: duckdb_sql.CLEAN_FUNNEL,
    cleaning_steps.trim_fields: duckdb_sql.TRIMMED_FIELDS,
    cleaning_steps.parse_times: duckdb_sql.PARSED_TIMES,
    cleaning_steps.parse_numbers: duckdb_sql.PARSED_NUMBERS,
    cleaning_steps.clamp_numbers: duckdb_sql.CLAMPED_NUMBERS,
    cleaning_steps.parse_flags: duckdb_sql.PARSED_FLAGS,
    cleaning_steps.require_keys: duckdb_sql.VALID_KEYS,
    cleaning_steps.drop_repeats: duckdb_sql.FIRST_KEYS,
    cleaning_steps.fill_defaults: duckdb_sql.FILLED_DEFAULTS,
    cleaning_steps.fit_numbers: duckdb_sql.FITTED_NUMBERS,
    feed_quality.rejected_rows: duckdb_sql.REJECTED_ROWS,
    feed_quality.coercion_report: duckdb_sql.COERCION_REPORT,
    feed_quality.canonical_text: duckdb_sql.CANONICAL_TEXT,
    feed_quality.key_lookup: duckdb_sql.KEY_LOOKUP,
    feed_quality.ignored_corrections: duckdb_sql.IGNORED_CORRECTIONS,
    feed_quality.audit_not_null: duckdb_sql.REQUIRED_GAPS,
    feed_quality.audit_type_limits: duckdb_sql.OVERSIZED_VALUES,
    key_audits.audit_unique: duckdb_sql.UNIQUE_KEY_SUMMARY,
    key_audits.audit_foreign_keys: duckdb_sql.MISSING_PARENTS,
    rehearsals.csv_scan: duckdb_sql.CSV_RECORDS,
    rehearsals.csv_load: duckdb_sql.CSV_ORDER_SUMMARY,
    rehearsals.first_load: duckdb_sql.FIRST_LOAD_COUNTS,
    rehearsals.incremental_load: duckdb_sql.INCREMENTAL_LOAD_COUNTS,
    rehearsals.recovery: duckdb_sql.RECOVERY_COUNTS,
    rehearsals.backlog_load: duckdb_sql.BACKLOG_COUNTS,
    rehearsals.load_and_report: duckdb_sql.CITY_METRICS_AFTER_LOAD,
    rehearsals.merge_locations: duckdb_sql.MERGED_LOCATIONS,
    rehearsals.merge_cuisines: duckdb_sql.MERGED_CUISINES,
    rehearsals.merge_routes: duckdb_sql.MERGED_ROUTES,
    rehearsals.merge_restaurants: duckdb_sql.MERGED_RESTAURANTS,
    rehearsals.merge_customers: duckdb_sql.MERGED_CUSTOMERS,
    rehearsals.merge_orders: duckdb_sql.MERGED_ORDERS,
    rehearsals.merge_order_items: duckdb_sql.MERGED_ORDER_ITEMS,
    rehearsals.merge_deliveries: duckdb_sql.MERGED_DELIVERIES,
    rehearsals.merge_feedback: duckdb_sql.MERGED_FEEDBACK,
    rehearsals.bulk_append: duckdb_sql.APPENDED_COUNTS,
    rehearsals.order_insertion: duckdb_sql.INSERTED_ORDERS,
    rehearsals.assigned_ids: duckdb_sql.ASSIGNED_IDS,
    rehearsals.order_deletion: duckdb_sql.ROWS_AFTER_ORDER_DELETION,
    rehearsals.lookup_deletion: duckdb_sql.IDS_SET_TO_NULL,
    rehearsals.parent_deletion: duckdb_sql.PARENT_DELETION_VERDICTS,
    rehearsals.key_change: duckdb_sql.KEY_CHANGE_VERDICTS,
    rehearsals.item_repair: duckdb_sql.REPAIRED_ITEMS,
    rehearsals.load_with_time_formats: duckdb_sql.ORDERS_WITH_FURTHER_TIMES,
    rehearsals.reference_repair: duckdb_sql.REFERENCE_REPAIRS,
    history.customer_history: duckdb_sql.CUSTOMER_PERIODS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(results, query, sample, empty):
    if sample == empty and query in (rehearsals.csv_scan, rehearsals.csv_load):
        with pytest.raises(FileNotFoundError):
            results[query, sample].result()
    else:
        assert_matches_sql(
            results[query, sample].result(), sample, REFERENCE_SQL[query]
        )


@pytest.mark.parametrize(
    "query",
    [
        feed_quality.rejected_rows,
        feed_quality.ignored_corrections,
        rehearsals.csv_scan,
        rehearsals.merge_customers,
        rehearsals.incremental_load,
        rehearsals.order_deletion,
        rehearsals.key_change,
    ],
)
def test_skew_handling_preserves_results(spark, awkward, as_if_large, query):
    assert_matches_sql(query(spark, awkward), awkward, REFERENCE_SQL[query])
