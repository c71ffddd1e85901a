"""Run all standard analytics queries together."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.analytics import charts, exploration, questions, reports, views
from tiffin.analytics.rollups import with_rollups
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.rows import count_rows, literal_frame
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import Source, open_tables, require_tables

RESULT_QUERIES = {
    query.__name__: query
    for query in (
        exploration.table_row_counts,
        exploration.city_revenue,
        exploration.delay_by_traffic,
        exploration.worst_delay_conditions,
        views.route_performance,
        views.satisfaction_drivers,
        views.loyalty_analysis,
        reports.restaurant_report,
        reports.top_food_items,
        reports.late_deliveries,
        reports.delivery_stats_by_method,
        charts.chart_series,
        charts.delay_pivot,
        questions.slowest_method,
        questions.route_rank_comparison,
        questions.best_food_temperature,
        questions.loyalty_spend_gap,
        questions.top_revenue_city,
    )
}


def run_analysis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute all standard results from one warehouse snapshot and write them to the store at ``output``.

    Previous results are replaced atomically. If ``output`` is omitted, results go to a scratch directory.
    Returns the row and column counts of each written result.
    """
    tables = open_tables(spark, source)
    require_tables(tables)
    with Scratch(spark) as scratch, TableStore(
        spark, output or Scratch(spark).path
    ).draft() as draft:
        shared_tables = with_rollups(tables, scratch)
        results = map_concurrently(
            spark,
            lambda name: draft.replace(
                name, RESULT_QUERIES[name](spark, shared_tables)
            ),
            RESULT_QUERIES,
        )
    row_counts = count_rows(results).collect()
    return literal_frame(
        spark,
        [(name, n_rows, len(results[name].columns)) for name, n_rows in row_counts],
        "result_name string, n_rows bigint, n_columns int",
    )
