"""Data quality reports on what cleaning would drop, coerce or truncate in a raw feed."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from tiffin.functions import fields
from tiffin.functions.labels import label_key
from tiffin.operators.key_filter import prefilter_by_keys
from tiffin.operators.rows import union_all
from tiffin.operators.skew import find_hot_keys, add_min_per_key
from tiffin.plans.cleaning import (
    KEY_COLUMNS,
    clean_rows,
    deduplicate_raw_orders,
    parse_fields,
    valid_rows,
    value_or_default,
)
from tiffin.plans.lookups import resolve_names
from tiffin.schema import FEED_COLUMNS, FEED_FIELDS, FLAG, LOOKUPS, ORDERS, TABLES, TEXT
from tiffin.sources.feeds import read_order_feed
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import publish_table
from tiffin.sources.warehouse import Tables, open_tables

REJECTED_ROWS = "rejected_rows"

_TEXT_COLUMNS = [
    column for column, field in FEED_FIELDS.items() if field.data_type == TEXT
]
_LABEL_COLUMNS = [column for column in _TEXT_COLUMNS if column not in KEY_COLUMNS]
_COERCED_COLUMNS = [
    column
    for column, field in FEED_FIELDS.items()
    if field.data_type not in (TEXT, FLAG)
]
_OUTCOMES = ("n_missing", "n_unreadable", "n_raised", "n_lowered", "n_ok")


def quarantine_rejected_rows(feed: DataFrame, location: str) -> DataFrame:
    """Write every row that cleaning drops, with its rejection reason, to the store at ``location``.

    A ``missing_key`` row lists its ``missing_columns``; a ``duplicate`` references the retained
    row. The ``raw`` struct contains the original field values. Returns the written rows.
    """
    missing_keys_sql = ", ".join(
        f"IF({fields.is_parsed(column)}, NULL, '{column}')" for column in KEY_COLUMNS
    )
    with Scratch(feed.sparkSession) as scratch:
        checked_df = feed.selectExpr(
            "src_pos",
            "order_id",
            f"concat_ws(',', {missing_keys_sql}) AS missing_columns",
        )
        keys_df = scratch.keep(parse_fields(checked_df, ["order_id"]))
        invalid_df = keys_df.filter("missing_columns <> ''").withColumn(
            "reason", lit("missing_key")
        )
        valid_df = keys_df.filter("missing_columns = ''").drop("missing_columns")
        duplicates_df = (
            add_min_per_key(
                valid_df,
                "order_id",
                "src_pos",
                "kept_src_pos",
                find_hot_keys(valid_df, "order_id"),
            )
            .filter("src_pos > kept_src_pos")
            .withColumn("reason", lit("duplicate"))
        )
        rejected_df = scratch.keep(
            union_all([invalid_df, duplicates_df]).select(
                "src_pos", "order_id", "reason", "missing_columns", "kept_src_pos"
            )
        )
        # Prefilter the wide raw rows so the join shuffles few besides the rejected ones.
        raw_df = prefilter_by_keys(feed, rejected_df, "src_pos", scratch).select(
            "src_pos", struct(*FEED_COLUMNS).alias("raw")
        )
        return publish_table(
            rejected_df.join(raw_df, "src_pos"), location, REJECTED_ROWS
        )


def count_coercions(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable, clamped and valid values per batch and numeric or timestamp column."""
    columns = _COERCED_COLUMNS
    missing, unparseable, clamped_to_min, clamped_to_max, valid = range(len(_OUTCOMES))
    parsed_outcome = (
        when(_apply_rule_by_column(columns, fields.is_raised), clamped_to_min)
        .when(_apply_rule_by_column(columns, fields.is_lowered), clamped_to_max)
        .otherwise(valid)
    )
    outcome = (
        when(_apply_rule_by_column(columns, fields.is_parsed), parsed_outcome)
        .when(expr(fields.is_present("text")), unparseable)
        .otherwise(missing)
    )
    return (
        _unpivot_fields(feed, columns, "batch_no")
        .withColumn("outcome", outcome)
        .groupBy("batch_no", "column_no")
        .agg(
            *(
                count_if(col("outcome") == i).alias(name)
                for i, name in enumerate(_OUTCOMES)
            )
        )
        .select("batch_no", _value_for_column(columns).alias("column_name"), *_OUTCOMES)
    )


def count_missing_required_values(feed: DataFrame) -> DataFrame:
    """Count missing values per required feed column, with their first position and how a load handles them."""
    columns = [column for column, field in FEED_FIELDS.items() if field.required]
    is_missing = ~_apply_rule_by_column(columns, fields.is_parsed).eqNullSafe(True)
    missing_df = _unpivot_fields(feed, columns, "src_pos").filter(is_missing)
    all_columns_df = feed.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return (
        union_all([missing_df, all_columns_df])
        .groupBy("column_no")
        .agg(count("src_pos").alias("n_null"), F.min("src_pos").alias("first_src_pos"))
        .select(
            _value_for_column(columns).alias("column_name"),
            _value_for_column(
                [_missing_value_action(column) for column in columns]
            ).alias("treatment"),
            "n_null",
            "first_src_pos",
        )
    )


def find_oversized_values(feed: DataFrame) -> DataFrame:
    """Find values that exceed their column's length or range, which a load silently truncates or clamps."""
    columns = [*_TEXT_COLUMNS, *filter(fields.is_number, FEED_COLUMNS)]
    violation_types = [
        "range" if fields.is_number(column) else "length" for column in columns
    ]
    candidates_df = feed.filter(" OR ".join(map(fields.may_exceed_type, columns)))
    return (
        _unpivot_fields(candidates_df, columns, "src_pos")
        .filter(_apply_rule_by_column(columns, fields.exceeds_type))
        .select(
            "src_pos",
            _value_for_column(columns).alias("column_name"),
            _value_for_column(violation_types).alias("violation"),
            expr(fields.trim_whitespace("text")).alias("value"),
        )
        .withColumn("n_chars", length("value"))
    )


def map_spellings(feed: DataFrame, tables: Tables) -> DataFrame:
    """Map each label spelling in the cleaned feed to its canonical spelling.

    The canonical spelling is the name stored in the lookup table, if any, or else the lexicographically
    smallest spelling in the feed. Raw values are counted first, so each distinct value is cleaned only once.
    """
    columns = _LABEL_COLUMNS
    spelling_counts_df = (
        _unpivot_fields(deduplicate_raw_orders(feed, columns), columns)
        .groupBy("column_no", "text")
        .count()
        .groupBy(
            _value_for_column(columns).alias("column_name"),
            _apply_rule_by_column(columns, value_or_default).alias("spelling"),
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    stored_name_dfs = [
        tables[table].selectExpr(
            f"'{lookup.feed_column}' AS column_name",
            f"{lookup.name_column} AS stored_name",
        )
        for table, lookup in LOOKUPS.items()
    ]
    label_window = Window.partitionBy(
        "column_name", label_key("coalesce(spelling, stored_name)")
    )
    canonical = coalesce(
        F.min("stored_name").over(label_window), F.min("spelling").over(label_window)
    )
    return (
        union_all([spelling_counts_df, *stored_name_dfs])
        .select("column_name", "spelling", canonical.alias("canonical"), "n_rows")
        .filter("spelling IS NOT NULL")
    )


def resolve_feed_names(feed: DataFrame, tables: Tables) -> DataFrame:
    """Return each cleaned row's city, cuisine and route with their lookup IDs (null if unmatched)."""
    df = clean_rows(
        feed, ["order_id", *(lookup.feed_column for lookup in LOOKUPS.values())]
    )
    output_columns = ["order_id"]
    for table, lookup in LOOKUPS.items():
        grouped_names = tables[table].groupBy(label_key(lookup.name_column))
        df = resolve_names(df, lookup, grouped_names.agg(F.min(lookup.id_column)))
        output_columns += [lookup.feed_column, lookup.id_column]
    return df.select(*output_columns)


def find_ignored_corrections(feed: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Find valid feed rows that differ from the version of their order that a load retains.

    Loads are insert-only, so these corrections would be lost. The retained version is the stored order,
    if any, or else the order's first valid row in the feed.
    """
    columns = TABLES[ORDERS].columns
    compared_columns = columns[1:]
    # Stored orders take precedence because their src_pos is null and nulls sort first.
    versions_df = union_all([orders_df, valid_rows(feed, columns)]).select(
        "order_id", struct("src_pos", *compared_columns).alias("offered")
    )
    hot_keys = find_hot_keys(feed, fields.read_value("order_id"))
    change_exprs = []
    for column in compared_columns:
        comparison_key = label_key if column in _LABEL_COLUMNS else col
        change_exprs.append(
            when(
                comparison_key(f"offered.{column}") != comparison_key(f"kept.{column}"),
                column,
            )
        )
    return (
        add_min_per_key(versions_df, "order_id", "offered", "kept", hot_keys)
        .filter("NOT offered.src_pos <=> kept.src_pos")
        .select(
            "offered.src_pos",
            "order_id",
            when(isnull("kept.src_pos"), "stored").otherwise("feed").alias("kept_from"),
            concat_ws(",", *change_exprs).alias("changed_columns"),
            col("kept.order_value").alias("kept_value"),
            col("offered.order_value").alias("offered_value"),
        )
        .filter("changed_columns <> ''")
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rejected rows of a folder's order feed in scratch space and return them."""
    return quarantine_rejected_rows(
        read_order_feed(spark, folder), Scratch(spark).path
    ).drop("raw")


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`count_coercions` on the order feed in a folder."""
    return count_coercions(read_order_feed(spark, folder))


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`count_missing_required_values` on the order feed in a folder."""
    return count_missing_required_values(read_order_feed(spark, folder))


def audit_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`find_oversized_values` on the order feed in a folder."""
    return find_oversized_values(read_order_feed(spark, folder))


def canonical_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`map_spellings` on the order feed and lookup tables in a folder."""
    return map_spellings(read_order_feed(spark, folder), open_tables(spark, folder))


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`resolve_feed_names` on the order feed and lookup tables in a folder."""
    return resolve_feed_names(
        read_order_feed(spark, folder), open_tables(spark, folder)
    )


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`find_ignored_corrections` on the order feed and orders table in a folder."""
    return find_ignored_corrections(
        read_order_feed(spark, folder), open_tables(spark, folder)[ORDERS]
    )


def _unpivot_fields(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per field, with its value in ``text`` and its index in ``column_no``.

    This keeps validation expressions small. Repeating them for every column would generate code
    too large for the JVM to compile.
    """
    return df.select(
        *id_columns, posexplode(array(*columns)).alias("column_no", "text")
    )


def _apply_rule_by_column(
    columns: Sequence[str], rule: Callable[[str, str], str]
) -> Column:
    """Apply each column's rule to its ``text`` values. Columns with the same rule share a CASE branch."""
    indices_by_sql = defaultdict(list)
    for index, column in enumerate(columns):
        indices_by_sql[rule(column, "text")].append(str(index))
    cases = (
        f"WHEN column_no IN ({', '.join(indices)}) THEN {sql}"
        for sql, indices in indices_by_sql.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def _value_for_column(values: list[str]) -> Column:
    return lit(values)[col("column_no")]


def _missing_value_action(column: str) -> str:
    if column in KEY_COLUMNS:
        return "drop_row"
    is_lookup_column = any(column == lookup.feed_column for lookup in LOOKUPS.values())
    return "no_lookup_row" if is_lookup_column else "default"
