"""Group by normalized labels, using the lexicographically smallest variant as the canonical label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tiffin.functions.figures import MetricSet
from tiffin.functions.labels import label_key
from tiffin.operators.rows import union_all


def canonicalize_labels(df: DataFrame, *labels: str) -> DataFrame:
    """Replace each label with its lexicographically smallest variant in the DataFrame.

    Intended for lookup tables and aggregated data, since all rows of a label are shuffled to one task.
    """
    return df.withColumns(
        {
            label: F.min(label).over(Window.partitionBy(label_key(label)))
            for label in labels
        }
    )


def get_canonical_labels(df: DataFrame, label: str) -> DataFrame:
    """Return one row per ``label_key``, with the canonical label under the original column name."""
    variants = df.select(label).distinct()
    return variants.groupBy(label_key(label).alias("label_key")).agg(
        F.min(label).alias(label)
    )


def merge_label_variants(
    partials: DataFrame,
    labels: Sequence[str],
    metrics: MetricSet,
    spelled_in: Sequence[DataFrame] = (),
) -> DataFrame:
    """Merge partial aggregates whose labels have the same normalized keys.

    The canonical label is the smallest variant across the partials and the ``spelled_in`` tables. Pass
    the base tables in ``spelled_in`` if a join or filter may have dropped some of their variants.
    """
    source_variants = [
        table.select(*(label for label in labels if label in table.columns)).distinct()
        for table in spelled_in
    ]
    keys = {f"_{label}_key": label for label in labels}
    combined_df = union_all(
        [partials.withColumn("_occurs", lit(True)), *source_variants]
    ).withColumns({key: label_key(label) for key, label in keys.items()})
    if len(labels) > 1:
        combined_df = combined_df.withColumns(
            {
                label: F.min(label).over(Window.partitionBy(key))
                for key, label in keys.items()
            }
        )
    canonical_labels = [F.min(label).alias(label) for label in labels]
    merged_df = combined_df.groupBy(*keys).agg(
        *canonical_labels, *metrics.mergers(), F.max("_occurs").alias("_occurs")
    )
    return merged_df.filter("_occurs").drop("_occurs", *keys)


def combine_by_labels(
    partials: DataFrame,
    labels: Sequence[str],
    metrics: MetricSet,
    spelled_in: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute final metrics by normalized labels from partial aggregates grouped by raw labels."""
    return metrics.finish(
        merge_label_variants(partials, labels, metrics, spelled_in), *labels
    )


def aggregate_by_labels(
    df: DataFrame, labels: Sequence[str], metrics: MetricSet
) -> DataFrame:
    """Compute metrics grouped by normalized labels, treating null as a separate label.

    Rows are pre-aggregated by raw label, so case and accents are normalized once per distinct
    variant rather than once per row.
    """
    return combine_by_labels(metrics.partial(df, *labels), labels, metrics)
