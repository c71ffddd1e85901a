"""Test the generic operators and expressions against brute-force reference implementations."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tiffin.functions.figures import MetricSet, mean, rounded_ratio, row_count, sum_of
from tiffin.functions.labels import normalize_label, label_key
from tiffin.operators.broadcasting import is_small
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.gaps import compute_event_gaps
from tiffin.operators.median import compute_exact_medians
from tiffin.operators.numbering import number_rows
from tiffin.operators.rows import (
    count_per_key,
    is_in,
    keep_first_per_key,
    literal_frame,
)
from tiffin.operators.skew import (
    find_hot_keys,
    join_children,
    salted_hash_join,
    salted_join,
    add_min_per_key,
)
from tiffin.operators.variance import rank_factors
from tiffin.sources.scratch import Scratch


def test_labels_ignore_case_and_accents_but_not_whitespace(spark):
    labels = [
        ["Crêpe", "CREPE", "cre\u0302pe"],
        ["Phở", "PHO"],
        ["İzmir", "izmir"],
        ["ΟΔΌΣ", "οδοσ", "οδός"],
        ["a b"],
        ["a  b"],
        ["a\u00a0b"],
        ["a b "],
        ["कल"],
        ["कुल"],
    ]
    spellings = [spelling for label in labels for spelling in label]
    keys = dict(
        collect_rows(
            literal_frame(spark, zip(spellings), "s string").select("s", label_key("s"))
        )
    )
    assert all(len({keys[spelling] for spelling in label}) == 1 for label in labels)
    assert len(set(keys.values())) == len(labels)
    assert keys == {spelling: normalize_label(spelling) for spelling in spellings}


@pytest.mark.parametrize(
    "numerator, denominator, expected",
    [
        ("604", "201", 3.0),
        ("30.01", "2", 15.01),
        ("-30.01", "2", -15.01),
        ("1004999999999999999", "1000000000000000000", 1.0),
        ("1", "0", None),
    ],
)
def test_ratios_are_rounded_once(spark, numerator, denominator, expected):
    assert (
        spark.range(1).selectExpr(rounded_ratio(numerator, denominator)).first()[0]
        == expected
    )


def test_combined_partial_aggregates_match_direct_aggregation(spark):
    df = spark.range(1000).selectExpr(
        "id % 3 AS g", "id % 17 AS part", "nullif(id % 7, 0) AS x"
    )
    metrics = MetricSet(n=row_count(), sum=sum_of("x"), mean=mean("x"))
    combined = metrics.combine(metrics.partial(df, "g", "part"), "g")
    assert_same_rows(combined, metrics.summarize(df, "g"))


def test_is_in_handles_special_characters(spark):
    values = ["it's", "back\\slash", "${x}", "é", ""]
    df = literal_frame(spark, zip([*values, "other"]), "s string")
    assert_same_rows(df.filter(is_in("s", values)), list(zip(values)))


def test_is_small_requires_known_small_size_for_all_sources(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert is_small(small_df)
    assert not any(
        map(
            is_small,
            [
                large_df.filter("id = 1"),
                unknown_size_df,
                unknown_size_df.join(small_df, "id", "left"),
            ],
        )
    )


@pytest.fixture
def skewed(spark):
    fact_df = spark.range(3000).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, 7, nullif(id, 1)) AS k"
    )
    return fact_df, spark.range(0, 4000, 7).selectExpr("id AS k", "id * 2 AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    fact_df, dim_df = skewed
    assert find_hot_keys(fact_df, "k") == [7]
    assert_same_rows(
        salted_join(fact_df, dim_df, "k", how, spread_by="row_id"),
        fact_df.join(dim_df, "k", how),
    )


def test_join_children_matches_left_join(skewed, as_if_large):
    child_df, parent_df = skewed
    joined = join_children(parent_df, child_df, "k", spread_by="row_id", hot=[7, 14])
    assert_same_rows(joined, parent_df.join(child_df, "k", "left"))


@pytest.mark.parametrize("hot", [[], [7, 8, -1]])
def test_min_per_key_is_added_to_every_row(skewed, hot):
    df = skewed[0].dropna()
    min_by_key = {key: row_id for row_id, key in sorted(collect_rows(df), reverse=True)}
    expected = [(row_id, key, min_by_key[key]) for row_id, key in collect_rows(df)]
    assert_same_rows(add_min_per_key(df, "k", "row_id", "least", hot), expected)


def test_keep_first_per_key_preserves_nulls(spark):
    values = [("x", "a", 2), (None, "a", 1), ("y", None, 3), ("z", None, 4)]
    df = literal_frame(spark, values, "v string, k string, t int")
    assert_same_rows(
        keep_first_per_key(df.repartition(3), ["k"], "t"),
        [(None, "a", 1), ("y", None, 3)],
    )
    assert_same_rows(
        keep_first_per_key(df.drop("v"), ["k"], "t"), [("a", 1), (None, 3)]
    )


def test_keys_are_counted_per_dataframe(skewed):
    fact_df, dim_df = skewed
    fact_counts, dim_counts = (Counter(row.k for row in df.collect()) for df in skewed)
    expected = [
        (key, fact_counts[key], dim_counts[key]) for key in fact_counts | dim_counts
    ]
    assert_same_rows(count_per_key({"many": fact_df, "one": dim_df}, "k"), expected)


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(2_000_000).selectExpr("xxhash64(id) AS row_id", "7L AS k")
    joined = salted_join(
        fact_df, spark.range(10).toDF("k"), "k", spread_by="row_id", hot=[7]
    )
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("row_id")
    )
    assert max(row.n for row in partition_stats.collect()) < 1_000_000


@pytest.mark.parametrize("at_most", [None, 5000])
def test_rows_are_numbered_without_gaps(spark, at_most):
    df = spark.range(5000).selectExpr("IF(id % 2 = 0, id, xxhash64(id)) AS position")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(
            df, ["position"], "n", Scratch(spark), after=40, at_most=at_most
        )
        assert [n for _, n in sorted(collect_rows(numbered))] == list(range(41, 5041))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("hot", [[], ["a", "c"]])
def test_gaps_between_events(spark, hot):
    rng = random.Random(1)
    start = datetime(2023, 3, 10)
    times = {
        key: sorted(start + timedelta(hours=rng.randrange(100)) for _ in range(size))
        for key, size in {"a": 120, "b": 5, "c": 1, "d": 1}.items()
    }
    rows = [(key, str(time)) for key in times for time in times[key]]
    gaps = compute_event_gaps(
        literal_frame(spark, rows, "k string, t timestamp_ntz"), "k", "t", hot
    ).collect()

    actual = Counter((row.k, row.gap) for row in gaps for _ in range(row.n))
    expected_gaps = [
        (k, (b - a) // timedelta(microseconds=1))
        for k in times
        for a, b in pairwise(times[k])
    ]
    assert actual == Counter(expected_gaps + [(key, None) for key in times])
    assert sorted(row.k for row in gaps if row.is_repeated) == ["a", "b"]


def test_medians_are_exact(spark):
    rng = random.Random(2)
    rows = [
        (group, rng.randrange(-5, 2 ** rng.choice([3, 22, 45])), rng.randint(1, 3))
        for group in range(40)
        for _ in range(group + 1)
    ]
    expected = [
        (
            group,
            float(
                statistics.median(v for g, v, n in rows if g == group for _ in range(n))
            ),
        )
        for group in range(40)
    ]
    histogram = literal_frame(spark, rows, "g int, v bigint, n bigint")
    assert (
        sorted(collect_rows(compute_exact_medians(histogram, "g", "v", "n")))
        == expected
    )


def test_rank_factors_with_full_zero_and_undefined_explained_variance(spark):
    rows = [
        (1, "a", "x", "p", None),
        (1, "A", "y", "q", None),
        (3, "b", "x", None, None),
        (3, "b", "y", None, None),
    ]
    df = literal_frame(
        spark,
        rows,
        "y int, everything string, nothing string, flat string, unknown string",
    )
    assert_same_rows(
        rank_factors(df, "y", df.columns[1:]),
        [
            ("everything", 4, 2, 2.0, 1.0, 1),
            ("nothing", 4, 2, 0.0, 0.0, 2),
            ("flat", 2, 2, 0.0, None, 3),
            ("unknown", 0, 0, None, None, 3),
        ],
    )


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def action(number):
        completed.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, action, range(20))
    assert len(completed) == 19


def test_salted_hash_join_distributes_skewed_digest_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = session.range(120_000).selectExpr(
        "id", "binary(string(IF(id % 3 = 0, 0, id))) AS digest"
    )
    lookup_df = session.range(120_000).selectExpr(
        "binary(string(id)) AS digest", "id AS first_id"
    )
    joined = salted_hash_join(fact_df, lookup_df, "digest", spread_by="id")
    correct_count_expr = expr("count_if(first_id = IF(id % 3 = 0, 0, id))")
    by_partition = joined.withColumn("task", spark_partition_id()).groupBy("task")
    _, sizes, n_correct = zip(
        *by_partition.agg(count("*"), correct_count_expr).collect()
    )
    assert sum(sizes) == sum(n_correct) == 120_000 and max(sizes) < 24_000
