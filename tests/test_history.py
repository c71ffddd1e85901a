"""Tests for customer city and loyalty membership history (SCD Type 2). All rows are synthetic."""

import random
from datetime import datetime
from itertools import groupby

from tests.compare import assert_same_rows
from tests.samples import make_feed_row, to_frame
from tiffin.operators.runs import number_runs, number_runs_range_partitioned
from tiffin.plans.history import CUSTOMER_HISTORY, write_customer_history
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore


def test_history_orders_by_event_time_then_source_position_and_skips_nulls(
    spark, tmp_path
):
    events = [
        ("E", 4, "alder", "Y"),
        ("A", 1, "Álder", "yes"),
        ("B", 2, " ALDER", "N/A"),
        ("B", 2, "Cedar", "no"),
        ("C", 3, None, "1"),
        ("F", 4, "Birch", "never"),
        ("G", 4, "Alder", None),
    ]
    rows = [
        make_feed_row(
            n,
            order_id,
            order_time=f"2024-01-0{day}",
            location=city,
            loyalty_program=loyalty_flag,
        )
        for n, (order_id, day, city, loyalty_flag) in enumerate(events)
    ]
    write_customer_history(to_frame(spark, "order_feed", rows), str(tmp_path))
    jan_1 = datetime(2024, 1, 1)
    jan_4 = datetime(2024, 1, 4)
    assert_same_rows(
        TableStore(spark, str(tmp_path)).snapshot()[CUSTOMER_HISTORY],
        [
            ("C1", "location", 1, "Álder", jan_1, jan_4, 3, 30.0),
            ("C1", "location", 2, "Birch", jan_4, jan_4, 1, 10.0),
            ("C1", "location", 3, "Alder", jan_4, None, 1, 10.0),
            ("C1", "loyalty_program", 1, "true", jan_1, jan_4, 3, 30.0),
            ("C1", "loyalty_program", 2, "false", jan_4, None, 1, 10.0),
        ],
    )


def test_run_numbering_is_consistent_across_range_partitions(spark):
    rng = random.Random(0)
    states = {
        "restless": rng.choices("ab", k=300),
        "settled": [*"a" * 400, *"b" * 200, "a"],
        "single": ["a"],
    }
    expected = [
        (key, position, state, run_number)
        for key, values in states.items()
        for run_number, (state, run) in enumerate(
            groupby(range(len(values)), values.__getitem__), start=1
        )
        for position in run
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, place int, state string"
    )
    assert_same_rows(number_runs(df, ["key"], ["place"], "state"), expected)
    with Scratch(spark) as scratch:
        assert_same_rows(
            number_runs_range_partitioned(df, ["key"], ["place"], "state", scratch),
            expected,
        )
