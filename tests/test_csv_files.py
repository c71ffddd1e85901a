"""Tests for reading raw CSV files from a folder. The malformed lines are synthetic."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError

from tests.compare import assert_same_rows, collect_rows
from tiffin.plans.loading import load_csv_folder
from tiffin.schema import ITEMS, ORDERS
from tiffin.sources.csv_files import (
    MALFORMED_LINES,
    read_multi_line_csv,
    scan_csv_folder,
)
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import open_tables


def read_records(spark, folder, *columns):
    numbered_df = scan_csv_folder(spark, str(folder), Scratch(spark)).numbered_records
    return sorted(collect_rows(numbered_df.select("file_name", "record_no", *columns)))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a+b c.csv").write_bytes(
        b"\xef\xbb\xbforder_id,age\r\nA,1\r\n\r\nB,\r\n"
    )
    (tmp_path / "z.csv.gz").write_bytes(
        gzip.compress(b'age,Order_Id,order_id\n2,x," C"\n3')
    )
    assert read_records(spark, tmp_path, "order_id", "age") == [
        ("a+b c.csv", 1, "A", "1"),
        ("a+b c.csv", 2, "B", None),
        ("z.csv.gz", 1, " C", "2"),
        ("z.csv.gz", 2, None, "3"),
    ]


def test_record_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"{number},x" if number % 10 == 3 else str(number) for number in range(3000)
    ]
    for name in ("b.csv", "a.csv"):
        (tmp_path / name).write_text("\n" * 2500 + "\n".join(["order_id", *lines]))
    valid_lines = [line for line in lines if "," not in line]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        scan = scan_csv_folder(spark, str(tmp_path), Scratch(spark))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    expected = [
        (name, number, line)
        for name in ("a.csv", "b.csv")
        for number, line in enumerate(valid_lines, 1)
    ]
    assert (
        sorted(
            collect_rows(
                scan.numbered_records.select("file_name", "record_no", "order_id")
            )
        )
        == expected
    )
    rows_in_source_order = collect_rows(
        scan.feed.orderBy("src_pos").select("file_name", "order_id")
    )
    assert rows_in_source_order == [(name, line) for name, _, line in expected]
    assert scan.malformed.count() == 600


def test_no_lines_are_lost_when_split_size_changes_during_scan(spark, tmp_path):
    class SplitResizingScratchFolder(Scratch):
        def keep(self, df):
            spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
            return super().keep(df)

    (tmp_path / "a.csv").write_text("\n".join(["order_id", *map(str, range(1000))]))
    try:
        scan = scan_csv_folder(spark, str(tmp_path), SplitResizingScratchFolder(spark))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.order_id for row in scan.feed.orderBy("src_pos").collect()] == list(
        map(str, range(1000))
    )


def test_load_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/day.csv").write_text(
        'order_id,customer_id,restaurant_id,order_time\nA,C,1,2024-01-01\nB,"C\nA,D,1,2024-01-02\nE,C\n'
    )
    report = load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "wh"))
    assert (
        report.n_in,
        report.n_missing_key,
        report.n_duplicate,
        report.n_after[ORDERS],
    ) == (3, 1, 1, 1)
    assert report.n_malformed == 1
    quarantined_df = TableStore(spark, str(tmp_path / "wh/quarantine")).snapshot()[
        MALFORMED_LINES
    ]
    assert_same_rows(
        quarantined_df.select("file_name", "line_text"), [("day.csv", 'B,"C')]
    )


def test_quarantine_accumulates_malformed_lines_across_scans(spark, tmp_path):
    for name in ("monday.csv", "tuesday.csv"):
        (tmp_path / name).write_text("order_id\nA,B\n")
        scan_csv_folder(
            spark, str(tmp_path / name), Scratch(spark)
        ).set_malformed_aside(str(tmp_path / "aside"))
    quarantined_df = TableStore(spark, str(tmp_path / "aside")).snapshot()[
        MALFORMED_LINES
    ]
    assert_same_rows(
        quarantined_df.select("scan_no", "file_name"),
        [(1, "monday.csv"), (2, "tuesday.csv")],
    )


def test_multi_line_mode_parses_quoted_line_breaks(spark, tmp_path):
    header = "order_time,order_id,customer_id,restaurant_id,food_item\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(f'{header}2024-01-01,A,C,1,"12"" two\nlines"\n')
    (tmp_path / "in/b.csv").write_text(
        header + "2024-01-01,A,C,1,later\n" * 9 + '2024-01-01,"B\n",C,1,NA\n'
    )
    load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "wh"), multi_line=True)
    items_df = open_tables(spark, str(tmp_path / "wh"))[ITEMS]
    assert_same_rows(items_df, [(1, "A", '12" two\nlines'), (2, "B", "unknown")])


@pytest.mark.parametrize(
    "other", ["age,order_id\n1,B\n", "order_id,age\nB,1,surplus\n"]
)
def test_multi_line_mode_rejects_mismatched_header_or_extra_fields(
    spark, tmp_path, other
):
    (tmp_path / "a.csv").write_text("order_id,age\nA,1\n")
    (tmp_path / "b.csv").write_text(other)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_multi_line_csv(spark, str(tmp_path), Scratch(spark))


@pytest.mark.parametrize("name", ["", "absent"])
def test_load_without_input_files_fails_before_writing(spark, tmp_path, name):
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError):
        load_csv_folder(spark, str(tmp_path / name), str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists()
