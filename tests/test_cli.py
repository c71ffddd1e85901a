"""End-to-end CLI tests, from CSV ingestion to query results."""

import pytest

from tests.samples import make_feed_row
from tiffin.cli import main
from tiffin.schema import DELIVERIES, FEED_COLUMNS
from tiffin.sources.warehouse import open_tables, create_shallow_clone


def test_loads_csv_and_runs_queries(spark, tmp_path, capsys):
    rows = [
        FEED_COLUMNS,
        make_feed_row(1, "A")[2:],
        make_feed_row(2, "B", order_value="20.01")[2:],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/orders.csv").write_text("\n".join(map(",".join, rows)))
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "saved")

    main(["create", warehouse_path])
    main(["load-csv", warehouse_path, str(tmp_path / "in")])
    capsys.readouterr()
    main(["report", warehouse_path, "sp_restaurant_report", "1"])
    assert "|15.01" in capsys.readouterr().out
    main(["ask", warehouse_path, "What is the revenue by city?"])
    assert "The answer is city Alder, total_revenue 30.01." in capsys.readouterr().out
    main(
        [
            "--save",
            output_path,
            "sql",
            warehouse_path,
            "SELECT n_orders FROM vw_city_metrics",
        ]
    )
    assert spark.read.parquet(output_path).first().n_orders == 2


def test_dry_run_does_not_modify_warehouse(spark, awkward, tmp_path, capsys):
    warehouse_path = create_shallow_clone(spark, awkward, str(tmp_path))
    main(
        [
            "change",
            warehouse_path,
            f"{awkward}/key_changes.parquet",
            "delete-parents",
            "--dry-run",
        ]
    )
    assert "deleted" in capsys.readouterr().out
    assert open_tables(spark, warehouse_path).version == 1


def test_queries_and_feed_checks_run_by_name(spark, awkward, capsys):
    main(["query", awkward, "audit_foreign_keys"])
    assert "NOBODY" in capsys.readouterr().out
    main(["check-feed", awkward, f"{awkward}/order_feed.parquet", "corrections"])
    assert "customer_id,restaurant_id" in capsys.readouterr().out


def test_reads_streaming_output(spark, awkward, tmp_path, capsys):
    landing_path = str(tmp_path / "landing")
    output_path = str(tmp_path / "output")
    open_tables(spark, awkward)[DELIVERIES].write.parquet(landing_path)
    main(["stream-alerts", awkward, landing_path, output_path])
    main(["read", output_path, "late_alerts"])
    assert "|O5" in capsys.readouterr().out
