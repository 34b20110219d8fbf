"""End-to-end CLI tests, from argument parsing to output tables."""

from datetime import UTC, date, datetime

import pytest

from starloom.cli import main
from starloom.plans import gold
from starloom.schemas import SALES, SALES_DELIVERIES
from tests.shop import SHOP_TABLES
from tests.support import to_multiset, write_data_dir, write_feeds


def test_refresh_with_verification(warehouse, tmp_path):
    source_dir = write_feeds(tmp_path / "feeds", SHOP_TABLES)
    main(
        [
            "refresh",
            source_dir,
            warehouse.location,
            "--prefix",
            warehouse.prefix,
            "--materialize",
            "--verify",
        ]
    )
    assert warehouse.read("gold", gold.FACT_SALES).count() == 3


def test_lists_and_runs_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "monthly_sales_trend" in capsys.readouterr().out
    main(
        [
            "query",
            "monthly_sales_trend",
            write_data_dir(tmp_path, **SHOP_TABLES),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    trend_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(trend_df.select("order_month", "revenue")) == to_multiset(
        [(date(2021, 5, 1), 20)]
    )


def test_loads_each_layer_then_applies_deliveries(warehouse, tmp_path):
    target_args = [warehouse.location, "--prefix", warehouse.prefix]
    restated_row = (
        "SO1",
        "P-1",
        10,
        20250601,
        0,
        0,
        30,
        3,
        10,
        datetime(2025, 6, 1, tzinfo=UTC),
    )
    data_dir = write_data_dir(
        tmp_path / "deliveries", **{SALES_DELIVERIES: [restated_row]}
    )
    main(
        [
            "bronze",
            write_feeds(tmp_path / "feeds", SHOP_TABLES),
            *target_args,
            "--single-line",
        ]
    )
    main(["silver", *target_args, "--run-date", "2025-06-01", "--strict"])
    main(["gold", *target_args])
    main(["deliver", data_dir, *target_args])
    main(["gold", *target_args, "--materialize"])
    main(["stream", data_dir, *target_args, "--compact"])

    columns = "order_number", "customer_key", "sales_amount"
    assert to_multiset(
        warehouse.read("gold", gold.FACT_SALES).select(*columns)
    ) == to_multiset([("SO1", 1, 30), ("SO2", None, 7)])
    assert to_multiset(
        warehouse.read("gold", "sales_journal").select(*columns)
    ) == to_multiset([("SO1", 1, 30)])

    new_prefix_args = [warehouse.location, "--prefix", f"{warehouse.prefix}_later"]
    main(
        [
            "report",
            "revenue_by_category_year",
            *new_prefix_args,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    report_df = warehouse.spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(report_df) == to_multiset(
        [("Shelter", 2025, 1, 1, 30, 3, 1), (None, None, 1, 1, 7, 1, 0)]
    )


def test_validation_fails_on_malformed_file(warehouse, tmp_path):
    source_dir = write_feeds(
        tmp_path / "feeds", SHOP_TABLES | {SALES: [("too", "short")]}
    )
    with pytest.raises(SystemExit, match="Rejected files: 1"):
        main(["validate", source_dir, warehouse.location, "--prefix", warehouse.prefix])
    validation_df = warehouse.read("bronze", "file_verdicts")
    assert (
        validation_df.count() == 6
        and validation_df.filter("bad_width = 1").first().feed == SALES
    )
