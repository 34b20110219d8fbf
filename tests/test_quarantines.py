"""Tests that valid and quarantined rows together account for all input rows."""

import pytest

from starloom.crosscheck import build_standalone_sql
from starloom.incremental.quarantine import quarantine_keyless
from starloom.landing.loading import load_landed_feed
from starloom.plans.extracts import Extracts
from starloom.quality.values import quarantine_unconvertible_rows
from starloom.schemas import (
    CATEGORIES,
    FEED_LINES,
    LOCATIONS,
    PRODUCT_DELIVERIES,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
)
from tests.support import to_multiset, connect_duckdb, make_df


@pytest.mark.parametrize("feed", [SALES, LOCATIONS, PRODUCTS])
def test_every_landed_record_is_loaded_or_quarantined(spark, warehouse, odd_dir, feed):
    lines_df = Extracts(spark, odd_dir).raw(FEED_LINES)
    valid_df = load_landed_feed(warehouse, lines_df, feed).read()
    quarantined_df = warehouse.read("bronze", f"{feed}_landed_quarantine")
    statement = build_standalone_sql(
        f"SELECT sum(record_count) FROM validate_feed_files WHERE feed = '{feed}'"
    )
    record_count = (
        valid_df.count()
        + quarantined_df.select("file_path", "record_line_no", "record_line_id")
        .distinct()
        .count()
    )
    assert [(record_count,)] == connect_duckdb(odd_dir).sql(statement).fetchall()
    assert (
        to_multiset([])
        < to_multiset(quarantined_df.select("file_path", "line_no", "raw_text"))
        < to_multiset(lines_df.drop("feed", "line_id"))
    )


def test_unclosed_quote_quarantines_only_rest_of_same_file(spark, warehouse):
    # The first file is intentionally malformed.
    files = {
        "broken": ["cid,cntry", "C1,US", 'C2,"open', "C3,DE"],
        "sound": ["cid,cntry", 'C4,"a', "", 'b"'],
    }
    rows = [
        (LOCATIONS, path, *line, 0)
        for path, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    valid_df = load_landed_feed(
        warehouse, make_df(spark, FEED_LINES, rows), LOCATIONS
    ).read()
    assert to_multiset(valid_df) == to_multiset(
        [("broken", 2, "C1", "US"), ("sound", 2, "C4", "a\n\nb")]
    )
    assert to_multiset(
        warehouse.read("bronze", f"{LOCATIONS}_landed_quarantine")
    ) == to_multiset(
        [
            ("broken", 3, 0, 3, 0, 'C2,"open', "bad_quoting"),
            ("broken", 3, 0, 4, 0, "C3,DE", "bad_quoting"),
        ]
    )


def test_duplicate_line_numbers_are_kept_and_ordered_by_line_id(spark, warehouse):
    lines = [
        (2, 'd"', 4),
        (2, 'C1,"a', 1),
        (2, 'C2,"c', 3),
        (2, 'B"', 2),
        (1, "cid,cntry", 5),
        (1, "cid,cntry", 6),
    ]
    loaded_table = load_landed_feed(
        warehouse,
        make_df(spark, FEED_LINES, [(LOCATIONS, "f", *line) for line in lines]),
        LOCATIONS,
    )
    assert to_multiset(loaded_table.read()) == to_multiset(
        [("f", 2, "C1", "a\nB"), ("f", 2, "C2", "c\nd")]
    )


def test_split_and_replayed_delivery_quarantines_each_null_key_row_once(
    spark, warehouse
):
    first_batch = [(None, "a", 7), (None, "a", 7), (1, "keyed", 7)]
    second_batch = [(None, "b", 7), (None, None, 7)]
    for rows in (first_batch, second_batch, first_batch + second_batch):
        quarantine_keyless(
            warehouse,
            "delta",
            make_df(spark, "id int, note string, delivered_ts long", rows),
            "id",
        )
    assert to_multiset(
        warehouse.read("bronze", "delta_quarantine").select("note")
    ) == to_multiset(zip(["a", "a", "b", None]))


def test_every_row_is_passed_or_quarantined_unchanged(spark, warehouse, odd_dir):
    read_raw = Extracts(spark, odd_dir).raw
    quarantine_unconvertible_rows(warehouse, read_raw)
    for table in (PRODUCTS, PRODUCT_DELIVERIES, SALES, SALES_DELIVERIES, CATEGORIES):
        valid_df, quarantined_df = (
            warehouse.read("bronze", f"{table}_{suffix}")
            for suffix in ("passed", "unconvertible")
        )
        assert to_multiset(valid_df) + to_multiset(
            quarantined_df.filter("size(reasons) > 0").drop("reasons")
        ) == to_multiset(read_raw(table))
