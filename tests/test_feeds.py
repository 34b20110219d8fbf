"""Test that CSV feed readers preserve text exactly and fail on malformed records, regardless of file size."""

import csv
from itertools import product

import pytest
from pyspark.sql import functions as F

from starloom.landing.inspection import validate_feeds, file_verdicts
from starloom.plans.cleansing import cleanse_products
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_LINES,
    LOCATIONS,
    PRODUCTS,
)
from starloom.session import setting
from starloom.sources import lines
from starloom.sources.feeds import (
    CsvFiles,
    read_feed,
    read_inferred_csv,
    read_typed_csv,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import to_multiset, make_df, write_feeds

TEXTS = [
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    "two\n\nlines",
    "cr\r\nlf",
    "\n",
    "#7",
    "back\\slash\\",
    "007",
    "😀",
    None,
]

parametrize_split_sizes = pytest.mark.parametrize(
    "split_bytes", ["128m", "500"], ids=["whole", "split"]
)


@parametrize_split_sizes
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_round_trip_preserves_text(spark, tmp_path, monkeypatch, split_bytes, line_end):
    rows = [(left, right) for left in TEXTS for right in TEXTS]
    with (tmp_path / "feed.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("cid", "cntry"), *rows, ("cid", "cntry"), ("", "")]
        )
    monkeypatch.setattr(lines, "LINES_PER_BLOCK", 7)
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        df = read_typed_csv(spark, str(tmp_path), BRONZE_SCHEMAS[LOCATIONS])
        assert to_multiset(df) == to_multiset([*rows, ("cid", "cntry"), (None, None)])


@pytest.mark.parametrize("text", ["lone\rreturn", "\r", '""', "\0", "next\x85line "])
def test_preserves_special_characters_in_single_line_records(spark, tmp_path, text):
    rows = [(text, text), ("cid", "cntry")]
    assert to_multiset(
        read_feed(spark, write_feeds(tmp_path, {LOCATIONS: rows}), LOCATIONS)
    ) == to_multiset(rows)


def test_preserves_all_short_quote_and_comma_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",a', repeat=length)
    ]
    rows = list(product([*texts, None], texts))
    assert to_multiset(
        read_feed(spark, write_feeds(tmp_path, {LOCATIONS: rows}), LOCATIONS)
    ) == to_multiset(rows)


def test_parsing_uses_whole_stage_codegen(spark, tmp_path, capsys):
    df = read_feed(
        spark,
        write_feeds(tmp_path, {DEMOGRAPHICS: [('C"1', "2000-01-01", "F")]}),
        DEMOGRAPHICS,
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        df.explain()
    generate_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "Generate" in line
    ]
    assert generate_nodes and all(
        "*(" in node.partition("Generate")[0] for node in generate_nodes
    )


# These records are intentionally malformed.
@pytest.mark.parametrize("first_gender", ["F", '"F\n"'], ids=["plain", "spanning"])
@pytest.mark.parametrize(
    "record",
    ["C1,2023-02-29,M", "C1,soon,M", "C1,", "C1,,M,extra", '"C1"x,,M', 'C1,,"open'],
)
def test_read_fails_on_malformed_record(spark, tmp_path, record, first_gender):
    (tmp_path / "feed.csv").write_text(
        f"cid,bdate,gen\nC0,2000-01-01,{first_gender}\n{record}\nC2,,F\n"
    )
    with pytest.raises(Exception, match="Malformed record"):
        read_typed_csv(spark, str(tmp_path), BRONZE_SCHEMAS[DEMOGRAPHICS]).select(
            "cid"
        ).count()


@parametrize_split_sizes
def test_reader_and_landing_validation_report_same_errors(spark, tmp_path, split_bytes):
    # All files except the first are intentionally malformed.
    header = ",".join(BRONZE_SCHEMAS[CUSTOMERS].names)
    valid_records = ["1,C1,,,,,"] * 60
    malformed = ['2,the "big" one,,,,,', '3,"C3" ,,,,,', "١٢,C4,,,,,", "   "]
    files = [
        [header, *valid_records],
        *([header, *valid_records, record] for record in malformed),
        ["", header, *valid_records],
    ]
    for index, file_lines in enumerate([*files, [header, '5,"two', 'lines",,,,,']]):
        (tmp_path / f"{index}.csv").write_text("\n".join(file_lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        errors = (
            CsvFiles(spark, str(tmp_path))
            .records(BRONZE_SCHEMAS[CUSTOMERS])
            .dropna(subset="fault")
            .collect()
        )
    actual = sorted((row.file_path[-5], row.line_no, row.fault) for row in errors)
    expected = [
        (62, "bad_quoting"),
        (62, "bad_quoting"),
        (62, "bad_value"),
        (62, "bad_width"),
        (2, "bad_value"),
    ]
    assert [row[1:] for row in actual] == expected

    landing_rows = [
        (CUSTOMERS, str(n), *line, 0)
        for n, file_lines in enumerate(files)
        for line in enumerate(file_lines, start=1)
    ]
    results = file_verdicts(make_df(spark, FEED_LINES, landing_rows)).collect()
    assert sorted(
        (row.file_path, f) for row in results for f in lines.FAULTS if row[f]
    ) == [row[::2] for row in actual]


@pytest.mark.parametrize("single_line", [False, True])
def test_validation_rejects_multiline_records_only_in_single_line_mode(
    spark, tmp_path, single_line
):
    source_dir = write_feeds(tmp_path, {DEMOGRAPHICS: [("C1", None, "F\n")]})
    rejected_df = (
        validate_feeds(spark, source_dir, single_line=single_line)
        .filter("NOT accepted")
        .select("feed")
    )
    assert to_multiset(rejected_df) == to_multiset([(DEMOGRAPHICS,)] * single_line)


@pytest.mark.parametrize("infer", [False, True])
def test_large_file_is_still_split_when_read_with_multiline_file(
    spark, tmp_path, infer
):
    (tmp_path / "large.csv").write_text(
        "cid,cntry\n" + "".join(f"C{number},DE\n" for number in range(1000))
    )
    (tmp_path / "spanning.csv").write_text('cid,cntry\nC,"a\nb"\n')
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        path = str(tmp_path)
        df = (
            read_inferred_csv(spark, path)
            if infer
            else read_typed_csv(spark, path, BRONZE_SCHEMAS[LOCATIONS])
        )
        rows_per_partition = to_multiset(df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 1001 and max(rows_per_partition.values()) < 200


def test_schema_inference_detects_column_names_and_widened_types(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "id,a.b,day,line,fault,none\n1,2.5,2024-02-29,x,Yes,\n,3,,,no,\n"
    )
    dtypes = ["bigint", "double", "date", "string", "boolean", "string"]
    assert read_inferred_csv(spark, str(tmp_path)).dtypes == list(
        zip("id a.b day line fault none".split(), dtypes)
    )


def test_schema_inference_preserves_raw_cost_strings(spark, tmp_path):
    costs = ["12", "007", "12.5"]
    source_dir = write_feeds(
        tmp_path,
        {PRODUCTS: [(1, "K", "Tent", cost, "M", "2024-01-01", None) for cost in costs]},
    )
    bronze_df = read_feed(spark, source_dir, PRODUCTS, infer=True)
    assert bronze_df.schema == BRONZE_SCHEMAS[PRODUCTS] and to_multiset(
        bronze_df.select("prd_cost")
    ) == to_multiset(zip(costs))
    assert to_multiset(cleanse_products(bronze_df).select("prd_cost")) == to_multiset(
        zip([12, 7, None])
    )


def test_schema_inference_preserves_edge_case_rows_in_every_feed(spark, tmp_path):
    tables = generate_edge_case_tables()
    source_dir = write_feeds(tmp_path, tables)
    for feed in BRONZE_SCHEMAS:
        expected = to_multiset(
            tuple(None if value == "" else value for value in row)
            for row in tables[feed]
        )
        assert to_multiset(read_feed(spark, source_dir, feed, infer=True)) == expected


def test_schema_inference_rejects_column_type_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="bdate holds bigint"):
        read_feed(
            spark,
            write_feeds(tmp_path, {DEMOGRAPHICS: [("C1", 19990101, "F")]}),
            DEMOGRAPHICS,
            infer=True,
        )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    for name, count in (("long", 900), ("short", 3), ("empty", 0)):
        (tmp_path / name).write_text(
            "\n".join(f"{number},x" for number in range(1, count + 1))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        records = (
            CsvFiles(spark, str(tmp_path)).records(BRONZE_SCHEMAS[LOCATIONS]).collect()
        )
    assert len(records) == 901 and all(row.cid == str(row.line_no) for row in records)
    assert read_typed_csv(
        spark, str(tmp_path / "empty"), BRONZE_SCHEMAS[LOCATIONS]
    ).isEmpty()
