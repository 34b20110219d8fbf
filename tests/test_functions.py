"""Unit tests for the cleansing rules. Results must be identical with ANSI mode enabled and disabled."""

import calendar
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.functions import codes, csv, dates, keys, money, text
from starloom.session import setting
from tests.support import make_df

TEXT_RULE_CASES = {
    "strip": (
        text.strip,
        {
            "  Ada ": "Ada",
            "Ada\t": "Ada",
            "　A da\xa0\n": "A da",
            " ": "",
            "​Ada": "​Ada",
            None: None,
        },
    ),
    "marital status": (
        codes.MARITAL_STATUS.decode,
        {" m ": "Married", "s": "Single", "Married": "n/a", "": "n/a", None: "n/a"},
    ),
    "CRM gender": (
        codes.CRM_GENDER.decode,
        {"M": "Male", " f": "Female", "Male": "n/a", None: "n/a"},
    ),
    "product line": (
        codes.PRODUCT_LINE.decode,
        {
            "m": "Mountain",
            "T": "Touring",
            "R ": "Roads",
            "S": "Other Sales",
            "X": "n/a",
            None: "n/a",
        },
    ),
    "ERP gender": (
        codes.ERP_GENDER.decode,
        {
            "F": "Female",
            " female ": "Female",
            "m": "Male",
            "MALE": "Male",
            "U": "n/a",
            "": "n/a",
            None: "n/a",
        },
    ),
    "country": (
        codes.COUNTRY.decode,
        {
            "usa": "United States",
            "de": "Germany",
            "  ": "n/a",
            " france ": "france",
            "GERMANY": "GERMANY",
            None: "n/a",
        },
    ),
    "category id": (keys.category_id, {"AB-CD-P-01": "AB_CD", "AB": "AB", None: None}),
    "product number": (
        keys.product_number,
        {"AB-CD-P-01": "P-01", "AB": "", "😀B-CD-P": "P", None: None},
    ),
    "cost": (
        money.default_cost,
        {
            "12": 12,
            "-3": -3,
            " +007\t": 7,
            None: 0,
            "12.5": None,
            "": None,
            "1,200": None,
            str(2**63): None,
        },
    ),
    "id prefix": (
        keys.strip_id_prefix,
        {"NASC1": "C1", "NASNASC1": "NASC1", "nasC1": "nasC1", "NAS": "", None: None},
    ),
    "id separators": (keys.strip_id_separators, {"C-0-1": "C01", None: None}),
    "loose number": (
        keys.loose_number,
        {" nas-NAS_c1 ": "C1", "CNAS1": "CNAS1", "é": "", None: None},
    ),
    "flag": (
        text.coerce_flag,
        {"Yes": True, " no\t": False, "T": True, "0": False, "maybe": None, None: None},
    ),
    "ISO date": (
        dates.parse_iso_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "2024-02-29 ": None,
        },
    ),
    "record": (
        csv.split_record,
        {
            "a,, b": ["a", "", " b"],
            '"a,""b""",""': ['a,"b"', ""],
            '"a\nb",': ["a\nb", ""],
            'a"b': None,
            '"a" ,b': None,
        },
    ),
}

# Maps raw (sales, quantity, price) to the expected repaired (sales, price).
SALES_REPAIR_CASES = {
    (20, 2, 10): (20, 10.0),
    (None, 2, 10): (20, 10.0),
    (-20, 2, 10): (20, 10.0),
    (25, 2, 10): (20, 10.0),
    (25, 2, -10): (20, 12.5),
    (25, 2, None): (25, 12.5),
    (20, 2, 0): (0, 10.0),
    (None, 2, -10): (20, None),
    (-20, 2, None): (None, -10.0),
    (20, 0, None): (20, None),
    (20, 0, 10): (0, 10.0),
    (20, None, 10): (20, 10.0),
    (None, 2, None): (None, None),
}


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.mark.parametrize("name", TEXT_RULE_CASES)
def test_text_rule(spark, name):
    rule, expected = TEXT_RULE_CASES[name]
    df = make_df(spark, "raw string", [(raw,) for raw in expected])
    assert dict(df.select("raw", rule(F.col("raw"))).collect()) == expected


def test_parse_int_date_accepts_only_valid_calendar_dates(spark):
    expected = dict.fromkeys(
        [None, 0, 1234, -1234567, -20240101, 9991231, 202401011, 2**63 - 1, -(2**63)]
    )
    for year in (1900, 2000, 2023, 2024, 9999):
        for month in (*range(14), 99):
            for day in range(33):
                is_valid = (
                    1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
                )
                expected[year * 10_000 + month * 100 + day] = (
                    date(year, month, day) if is_valid else None
                )
    df = make_df(spark, "raw bigint", [(raw,) for raw in expected]).repartition(2)
    assert (
        dict(df.select("raw", dates.parse_int_date(F.col("raw"))).collect()) == expected
    )


def test_nullifies_only_future_birthdates(spark):
    run_date = date(2025, 6, 1)
    past_date = date(1901, 1, 1)
    expected = {
        date(2025, 6, 2): None,
        run_date: run_date,
        past_date: past_date,
        None: None,
    }
    df = make_df(spark, "raw date", [(raw,) for raw in expected])
    assert (
        dict(
            df.select(
                "raw", dates.nullify_future_date(F.col("raw"), run_date)
            ).collect()
        )
        == expected
    )


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    expected = {date(2023, 2, 28): 22, date(2023, 3, 1): 23, date(2024, 2, 29): 24}
    age = dates.age_in_years(dates.date_literal(date(2000, 2, 29)), F.col("day"))
    assert (
        dict(
            make_df(spark, "day date", [(day,) for day in expected])
            .select("day", age)
            .collect()
        )
        == expected
    )


def test_gender_prefers_crm_and_falls_back_to_erp(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Male", "Male"),
        ("n/a", None, "n/a"),
    ]
    df = make_df(spark, "crm string, erp string, expected string", cases)
    assert df.filter(
        f"{codes.prefer_source_sql('crm', 'erp')} = expected"
    ).count() == len(cases)


def _apply_sales_repairs(spark, lines):
    raw_df = make_df(spark, "sales bigint, quantity bigint, price bigint", lines)
    columns = [F.col(name) for name in raw_df.columns]
    rows = raw_df.select(
        "*", money.repair_sales(*columns), money.repair_price(*columns)
    ).collect()
    return {row[:3]: row[3:] for row in rows}


def test_sales_and_price_repairs_use_raw_values(spark):
    assert _apply_sales_repairs(spark, SALES_REPAIR_CASES) == SALES_REPAIR_CASES


@pytest.mark.parametrize("price", [2**62, -(2**62)])
def test_sales_repair_raises_on_bigint_overflow(spark, price):
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        _apply_sales_repairs(spark, [(1, 2, price)])
