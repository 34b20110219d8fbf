"""Small input tables with nulls, ties, duplicates and invalid values. All names and malformed text are synthetic."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from random import Random

from starloom import schemas

_DAYS = [
    date(2020, 2, 29),
    date(2021, 1, 1),
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2025, 5, 31),
    None,
]
_INT_DAYS = [
    *(
        20220101,
        20230228,
        20230630,
        20230701,
        20230705,
        20240229,
        20240301,
        20240630,
        20241130,
        20250102,
        20250510,
    ),
    *(20230229, 19000229, 20001301, 20240400, 20240431, 20000229, 19000101, 20991231),
    *(0, -20240101, 1234, 202401011, None),
]
_CUSTOMER_NUMBERS = [f"C{number}" for number in range(24)]
_NAMES = [
    "Ada",
    "ADA",
    " Ada\t",
    "Adda",
    "Éda",
    "　Bo\xa0",
    "",
    " ",
    "Ｚoe",
    "😀",
    "Жан",
    "x" * 300,
    None,
]
_PRODUCTS = [f"P-{number}" for number in range(8)]

_COLUMN_VALUE_POOLS: dict[str, list[Sequence]] = {
    schemas.CUSTOMERS: [
        [*range(30), -1, 2**62, None],
        [*_CUSTOMER_NUMBERS, " C1", "c2", "", None],
        _NAMES,
        _NAMES,
        ["M", "S", " m ", "Married", "", None],
        ["M", "F", "\xa0f", "Male", "X", None, None],
        _DAYS,
    ],
    schemas.PRODUCTS: [
        [*range(25), None],
        [
            *(
                f"{kind}-{number}"
                for kind in ("AA-BB", "CC-DD")
                for number in _PRODUCTS
            ),
            "ZZ-ZZ-P-1",
            "AA",
            "",
            None,
        ],
        ["Tent", 'Pan, 12"', " tent ", "Boot\nXL", "", None],
        ["12", " 7\t", "007", "+3", "-3", "12.5", "tbd", "", "9" * 20, "١٢", None],
        ["M", "R ", "s", "T", "X", None],
        _DAYS,
        _DAYS,
    ],
    schemas.SALES: [
        [*(f"SO{number}" for number in range(40)), *["SO-HUGE"] * 20, "so1", "", None],
        [*_PRODUCTS, *_PRODUCTS, "p-1", " P-1", "", None],
        [*range(36), *[0] * 18, -1, None],
        _INT_DAYS,
        _INT_DAYS,
        _INT_DAYS,
        [20, 25, 0, -20, None],
        [1, 2, 2, 3, 0, -2, None],
        [10, 10, 11, 12, 1, 1000, 0, -10, None],
    ],
    schemas.DEMOGRAPHICS: [
        [
            *(f"NAS{number}" for number in _CUSTOMER_NUMBERS),
            "C3",
            "nasC4",
            "NASNASC5",
            " NASC6",
            "NAS",
            None,
        ],
        [
            date(1980, 2, 29),
            date(1980, 2, 29),
            date(1900, 1, 1),
            date(2025, 6, 1),
            date(2025, 6, 2),
            None,
        ],
        ["M", "F", " female ", "MALE", "U", "", None],
    ],
    schemas.LOCATIONS: [
        [
            *(number.replace("C", "C-") for number in _CUSTOMER_NUMBERS),
            "c_7",
            "-",
            None,
        ],
        [
            "US",
            " usa",
            "de",
            "Germany",
            "GERMANY",
            "  ",
            "n/a",
            "Korea, Republic of",
            'Chile\n\n"north"',
            None,
        ],
    ],
    schemas.CATEGORIES: [
        ["AA_BB", "CC_DD", "CC_DD", "AA", None],
        ["Shelter", "Kitchen", " Kitchen", None],
        ["Tents", None],
        ["Yes", " no ", "T", "maybe", "", None],
    ],
}
_NEW_ORDERS = [
    [20250101, 20250510],
    [20250520, None],
    [20250515, 20250530],
    [20],
    [2],
    [10],
]
_ROW_COUNTS = {
    schemas.SALES: 400,
    schemas.DEMOGRAPHICS: 30,
    schemas.LOCATIONS: 30,
    schemas.CATEGORIES: 6,
}
_BASE_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)
_DELIVERY_TIMES = [
    _BASE_TIMESTAMP + timedelta(hours=hours)
    for hours in (0, 0.5, 6, 48, 48.01, 96, 300)
]

_FIELD_VALUES_BY_TYPE = {
    "bigint": ["7", "7", "20240229", "+007", '"12"', "", '""', "-3"] * 8
    + [" 14", "1.5", "9" * 20, "x"],
    "date": ["2024-02-29", "2021-01-01", "", '"2020-05-05"'] * 3
    + ["2023-02-29", "2024-1-1"],
    "string": ["a", " b ", '"c,d"', '"e""f"', "", "Yes", "é"] * 3
    + ['g"h', '"open', '"i"j', '"k\n\nl"'],
}


def _rows(rng: Random, value_pools: Sequence[Sequence], count: int) -> list[tuple]:
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
    return [*rows, *rng.choices(rows, k=count // 8)]


def _generate_feed_lines(rng: Random) -> list[tuple]:
    lines = [
        ("other_feed", "other.csv", 1, "a,b"),
        ("other_feed", "other.csv", 2, "1,no"),
    ]
    for feed, schema in schemas.BRONZE_SCHEMAS.items():
        names = schema.names
        headers = [
            names,
            [f'"{name.upper()}"' for name in names],
            names[::-1],
            [*names[1:], "", "extra"],
            ['"open'],
        ]
        for file_index, header in enumerate(headers):
            records = [
                [
                    rng.choice(_FIELD_VALUES_BY_TYPE[c.dataType.simpleString()])
                    for c in schema
                ]
                for _ in range(9 * file_index)
            ]
            records += [[], names, ["short"]] if file_index % 2 else []
            text = "\n".join(",".join(fields) for fields in [header, *records])
            lines += [
                (feed, f"{feed}/{file_index}.csv", *line)
                for line in enumerate(text.split("\n"), start=1)
            ]
    # Duplicate some line numbers so that ordering depends on the line ID as a tiebreaker.
    lines += rng.sample(
        [line for line in lines if line[0] == schemas.LOCATIONS and line[2] > 1], 12
    )
    return [(*line, line_id) for line_id, line in enumerate(lines)]


def _generate_audit_log(rng: Random) -> list[tuple]:
    steps = [
        "PROCEDURE_START",
        "PROCEDURE_END",
        "UNKNOWN_STEP",
        *(f"load_silver_{table}" for table in ["", *"ababab"]),
    ]
    entries = []
    for i in range(300):
        row_count = rng.choice([100, 101, 49, 50, 200, 203, 0, -1, None])
        message = f"Successfully loaded {row_count} records in {rng.choice([0, 1, 2, 70_000, 10**12])} seconds"
        entries.append(
            (
                f"{rng.randrange(100)}-{i}",
                _BASE_TIMESTAMP
                + timedelta(
                    days=rng.randrange(-40, 5),
                    microseconds=rng.choice([0, -1, 999_999]),
                ),
                rng.choice(["nightly", "nightly", "manual"]),
                rng.choice(steps),
                rng.choice(["COMPLETED"] * 6 + ["FAILED", "RUNNING"]),
                row_count,
                rng.choice([message] * 4 + [message + "\n", None]),
                None,
                None,
            )
        )
    return entries


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        name: [
            *_rows(rng, value_pools, _ROW_COUNTS.get(name, 60)),
            (None,) * len(value_pools),
        ]
        for name, value_pools in _COLUMN_VALUE_POOLS.items()
    }
    tables[schemas.SALES] += _rows(
        rng,
        [
            ["NEW1", "NEW2", "NEW3"],
            *_COLUMN_VALUE_POOLS[schemas.SALES][1:3],
            *_NEW_ORDERS,
        ],
        12,
    )
    for name, base_table in schemas.DELIVERY_BASE_TABLES.items():
        tables[name] = _rows(
            rng, [*_COLUMN_VALUE_POOLS[base_table], _DELIVERY_TIMES], 80
        )
    tables |= {
        schemas.FEED_LINES: _generate_feed_lines(rng),
        schemas.AUDIT_LOG: _generate_audit_log(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
