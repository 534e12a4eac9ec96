"""Small housing datasets for tests. All rows and malformed lines are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedlens.schema import FEATURES, SALE_COLUMNS, TABLE_TYPES

_VALUATION_TYPES = {
    "house_id": "bigint",
    "zipcode": "int",
    **{f"y{year}": "double" for year in range(2004, 2016)},
}
_ALL_TYPES = {**TABLE_TYPES, "house_valuations": _VALUATION_TYPES}
_SALE_YEARS = [2011, 2012, 2014, 2015]
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

HEADER = ",".join(SALE_COLUMNS)
VALID_LINE = "1,2,2015-03-04,5e5,3,2.25,1800,5000,1.5,0,0,3,7,1500,300,1970,0,10,31.5,-160.25,1700,4000"
FEED_START = datetime(2016, 1, 4, tzinfo=UTC)

# Synthetic CSV field values, both valid and malformed.
EDGE_CASE_FIELDS = [
    *("", '""', '"7"', '""7""', '"7', '7"', '"', " 7", "7 ", "+7", "-0", "007"),
    *("+", "7.", ".5", "."),
    *(
        "1e3",
        "1E+3",
        "1e",
        "1e999",
        "-1e999",
        "1e-999",
        "9" * 400,
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "00000000000000000000001",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        '"1,250"',
        "1;2",
        "N/A",
        "٣",
        "2½",
        "7\u2028",
    ),
    *(
        "2016-02-29",
        "2015-02-29",
        "2015-1-2",
        "0000-01-01",
        "2015-13-01",
        "2015-03-04T00:00",
        "\t",
    ),
]

# Synthetic remarks that exercise CSV writer edge cases.
EDGE_CASE_REMARKS = [
    *(
        None,
        "",
        "null",
        "NULL",
        " ",
        "  padded\t",
        ",",
        '"',
        '""',
        '"quoted"',
        "a,b",
        "\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "\n",
        "a\r\nb",
        "a\rb",
        "ends\r",
        "#note",
        "café 庭 🌳",
        "\\N",
        "x" * 40_000,
    ),
    ",".join(TABLE_TYPES["house_listings"]),
]


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table, filling missing columns with null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _ALL_TYPES[table].items()}
    )
    part_index = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{part_index:03d}.parquet")


def write_tables(data_dir: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write all five tables with ``parts`` files each. Omitted tables are written empty."""
    for table in _ALL_TYPES:
        for part in range(parts):
            add_file(data_dir, table, tables.get(table, [])[part::parts])
    return str(data_dir)


def make_sale(rng: random.Random, sale_id: int, gaps: float = 0.0) -> dict:
    """Generate a sale whose price depends on its size, grade, zipcode and renovation status.

    Zipcodes are skewed towards 10. Each field except ``sale_id`` is null with probability ``gaps``.
    """
    zipcode = 10 if rng.random() < 1 / 3 else rng.choice([0, 11, 12, 13, 14, 17, 23])
    sqft_living = rng.randrange(8, 32) * 100
    sqft_basement = rng.choice([0, 0, 200, 400])
    yr_built = rng.choice([1899, 1900, *range(1950, 1960), 1999, 2014, 2015, 2020])
    yr_renovated = rng.choice(
        [0, 0, 0, 0, yr_built - 1, yr_built, yr_built + 7, yr_built + 9]
    )
    grade = rng.randint(4, 11)
    log_price = 7 + 0.7 * math.log(sqft_living) + 0.09 * grade + 0.04 * zipcode
    log_price += 0.2 * (yr_renovated > yr_built)
    row = {
        "house_id": 7_000_000_000 + (1 if rng.random() < 0.1 else rng.randrange(200)),
        "sale_date": date(
            rng.choice(_SALE_YEARS), rng.randint(1, 12), rng.randint(1, 28)
        ),
        "price": round(math.exp(log_price + rng.gauss(0, 0.1)), -3)
        + rng.choice([0, 0, 0.25]),
        "bedrooms": rng.randint(2, 4),
        "bathrooms": rng.choice([0.0, 1.0, 1.75, 2.5]),
        "sqft_living": sqft_living,
        "sqft_lot": rng.randrange(1000, 20000),
        "floors": rng.choice([1.0, 1.5, 2.0]),
        "waterfront": int(rng.random() < 0.05),
        "view": rng.choice([0, 0, 0, 2, 4]),
        "condition": rng.randint(1, 5),
        "grade": grade,
        "sqft_above": sqft_living - sqft_basement,
        "sqft_basement": sqft_basement,
        "yr_built": yr_built,
        "yr_renovated": yr_renovated,
        "zipcode": zipcode,
        "lat": round(rng.gauss(0.01 * zipcode - 0.2, 0.02), 5),
        "long": round(rng.gauss(-160, 0.02), 5),
        "sqft_living15": sqft_living + rng.randrange(-500, 500),
        "sqft_lot15": rng.randrange(1000, 20000),
    }
    return {
        "sale_id": sale_id,
        **{k: None if rng.random() < gaps else v for k, v in row.items()},
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, skewed keys, constant groups and extreme values."""
    rng = random.Random(1)
    first_id = 30_000_000_000
    sales = [make_sale(rng, first_id + index, gaps=0.06) for index in range(600)]
    edge_cases = [
        *[{"zipcode": 50, "price": 123456.75}] * 40,
        *[{"zipcode": 51, "price": None, "yr_built": 2031}] * 3,
        *[{"zipcode": 10, "bedrooms": 3, "lat": 0.0, "long": 0.0}] * 8,
        *[{"zipcode": 53, "price": 0.0}] * 3,
        *({"zipcode": 54, "price": 1000.0 + offset} for offset in range(12)),
        *({"zipcode": 54, "price": 1000.0 + 10**power} for power in range(2, 8)),
        {"zipcode": 52},
        {"price": 999.0},
        {"price": -5.0},
        {"lat": math.nan, "long": math.nan},
        {"lat": 90.0, "long": 180.0, "price": 9e6},
        {"lat": -90.0, "long": -180.0, "price": 9e6},
        {"lat": 90.5},
        {"sqft_living": 0},
        {"sqft_living": -250, "bathrooms": -0.5},
        {"sqft_above": 2**31 - 1, "sqft_basement": 2**31 - 1, "price": None},
    ]
    sales += [
        make_sale(rng, first_id + 1000 + n) | overrides
        for n, overrides in enumerate(edge_cases)
    ]
    sales += (
        [sales[0]] * 60
        + sales[5:15]
        + [row | {"price": 777000.0} for row in sales[10:20]]
    )

    listings = []
    for index in range(120):
        house = make_sale(rng, 0, gaps=0.06)
        listings.append(
            {name: house[name] for name in ("house_id", *FEATURES)}
            | {
                "listing_id": index,
                "listed_on": date(2016, 3, 1) if index % 9 else None,
            }
            | {
                "asking_price": house["price"],
                "remarks": EDGE_CASE_REMARKS[index % len(EDGE_CASE_REMARKS)],
            }
        )
    for listing, overrides in zip(
        listings, [{"zipcode": 999}, *edge_cases[40:48], *edge_cases[-10:]]
    ):
        listing.update(
            {name: value for name, value in overrides.items() if name != "price"}
        )

    valuations = [
        {"house_id": 7_000_000_000 + index, "zipcode": rng.choice([None, 10, 11])}
        | {
            f"y{year}": rng.choice([None] * (index % 9) * 3 + [0.0, 1e5 + year])
            for year in range(2004, 2016)
        }
        for index in range(60)
    ]
    return {
        "house_sales": sales,
        "house_listings": listings,
        "house_valuations": valuations,
        "sale_feed": _make_edge_case_feed(rng, first_id),
        "house_csv_lines": _make_edge_case_lines(sales),
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Build tables from a single repeated sale, so every sale column is constant."""
    row = make_sale(random.Random(2), 30_000_000_000) | {"price": 250000.5, "lat": 0.1}
    return _make_tables([row] * 40, [HEADER, *[VALID_LINE] * 3])


def make_null_tables() -> dict[str, list[dict]]:
    """Build tables whose nullable fields are all null."""
    return _make_tables(
        [{"sale_id": sale_id} for sale_id in range(3)], [HEADER, "1" + "," * 21]
    )


def make_csv_line_rows(file_name: str, lines: list[str]) -> list[dict]:
    """Build the ``house_csv_lines`` rows for one file."""
    return [
        {
            "line_id": hash((file_name, n)),
            "file_name": file_name,
            "line_no": n,
            "line_text": text,
        }
        for n, text in enumerate(lines, start=1)
    ]


def csv_line(row: dict, quote: str = "") -> str:
    """Format a sale as a CSV line."""
    values = ("" if row.get(name) is None else row[name] for name in SALE_COLUMNS)
    return ",".join(f"{quote}{value}{quote}" for value in values)


def make_delivery(
    delivery_id: int, row: dict, revision: int = 1, **overrides: object
) -> dict:
    """Build a feed message for a sale."""
    timestamps = {"received_at": FEED_START, "recorded_at": FEED_START}
    message = {"delivery_id": delivery_id, "revision": revision, "voided": False}
    return message | timestamps | row | overrides


def _make_tables(sales: list[dict], lines: list[str]) -> dict[str, list[dict]]:
    return {
        "house_sales": sales,
        "house_listings": [{"listing_id": n, **row} for n, row in enumerate(sales)],
        "house_valuations": [{"house_id": 1}],
        "sale_feed": [make_delivery(n, row) for n, row in enumerate(sales)],
        "house_csv_lines": make_csv_line_rows("only.csv", lines),
    }


def _make_edge_case_feed(rng: random.Random, first_id: int) -> list[dict]:
    feed = []
    delays = [timedelta(hours=hours) for hours in (-2, 0, 1, 72, 500)]
    delays.append(timedelta(hours=72, microseconds=1))
    for delivery_id in rng.sample(range(10_000), 400):
        sale_id = first_id + (0 if rng.random() < 0.2 else rng.randrange(500, 700))
        recorded_at = FEED_START + timedelta(
            days=rng.randrange(30), microseconds=rng.choice([-1, 0])
        )
        voided = rng.random() < 0.15
        row = (
            {"sale_id": sale_id}
            if voided and rng.random() < 0.7
            else make_sale(rng, sale_id, 0.06)
        )
        timestamps = {
            "received_at": recorded_at + rng.choice(delays),
            "recorded_at": None if rng.random() < 0.05 else recorded_at,
        }
        feed.append(
            make_delivery(
                delivery_id,
                row,
                rng.choice([1, 1, 1, 2, 3]),
                voided=voided,
                **timestamps,
            )
        )
    return feed


def _make_edge_case_lines(sales: list[dict]) -> list[dict]:
    def replace_field(position: int, field: str) -> str:
        fields = VALID_LINE.split(",")
        return ",".join([*fields[:position], field, *fields[position + 1 :]])

    malformed_lines = ["", "   ", "\t", HEADER, VALID_LINE[:30], VALID_LINE + ","]
    malformed_lines += [VALID_LINE * 300, '"a",' * 9000]
    files = {
        "plain.csv": [HEADER, *map(csv_line, sales[:200]), VALID_LINE, VALID_LINE],
        "all quoted+é.csv": [HEADER, *(csv_line(row, '"') for row in sales[200:260])],
        "_office/50%=a:b.csv": [
            HEADER,
            *malformed_lines,
            VALID_LINE.replace(",", ";"),
            VALID_LINE,
            "",
        ],
        "header only.csv": [HEADER],
        "data for a header.csv": [VALID_LINE, VALID_LINE],
        "blank header.csv": ["", VALID_LINE],
    }
    for index, field in enumerate(EDGE_CASE_FIELDS):
        files[f"field{index}.csv"] = [
            HEADER,
            *(replace_field(p, field) for p in (0, 2, 3, 4, 21)),
        ]
    return [
        row for name, lines in files.items() for row in make_csv_line_rows(name, lines)
    ]
