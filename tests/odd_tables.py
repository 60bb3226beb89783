"""Small input tables covering the edge cases allowed by their key constraints.

All rows, including the deliberately malformed CSV lines, are synthetic test data.
"""

import csv
import io
import math
import random
from datetime import date, timedelta

from tests.support import INPUT_TABLES, make_row
from tillhouse import tables

TEXTS = [
    *(
        None,
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        "na",
        "nan",
        "NULL",
        " ",
        " padded ",
        "007",
    ),
    *(
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "tab\t",
        "#hash",
    ),
    *("Caf\u00e9", "Cafe\u0301", "\U0001f6d2", "\uff5e", "long " * 400, "lone\rreturn"),
]
DATE_TEXTS = [
    *(
        "2024-02-29",
        "2/29/2024",
        "02-29-24",
        "1/2/2021",
        "01/02/2021",
        "12-31-99",
        "2023-10-01",
    ),
    *(
        "2023-02-29",
        "2/30/2024",
        "13/1/2022",
        "31/12/2022",
        "0000-00-00",
        "0000-01-01",
        "1/1/0000",
    ),
    *(
        "2024-1-5",
        "1-5-24",
        "1/5/24",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "45210",
    ),
    *("\u0661/\u0661/2024", "pending", "", "NA", None),
]
NUMBER_TEXTS = [
    *(
        "41",
        "41.0",
        "-0.5",
        "007",
        "0.99999999999999999999",
        "2147483647.9",
        "-2147483648.9",
    ),
    *(
        "2147483648",
        "-2147483649",
        "9" * 18,
        "9" * 19,
        "9" * 400,
        "$19.99",
        "3 pcs",
        " 1",
        "1e3",
    ),
    *("+1", ".5", "5.", "1,5", "Infinity", "\u0663", "", "NA", "NaN"),
]
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
_INTEGER_CAST_EDGE_CASES = [
    *_NON_FINITE_VALUES,
    *(1.5, 1.9, -0.9, 41.7, 2.0**31 - 0.5, 2.0**31, -(2.0**31) - 0.5, -(2.0**31) - 1),
    *(2.0**63, -(2.0**63), 1e300),
]
_CATEGORICAL_VALUES = {
    "city": ["Elmtown", "elmtown", "Oakville", "Ashby"],
    "country": ["USA", "USA", "usa", "USA ", "Japan"],
    "income": ["Low", "Medium", "Medium", "High"],
    "customer_segment": ["Regular", "Regular", "Premium", "New", "Trade", "regular"],
    "payment_method": ["Cash", "Card", "card"],
    "product_category": ["Kitchen", "Garden", "Books"],
    "product_brand": [f"Brand {number}" for number in range(14)],
    "product_type": [f"Type {number}" for number in range(14)],
    "txn_month": ["January", "March", "march"],
    "order_month": ["January", "March", "march"],
}
_ID_RANGES = {
    "transaction_id": 300,
    "order_id": 600,
    "customer_id": 90,
    "product_id": 60,
}
_ROW_COUNTS = {tables.GOLD_CUSTOMERS: 80, tables.GOLD_PRODUCTS: 50}


def to_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_record_line(**overrides):
    """Return a complete raw record as a CSV line, with the given field overrides."""
    record = make_row(tables.RAW_TRANSACTIONS, **overrides)
    return to_csv_line(record[name] for name in tables.RAW_COLUMNS)


def make_landing_rows(lines, file_name="export.csv"):
    """Return landing table rows for one file: a header followed by the given lines."""
    file_lines = [",".join(tables.RAW_COLUMNS), *lines]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(file_lines, start=1)
    ]


def build(seed=0):
    rng = random.Random(seed)
    rows_by_table = {table: _generate_rows(table, rng) for table in INPUT_TABLES[1:]}
    return rows_by_table | {tables.LANDING_LINES: _generate_landing_lines()}


def _generate_landing_lines():
    valid = make_record_line()
    single_line_texts = [
        text for text in TEXTS if text is not None and "\n" not in text
    ]
    structure_cases = [
        "",
        " ",
        valid[:40],
        valid + ",",
        valid + ',"',
        "," * 29,
        valid,
        valid,
        '"' * 5001,
    ]
    quote_cases = [
        'a"b',
        '"a"b',
        '"a" ',
        ' "a"',
        '"a',
        '""',
        '"NA"',
        '"a""',
        '"' + '""' * 5000 + '"',
    ]
    numeric_cases = [
        make_record_line(**{name: text})
        for name in ("ratings", "amount")
        for text in NUMBER_TEXTS
    ]
    return [
        *make_landing_rows(
            [make_record_line(address=text) for text in single_line_texts], "texts.csv"
        ),
        *make_landing_rows(
            structure_cases + [valid.replace("Elmtown", text) for text in quote_cases],
            "shapes.csv",
        ),
        *make_landing_rows(numeric_cases, "numbers.csv"),
        *make_landing_rows([], "header_only.csv"),
    ]


def _generate_rows(table, rng):
    row_count = _ROW_COUNTS.get(table, 400)
    rows = [
        {
            name: _generate_value(name, sql_type, rng)
            for name, sql_type in table.columns.items()
        }
        for _ in range(row_count)
    ]
    key = next(iter(table.columns))
    if key == "transaction_id":
        rows += [dict(row) for row in rng.choices(rows, k=40)]
        rows += [make_row(table) for _ in range(row_count // 2)]
    else:
        for row, value in zip(
            rows, rng.sample(range(_ID_RANGES.get(key, 2 * row_count)), row_count)
        ):
            row[key] = value
    if table is tables.BRONZE_TRANSACTIONS:
        rows = [row | {"product_id": row["product_id"] or 0} for row in rows]
    rng.shuffle(rows)
    return rows


def _generate_value(name, sql_type, rng):
    if name == "txn_date" and sql_type == "string":
        return rng.choice(DATE_TEXTS if rng.random() < 0.3 else DATE_TEXTS[:7])
    if rng.random() < 0.06:
        return rng.choice(_edge_case_values(name, sql_type))
    if sql_type == "string":
        return rng.choice(_CATEGORICAL_VALUES.get(name, [f"{name} A", f"{name} B"]))
    if sql_type == "date":
        return date(2023, 1, 1) + timedelta(days=rng.randrange(0, 1000, 8))
    if name in _ID_RANGES:
        return 1 if rng.random() < 1 / 3 else rng.randrange(_ID_RANGES[name])
    if name.endswith("_year"):
        return rng.choice([2023, 2024, 2024, 2025])
    if sql_type == "double" and name not in tables.INTEGER_COLUMNS:
        return rng.uniform(-20, 200)
    return rng.randint(-2, 40)


def _edge_case_values(name, sql_type):
    if sql_type == "string":
        return TEXTS
    if sql_type == "double":
        return (
            _INTEGER_CAST_EDGE_CASES
            if name in tables.INTEGER_COLUMNS
            else _NON_FINITE_VALUES
        )
    return (
        [None, date(2024, 2, 29), date(1969, 12, 31)] if sql_type == "date" else [None]
    )
