"""Generate small synthetic versions of all tables, populated with edge-case values."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.loans.ingest import CSV_HEADER, CSV_SCHEMA
from loanloom.sources.schemas import PASSENGERS, TABLES

PRIMARY_KEYS = {
    "loans": "loan_id",
    "titles": "show_id",
    "permits": "permit_id",
    "fares": "ride_id",
}
BASE_TIMESTAMP = datetime.datetime(2020, 1, 1)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    " a\t",
    "n/a",
    'say "hi", \\ ${x}',
    "two\r\nlines",
    "é",
    "ｚ",
    "😀",
]
VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "double": [math.nan, math.inf, -math.inf, 0.0, -999999.0, 4e7],
    "float": [1.0, 6.5, 6.6, 9.9, math.nan, math.inf],
    "int": [-1, 0, 1, 2, 9, 10, 2018],
    "bigint": [-1, 0, 1, 4, 5, 6, 9, 10, 30, 35, 36],
    "boolean": [True, False],
    "timestamp_ntz": [
        BASE_TIMESTAMP + datetime.timedelta(hours=9 * step) for step in range(8)
    ],
}
VALUES_BY_COLUMN = {
    "emp_title": [*EDGE_CASE_STRINGS, "Not Specified"],
    "emp_length": [
        "< 1 year",
        "1 year",
        "10+ years",
        "unknown",
        "",
        "99999999999 years",
    ],
    "home_ownership": [
        "RENT",
        "OWN",
        "Own",
        "own 2",
        "ANY",
        "OTHER",
        "",
        "a.`b'",
        "${x}",
    ],
    "verification_status": ["Verified", "Not Verified", "Not-Verified"],
    "loan_status": [
        "Current",
        " Current\xa0",
        "Default",
        "Default ",
        "default",
        "Charged Off",
        "",
    ],
    "state": ["CA", "CA", "ca", "NY", "N.Y.", " CA", "", "CA\n", "ｚ", "😀"],
    "addr_state": ["CA", "ca", "NY"],
    "term": [" 36 months", "36 months", " 60 months", "open", "0 months", "036"],
    "issue_date": [
        *[
            "07 March 2015",
            "7 march 2015",
            "01 MAY 2018",
            "29 February 2016",
            "3 June 2019",
        ]
        * 2,
        *[
            "31 February 2016",
            " 7 March 2015",
            "7 Mar 2015",
            "7 March 15",
            "7 March 2015\n",
        ],
    ],
    "loan_type": ["Individual", "INDIVIDUAL", "Joint App", "joint app", "JOINT"],
    "purpose": ["debt"] * 90 + ["Debt", "card"] * 20 + EDGE_CASE_STRINGS,
    "title_type": ["Movie", "Movie", "movie", "TV Show"],
    "country": ["A", "A, B", "B,A,A", ",", "", "C\xa0, a", *"DEFGHIJKL"],
    "date_added": [
        "March 7, 2015",
        "\xa0march 07, 2015 ",
        "February 30, 2015",
        "Mar 7, 2015",
        "",
    ],
    "director": ["Orsolan Vethmark", "orsolan vethmark", "Orsolan Vethmark ", "é"],
    "permit_type_definition": [
        "demolitions",
        "Demolitions",
        "signs",
        "signs",
        "",
        " signs",
    ],
    "origin": ["SEA", "PDX", "Pdx", "P.DX", " PDX"],
}
CSV_FIELDS_BY_TYPE = {
    "string": [
        "a",
        " A ",
        "",
        '""',
        '"NA"',
        "None",
        "none",
        '"x,""y""\r\nz"',
        "\\",
        "é",
    ],
    "double": ["1", "-2.50", '"300.25"', "", "nan", "4000", "52000.5", "7"],
    "bigint": ["1", "-2", '"30"', "007", "12", "999999999999999999"],
    "boolean": ["True", "false", '"TRUE"', "NULL"],
}
MALFORMED_CSV_FIELDS = [
    "11.5%",
    "1e3",
    " 1",
    "1.",
    "+1",
    "1" * 19,
    '"open',
    'in"side',
    '"a"b',
    "x,y",
    "n/a",
]


def write_table(
    folder: Path, name: str, rows: list[dict], file_name: str | None = None
) -> str:
    """Write rows to Parquet with the named table's schema. Missing columns are null."""
    path = folder / (file_name or f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), path)
    return str(path)


def generate_edge_case_rows(
    name: str, n_rows: int = 240, null_share: float = 0.08, seed: int = 0
) -> list[dict]:
    """Generate rows constrained only by the table's primary key and column nullability."""
    rng = random.Random(f"{name} {seed}")
    if name.endswith("_csv"):
        return _generate_csv_records(rng, name, n_rows, null_share)

    def generate_value(field):
        if field.nullable and rng.random() < null_share:
            return None
        dtype = field.dataType.simpleString()
        if dtype == "double" and rng.random() < 0.85:
            unit = {"int_rate": 1 / 256, "rating": 1 / 8}.get(field.name, 1250.125)
            return rng.randrange(20, 80) * unit
        return rng.choice(VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE[dtype])

    rows = [
        {field.name: generate_value(field) for field in TABLES[name]}
        for _ in range(n_rows)
    ]
    if name == "loan_feed":
        timestamps = VALUES_BY_TYPE["timestamp_ntz"]
        for row_id, row in enumerate(rows):
            row.update(
                delivery_id=row_id, loan_id=rng.randrange(n_rows - 40, n_rows + 90)
            )
            row.update(
                changed_at=rng.choice(timestamps), received_at=rng.choice(timestamps)
            )
            if row["state"] == "NY":
                row["state"] = rng.choice(["NY", "pr", "GU", "AA"])
    rows += [dict(row) for row in rows[:4] * 5]
    rng.shuffle(rows)
    if name in PRIMARY_KEYS:
        for row_id, row in zip(rng.sample(range(len(rows)), len(rows)), rows):
            row[PRIMARY_KEYS[name]] = row_id
    return rows


def _generate_csv_records(
    rng: random.Random, name: str, n_rows: int, null_share: float
) -> list[dict]:
    schema = CSV_SCHEMA if name == "loan_csv" else PASSENGERS
    headers = [column.replace("_", " ").title() for column in schema.names]
    records = {0: ",".join(CSV_HEADER if name == "loan_csv" else headers)}
    for line_no in range(1, n_rows + 1):
        fields = [
            "" if rng.random() < null_share else rng.choice(CSV_FIELDS_BY_TYPE[dtype])
            for dtype in (field.dataType.simpleString() for field in schema)
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_CSV_FIELDS)
        output_fields = fields[: rng.choice([None] * 20 + [0, -1])]
        records[line_no] = ",".join(output_fields) + rng.choice(["", "\r"])
    return [
        {
            "record_id": 7 * i,
            "file_name": f"f{i % 3}.csv",
            "line_no": i,
            "record_text": text,
        }
        for i, text in records.items()
        if n_rows
    ]


def write_tables(folder: Path, **generator_options) -> str:
    """Write all tables, forwarding the options to ``generate_edge_case_rows``."""
    for name in TABLES:
        write_table(folder, name, generate_edge_case_rows(name, **generator_options))
    return str(folder)
