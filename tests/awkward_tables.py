"""Generate shuffled, multi-file copies of the source tables with data skew and edge-case values."""

from __future__ import annotations

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidyacre.sources.catalog import (
    CUSTOMERS,
    LOOKUPS,
    PLACE_LINES,
    PLACES,
    PROPERTIES,
    SALES,
)

FILES_PER_TABLE = 3

# Synthetic strings that a naive CSV writer or reader would fail to round-trip.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "NaN",
    " padded ",
    "007",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\",
    '\\"',
    "line\nbreak",
    "\n",
    "carriage\r\nreturn\r",
    "#not a comment",
    "tab\t",
    "é",
    "é",
    "～",
    "\U0001f3e0",
    "long " * 3000,
]

# Synthetic lines for the places CSV that are deliberately malformed or borderline.
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    ",,,",
    ",,,,",
    '"","","",""',
    "Name,Latitude,Longitude,Language",
    "name,latitude,longitude,language",
    '"NA","1.5"," -2 ","N/A"',
    '"Say ""hi"", then",+1,-0.0,English',
    '"""",1,2,French',
    '"unclosed,1,2,English',
    'stray"quote,1,2,English',
    '"closed" early,1,2,English',
    ' "padded quote",1,2,English',
    "exponent,1e3,2,English",
    "bare point,1.,.5,English",
    "spaces only,  ,2,English",
    "tab,\t1,2,English",
    "other digits,١,2,English",
    "line feed,1\n,2,English",
    "trailing feed,1,2,English\n",
    'backslash\\,1,2,"German\\"',
    '"' + 'long "" name, ' * 5000 + '",3,4,German',
]


def write_parquet_files(
    base_dir: Path, table_name: str, rows: pa.Table, files: int = 1
) -> None:
    """Append Parquet part files to a table's directory to simulate an incoming batch."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    first_part = len(list(table_dir.iterdir()))
    rows_per_file = math.ceil(rows.num_rows / files)
    for part in range(files):
        pq.write_table(
            rows.slice(part * rows_per_file, rows_per_file),
            table_dir / f"part-{first_part + part:03d}.parquet",
        )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = random.Random(5)
    for table in (PROPERTIES, SALES, CUSTOMERS, PLACES, PLACE_LINES, *LOOKUPS):
        original = pq.read_table(f"{source_dir}/{table.name}.parquet")
        rows = original.to_pylist()
        if table is SALES:
            _inject_parcel_skew(rows, rng)
        elif table is PROPERTIES:
            for row, text in zip(
                rng.sample(rows, len(EDGE_CASE_TEXTS)), EDGE_CASE_TEXTS
            ):
                row["propertyzoningdesc"] = text
        elif table is CUSTOMERS:
            for row, text in zip(rows, EDGE_CASE_TEXTS):
                row["gender"] = text
            rows[-1]["customer_id"], rows[-2]["customer_id"] = 2**63 - 1, -(2**63)
        elif table is PLACES:
            rows += [dict(rows[10]) for _ in range(len(rows) // 2)]
        elif table is PLACE_LINES:
            rows += [
                {"line_no": -line_no, "raw_line": line}
                for line_no, line in enumerate(EDGE_CASE_LINES, 1)
            ]
        if table in (PROPERTIES, SALES, CUSTOMERS, PLACES):
            _inject_missing_values(
                rows, [c for c in table.columns if c not in (table.key, "id")], rng
            )
        rng.shuffle(rows)
        files = 1 if table in LOOKUPS else FILES_PER_TABLE
        write_parquet_files(
            output_dir, table.name, pa.Table.from_pylist(rows, original.schema), files
        )


def _inject_parcel_skew(sales: list[dict], rng: random.Random) -> None:
    hot_parcel_id = min(sale["parcelid"] for sale in sales if sale["parcelid"])
    for i, sale in enumerate(rng.sample(sales, len(sales) // 3)):
        sale_date = date(2017, 12, 31) if i < 25 else date(2017, rng.randint(1, 12), 15)
        sale.update(parcelid=hot_parcel_id, transactiondate=sale_date)


def _inject_missing_values(
    rows: list[dict], columns: list[str], rng: random.Random
) -> None:
    for column in columns:
        for i, row in enumerate(rng.sample(rows, 6)):
            row[column] = math.nan if i % 2 and isinstance(row[column], float) else None
