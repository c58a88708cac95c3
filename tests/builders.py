"""Synthetic test data builders, from single invoice lines to a complete dirty retail dataset."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repeatbuyer.models.linear import Term
from repeatbuyer.sources.schemas import (
    INPUT_SCHEMAS,
    INVOICE_LINES_SCHEMA,
    SOURCE_COLUMNS,
)

SKEWED_CUSTOMER_ID = "7"
RARE_COUNTRIES = ["norland", "Norland ", "Sudia", "Ostia", ""]

# IDs that differ only in case, padding or Unicode normalization, or that sort differently in UTF-16.
EDGE_CASE_CUSTOMER_IDS = (
    "",
    " 9",
    "9",
    "10",
    "a",
    "A",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    ',"',
)

# Timestamps on the boundaries of months, campaign windows, the churn cutoff and DST transitions.
BOUNDARY_TIMESTAMPS = (
    "2010-11-15 08:00:00",
    "2011-01-31 23:59:59",
    "2011-02-01 00:00:00",
    "2011-03-13 02:30:00",
    "2011-06-10 23:59:59",
    "2011-09-02 00:00:00",
    "2011-09-09 23:59:59",
    "2011-09-10 00:00:00",
    "2011-10-31 00:00:00",
    "2011-10-31 00:00:01",
    "2011-11-01 00:00:00",
    "2011-11-06 01:30:00",
    "2011-12-09 12:50:00",
    "2011-12-31 00:00:00",
    "2012-03-02 10:00:00",
)


def parse_ts(text):
    return text and datetime.fromisoformat(text)


def make_line(
    customer="1",
    invoice="1",
    when="2011-06-01 10:00",
    quantity=1,
    price=1.0,
    **overrides,
):
    """Build an invoice line with valid defaults that the arguments can override."""
    return {
        "invoice_no": invoice,
        "stock_code": "P",
        "description": "thing",
        "quantity": quantity,
        "invoice_date": parse_ts(when),
        "unit_price": price,
        "customer_id": customer,
        "country": "Norland",
        "loaded_at": parse_ts("2011-12-01"),
    } | overrides


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema=INVOICE_LINES_SCHEMA):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def add_file(data_dir, table, rows):
    """Append a Parquet file to an input table in ``data_dir`` and return the table path."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[table]), part_path)
    return str(table_dir)


def make_csv_bytes(records, header=tuple(SOURCE_COLUMNS), **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue().encode("latin-1")


def generate_dirty_dataset(seed=1):
    """Generate all input tables with nulls, duplicates, ties and skew (one customer has a third of the lines)."""
    rng = random.Random(seed)
    customers = [*EDGE_CASE_CUSTOMER_IDS, *map(str, range(100, 160))]
    lines = _generate_dirty_lines(rng, customers)
    raw_records = [_generate_dirty_record(rng) for _ in range(300)]
    arms = ["treatment"] * 5 + ["control"] * 4 + ["Control ", None]
    return {
        "invoice_lines": lines,
        "raw_lines": raw_records,
        "source_files": _generate_dirty_files(raw_records),
        "invoice_revisions": _generate_dirty_revisions(rng, lines),
        "campaigns": _make_campaigns(),
        "campaign_assignments": [
            (
                rng.randint(1, 7),
                rng.choice([*customers, "never", None]),
                rng.choice(arms),
                None,
            )
            for _ in range(400)
        ],
        "saved_models": _make_saved_models(),
    }


def _generate_dirty_lines(rng, customers):
    lines = [
        make_line("undated", "1", None),
        make_line("newcomer", "2", "2011-12-09 09:00"),
    ]
    for _ in range(450):
        invoice_date = parse_ts("2010-12-01") + timedelta(hours=rng.randrange(374 * 24))
        invoice_date = (
            parse_ts(rng.choice(BOUNDARY_TIMESTAMPS))
            if rng.random() < 0.15
            else invoice_date
        )
        prefix = rng.choice([""] * 12 + ["C", "C", "C", "c", "A", " C"])
        invoice_header = {
            "customer": (
                SKEWED_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(customers)
            ),
            "invoice": f"{prefix}{rng.randrange(300)}",
            "when": str(invoice_date),
        }
        for _ in range(rng.randint(1, 5)):
            row = make_line(
                **invoice_header,
                quantity=rng.choice([-2, 0, 1, 1, 2, 3, 5, 12, 40])
                * (-1 if prefix == "C" else 1),
                price=rng.choice(
                    [-1.0, 0.0, 0.001, 0.1, 1.005, 2.55, 2.55, 4.35, 19.99, 250.0]
                ),
                stock_code=rng.choice(["P", "p", "Q", "R", ""]),
                country=rng.choice(["Norland"] * 6 + RARE_COUNTRIES),
            )
            row |= {name: None for name in row if rng.random() < 0.03}
            for delay in rng.choice(
                [[0]] * 8 + [[24], [25], [2500], [0, 0], [3, 3, 900]]
            ):
                lines.append(row | {"loaded_at": invoice_date + timedelta(hours=delay)})
    rng.shuffle(lines)
    return lines


def _generate_dirty_record(rng):
    numbers = [
        "6",
        "6",
        " 6 ",
        "+6.0",
        "6.5",
        "-3",
        ".5",
        "2e1",
        "1,200",
        "inf",
        "6d",
        "NaN",
        "",
    ]
    dates = [
        "2011-03-07 09:05:00",
        "2011-03-13 02:30:00",
        "2011-02-30 10:00:00",
        "3/7/2011",
        "NA",
    ]
    texts = [
        "plain",
        "a,b",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        " pad ",
        "caf\xe9",
    ]
    return (
        rng.choice(["1", "2", "C3", "null", None]),
        rng.choice(["P", "#N/A", "#1"]),
        rng.choice(texts),
        rng.choice(numbers),
        rng.choice(dates),
        rng.choice(numbers),
        rng.choice(["12", " 12\t", "\xa012", "  ", " NA", "12.0", ""]),
        rng.choice(["Norland", "None", *texts]),
    )


def _generate_dirty_files(raw_records):
    columns = list(SOURCE_COLUMNS)
    contents = [
        make_csv_bytes(raw_records[:60]),
        make_csv_bytes(raw_records[:60]),
        make_csv_bytes(
            raw_records[60:120], lineterminator="\n", quoting=csv.QUOTE_ALL
        ).rstrip(b"\n"),
        make_csv_bytes([record[::-1] for record in raw_records[120:180]], columns[::-1])
        + b"short,record",
        make_csv_bytes(
            [("x", *record, "y") for record in raw_records[180:240]],
            ["Before", *columns, "After"],
        ),
        make_csv_bytes(
            [
                (*record, "surplus") if i % 3 else ()
                for i, record in enumerate(raw_records[240:])
            ]
        ),
        make_csv_bytes([record[:6] for record in raw_records[:5]], columns[:6]),
        make_csv_bytes(raw_records[:5], [*columns[:7], "country"]),
        make_csv_bytes([]),
        b"",
        b"",
    ]
    return [
        (i, "sales.csv", parse_ts("2011-12-01"), content)
        for i, content in enumerate(contents, 1)
    ]


def _generate_dirty_revisions(rng, lines):
    revisions = []
    for revision_id in range(60):
        new_lines = [
            rng.choice([*rng.sample(lines, 8), None]) for _ in range(rng.randint(0, 4))
        ]
        revision = (
            revision_id,
            rng.choice([None, "unknown", *map(str, range(20))]),
            parse_ts("2011-12-01") + timedelta(days=rng.randrange(3)),
            rng.choice(["replace"] * 6 + ["void", "void", "VOID", None]),
            rng.choice(lines)["invoice_date"],
            rng.choice(["brand new", rng.choice(lines)["customer_id"]]),
            "Sudia",
            None if rng.random() < 0.1 else new_lines,
        )
        revisions += [revision] * rng.choice([1, 1, 1, 3])
    rng.shuffle(revisions)
    return revisions


def _make_campaigns():
    windows = {
        "holiday": ("2011-09-02", "2011-10-31", "2011-11-01", "2011-12-31"),
        "touching": ("2011-01-01", "2011-02-01", "2011-02-01", "2011-04-30"),
        "overlapping": ("2011-05-01", "2011-09-30", "2011-08-01", "2011-11-15"),
        "reversed": ("2011-04-30", "2011-02-01", "2011-05-01", "2011-06-30"),
        "draft": ("2011-11-01", "2011-11-30", None, None),
        "launched draft": (None, None, "2011-07-01", "2011-07-31"),
    }
    return [
        (campaign_id, name, *(day and date.fromisoformat(day) for day in days))
        for campaign_id, (name, days) in enumerate(windows.items(), 1)
    ]


def _make_saved_models():
    def make_terms(*rows):
        return [row and Term(*row)._asdict() for row in rows]

    invalid_terms = [None, ("recency_days", 0.0, 1.0, 9.0), ("m_score", None, 1.0, 9.0)]
    latest_terms = [
        ("customer_age_days", 250.0, 80.0, 1.5),
        ("frequency", 3.0, 0.0, -0.125),
        *invalid_terms,
    ]
    return [
        (1, parse_ts("2011-01-01"), 0.0, []),
        (2, parse_ts("2011-06-01"), 2.0, make_terms(("f_score", 0.0, 1.0, -1.0))),
        (3, parse_ts("2011-06-01"), 0.25, make_terms(*latest_terms)),
        (4, parse_ts("2011-02-01"), 0.0, make_terms(("monetary", 900.0, 1.0, -50.0))),
    ]
