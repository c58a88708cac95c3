"""Tests for parsing raw strings into typed columns. All malformed values here are synthetic."""

import random

from repeatbuyer import Settings
from repeatbuyer.analytics.staging import coercion_audit, normalise
from repeatbuyer.sources.schemas import RAW_LINES_SCHEMA
from tests import brute_force
from tests.builders import parse_ts, make_df


def parse_values(spark, source_col, target_col, raw_values, settings=Settings()):
    raw_df = make_df(
        spark, [{source_col: value} for value in raw_values], RAW_LINES_SCHEMA
    )
    return dict(
        zip(
            raw_values,
            (row[target_col] for row in normalise(raw_df, settings).collect()),
        )
    )


def test_quantities_truncate_toward_zero_without_precision_loss(spark):
    expected = {
        " 6\t": 6,
        "+6.0": 6,
        "-6.9": -6,
        ".5": 0,
        "5.": 5,
        "2e1": 20,
        "125E-1": 12,
        "9007199254740993.7": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e999999999999": None,
        "0.000000000000000000000001e25": 10,
    }
    assert parse_values(spark, "quantity", "quantity", expected) == expected


def test_malformed_or_non_finite_numbers_parse_to_null(spark):
    raw_values = [
        "1,200",
        "6d",
        "6f",
        "0x10",
        "inf",
        "Infinity",
        "1e999",
        ".",
        "1e",
        "-",
    ]
    raw_values += ["\N{NO-BREAK SPACE}6", "\N{ARABIC-INDIC DIGIT SIX}"]
    for source_col, target_col in (
        ("quantity", "quantity"),
        ("unitprice", "unit_price"),
    ):
        assert parse_values(spark, source_col, target_col, raw_values) == dict.fromkeys(
            raw_values
        )


def test_only_valid_timestamps_in_default_format_are_parsed(spark):
    invalid_timestamps = [
        "2011-02-29 10:00:00",
        "2011-03-07 24:00:00",
        "2011-03-07 09:05:60",
        "2011-3-7 9:05:00",
        "2011-03-07T09:05:00",
        "2011-03-07 09:05:00\n",
        "2011-03-07",
    ]
    dst_gap_timestamp = "2011-03-13 02:30:00"
    expected = dict.fromkeys(invalid_timestamps) | {
        dst_gap_timestamp: parse_ts(dst_gap_timestamp)
    }
    assert parse_values(spark, "invoicedate", "invoice_date", expected) == expected


def test_fallback_date_formats_are_tried_in_order(spark):
    expected = {
        "2011-03-07 09:05:00": parse_ts("2011-03-07 09:05"),
        "3/13/2011 2:30": parse_ts("2011-03-13 02:30"),
        "07.03.2011": parse_ts("2011-03-07"),
        "2/30/2011 8:26": None,
        "soon": None,
    }
    settings = Settings(date_formats=("M/d/yyyy H:mm", "dd.MM.yyyy"))
    assert (
        parse_values(spark, "invoicedate", "invoice_date", expected, settings)
        == expected
    )


def test_customer_ids_are_trimmed_after_null_markers_are_replaced(spark):
    expected = {
        "\xa0 1 2\t\u3000": "1 2",
        "  ": "",
        " NA": "NA",
        "NA": None,
        "9.0": "9.0",
    }
    assert parse_values(spark, "customerid", "customer_id", expected) == expected


def test_extra_columns_pass_through(spark):
    raw_df = make_df(spark, [{"till": "NA"}], f"{RAW_LINES_SCHEMA}, till string")
    assert normalise(raw_df).first().till == "NA"


def test_audit_counts_any_fractional_quantity_as_altered(spark):
    quantities = ["6", "6.000", "6.0000000000000000001", "65e-1", "6.5e1", "six", "NA"]
    audit_df = coercion_audit(
        make_df(spark, [{"quantity": value} for value in quantities], RAW_LINES_SCHEMA)
    )
    assert audit_df.filter("column_name = 'quantity'").first()[1:] == (7, 1, 1, 2, 3)


def test_parsing_fuzzed_numeric_strings_matches_python_reference(spark):
    rng = random.Random(5)
    raw_values = [
        "".join(rng.choices("0011599..e+- ", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    raw_records = [
        ("1", "P", "thing", value, None, value, value, value) for value in raw_values
    ]
    staged_rows = normalise(make_df(spark, raw_records, RAW_LINES_SCHEMA)).collect()
    assert staged_rows == [brute_force.parse_record(record) for record in raw_records]
