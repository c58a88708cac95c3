"""Tests for tracing unparseable fields to source records. All malformed values are synthetic."""

from repeatbuyer.analytics.quarantine import find_unparseable_fields
from repeatbuyer.queries.loading import quarantine_unreadable_fields
from repeatbuyer.sources.invoice_files import read_invoice_folder
from tests.builders import add_file, parse_ts, make_csv_bytes
from tests.compare import assert_same_rows


def make_raw_record(
    invoice_no="1", quantity="6", when="2011-03-07 09:05:00", price="2.5"
):
    return invoice_no, "P", "two\nlines", quantity, when, price, "12", "Norland"


def test_quarantine_lists_every_unparseable_field_per_file(spark, tmp_path):
    records = [
        make_raw_record(quantity="NA", when="", price=" 6 "),
        (),
        make_raw_record("2", quantity="1,200", when="12/1/2010 8:26"),
        make_raw_record("null", quantity=" x "),
        ("short", "record"),
    ]
    contents = [
        make_csv_bytes(records),
        make_csv_bytes(records),
        make_csv_bytes(records, ["Quantity"]),
        b"",
    ]
    files = [
        (n, "sales.csv", parse_ts("2011-12-01"), data)
        for n, data in enumerate(contents, 1)
    ]
    add_file(tmp_path, "source_files", files)
    unparseable_fields = [
        (2, "quantity", "1,200", "2", 0.5),
        (2, "invoice_date", "12/1/2010 8:26", "2", 0.25),
        (3, "quantity", " x ", None, 0.5),
    ]
    expected = [(file_id, *field) for file_id in (1, 2) for field in unparseable_fields]
    assert_same_rows(quarantine_unreadable_fields(spark, str(tmp_path)), expected)


def test_record_numbers_are_continuous_across_file_splits(spark, tmp_path):
    invalid_positions = (1, 37, 38, 100)
    records = [
        make_raw_record(str(n), price="inf" if n in invalid_positions else "1")
        for n in range(1, 101)
    ]
    (tmp_path / "large.csv").write_bytes(make_csv_bytes(records))
    located_df = read_invoice_folder(spark, str(tmp_path), piece_bytes=300).located
    expected = [
        ("large.csv", n, "unit_price", "inf", str(n), 0.04) for n in invalid_positions
    ]
    assert_same_rows(find_unparseable_fields(located_df), expected)
