"""Tests for ingesting CSV files and workbooks. All malformed files here are synthetic."""

import csv
import os
import random
from pathlib import Path
from zipfile import ZipFile

import pytest
from repeatbuyer.queries import loading, streams
from repeatbuyer.sources.deliveries import land_files
from repeatbuyer.sources.invoice_files import read_invoice_folder
from repeatbuyer.sources.schemas import SOURCE_COLUMNS, SOURCE_FILES_SCHEMA
from tests import brute_force
from tests.builders import parse_ts, make_csv_bytes, make_df
from tests.compare import assert_same_rows, run_sql

RAW_RECORD = ("1", "P", "thing", "2", "2011-03-07 09:05:00", "1.5", "12", "Norland")
STAGED_RECORD = (
    "1",
    "P",
    "thing",
    2,
    parse_ts("2011-03-07 09:05"),
    1.5,
    "12",
    "Norland",
)


@pytest.fixture(params=["tiny_data", "dirty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


def read_delivery_summary(data_dir):
    query = "SELECT file_id, file_bytes FROM source_files ORDER BY file_id"
    return dict(run_sql(data_dir, query).fetchall())


def write_workbook(path, rows, shared_strings=(), properties=""):
    """Write a workbook with the standard header followed by `rows`, each given as cell XML."""
    header = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in SOURCE_COLUMNS
    )
    rows_xml = "".join(f"<row>{cells}</row>" for cells in (header, *rows))
    strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    sheets = (
        '<sheets><sheet name="Sales" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>'
    )
    rels_xml = '<Relationship Id="a" Target="notes.xml"/><Relationship Id="b" Target="sheets/sales.xml"/>'
    parts = {
        "workbook.xml": f'<workbook xmlns="main" xmlns:r="links">{properties}{sheets}</workbook>',
        "_rels/workbook.xml.rels": f'<Relationships xmlns="package">{rels_xml}</Relationships>',
        "sharedStrings.xml": f'<sst xmlns="main">{strings_xml}</sst>',
        "sheets/sales.xml": f'<worksheet xmlns="main"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    with ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)


def test_batch_load_matches_python_reference(spark, data_dir):
    parsed_files = map(brute_force.read_file, read_delivery_summary(data_dir).values())
    expected = [record for _, records in parsed_files for record in records]
    assert_same_rows(loading.load_transactions(spark, data_dir), expected)


def test_streaming_load_includes_source_file_id(spark, data_dir):
    expected = [
        (file_id, *record)
        for file_id, content in read_delivery_summary(data_dir).items()
        for record in brute_force.read_file(content)[1]
    ]
    assert_same_rows(streams.stream_load_files(spark, data_dir), expected)


def test_audit_reports_every_source_file(spark, data_dir):
    expected, first_id_by_content = [], {}
    for file_id, content in read_delivery_summary(data_dir).items():
        missing_columns, records = (
            brute_force.read_file(content) if content else ([], [])
        )
        status = (
            "missing_columns" if missing_columns else "accepted" if content else "empty"
        )
        clean_count = sum(brute_force.is_clean(r[0], r[3], r[5], r[6]) for r in records)
        audit_fields = (len(records), clean_count, first_id_by_content.get(content))
        expected.append(
            (file_id, status, ",".join(missing_columns) or None, *audit_fields)
        )
        first_id_by_content.setdefault(content, file_id)
    assert_same_rows(loading.source_file_audit(spark, data_dir), expected)


def test_audit_is_empty_without_source_files(spark, idle_data):
    assert loading.source_file_audit(spark, idle_data).isEmpty()


def test_land_files_preserves_content_and_is_idempotent(spark, shop, source):
    for _ in range(2):
        land_files(
            make_df(spark, shop["source_files"], SOURCE_FILES_SCHEMA), str(source)
        )
    landed = {
        path.name: path.read_bytes() for path in source.rglob("*") if path.is_file()
    }
    assert landed == {f"{row[0]}.csv": row[3] for row in shop["source_files"]}


@pytest.mark.parametrize("piece_bytes", [10**6, 1_500, 37])
def test_quoting_edge_cases_round_trip_at_any_split_size(spark, source, piece_bytes):
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\r\n", "\\", " ", "a", "#", "\xe9", '",\n"']
    expected = []
    for file_index, line_terminator in enumerate(["\n", "\r\n"] * 2):
        records = [
            tuple(
                "".join(rng.choices(tokens, k=rng.randint(1, 4)))
                for _ in SOURCE_COLUMNS
            )
            for _ in range(120)
        ]
        records[60] = (*RAW_RECORD[:2], "longer than a piece\n" * 250, *RAW_RECORD[3:])
        quoting = csv.QUOTE_ALL if file_index > 1 else csv.QUOTE_MINIMAL
        content = make_csv_bytes(
            records, lineterminator=line_terminator, quoting=quoting
        )
        (source / f"{file_index}.csv").write_bytes(content)
        expected += records
    files = read_invoice_folder(spark, str(source), piece_bytes=piece_bytes)
    assert_same_rows(files.records.drop("file_name", "loaded_at"), expected)


def test_quote_inside_unquoted_field_is_literal(spark, source):
    record = (*RAW_RECORD[:2], '9" rack', *RAW_RECORD[3:])
    (source / "a.csv").write_bytes(
        make_csv_bytes([]) + (",".join(record) + "\n").encode() * 41
    )
    files = read_invoice_folder(spark, str(source), piece_bytes=1_000)
    assert_same_rows(files.records.drop("file_name", "loaded_at"), [record] * 41)


def test_reads_paths_with_special_characters(spark, tmp_path):
    folder = tmp_path / "in [1] 50%"
    folder.mkdir()
    names = [
        "a b.csv",
        "a+b.csv",
        "a%20b.csv",
        "a+ b.csv",
        "caf\xe9 {2}.csv",
        "no extension",
    ]
    for name in names:
        (folder / name).write_bytes(make_csv_bytes([RAW_RECORD]))
    records_df = read_invoice_folder(spark, str(folder)).records.drop("loaded_at")
    assert_same_rows(records_df, [(name, *RAW_RECORD) for name in names])


def test_handles_carriage_returns_extra_fields_and_long_column_names(spark, source):
    header = ",".join(SOURCE_COLUMNS)
    csv_row = ",".join(RAW_RECORD)
    contents = {
        "leading": f"{header}\r\n\r{csv_row}\r\n\r\n",
        "quoted": f'{header}\n{",".join(RAW_RECORD[:7])},"UK\r"\n',
        "surplus": f"{header}\n{csv_row}{',x' * 21_000}\n{csv_row}" + ',"x"' * 21_000,
        "long name": f"{'x' * 200_000},{header}\n,{csv_row}",
    }
    for name, content in contents.items():
        (source / name).write_bytes(content.encode())
    assert_same_rows(
        read_invoice_folder(spark, str(source)).records.drop("loaded_at"),
        [
            ("leading", "\r1", *RAW_RECORD[1:]),
            ("quoted", *RAW_RECORD[:7], "UK\r"),
            *[("surplus", *RAW_RECORD)] * 2,
            ("long name", *RAW_RECORD),
        ],
    )
