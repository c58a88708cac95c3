"""Invariants for all operators: rows and unrelated columns are preserved, and query plans stay efficient."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import lit

from repeatbuyer.llm import bpe, queries
from repeatbuyer.llm.contamination import find_contamination
from repeatbuyer.llm.importance import importance_resample
from repeatbuyer.llm.language import identify_language, learn_profiles
from repeatbuyer.llm.licenses import scan_licenses
from repeatbuyer.llm.main_text import extract_main_text
from repeatbuyer.llm.near_duplicates import near_duplicate_clusters
from repeatbuyer.llm.pii import find_personal_data
from repeatbuyer.llm.quality_rules import apply_quality_rules
from repeatbuyer.llm.scratch import working_tables
from repeatbuyer.llm.url_rules import RULE_SCHEMA, apply_url_rules
from repeatbuyer.operators import joins
from tests.builders import make_df
from tests.llm.corpus import generate_text

SCHEMA = "doc_id bigint, lang string, body string"

# The URL and email address are fictitious.
TEXT = f"<p>http://example.net/es/ {generate_text(1, 60)} MIT License, a@example.org."
ROWS = [(1, "en", TEXT)] * 2 + [
    (1, None, generate_text(2, 30)),
    (None, "en", TEXT),
    (2, "", ""),
]
ROWS += [(None, None, None)]

# Names of intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key id text word words ids count position row range point rule action item items span "
    "fingerprint node label bucket size first value col pos x i"
).split()


def round_trip(rows):
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.encode(
        rows.withColumn("copy", rows.body), tokenizer, "copy", frequent_bytes=0
    )
    return bpe.decode(encoded_df, tokenizer)


def contamination(rows):
    benchmark_df = make_df(
        rows.sparkSession, [(1, generate_text(1, 20))], queries.TABLES["benchmark"]
    )
    return find_contamination(rows, benchmark_df, text_column="body")


OPERATORS = {
    "personal data": lambda rows: find_personal_data(rows, "body"),
    "quality rules": lambda rows: apply_quality_rules(rows, text_column="body"),
    "importance": lambda rows: importance_resample(
        rows, np.ones(4), 2, text_column="body"
    ),
    "urls": lambda df: apply_url_rules(
        df, make_df(df.sparkSession, queries.URL_RULES, RULE_SCHEMA), "body"
    ),
    "main text": lambda rows: extract_main_text(rows, "body"),
    "language": lambda rows: identify_language(
        rows, learn_profiles(rows, "lang", "body"), "body"
    ),
    "tokens": round_trip,
    "contamination": contamination,
    "licenses": lambda rows: scan_licenses(rows, text_column="body"),
    "near duplicates": lambda rows: near_duplicate_clusters(rows, text_column="body"),
}


def sorted_row_reprs(rows):
    return sorted(map(repr, map(tuple, rows)))


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unaffected_by_column_collisions_and_disabled_broadcasts(
    spark, configure, monkeypatch, name
):
    input_df = make_df(spark, ROWS, SCHEMA)
    baseline_df = OPERATORS[name](input_df)
    expected = baseline_df.collect()
    assert sorted_row_reprs(row[:3] for row in expected) == sorted_row_reprs(ROWS)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (-1,))
    output_columns = baseline_df.columns[3:]
    passthrough_columns = [
        column
        for column in [*INTERNAL_COLUMN_NAMES, "a.b c"]
        if column not in output_columns
    ]
    extra_columns = {
        column: lit("foreign")
        for column in [*passthrough_columns, *map(str.upper, output_columns)]
    }
    result_df = OPERATORS[name](input_df.withColumns(extra_columns))
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *passthrough_columns]
    )
    actual = result_df.collect()
    assert sorted_row_reprs(
        [row[column] for column in baseline_df.columns] for row in actual
    ) == sorted_row_reprs(expected)
    assert {row[column] for row in actual for column in passthrough_columns} == {
        "foreign"
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.line_quality, queries.document_licenses]
)
def test_rule_based_scans_avoid_python_udfs_and_shuffles(
    spark, tiny_data, plan_of, query
):
    plan = plan_of(query(spark, tiny_data))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


def test_url_verdicts_shuffles_once_and_prunes_html_column(spark, tiny_data, plan_of):
    plan = plan_of(queries.url_verdicts(spark, tiny_data))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Join|html", plan
    )


def test_working_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), working_tables(
        spark, "trial"
    ) as materialize:
        part_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert part_path.exists()
        raise ZeroDivisionError
    assert not part_path.parent.parent.exists() and part_path.parents[2].exists()
