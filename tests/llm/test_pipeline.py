"""Tests for the corpus pipeline. All email addresses and noisy texts are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from repeatbuyer.llm import bpe, near_duplicates, queries
from tests.builders import make_df
from tests.llm.corpus import make_document_rows, generate_text

DOCUMENTS_SCHEMA = queries.TABLES["documents"]
BENCHMARK = [(1, generate_text(9, 30))]


def test_each_stage_consumes_previous_stage_output(spark, data_with):
    menu = "Home | News | Sport | Weather | Shop | Jobs | Help | About | Contact"
    texts = [
        f"{menu}\n{generate_text(1, 30)}",
        generate_text(1, 30),
        "too short.",
        generate_text(2, 60).replace(" ", "### "),
        f"{generate_text(3, 100)} {generate_text(9, 30)}",
        f"{generate_text(4, 60)} Write to ann@example.org.",
        f"{generate_text(4, 60)} Write to bob@example.org.",
        None,
        generate_text(5, 50_000),
    ]
    data_dir = data_with(documents=make_document_rows(texts) * 2, benchmark=BENCHMARK)
    tokenizer = bpe.load_tokenizer()
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted((row.doc_id, tokenizer.decode(row.token_ids)) for row in result) == [
        (0, generate_text(1, 30)),
        (5, f"{generate_text(4, 60)} Write to [EMAIL]."),
        (8, texts[8]),
    ]


def test_empty_corpus_writes_empty_table_to_output_path(spark, data_with, tmp_path):
    corpus_pipeline.main(
        [data_with(documents=[], benchmark=[]), str(tmp_path / "tokens")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "tokens")).select("token_ids").collect() == []
    )


@pytest.mark.parametrize(("number", "n_kept"), list(enumerate([2, 2, 4, 4, 4])))
def test_stage_handles_nulls_duplicates_and_extra_columns(
    spark, data_with, number, n_kept
):
    rows = [
        (None,) * 5,
        (1, "", "en", "web", 0),
        *[(None, generate_text(1, 30), None, None, None)] * 2,
    ]
    extra_columns = dict.fromkeys(
        ["kept", "key", "contaminated", "redacted", "token_ids"], lit("x")
    )
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    _, stage = corpus_pipeline.STAGES[number]
    result_df = stage(
        spark, docs_df.withColumns(extra_columns), data_with(benchmark=BENCHMARK)
    )
    assert len(result_df.collect()) == n_kept
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize


def test_deduplication_does_not_reprocess_resolved_buckets(
    spark, monkeypatch, tiled_texts
):
    monkeypatch.setattr(near_duplicates, "QUOTA_GROWTH", 4)
    dissimilar_texts = [
        f"{generate_text(1, 104)} {seed} {generate_text(seed, 40)}"
        for seed in range(10, 600)
    ]
    near_threshold_texts = [
        f"{generate_text(2, 204)} {seed} {generate_text(seed, 25)}"
        for seed in range(600, 612)
    ]
    docs_df = make_df(
        spark,
        make_document_rows(dissimilar_texts + near_threshold_texts),
        DOCUMENTS_SCHEMA,
    )
    assert corpus_pipeline.deduplicate(spark, docs_df, "").count() == docs_df.count()
    first_count, *later_counts = tiled_texts
    assert 0 < sum(later_counts) < first_count / 4
