"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return only the columns of ``documents``. Stages that modify the text
recompute ``n_chars``; nulls in the other columns pass through. Text is never truncated, and empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from repeatbuyer.llm.contamination import find_contamination
from repeatbuyer.llm.near_duplicates import drop_near_duplicates
from repeatbuyer.llm.pii import find_personal_data
from repeatbuyer.llm.quality_rules import apply_quality_rules
from repeatbuyer.llm.queries import encode_and_decode, read
from repeatbuyer.llm.scratch import materialise, working_tables
from repeatbuyer.session import configure_shuffle_partitions, start_session
from repeatbuyer.sources.folders import Folder
from repeatbuyer.sources.tables import input_path, replace_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents, including null and empty ones. Duplicates are kept."""
    return _replace_text(
        apply_quality_rules(docs.select(*COLUMNS)).filter("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest id per group.

    Null and empty texts are treated as a single group.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts and duplicates are kept."""
    flagged = find_contamination(
        docs.select(*COLUMNS), read(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by tags. Every row stays, and a null text stays null."""
    return _replace_text(find_personal_data(docs.select(*COLUMNS)), "redacted")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Null text has no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory.

    The final table is retained, at ``output_path`` if provided.
    """
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with working_tables(spark, "corpus") as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        result = last_stage(spark, docs, sf_dir)
        return (
            replace_table(result, output_path)
            if output_path
            else materialise(result, last_name)
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to store the token ids as Parquet")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = start_session(args.local)
    configure_shuffle_partitions(
        spark, Folder(spark, input_path(args.data, "documents")).size()
    )
    run(spark, args.data, args.output)


def _replace_text(docs: DataFrame, text_col: str) -> DataFrame:
    updates = {"text": col(text_col), "n_chars": length(text_col).cast("bigint")}
    return docs.withColumns(updates).select(*COLUMNS)


if __name__ == "__main__":
    main()
