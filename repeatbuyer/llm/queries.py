"""Query functions ``(spark, data_dir)`` that apply each corpus operator to a full input table.

Each returns one row per input row. Large results, such as token ids, are reported as SHA-256
digests so that runs can be compared.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import StructType

from repeatbuyer.llm import bpe
from repeatbuyer.llm.contamination import find_contamination
from repeatbuyer.llm.importance import importance_resample, learn_log_ratios
from repeatbuyer.llm.language import identify_language, learn_profiles
from repeatbuyer.llm.license_templates import BASE_NAMES, TEMPLATES
from repeatbuyer.llm.licenses import scan_licenses
from repeatbuyer.llm.main_text import extract_main_text
from repeatbuyer.llm.near_duplicates import near_duplicate_clusters
from repeatbuyer.llm.pii import find_personal_data
from repeatbuyer.llm.quality_rules import apply_quality_rules
from repeatbuyer.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.operators.joins import filter_by_keys
from repeatbuyer.sources.tables import input_path, read_table

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# PII kinds that are reported regardless of context and counted separately.
BASE_KINDS = ("email", "ip", "card", "phone")

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# DuckDB equivalents of the queries that can be expressed in plain SQL.
URL_VERDICTS_SQL = (files(__package__) / "sql/url_verdicts.sql").read_text("utf-8")
BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text(
    "utf-8"
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns present in an input table, cast to their declared types."""
    df = read_table(spark, input_path(data_dir, table))
    fields = [
        field for field in StructType.fromDDL(TABLES[table]) if field.name in df.columns
    ]
    return df.select(*(col(field.name).cast(field.dataType) for field in fields))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, as ``kind:start:end``, and how much of each kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        _digest(format_spans(filter_spans(*BASE_KINDS))).alias("base_sha256"),
        array_join(format_spans(col("pii_spans")), ",").alias("spans"),
        coalesce(array_max("pii_spans.score"), lit(0.0)).alias("top_score"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's noise and repetition metrics, and whether it passes the rules."""
    return apply_quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "lost_chars",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the high-quality, non-toxic target set, and flag a sample.

    The sampling fraction equals the target set's share of all labelled documents.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter("quality IS NOT NULL")
    is_target = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    n_target, n_labelled = labels.agg(count_if(is_target), count("*")).first()
    sample_size = round(docs.count() * (n_target / n_labelled if n_labelled else 1))
    log_ratios = learn_log_ratios(
        filter_by_keys(docs, labels.filter(is_target), ["doc_id"]), docs
    )
    resampled = importance_resample(docs, log_ratios, sample_size)
    return resampled.select("doc_id", "n_grams", "log_weight", "gumbel_key", "selected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's ``URL_RULES`` verdict and matching rule. Unmatched URLs are allowed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_local_df(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(read(spark, data_dir, "documents")).drop("token_ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's token ids from the default tokenizer, with verification digests."""
    tokenizer = bpe.load_tokenizer()
    return bpe.decode(
        bpe.encode(docs.select("doc_id", "text"), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contamination."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and the positions of ``BASE_NAMES`` matches."""
    base_indices = [TEMPLATES.index(name) for name in BASE_NAMES]
    base_matches = F.filter(
        "license_matches", lambda match: match.template.isin(base_indices)
    )
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, keyed by its smallest id."""
    clusters = near_duplicate_clusters(read(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size")


def _digest(items: Column) -> Column:
    return sha2(array_join(items, ","), 256)
