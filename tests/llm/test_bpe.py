"""Tests that BPE encoding via the word lookup table matches tokenizing whole texts directly."""

import os
import random
import sys
import tracemalloc

import pyarrow as pa
import pytest

from repeatbuyer.llm import batches, bpe, queries
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    sha256_hex,
    make_document_rows,
    create_documents_df,
    generate_text,
    read_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("frequent_bytes", [0, 2_000, bpe.FREQUENT_WORDS_BYTES])
def test_round_trip_matches_tokenizer_for_any_frequent_word_budget(
    spark, tokenizer, frequent_bytes
):
    rng = random.Random(7)
    fragments = [
        *"  \n\t\r\xa0\x85\x1c　'1\xb2!<|\xe9",
        "'s",
        "'LL",
        "re",
        "The",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ] * 2
    texts += ["ab" * 50_000, " " * 50_000 + "x", generate_text(1, 20_000)]
    encoded_df = bpe.encode(
        create_documents_df(spark, texts), tokenizer, frequent_bytes=frequent_bytes
    )
    expected = [(encode_token_ids(tokenizer, text), text or "") for text in texts]
    assert (
        collect_ordered_by_id(bpe.decode(encoded_df, tokenizer), "token_ids", "decoded")
        == expected
    )


def test_split_words_matches_pre_tokenizer_across_unicode(spark, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 997),
    ]
    samples = [f"a{chr(code_point)}1" for code_point in code_points]
    texts = [
        "".join(samples[start : start + 2_000])
        for start in range(0, len(samples), 2_000)
    ]
    docs_df = create_documents_df(spark, texts)
    words_per_doc = collect_ordered_by_id(
        docs_df.withColumn("words", bpe.split_words(spark, docs_df.text, tokenizer)),
        "words",
    )
    for text, words in zip(texts, words_per_doc):
        assert words == [
            text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(8)
    sequences = [rng.choices(range(300), k=12) for _ in range(300)] + [
        list(range(50_300))
    ]
    rows = list(enumerate([*sequences, None, [None, -1]]))
    tokens_df = make_df(spark, rows, "id int, token_ids array<int>")
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_ordered_by_id(bpe.decode(tokens_df, tokenizer), "decoded") == [
        *expected,
        "",
        "",
    ]


def test_round_trip_query_reports_token_id_and_text_digests(
    spark, tokenizer, tiny_data, data_with
):
    rows = read_rows(tiny_data, "documents") + make_document_rows(EDGE_CASE_TEXTS)
    encoded = [
        (row[0], row[1] or "", encode_token_ids(tokenizer, row[1])) for row in rows
    ]
    expected = [
        (i, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(t))
        for i, t, ids in encoded
    ]
    assert_same_rows(
        queries.token_round_trip(spark, data_with(documents=rows)), expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_rank_words_peak_memory_is_bounded_by_chunk_size():
    frequent_words = pa.array([" a", " b"])
    words = pa.array([[" a", " b", " c", " a"] * 250] * 2_000)
    tracemalloc.start()
    try:
        ranked = bpe._rank_words(frequent_words, words)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * batches.CHUNK_BYTES
    assert (
        ranked.to_pylist()
        == [{"ranks": b"\1\2\0\1" * 250, "rare": [" c"] * 250}] * 2_000
    )


def test_round_trip_matches_tokenizer_for_multi_chunk_batch(spark, tokenizer):
    texts = [
        *(f"{' a b' * 70_000} {generate_text(seed, 30)}" for seed in range(5)),
        None,
        "end",
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, texts).coalesce(1), tokenizer, frequent_bytes=200
    )
    expected = [(encode_token_ids(tokenizer, text), text or "") for text in texts]
    assert (
        collect_ordered_by_id(bpe.decode(encoded_df, tokenizer), "token_ids", "decoded")
        == expected
    )
