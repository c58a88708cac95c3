"""Byte-level BPE encoding and decoding using a lookup table of distinct words.

BPE never merges across pre-tokenized word boundaries, and a corpus has far fewer distinct words
than word occurrences. Spark therefore splits and counts the words, encodes each distinct word once,
and joins its token ids back to every occurrence.

Word frequencies are heavily skewed, so the join is split in two. The most frequent words are
broadcast, up to a size limit. Only occurrences of the remaining words are shuffled, and none of
them is a hot key. Documents are shuffled as word ranks, which take a third of the bytes of the
text. Decoding joins ids to the broadcast vocabulary. Both broadcast joins operate directly on the
arrays, because regrouping exploded arrays would shuffle every token. They process each batch in
chunks, since ranks and ids expand to many times their input size.
"""

import operator
import os
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    flatten,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)
from tokenizers import Tokenizer, models, pre_tokenizers

from repeatbuyer.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    map_chunks,
    counts_to_offsets,
    chunk_slices,
)
from repeatbuyer.llm.columns import temp_column_name, text_or_empty
from repeatbuyer.llm.scratch import materialise, working_tables
from repeatbuyer.operators.frames import create_local_df

DEFAULT_FILE = "byte_bpe_50k.json"

FREQUENT_WORDS_BYTES = 32 * 1024**2

# Memory overhead per word table entry, excluding the word's text and token ids.
_ENTRY_BYTES = 40


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer, by default from ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver.
    """
    tokenizer = Tokenizer.from_file(
        path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not (
            isinstance(model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        )
        or tokenizer.normalizer
        or model.dropout
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(
            "A word table needs byte-level BPE that encodes a word alike everywhere"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    frequent_bytes: int = FREQUENT_WORDS_BYTES,
) -> DataFrame:
    """Replace the text column with ``token_ids``, the tokenizer's untruncated encoding of the text.

    Special tokens are not added, but any that appear in the text are encoded as their ids. Null or
    empty text yields no ids. Duplicate rows are each encoded, and empty input gives empty output.
    ``frequent_bytes`` limits the broadcast part of the word table and does not affect the result.
    Other columns are materialised and shuffled once, so select only those needed downstream.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    words = split_words(spark, text_or_empty(text_column), tokenizer)
    row_id_column = temp_column_name()
    ranked_column = temp_column_name()
    rare_ids_column = temp_column_name()
    with working_tables(spark, "word-table") as store:
        words_df = store(word_table(docs.select(words.alias("words")), tokenizer))
        is_frequent = col("count") > _rare_count_threshold(words_df, frequent_bytes)
        frequent_table = (
            words_df.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        frequent_words_bc = spark.sparkContext.broadcast(
            frequent_table["word"].combine_chunks()
        )
        frequent_ids_bc = spark.sparkContext.broadcast(
            frequent_table["ids"].combine_chunks()
        )

        @arrow_udf("struct<ranks: binary, rare: array<string>>")
        def rank_words(doc_words: pa.Array) -> pa.Array:
            return _rank_words(frequent_words_bc.value, doc_words)

        columns = {
            row_id_column: monotonically_increasing_id(),
            ranked_column: rank_words(words),
        }
        ranked_df = materialise(
            docs.withColumns(columns).drop(text_column), "ranked-words"
        )
        rare_matches_df = store(
            ranked_df.select(
                row_id_column,
                posexplode(f"{ranked_column}.rare").alias("position", "word"),
            )
            .join(words_df.filter(~is_frequent), "word")
            .select(row_id_column, struct("position", "ids").alias("answer"))
        )
        ordered_ids = sort_array(collect_list("answer")).ids.alias(rare_ids_column)
        rare_ids_df = materialise(
            rare_matches_df.groupBy(row_id_column).agg(ordered_ids), "rare-words"
        )

    def assemble_ids(ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return _assemble_token_ids(frequent_ids_bc.value, ranks, rare_ids)

    joined_df = ranked_df.withColumn(ranked_column, col(ranked_column).ranks).join(
        rare_ids_df, row_id_column, "left"
    )
    token_ids = map_chunks(
        assemble_ids, "array<int>", col(ranked_column), col(rare_ids_column)
    )
    return joined_df.withColumn("token_ids", token_ids).drop(
        row_id_column, ranked_column, rare_ids_column
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the token ids, including special tokens, into a new ``decoded`` column.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as at the edges of a truncated sequence, is replaced with U+FFFD.
    """
    pieces_bc = df.sparkSession.sparkContext.broadcast(_pieces(tokenizer))

    def decode_chunk(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(pieces_bc.value, token_ids)

    return df.withColumn("decoded", map_chunks(decode_chunk, "string", col(ids_column)))


def split_words(spark: SparkSession, text: Column, tokenizer: Tokenizer) -> Column:
    """Split text into words as the tokenizer does, treating each special token as one word."""
    letter, number = _character_classes(spark, tokenizer)
    # Byte-level BPE split pattern: contractions, letters, numbers, other symbols, whitespace.
    pattern = lit(
        rf"(?U) ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^\s{letter}{number}]+"
        r"|\s+(?!\S)|\s+"
    )
    plain_words = regexp_extract_all(text, pattern, 0)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not added_tokens:
        return plain_words
    special_pattern = "|".join(
        "".join(map(_escape_code_point, token))
        for token in sorted(added_tokens, key=len)[::-1]
    )
    segments = zip_with(
        split(text, special_pattern),
        regexp_extract_all(text, lit(special_pattern), 0),
        lambda segment, token: array_append(
            regexp_extract_all(segment, pattern, 0), token
        ),
    )
    has_special = reduce(operator.or_, map(text.contains, added_tokens))
    return when(has_special, array_compact(flatten(segments))).otherwise(plain_words)


def word_table(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the ``words`` column with its ``count`` and token ``ids``."""
    definition = df.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    word_counts = (
        df.select(explode_outer("words").alias("word")).dropna().groupBy("word").count()
    )
    schema = "word string, count bigint, ids array<int>"
    return word_counts.mapInArrow(partial(_encode_words, definition), schema)


def _rare_count_threshold(words_df: DataFrame, frequent_bytes: int) -> int:
    """Return a count threshold such that all words above it fit in ``frequent_bytes`` combined.

    Counts are binned by their two leading digits, so a few hundred rows are collected at any scale.
    """
    bin_width = F.pow(10, greatest(length(col("count").cast("string")) - 2, lit(0)))
    entry_size = _ENTRY_BYTES + octet_length("word") + 4 * size("ids").cast("bigint")
    histogram = words_df.groupBy(floor(col("count") / bin_width) * bin_width).agg(
        F.max("count"), F.sum(entry_size)
    )
    for _, max_count, n_bytes in sorted(histogram.collect(), reverse=True):
        frequent_bytes -= n_bytes
        if frequent_bytes < 0:
            return max_count
    return 0


def _character_classes(spark: SparkSession, tokenizer: Tokenizer) -> list[str]:
    """Build Java regex character classes that match the tokenizer's letters and numbers.

    The tokenizer may use a newer Unicode version than the JVM. All characters are pre-tokenized
    into same-class runs, and runs with code points unassigned in the JVM become explicit ranges.
    """
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    alphabet = "".join(
        map(chr, chain(range(0x80, 0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    chunks = [
        alphabet[offset : offset + 2**16] for offset in range(0, len(alphabet), 2**16)
    ]
    runs = [
        chunk[start:end] for chunk in chunks for _, (start, end) in pre_tokenize(chunk)
    ]
    classes = []
    for category, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        category_runs = [
            (run,) for run in runs if len(pre_tokenize(example + run[0])) == 1
        ]
        unassigned_df = create_local_df(spark, category_runs, "run string").filter(
            col("run").rlike(r"\p{Cn}")
        )
        ranges = "".join(
            f"{_escape_code_point(run[0])}-{_escape_code_point(run[-1])}"
            for (run,) in unassigned_df.collect()
        )
        classes.append(rf"{category}[\p{{Cn}}&&[{ranges}]]" if ranges else category)
    return classes


def _escape_code_point(character: str) -> str:
    return rf"\x{{{ord(character):X}}}"


def _pieces(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    # The vocabulary maps printable bytes to themselves, and the rest in order from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    vocabulary = tokenizer.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = char_to_byte.keys() >= set(token)
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(pieces, pa.large_binary())


def _encode_words(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_word = partial(
        Tokenizer.from_str(definition.value).encode, add_special_tokens=False
    )
    for batch in batches:
        ids = [encode_word(word).ids for word in batch["word"].to_pylist()]
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _rank_words(frequent_words: pa.Array, words: pa.Array) -> pa.Array:
    """Map frequent words to 1-based ranks. Other words get rank 0 and are listed in ``rare``."""
    # Each lookup rebuilds the index of frequent words, so do a single lookup per batch.
    indices = to_list_array(
        pc.index_in(words.flatten(), frequent_words), _list_lengths(words)
    )
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(
        [_pack_ranks(indices[chunk], words[chunk]) for chunk in chunk_slices(indices)]
    )


def _pack_ranks(indices: pa.Array, words: pa.Array) -> pa.Array:
    """Encode ranks as varints: seven data bits and one continuation bit per byte."""
    ranks = indices.flatten().fill_null(-1).to_numpy() + 1
    word_offsets = counts_to_offsets(_list_lengths(words))
    rare_idx = np.flatnonzero(ranks == 0)
    rare_offsets = pa.array(np.searchsorted(rare_idx, word_offsets), pa.int32())
    rare_words = pa.ListArray.from_arrays(rare_offsets, words.flatten().take(rare_idx))

    byte_offsets = counts_to_offsets(
        sum((ranks >= 2**bits).view(np.int8) for bits in (7, 14, 21, 28)) + 1
    )
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = ranks > 127
        packed[positions] = ranks.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions, ranks = positions[has_more] + 1, ranks[has_more] >> 7
    packed_rows = pa.array(
        [row.tobytes() for row in np.split(packed, byte_offsets[word_offsets[1:-1]])]
    )
    return pa.StructArray.from_arrays([packed_rows, rare_words], ["ranks", "rare"])


def _assemble_token_ids(
    frequent_ids: pa.Array, packed_ranks: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Look up each row's token ids by word rank, taking the next ``rare_ids`` entry for rank 0."""
    packed = np.frombuffer(b"".join(packed_ranks.to_pylist()), np.uint8)
    byte_offsets = np.concatenate([[0], np.flatnonzero(packed < 128) + 1])
    first_bytes = packed[byte_offsets[:-1]]
    ranks = (first_bytes & 127).astype(np.int32)
    pending_idx = np.flatnonzero(first_bytes > 127)
    for byte_idx in range(1, 5):
        next_bytes = packed[byte_offsets[pending_idx] + byte_idx]
        ranks[pending_idx] |= (next_bytes & 127).astype(np.int32) << 7 * byte_idx
        pending_idx = pending_idx[next_bytes > 127]

    flat_rare_ids = rare_ids.flatten()
    ranks[ranks == 0] = len(frequent_ids) + 1 + np.arange(len(flat_rare_ids))
    lookup = pa.concat_arrays(
        [part.cast(pa.list_(pa.int32())) for part in (frequent_ids, flat_rare_ids)]
    )
    ids = lookup.take(ranks - 1)
    word_offsets = np.searchsorted(
        byte_offsets, counts_to_offsets(pc.binary_length(packed_ranks).to_numpy())
    )
    return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)


def _decode_token_ids(pieces: pa.Array, token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    token_bytes = pieces.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(pieces)))
    ).fill_null(b"")
    row_pieces = pa.LargeListArray.from_arrays(
        counts_to_offsets(_list_lengths(token_ids)), token_bytes
    )
    joined = pc.binary_join(row_pieces, pa.scalar(b"", pieces.type)).to_pylist()
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())
