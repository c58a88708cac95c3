"""Vectorised tokenization and hashing of text batches, operating on UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repeatbuyer.llm.batches import ROW_BITS, counts_to_offsets, spread

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_HASH_BITS = np.uint64(64 - ROW_BITS)
_HASH_MASK = np.uint64(2 ** (64 - ROW_BITS) - 1)

# In lowercased text, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Byte-to-class lookup tables. A token is a run of bytes of one class; class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else class_id
    for byte, class_id in enumerate(WORD_BYTE_CLASSES)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection that decorrelates similar inputs."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


class Tokens(NamedTuple):
    """The ordered tokens of a text batch as byte ranges of ``data``, with token counts per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def words(self) -> tuple[bytes, ...]:
        ranges = zip(self.starts.tolist(), self.ends.tolist())
        return tuple(self.data[start:end] for start, end in ranges)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token, reading it in 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        token_idx, chunk_idx = spread(n_chunks)
        offsets = self.starts[token_idx] + 8 * chunk_idx
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]
        chunks <<= (8 * np.maximum(offsets + 8 - self.ends[token_idx], 0)).view(
            np.uint64
        )
        prefix_sums = np.cumsum(
            mix64(chunks + (chunk_idx + 1).view(np.uint64) * GOLDEN_GAMMA)
        )
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))


def tokenize(texts: pa.Array, byte_classes: bytes = WORD_BYTE_CLASSES) -> Tokens:
    """Split texts into ASCII-lowercased tokens. A null text yields no tokens."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    data = b" ".join([b"", *binary_texts.to_pylist(), b" " * 8]).lower()
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    bounds = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    start_idx = np.flatnonzero(class_ids[bounds])
    starts = bounds[start_idx]
    text_starts = counts_to_offsets(pc.binary_length(binary_texts).to_numpy() + 1)
    return Tokens(
        data,
        starts,
        bounds[start_idx + 1],
        np.diff(np.searchsorted(starts, text_starts)),
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` tokens, indexed by the position of its first token."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:n_ngrams].copy()
    for offset in range(1, length):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + n_ngrams]
    return mix64(ngrams)


def ngram_starts(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every n-gram that lies within a single text."""
    text_idx, position = spread(np.maximum(counts - length + 1, 0))
    return text_idx, counts_to_offsets(counts)[text_idx] + position


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Clear the high bits of each hash to make room for a row index within the batch."""
    return hashes & _HASH_MASK


def pack_row_hash(row_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack a batch row index and a truncated hash into one sortable key."""
    return row_idx.view(np.uint64) << _HASH_BITS | truncate_hashes(hashes)


def count_row_hashes(
    row_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (batch row index, truncated hash) pairs and their counts."""
    keys, counts = np.unique(pack_row_hash(row_idx, hashes), return_counts=True)
    return (keys >> _HASH_BITS).view(np.int64), keys & _HASH_MASK, counts
