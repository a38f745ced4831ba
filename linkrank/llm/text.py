"""Vectorised text processing in size-bounded batches, and word tokenization.

Words are dictionary-encoded per batch, so expensive per-word operations scale with the vocabulary
size rather than the text length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
)

BATCH_BYTES = 4 << 20
LONGEST_WORD = 100

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Scripts that are written without spaces, in which every character counts as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(BATCH_BYTES))


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast a column to string, fill nulls with empty strings and replace invalid UTF-8."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to about ``BATCH_BYTES`` of whole texts at a time."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(texts):
        slices = batch_slices(pc.binary_length(texts).to_numpy(), 2 * BATCH_BYTES)
        return pa.concat_arrays(
            [func(texts[batch].cast(pa.string())) for batch in slices]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def row_key(*columns: str) -> Column:
    """Build a non-null row key from ``doc_id`` and a null-safe hash of ``columns``."""
    hash_inputs = [
        part
        for name in columns
        for part in (F.isnull(name), F.col(name).cast("string"))
    ]
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(*hash_inputs))
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * max(map(len, df.columns)) + "key"


def string_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the strings and their byte offsets."""
    joined = pc.binary_join(to_list_array(strings, np.array([len(strings)])), "")
    return joined[0].as_buffer().to_pybytes(), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def char_ngram_hashes(strings: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source string index and the hash of every character n-gram."""
    code_points = np.frombuffer(
        string_bytes(strings)[0].decode().encode("utf-32-le"), "<u4"
    )
    string_indices = segment_ids(pc.utf8_length(strings).to_numpy())
    count = max(len(code_points) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        hashes *= 0x9E3779B97F4A7C15
        hashes += code_points[shift : shift + count]
    within_string = string_indices[:count] == string_indices[n - 1 :]
    return string_indices[:count][within_string], hashes[within_string]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy()
    is_blank = pc.equal(pc.list_element(word_lists, 0), "").to_numpy(
        zero_copy_only=False
    )
    if is_blank.any():
        words = words.filter(pc.not_equal(words, ""))
    return words, counts.astype(np.int64) - is_blank


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ordered ``codes`` into a vocabulary, and word counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def replaced(self, replacements: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's list; return flat values and lengths per text."""
        expanded = replacements.take(self.codes)
        offsets = expanded.offsets.to_numpy().astype(np.int64)[
            lengths_to_offsets(self.counts)
        ]
        return expanded.flatten().to_numpy(), np.diff(offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per vocabulary entry, over the words of each text."""
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values[self.codes], lengths_to_offsets(self.counts)[:-1][non_empty]
        )
        return sums

    def lists(self) -> pa.ListArray:
        """Return the words of each text as a list of strings."""
        return to_list_array(self.vocabulary.take(self.codes), self.counts)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, without normalization."""
    words, counts = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def tokenize_normalized(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Tokenize NFKC-normalized, case-folded texts into runs of letters and, optionally, digits.

    Runs longer than ``LONGEST_WORD`` characters are split into several words.
    """
    raw_tokens = tokenize_whitespace(texts)
    lines = string_bytes(pc.binary_join_element_wise(raw_tokens.vocabulary, "", "\n"))[
        0
    ].decode()
    lines = unicodedata.normalize("NFKC", lines).casefold()
    normalized = pc.split_pattern(pa.array([lines]), "\n").flatten()[:-1]
    separators = r"[^\pL\pM\pN]+" if digits else r"[^\pL\pM]+"
    cleaned = pc.replace_substring_regex(normalized, separators, " ")
    if (pc.max(pc.binary_length(cleaned)).as_py() or 0) > LONGEST_WORD:
        cleaned = pc.replace_substring_regex(cleaned, f"[^ ]{{{LONGEST_WORD}}}", r"\0 ")
    subtokens = tokenize_whitespace(
        pc.replace_substring_regex(cleaned, _UNSPACED, r" \0 ")
    )
    return TokenizedTexts(
        subtokens.vocabulary,
        *raw_tokens.replaced(to_list_array(subtokens.codes, subtokens.counts)),
    )
