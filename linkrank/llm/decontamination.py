"""Detect benchmark contamination in documents with word-level fuzzy matching.

An item allowed ``k`` edits is split into ``k + 1`` segments, so every match contains at least one
segment unchanged. The segments are looked up at every word position of a document, and each hit is
verified by exact word-level edit distance. Hits with too few benchmark word trigrams around them
to be within the item's edit budget are pruned. Neither step introduces false negatives.

The search does not shuffle documents. The benchmark is indexed in blocks of bounded size that are
sent to the tasks, and the corpus is scanned once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    ranges,
    batch_slices,
    to_struct_array,
)
from linkrank.llm.edit_search import (
    best_matches,
    even_split_lengths,
    rolling_hashes,
    padded_windows,
)
from linkrank.llm.text import (
    map_text_batches,
    tokenize_normalized,
    row_key,
    string_hashes,
    unused_column_name,
)
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import RunningAggregate, skew_join, with_running_aggregates

_MATCHES_SCHEMA = "array<struct<passage: long, edits: long, start: long, end: long>>"
_FILTER_WORDS = 3
_FILTER_BITS = 22
_MAX_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and index block size for the contamination search.

    A document leaks an item if some span of its words is within ``floor(edit_share * length)``
    word insertions, deletions and substitutions of it, where ``length`` is the item's word count.
    Every such span is found, regardless of where the edits occur.

    An item longer than ``max_words`` is split evenly into passages, and a match of any passage
    counts; a match of the whole item implies one. An item shorter than ``min_words`` can occur by
    chance within a sentence, so it counts only if it exactly matches the words of a whole document
    or of whole lines. Each index holds about ``block_words`` words of the benchmark.
    """

    edit_share: float = 0.2
    min_words: int = 5
    max_words: int = 80
    block_words: int = 400_000

    def __post_init__(self) -> None:
        if not 0 <= self.edit_share <= 0.4:
            raise ValueError("need 0 <= edit_share <= 0.4")
        if not 1 <= self.min_words <= self.max_words // 2:
            raise ValueError("need 1 <= min_words <= max_words / 2")

    def budget(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``length`` words."""
        return (
            math.floor(self.edit_share * length + 1e-9)
            if length >= self.min_words
            else 0
        )


DEFAULT_SEARCH_CONFIG = SearchConfig()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word hashes, never equal to the padding value, and word counts per text."""
    words = tokenize_normalized(texts)
    return (string_hashes(words.vocabulary) | 1)[words.codes], words.counts


def _hash_words_by_line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened word hashes, the offset of each text and a mask of line boundaries."""
    lines = pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    symbols, counts = _hash_words(lines.flatten())
    line_offsets = lengths_to_offsets(counts)
    line_breaks = np.zeros(len(symbols) + 1, bool)
    line_breaks[line_offsets] = True
    return (
        symbols,
        line_offsets[lengths_to_offsets(lines.value_lengths().to_numpy())],
        line_breaks,
    )


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


class _BloomFilter:
    """A single-hash Bloom filter: false positives are possible, false negatives are not."""

    def __init__(self, hashes: np.ndarray) -> None:
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[_filter_slots(hashes)] = True
        self.bits = np.packbits(bitmap)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that the filter might contain."""
        return np.unpackbits(self.bits).view(bool)[_filter_slots(hashes)]


class _NgramIndex:
    """An inverted index from hashes of ``size``-word segments to their passages and positions."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, starts: np.ndarray, size: int
    ) -> None:
        keys = rolling_hashes(symbols, size)[starts]
        unique_keys, counts = np.unique(keys, return_counts=True)
        self.size = size
        self.filter = _BloomFilter(unique_keys)
        self.keys = pd.Index(unique_keys)
        self.bounds = lengths_to_offsets(counts)
        starts = starts[np.argsort(keys)]
        self.passages = np.searchsorted(offsets, starts, "right") - 1
        self.places = starts - offsets[self.passages]

    def candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches with one ``(text, passage, implied passage start)`` column per hit."""
        hashes = rolling_hashes(symbols, self.size)
        hits = np.flatnonzero(self.filter.holds(hashes))
        buckets = self.keys.get_indexer(hashes[hits])
        hits = hits[buckets >= 0]
        buckets = buckets[buckets >= 0]
        text_ids = np.searchsorted(offsets, hits, "right") - 1
        counts = self.bounds[buckets + 1] - self.bounds[buckets]
        for batch in batch_slices(counts, _MAX_CELLS_PER_BATCH):
            postings = ranges(self.bounds[buckets[batch]], counts[batch])
            starts = np.repeat(hits[batch], counts[batch]) - self.places[postings]
            yield np.stack(
                [
                    np.repeat(text_ids[batch], counts[batch]),
                    self.passages[postings],
                    starts,
                ]
            )


class _PassageIndex:
    """A search index over one block of the benchmark's distinct passages."""

    def __init__(self, passages: pa.Table, search: SearchConfig) -> None:
        words = passages["words"].combine_chunks()
        self.search = search
        self.ids = passages["passage"].to_numpy()
        self.symbols = words.flatten().to_numpy().view(np.uint64)
        self.lengths = words.value_lengths().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.budgets = np.fromiter(map(search.budget, self.lengths.tolist()), np.int64)
        self.grams = _BloomFilter(rolling_hashes(self.symbols, _FILTER_WORDS))
        sizes = even_split_lengths(self.lengths, self.budgets + 1)
        starts = lengths_to_offsets(sizes)[:-1]
        self.pieces = [
            _NgramIndex(self.symbols, self.offsets, starts[sizes == size], size)
            for size in np.unique(sizes).tolist()
        ]

    def _plausible(
        self,
        candidates: np.ndarray,
        offsets: np.ndarray,
        line_breaks: np.ndarray,
        cumulative_hits: np.ndarray,
    ) -> np.ndarray:
        """Return the distinct candidates with enough benchmark n-grams to be a match.

        ``cumulative_hits`` is the running count of n-gram filter hits. Candidates shorter than
        ``min_words`` must also start and end at line boundaries.
        """
        text_ids, passages, starts = candidates
        lengths = self.lengths[passages]
        budgets = self.budgets[passages]
        window_start = np.maximum(starts - budgets, offsets[text_ids])
        window_end = np.minimum(starts + lengths + budgets, offsets[text_ids + 1])
        hit_counts = (
            cumulative_hits[np.maximum(window_end - _FILTER_WORDS + 1, window_start)]
            - cumulative_hits[window_start]
        )
        # Each edit changes at most n of a passage's n-grams.
        enough_hits = (
            hit_counts >= lengths - _FILTER_WORDS + 1 - _FILTER_WORDS * budgets
        )
        eligible = (lengths >= self.search.min_words) | (
            line_breaks[window_start] & line_breaks[window_end]
        )
        return (
            pd.DataFrame(candidates[:, enough_hits & eligible].T)
            .drop_duplicates()
            .to_numpy()
            .T
        )

    def _verified(
        self, symbols: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches with one ``(text, passage, edits, start, end)`` column per verified match."""
        text_ids, passages, starts = candidates
        for length in np.unique(self.lengths[passages]).tolist():
            budget = self.search.budget(length)
            same_length = np.flatnonzero(self.lengths[passages] == length)
            for batch in np.array_split(
                same_length, math.ceil(len(same_length) * length / _MAX_CELLS_PER_BATCH)
            ):
                batch_text_ids = text_ids[batch]
                window_start = np.maximum(
                    starts[batch] - budget, offsets[batch_text_ids]
                )
                windows = padded_windows(
                    symbols,
                    window_start,
                    offsets[batch_text_ids + 1],
                    length + 2 * budget,
                )
                pattern_starts = self.offsets[passages[batch]]
                patterns = padded_windows(
                    self.symbols, pattern_starts, pattern_starts + length, length
                )
                edits, *span = best_matches(patterns, windows)
                span = (
                    np.minimum(window_start + span, offsets[batch_text_ids + 1])
                    - offsets[batch_text_ids]
                )
                yield np.stack(
                    [batch_text_ids, self.ids[passages[batch]], edits, *span]
                )[:, edits <= budget]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match of every passage it contains."""
        symbols, offsets, line_breaks = _hash_words_by_line(texts)
        match_batches = [np.empty((5, 0), np.int64)]
        cumulative_hits = lengths_to_offsets(
            self.grams.holds(rolling_hashes(symbols, _FILTER_WORDS))
        )
        for ngram_index in self.pieces:
            for hits in ngram_index.candidates(symbols, offsets):
                candidates = self._plausible(
                    hits, offsets, line_breaks, cumulative_hits
                )
                match_batches.extend(self._verified(symbols, offsets, candidates))
        columns = ["text", "passage", "edits", "start", "end"]
        sorted_matches = pd.DataFrame(
            np.hstack(match_batches).T, columns=columns
        ).sort_values(columns)
        best = sorted_matches.drop_duplicates(["text", "passage"])
        matches = to_struct_array(
            **{name: best[name].to_numpy() for name in columns[1:]}
        )
        return to_list_array(matches, np.bincount(best["text"], minlength=len(texts)))


def _split_passages(texts: pa.Array, search: SearchConfig) -> pa.Array:
    """Split each item's word hashes into passages of nearly equal length."""
    symbols, counts = _hash_words(texts)
    num_passages = -(-counts // search.max_words)
    return to_list_array(
        to_list_array(symbols.view(np.int64), even_split_lengths(counts, num_passages)),
        num_passages,
    )


def _build_passages(benchmark: DataFrame, search: SearchConfig) -> DataFrame:
    """Return ``(item_id, passage, words)``, where identical passages share a ``passage`` id."""
    passage_arrays = map_text_batches(
        partial(_split_passages, search=search), "array<array<long>>"
    )
    passages = benchmark.select(
        "item_id", F.explode_outer(passage_arrays).alias("words")
    )
    non_empty = passages.where(F.size("words") > 0).distinct()
    return store(non_empty.withColumn("passage", F.xxhash64("words"))).rows


def _match_columns(passages: DataFrame, search: SearchConfig) -> Iterator[Column]:
    """Yield a column of document matches for each benchmark block. Always yields at least one."""
    unique_passages = passages.select("passage", "words").distinct()
    with_offsets = with_running_aggregates(
        unique_passages, [], ["passage"], before=RunningAggregate.sum(F.size("words"))
    )
    blocks = store(
        with_offsets.withColumn("block", F.floor(F.col("before") / search.block_words)),
        last=F.zeroifnull(F.max("block")),
    )
    for block in range(blocks.measures["last"] + 1):
        index = _PassageIndex(
            blocks.rows.where(F.col("block") == block).toArrow(), search
        )
        yield map_text_batches(index.matches, _MATCHES_SCHEMA)
    blocks.release()


def _collect_matches(
    docs: DataFrame, key: Column, matches: Column
) -> MaterializedTable:
    """Materialize one row per match: the document's ``key`` and ``(passage, edits, start, end)``."""
    return store(
        docs.select(key, F.inline_outer(matches)).where(F.isnotnull("passage"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return ``(doc_id, item_id, edits, start, end)`` for each benchmark item found in a document.

    ``benchmark`` is ``(item_id, text)``. Matching ignores case and punctuation. ``start`` and
    ``end`` are the word offsets of the best match in the document, with ties going to the earliest.
    Null and empty texts match nothing. Duplicate rows produce one result, identical items with
    different ids produce one each, and a null id is reported like any other.
    """
    passages = _build_passages(benchmark, search)
    blocks = [
        _collect_matches(docs, F.col("doc_id"), matches)
        for matches in _match_columns(passages, search)
    ]
    matches = reduce(DataFrame.unionByName, [block.rows for block in blocks])
    num_matches = sum(block.count for block in blocks)
    item_matches = skew_join(
        matches, passages.select("passage", "item_id"), "passage", at_most=num_matches
    )
    best_match = F.min(F.struct("edits", "start", "end")).alias("closest")
    return (
        item_matches.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "closest.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Drop the rows whose own text matches a benchmark item, as defined by :func:`find_leaks`.

    The first benchmark block is applied as a filter. Only additional blocks require an anti-join.
    """
    join_key = row_key("text")
    key_col = unused_column_name(docs)
    match_exprs = _match_columns(_build_passages(benchmark, search), search)
    filtered_docs = docs.where(F.size(next(match_exprs)) == 0)
    block_keys = [
        _collect_matches(docs, join_key.alias(key_col), matches).rows.select(key_col)
        for matches in match_exprs
    ]
    if not block_keys:
        return filtered_docs
    contaminated_keys = store(reduce(DataFrame.union, block_keys).distinct()).rows
    return (
        filtered_docs.withColumn(key_col, join_key)
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
