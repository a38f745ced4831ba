"""Compute the corpus-wide count of the n-gram ending at each token, without a row per token.

The corpus is tokenised into chunks. For each n-gram order, a chunk pre-aggregates its counts and
sends them, compressed and sorted by hash, to the shards that own those hashes. Each shard sums the
counts and responds to each chunk with only the totals, in request order. An n-gram is sent once
per chunk regardless of its frequency, and no counts are pruned. Words and n-grams are identified
by 64-bit hashes.

Part of the training text is held out, flagged as ``deleted``. Held-out chunks also receive counts
that exclude the held-out text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    configure_allocator,
    splitmix64,
)
from linkrank.llm.text import limit_arrow_batch_size, tokenize_whitespace, string_hashes
from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.settings import overridden, choose_num_partitions

_CHUNK_SCHEMA = (
    "chunk long, deleted boolean, doc_ids array<long>, trained binary, lengths binary,"
    " words binary, codes binary, tokens long, train_tokens long, train_docs long"
)
_REQUEST_SCHEMA = "shard int, chunk long, deleted boolean, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard int, chunk long, totals binary, undeleted binary, distinct long"
)
# Each order's shuffle is about as large as the corpus, so clean up its files before the next one.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return zstandard.compress(bytes([width]) + planes.tobytes(), 1)


def _unpack(packed: pa.Scalar, dtype: type = np.int64) -> np.ndarray:
    data = zstandard.decompress(packed.as_buffer())
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    return (
        np.stack(planes, axis=1).view(f"<u{data[0]}").ravel().astype(dtype, copy=False)
    )


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64))


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(keys, return_inverse=True)`` using half the memory."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


class Chunk(NamedTuple):
    """A dictionary-encoded batch of whole documents, each terminated by an end token.

    ``codes`` indexes into the sorted word hashes in ``words``.
    """

    doc_ids: pa.Array
    trained: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    codes: np.ndarray

    def keys(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the padded n-grams ending at each token, for n = 1, 2, ..."""
        keys = hashes = self.words[self.codes]
        while True:
            yield keys
            contexts = np.roll(keys, 1)
            contexts[lengths_to_offsets(self.lengths)[:-1]] = 1
            keys = splitmix64(contexts) ^ hashes

    def distinct(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk's sorted distinct n-gram hashes and each token's index into them."""
        if n == 1:
            return self.words, self.codes
        return _unique_with_inverse(next(islice(self.keys(), n - 1, None)))


def _read_chunk(rows: pa.RecordBatch | pa.Table, index: int) -> Chunk:
    configure_allocator()
    return Chunk(
        rows["doc_ids"][index].values,
        _unpack(rows["trained"][index], bool),
        _unpack(rows["lengths"][index]),
        _unpack_sorted(rows["words"][index]),
        _unpack(rows["codes"][index], np.int32),
    )


def _make_chunk(docs: pa.RecordBatch, chunk_index: int) -> pa.RecordBatch:
    configure_allocator()
    words = tokenize_whitespace(pc.ascii_lower(docs["text"].cast(pa.string())))
    # Words are never empty, so the empty string is safe to use as the end token.
    hashes = string_hashes(pa.concat_arrays([words.vocabulary, pa.array([""])]))
    unique_hashes, inverse = _unique_with_inverse(hashes)
    codes = np.insert(
        inverse[words.codes], lengths_to_offsets(words.counts)[1:], inverse[-1]
    )
    lengths = words.counts + 1
    is_train = docs["trained"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "chunk": [TaskContext.get().partitionId() << 32 | chunk_index],
            "deleted": docs["deleted"][:1],
            "doc_ids": to_list_array(docs["doc_id"], np.array([len(docs)])),
            "trained": [_pack(is_train)],
            "lengths": [_pack(lengths)],
            "words": [_pack_sorted(unique_hashes)],
            "codes": [_pack(codes)],
            "tokens": [len(codes)],
            "train_tokens": [int(lengths[is_train].sum())],
            "train_docs": [int(is_train.sum())],
        }
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches of about ``chunk_bytes``, split by the ``deleted`` flag."""
    buffers: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
    for batch in batches:
        for is_deleted, buffer in buffers.items():
            if len(matching := batch.filter(pc.equal(batch["deleted"], is_deleted))):
                buffer.append(matching)
            if sum(part.nbytes for part in buffer) >= chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer.clear()
    yield from (pa.concat_batches(buffer) for buffer in buffers.values() if buffer)


def _make_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk_index, docs in enumerate(_rebatch(batches, chunk_bytes)):
        yield _make_chunk(docs, chunk_index)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            chunk = _read_chunk(batch, index)
            keys, inverse = chunk.distinct(n)
            train_indices = inverse[np.repeat(chunk.trained, chunk.lengths)]
            counts = np.bincount(train_indices, minlength=len(keys))
            shard_ids = ((keys >> 32) * shards >> 32).astype(np.int32)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "chunk": pa.repeat(batch["chunk"][index], len(shard_slices)),
                    "deleted": pa.repeat(batch["deleted"][index], len(shard_slices)),
                    "keys": [
                        _pack_sorted(keys[shard_slice]) for shard_slice in shard_slices
                    ],
                    "counts": [
                        _pack(counts[shard_slice]) for shard_slice in shard_slices
                    ],
                }
            )


def _serve_count_requests(questions: pa.Table) -> pa.Table:
    configure_allocator()
    request_keys = [_unpack_sorted(keys) for keys in questions["keys"]]
    sizes = np.array([len(keys) for keys in request_keys])
    _, inverse = _unique_with_inverse(np.concatenate(request_keys))
    counts = np.concatenate([_unpack(counts) for counts in questions["counts"]])
    is_deleted = questions["deleted"].to_numpy()
    totals = np.bincount(inverse, counts)
    undeleted_totals = np.bincount(inverse, counts * np.repeat(~is_deleted, sizes))
    request_indices = np.split(inverse, lengths_to_offsets(sizes)[1:-1])
    deleted_indices = (
        indices if flag else indices[:0]
        for indices, flag in zip(request_indices, is_deleted, strict=True)
    )
    return pa.table(
        {
            "shard": questions["shard"],
            "chunk": questions["chunk"],
            "totals": [_pack(totals[indices]) for indices in request_indices],
            "undeleted": [
                _pack(undeleted_totals[indices]) for indices in deleted_indices
            ],
            "distinct": [int(np.count_nonzero(totals))]
            + [0] * (len(request_indices) - 1),
        }
    )


ChunkReader = Callable[[Chunk, list[np.ndarray]], pa.Table]


def _read_with_counts(
    rows: pa.Table, responses: pa.Table, reader: ChunkReader, count_col: str
) -> pa.Table:
    chunk, counts = _read_chunk(rows, 0), []
    for n in sorted(pc.unique(responses["n"]).to_pylist()):
        shard_counts = responses.filter(pc.equal(responses["n"], n)).sort_by("shard")[
            count_col
        ]
        counts.append(
            np.concatenate([_unpack(packed) for packed in shard_counts])[
                chunk.distinct(n)[1]
            ]
        )
    return reader(chunk, counts)


class CorpusTotals(NamedTuple):
    """Token and document counts, plus the vocabulary size of the full training set."""

    tokens: int
    documents: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """Chunks materialized to shared storage, with their count responses for each n-gram order."""

    chunks: MaterializedTable
    answers: list[MaterializedTable]

    def totals(self, without_deleted: bool = False) -> CorpusTotals:
        """Return the token count, document count and vocabulary size of the training set."""
        prefix = "undeleted" if without_deleted else "train"
        sizes = [
            self.chunks.measures[f"{prefix}_{unit}"] for unit in ("tokens", "docs")
        ]
        return CorpusTotals(*sizes, self.answers[0].measures["distinct"])

    def map(
        self, reader: ChunkReader, schema: str, deleted_only: bool = False
    ) -> DataFrame:
        """Apply ``reader`` to each chunk and its per-token n-gram counts (one array per order).

        With ``deleted_only``, process only held-out chunks, using counts from the remaining
        training text.
        """
        responses_by_order = [
            table.rows.withColumn("n", F.lit(n))
            for n, table in enumerate(self.answers, 1)
        ]
        chunks, responses = self.chunks.rows, reduce(
            DataFrame.unionByName, responses_by_order
        )
        count_col = "undeleted" if deleted_only else "totals"
        num_tokens = self.chunks.measures["tokens"]
        if deleted_only:
            chunks = chunks.filter("deleted")
            responses = responses.join(chunks.select("chunk"), "chunk", "left_semi")
            num_tokens = self.totals().tokens - self.totals(without_deleted=True).tokens
        num_partitions = choose_num_partitions(chunks.sparkSession, num_tokens)
        left, right = (
            df.repartition(num_partitions, "chunk").groupBy("chunk")
            for df in (chunks, responses.select("chunk", "n", "shard", count_col))
        )
        return left.cogroup(right).applyInArrow(
            lambda rows, chunk_responses: _read_with_counts(
                rows, chunk_responses, reader, count_col
            ),
            schema,
        )


def count_ngrams(
    docs: DataFrame, order: int, chunk_bytes: int = 6 << 20, shard_keys: int = 1_200_000
) -> CountedCorpus:
    """Count n-grams up to ``order`` in a DataFrame of ``(doc_id, text, trained, deleted)``.

    Only ``doc_id`` may be null. Text is ASCII-lowercased and split on ASCII whitespace, and an end
    token is appended. Each task holds about ``chunk_bytes`` of text or ``shard_keys`` n-grams at a
    time; neither setting affects the counts.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    metric_cols = {
        name: F.col(name) for name in ("tokens", "train_tokens", "train_docs")
    }
    for unit in ("tokens", "docs"):
        metric_cols[f"undeleted_{unit}"] = F.when(
            ~F.col("deleted"), F.col(f"train_{unit}")
        )
    chunks = store(
        docs.mapInArrow(partial(_make_chunks, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA),
        **{name: F.zeroifnull(F.sum(value)) for name, value in metric_cols.items()},
    )
    num_partitions = choose_num_partitions(spark, chunks.measures["tokens"])
    shards = num_partitions * max(
        math.ceil(chunks.measures["tokens"] / shard_keys / num_partitions), 1
    )
    responses = []
    for n in range(1, order + 1):
        requests = chunks.rows.mapInArrow(
            partial(_build_count_requests, n=n, shards=shards), _REQUEST_SCHEMA
        )
        routed = requests.withColumn("task", F.col("shard") % num_partitions)
        by_shard = routed.repartitionById(num_partitions, "task").groupBy(
            "task", "shard"
        )
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            distinct_count = F.zeroifnull(F.sum("distinct"))
            responses.append(
                store(
                    by_shard.applyInArrow(_serve_count_requests, _RESPONSE_SCHEMA),
                    distinct=distinct_count,
                )
            )
    return CountedCorpus(chunks, responses)
