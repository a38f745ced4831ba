"""Tokenize a corpus into bit-packed shard files ordered by document id, and read them back.

Each task attempt writes uniquely named files, and a manifest that Spark commits last lists those of
the successful attempts. A lost executor can leave an orphaned file, but cannot corrupt the
corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    configure_allocator,
    batch_slices,
)
from linkrank.llm.text import limit_arrow_batch_size, tokenize_whitespace, sanitize_text
from linkrank.llm.token_files import ShardReader, ShardWriter
from linkrank.plans.lineage import store
from linkrank.plans.skew import RunningAggregate, with_running_aggregates
from linkrank.sources.filesystem import StoragePath

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "shard long, file string, start long, n_documents long, n_tokens long"
)
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = " ~ "
_IDS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a ``tokenizers`` definition file, and the end-of-document token id.

    Set ``drops_white_space`` for a tokenizer that only ever splits at whitespace and discards it.
    Each distinct word is then encoded once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    drops_white_space: bool = False


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each word. One joined string is fastest, if no word yields the separator id."""
        ids = self._encode(_SEPARATOR.join([*words, ""]))
        word_ends = np.flatnonzero(np.isin(ids, self._separator, kind="sort"))
        if len(self._separator) == 1 and len(word_ends) == len(words):
            return to_list_array(
                np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
            )
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), lengths)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode using the word cache; return the flattened ids and the token count per text."""
        words = tokenize_whitespace(texts)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._ids, *map(self._encode_words, chunks)]),
        )
        return words.replaced(self._ids.take(cache_indices))

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts; return the flattened ids and the token count per text."""
        ids = [self._encode(text) for text in texts.to_pylist()]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", folder)
    return FileSystem.from_uri(
        local_match[1] if local_match else re.sub("^s3[an]:", "s3:", folder)
    )


def _absolute_path(folder: str) -> str:
    return (
        folder.rstrip("/")
        if re.match(r"\w+:/", folder)
        else str(Path(folder).absolute())
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: TokenizerConfig,
    shared: Broadcast,
    bits: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so an encoder stored there keeps its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    encode = encoder.by_word if vocabulary.drops_white_space else encoder.by_text
    configure_allocator()
    task = TaskContext.get()
    fs, path = _resolve_filesystem(folder)
    for shard_index, first_batch in enumerate(batches := iter(batches)):
        name = f"tokens-{task.partitionId():07d}-{shard_index:05d}-{task.taskAttemptId()}.bin"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as file:
            writer = ShardWriter(file, bits)
            for batch in chain([first_batch], batches):
                ids, lengths = encode(batch["text"].cast(pa.string()))
                terminated_ids = np.insert(
                    ids, lengths_to_offsets(lengths)[1:], vocabulary.end_id
                )
                writer.add(batch["doc_id"], terminated_ids, lengths + 1)
                if writer.n_tokens * bits // 8 + 17 * writer.n_documents >= shard_bytes:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(shard, file, start, n_documents, n_tokens)``; ``start`` is a global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{_absolute_path(folder)}/{_MANIFEST}"
    )


def write_token_ids(
    docs: DataFrame,
    folder: str,
    vocabulary: TokenizerConfig,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize full texts into shards of up to about ``shard_bytes``; return the manifest.

    ``folder`` must not exist, and all executors must reach it through ``pyarrow.fs``. Documents are
    written by ascending ``doc_id``, nulls last, each followed by ``end_id``. A null or empty text
    yields only ``end_id``. Duplicate rows are kept, and different texts with the same id are
    ordered by their hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = _absolute_path(folder)
    if StoragePath(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    if not 0 <= vocabulary.end_id < 2**31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    limit_arrow_batch_size(spark)
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    max_id = max(
        1, vocabulary.end_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    shared = spark.sparkContext.broadcast({"definition": definition})
    write_partition = partial(
        _write_shards,
        folder=folder,
        vocabulary=vocabulary,
        shared=shared,
        bits=max_id.bit_length(),
        shard_bytes=shard_bytes,
    )
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Include the input partition id in the sort key so that duplicate rows can spread over tasks.
    df = df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = store(
        sorted_df.mapInArrow(
            write_partition, "file string, n_documents long, n_tokens long"
        )
    )
    shared.unpersist()
    aggs = {
        "shard": RunningAggregate.count(),
        "start": RunningAggregate.sum(F.col("n_tokens")),
    }
    with_running_aggregates(files.rows, [], ["file"], **aggs).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    files.release()
    return read_manifest(spark, folder)


def _read_shard_documents(
    shard: ShardReader, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(shard.starts)
    for batch in batch_slices(lengths, _IDS_PER_READ):
        flat_ids = shard.ids(shard.starts[batch.start], shard.starts[batch.stop])
        if as_bytes:
            ids_per_doc = np.split(flat_ids, lengths_to_offsets(lengths[batch])[1:-1])
            ids = pa.array(
                [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
            )
        else:
            ids = to_list_array(flat_ids.view("<i4"), lengths[batch])
        columns = [
            shard.doc_ids[batch],
            start + shard.starts[batch],
            lengths[batch],
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_ids(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read the output of :func:`write_token_ids` as ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's global token offset. ``ids`` is an array or, with ``as_bytes``, a
    binary column of little-endian 32-bit integers.
    """
    folder = _absolute_path(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_shard_documents(
                    ShardReader(file), entry["start"], as_bytes
                )

    manifest = read_manifest(spark, folder)
    partitioned = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )
