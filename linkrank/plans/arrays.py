"""DataFrames that store a few large arrays per partition key, chunked into rows of bounded size."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from linkrank.plans.locality import HOME

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Row = dict[str, Any]

_MAX_VALUES_PER_ROW = 2**17
_SHUFFLE_CHUNK_BYTES = 2**24
_SCHEMA = pa.schema(
    {
        HOME: pa.int64(),
        "name": pa.string(),
        "sender": pa.int64(),
        "start": pa.int64(),
        "data": pa.binary(),
        "measures": pa.map_(pa.string(), pa.float64()),
    }
)


def _integer_column_paths(schema: pa.Schema) -> Iterator[str]:
    """Yield the Parquet paths of the integer and list-of-integer columns."""
    for field in schema:
        is_list = pa.types.is_list(field.type)
        value_type = field.type.value_type if is_list else field.type
        if pa.types.is_integer(value_type):
            yield f"{field.name}.list.element" if is_list else field.name


def _encode(table: pa.Table) -> bytes:
    """Serialize to Parquet, using byte stream split on integers so their high bytes compress."""
    sink = pa.BufferOutputStream()
    integer_paths = list(_integer_column_paths(table.schema))
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", use_byte_stream_split=integer_paths, **options
    )
    return sink.getvalue().to_pybytes()


def _decode(data: pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)


def _candidate_encodings(values: np.ndarray | pa.ChunkedArray) -> Iterator[pa.Table]:
    """Yield a single-column table and, for doubles, also a table with one column per byte plane.

    The byte planes compress better unless values repeat.
    """
    yield (table := pa.table({"values": values}))
    if table.schema.types == [pa.float64()]:
        byte_planes = table.column(0).to_numpy().view(np.uint8).reshape(-1, 8).T
        yield pa.table(
            {str(i): [plane.tobytes()] for i, plane in enumerate(byte_planes)}
        )


def _restore_values(table: pa.Table) -> pa.ChunkedArray:
    if table.num_columns == 1:
        return table.column(0)
    byte_planes = [
        np.frombuffer(b"".join(plane.to_pylist()), np.uint8) for plane in table.columns
    ]
    return pa.chunked_array([np.stack(byte_planes, axis=1).view(np.float64).ravel()])


class PartitionArrays:
    """The named arrays of one partition key. Chunks are concatenated by sender, then by offset.

    Arrays are decoded on every access, so a task keeps only the ones it is using decoded in memory.
    """

    def __init__(self, partition_key: int, rows: pa.Table) -> None:
        self.home = partition_key
        self._parts: dict[str, list[tuple[int, int, pa.Buffer]]] = defaultdict(list)
        metadata = [rows[name].to_pylist() for name in ("name", "sender", "start")]
        for name, sender, start, data in zip(*metadata, rows["data"], strict=True):
            self._parts[name].append((sender, start, data.as_buffer()))

    def __contains__(self, name: str) -> bool:
        return name in self._parts

    def __getitem__(self, name: str) -> np.ndarray:
        """Return the named numeric array, or an empty array if it is missing."""
        return self.column(name).to_numpy() if name in self else np.empty(0)

    def column(self, name: str) -> pa.ChunkedArray:
        """Return the named Arrow array, which may be of any type but must exist."""
        parts = map(_restore_values, self._tables(name))
        return pa.chunked_array([chunk for part in parts for chunk in part.chunks])

    def table(self, name: str) -> pa.Table:
        """Return the named table sent by :func:`shuffle_compressed`, which must exist."""
        return pa.concat_tables(self._tables(name))

    def _tables(self, name: str) -> list[pa.Table]:
        parts = sorted(self._parts[name], key=lambda part: part[:2])
        return [_decode(data) for *_, data in parts]

    def send(
        self, partition_key: int, name: str, values: np.ndarray | pa.ChunkedArray
    ) -> Iterator[Row]:
        """Encode an array as rows addressed to the given partition key."""
        for start in range(0, len(values), _MAX_VALUES_PER_ROW):
            data = min(
                map(
                    _encode,
                    _candidate_encodings(values[start : start + _MAX_VALUES_PER_ROW]),
                ),
                key=len,
            )
            yield {
                HOME: partition_key,
                "name": name,
                "sender": self.home,
                "start": start,
                "data": data,
            }

    def keep(self, name: str, values: np.ndarray | pa.ChunkedArray) -> Iterator[Row]:
        """Encode an array as rows that stay in this partition."""
        return self.send(self.home, name, values)

    def report(self, metrics: Mapping[str, float]) -> Row:
        """Return a metrics-only row whose ``measures`` column Spark can aggregate."""
        return {HOME: self.home, "measures": list(metrics.items())}


def filter_arrays_by_name(
    arrays: DataFrame, names: Sequence[str], *prefixes: str
) -> DataFrame:
    """Return the arrays whose name is in ``names`` or starts with one of the prefixes."""
    condition = F.col("name").isin(*names)
    for prefix in prefixes:
        condition |= F.col("name").startswith(prefix)
    return arrays.where(condition)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SHUFFLE_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def shuffle_compressed(name: str, rows: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle rows by ``HOME`` as compressed tables instead of individual records."""
    sort_keys = [(column, "ascending") for column in (HOME, rows.drop(HOME).columns[0])]

    def compress_batches(batches):
        for table in _coalesce_batches(batches):
            table = table.sort_by(sort_keys)
            key_ranges = np.unique(
                table[HOME].to_numpy(), return_index=True, return_counts=True
            )
            table, metadata = table.drop_columns(HOME), {
                "name": name,
                "sender": 0,
                "start": 0,
            }
            encoded_rows = [
                {
                    HOME: partition_key,
                    **metadata,
                    "data": _encode(table.slice(start, length)),
                }
                for partition_key, start, length in zip(*key_ranges, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(encoded_rows, _SCHEMA)

    return rows.mapInArrow(compress_batches, from_arrow_schema(_SCHEMA)).repartition(
        num_partitions, HOME
    )


def map_partition_arrays(
    func: Callable[[PartitionArrays], Iterable[Row]], arrays: DataFrame
) -> DataFrame:
    """Apply ``func`` to the arrays of each partition key, keeping its output under the same key.

    This uses an aggregate UDF because Spark loses the ``HOME`` partitioning after ``applyInArrow``.
    """
    return_type = pa.list_(pa.struct(_SCHEMA.remove(0)))

    def apply(*columns: pa.Array) -> pa.Scalar:
        rows = pa.table(list(columns), names=_SCHEMA.names)
        return pa.scalar(
            list(func(PartitionArrays(rows[HOME][0].as_py(), rows))), return_type
        )

    agg_expr = F.arrow_udf(apply, from_arrow_type(return_type))(*_SCHEMA.names)
    return (
        arrays.groupBy(HOME).agg(agg_expr.alias("rows")).select(HOME, F.inline("rows"))
    )


def map_and_shuffle_arrays(
    func: Callable[[PartitionArrays], Iterable[Row]],
    arrays: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Apply ``func`` to the arrays of each partition key and shuffle its output by destination."""

    def apply(key, rows):
        return pa.Table.from_pylist(
            list(func(PartitionArrays(key[0].as_py(), rows))), _SCHEMA
        )

    messages = arrays.groupBy(HOME).applyInArrow(apply, from_arrow_schema(_SCHEMA))
    return messages.repartition(num_partitions, HOME)


def arrays_to_rows(arrays: DataFrame, schema: StructType) -> DataFrame:
    """Unpack the equal-length arrays named in ``schema`` into rows. It may include ``HOME``."""
    column_names = schema.names
    array_names = [name for name in column_names if name != HOME]

    def unpack(key, rows):
        partition = PartitionArrays(key[0].as_py(), rows)
        table = pa.table({name: partition.column(name) for name in array_names})
        return table.append_column(HOME, pa.repeat(key[0], table.num_rows)).select(
            column_names
        )

    return (
        filter_arrays_by_name(arrays, array_names)
        .groupBy(HOME)
        .applyInArrow(unpack, schema)
    )
