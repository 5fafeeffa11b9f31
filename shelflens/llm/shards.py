"""Shuffle many small numeric records in columnar form, as one row of arrays per shard instead of one row per record."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelflens.llm.arrays import (
    from_byte_buffer,
    cut_lists,
    to_byte_buffer,
    run_offsets,
)
from shelflens.llm.words import mix64

ColumnArrays = dict[str, np.ndarray]

_BATCHES_PER_CHUNK = 50


def partition_records(
    columns: ColumnArrays,
    key: str,
    shards: int,
    split_fn: Callable[..., pa.Array] = cut_lists,
) -> pa.RecordBatch:
    """Hash-partition records on the 64-bit column ``key``, returning one row per non-empty ``shard``."""
    shard_ids = mix64(columns[key]) % shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    offsets = run_offsets(shard_ids[order])
    shard_columns = {
        name: split_fn(column.take(order), offsets) for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[order[offsets[:-1]]]} | shard_columns)


def partition_records_binary(
    columns: ColumnArrays, key: str, shards: int
) -> pa.RecordBatch:
    """Like ``partition_records``, but pack each array as binary, which Spark copies in bulk instead of per element.

    A column may also be an Arrow array with one binary value per record; these are concatenated within each shard.
    """

    def split_to_binary(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        if isinstance(values, np.ndarray):
            return from_byte_buffer(values, offsets * values.itemsize)
        data, byte_offsets = to_byte_buffer(values)
        return from_byte_buffer(data, byte_offsets[offsets])

    return partition_records(columns, key, shards, split_to_binary)


def binary_shard_schema(*columns: str) -> str:
    """Return the output schema of ``partition_records_binary`` for the given columns."""
    return ", ".join(["shard bigint", *(f"{name} binary" for name in columns)])


def partition_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Apply ``partition_records_binary`` to a DataFrame without nulls.

    Array columns must have equal lengths within a row, and are exploded into one record per element.
    """
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(
            islice(batches, 1 if array_columns else _BATCHES_PER_CHUNK)
        ):
            table = pa.Table.from_batches(chunk)
            records_per_row = (
                pc.list_value_length(table[array_columns[0]]).to_numpy()
                if array_columns
                else 1
            )
            columns = {
                name: (
                    pc.list_flatten(column).to_numpy()
                    if name in array_columns
                    else np.repeat(column.to_numpy(), records_per_row)
                )
                for name, column in zip(table.column_names, table.columns)
            }
            yield partition_records_binary(columns, key, shards)

    return df.mapInArrow(partition_batches, binary_shard_schema(*df.columns))


def map_shards(
    sharded_df: DataFrame,
    func: Callable[[ColumnArrays], pa.RecordBatch],
    schema: str,
    dtypes: Mapping[str, type],
) -> DataFrame:
    """Group the output of ``partition_records_binary`` by shard, decode it as ``dtypes`` and apply ``func``.

    Each shard is loaded into memory in full, so use this only when every key is known to have few records.
    """
    column_names = sharded_df.columns[1:]

    def process_shard(table: pa.Table) -> pa.Table:
        buffers = {
            name: np.concatenate(
                [to_byte_buffer(chunk)[0] for chunk in table[name].chunks]
            )
            for name in column_names
        }
        return pa.table(
            func({name: values.view(dtypes[name]) for name, values in buffers.items()})
        )

    return sharded_df.groupBy("shard").applyInArrow(process_shard, schema)


def sum_by_key(tables: Iterable[pa.Table], *keys: str) -> pa.Table:
    """Sum the other columns by ``keys``. Aggregates whenever the row count doubles, so memory scales with the result."""

    def aggregate(partials: list[pa.Table]) -> pa.Table:
        value_columns = [name for name in partials[0].column_names if name not in keys]
        sums = (
            pa.concat_tables(partials)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in value_columns])
        )
        return sums.rename_columns({f"{name}_sum": name for name in value_columns})

    partials: list[pa.Table] = []
    for table in tables:
        partials.append(table)
        if sum(map(len, partials)) > 2 * len(partials[0]):
            partials = [aggregate(partials)]
    return aggregate(partials)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. It should scale with the data, so it also serves as a shard count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
