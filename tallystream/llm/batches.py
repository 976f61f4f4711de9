"""Helpers for running Python functions over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallystream.session import ship_package

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema | StructType
) -> DataFrame:
    """Ship this package to the executors and apply one of its functions with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        func, from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )


def slice_batch(batch: pa.RecordBatch, row_bytes: np.ndarray) -> Batches:
    """Split a batch into slices of at most ``SLICE_BYTES`` plus one row."""
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_text_batches(batches: Batches, column: str = "text") -> Batches:
    """Split each batch into slices based on the byte size of ``column``."""
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def batch_from_rows(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a possibly empty iterable of tuples."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. n - 1`` for each length ``n``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
