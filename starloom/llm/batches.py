"""Helpers for processing Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType
from xxhash import xxh3_64_intdigest

# Memory usage is tens of times the input text size, so batches are processed in slices of this size.
SLICE_SIZE = 2 << 20


class _PickleByValue:
    """Wrapper that pickles a value along with its class definitions, which a plain broadcast would omit."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object defined in this package. Its size must not depend on the corpus."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of up to ``SLICE_SIZE`` bytes or items in ``column``, plus one row."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_func(batch[column]).fill_null(0).to_numpy()
        starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_SIZE, return_index=True)[
            1
        ]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch[start:end]


def make_text_udf(
    func: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's text as bytes (empty for null) and any other values."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*args) for args in _iter_row_arguments(columns)], arrow_type
        )

    # Mark as nondeterministic so the optimizer doesn't duplicate the call in a filter or for each field access.
    return arrow_udf(apply, spark_type).asNondeterministic()


def explode_texts(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Explode each row into the rows produced by ``func``, preserving the ``keys`` columns.

    ``func`` receives the values of ``input_cols``, the first being text as bytes (empty for null), and returns one
    numpy array for each column of ``schema``.
    """
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0]):
            results = [
                func(*args)
                for args in _iter_row_arguments([batch[name] for name in input_cols])
            ]
            row_indices = np.repeat(
                np.arange(len(results)), [len(arrays[0]) for arrays in results]
            )
            columns = [
                *batch.select(keys).take(row_indices).columns,
                *map(np.concatenate, zip(*results)),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return df.mapInArrow(explode_batches, output_schema)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``, without copying the bytes."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def _iter_row_arguments(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    texts, *other_columns = columns
    for text, *values in zip(texts.cast(pa.large_binary()), *other_columns):
        yield text.as_py() or b"", *(value.as_py() for value in values)
