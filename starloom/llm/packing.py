"""Best-fit packing of documents into training sequences, splitting only documents that exceed the capacity.

Spark tokenizes the documents, builds a histogram of chunk lengths and ranks the chunks within each length. A plan
computed from the histogram alone maps each rank to a sequence and offset. The whole corpus is therefore packed as
a single bin-packing problem, and the result doesn't depend on partitioning.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.llm.batches import (
    split_bytes,
    flatten_bytes,
    concat_ranges,
    broadcast_model,
    slice_batches,
)
from starloom.llm.packing_plan import Run, plan_runs
from starloom.llm.tokenizing import ID_TYPE, Encoder, valid_text
from starloom.operators.ordering import with_position
from starloom.session import create_small_df
from starloom.sources.scratch import materialize

CAPACITY = 2048


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize and chunk ``docs`` (``doc_id, text``), then pack the chunks into training sequences."""
    return assemble_sequences(
        assign_chunks(
            split_into_chunks(docs, tokenizer_path, capacity, eos_id), capacity
        )
    )


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``packed_ids`` (little-endian unsigned 32-bit integers). The tokenizer JSON file is read on the driver.

    A null or empty text produces only ``eos_id``, and invalid UTF-8 is replaced with U+FFFD. Texts are never
    truncated. Each row is a separate document, regardless of ids or duplicates. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = broadcast_model(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts_df = docs.select("doc_id", valid_text())
    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, packed_ids binary"
    )
    output_schema = StructType([texts_df.schema[0], *chunk_schema])

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            data, byte_offsets = flatten_bytes(encoder.value.encode(batch["text"]))
            token_ids = np.insert(
                data.view(ID_TYPE), byte_offsets[1:] // ID_TYPE.itemsize, eos_id
            )
            n_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize + 1
            n_chunks = -(-n_tokens // capacity)
            row_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(n_tokens[row_idx] - chunk_idx * capacity, capacity)
            packed_ids = split_bytes(
                token_ids, np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            )
            columns = [
                batch[0].take(row_idx),
                chunk_idx.astype(np.int32),
                chunk_idx * capacity,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return texts_df.mapInArrow(tokenize_and_chunk, output_schema)


def assign_chunks(chunks_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks_df`` (``doc_id, piece, length``), both zero-based with no gaps.

    Chunks of equal length are assigned in ``doc_id, piece`` order, null ids first. Duplicate rows each get their own
    slot. Other columns are shuffled once, and are preserved unless they collide with an output column. Empty input
    returns an empty DataFrame.
    """
    # The hash breaks ties between distinct rows, and the serial number lets a large group of duplicates be split.
    sort_keys = ["doc_id", "piece", "row_hash", "serial"]
    keyed_df = materialize(
        chunks_df.drop("sequence_id", "offset")
        .select("length", "doc_id", "piece", struct("*").alias("row"))
        .withColumns(
            {"row_hash": xxhash64("row"), "serial": monotonically_increasing_id()}
        )
    )
    histogram = dict(keyed_df.groupBy("length").count().collect())

    # Each length adds a few groups of sequences, and filling a group at least halves its free space. The number of
    # runs is therefore O(capacity * log(capacity)), regardless of corpus size.
    schema = ", ".join(f"{name} bigint" for name in Run._fields)
    runs_df = create_small_df(
        chunks_df.sparkSession, plan_runs(histogram, capacity), schema
    )
    assignments_df = (
        with_position(keyed_df.drop("row"), ["length"], sort_keys)
        .join(broadcast(runs_df), "length")
        .withColumn("index", expr("position - 1 - first_rank"))
        .filter("index >= 0 AND index < pieces")
        .selectExpr(
            "serial",
            "first_sequence + index DIV per_sequence AS sequence_id",
            "first_offset + index % per_sequence * length AS offset",
        )
    )
    return keyed_df.join(assignments_df.hint("shuffle_hash"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Concatenate chunks in offset order, returning ``packed_ids, doc_ids, lengths`` for each ``sequence_id``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "packed_ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.packed_ids, X'', (joined, ids) -> concat(joined, ids)) AS packed_ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
