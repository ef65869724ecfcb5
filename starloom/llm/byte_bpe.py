"""Byte-level BPE: encode text to token ids with character offsets, and decode token ids to text.

The tokenizers library merges characters, not bytes, so each byte is mapped to one printable character.
Decoding inverts that mapping. A token may end in the middle of a multi-byte character, so a text's tokens are
concatenated as bytes before being decoded as UTF-8.
"""

import base64
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from starloom.llm.batches import (
    split_bytes,
    flatten_bytes,
    broadcast_model,
    slice_batches,
)
from starloom.llm.tokenizing import ID_TYPE, Encoder, valid_text

# GPT-2's pre-tokenization pattern. Merges never cross the boundaries of a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OFFSETS_SCHEMA = "starts array<int>, ends array<int>"


def build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    )


class ByteBpe:
    """Byte-level BPE tokenizer in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte needs a rank")
        alphabet = build_byte_alphabet()
        vocabulary = {
            token.decode("latin-1").translate(alphabet): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_index in range(1, len(token))
            if token[:split_index] in vocabulary and token[split_index:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.encoder = Encoder(tokenizer.to_str())

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in vocabulary.items()
        }
        # The last entry is the fallback for out-of-vocabulary ids.
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(i, replacement) for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ids and their start and end character offsets for each text, as three list arrays."""
        data, byte_offsets = flatten_bytes(self.encoder.encode(texts))
        ids = data.view(ID_TYPE)
        row_offsets = byte_offsets // ID_TYPE.itemsize
        return [
            pa.ListArray.from_arrays(row_offsets, values.astype(np.int32))
            for values in (ids, *self._offsets(ids, row_offsets))
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        row_offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        data, byte_offsets = self._spelled_tokens(
            ids.flatten().fill_null(-1).to_numpy()
        )
        return split_bytes(data, byte_offsets[row_offsets])

    def _offsets(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) character offsets within its text."""
        data, byte_offsets = self._spelled_tokens(ids)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = np.append(0, np.cumsum(is_char_start))[byte_offsets]
        text_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        return (
            char_offsets[:-1] - ~is_char_start[byte_offsets[:-1]] - text_starts,
            char_offsets[1:] - text_starts,
        )

    def _spelled_tokens(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unknown_id = len(self._spellings) - 1
        return flatten_bytes(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )


def encode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``), returning ``doc_id`` and the arrays ``ids``, ``starts`` and ``ends``.

    Character offsets are end-exclusive; a character split across tokens is included in each token's span.
    No special tokens are added, and ties between merges are resolved left to right.

    Null and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated.
    Rows are encoded independently, regardless of their ids or duplicates. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    return _apply_tokenizer(
        docs.select("doc_id", valid_text()),
        bpe,
        ByteBpe.encode,
        f"ids array<int>, {_OFFSETS_SCHEMA}",
    )


def decode(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``encoded`` (``doc_id, ids``), returning ``doc_id``, the tokens' raw ``bytes`` and their ``text``.

    Incomplete characters become U+FFFD in ``text``. Null or unknown token ids become U+FFFD in both columns.
    A null array is treated as empty. Rows are otherwise handled as in ``encode``.
    """
    decoded = _apply_tokenizer(
        encoded.select("doc_id", "ids"),
        bpe,
        lambda tokenizer, ids: [tokenizer.decode(ids)],
        "bytes binary",
    )
    return _with_text(decoded)


def round_trip(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, so the token ids can be stored and verified as lossless.

    Returns the columns of both, with the ids as ``packed_ids`` (little-endian unsigned 32-bit integers). Rows are
    handled as in ``encode``.
    """

    def encode_and_decode(tokenizer: ByteBpe, texts: pa.Array) -> list[pa.Array]:
        ids, starts, ends = tokenizer.encode(texts)
        packed_ids = split_bytes(
            ids.values.to_numpy().astype(ID_TYPE),
            ids.offsets.to_numpy() * ID_TYPE.itemsize,
        )
        return [packed_ids, starts, ends, tokenizer.decode(ids)]

    texts = docs.select("doc_id", valid_text())
    return _with_text(
        _apply_tokenizer(
            texts,
            bpe,
            encode_and_decode,
            f"packed_ids binary, {_OFFSETS_SCHEMA}, bytes binary",
        )
    )


def _with_text(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def _apply_tokenizer(
    df: DataFrame,
    bpe: ByteBpe,
    transform: Callable[[ByteBpe, pa.Array], list],
    schema: str,
) -> DataFrame:
    """Pass the first of two columns through, and replace the second with the columns ``transform`` derives from it."""
    broadcast_bpe = broadcast_model(df.sparkSession, bpe)
    input_col = df.columns[1]
    output_schema = StructType([df.schema[0], *StructType.fromDDL(schema)])

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_col):
            yield pa.record_batch(
                [batch[0], *transform(broadcast_bpe.value, batch[input_col])],
                names=output_schema.names,
            )

    return df.mapInArrow(transform_batches, output_schema)
