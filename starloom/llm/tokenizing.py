"""Encode Arrow batches of texts as token ids using the tokenizers library.

Ids are packed into binary values of little-endian unsigned 32-bit integers, the same format that training files
use.
"""

import os
import re
import string
import struct
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from starloom.llm.batches import split_bytes, flatten_bytes, is_ascii_space

ID_TYPE = np.dtype("<u4")

# Per-worker cache limits: the number of segments (about 150 bytes each) and the length of a cached segment.
_MEMO_SEGMENTS = 680_000
_MAX_CACHED_SEGMENT_BYTES = 48
# The letters of the Latin, Greek and Cyrillic blocks, none of which combines with another when normalized.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = "Two  words,\n\nit's a\ttest: 12 \n of the. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8, which tokenizers reject, replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


class Encoder:
    """A caching tokenizer wrapper that encodes each distinct word once. Tokens must not span word boundaries.

    Texts are split into segments before each whitespace character that precedes a word, and between a letter and
    punctuation. Broadcast the encoder so that each worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_json: str):
        """``tokenizer_json`` is a tokenizer in the library's JSON format. Its truncation and padding are ignored."""
        self._definition = tokenizer_json
        self._memo: dict[bytes, bytes] = {}
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != self._encode_segment(
            _PROBE_TEXT.encode()
        ):
            raise ValueError(
                "The tokenizer must treat each word, with the white space before it, on its own"
            )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_memo": {}}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Nulls are treated as empty strings."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_boundary_mask(data, text_offsets)
        is_boundary[text_offsets] = True
        before_punctuation = np.flatnonzero(self._is_closing_mark[data[1:]])
        is_boundary[before_punctuation + 1] |= _byte_mask(string.ascii_letters)[
            data[before_punctuation]
        ]
        segment_offsets = np.flatnonzero(is_boundary)
        segments = split_bytes(data, segment_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return split_bytes(ids, id_offsets[segment_offsets.searchsorted(text_offsets)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _is_closing_mark(self) -> np.ndarray:
        """Byte mask of word-ending punctuation, excluding the apostrophe and characters used in special tokens."""
        return _byte_mask(
            set(string.punctuation).difference("'", *self._added_tokens())
        )

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """A regex for segments that form a single pre-token, and a table mapping their characters to model input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        letters = "".join(
            letter for letter in _LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
        )
        char_map = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in letters
        } | {32: "".join(pre_tokenize(" a"))[:-1]}
        probe_word = f" {letters}{letters[::-1]}"
        supports_fast_path = pre_tokenize(probe_word) == [
            probe_word.translate(char_map)
        ] and not any(token.strip().isalpha() for token in self._added_tokens())
        return re.compile(f" [{letters}]+" if supports_fast_path else "(?!)"), char_map

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _look_up(self, unique_segments: pa.Array) -> pa.Array:
        segments = unique_segments.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._memo.get, segments), object, len(segments))
        misses = np.flatnonzero(np.equal(packed_ids, None))
        packed_ids[misses] = np.fromiter(
            map(self._encode_segment, segments[misses]), object, len(misses)
        )

        to_cache = misses[
            pc.binary_length(unique_segments).to_numpy()[misses]
            <= _MAX_CACHED_SEGMENT_BYTES
        ][:_MEMO_SEGMENTS]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(len(self._memo) + len(to_cache) - _MEMO_SEGMENTS):
            self._memo.popitem()
        self._memo.update(zip(segments[to_cache], packed_ids[to_cache]))
        return pa.array(packed_ids, pa.large_binary())

    def _encode_segment(self, segment: bytes) -> bytes:
        """Encode one segment. Plain words skip normalization and pre-tokenization, which would cost twice as much."""
        text, (plain_word_pattern, char_map) = segment.decode(), self._plain_words
        if plain_word_pattern.fullmatch(text):
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(text.translate(char_map))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _word_boundary_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that precede a word in the same text, plus one entry for the end.

    In UTF-8, all non-ASCII whitespace characters start with 0xC2, 0xE1, 0xE2 or 0xE3.
    """
    starts_word = np.append(
        (data > 32) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3)), [False, False]
    )
    starts_word[text_offsets] = False
    return np.append(is_ascii_space(data), False) & starts_word[1:]
