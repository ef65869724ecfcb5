import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from starloom.llm import tokenizing
from starloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode, round_trip
from starloom.llm.jobs import BYTE_RANKS, PACKING_TOKENIZER
from starloom.llm.tokenizing import Encoder, resolve_tokenizer_path
from starloom.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def by_ranks() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(BYTE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_boundary_texts(count: int) -> list[str]:
    """Generate random mixes of whitespace, punctuation, Unicode scripts and contractions to exercise token boundaries."""
    fragments = [
        *"    \n\n\t\r\v\f\x1c\x85\xa0  　",
        "'s",
        "'",
        "the",
        "Ab",
        "12",
        "!?",
        ".",
        "<|endoftext|>",
    ]
    fragments += [*"ẹ́İßΣ中각Åﬁ̈́\U0001f600…\x00", "aaaaaaa", "======"]
    rng = random.Random(count)
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    words = " ".join(
        "".join(rng.choices(letters, k=rng.randrange(1, 6))) for _ in range(count)
    )
    return [
        words,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)),
    ]


def unpack_token_ids(packed_ids: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.to_pylist()]


def test_token_ids_match_tiktoken_on_boundary_cases(bpe, by_ranks):
    texts = [*generate_boundary_texts(5000), " ".join(map(chr, range(1, 0x800)))]
    assert unpack_token_ids(bpe.encoder.encode(pa.array(texts))) == list(
        map(by_ranks.encode_ordinary, texts)
    )


@pytest.mark.parametrize("memo_segments", [50, 100_000])
def test_memoization_does_not_change_token_ids(monkeypatch, memo_segments):
    monkeypatch.setattr(tokenizing, "_MEMO_SEGMENTS", memo_segments)
    tokenizer_json = Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        generate_boundary_texts(4000),
        generate_boundary_texts(4001),
        [""],
        [],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            unpack_token_ids(encoder.encode(pa.array(texts, pa.string()))) == expected
        )


def test_rejects_tokenizer_with_cross_word_merges():
    with pytest.raises(ValueError, match="on its own"):
        Encoder(Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).to_str())


def test_round_trip_handles_edge_case_rows(spark, bpe, by_ranks):
    result_df = round_trip(
        with_clashing_columns(
            make_documents_df(spark, EDGE_CASE_DOCS), "bytes", "packed_ids"
        ),
        bpe,
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS]
    expected = [
        (i, np.array(by_ranks.encode_ordinary(text), "<u4").tobytes(), text.encode())
        for i, text in texts
    ]
    assert collect_sorted_rows(result_df, "doc_id", "packed_ids", "bytes") == sort_rows(
        expected
    )


def test_offsets_match_reference_tokenizer_and_decode_restores_text(spark, bpe):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [*enumerate(generate_boundary_texts(200)), (-1, None)]
    encoded_df = encode(make_documents_df(spark, rows), bpe)
    actual = {
        row.doc_id: (row.ids, list(zip(row.starts, row.ends)))
        for row in encoded_df.collect()
    }
    expected = {doc_id: tokenizer.encode(text or "") for doc_id, text in rows}
    assert actual == {
        doc_id: (encoding.ids, encoding.offsets)
        for doc_id, encoding in expected.items()
    }
    assert collect_sorted_rows(decode(encoded_df, bpe), "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_round_trip_matches_encode_then_decode(spark, bpe):
    docs_df = make_documents_df(
        spark, [*enumerate(generate_boundary_texts(200)), (-1, None), (-2, "")]
    ).coalesce(2)
    encoded_df = encode(docs_df, bpe)
    expected = {
        row.doc_id: row.asDict()
        for row in encoded_df.join(decode(encoded_df, bpe), "doc_id").collect()
    }
    actual = {row.doc_id: row.asDict() for row in round_trip(docs_df, bpe).collect()}
    for row in actual.values():
        row["ids"] = np.frombuffer(row.pop("packed_ids"), "<u4").tolist()
    assert actual == expected


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, bpe, by_ranks
):
    ids = by_ranks.encode_ordinary("a\U0001f600")
    rows = [(1, ids), (2, ids[:-1]), (3, None), (4, []), (5, [ids[0], None, -1, 10**6])]
    assert collect_sorted_rows(
        decode(create_small_df(spark, rows, "doc_id bigint, ids array<int>"), bpe), "*"
    ) == [
        (1, b"a\xf0\x9f\x98\x80", "a\U0001f600"),
        (2, b"a\xf0\x9f\x98", "a�"),
        (3, b"", ""),
        (4, b"", ""),
        (5, "a���".encode(), "a���"),
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, bpe):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert round_trip(invalid_df, bpe).first()["bytes"] == "a�b".encode()
