from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.jobs import PACKING_TOKENIZER
from starloom.llm.packing import split_into_chunks, pack_documents, assign_chunks
from starloom.llm.packing_plan import (
    find_dominant_set,
    plan_runs,
    extract_dominant_sets,
)
from starloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def count_by_length(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


@cache
def fewest_sequences(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    length = lengths[-1]
    next_states = [(*rooms, capacity - length)]
    next_states += [
        (*rooms[:i], free_space - length, *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= length
    ]
    return min(
        fewest_sequences(lengths[:-1], capacity, tuple(sorted(state)))
        for state in next_states
    )


def sequential_best_fit(lengths: list[int], capacity: int) -> list[int]:
    token_counts = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            count for count in token_counts if count + length <= capacity
        ]:
            token_counts[token_counts.index(max(candidates))] += length
        else:
            token_counts.append(length)
    return token_counts


def count_sequence_tokens(
    assignments: list[tuple[int, int, int]], capacity: int
) -> list[int]:
    """Return sorted per-sequence token counts from (sequence_id, offset, length) tuples, asserting there are no gaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts))) and all(
        count <= capacity for count in token_counts.values()
    )
    return sorted(token_counts.values())


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([90, 20], [90]),
        ([50, 50, 1, 1, 1], [50, 50]),
        ([60, 35, 30, 25], [60, 35]),
        ([60, 35, 16, 15], [60, 35]),
        ([50, 30, 19, 18], [50, 30, 19]),
        ([50, 30, 25, 25, 15], None),
        ([50, 30, 10, 10, 10], None),
    ],
)
def test_find_dominant_set(lengths, expected):
    assert find_dominant_set(lengths[0], count_by_length(lengths, 100)) == expected


@hypothesis_settings
@given(st.lists(st.integers(4, 24), max_size=10))
def test_reduction_preserves_optimal_sequence_count(lengths):
    length_counts = count_by_length(lengths, 30)
    num_fixed_sequences = sum(
        copies for _, copies in extract_dominant_sets(length_counts)
    )
    remaining_lengths = tuple(np.repeat(np.arange(31), length_counts).tolist())
    assert num_fixed_sequences + fewest_sequences(
        remaining_lengths, 30
    ) == fewest_sequences(tuple(sorted(lengths)), 30)


@hypothesis_settings
@given(st.lists(st.integers(1, 40), max_size=120))
def test_bulk_plan_matches_sequential_best_fit(lengths):
    length_counts = count_by_length(lengths, 40)
    fixed_token_counts = [
        sum(members)
        for members, copies in extract_dominant_sets(length_counts)
        for _ in range(copies)
    ]
    expected = fixed_token_counts + sequential_best_fit(
        np.repeat(np.arange(41), length_counts).tolist(), 40
    )
    assignments = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_runs(Counter(lengths), 40)
        for i in range(run.pieces)
    ]
    assert Counter(length for _, _, length in assignments) == Counter(lengths)
    assert count_sequence_tokens(assignments, 40) == sorted(expected)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048)
    assert len(plan_runs(dict(enumerate(counts.tolist(), start=1)), 2048)) < 2048 * 11


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="length 41"):
        plan_runs({41: 1}, 40)


def test_chunk_token_ids_match_tokenizer(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    rows = [*EDGE_CASE_DOCS, *((count, "a " * count) for count in (62, 63, 64, 127))]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(token_ids, range(64, len(token_ids), 64))
        expected += [
            (doc_id, index, 64 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "piece", "length")
    chunks_df = split_into_chunks(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=64
    )
    assert collect_sorted_rows(
        chunks_df, "doc_id", "piece", "start", "length", "packed_ids"
    ) == sort_rows(expected)


def test_assigns_every_chunk_with_high_packing_efficiency(spark):
    length_expr = "if(id % 3 = 0, 7, 1 + pmod(hash(id), 100)) AS length"
    chunks_df = spark.range(3000).selectExpr(
        "nullif(id % 50, 0) AS doc_id", "0 AS piece", length_expr
    )
    assigned_df = assign_chunks(
        with_clashing_columns(chunks_df, "offset", "index", "pieces", "serial"),
        capacity=100,
    )
    input_rows = collect_sorted_rows(chunks_df, "doc_id", "length")
    assert collect_sorted_rows(assigned_df, "doc_id", "length", "serial") == [
        (*row, "mine") for row in input_rows
    ]
    token_counts = count_sequence_tokens(
        collect_sorted_rows(assigned_df, "sequence_id", "offset", "length"), 100
    )
    assert len(token_counts) <= 1.01 * sum(token_counts) / 100


def test_sequences_concatenate_chunks_in_order(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = [generate_text(1 + i % 9, i) for i in range(40)]
    token_ids = [
        [*encoding.ids, 0]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    sequences = pack_documents(
        make_documents_df(spark, list(enumerate(texts))), path, capacity=64
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(40)
    )
    for row in sequences:
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == [
            token for i in row.doc_ids for token in token_ids[i]
        ]
