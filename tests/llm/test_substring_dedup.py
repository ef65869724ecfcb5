import random
from collections import Counter

import pytest

from starloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    Docs,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def brute_force_dedup(rows: Docs, window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sort_rows(results)


def run_dedup_operator(spark, rows: Docs, window: int) -> list[tuple]:
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in result_rows
    )


def test_duplicates_edits_repetition_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    source_words = generate_text(400, seed=1).split()
    texts = [
        " ".join(source_words),
        "ha " * 35,
        "ho " * 36,
        "a b c " * 50,
        f"{generate_text(40, 2)} gap {generate_text(40, 2)}",
    ]
    for seed in range(10, 60):
        start = rng.randrange(350)
        excerpt = source_words[start : start + rng.choice([33, 34, 35, 36, 80, 200])]
        excerpt[rng.randrange(len(excerpt))] += rng.choice(["", "", "!"])
        texts.append(
            " ".join(
                [
                    generate_text(rng.choice([0, 1, 50]), seed),
                    *excerpt,
                    generate_text(rng.choice([0, 9]), -seed),
                ]
            )
        )
    rows = [*enumerate(texts), *EDGE_CASE_DOCS]
    assert run_dedup_operator(spark, rows, 35) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (5, 6), (13, 2)])
def test_densely_branching_graphs_match_brute_force(spark, window, vocabulary):
    rows = [(seed, generate_text(seed % 70, seed, vocabulary)) for seed in range(120)]
    assert run_dedup_operator(spark, rows, window) == brute_force_dedup(rows, window)


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [
        (1, " Start\nhere a b  c\td\n\nend "),
        (2, "a b c d"),
        (3, "A b c\n"),
        (4, None),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "N_WORDS", "anchors", "junctions", "outcome"
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [
        *(name for name in docs_df.columns if name != "N_WORDS"),
        *result_df.columns[-3:],
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_words", "removed_spans", "outcome"
    ) == [
        (1, " Start\nhere end ", 7, [(2, 6)], "mine"),
        (2, "", 4, [(0, 4)], "mine"),
        (3, "A b c\n", 3, [], "mine"),
        (4, None, 0, [], "mine"),
    ]


def test_passage_shared_by_a_third_of_documents_matches_brute_force(spark):
    shared_passage = generate_text(50, seed=0)
    rows = [
        (
            i,
            f"{generate_text(20, i)} {shared_passage * (i % 3 == 0)} {generate_text(20, i + 9000)}",
        )
        for i in range(1, 1500)
    ]
    assert run_dedup_operator(spark, rows, 35) == brute_force_dedup(rows, 35)


def test_rejects_window_shorter_than_two_words(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_passages(make_documents_df(spark, []), window=1)
