from collections import defaultdict

from starloom.llm.line_dedup import drop_common_lines
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    Docs,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

TWENTY_CHAR_LINE = "Twenty characters!!!"


def brute_force_dedup(rows: Docs) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)

    def should_keep_line(doc_id: int | None, line: str) -> bool:
        key = line.encode().strip().lower()
        return (
            len(key.decode()) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep_line(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def test_applies_thresholds_and_ignores_ascii_case_and_surrounding_whitespace(spark):
    short_line = "Nineteen characters"
    accented_line = "Élan " + TWENTY_CHAR_LINE
    rows = [
        (
            1,
            f"{TWENTY_CHAR_LINE}\nown\n{TWENTY_CHAR_LINE}\n{short_line}\n{accented_line}\n",
        ),
        (2, f" \t{TWENTY_CHAR_LINE.upper()}\r\n{short_line}\n{accented_line}"),
        (3, TWENTY_CHAR_LINE),
        (
            4,
            f"{TWENTY_CHAR_LINE}\n{short_line}\n{accented_line.lower()}\n{TWENTY_CHAR_LINE}",
        ),
    ]
    assert collect_sorted_rows(
        drop_common_lines(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ) == [
        (1, f"own\n{short_line}\n{accented_line}\n", 6, 2),
        (2, f"{short_line}\n{accented_line}", 3, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 4, 0),
    ]


def test_matches_brute_force_with_skew_edge_cases_and_column_collisions(spark):
    rows = [
        (
            i,
            "\n".join(
                [
                    TWENTY_CHAR_LINE * (i % 3 == 0),
                    generate_text(6, i % 400),
                    generate_text(6, i + 1000),
                ]
            ),
        )
        for i in range(1000)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (None, TWENTY_CHAR_LINE),
        *[(5000, generate_text(9, 7777))] * 3,
        (7, f"{TWENTY_CHAR_LINE}\n" * 30_000),
    ]
    result_df = drop_common_lines(
        with_clashing_columns(
            make_documents_df(spark, rows), "lines", "dropped", "n_lines"
        )
    )
    actual = collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_dropped", "dropped"
    )
    assert actual == [(*row, "mine") for row in brute_force_dedup(rows)]
