from collections import Counter
from itertools import combinations, pairwise

import pytest

from starloom.llm.license_templates import TEMPLATES, LicenseTemplate
from starloom.llm.licenses import TemplateIndex, normalised_words, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

INDEX = TemplateIndex(TEMPLATES, threshold=0.85)


def dice(passage: list[str], template: list[str]) -> float:
    shared_bigrams = Counter(pairwise(passage)) & Counter(pairwise(template))
    return 2 * shared_bigrams.total() / (len(passage) + len(template) - 2)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_length_pruning_preserves_best_match(threshold):
    templates = [
        LicenseTemplate(f"made-up-{size}", generate_text(size, size, vocabulary=4))
        for size in (5, 9, 14, 30)
    ]
    index = TemplateIndex(templates, threshold)
    for seed in range(100, 160):
        words = generate_text(seed % 30, seed, vocabulary=5).split()
        passages = [
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        ]
        best_score = max(
            (dice(passage, t.text.split()) for passage in passages for t in templates),
            default=0,
        )
        matches = index.matches(" ".join(words))
        assert [match.dice for match in matches[:1]] == [best_score] * (
            best_score >= threshold
        )
        for match in matches:
            assert match.dice == dice(
                words[match.start : match.end], dict(templates)[match.license].split()
            )


def test_each_template_is_its_own_best_match():
    for template in TEMPLATES:
        best_match = INDEX.matches(
            f"{generate_text(30, 1)} {template.text} {generate_text(30, 2)}"
        )[0]
        assert best_match == (
            template.license,
            1.0,
            30,
            30 + len(normalised_words(template.text)),
        )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Released under the MIT licence.", ["MIT"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        (
            "It is distributed under the terms of the\nGNU General Public License v2.",
            ["GPL-2.0"],
        ),
        ("Text is available under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        (
            "ALL RIGHTS RESERVED. Parts are licensed under Apache 2.0",
            ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("The pub is licensed under a local law, and MIT has all the rights.", []),
    ],
)
def test_detects_paraphrased_notices(text, licenses):
    assert sorted(match.license for match in INDEX.matches(text)) == licenses


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        ("Apache License, Version 2.0", ["Apache-2.0"]),
        ("License: MIT", ["MIT"]),
        ("Licence: GPL-3.0", ["GPL-3.0"]),
        ("Affero GPL v3", ["AGPL-3.0"]),
        ("MIT License, CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0", "MIT"]),
        ("MIT runs Apache 2.0 in a BSL-1 lab.", []),
        ("A talk on the GNU General Public License and CC BY-NC-SA.", []),
    ],
)
def test_short_notices_match_only_when_unambiguous(text, licenses):
    assert sorted(match.license for match in INDEX.matches(text)) == licenses


def test_scan_handles_edited_licenses_and_edge_case_rows(spark):
    mit_text = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)
    edited_text = "# " + mit_text.replace("AUTHORS", "EXAMPLE COMPANY").replace(
        "\n", "\n# "
    )
    rows = [
        (1, f"{generate_text(50_000, 1)}\n{edited_text}"),
        (2, "All rights reserved. " * 3000),
    ]
    result_df = scan_licenses(
        with_clashing_columns(
            make_documents_df(spark, [*rows, *EDGE_CASE_DOCS]), "license", "matches"
        )
    )
    summary_df = result_df.selectExpr(
        "doc_id", "license", "dice = 1", "size(matches)", "salt"
    )
    expected = [
        (1, "MIT", False, 1, "mine"),
        (2, "LicenseRef-All-Rights-Reserved", True, 3000, "mine"),
    ]
    assert collect_sorted_rows(summary_df, "*") == sort_rows(
        [*expected, *((doc_id, None, None, 0, "mine") for doc_id, _ in EDGE_CASE_DOCS)]
    )
