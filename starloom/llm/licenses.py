"""Detect licences and licence notices anywhere in a text by fuzzy matching against templates.

A passage P is compared with a template T using the Dice coefficient of their word bigram multisets:
2 |P and T| / (|P| + |T|). To reach a threshold t, they must share at least |T| t / (2 - t) bigrams, and P can have
at most |T| (2 - t) / t. The overlap bound prunes nearly all templates for nearly all texts, and the length bound
limits the candidate passages for the rest. Neither introduces false negatives.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.llm.batches import broadcast_model, make_text_udf
from starloom.llm.corpus import Documents
from starloom.llm.license_templates import TEMPLATES, LicenseName, LicenseTemplate

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# (pattern, replacement) pairs that map equivalent wordings in a notice to a canonical form.
_NORMALISATION_RULES = (
    (re.compile(r"licence"), "license"),
    (
        re.compile(
            r"spdx-license-identifier|(?:available|distributed|published|released)\s+under"
        ),
        "licensed under",
    ),
    (re.compile(r"under\s+the\s+terms\s+of"), "under"),
    (re.compile(r"\.0\b"), ""),
)
_IGNORED_WORDS = frozenset({"a", "an", "the", "v", "version"})
# Floating-point tolerance, so that a passage that meets a bound exactly isn't pruned.
_EPSILON = 1e-9


class LicenseMatch(NamedTuple):
    """A passage that matches a template of ``license``, spanning ``[start, end)`` in normalised word offsets."""

    license: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Find passages in ``docs`` (``doc_id, text``) whose Dice coefficient with a template is at least ``threshold``.

    Adds ``matches`` (``license, dice, start, end``; non-overlapping, best first), their sorted distinct
    ``licenses``, and the ``license`` and ``dice`` of the best match, which are null if nothing matches. Ties are
    broken by longest passage, then earliest start, then licence name. A ``LicenseName`` template requires an
    exact word-for-word match.

    Null and empty texts have no matches. Texts are never truncated. Rows are scanned independently, regardless of
    ids or duplicates. Other columns are preserved unless they collide with an output column. Empty input returns
    an empty DataFrame.
    """
    documents = Documents(docs)
    broadcast_index = broadcast_model(
        docs.sparkSession, TemplateIndex(templates, threshold)
    )
    scan_udf = make_text_udf(
        lambda text: broadcast_index.value.matches(text.decode(errors="replace")),
        "array<struct<license:string, dice:double, start:bigint, end:bigint>>",
    )
    summary_columns = {
        "license": expr("get(matches, 0).license"),
        "dice": expr("get(matches, 0).dice"),
        "licenses": expr("sort_array(array_distinct(matches.license))"),
    }
    scanned_df = documents.rows.withColumn("matches", scan_udf("text")).withColumns(
        summary_columns
    )
    return documents.result(scanned_df, *summary_columns, "matches")


def normalised_words(text: str) -> list[str]:
    """Split a text into lowercase words and numbers, normalising wording and dropping punctuation and stop words."""
    text = unicodedata.normalize("NFKC", text).lower()
    for pattern, replacement in _NORMALISATION_RULES:
        text = pattern.sub(replacement, text)
    return [word for word in _WORD_PATTERN.findall(text) if word not in _IGNORED_WORDS]


class TemplateIndex:
    """Templates encoded as bigram ids and sorted by size, with licence names indexed by their first bigram."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._numbers: dict[tuple[str, str], int] = {}
        self._names: dict[int, list[tuple[str, list[int]]]] = {}
        encoded_templates = []
        for template in templates:
            bigrams = [
                self._numbers.setdefault(pair, len(self._numbers))
                for pair in _bigrams(template.text)
            ]
            if not bigrams:
                raise ValueError(
                    f"A template of {template.license} has fewer than two words"
                )
            if isinstance(template, LicenseName):
                self._names.setdefault(bigrams[0], []).append(
                    (template.license, bigrams)
                )
            else:
                encoded_templates.append((template.license, np.sort(bigrams)))
        self._templates = sorted(
            encoded_templates, key=lambda template: len(template[1])
        )
        sizes = np.array([len(bigrams) for _, bigrams in self._templates])
        self._least_shared = sizes * threshold / (2 - threshold) - _EPSILON

    def matches(self, text: str) -> list[LicenseMatch]:
        """Return the best non-overlapping matches, highest score first."""
        bigram_ids = np.fromiter(
            map(self._numbers.get, _bigrams(text), repeat(-1)), np.int64
        )
        positions = np.flatnonzero(bigram_ids >= 0)
        candidates = [
            LicenseMatch(name, 1.0, position, position + len(bigrams) + 1)
            for position, bigram_id in zip(
                positions.tolist(), bigram_ids[positions].tolist()
            )
            for name, bigrams in self._names.get(bigram_id, ())
            if bigram_ids[position : position + len(bigrams)].tolist() == bigrams
        ]
        for index in range(self._least_shared.searchsorted(len(positions), "right")):
            name, bigrams = self._templates[index]
            counts = bigrams.searchsorted(
                bigram_ids[positions], "right"
            ) - bigrams.searchsorted(bigram_ids[positions])
            hits = positions[counts > 0]
            if len(hits) >= self._least_shared[index]:
                passages = self._passages(
                    hits,
                    _excess_occurrence_indices(bigram_ids[hits], counts[counts > 0]),
                    len(bigrams),
                )
                candidates += (LicenseMatch(name, *passage) for passage in passages)

        selected = []
        covered = np.zeros(len(bigram_ids) + 1, bool)
        for match in sorted(
            candidates, key=lambda m: (-m.dice, m.start - m.end, m.start, m.license)
        ):
            if not covered[match.start : match.end].any():
                covered[match.start : match.end] = True
                selected.append(match)
        return selected

    def _passages(
        self, positions: np.ndarray, excess_indices: np.ndarray, template_size: int
    ) -> Iterator[tuple[float, int, int]]:
        """Return ``(dice, start, end)`` for the best passage starting at each position, if it meets the threshold."""
        max_length = template_size * (2 - self._threshold) / self._threshold + _EPSILON
        left = np.arange(len(positions))
        overlap = np.zeros_like(positions)
        best_dice = np.zeros(len(positions))
        ends = np.zeros_like(positions)
        for step in range(len(positions)):
            left = left[left + step < len(positions)]
            left = left[positions[left + step] - positions[left] + 1 <= max_length]
            if not left.size:
                break
            right = left + step
            overlap[left] += excess_indices[right] < left
            dice = (
                2
                * overlap[left]
                / (positions[right] - positions[left] + 1 + template_size)
            )
            is_best = dice >= best_dice[left]
            best_dice[left[is_best]], ends[left[is_best]] = (
                dice[is_best],
                positions[right[is_best]] + 2,
            )
        is_match = best_dice >= self._threshold
        return zip(
            best_dice[is_match].tolist(),
            positions[is_match].tolist(),
            ends[is_match].tolist(),
        )


def _bigrams(text: str) -> Iterator[tuple[str, str]]:
    return pairwise(normalised_words(text))


def _excess_occurrence_indices(
    bigram_ids: np.ndarray, template_counts: np.ndarray
) -> np.ndarray:
    """Return the index of each bigram's k-th previous occurrence, or -1, where k is its count in the template.

    A passage that includes that occurrence has already reached the template's count, so the bigram adds no overlap.
    """
    order = np.argsort(bigram_ids, kind="stable")
    lagged = np.arange(len(order)) - template_counts[order]
    candidates = order.take(lagged, mode="clip")
    excess_indices = np.empty_like(order)
    excess_indices[order] = np.where(
        (lagged >= 0) & (bigram_ids[candidates] == bigram_ids[order]), candidates, -1
    )
    return excess_indices
