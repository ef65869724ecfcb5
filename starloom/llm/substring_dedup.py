"""Substring deduplication: remove long repeated passages using the compacted De Bruijn graph of the corpus.

Every k-gram of words is an edge from the node of its first k - 1 words to the node of its last k - 1, so a
document is a walk through the graph. A junction is a node with more than one incoming or outgoing edge. The graph
doesn't branch between two junctions: a walk that includes one edge of such a path includes all of it. Joining the
junctions to their positions in the documents therefore compacts each walk into a few paths, and an edge is
duplicated if and only if its path is (Minkin, Pham and Medvedev, "TwoPaCo"). Paths are verified against the source
text: a path is a duplicate only if the words at its coordinates match those at another path's coordinates.

Most nodes are never shuffled. A node's anchor is its minimizer, the shorter n-gram inside it with the smallest
hash, and adjacent nodes usually share it. If an anchor has the same context wherever it occurs, none of its nodes
can be a junction.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
)
from xxhash import xxh3_128_digest

from starloom.llm.batches import (
    explode_texts,
    hash_words,
    is_ascii_space,
    make_text_udf,
)
from starloom.llm.corpus import DIGEST_COLUMNS, ROW_KEY, Documents
from starloom.llm.salting import salt_column, salted_join, collect_salts
from starloom.sources.scratch import materialize, materialized, shuffles_freed

# The base of the rolling hash, an odd number, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_EMPTY_ARRAY = np.empty(0, np.int64)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, report: bool = True
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs elsewhere in the corpus.

    Returns each row of ``docs`` (``doc_id, text``) with the deduplicated ``text``. If ``report`` is set, adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (``start, end`` as zero-based word offsets, end
    exclusive). Words are split on ASCII whitespace and compared without normalization. Every occurrence of a passage
    is removed, even within one document, so no tie-breaking is needed. Remaining words keep their trailing whitespace.

    A null text stays null and, like an empty one, has no words. Texts are never truncated. Ids may be null or
    non-unique; a duplicate row counts as another occurrence. Other columns are preserved unless their names collide
    with an output column. Empty input produces empty output.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    documents = Documents(docs)
    unique_paths = _find_unique_paths(
        documents, _find_junctions(documents, window), window
    )
    dedup_udf = make_text_udf(
        partial(_remove_repeats, window=window),
        "struct<text:string, n_words:bigint, n_removed:bigint, removed_spans:array<struct<start:bigint, end:bigint>>>",
    )
    report_columns = ("n_words", "n_removed", "removed_spans") if report else ()
    deduplicated = documents.beside(unique_paths).withColumn(
        "outcome", dedup_udf("text", "unique_paths")
    )
    columns = {"text": coalesce("outcome.text", "text")} | {
        name: col(f"outcome.{name}") for name in report_columns
    }
    return documents.result(deduplicated.withColumns(columns), *report_columns)


def _find_junctions(documents: Documents, window: int) -> DataFrame:
    """Return the positions of each document's junction nodes as ``junctions``."""
    visits = explode_texts(
        documents.beside(_find_branching_anchors(documents, window)),
        ROW_KEY,
        ["text", "anchors"],
        partial(_extract_node_visits, window=window),
        "position bigint, node bigint, edge_in bigint, edge_out bigint",
    ).select("*", salt_column(*ROW_KEY, "position"))
    junction_visits = _filter_branching_visits(visits, "node", "edge_in", "edge_out")
    return junction_visits.groupBy(ROW_KEY).agg(
        collect_set("position").alias("junctions")
    )


def _find_branching_anchors(documents: Documents, window: int) -> DataFrame:
    """Return each document's ``anchors`` that occur in more than one context across the corpus."""
    texts = documents.rows.select(*ROW_KEY, "text")
    anchor_rows = explode_texts(
        texts,
        ROW_KEY,
        ["text"],
        partial(_extract_anchors, window=window),
        "anchor bigint, context bigint",
    )
    with materialized(anchor_rows) as anchors, shuffles_freed(texts.sparkSession):
        branching_anchors = _filter_branching_visits(
            anchors.select("*", salt_column(*ROW_KEY)), "anchor", "context"
        )
        return materialize(
            branching_anchors.groupBy(ROW_KEY).agg(
                collect_set("anchor").alias("anchors")
            )
        )


def _filter_branching_visits(
    visits: DataFrame, key_column: str, *value_columns: str
) -> DataFrame:
    """Keep the salted visits whose key has more than one distinct value in any of ``value_columns``."""
    is_branching = expr(
        " OR ".join(f"min({column}) <> max({column})" for column in value_columns)
    )
    branching_keys = (
        visits.groupBy(key_column)
        .agg(is_branching.alias("differ"), collect_salts())
        .filter("differ")
        .drop("differ")
    )
    return salted_join(visits, branching_keys, [key_column], "left_semi")


def _find_unique_paths(
    documents: Documents, junctions: DataFrame, window: int
) -> DataFrame:
    """Return the first and last node of each document's ``unique_paths``. All its other edges are duplicates.

    The aggregate for a path that occurs only once already holds its coordinates, which avoids joining back to the
    many occurrences of a frequent path.
    """
    paths = explode_texts(
        documents.beside(junctions),
        ROW_KEY,
        ["text", "junctions"],
        partial(_extract_paths, window=window),
        "first_node bigint, last_node bigint, digest_high bigint, digest_low bigint",
    )
    coordinates = [
        F.min(name).alias(name) for name in (*ROW_KEY, "first_node", "last_node")
    ]
    unique_paths = (
        paths.groupBy(DIGEST_COLUMNS)
        .agg(count("*").alias("copies"), *coordinates)
        .filter("copies = 1")
    )
    return unique_paths.groupBy(ROW_KEY).agg(
        collect_list(array("first_node", "last_node")).alias("unique_paths")
    )


class _RollingHashes:
    """Rolling hashes of the word n-grams in a text of at least ``window`` words, zero-padded at both ends."""

    def __init__(self, words: list[bytes], window: int):
        self._margin = window
        terms = np.zeros(len(words) + 2 * window + 1, np.uint64)
        terms[window + 1 : -window] = hash_words(words)
        self._sums = np.cumsum(
            terms * np.full(len(terms), _HASH_BASE, np.uint64).cumprod()
        )
        self._scales = np.full(len(terms), _HASH_BASE_INVERSE, np.uint64).cumprod()

        anchor_words = window // 3 + 1
        self.choices = window - anchor_words
        self.candidates = self.hashes(
            np.arange(len(words) - anchor_words + 1), anchor_words
        )
        self.node_anchors = _sliding_minimum(self.candidates, self.choices)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        starts = starts + self._margin
        return (
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts]
        ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_anchors(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Return each anchor and a hash of its context, which covers the edges into and out of all nodes containing it."""
    words = text.split()
    if len(words) < window:
        return (_EMPTY_ARRAY,) * 2
    hasher = _RollingHashes(words, window)
    anchors = np.sort(hasher.node_anchors)
    starts = np.flatnonzero(
        anchors.take(anchors.searchsorted(hasher.candidates), mode="clip")
        == hasher.candidates
    )
    contexts, first_indices = np.unique(
        hasher.hashes(starts - hasher.choices, hasher.choices + window),
        return_index=True,
    )
    return hasher.candidates[starts[first_indices]], contexts


def _extract_node_visits(
    text: bytes, anchors: list[int] | None, window: int
) -> tuple[np.ndarray, ...]:
    """Return the position, hash, incoming edge and outgoing edge of each node whose anchor is in ``anchors``."""
    if not anchors:
        return (_EMPTY_ARRAY,) * 4
    hasher = _RollingHashes(text.split(), window)
    starts = np.flatnonzero(np.isin(hasher.node_anchors, anchors))
    return (
        starts,
        hasher.hashes(starts, window - 1),
        hasher.hashes(starts - 1, window),
        hasher.hashes(starts, window),
    )


def _extract_paths(
    text: bytes, junctions: list[int] | None, window: int
) -> tuple[np.ndarray, ...]:
    """Return the first node, last node and content digest of each path between junctions or text boundaries."""
    words = text.split()
    if len(words) < window:
        return (_EMPTY_ARRAY,) * 4
    bounds = sorted({0, *(junctions or ()), len(words) - window + 1})
    digests = b"".join(
        xxh3_128_digest(b" ".join(words[first : last + window - 1]))
        for first, last in pairwise(bounds)
    )
    return (
        np.array(bounds[:-1]),
        np.array(bounds[1:]),
        *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
    )


def _remove_repeats(
    text: bytes, unique_paths: list[list[int]] | None, window: int
) -> tuple:
    """Return the deduplicated text (None if unchanged), original word count, removed word count and removed spans."""
    n_words = len(text.split())
    last_node = n_words - window + 1
    spans: list[tuple[int, int]] = []
    for (_, first), (last, _) in pairwise(
        [(0, 0), *sorted(unique_paths or ()), (last_node, last_node)]
    ):
        if first < last:
            start = spans.pop()[0] if spans and spans[-1][1] >= first else first
            spans.append((start, last + window - 1))
    return (
        _remove_word_spans(text, spans) if spans else None,
        n_words,
        sum(end - start for start, end in spans),
        spans,
    )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    is_space = is_ascii_space(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode(errors="replace")
