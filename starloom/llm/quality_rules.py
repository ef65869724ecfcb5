"""Heuristic quality rules, applied as a cascade that short-circuits at the first rule to reject a text.

All rules are row-level SQL expressions, so they need no shuffle and run no Python on the executors.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import Documents, null_to_empty, split_words
from starloom.sources.scratch import materialized

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SAMPLE_SIZE = 2000

# Lower bound on a rule's estimated cost, since smaller timings are indistinguishable from noise.
_MIN_SECONDS = 0.001


class Rule(NamedTuple):
    """A named quality rule. ``rejects`` takes a non-null text and its array of words and returns a boolean column."""

    name: str
    rejects: Callable[[Column, Column], Column]


class RuleEstimate(NamedTuple):
    """A rule's rejection rate on a sample, and the time in seconds that it adds to a scan of the sample."""

    rule: Rule
    rejection_rate: float
    seconds: float


def count_word_chars(words: Column) -> Column:
    """Count the characters across all words."""
    return F.length(concat_ws("", words)).cast("bigint")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the characters that match ``char_class``, a regex character class without the brackets."""
    return F.length(regexp_replace(text, f"[^{char_class}]++", "")).cast("bigint")


def count_symbols(text: Column) -> Column:
    """Count the symbols typical of markup, menus and spam."""
    return count_characters(text, "#*$%&|<>")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("bigint")


def count_repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by duplicate n-grams of ``window`` words, including their first occurrences.

    N-gram strings are built and sorted only for the few texts that have duplicate n-gram hashes.
    """

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(words[start + offset] for offset in range(window)))
        return struct(ngram.alias("words"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["words"] == get(ngrams, index - 1)["words"]) | (
                ngram["words"] == get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(window)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(sequence(lit(0), size(words) - window), build_ngram)
    return (
        when(size(words) <= window, 0)
        .when(
            size(array_distinct(_ngram_hashes(words, window))) > size(words) - window, 0
        )
        .otherwise(
            _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
        .cast("bigint")
    )


def _ngram_hashes(words: Column, window: int) -> Column:
    """Hash each n-gram of ``window`` words, doubling the n-gram length per pass. Requires at least one n-gram."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        return _let(
            hashes,
            lambda prev_hashes: transform(
                F.slice(prev_hashes, step + 1, size(prev_hashes)),
                lambda suffix_hash, index: shiftleft(
                    prev_hashes[index], step
                ).bitwiseXOR(suffix_hash),
            ),
        )

    hashes, length = transform(words, lambda word: xxhash64(word)), 1
    while step := min(length, window - length):
        hashes, length = extend_hashes(hashes, step), length + step
    return hashes


def _count_non_letters(text: Column) -> Column:
    return F.length(regexp_replace(text, r"[a-z\s\p{L}\p{M}]++", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, index: word == get(words, index - 1)))


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("bigint") > percent * total.cast("bigint")


BASE_RULES = (
    Rule("few_words", lambda text, words: size(words) < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text, words: _exceeds_percent(
            count_repeated_words(words), MAX_REPEAT_PERCENT, size(words)
        ),
    ),
)
# Based on Rae et al., "Scaling language models", with thresholds that accept prose in any space-delimited script.
STYLE_RULES = (
    Rule(
        "symbols",
        lambda text, words: _exceeds_percent(count_symbols(text), 10, size(words)),
    ),
    Rule(
        "duplicate_lines",
        lambda text, words: _exceeds_percent(
            duplicate_lines(text), 50, size(_non_blank_lines(text))
        ),
    ),
    Rule(
        "word_length",
        lambda text, words: ~count_word_chars(words).between(
            2 * size(words), 12 * size(words)
        ),
    ),
    Rule(
        "few_letters",
        lambda text, words: _exceeds_percent(
            _count_non_letters(text), 50, count_word_chars(words)
        ),
    ),
    Rule(
        "capitals",
        lambda text, words: _exceeds_percent(
            count_characters(text, r"\p{Lu}"), 50, count_word_chars(words)
        ),
    ),
    Rule(
        "echoed_words",
        lambda text, words: _exceeds_percent(
            _count_consecutive_repeats(words), 30, size(words)
        ),
    ),
)
RULES = BASE_RULES + STYLE_RULES


def with_rejections(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Add ``rejected_by`` to ``docs`` (``doc_id, text``): the first rule to reject the text, or null if none does.

    The rules are profiled on about ``sample_size`` random rows, then applied to all rows in descending order of
    rejections per second. The order affects only the cost and which rule is reported when several would reject
    a text; tied rules keep their input order.

    Null texts are treated as empty, so they fail the minimum word count. Texts are never truncated. Rows are
    evaluated independently, regardless of ids or duplicates. An existing ``rejected_by`` column is replaced, and
    other columns are preserved. Empty input returns an empty DataFrame.
    """
    documents = Documents(docs)
    return documents.result(
        _apply_rules(documents.rows, rules, sample_size), "rejected_by"
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. See ``with_rejections``."""
    documents = Documents(docs)
    return documents.result(
        _apply_rules(documents.rows, rules, sample_size).filter("rejected_by IS NULL")
    )


def order_rules_by_efficiency(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[Rule]:
    """Sort the rules by estimated rejections per second, highest first."""
    estimates = estimate_rules(docs, rules, sample_size)
    return [
        estimate.rule
        for estimate in sorted(estimates, key=lambda e: -e.rejection_rate / e.seconds)
    ]


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_SIZE
) -> list[RuleEstimate]:
    """Measure each rule's rejection rate and run time on about ``sample_size`` random texts."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    with materialized(docs.select("text").sample(fraction, seed=0)) as sample_df:

        def time_expression(expr: Column) -> float:
            writer = sample_df.select(expr).write.format("noop").mode("overwrite")
            start_time = time.perf_counter()
            writer.save()
            return time.perf_counter() - start_time

        # Counting first also warms up the JVM, so every rule's code is compiled before it is timed.
        rule_exprs = [first_rejection([rule]) for rule in rules]
        n_rows, *rejection_counts = sample_df.agg(
            F.count("*"), *map(F.count, rule_exprs)
        ).first()
        overhead = time_expression(first_rejection([]))
        return [
            RuleEstimate(
                rule,
                n_rejected / max(n_rows, 1),
                max(time_expression(expr) - overhead, _MIN_SECONDS),
            )
            for rule, expr, n_rejected in zip(rules, rule_exprs, rejection_counts)
        ]


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects ``text``. Later rules are not evaluated."""

    def evaluate_rules(words: Column) -> Column:
        rule_exprs = [
            when(rule.rejects(null_to_empty("text"), words), rule.name)
            for rule in rules
        ]
        return coalesce(*rule_exprs, lit(None).cast("string"))

    return _let(split_words("text"), evaluate_rules)


def text_metrics() -> Column:
    """Build a struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; all 0 if ``text`` is null."""
    return _let(
        split_words("text"),
        lambda words: struct(
            size(words).cast("bigint").alias("n_words"),
            count_word_chars(words).alias("word_chars"),
            count_symbols(null_to_empty("text")).alias("n_symbols"),
            duplicate_lines(null_to_empty("text")).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def fails_base_rules(metrics: Column) -> Column:
    """Check whether a text fails any of ``BASE_RULES``, using its precomputed ``text_metrics``."""
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | _exceeds_percent(
        metrics["n_repeat_words"], MAX_REPEAT_PERCENT, n_words
    )


def _apply_rules(df: DataFrame, rules: Sequence[Rule], sample_size: int) -> DataFrame:
    return df.withColumn(
        "rejected_by",
        first_rejection(order_rules_by_efficiency(df, rules, sample_size)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. The optimizer might inline a plain column in a per-word loop."""
    return transform(array(value), body)[0]
