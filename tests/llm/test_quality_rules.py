import re
from collections import Counter

from pyspark.sql.functions import (
    array_max,
    concat,
    lit,
    raise_error,
    sequence,
    sha2,
    transform,
)

from starloom.llm.quality_rules import (
    RULES,
    Rule,
    order_rules_by_efficiency,
    drop_rejected,
    first_rejection,
    text_metrics,
    with_rejections,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

CLEAN_TEXT = generate_text(100, seed=1)
# Synthetic low-quality texts, each of which violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(19, seed=2),
    "repeated_phrases": f"{generate_text(16, 3)} {generate_text(68, 4)} {generate_text(16, 3)}",
    "symbols": CLEAN_TEXT.replace(" ", "# ", 11),
    "duplicate_lines": CLEAN_TEXT + "\nmore soon" * 4,
    "word_length": CLEAN_TEXT.replace("w", "w" * 10),
    "few_letters": CLEAN_TEXT.replace("w", "12345"),
    "capitals": CLEAN_TEXT.upper(),
    "echoed_words": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def compute_quality_metrics(text: str | None) -> tuple:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a " * 8,
        "a " * 9,
        " \n \nx\nx\r\nx",
        *(generate_text(n, n, vocabulary=2) for n in range(60)),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        (-20, generate_text(30_000, 5, vocabulary=4)),
    ]
    metrics_df = make_documents_df(spark, rows).select(
        "doc_id", text_metrics().alias("m")
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "m.*") == sort_rows(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    )


def test_rules_reject_low_quality_texts_and_accept_texts_at_threshold(spark):
    texts_at_threshold = [
        generate_text(20, 2),
        f"{generate_text(15, 3)} {generate_text(70, 4)} {generate_text(15, 3)}",
        CLEAN_TEXT.replace(" ", "# ", 10),
    ]
    expected = [
        *LOW_QUALITY_TEXTS.items(),
        *((None, text) for text in (CLEAN_TEXT, *texts_at_threshold)),
        ("few_words", None),
    ]
    docs_df = make_documents_df(spark, [(None, text) for _, text in expected])
    result_df = with_rejections(with_clashing_columns(docs_df, "rejected_by"))
    assert collect_sorted_rows(result_df, "rejected_by", "text") == sort_rows(expected)
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rules_short_circuit_on_first_rejection(spark):
    raising_rule = Rule("trap", lambda text, words: raise_error(text).cast("boolean"))
    assert (
        make_documents_df(spark, [(1, "short")])
        .select(first_rejection([RULES[0], raising_rule]))
        .first()[0]
        == "few_words"
    )


def test_rules_are_ordered_by_rejections_per_second(spark):
    def slow_predicate(text, words):
        hashes = transform(
            sequence(lit(1), lit(4000)),
            lambda i: sha2(concat(text, i.cast("string")), 512),
        )
        return array_max(hashes) != ""

    rules = [
        Rule("idle", lambda text, _: text == ""),
        Rule("slow", slow_predicate),
        Rule("quick", lambda text, _: text != ""),
    ]
    docs_df = make_documents_df(spark, [(i, generate_text(100, i)) for i in range(200)])
    assert [rule.name for rule in order_rules_by_efficiency(docs_df, rules)] == [
        "quick",
        "slow",
        "idle",
    ]


def test_drop_rejected_leaves_valid_rows_unchanged(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "rejected_by"
    )
    valid_df = drop_rejected(docs_df)
    assert valid_df.columns == docs_df.columns
    expected = [
        (doc_id, text, "mine")
        for doc_id, text in EDGE_CASE_DOCS
        if compute_quality_metrics(text)[0] >= 20
    ]
    assert collect_sorted_rows(valid_df, "doc_id", "text", "rejected_by") == sort_rows(
        expected
    )
