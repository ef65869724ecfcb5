"""Classify web pages by URL, using explicit rules where one matches and falling back to host reputation.

Reputation is computed as two personalized PageRanks over the host link graph. Trust propagates along outgoing links
from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, "TrustRank"). Distrust propagates in reverse, from
blocked hosts to the hosts that link to them (Krishnan and Raj, "Anti-Trust Rank").
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from starloom.llm.corpus import ascii_lower, null_to_empty
from starloom.llm.salting import salt_column, salted_join, collect_salts
from starloom.sources.scratch import materialize, materialize_with_count, release

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, gambling, pornography, drug sales or fraud.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Classify each of the ``pages`` (``page_id, url, html``) as allowed or blocked.

    The longest matching rule takes precedence; ties prefer the longer host, then a block rule. Unmatched pages
    get their host's verdict. A host is a seed with a fixed verdict if, in order of precedence, it is listed in
    ``seeds`` (``host, verdict``), its name contains one of the ``blocked_words``, or the rules give over half of its
    pages the same verdict. Any other host is blocked if its distrust exceeds its trust and its exposure is at least
    ``min_distrust``. Exposure doesn't decrease when more hosts link to a seed; see ``propagate_trust``. Returns
    ``page_id, host, path, rule, verdict, trust, distrust``.

    A URL that is null or lacks ``://`` has an empty host and path, contributes no links and is allowed. Null HTML has
    no links, and HTML is never truncated. A host listed with both verdicts is blocked. Duplicate rows and rows with
    duplicate or null ids each get their own result. Other columns are ignored. Empty input produces empty output.
    """
    host = ascii_lower(regexp_extract(null_to_empty("url"), _URL_PATTERN, 1)).alias(
        "host"
    )
    path = regexp_extract(null_to_empty("url"), _URL_PATTERN, 2).alias("path")
    pages_with_rules = pages.select(
        "page_id", host, path, salt_column("page_id", "url")
    ).withColumn("fit", _longest_matching_rule(rules))

    hosts = materialize(_hosts_with_seeds(pages_with_rules, seeds, blocked_words))
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(host, explode(targets).alias("target")).withColumn(
        "target", ascii_lower(col("target"))
    )
    scores = propagate_trust(
        links.filter("host <> ''"),
        hosts.selectExpr("host", "seed AS verdict"),
        damping,
        steps,
    )

    is_distrusted = (col("exposure") >= min_distrust) & (col("distrust") > col("trust"))
    reputations = hosts.join(scores, "host", "left").fillna(
        0.0, ["trust", "distrust", "exposure"]
    )
    verdict = coalesce(
        "fit.verdict", "seed", when(is_distrusted, BLOCK).otherwise(ALLOW)
    )
    return salted_join(pages_with_rules, reputations, ["host"]).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust, distrust, exposure`` for each ``host`` within ``steps`` links (``host, target``) of a seed.

    Each of the ``seeds`` (``host, verdict``) starts with unit mass, so scores don't shrink as the graph grows. A host
    retains ``1 - damping`` of its incoming mass and distributes the rest evenly among its neighbours. Links are
    deduplicated, and self-links are ignored.

    Exposure is the distrust that a host would have if every blocked seed started with one unit per host linking
    to it. A link to a seed therefore has the same weight regardless of the seed's in-degree.
    """
    both_directions = expr(
        f"stack(2, '{ALLOW}', host, target, '{BLOCK}', target, host) AS (verdict, host, target)"
    )
    edges = materialize(
        links.filter("host <> target")
        .select(both_directions)
        .distinct()
        .select("*", salt_column("target"))
    )
    source_keys = ["verdict", "host"]
    degrees = materialize(
        edges.groupBy(source_keys).agg(count("*").alias("degree"), collect_salts())
    )

    frontiers = [
        seeds.select(source_keys)
        .dropna()
        .withColumns({"score": lit(1 - damping), "per_link": lit(1 - damping)})
    ]
    for step in range(steps):
        damped_scores = {
            "score": damping * col("score") / col("degree"),
            "per_link": damping * col("per_link") / (col("degree") if step else 1),
        }
        contributions = (
            frontiers[-1].join(degrees, source_keys).withColumns(damped_scores)
        )
        incoming = salted_join(edges, contributions, source_keys).groupBy(
            "verdict", col("target").alias("host")
        )
        frontier, frontier_size = materialize_with_count(
            incoming.agg(*(F.sum(name).alias(name) for name in damped_scores))
        )
        frontiers.append(frontier)
        if not frontier_size:
            break

    measures = (
        ("trust", ALLOW, "score"),
        ("distrust", BLOCK, "score"),
        ("exposure", BLOCK, "per_link"),
    )
    totals = [
        F.sum(when(col("verdict") == verdict, col(column)).otherwise(0.0)).alias(name)
        for name, verdict, column in measures
    ]
    scores = materialize(
        reduce(DataFrame.unionByName, frontiers).groupBy("host").agg(*totals)
    )
    release(edges, degrees, *frontiers)
    return scores


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null if none does."""
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule has the unknown verdict {verdict!r}")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule:string, verdict:string>"))


def _hosts_with_seeds(
    pages_with_rules: DataFrame, seeds: DataFrame | None, blocked_words: Sequence[str]
) -> DataFrame:
    """Return each ``host`` with the ``salts`` of its pages and its ``seed`` verdict, which is null for non-seeds."""
    majority_verdicts = [
        when(2 * count_if(col("fit.verdict") == v) > count("*"), v)
        for v in (ALLOW, BLOCK)
    ]
    keywords = lit(list(blocked_words)).cast("array<string>")
    keyword_verdict = when(arrays_overlap(split("host", "[^a-z]+"), keywords), BLOCK)
    hosts = pages_with_rules.groupBy("host").agg(
        coalesce(keyword_verdict, *majority_verdicts).alias("seed"), collect_salts()
    )
    if seeds is None:
        return hosts
    explicit_seeds = seeds.groupBy(ascii_lower(col("host")).alias("host")).agg(
        F.max("verdict").alias("listed")
    )
    return hosts.join(explicit_seeds, "host", "full").select(
        "host", coalesce("listed", "seed").alias("seed"), "salts"
    )
