"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches.

Trust propagates from trusted hosts along outgoing links (personalised PageRank; Gyongyi et al., "Combating Web Spam
with TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them
(Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Everything runs as DataFrame operations.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from fulmen.operators.skew import ROWS_PER_SPLIT, HotKeys, salted_join
from fulmen.sources.workspace import cached, drop_materialized, materialize, tidy_scope

ALLOW, BLOCK = "allow", "block"
REPUTATION_SIGNALS = ("trust", "distrust")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Captures the host of each absolute link not marked nofollow. HTML comments and scripts match with an empty capture.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*nofollow)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (col("host") == self.host) | col("host").endswith(
            f".{self.host}"
        )
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the thresholds for blocking a host.

    Each host forwards a `damping` fraction of its incoming score until a seed's residual is at most `tolerance` of its
    weight. Scores are not normalised: a seed with weight 1 and no links scores `1 - damping` regardless of graph size.
    A host is blocked if its distrust is at least `least_distrust` and exceeds `distrust_ratio` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    least_distrust: float = 0.01
    distrust_ratio: float = 2.0

    @property
    def steps(self) -> int:
        return math.ceil(math.log(self.tolerance) / math.log(self.damping))

    def blocks(self) -> Column:
        distrust = col("distrust")
        return (distrust >= self.least_distrust) & (
            distrust > self.distrust_ratio * col("trust")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each (`page_id`, `url`, `html`) row, returning page_id, host, path, rule, verdict, trust and distrust.

    The longest matching rule applies, with block rules winning ties. Unmatched URLs are allowed unless their host's
    scores meet the blocking thresholds. `seeds` (host, trust, distrust) defaults to the output of `seeds_from_rules`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased; the path continues
    to `?` or `#`. Both are empty if the URL is null or has no `://`; such pages are excluded from the link graph and
    allowed. Null HTML has no links, and long pages are not truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    targets = regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST_PATTERN))
    parsed = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        array_distinct(transform(array_remove(targets, ""), _lower_ascii)).alias(
            "targets"
        ),
    )
    labeled_pages = materialize(
        parsed.withColumn("fit", _longest_matching_rule(rules))
        .select("*", "fit.*")
        .drop("fit"),
        "urls",
    )

    links = labeled_pages.filter("host != ''").select(
        col("host").alias("source"), explode("targets").alias("target")
    )
    scores = host_scores(
        links, seeds_from_rules(labeled_pages) if seeds is None else seeds, config
    )
    scored = salted_join(
        labeled_pages.drop("targets"), scores, ["host"], "page_id, path", "left"
    ).fillna(0.0, REPUTATION_SIGNALS)
    verdict = coalesce("verdict", when(config.blocks(), BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *REPUTATION_SIGNALS
    )


def seeds_from_rules(labeled_pages: DataFrame) -> DataFrame:
    """Compute each host's seed trust and distrust as the fractions of its pages that rules allow and block."""
    fractions = [
        count_if(col("verdict") == verdict) / count("*") for verdict in (ALLOW, BLOCK)
    ]
    return (
        labeled_pages.filter("host != ''")
        .groupBy("host")
        .agg(*fractions)
        .toDF("host", *REPUTATION_SIGNALS)
    )


def host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from the seeds over (`source`, `target`) links.

    Links are deduplicated per host pair, and self-links are ignored.
    Scores of dangling hosts (no outgoing edges) are not redistributed. Weights of duplicate seeds are summed.
    Edges are partitioned by sender once and cached, so each iteration shuffles only the scores.
    """
    keys = ["signal", "host"]
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (signal, host, next)"
    with tidy_scope(links.sparkSession) as persist_result:
        host_links = (
            links.select("source", "target").filter("source != target").distinct()
        )
        edges = materialize(host_links.selectExpr(bidirectional_expr), "host-edges")
        degrees = materialize(
            edges.groupBy(keys).agg(count("*").alias("n")), "host-degrees"
        )
        hot_keys = HotKeys.among(degrees, keys)

        weights = seeds.unpivot(
            "host", list(REPUTATION_SIGNALS), "signal", "weight"
        ).filter("weight > 0 AND host IS NOT NULL")
        initial_score = (1 - config.damping) * F.sum("weight")
        # `fresh` is the residual: score received in the previous iteration that has not been propagated yet.
        state = materialize(
            weights.groupBy(keys).agg(
                initial_score.alias("score"), initial_score.alias("fresh")
            ),
            "host-scores",
        )
        n_edges = edges.count()
        contribution = config.damping * col("fresh") / col("n")
        n_partitions = max(
            math.ceil(n_edges / ROWS_PER_SPLIT),
            links.sparkSession.sparkContext.defaultParallelism,
        )
        salted_edges = hot_keys.salted(
            hot_keys.join(edges, degrees, "next"), "next"
        ).repartition(n_partitions, *hot_keys.salted_keys)
        with cached(
            salted_edges.sortWithinPartitions(hot_keys.salted_keys)
        ) as salted_edges:
            # count() populates the cache; Spark only knows its partitioning and sort order after that.
            for _ in range(config.steps if n_edges and salted_edges.count() else 0):
                senders = state.filter("fresh > 0").drop("score")
                if senders.isEmpty():
                    break
                messages = hot_keys.join_salted(salted_edges, senders).select(
                    "signal", "next", contribution, contribution
                )
                totals = (
                    state.withColumn("fresh", lit(0.0))
                    .union(messages)
                    .groupBy(keys)
                    .sum("score", "fresh")
                )
                state, previous_state = (
                    materialize(totals.toDF(*state.columns), "host-scores"),
                    state,
                )
                drop_materialized(previous_state)
        return persist_result(
            state.groupBy("host")
            .pivot("signal", list(REPUTATION_SIGNALS))
            .sum("score")
            .fillna(0.0),
            "host-scores",
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            rule.fits(),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
