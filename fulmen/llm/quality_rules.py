"""Quality rules whose cutoffs come with a statistical guarantee on the false rejection rate.

Labelled documents are split in two. The training split proposes chains of increasingly strict rule sets. The holdout
split is used to test, per stratum, the hypothesis that a rule set rejects too many good documents (exact binomial
test). Each chain is tested from its most lenient set until a test fails (fixed-sequence testing), and the significance
level is divided among all chains and strata (Bonferroni correction). Each stratum then uses its certified rule set
with the highest gain. See Angelopoulos et al., "Learn then Test" (2021).
"""

import itertools
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fulmen.llm.labels import clean_quality_labels
from fulmen.llm.words import (
    TEXT_STATISTICS,
    Words,
    iter_chunk_slices,
    text_statistics,
    sanitize_text,
)
from fulmen.operators.sieve import BloomFilter
from fulmen.operators.skew import salted_join
from fulmen.sources.workspace import materialize, tidy_scope

log = logging.getLogger(__name__)

# Documents matching this condition are rejected regardless of labels and excluded from calibration.
BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Rule name -> (numerator, denominator). Each ratio scores a document from 0 to 1; higher is worse.
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repetition": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "words_without_letters": ("n_words - n_letter_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "short_words": ("n_words", "word_chars"),
}
# Scores and cutoffs are quantized to thousandths.
CUTOFF_LEVELS = 1000
# Cost of rejecting one good document, in units of bad documents rejected. One chain is proposed per cost.
FALSE_REJECTION_COSTS = (100, 10, 2)
# Minimum gain, in bad documents rejected, for a rule to be proposed.
MIN_GAIN = 3
# The cutoffs for this many strata take at most 30 MB.
MAX_BROADCAST_STRATA = 100_000

# Maps each active rule to the highest quantized score that passes.
Cutoffs = Mapping[str, int]
_CUTOFFS_TYPE = "map<string, int>"


@dataclass(frozen=True)
class RiskLimit:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    Strata are fixed in advance (see `compute_quality_metrics`), and each can only be certified on its own labels.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityRules:
    """A table of certified `cutoffs` for each labelled `stratum`; empty where none could be certified."""

    strata: DataFrame

    @classmethod
    def calibrate(
        cls, metrics_df: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
    ) -> "QualityRules":
        """Calibrate cutoffs on all labelled rows from `compute_quality_metrics`. Duplicate texts count once.

        If a stratum has too few labels to certify any cutoffs, only `BASE_REJECT_CONDITION` applies to it.
        """
        labelled = metrics_df.filter(~col("base_failed")).join(
            clean_quality_labels(labels), "doc_id"
        )
        scored = labelled.select(
            "text_hash",
            "stratum",
            "good",
            *[_level(rule).alias(rule) for rule in RATIO_RULES],
        )
        with tidy_scope(metrics_df.sparkSession) as materialize_result:
            examples = materialize(scored.distinct(), "calibration-examples")
            is_train = pmod("text_hash", lit(3)) == 0
            chains = _propose_rule_sets(examples.filter(is_train))
            log.info("Proposed quality cutoffs in thousandths: %s", chains)
            return cls(
                materialize_result(
                    _select_certified_cutoffs(
                        examples.filter(~is_train), chains, limit
                    ),
                    "quality-cutoffs",
                )
            )

    @property
    def by_stratum(self) -> Mapping[str | None, Cutoffs]:
        """The cutoffs per stratum, collected to the driver for inspection. Not required by `judge`."""
        return dict(self.strata.collect())

    def judge(
        self, metrics_df: DataFrame, max_broadcast_strata: int = MAX_BROADCAST_STRATA
    ) -> DataFrame:
        """Add `certified`, `failed_rules` and `kept` columns to the output of `compute_quality_metrics`.

        `certified` indicates whether the row's stratum has certified cutoffs. A score equal to its cutoff passes.
        """
        join_key = xxhash64("stratum").alias("stratum_key")
        rows = metrics_df.select("*", join_key)
        strata = self.strata.filter(size("cutoffs") > 0).select(join_key, "cutoffs")
        if strata.count() <= max_broadcast_strata:
            joined = rows.join(broadcast(strata), "stratum_key", "left")
        else:
            joined = salted_join(
                rows, strata, ["stratum_key"], "doc_id, text_hash", "left"
            )
        failed = [
            when(_level(rule) > try_element_at("cutoffs", lit(rule)), rule)
            for rule in RATIO_RULES
        ]
        result_cols = isnotnull("cutoffs").alias("certified"), array_compact(
            array(*failed)
        ).alias("failed_rules")
        evaluated = joined.select(*metrics_df.columns, *result_cols)
        return evaluated.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        )


def compute_quality_metrics(
    documents: DataFrame, stratum: Column | str = "lang"
) -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, `TEXT_STATISTICS`, `base_failed` and the original `row` per input row.

    Each distinct value of `stratum`, including null, is its own stratum; map rare languages to one value to pool them.
    Null or empty texts have no words and therefore fail the base rule. Long texts are not truncated. Duplicate rows
    are preserved, and empty input yields empty output.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in TEXT_STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            text_statistics(texts[chunk], Words.of(texts[chunk]))
            for chunk in iter_chunk_slices(texts)
        ]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats])
            for name in TEXT_STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, TEXT_STATISTICS)

    # Mark the UDF non-deterministic so that Spark does not duplicate the call in downstream filters.
    stats_df = documents.select(
        struct("*").alias("row"),
        "doc_id",
        (col(stratum) if isinstance(stratum, str) else stratum)
        .cast("string")
        .alias("stratum"),
        xxhash64(sanitize_text()).alias("text_hash"),
        compute_statistics.asNondeterministic()(sanitize_text()).alias("statistics"),
    )
    return (
        stats_df.select("*", "statistics.*")
        .drop("statistics")
        .withColumn("base_failed", expr(BASE_REJECT_CONDITION))
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows, unchanged, that pass the base rule and the cutoffs calibrated on the labelled subset.

    Metrics are computed up front only for that subset. All rows are then filtered in a single pass, without
    materializing or shuffling any text.
    """
    labelled = BloomFilter(
        labels.filter("quality IS NOT NULL"), "doc_id"
    ).probably_listed(documents)
    rules = QualityRules.calibrate(
        compute_quality_metrics(labelled, stratum), labels, limit
    )
    return (
        rules.judge(compute_quality_metrics(documents, stratum))
        .filter("kept")
        .select("row.*")
    )


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the exact probability of at most `k` successes in `n` trials with success probability `p`."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1 - binomial_cdf(n - k - 1, n, 1 - p)
    log_coefficient = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    total = term = math.exp(
        log_coefficient + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    for successes in range(k, 0, -1):
        term *= successes * (1 - p) / ((n - successes + 1) * p)
        if total + term == total:
            break
        total += term
    return total


def _level(rule: str) -> Column:
    numerator, denominator = RATIO_RULES[rule]
    return expr(f"({CUTOFF_LEVELS} * ({numerator})) DIV greatest({denominator}, 1)")


def _propose_rule_sets(examples: DataFrame) -> list[list[Cutoffs]]:
    """Build a chain of rule sets for each false rejection cost, adding one rule at a time by descending gain."""
    histograms = {
        rule: np.zeros((2, CUTOFF_LEVELS + 1), np.int64) for rule in RATIO_RULES
    }
    levels = examples.unpivot("good", list(RATIO_RULES), "rule", "level")
    for is_good, rule, level, count in (
        levels.groupBy("good", "rule", "level").count().collect()
    ):
        histograms[rule][int(is_good), level] = count

    chains = []
    for cost in FALSE_REJECTION_COSTS:
        candidates = []
        for rule, histogram in histograms.items():
            bad_rejected, good_rejected = histogram.sum(
                axis=1, keepdims=True
            ) - histogram.cumsum(axis=1)
            gain = bad_rejected - cost * good_rejected
            if gain.max() >= MIN_GAIN:
                # Break ties with the median cutoff, which leaves the widest margin to both classes.
                best_cutoffs = np.flatnonzero(gain == gain.max())
                candidates.append(
                    (-gain.max(), rule, int(best_cutoffs[len(best_cutoffs) // 2]))
                )
        chain = list(
            itertools.accumulate(
                ({rule: cutoff} for _, rule, cutoff in sorted(candidates)), dict.__or__
            )
        )
        if chain and chain not in chains:
            chains.append(chain)
    return chains


def _select_certified_cutoffs(
    holdout: DataFrame, chains: Sequence[Sequence[Cutoffs]], limit: RiskLimit
) -> DataFrame:
    """Return each `stratum` with the `cutoffs` of its best certified rule set."""
    if not chains:
        return holdout.select(
            "stratum", lit(None).cast(_CUTOFFS_TYPE).alias("cutoffs")
        ).filter(lit(False))

    def build_count_sql(cutoffs: Cutoffs) -> str:
        reject_condition = " OR ".join(
            f"{rule} > {cutoff}" for rule, cutoff in cutoffs.items()
        )
        return f"array(count_if(good AND ({reject_condition})), count_if(NOT good AND ({reject_condition})))"

    outcomes = array(
        *[expr(f"array({', '.join(map(build_count_sql, chain))})") for chain in chains]
    )
    grouped = holdout.groupBy("stratum")
    strata = materialize(
        grouped.agg(count_if("good").alias("n_good"), outcomes.alias("results")),
        "stratum-outcomes",
    )
    alpha = (1 - limit.confidence) / max(strata.count() * len(chains), 1)

    def iter_certified_cutoffs(
        n_good: int, results: list[list[list[int]]]
    ) -> Iterator[tuple[int, Cutoffs]]:
        yield 0, {}
        for chain, counts in zip(chains, results):
            for cutoffs, (good_rejected, bad_rejected) in zip(chain, counts):
                if binomial_cdf(good_rejected, n_good, limit.false_rejection) > alpha:
                    break
                yield bad_rejected - min(FALSE_REJECTION_COSTS) * good_rejected, cutoffs

    @arrow_udf(_CUTOFFS_TYPE)
    def select_best_cutoffs(n_good: pa.Array, results: pa.Array) -> pa.Array:
        candidates_by_stratum = map(
            iter_certified_cutoffs, n_good.to_pylist(), results.to_pylist()
        )
        selected = [
            max(candidates, key=lambda c: (c[0], -len(c[1])))[1]
            for candidates in candidates_by_stratum
        ]
        return pa.array(
            [list(cutoffs.items()) for cutoffs in selected],
            pa.map_(pa.string(), pa.int32()),
        )

    return strata.select(
        "stratum", select_best_cutoffs("n_good", "results").alias("cutoffs")
    )
