"""Test text statistics against a pure Python reference, and the false rejection guarantee of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from fulmen.llm.quality_rules import (
    FALSE_REJECTION_COSTS,
    QualityRules,
    RiskLimit,
    binomial_cdf,
    filter_by_quality,
    compute_quality_metrics,
)
from fulmen.llm.queries import quality_verdicts, read_corpus_table
from fulmen.llm.words import Words, text_statistics
from fulmen.sources.workspace import materialize
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
    inject_symbols,
    words_of,
)
from tests.samples import frame, rows_of

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "a ", "b ", "\n", "\r", "é#", "😀", "\xa0", "\x1c"])
).map("".join)


def counts_by_loops(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_text_statistics_match_reference(texts):
    stats = text_statistics(pa.array(texts), Words.of(pa.array(texts)))
    assert list(zip(*map(stats.get, COUNT_COLUMNS))) == list(
        map(counts_by_loops, texts)
    )


@pytest.mark.parametrize(
    ("at_most", "trials"),
    [(0, 0), (0, 59), (3, 100), (5, 100), (20, 99), (9, 9), (70, 2000)],
)
def test_binomial_cdf_matches_exact_value(at_most, trials):
    p = Fraction(1, 20)
    expected = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(at_most + 1)
    )
    assert binomial_cdf(at_most, trials, 0.05) == pytest.approx(
        float(expected), rel=1e-9
    )


def test_cutoff_applies_only_to_certified_strata(spark):
    rng, rows, labels = random.Random(0), [], []
    # Symbols indicate low-quality prose, but also appear in a quarter of the good code documents.
    doc_specs = (
        [("prose", 1, 0.0)] * 900
        + [("prose", 0, 0.9)] * 600
        + [("code", 1, 0.0)] * 450
        + [("code", 1, 0.9)] * 150
    )
    for doc_id, (lang, quality, symbol_rate) in enumerate(
        [*doc_specs, *[(None, 1, 0.0), ("rare", 0, 0.9)] * 10]
    ):
        rows.append(
            (doc_id, inject_symbols(prose(doc_id, 60), symbol_rate), lang, None)
        )
        labels += [(doc_id, quality)] * (rng.random() < 0.7)
    metrics_df = materialize(
        compute_quality_metrics(documents(spark, rows)), "measured"
    )
    rules = QualityRules.calibrate(metrics_df, frame(spark, LABELS_SCHEMA, labels))
    assert (
        rules.by_stratum["code"]
        == rules.by_stratum[None]
        == rules.by_stratum["rare"]
        == {}
    )
    assert rows_of(rules.judge(metrics_df).filter("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id in range(900, 1500)
    ]

    strict_rules = QualityRules.calibrate(
        metrics_df,
        frame(spark, LABELS_SCHEMA, labels),
        RiskLimit(false_rejection=0.005),
    )
    assert strict_rules.by_stratum == {"prose": {}, "code": {}, "rare": {}, None: {}}


def make_synthetic_statistics(ids_df: DataFrame, n_symbols_expr: str) -> DataFrame:
    """Build statistics for 1,000-character texts that differ only in symbol count, with 1,000 IDs per stratum."""
    counts = {"n_words": 200, "word_chars": 1000, "n_lines": 1, "n_letter_words": 200}
    counts |= {
        "n_symbols": n_symbols_expr,
        "n_repeat_words": 0,
        "n_dup_lines": 0,
        "n_upper_words": 0,
    }
    return ids_df.selectExpr(
        "doc_id",
        "string(doc_id DIV 1000) AS stratum",
        "doc_id AS text_hash",
        "false AS base_failed",
        *[f"{value} AS {name}" for name, value in counts.items()],
    )


def test_small_outlier_stratum_does_not_inherit_cutoffs_from_other_strata(spark):
    doc_specs = [(f"lang{n % 4}", 1, 0.0) for n in range(2400)] + [
        (f"lang{n % 4}", 0, 0.9) for n in range(1200)
    ]
    doc_specs += (
        [(None, 1, 0.0)] * 600 + [(None, 0, 0.9)] * 50 + [("formulas", 1, 0.9)] * 100
    )
    rows = [
        (n, inject_symbols(prose(n, 60), symbol_rate), lang, None)
        for n, (lang, _, symbol_rate) in enumerate(doc_specs)
    ]
    metrics_df = materialize(
        compute_quality_metrics(documents(spark, rows)), "measured"
    )
    rules = QualityRules.calibrate(
        metrics_df,
        frame(spark, LABELS_SCHEMA, [(n, spec[1]) for n, spec in enumerate(doc_specs)]),
    )
    expected = [
        (n, lang != "formulas", quality == 1)
        for n, (lang, quality, _) in enumerate(doc_specs)
    ]
    for broadcast_threshold in (0, 100):
        assert (
            rows_of(
                rules.judge(metrics_df, broadcast_threshold),
                "doc_id",
                "certified",
                "kept",
            )
            == expected
        )


def test_cutoffs_match_exhaustive_search_with_exact_binomial_tails(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(12_000):
        is_good = rng.random() < 0.7
        rows.append(
            (
                doc_id,
                int(is_good),
                min(
                    int(rng.expovariate(1 / (4 + doc_id // 500 if is_good else 150))),
                    1000,
                ),
            )
        )
    df = frame(spark, "doc_id long, quality int, symbols int", rows)

    def count_rejected(subset: list[tuple], quality: int, cutoff: int) -> int:
        return sum(
            label == quality and symbols > cutoff for _, label, symbols in subset
        )

    train_rows = [row for row in rows if row[0] % 3 == 0]
    candidate_cutoffs = set()
    rejection_counts = [
        (count_rejected(train_rows, 0, cutoff), count_rejected(train_rows, 1, cutoff))
        for cutoff in range(1001)
    ]
    for cost in FALSE_REJECTION_COSTS:
        gains = [
            true_rejections - cost * false_rejections
            for true_rejections, false_rejections in rejection_counts
        ]
        best_cutoffs = [
            cutoff for cutoff, gain in enumerate(gains) if gain == max(gains)
        ]
        candidate_cutoffs.add(best_cutoffs[len(best_cutoffs) // 2])

    expected = {}
    for stratum in range(12):
        holdout = [row for row in rows[1000 * stratum :][:1000] if row[0] % 3]
        n_good, scored_rules = count_rejected(holdout, 1, -1), [(0, {})]
        for cutoff in sorted(candidate_cutoffs, reverse=True):
            false_rejections = count_rejected(holdout, 1, cutoff)
            p_value = Fraction(
                sum(
                    math.comb(n_good, k) * 19 ** (n_good - k)
                    for k in range(false_rejections + 1)
                ),
                20**n_good,
            )
            if p_value <= Fraction(1, 20 * 12 * len(candidate_cutoffs)):
                scored_rules.append(
                    (
                        count_rejected(holdout, 0, cutoff)
                        - min(FALSE_REJECTION_COSTS) * false_rejections,
                        {"symbols": cutoff},
                    )
                )
        expected[str(stratum)] = max(
            scored_rules, key=lambda scored_rule: scored_rule[0]
        )[1]
    assert (
        QualityRules.calibrate(make_synthetic_statistics(df, "symbols"), df).by_stratum
        == expected
    )
    assert len(set(map(str, expected.values()))) > 1


def test_cutoff_exceeding_false_rejection_limit_is_rarely_certified(spark):
    # Each stratum is one trial. The cutoff's true false rejection rate is 5.5% in even strata and 0.5% in odd ones.
    ids_df = spark.range(400_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality", "pmod(xxhash64(id), 1000) AS lot"
    )
    metrics_df = make_synthetic_statistics(
        ids_df, "if(quality = 0 OR lot < if(doc_id DIV 1000 % 2 = 0, 55, 5), 400, 0)"
    )
    certified = [
        int(stratum)
        for stratum, cutoffs in QualityRules.calibrate(
            metrics_df, ids_df
        ).by_stratum.items()
        if cutoffs
    ]
    assert len(certified) > 100 and all(stratum % 2 for stratum in certified)


def test_guarantee_holds_for_each_well_labelled_stratum(spark):
    # Symbols indicate bad texts, except in the last and smallest stratum, where a tenth of the good texts have them.
    ids_df = spark.range(249_600).selectExpr(
        "id AS doc_id", "id % 10 = 0 AS marked", "id >= 249000 AS in_last"
    )
    metrics_df = make_synthetic_statistics(ids_df, "if(marked, 400, 0)")
    rules = QualityRules.calibrate(
        metrics_df, ids_df.selectExpr("doc_id", "int(in_last OR NOT marked) AS quality")
    )
    rejected_counts_df = (
        rules.judge(metrics_df).filter("NOT kept").groupBy("stratum").count()
    )
    assert dict(rejected_counts_df.collect()) == {
        str(stratum): 100 for stratum in range(249)
    }
    assert len(rules.by_stratum) == 250


def test_only_base_rule_applies_without_usable_labels(spark):
    half_repeated = "x y z " * 10 + " ".join(map(str, range(30)))
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 49)),
        (4, "x y z " * 11 + " ".join(map(str, range(30)))),
    ]
    rows += [
        (5, prose(5, 50)),
        (5, prose(5, 50)),
        (6, half_repeated),
        (None, prose(7, 400_000), None, None),
    ]
    input_df = documents(spark, rows)
    labels_df = frame(
        spark, LABELS_SCHEMA, [(5, 0), (5, 1), (6, None), (None, 0), (9, 1)]
    )
    filtered_df = filter_by_quality(input_df, with_conflicting_columns(labels_df))
    assert filtered_df.dtypes == input_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(input_df.collect()[4:])


def test_job_computes_exact_counts_and_keeps_good_documents(
    spark, sample_dir, corpus_database
):
    actual = rows_of(quality_verdicts(spark, sample_dir))
    query = "SELECT text, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    texts, qualities = zip(*corpus_database.sql(query).fetchall())
    assert [row[1:6] for row in actual] == list(map(counts_by_loops, texts))
    assert all(
        kept
        for *_, base_failed, kept, _, certified in actual
        if not base_failed and not certified
    )
    confusion = Counter(
        (quality, row[7])
        for quality, row in zip(qualities, actual)
        if row[9] and not row[6]
    )
    assert confusion[1, True] > 200
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_all_languages_are_certified_with_enough_labels(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    verdicts_df = (
        quality_verdicts(spark, large_sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(rows_of(verdicts_df, "quality", "kept"))
    assert verdicts_df.filter("NOT certified").isEmpty()
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
