"""Test source mixing against hand-computed targets and the invariants of cube-method balanced sampling."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from fulmen.llm.mixing import (
    MixConfig,
    fly,
    fly_to_the_end,
    run_landing_phase,
    mix_documents,
    plan_mix,
)
from fulmen.llm.queries import source_mix
from tests.llm.corpus import documents, words_of
from tests.samples import frame, rows_of


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(0, 500, 20), [7] * 6)
    probabilities = rng.random(26)
    outcomes = np.array([fly(probabilities, sizes, rng, until=2) for _ in range(1000)])
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 2).all()
    np.testing.assert_allclose(outcomes.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(outcomes @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.06)


def test_landing_phase_selects_closest_word_count():
    sample = run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0.5]),
        np.array([99, 10, 25, 31, 70]),
        np.random.default_rng(0),
    )
    assert sample @ [99, 10, 25, 31, 70] in (99 + 66, 99 + 70)


def test_landing_phase_minimizes_error_among_outcomes_with_valid_document_count():
    rng = np.random.default_rng(2)
    outcomes = np.array(list(itertools.product((0, 1), repeat=8)))
    for _ in range(100):
        sizes = rng.integers(1, 900, 8)
        probabilities = rng.random(8)
        feasible = outcomes[np.abs(outcomes.sum(axis=1) - probabilities.sum()) < 1]
        error = abs(
            (run_landing_phase(probabilities, sizes, rng) - probabilities) @ sizes
        )
        assert error <= np.abs((feasible - probabilities) @ sizes).min() + 1e-6


def test_full_flight_phase_preserves_inclusion_probabilities_with_skewed_sizes():
    rng = np.random.default_rng(3)
    sizes = np.array([9000, 400, 300, 120, 120, 80, 7, 0])
    probabilities = np.full(8, 0.3)
    outcomes = np.array(
        [fly_to_the_end(probabilities, sizes, rng) for _ in range(3000)]
    )
    assert (
        np.isin(outcomes, (0, 1)).all()
        and np.abs((outcomes - probabilities) @ sizes).max() < sizes.max()
    )
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.03)


def test_dominant_document_is_sampled_at_its_probability_only_with_keep_probabilities(
    spark,
):
    rows = [
        (2 * n + is_long, "w " * (1 + 99 * is_long), None, str(n))
        for n in range(100)
        for is_long in (0, 1)
    ]
    configs = [
        MixConfig((1,), share=0.3, keep_probabilities=keep) for keep in (False, True)
    ]
    n_closest, n_unbiased = (
        plan_mix(documents(spark, rows), cfg).where("taken = 100").count()
        for cfg in configs
    )
    assert n_closest == 0 and 15 <= n_unbiased <= 45


def test_targets_are_capped_redistributed_and_met_across_multiple_levels(
    spark, many_tasks
):
    rng = random.Random(1)
    # 60,000 words are split by weights 5, 2, 1 and 5. "B" is capped at 4,000, which leaves 7,000 per unit of weight.
    source_sizes = {"B": 2_000, "a": 8_000, "é": 10_000, None: 20_000}
    rows = []
    for source, remaining in source_sizes.items():
        while remaining:
            size = min(rng.randint(0, 30), remaining)
            rows.append((len(rows), "w " * size or None, None, source))
            remaining -= size
    df = documents(spark, rows)
    config = MixConfig((5, 2, 1), share=1.5, block_size=40)
    plan = plan_mix(df, config).toPandas().fillna({"source": "null"})
    totals = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "copies": "sum", "size": ["count", "sum"]}
    )
    target, taken, copies, count, size = totals.to_numpy().T
    assert dict(zip(totals.index, target)) == pytest.approx(
        {"B": 4_000, "a": 14_000, "é": 7_000, "null": 35_000}
    )
    assert (abs(taken - target) <= 15).all() and (
        abs(copies - count * target / size) < 1
    ).all()
    assert len(plan) == len(rows) and plan.copies.isin([0, 1, 2]).all()
    assert rows_of(plan_mix(df.repartition(5), config), "doc_id", "taken") == sorted(
        zip(plan.doc_id, plan.taken)
    )


def test_mix_upsamples_rows_unchanged_using_weights_table(spark):
    rows = [(1, "a b", None, "twice")] * 3 + [
        (None, "w " * 300_000, None, "twice"),
        (2, "c", "en", "unlisted"),
    ]
    input_df = documents(spark, [*rows, (3, None, None, None)])
    weights_df = frame(
        spark, "source string, weight int", [("twice", 1), (None, 4), ("absent", 9)]
    )
    mixed_df = mix_documents(input_df, MixConfig(weights_df, share=3))
    assert mixed_df.dtypes == input_df.dtypes
    assert Counter(mixed_df.collect()) == Counter(input_df.collect()[:4] * 2)


def test_job_meets_targets_on_sample_data(spark, sample_dir, corpus_database):
    plan = source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    texts = corpus_database.sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    assert plan["size"].tolist() == [len(words_of(text)) for (text,) in texts]
    sources = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "source_size": "first"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    weights = np.resize([5.0, 2, 1], len(sources))
    caps = 2 * sources.source_size.to_numpy()
    targets = np.zeros(len(sources))
    excess = 1.5 * plan["size"].sum()
    while excess > 0:
        targets += excess * weights / weights.sum()
        excess = np.maximum(targets - caps, 0).sum()
        weights = weights * (targets < caps)
        targets = np.minimum(targets, caps)
    np.testing.assert_allclose(sources.target, targets)
    assert (sources.target <= 2 * sources.source_size).all() and (
        plan.taken <= 2 * plan["size"]
    ).all()
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.02)
