"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from fulmen.llm.queries import nearest_vectors
from fulmen.llm.top_k import (
    PRUNING_CHECKPOINTS,
    quantize,
    scan_sorted_lists,
    search_top_k,
    settle,
)
from tests.comparison import assert_matches_definition
from tests.llm.corpus import with_conflicting_columns
from tests.samples import NAN, frame, rows_of

VECTOR_STRATEGY = arrays(
    np.float32, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(-3, 3)
)


@settings(deadline=None, max_examples=300)
@given(VECTOR_STRATEGY, VECTOR_STRATEGY, st.integers(1, 5))
def test_early_termination_preserves_top_k(queries, candidates, k):
    k = min(k, len(candidates))
    expected = np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(
        settle(queries, list(scan_sorted_lists(candidates)), k)[0], np.sort(expected)
    )


def test_dominant_candidates_are_found_at_first_checkpoint():
    candidates = np.random.default_rng(0).integers(-3, 4, (1000, 8)).astype(np.float32)
    candidates[[5, 500]] = 100
    top_indices, stop_checkpoints = settle(
        np.ones((1, 8), np.float32), list(scan_sorted_lists(candidates)), 2
    )
    assert top_indices.tolist() == [[5, 500]] and stop_checkpoints.tolist() == [0]


def test_dense_vector_search_terminates_before_full_scan():
    rng = np.random.default_rng(0)
    queries, candidates = (
        np.floor(8 * rng.normal(size=(n, 64))).astype(np.float32) for n in (100, 4000)
    )
    checkpoints = scan_sorted_lists(candidates)
    top_indices, stop_checkpoints = settle(queries, checkpoints, 20)
    expected = np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :20]
    np.testing.assert_array_equal(top_indices, np.sort(expected))
    assert (
        len(set(stop_checkpoints)) > 1
        and len(list(checkpoints))
        == len(PRUNING_CHECKPOINTS) - 1 - stop_checkpoints.max()
        > 0
    )


def test_scores_are_clamped_to_bigint_range(spark):
    vectors_df = frame(
        spark,
        "vec_id long, vector array<long>",
        [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [3])],
    )
    actual = rows_of(search_top_k(vectors_df.filter("vec_id = 1"), vectors_df, 5))
    assert actual == [(1, 1, 2, 2**63 - 1), (1, 2, 4, 3 * 2**40), (1, 3, 3, -(2**63))]


def test_edge_case_vectors_and_cross_shard_ties_match_brute_force(spark, many_tasks):
    valid_rows = list(
        enumerate((np.random.default_rng(1).integers(-2, 3, (150, 4)) / 4).tolist())
    )
    valid_rows += [(200 + n, [0.5] * 4) for n in range(60)]
    valid_rows += [(-20, [-0.001]), (300, []), (301, [2.0**24, -(2.0**24), 1.0])]
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [NAN]),
        (403, [-math.inf]),
        (None, [1.0]),
    ]
    invalid_rows += [valid_rows[0], (3, [-9.0])]
    vectors_df = quantize(
        with_conflicting_columns(
            frame(
                spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
            )
        ),
        64,
    )

    quantized = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid_rows
    }
    expected = []
    for query_id, query in sorted(quantized.items()):
        scores = sorted(
            (-sum(map(int.__mul__, query, other)), n)
            for n, other in quantized.items()
            if n != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:7], 1)
        ]
    assert (
        rows_of(search_top_k(vectors_df, vectors_df, 7, block_size=70, shard_size=40))
        == expected
    )
    assert rows_of(
        search_top_k(
            vectors_df.filter("vec_id = 0"), vectors_df.filter("vec_id IN (0, 1)"), 7
        ),
        "vec_id",
    ) == [(1,)]


def test_job_matches_reference_query(spark, sample_dir, corpus_database):
    assert_matches_definition(
        nearest_vectors(spark, sample_dir), corpus_database, "nearest_vectors"
    )
