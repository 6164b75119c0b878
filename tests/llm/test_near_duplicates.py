"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fulmen.llm.minhash import CirculantMinHash, JaccardSimilarity
from fulmen.llm.near_duplicates import NearDuplicateFinder
from fulmen.llm.queries import near_duplicate_groups
from tests import brute_force
from tests.comparison import assert_matches_definition
from tests.llm.corpus import documents, replace_random_words, prose, words_of

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_ASCII_LOWERCASE_MAP))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows: list[tuple]) -> Counter:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets, 2)
        if None not in (a, b)
        and not set_a.isdisjoint(set_b)
        and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    labels = brute_force.component_labels(
        {doc_id for doc_id, _ in rows} - {None}, edges
    )
    return Counter(
        (doc_id, len(s), labels.get(doc_id), labels.get(doc_id) == doc_id)
        for doc_id, s in shingle_sets
    )


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(bands=10, rows=4, universe_bits=6)
    first, second = minhash.permutations
    elements = np.array([3, 17, 40, 63], np.uint64)
    assert minhash.signature(elements).tolist() == [
        np.roll(second, -k)[first[elements]].min() for k in range(40)
    ]


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_a_bucket():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    estimates = []
    for size in [4, 8, 40, 400, 4000] * 200:
        union = rng.integers(2**63, size=size).astype(np.uint64)
        sets = [union[size // 8 :], union[: size - (size // 4 - size // 8)]]
        estimates.append(
            np.mean(minhash.signature(sets[0]) == minhash.signature(sets[1]))
        )
        assert np.equal(*minhash.buckets(sets)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_jaccard_threshold_is_inclusive():
    words = [f"w{i}" for i in range(104)]
    texts = pa.array([" ".join(words[:end]) for end in (104, 79, 78)] + ["", " "])
    assert list(zip(*JaccardSimilarity().links(texts))) == [(0, 1), (1, 2)]


@pytest.mark.parametrize("block_shingles", [200_000, 4_000])
def test_edge_cases_chains_and_large_buckets_match_brute_force(
    spark, many_tasks, block_shingles
):
    base = prose("base", 150)
    notice = prose("notice", 60)
    long = prose("long", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "É"),
        (7, "é"),
        (None, base),
    ]
    rows += [
        (8, prose(8, 40)),
        (8, prose(8, 40)),
        (9, prose(9, 40)),
        (9, prose(10, 40)),
        (10, prose(10, 40)),
    ]
    rows += [
        (-3, long),
        (12, replace_random_words(long, 12, 500)),
        (13, long[: len(long) // 2] + prose(13, 15_000)),
    ]
    rows += [(100 + n, base) for n in range(20)] + [
        (200 + n, replace_random_words(base, n, n % 9)) for n in range(90)
    ]
    rows += [(300 + n, f"{notice} {prose(n, 3 + n)}") for n in range(50)]
    chain = prose("chain", 400).split()
    rows += [(499 - n, " ".join(chain[10 * n : 10 * n + 100])) for n in range(30)]
    result_df = NearDuplicateFinder(block_shingles=block_shingles).components(
        documents(spark, rows)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicate_groups(
        rows
    )


def make_templated_texts(n_texts: int, suffix_lengths: range) -> list[tuple]:
    """Return (doc_id, text) rows that share a 120-shingle template and end in a unique suffix.

    Two texts are near-duplicates if their suffixes total at most 40 words.
    """
    lengths = itertools.cycle(suffix_lengths)
    suffixes = (
        " ".join(f"w{n}x{i}" for i in range(next(lengths))) for n in range(n_texts)
    )
    return list(enumerate(f"{prose('template', 124)} {suffix}" for suffix in suffixes))


@pytest.fixture
def texts_compared(monkeypatch):
    """Record the number of texts passed to each block comparison."""
    counts = []
    original_compare = NearDuplicateFinder._compare

    def compare_spy(self, blocks, candidates):
        counts.append(blocks.count())
        return original_compare(self, blocks, candidates)

    monkeypatch.setattr(NearDuplicateFinder, "_compare", compare_spy)
    return counts


@pytest.mark.parametrize("own_words", [range(21, 24), range(45, 10, -1)])
def test_large_bucket_of_templated_texts_avoids_pairwise_block_comparison(
    spark, texts_compared, own_words
):
    rows = make_templated_texts(400, own_words)
    result_df = NearDuplicateFinder(block_shingles=8_000).components(
        documents(spark, rows)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicate_groups(
        rows
    )
    assert sum(texts_compared[1:]) <= (0 if min(own_words) > 20 else len(rows))


def test_large_bucket_without_rare_shingles_matches_brute_force(spark, texts_compared):
    variants = [
        combo
        for combo in itertools.product(range(3), repeat=6)
        if random.Random(str(combo)).random() < 0.15
    ]
    segments = (
        [f"{prose(slot[0], 8)} {prose(slot, 10)}" for slot in enumerate(combo)]
        for combo in variants
    )
    rows = list(enumerate(map(" ".join, segments)))
    result_df = NearDuplicateFinder(block_shingles=4_000).components(
        documents(spark, rows)
    )
    expected = brute_force_duplicate_groups(rows)
    assert Counter(map(tuple, result_df.collect())) == expected
    assert (
        len(texts_compared) == 3
        and 5 < sum(is_kept for *_, is_kept in expected) < len(rows) - 5
    )


def test_drop_keeps_one_unchanged_row_per_group(spark):
    base = prose("base", 150)
    df = documents(
        spark,
        [
            (5, base),
            (5, base),
            (7, replace_random_words(base, 7, 1)),
            (8, None),
            (9, None),
            (6, prose(6, 80)),
        ],
    )
    deduplicated_df = NearDuplicateFinder().drop(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(deduplicated_df.collect()) == sorted(
        set(df.filter("doc_id != 7").collect())
    )


def test_job_matches_reference_query(spark, sample_dir, corpus_database):
    assert_matches_definition(
        near_duplicate_groups(spark, sample_dir),
        corpus_database,
        "near_duplicate_groups",
    )
