"""Test spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import os
import random

import pytest

from fulmen.llm.queries import spelling_variants
from fulmen.llm.spelling_variants import (
    count_words,
    group_variants,
    build_permuterm_index,
    extract_word_occurrences,
)
from tests.comparison import assert_matches_definition
from tests.llm.corpus import documents
from tests.samples import frame, rows_of


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_len = len(os.path.commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_variants(counts: dict[str, int], ratio: float = 2) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def run_group_variants(spark, counts: dict[str, int], ratio: float = 2) -> list[tuple]:
    vocabulary_df = frame(spark, "word string, n long", list(counts.items()))
    return rows_of(
        group_variants(
            vocabulary_df.selectExpr("*", "'extra' AS rank", "'extra' AS root"), ratio
        )
    )


@pytest.mark.parametrize("ratio", [2, 1.5])
def test_dense_vocabulary_with_ties_and_doubled_letters_matches_brute_force(
    spark, many_tasks, ratio
):
    rng = random.Random(0)
    words = ("".join(rng.choices("aabÿ😀￮", k=rng.randint(1, 6))) for _ in range(900))
    counts = {word: rng.choice((3, 3, 5, 6, 6, 12, 24, 50)) for word in words}
    assert run_group_variants(spark, counts, ratio) == brute_force_variants(
        counts, ratio
    )


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = {"w" + "o" * length: 2**length for length in range(1, 62)}
    assert run_group_variants(spark, counts) == brute_force_variants(counts)
    assert {root for _, _, root, *_ in brute_force_variants(counts)} == {"w" + "o" * 61}


def test_detects_edits_at_any_position_in_long_words(spark):
    counts = {}
    for length in (63, 64, 65, 66, 130, 20_000):
        word = "".join(random.Random(length).choices("acgt", k=length))
        counts[word] = 100
        for position in (0, length // 2, length - 1):
            counts |= {
                word[:position] + edit + word[position + 1 :]: 3
                for edit in ("", "x", "xy")
            }
    assert run_group_variants(spark, counts) == brute_force_variants(counts)


def test_permuterm_index_contains_all_rotations_in_sorted_order(spark):
    index = build_permuterm_index(
        frame(spark, "rank long, word string", [(1, "all"), (2, "al")])
    ).collect()
    assert [(row.stem, row.last) for row in index] == sorted(
        (row.stem, row.last) for row in index
    )
    assert {row.stem + row.last for row in index if row.rank == 1} == {
        "all ",
        "ll a",
        "l al",
        " all",
    }
    assert [
        (row.rank, row.last, row.doubled) for row in index if row.stem == " al"
    ] == [(2, "", False), (1, "l", True)]


def test_tokenization_extracts_letter_runs_and_lowercases_only_ascii(spark):
    rows = [(1, "Hello, HELLO-hello4hello")] * 2 + [(None, "Helo helloo " * 3)]
    rows += [(2, "ÉCOLE École école×x ĀĀĀĀĀ " * 3)]
    docs_df = documents(
        spark,
        [*rows, (3, None), (4, ""), (5, "twice twice " + "a " * 200_000 + "hello")],
    )
    assert rows_of(group_variants(count_words(extract_word_occurrences(docs_df)))) == [
        ("hello", None, "hello", 9, 1, None),
        ("helloo", "hello", "hello", 3, 1, 9),
        ("École", None, "École", 6, 0, None),
        ("école×x", None, "école×x", 3, 0, None),
    ]
    assert (
        group_variants(
            count_words(extract_word_occurrences(docs_df.limit(0)))
        ).collect()
        == []
    )


def test_frequency_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError):
        run_group_variants(spark, {}, ratio=1)


def test_job_matches_reference_query(spark, sample_dir, corpus_database):
    assert_matches_definition(
        spelling_variants(spark, sample_dir), corpus_database, "spelling_variants"
    )
