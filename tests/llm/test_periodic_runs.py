"""Test periodic run detection against a brute-force search over all periods and positions. All texts are synthetic."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fulmen.llm.maximal_pairs import find_close_maximal_pairs
from fulmen.llm.periodic_runs import RunThresholds, collapse_runs, find_runs
from fulmen.llm.queries import periodic_runs, summarize_periodic_runs
from tests.comparison import assert_matches_definition
from tests.llm.corpus import documents, prose, words_of


def brute_force_runs(
    words: list[str], thresholds: RunThresholds
) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in itertools.groupby(
            a == b for a, b in zip(words, words[period:])
        ):
            overlap = len(list(group))
            if is_match and overlap + period >= max(
                thresholds.min_length, thresholds.min_exponent * period
            ):
                periods.setdefault((start, overlap + period), period)
            start += overlap
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def brute_force_result(
    doc_id: int | None, text: str | None, thresholds: RunThresholds
) -> tuple:
    words = words_of(text)
    runs = brute_force_runs(words, thresholds)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        doc_id,
        len(words),
        tuple(runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
    )


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 2))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 5), st.integers(1, 3))
def test_close_maximal_pairs_match_brute_force(letters, min_length, ratio):
    symbols, expected = [*letters, 0], []
    for first, second in itertools.combinations(range(len(symbols)), 2):
        length = next(
            offset
            for offset in itertools.count()
            if symbols[first + offset] != symbols[second + offset]
        )
        if symbols[first - 1] != symbols[second - 1] and length >= max(
            min_length, ratio * (second - first)
        ):
            expected.append((first, second - first, length))
    assert (
        sorted(find_close_maximal_pairs(np.array(symbols), min_length, ratio))
        == expected
    )


@pytest.mark.parametrize(
    "rule", [RunThresholds(), RunThresholds(2, 2), RunThresholds(11, 3)], ids=str
)
def test_runs_match_brute_force(spark, rule):
    rng, fibonacci = random.Random(0), ["b", "a"]
    for _ in range(11):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [" ".join(make_nested_repeats(rng, 3)) for _ in range(60)]
    texts += [" ".join(rng.choices("aaaab", k=length)) for length in range(60)]
    texts += [
        " ".join(fibonacci[-1]),
        "a a a",
        "a a a",
        "a\ta\na\ra\x0ba\x0ca a a A",
        "é😀 " * 6,
        " \n",
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x y " * 4), (None, None)]
    actual = find_runs(documents(spark, rows), rule, keep_layout=False).collect()
    assert Counter(
        (row.doc_id, n, tuple(map(tuple, runs)), text) for row, n, runs, text in actual
    ) == Counter(brute_force_result(*row, rule) for row in rows)


def test_long_texts_are_searched_without_truncation(spark):
    period = prose(1, 30_000)
    tabular_text = " ".join(f"row{i} 0 0 0 0 0 0" for i in range(20_000))
    rows = [
        (1, "ha " * 150_000),
        (2, f"start {f'{period} ' * 4}end"),
        (3, tabular_text),
    ]
    actual = {
        row.row.doc_id: list(map(tuple, row.runs))
        for row in find_runs(documents(spark, rows)).collect()
    }
    assert actual == {
        1: [(0, 150_000, 1)],
        2: [(1, 120_000, 30_000)],
        3: [(7 * i + 1, 6, 1) for i in range(20_000)],
    }


def test_collapse_runs_preserves_whitespace_and_other_columns(spark):
    df = documents(
        spark, [(1, "Buy\tnow!\n" * 5 + "The  end\n"), (2, " as  it was "), (3, None)]
    )
    expected = [row.asDict() for row in df.orderBy("doc_id").collect()]
    expected[0] |= {"text": "Buy\tnow!\nThe  end\n", "n_chars": 18}
    assert [
        row.asDict() for row in collapse_runs(df).orderBy("doc_id").collect()
    ] == expected
    assert (
        collapse_runs(df.limit(0)).collect()
        == summarize_periodic_runs(df.limit(0)).collect()
        == []
    )


def test_summary_reports_earliest_longest_run(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    df = documents(spark, [(1, "z " * 6 + "a b " * 4 + "a " + "c " * 9), (2, None)])
    assert sorted(map(tuple, summarize_periodic_runs(df).collect())) == [
        (
            1,
            3,
            6,
            9,
            2,
            4500,
            sha256_hex("0,6,1\n6,9,2\n15,9,1\n"),
            sha256_hex("z a b c"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]


def test_thresholds_reject_min_exponent_of_one():
    with pytest.raises(ValueError):
        RunThresholds(min_exponent=1)


def test_job_matches_reference_query_without_shuffle(
    spark, sample_dir, corpus_database, plans_run
):
    assert_matches_definition(
        periodic_runs(spark, sample_dir), corpus_database, "periodic_runs"
    )
    assert not any("Exchange" in plan for plan in plans_run())
