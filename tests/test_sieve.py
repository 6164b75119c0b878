"""Tests comparing Bloom-filtered joins with regular joins."""

import pytest

from fulmen.operators.sieve import MAX_WORDS, BloomFilter
from tests.samples import frame, rows_of


@pytest.mark.parametrize(
    ("keys", "most_words"),
    [([], MAX_WORDS), (range(0, 900, 3), MAX_WORDS), (range(900), 1)],
)
def test_unlisted_matches_anti_join_at_any_filter_saturation(spark, keys, most_words):
    df = frame(
        spark,
        "text string, id int",
        [("x", row_id) for row_id in (None, *range(-5, 1000))] * 2,
    )
    keys_df = frame(spark, "id long", [(key,) for key in keys] + [(None,)] * bool(keys))
    result_df = BloomFilter(keys_df, "id", most_words).unlisted(df)
    assert result_df.dtypes == df.dtypes and rows_of(result_df) == rows_of(
        df.join(keys_df, "id", "left_anti"), "text", "id"
    )


def test_filter_keeps_all_members_with_few_false_positives_and_no_shuffle(
    spark, many_tasks, capsys
):
    candidates_df = BloomFilter(spark.range(10_000), "id").probably_listed(
        spark.range(110_000)
    )
    assert (
        candidates_df.filter("id < 10000").count() == 10_000
        and candidates_df.count() < 11_000
    )
    candidates_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
