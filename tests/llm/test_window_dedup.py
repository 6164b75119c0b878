"""Test sliding-window deduplication against a reference that stores every window. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fulmen.llm.fixed_blocks import FixedBlockIndex
from fulmen.llm.queries import repeated_windows
from fulmen.llm.window_dedup import WindowDeduplicator
from fulmen.llm.words import Words
from tests.comparison import assert_matches_definition
from tests.llm.corpus import documents, replace_random_words, prose, words_of
from tests.samples import rows_of


def reference_window_dedup(rows: list[tuple], window: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, dropped = words_of(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                dropped.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in dropped
        )
        results[doc_id, len(words), len(dropped), deduped_text] += 1
    return results


def count_results(rows: list) -> Counter:
    return Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], row["text"]) for row in rows
    )


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(0)
    passage = prose("passage", 70).split()
    line = prose("line", 12)
    texts = [
        f"{prose(n, n)} {' '.join(passage[rng.randrange(30) : rng.randrange(35, 71)])} x{n}"
        for n in range(40)
    ]
    texts += [
        f"{prose(('left', n % 3), 6)} {line} {prose(('right', n % 5), n % 7)} y{n}"
        for n in range(40)
    ]
    texts += [replace_random_words(prose("copied", 150), n, n % 6) for n in range(20)]
    texts += [" ".join(rng.choices("aaaaaab", k=rng.randrange(150))) for _ in range(20)]
    texts += [
        "ha " * 19,
        "ha " * 20,
        "ha\t" * 21,
        "é 😀\n" * 40,
        f"{prose(9, 20)} " * 2,
        " ",
        "",
        None,
    ]
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**50 + 1), len(texts)), texts))


@pytest.mark.parametrize(
    "dedup",
    [
        WindowDeduplicator(),
        WindowDeduplicator(shard_bytes=8_000, crowd=3),
        WindowDeduplicator(7, 20_000, 10),
        WindowDeduplicator(window=1),
    ],
    ids=str,
)
def test_removes_words_in_previously_seen_windows(spark, dedup):
    rows = make_overlapping_corpus()
    actual = dedup.remove(
        documents(spark, rows).repartition(3), keep_layout=False
    ).collect()
    assert count_results(actual) == reference_window_dedup(rows, dedup.window)

    words = {doc_id: words_of(text) for doc_id, text in rows}
    for row in actual:
        for start, end, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (
                row.doc_id,
                start,
            ) and end - start >= dedup.window
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start : source_start + end - start]
            )


def test_block_match_extends_to_full_duplicate_span_at_every_alignment(spark):
    rows, expected = [], []
    for offset in range(12):
        for length in (19, 20, 21, 137):
            passage = " ".join(
                f"w{offset}.{length}.{position}" for position in range(length)
            )
            source_id = len(rows)
            rows += [
                (source_id, f"{'p ' * offset}{passage} q"),
                (source_id + 1, f"r r r {passage} s"),
            ]
            expected += [
                (source_id, []),
                (source_id + 1, [(3, 3 + length, source_id, offset)] * (length >= 20)),
            ]
    assert (
        rows_of(
            WindowDeduplicator().remove(documents(spark, rows)), "doc_id", "repeats"
        )
        == expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text, other_text = prose(1, 30), prose(2, 30)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, other_text),
        (None, None),
        (None, None),
        (7, "short"),
        (7, "short"),
    ]
    actual = (
        WindowDeduplicator(crowd=1)
        .remove(documents(spark, rows), keep_layout=False)
        .collect()
    )
    assert count_results(actual) == reference_window_dedup(rows, 20)


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [(1, prose(1, 25))] * 2_000 + [(n, prose(n, 25)) for n in range(200)]
    deduped_df = WindowDeduplicator(shard_bytes=50_000).remove(
        documents(spark, rows).repartition(40), keep_layout=False
    )
    actual = deduped_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert count_results(actual) == reference_window_dedup(rows, 20)
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 3


def test_preserves_whitespace_in_remaining_text(spark):
    passage = prose(1, 25)
    docs_df = documents(
        spark,
        [
            (1, f" First\n\n{passage}\n"),
            (2, f"Own\ttitle\n\n{passage}\nOwn  end\n"),
            (3, None),
        ],
    )
    expected = [(1, f" First\n\n{passage}\n"), (2, "Own\ttitle\n\nOwn  end\n"), (3, "")]
    assert rows_of(WindowDeduplicator().remove(docs_df), "doc_id", "text") == expected


def test_handles_long_texts_and_empty_input(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, long_text),
        (2, f"{long_text[-400:]} and {long_text[:400]}"),
        (3, "ha " * 30_000),
    ]
    assert count_results(
        WindowDeduplicator().remove(documents(spark, rows), False).collect()
    ) == reference_window_dedup(rows, 20)
    assert rows_of(WindowDeduplicator().remove(documents(spark, [(1, None)]))) == [
        (1, 0, 0, [], "")
    ]
    assert WindowDeduplicator().remove(documents(spark, [])).collect() == []


def test_indexes_every_tenth_block_and_tolerates_hash_collisions(monkeypatch):
    rows = make_overlapping_corpus()
    ids = [doc_id for doc_id, _ in rows]
    texts = [text or "" for _, text in rows]
    shard = pa.table(
        {
            "doc_id": ids,
            "tie": ids,
            "text": texts,
            "shard": np.zeros(len(rows), np.int32),
        }
    )

    def colliding_hashes(words: Words) -> np.ndarray:
        return np.array(
            [len(word) % 2 for word in words.vocabulary.to_pylist()], np.uint64
        )

    monkeypatch.setattr(Words, "vocabulary_hashes", colliding_hashes)

    index = FixedBlockIndex(window=20, n_buckets=1)
    block_counts = index.tally(shard)
    doc_lengths = [length for length in map(len, map(words_of, texts)) if length >= 20]
    totals = {
        row["indexed"]: np.frombuffer(row["counts"], np.uint32).sum()
        for row in block_counts.to_pylist()
    }
    assert totals[True] == sum(length // 10 for length in doc_lengths) and sum(
        totals.values()
    ) == sum(length - 9 for length in doc_lengths)

    hits = index.hits(shard, index.probe(block_counts))
    spans = index.settle(
        index.extend(hits.append_column("crowded", pa.array([False] * len(hits))))
    )
    assert count_results(
        index.cut(shard, spans, keep_layout=False).to_pylist()
    ) == reference_window_dedup(rows, 20)


def test_job_matches_reference_query_without_broadcasts(
    spark, sample_dir, corpus_database, plans_run
):
    report_df = repeated_windows(spark, sample_dir).drop("n_repeats")
    assert_matches_definition(report_df, corpus_database, "repeated_windows")
    last_plan, *earlier_plans = plans_run()
    assert "ReusedExchange" in last_plan and not any(
        "Broadcast" in plan for plan in (last_plan, *earlier_plans)
    )
