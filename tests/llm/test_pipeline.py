"""Test the pipeline on a corpus with known expected results, and every job on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fulmen.llm import queries
from fulmen.sources.workspace import materialize
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    replace_random_words,
    prose,
    inject_symbols,
    words_of,
)
from tests.samples import frame, rows_of


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose("passage", 60)
    texts = {n: prose(n, 80 + n) for n in range(300)} | {
        n: inject_symbols(prose(n, 80), 0.9) for n in range(300, 340)
    }
    texts |= {
        400: None,
        401: "",
        402: texts[1],
        403: replace_random_words(texts[200], 0, 1),
        404: prose(404, 3_000),
    }
    texts |= {
        405: f"{prose(405, 90)}:{passage}",
        406: f"{passage};{prose(406, 90)}",
        None: prose("unnamed", 70),
    }
    rows = [
        (doc_id, text, None, ["a", "b", "c", None][(doc_id or 0) % 4])
        for doc_id, text in texts.items()
    ]
    frame(spark, LABELS_SCHEMA, [(n, int(n < 300)) for n in range(340)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_dfs = [documents(spark, [*rows, rows[0]])]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, deduplicated, trimmed, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )
    assert [doc_id for doc_id, _ in filtered] == [
        None,
        0,
        *range(300),
        *range(402, 407),
    ]
    assert deduplicated == [
        (doc_id, texts[doc_id]) for doc_id in (None, *range(300), 404, 405, 406)
    ]
    assert dict(trimmed) == dict(deduplicated) | {
        405: f"{prose(405, 90)}:",
        406: f";{prose(406, 90)}",
    }
    assert set(mixed) <= set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(words_of(text)) for _, text in rows) for rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert rows_of(stage_dfs[-1].where("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    short = prose(3, 10)
    long = prose(4, 100_000)
    repeated = prose(5, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, short),
        (4, long),
        (5, repeated),
        (5, repeated),
        (None, prose(6, 60)),
    ]
    input_df = documents(spark, [(*row, None, None) for row in rows])
    frame(spark, LABELS_SCHEMA, [(4, None), (None, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *stage_dfs, packed_df = (
        stage(spark, input_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)

    filtered, deduplicated, trimmed, mixed = (
        Counter(rows_of(df, "doc_id", "text")) for df in stage_dfs
    )
    assert filtered == Counter(rows[3:])
    assert deduplicated == Counter(set(rows))
    assert trimmed == Counter(row for row in rows if row[0] != 5)
    assert (
        mixed.keys() == set(rows)
        and mixed.pop((5, repeated)) == 3
        and set(mixed.values()) <= {1, 2}
    )
    assert Counter(rows_of(packed_df.where("piece = 0"), "doc_id")) == Counter(
        row[:1] for row in rows
    )
    assert rows_of(packed_df.where("doc_id IN (1, 2)"), "length") == [(1,), (1,)]


def test_pipeline_packs_filtered_and_deduplicated_sample(spark, small_sample_dir):
    packed = (
        corpus_pipeline.run(spark, small_sample_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert (
        packed.offset + packed.length == packed.groupby("sequence_id").length.cumsum()
    ).all()
    assert (packed.offset + packed.length).max() == queries.SEQUENCE_TOKENS

    columns = pq.read_table(f"{small_sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(columns["doc_id"], columns["text"]))
    selected = [texts[doc_id] for doc_id in set(packed.doc_id)]
    assert (
        len(texts) / 2 < len(set(selected)) == len(selected)
        and min(len(words_of(text)) for text in selected) >= 50
    )
    assert set(packed[packed.piece == 0].doc_id.value_counts()) == {1, 2}


@pytest.mark.parametrize(
    "job",
    [
        queries.url_verdicts,
        queries.packed_sequences,
        queries.source_mix,
        queries.quality_verdicts,
        queries.nearest_vectors,
        queries.quality_scores,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.document_licenses,
        queries.page_texts,
        queries.periodic_runs,
        queries.repeated_windows,
        queries.spelling_variants,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, small_sample_dir, tmp_path, job):
    for name in ("documents", "embeddings", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []
