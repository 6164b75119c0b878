"""Test the factorisation machine against its mathematical definition and check its accuracy on held-out documents."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fulmen.llm.quality_classifier import (
    N_FEATURES,
    FactorisationMachine,
    Features,
    TrainingConfig,
)
from fulmen.llm.queries import quality_scores
from tests.llm.corpus import LABELS_SCHEMA, documents, prose
from tests.samples import frame, rows_of

SAMPLE_FEATURES = Features.of(
    pa.array(["", "a b a #", prose(1, 12)]),
    pa.array([[], [3], [3, 5]], pa.list_(pa.int32())),
)


def make_random_model() -> FactorisationMachine:
    return FactorisationMachine(
        np.random.default_rng(0).normal(0, 0.2, (4, N_FEATURES))
    )


def test_linear_time_logits_match_pairwise_sum():
    model, expected = make_random_model(), []
    for indices, values in zip(
        *(column.to_pylist() for column in SAMPLE_FEATURES.as_lists())
    ):
        terms = (model.parameters[:, indices] * values).T
        expected.append(
            terms[:, 0].sum()
            + sum(a @ b for a, b in itertools.combinations(terms[:, 1:], 2))
        )
    np.testing.assert_allclose(model.logits(SAMPLE_FEATURES)[0], expected)


def test_gradient_matches_finite_difference():
    model = make_random_model()
    labels = np.array([False, True, True])
    step = np.random.default_rng(1).normal(0, 1e-6, model.parameters.shape)

    def loss(parameters: np.ndarray) -> float:
        return np.logaddexp(
            0,
            np.where(labels, -1, 1)
            * FactorisationMachine(parameters).logits(SAMPLE_FEATURES)[0],
        ).mean()

    loss_delta = loss(model.parameters + step) - loss(model.parameters - step)
    assert 2 * (model.gradient(SAMPLE_FEATURES, labels) * step).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_learns_word_metadata_interaction_from_capped_sample(spark, reports):
    rows = [
        (n, "red " * 5 if n % 2 else "blue " * 5, "en" if n % 4 < 2 else None, None)
        for n in range(400)
    ]
    quality = [int(n % 4 in (0, 3)) for n in range(400)]
    edge_cases = [(None, None), (1000, ""), (1001, prose(1, 300_000)), rows[0]]
    df = documents(spark, rows + edge_cases)
    metadata_cols = [col("lang")]
    labels_df = frame(
        spark, LABELS_SCHEMA, [*enumerate(quality[:300]), (1000, None), (None, 1)]
    )
    model = FactorisationMachine.fit(
        df, labels_df, metadata_cols, TrainingConfig(max_examples=100, steps=200)
    )
    assert "on 100 examples" in reports.text

    scores = rows_of(model.score(df, metadata_cols))
    assert len(scores) == 404 and all(0 <= score <= 1 for _, score in scores)
    assert [round(dict(scores)[n]) for n in range(300, 400)] == quality[300:]
    assert dict(scores)[None] == dict(scores)[1000]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    scored_rows = rows_of(quality_scores(spark, sample_dir))
    predictions = {
        doc_id: prediction
        for doc_id, is_held_out, _, prediction in scored_rows
        if is_held_out
    }
    class_recall = (
        (labels[held_out].doc_id.map(predictions) == labels[held_out].quality)
        .groupby(labels.quality)
        .mean()
    )
    assert class_recall.min() >= 0.9

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert rows_of(quality_scores(spark, str(tmp_path))) == scored_rows
