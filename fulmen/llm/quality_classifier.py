"""Document quality scoring with a factorisation machine.

Each feature has a linear weight and a short vector of latent factors, and the interaction of two features is the inner
product of their factors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so
scoring takes time linear in the document length. See Rendle, "Factorization Machines" (2010).
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, lit, pmod, xxhash64

from fulmen.llm.labels import clean_quality_labels
from fulmen.llm.words import Words, iter_chunk_slices, text_statistics, sanitize_text

log = logging.getLogger(__name__)

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
# Text structure ratios as (numerator, denominator) pairs. Each ratio is between 0 and 1.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_words", "word_chars"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_upper_words", "n_words"),
)
# Feature vector layout: bias term, ratios, metadata buckets, word buckets.
_METADATA_OFFSET = 1 + len(RATIO_FEATURES)
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
N_FEATURES = _WORD_OFFSET + WORD_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on the driver, using at most `max_examples` labelled documents sampled by id hash."""

    max_examples: int = 10_000
    rank: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class Features:
    """CSR-style sparse matrix: row r's indices (`features`) and `values` begin at `starts[r]`. No row is empty."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array) -> "Features":
        """Extract hashed word frequencies (L2-normalised), structure ratios and hashed metadata features."""
        words = Words.of(texts)
        rows = np.arange(len(texts))
        statistics = text_statistics(texts, words)
        ratios = np.sqrt(
            [
                statistics[numerator] / np.maximum(statistics[denominator], 1)
                for numerator, denominator in RATIO_FEATURES
            ]
        ).T
        dense = np.column_stack([np.ones(len(texts)), 4 * ratios - 2])

        buckets = (words.vocabulary_hashes() % WORD_BUCKETS).astype(np.int64)[words.ids]
        flat_indices, counts = np.unique(
            words.text * WORD_BUCKETS + buckets, return_counts=True
        )
        text_index, bucket = np.divmod(flat_indices, WORD_BUCKETS)
        metadata_buckets = metadata.flatten().to_numpy()
        coo_parts = (
            (
                np.repeat(rows, _METADATA_OFFSET),
                np.tile(np.arange(_METADATA_OFFSET), len(rows)),
                dense.ravel(),
            ),
            (
                np.repeat(rows, metadata.value_lengths()),
                _METADATA_OFFSET + metadata_buckets,
                np.ones(len(metadata_buckets)),
            ),
            (
                text_index,
                _WORD_OFFSET + bucket,
                np.sqrt(counts / words.counts[text_index]),
            ),
        )
        row_indices, features, values = map(np.concatenate, zip(*coo_parts))
        order = np.argsort(row_indices, kind="stable")
        starts = np.searchsorted(row_indices[order], rows)
        return cls(
            starts, features[order].astype(np.int32), values[order].astype(np.float32)
        )

    @classmethod
    def from_lists(cls, features: pa.Array, values: pa.Array) -> "Features":
        lengths = features.value_lengths().to_numpy()
        return cls(
            np.cumsum(lengths) - lengths,
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def as_lists(self) -> list[pa.Array]:
        offsets = np.append(self.starts, len(self.values)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, column)
            for column in (self.features, self.values)
        ]

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for every stored entry in that row."""
        return np.repeat(
            row_values, np.diff(self.starts, append=len(self.values)), axis=-1
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary quality classifier. Row 0 of `parameters` holds the linear weights, and the other rows the latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorisationMachine":
        """Train on the documents' `quality` labels. `metadata` lists categorical columns; null is its own category.

        If there are no valid labels, the model scores every document 0.5.
        """
        sample_key = xxhash64("doc_id", lit(config.seed))
        matched_labels = clean_quality_labels(labels).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = broadcast(
            matched_labels.orderBy(sample_key).limit(config.max_examples)
        )
        inputs = documents.select("doc_id", *_input_columns(metadata)).join(
            sampled_labels, "doc_id"
        )
        schema = "lot bigint, good boolean, features array<int>, values array<float>"
        examples = inputs.withColumn("lot", sample_key).mapInArrow(
            _featurize_batches, schema
        )
        # Reapply the limit, because duplicate ids can make the join fan out.
        examples = (
            examples.orderBy(*examples.columns).limit(config.max_examples).toArrow()
        )
        log.info("Fitting the quality model on %d examples", examples.num_rows)
        return cls.fit_examples(examples, config)

    @classmethod
    def fit_examples(
        cls, examples: pa.Table, config: TrainingConfig = TrainingConfig()
    ) -> "FactorisationMachine":
        """Minimise the L2-regularised logistic loss over (good, features, values) with Adam on random mini-batches."""
        model = cls(np.zeros((1 + config.rank, N_FEATURES), np.float32))
        if not examples.num_rows:
            return model
        rng = np.random.default_rng(config.seed)
        labels, *feature_columns = (
            examples[name].combine_chunks() for name in ("good", "features", "values")
        )
        labels = labels.to_numpy(zero_copy_only=False)
        model.parameters[1:] = rng.normal(0, 0.05, (config.rank, N_FEATURES))
        # Word features are numerous and sparse, so regularise them more strongly than the features every document has.
        penalty = config.penalty * np.where(
            np.arange(N_FEATURES) < _WORD_OFFSET, 1, 30
        ).astype(np.float32)

        first_moment = np.zeros_like(model.parameters)
        second_moment = np.zeros_like(model.parameters)
        for step in range(1, config.steps + 1):
            batch = rng.integers(len(labels), size=config.batch_size)
            gradient = model.gradient(
                Features.from_lists(
                    *(column.take(batch) for column in feature_columns)
                ),
                labels[batch],
            )
            gradient += penalty * model.parameters
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                config.learning_rate * (1 - (step - 1) / config.steps) * bias_correction
            )
            model.parameters[:] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
        return model

    def score(self, documents: DataFrame, metadata: Sequence[Column] = ()) -> DataFrame:
        """Return `doc_id` and `score` (the probability of good quality) per row. Pass the same `metadata` as to `fit`.

        Null texts are scored as empty strings, and long texts are not truncated. Duplicate rows are preserved, other
        columns are ignored, and empty input produces empty output.
        """

        @arrow_udf("double")
        def score_udf(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
            logits = [
                self.logits(Features.of(texts[chunk], metadata_buckets[chunk]))[0]
                for chunk in iter_chunk_slices(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(logits)))

        return documents.select(
            "doc_id", score_udf(*_input_columns(metadata)).alias("score")
        )

    def logits(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and its per-factor sums."""
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.starts, axis=1, dtype=np.float64)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), rows.starts, dtype=np.float64
        )
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            sums[1:],
        )

    def gradient(self, rows: Features, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the parameters."""
        logits, factor_sums = self.logits(rows)
        weight_grads = (
            rows.spread((_sigmoid(logits) - labels) / len(labels)) * rows.values
        )
        cross_terms = (
            rows.spread(factor_sums)
            - self.parameters[1:].take(rows.features, axis=1) * rows.values
        )
        return np.array(
            [
                np.bincount(rows.features, grads, N_FEATURES)
                for grads in (weight_grads, *(weight_grads * cross_terms))
            ],
            np.float32,
        )


def _input_columns(metadata: Sequence[Column]) -> list[Column]:
    buckets = [
        pmod(xxhash64(lit(index), column), lit(METADATA_BUCKETS))
        for index, column in enumerate(metadata)
    ]
    return [
        sanitize_text().alias("text"),
        array(*buckets).cast("array<int>").alias("metadata"),
    ]


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            features, values = Features.of(
                batch["text"][chunk], batch["metadata"][chunk]
            ).as_lists()
            labelled = batch[chunk].select(["lot", "good"])
            yield labelled.append_column("features", features).append_column(
                "values", values
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
