"""Train a classifier on radiance windows to predict which detector events the noise filters reject."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, sqrt, try_divide, when

from fulmen.functions.geo import GLOBAL_BBOX
from fulmen.functions.numbers import is_finite
from fulmen.functions.periods import Period
from fulmen.operators.detector import net_radiance, passes_all_filters, window_value
from fulmen.operators.gridding import ADJACENT_OFFSETS
from fulmen.plans.models.training import fit_and_save
from fulmen.sources.schemas import FILTER_COLUMNS
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import (
    materialize,
    new_version_path,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

# Imputed for missing features. It is far below any real value, so a tree can isolate it with one split.
_MISSING_SENTINEL = -1e6


def with_window_features(
    events: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Select `passthrough_cols`, followed by features describing each event's radiance and its spatial distribution.

    Lightning spreads evenly into the neighbouring pixels. Faulty pixels and particle hits affect a single pixel or
    a streak, and pointing jitter appears where the background has a sharp edge.
    """
    neighbours = {
        f"around_{index}": net_radiance(*offset)
        for index, offset in enumerate(ADJACENT_OFFSETS)
    }
    side_mean = (
        sum(
            col(name)
            for name, offset in zip(neighbours, ADJACENT_OFFSETS)
            if 0 in offset
        )
        / 4
    )
    corner_mean = (
        sum(
            col(name)
            for name, offset in zip(neighbours, ADJACENT_OFFSETS)
            if 0 not in offset
        )
        / 4
    )
    net = col("centre")
    background = window_value("pixel_background_radiance")
    neighbour_backgrounds = [
        window_value("pixel_background_radiance", *offset)
        for offset in ADJACENT_OFFSETS
    ]
    features = {
        "net": net,
        "background": background,
        "signal_to_noise": try_divide(net, sqrt(background)),
        "side_glow": side_mean,
        "side_share": try_divide(side_mean, net),
        "corner_share": try_divide(corner_mean, net),
        "unevenness": greatest(*neighbours) - least(*neighbours),
        "background_range": greatest(*neighbour_backgrounds)
        - least(*neighbour_backgrounds),
        "on_earth": GLOBAL_BBOX.holds().cast("double"),
    }
    return (
        events.withColumns({"centre": net_radiance(), **neighbours})
        .withColumns(features)
        .select(
            *passthrough_cols,
            *[
                when(is_finite(name), col(name))
                .otherwise(_MISSING_SENTINEL)
                .alias(name)
                for name in features
            ],
        )
    )


def noise_event_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = "20240201",
    seed: int = 0,
) -> DataFrame:
    """Train a random forest on the events before `test_from`, and score all events with the saved model."""
    folder = resolve_output_folder(spark, out_dir)
    events = read_table(spark, data_dir, "detector_events")
    labelled = events.dropna(
        subset=["integration_start_time", *FILTER_COLUMNS.values()]
    ).withColumns(
        {
            "is_test": col("integration_start_time")
            >= Period.parse(test_from).start_ns,
            "label": (~passes_all_filters()).cast("double"),
        }
    )
    passthrough_cols = ["event_id", "is_test", "label"]
    examples = materialize(
        with_window_features(labelled, *passthrough_cols), "noise-examples"
    )

    # Disable feature subsampling: with so few features, a tree that sampled only uninformative ones would stop growing.
    stages = [
        VectorAssembler(
            inputCols=examples.drop(*passthrough_cols).columns, outputCol="features"
        ),
        RandomForestClassifier(
            numTrees=12,
            maxDepth=7,
            minInstancesPerNode=5,
            featureSubsetStrategy="all",
            seed=seed,
        ),
    ]
    model_path = new_version_path(folder, "noise_model")
    if fit_and_save(
        Pipeline(stages=stages), examples.filter(~col("is_test")), model_path
    ):
        predictions = PipelineModel.load(model_path).transform(examples)
        predictions = predictions.withColumn(
            "score", 1 - vector_to_array(col("probability"))[0]
        )
    else:
        predictions = examples.withColumn("score", lit(0.5))

    scores = write_table(
        predictions.select(*passthrough_cols, "score"), folder, "noise_scores"
    )
    test_scores = scores.filter("is_test")
    if not test_scores.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            test_scores
        )
        log.info("Area under the ROC curve on the test events: %.4f", auc)
    return scores.select(
        "event_id", "is_test", (col("label") == 1).alias("is_noise"), "score"
    )
