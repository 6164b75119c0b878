"""Predict each active grid cell's flash count for the next ten minutes from its recent lightning activity."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, pmod

from fulmen.functions.geo import GLOBAL_BBOX, grid_cell_columns
from fulmen.functions.numbers import floor_div
from fulmen.functions.periods import Period
from fulmen.functions.times import MINUTE_NS, slot_start
from fulmen.operators.climatology import CELL_KEY, count_at_slot_offset
from fulmen.plans.models.training import fit_and_save
from fulmen.sources.tables import read_saved_flashes
from fulmen.sources.workspace import (
    materialize,
    new_version_path,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

SLOT_NS = 10 * MINUTE_NS
HISTORY_SLOTS = 3
FEATURES = [
    "n_now",
    "n_recent",
    "n_latest",
    *[f"n_back_{lag}" for lag in range(1, HISTORY_SLOTS + 1)],
]


def slot_features(flashes: DataFrame) -> DataFrame:
    """Compute the features and label (the next slot's count) for each one-degree cell and active `slot`.

    Features only use data available at the end of the slot. `n_recent` and `n_latest` weight each flash by how
    late in the slot it occurred, which captures whether the storm is growing or decaying within the slot.
    """
    slot_fraction = pmod(F.max("time_ns"), lit(SLOT_NS)) / SLOT_NS
    lag_features = {
        f"n_back_{lag}": count_at_slot_offset(-lag, "n_now")
        for lag in range(1, HISTORY_SLOTS + 1)
    }
    return (
        flashes.filter(GLOBAL_BBOX.holds())
        .groupBy(
            *grid_cell_columns(1),
            floor_div("time_ns", SLOT_NS).alias("slot"),
            "flash_id",
        )
        .agg(slot_fraction.alias("lateness"))
        .groupBy(*CELL_KEY, "slot")
        .agg(
            count("*").alias("n_now"),
            F.sum("lateness").alias("n_recent"),
            F.sum(col("lateness") ** 3).alias("n_latest"),
        )
        .withColumns({"n_next": count_at_slot_offset(1, "n_now"), **lag_features})
    )


def lightning_nowcast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = "20230901",
) -> DataFrame:
    """Fit and save a linear model on the slots before `test_from`, then predict the next count for every slot."""
    first_test_slot = Period.parse(test_from).start_ns // SLOT_NS
    features_df = materialize(
        slot_features(read_saved_flashes(spark, data_dir)), "slot-features"
    )

    # Variance grows with the count, so inverse-count weights keep one severe storm from dominating the fit.
    # Exclude the last slot before the test period to avoid leakage: its label falls inside that period.
    train_df = features_df.filter(col("slot") + 1 < first_test_slot).withColumn(
        "weight", 1 / col("n_now")
    )
    regression = LinearRegression(labelCol="n_next", weightCol="weight", regParam=1e-3)
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    )
    model = fit_and_save(
        pipeline,
        train_df,
        new_version_path(resolve_output_folder(spark, out_dir), "nowcast_model"),
    )

    scored_df = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", col("n_now"))
    )
    predictions = scored_df.select(
        *CELL_KEY,
        slot_start("slot", SLOT_NS).alias("slot_start"),
        (col("slot") >= first_test_slot).alias("is_test"),
        "n_now",
        "n_next",
        greatest("prediction", lit(0.0)).alias("predicted"),
    )
    mse_aggs = [
        avg((col(pred_col) - col("n_next")) ** 2) for pred_col in ("predicted", "n_now")
    ]
    test_mse = predictions.filter("is_test").agg(*mse_aggs).first()
    log.info(
        "Mean squared error on the test slots: %s, against %s for predicting no change",
        *test_mse,
    )
    return predictions
