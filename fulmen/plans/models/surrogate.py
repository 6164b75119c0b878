"""A compact surrogate model of the correction that imputes defective lookup pixels and can replace the tables.

Each shift is a polynomial in position whose coefficients follow one annual harmonic: 63 parameters per shift.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, cos, expr, lit, radians, sqrt, when

from fulmen.functions.numbers import is_finite
from fulmen.operators import lut
from fulmen.plans.models.training import fit_and_save
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import (
    cached,
    materialize,
    new_version_path,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

POLYNOMIAL_DEGREE = 5
# Shifts diverge towards the Earth's limb, so the model is limited to this distance from the sub-satellite point.
RANGE_DEGREES = 60
_RANGE_COSINE = 0.5


def surrogate_features() -> Column:
    """Build the model's feature vector using only `lon`, `lat` and `month_no`."""
    x = f"(lon / {RANGE_DEGREES})"
    y = f"(lat / {RANGE_DEGREES})"
    harmonics = [
        [],
        *[
            [f"{trig_func}(month_no * {math.tau / 12}D)"]
            for trig_func in ("sin", "cos")
        ],
    ]
    monomials = [
        [x] * i + [y] * j
        for i in range(POLYNOMIAL_DEGREE + 1)
        for j in range(POLYNOMIAL_DEGREE + 1 - i)
    ]
    terms = [
        " * ".join(monomial + harmonic)
        for monomial in monomials
        for harmonic in harmonics
        if monomial or harmonic
    ]
    return array_to_vector(expr(f"array({', '.join(terms)})"))


def lut_surrogate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_months: Sequence[int] = (3, 6, 9, 12),
) -> DataFrame:
    """Fit and save the model with `test_months` held out, then predict the shifts of every pixel in its range."""
    in_range = cos(radians("lat")) * cos(radians("lon")) >= _RANGE_COSINE
    pixels = read_table(spark, data_dir, "lut_native").filter(
        is_finite("lon") & is_finite("lat") & in_range
    )
    # Give undefined shifts a weight of 0 so the three regressions can share one training DataFrame.
    examples = pixels.repartition(
        spark.sparkContext.defaultParallelism, "src_id"
    ).select(
        "src_id",
        "month_no",
        col("month_no").isin(list(test_months)).alias("is_test"),
        surrogate_features().alias("features"),
        *[
            when(is_finite(shift), shift).otherwise(0.0).alias(name)
            for name, shift in lut.shift_columns().items()
        ],
        *[
            is_finite(shift).cast("double").alias(f"known_{name}")
            for name, shift in lut.shift_columns().items()
        ],
    )
    regressions = [
        LinearRegression(
            labelCol=name,
            weightCol=f"known_{name}",
            predictionCol=f"pred_{name}",
            regParam=1e-9,
        )
        for name in lut.SHIFT_COLUMNS
    ]
    with cached(examples):
        train_df = examples.filter(~col("is_test"))
        model = fit_and_save(
            Pipeline(stages=regressions),
            train_df,
            new_version_path(resolve_output_folder(spark, out_dir), "surrogate_model"),
        )
        zero_shifts = {f"pred_{name}": lit(0.0) for name in lut.SHIFT_COLUMNS}
        predictions = (
            model.transform(examples) if model else examples.withColumns(zero_shifts)
        )
        predictions = materialize(predictions.drop("features"), "predicted-shifts")

    def rmse(name: str) -> Column:
        label = when(col(f"known_{name}") == 1, col(name))
        return sqrt(avg((col(f"pred_{name}") - label) ** 2)).alias(name)

    test_rmse = predictions.filter("is_test").agg(*map(rmse, lut.SHIFT_COLUMNS)).first()
    log.info("Root mean squared errors on the test months: %s", test_rmse.asDict())
    return predictions.select(
        "src_id", "month_no", "is_test", *[f"pred_{name}" for name in lut.SHIFT_COLUMNS]
    )
