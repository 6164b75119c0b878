"""Cluster flashes into types by radiance, duration, footprint, and group and event counts."""

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
)

from fulmen.functions.numbers import is_measure
from fulmen.sources.schemas import FLASH_MEASURES
from fulmen.sources.store import create_empty_df, write_table
from fulmen.sources.tables import read_saved_flashes
from fulmen.sources.workspace import materialize, resolve_output_folder

MEASURES = list(FLASH_MEASURES)


def _log_transform_measures(flashes: DataFrame) -> DataFrame:
    """Return one row per flash with `log1p` of each measure's maximum, ignoring rows with any invalid measure."""
    valid_flashes = flashes.filter(reduce(and_, map(is_measure, MEASURES)))
    return valid_flashes.groupBy("flash_id").agg(
        *[log1p(F.max(name)).alias(name) for name in MEASURES]
    )


def _standardise_measures(log_measures: DataFrame, folder: str) -> DataFrame:
    """Scale each measure to zero mean and unit variance (0 if constant), and save the scaling parameters."""
    moments = [
        struct(avg(name).alias("mean"), stddev_pop(name).alias("deviation")).alias(name)
        for name in MEASURES
    ]
    scaling_params = (
        write_table(log_measures.agg(*moments), folder, "flash_type_scaling")
        .first()
        .asDict()
    )
    scaled_cols = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling_params.items()
    }
    return log_measures.withColumns(scaled_cols)


def flash_type_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each saved flash's k-means cluster, numbered by ascending radiance, and its distance to the centroid."""
    folder = resolve_output_folder(spark, out_dir)
    log_measures = materialize(
        _log_transform_measures(read_saved_flashes(spark, data_dir)), "flash-measures"
    )
    if log_measures.isEmpty():
        return create_empty_df(
            spark, "flash_id bigint, flash_type int, distance double"
        )
    features_df = _standardise_measures(log_measures, folder).withColumn(
        "features", array_to_vector(array(*MEASURES))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=2e-3, predictionCol="cluster"
    ).fit(features_df)
    assignments = materialize(
        model.transform(features_df).drop("features"), "flash-clusters"
    )

    # Recompute the centroids from the final assignments; the model's cluster centres are one iteration behind.
    centroids = (
        assignments.groupBy("cluster")
        .agg(
            struct(*[avg(name).alias(name) for name in MEASURES], "cluster").alias(
                "mean"
            )
        )
        .agg(sort_array(collect_list("mean")).alias("by_radiance"))
        .select(posexplode("by_radiance").alias("flash_type", "mean"))
    )
    centroids = broadcast(write_table(centroids, folder, "flash_type_means"))
    distance = sqrt(sum((col(name) - col("mean")[name]) ** 2 for name in MEASURES))
    with_centroids = assignments.join(centroids, col("cluster") == col("mean.cluster"))
    return with_centroids.select("flash_id", "flash_type", distance.alias("distance"))
