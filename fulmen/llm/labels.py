"""Human-annotated document quality labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with a boolean `good` column, derived from a `quality` of 1 or 0.

    Rows with any other value or a null ID are dropped, as are documents with conflicting labels.
    """
    valid_df = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    quality_range_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    return quality_range_df.filter("worst = best").selectExpr(
        "doc_id", "best = 1 AS good"
    )
