"""Training utilities shared by all model jobs."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, path: str
) -> PipelineModel | None:
    """Fit a pipeline and save the model to `path`. Return None if the training set is empty."""
    if train_df.isEmpty():
        log.warning(
            "There are no rows to train %s on; its predictions are a plain baseline",
            path,
        )
        return None
    model = pipeline.fit(train_df)
    model.save(path)
    return model
