"""Build a Spark session with the recommended config for these jobs. They also run on any other session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Lightning is concentrated in a few storms, so splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression dominates the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by the active overrides in the order they were applied.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | int | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("fulmen").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def tuned(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session performance setting. Contexts in different threads may exit in any order."""
    token = object()
    with _conf_lock:
        conf_values = _conf_overrides.get((spark, name)) or {
            "usual": spark.conf.get(name, None)
        }
        spark.conf.set(name, value)
        _conf_overrides[spark, name] = conf_values | {token: value}
    try:
        yield
    finally:
        with _conf_lock:
            del _conf_overrides[spark, name][token]
            *earlier_values, value_to_restore = _conf_overrides[spark, name].values()
            if not earlier_values:
                del _conf_overrides[spark, name]
            if value_to_restore is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)
