"""Shared storage, accessible to all executors, for intermediate tables and outputs with no explicit destination."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import wraps
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from fulmen.session import tuned

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
OUTPUT_ROOT_CONF_KEY = "spark.fulmen.outputDir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_folder_of: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fulmen-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for scratch data."""
    return f"{get_shared_folder(spark)}/scratch/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the output root."""
    if out_dir:
        return str(out_dir)
    root = (
        spark.conf.get(OUTPUT_ROOT_CONF_KEY, None)
        or f"{get_shared_folder(spark)}/outputs"
    )
    return f"{root}/{generate_run_id()}-{uuid.uuid4().hex}"


def write_intermediate(rows: DataFrame, label: str) -> str:
    """Write rows to a new scratch folder and return its path. Upstream shuffle files are cleaned up immediately."""
    path = new_scratch_path(rows.sparkSession, label)
    with tuned(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        rows.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once, write them to the shared folder and read them back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate size statistics.
    """
    path = write_intermediate(rows, label)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folder_of[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _delete_scratch_path(df.sparkSession, _folder_of.pop(df))


@contextmanager
def tidy_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the intermediate tables created in the block once it exits successfully.

    Save results inside the block, or pass them to the yielded function, which materializes them in the outer scope.
    """
    outer_paths = _scoped_scratch_paths.get([])

    def materialize_in_outer_scope(rows: DataFrame, label: str) -> DataFrame:
        materialized_df = materialize(rows, label)
        outer_paths.append(scratch_paths.pop())
        return materialized_df

    with _track_scratch_paths() as scratch_paths:
        yield materialize_in_outer_scope
    for path in scratch_paths:
        _delete_scratch_path(spark, path)


def tidied[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete its intermediate tables, except those that the returned DataFrame reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with _track_scratch_paths() as scratch_paths:
            result_df = job(*args, **kwargs)
        referenced_folders = (
            {file.split("/")[-2] for file in result_df.inputFiles()}
            if scratch_paths
            else ()
        )
        for path in scratch_paths:
            if path.rpartition("/")[2] in referenced_folders:
                _scoped_scratch_paths.get([]).append(path)
            else:
                _delete_scratch_path(result_df.sparkSession, path)
        return result_df

    return wrapper


@contextmanager
def _track_scratch_paths() -> Iterator[list[str]]:
    token = _scoped_scratch_paths.set([])
    try:
        yield _scoped_scratch_paths.get()
    finally:
        _scoped_scratch_paths.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def new_version_path(folder: str, name: str) -> str:
    """Return the path for a new version of output `name`, alongside the versions from earlier runs."""
    return f"{folder}/{name}/run={generate_run_id()}"


def generate_run_id() -> str:
    """Generate a timestamp-based run ID that sorts after those of earlier runs."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Write a `_SUCCESS` marker so that `find_latest_version` finds a version not written by Spark's own writer."""
    write_text(spark, f"{version_path}/_SUCCESS", "")


def find_latest_version(
    spark: SparkSession, folder: str, name: str, last_file: str = "_SUCCESS"
) -> str:
    """Return the path of the latest version of an output that contains the completion marker `last_file`."""
    marker_paths = glob_paths(spark, f"{folder}/{name}/run=*/{last_file}")
    if not marker_paths:
        raise FileNotFoundError(f"{folder} holds no complete version of {name}")
    return max(marker_paths).removesuffix(f"/{last_file}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str) -> str:
    """Return the path or glob pattern unchanged, raising `FileNotFoundError` if nothing matches it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.globStatus(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class Folder:
    """File operations relative to one folder, reusing a single Hadoop `FileSystem` lookup."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._path = spark._jvm, path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system, _ = _resolve_hadoop_path(spark, path)

    def qualified(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._at("")).toString()

    def holds(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names in this folder or in `subfolder`. Return an empty list if it does not exist."""
        if not self.holds(subfolder):
            return []
        # Concatenate in the JVM, since fetching thousands of names one by one over Py4J takes seconds.
        paths = self._tools.stat2Paths(self._system.listStatus(self._at(subfolder)))
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def make(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. `new_name` must not already exist."""
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self._path}")

    def copy(self, name: str, new_name: str) -> None:
        self._tools.copy(
            self._system,
            self._at(name),
            self._system,
            self._at(new_name),
            False,
            self._system.getConf(),
        )

    @property
    def _tools(self) -> JavaClass:
        return getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")

    def _at(self, name: str) -> JavaObject:
        return self._path_class(f"{self._path}/{name}")


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configured schemes and credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
