"""Spark data source for a directory of zip archives, with filter pushdown to prune archives before opening them.

An archive's file name encodes its product and time range. Filters on those columns are evaluated against the file
listing, and the remaining archives are distributed across partitions by size.
"""

import heapq
import json
import math
import operator
import os
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fulmen.functions.names import TIMESTAMP_PATTERN
from fulmen.sources.archives import BATCH_BYTES, open_archive
from fulmen.sources.registry import Registry

# Target compressed bytes per task, and the estimated overhead of opening an archive.
TASK_BYTES = 64 * 2**20
_OPEN_COST_BYTES = 2**16

_LISTING_COLUMNS = {
    "product": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "zip_name": "string",
    "zip_path": "string",
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_archive_bodies(
    spark: SparkSession,
    folder: str,
    registry: Registry,
    wanted: Column | str = "true",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Recursively read `.zip` files and return the `member_name` and `content` of each body matching `wanted`.

    `product`, `start_time` and `end_time` are parsed from `zip_name` and are null if the name lacks them; `zip_path`
    is relative to `folder`. An archive with no bodies yields one row with a null member, as does a corrupt archive,
    which also has `error` set. As a side effect, this enables filter pushdown for the session's Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(_ArchiveSource)
    sizes = {
        "task_bytes": task_bytes,
        "least_tasks": spark.sparkContext.defaultParallelism,
    }
    reader = spark.read.format(_ArchiveSource.name()).options(
        name_patterns=json.dumps(registry.name_patterns), **sizes
    )
    members = reader.load(
        folder if urlparse(folder).scheme else os.path.abspath(folder)
    ).where(wanted)
    # Spark caches one partition list per load, so two queries with different filters would scan the same archives and
    # one would lose rows. This non-deterministic filter prevents later filters from being pushed down.
    return members.where(spark_partition_id() >= 0)


class _ArchiveSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "fulmen_archives"

    def schema(self) -> str:
        listing_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _LISTING_COLUMNS.items()
        )
        return f"{listing_ddl}, member_name string, content binary, error string"

    def reader(self, schema: StructType) -> "_ArchiveReader":
        return _ArchiveReader(dict(self.options), schema)


class _ArchiveReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self._options = options
        self._layout = to_arrow_schema(schema)
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Record the filters for archive pruning. Spark still applies them all, so pruning can be conservative."""
        self._filters = list(filters)
        return filters

    def partitions(self) -> list[datasource.InputPartition]:
        selected = list(self._listing())
        for condition in self._filters:
            selected = [
                (size, row)
                for size, row in selected
                if not _can_prune_archive(condition, row)
            ]
        n_tasks_by_size = math.ceil(
            sum(size for size, _ in selected) / int(self._options["task_bytes"])
        )
        n_tasks = max(
            min(max(n_tasks_by_size, int(self._options["least_tasks"])), len(selected)),
            1,
        )
        task_heap = [(0, task_index, []) for task_index in range(n_tasks)]
        for size, row in sorted(
            selected, key=lambda archive: (-archive[0], archive[1]["zip_path"])
        ):
            assigned_bytes, task_index, archives = task_heap[0]
            archives.append(row)
            heapq.heapreplace(task_heap, (assigned_bytes + size, task_index, archives))
        return [datasource.InputPartition(archives) for _, _, archives in task_heap]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(self._options["path"])
        rows, buffered_bytes = [], 0
        for n_processed, archive in enumerate(partition.value, start=1):
            with filesystem.open_input_stream(
                f"{root}/{archive['zip_path']}", compression=None
            ) as stream:
                result = open_archive(stream.read())
            for member_name, content in result.get("bodies") or [(None, None)]:
                rows.append(
                    archive
                    | {
                        "member_name": member_name,
                        "content": content,
                        "error": result.get("error"),
                    }
                )
                buffered_bytes += len(content or b"")
            if buffered_bytes >= BATCH_BYTES or n_processed == len(partition.value):
                yield pa.RecordBatch.from_pylist(rows, self._layout)
                rows, buffered_bytes = [], 0

    def _listing(self) -> Iterator[tuple[int, dict]]:
        """Yield each archive's estimated read cost in bytes and the column values derived from its path."""
        filesystem, root = fs.FileSystem.from_uri(self._options["path"])
        patterns = json.loads(self._options["name_patterns"])
        for file in filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        ):
            if file.is_file and file.extension == "zip":
                _, start, end, *_ = (
                    *re.findall(TIMESTAMP_PATTERN, file.base_name),
                    "",
                    "",
                    "",
                )
                product = next(
                    (
                        name
                        for name, pattern in patterns.items()
                        if pattern in file.base_name
                    ),
                    None,
                )
                path = file.path.removeprefix(root).lstrip("/")
                values = (
                    product,
                    _parse_timestamp(start),
                    _parse_timestamp(end),
                    file.base_name,
                    path,
                )
                yield file.size + _OPEN_COST_BYTES, dict(zip(_LISTING_COLUMNS, values))


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:]}")
    except ValueError:
        return None


def _can_prune_archive(condition: datasource.Filter, archive: dict) -> bool:
    """Return whether the archive's listing columns prove that none of its rows can match the condition."""
    negated = isinstance(condition, datasource.Not)
    predicate = condition.child if negated else condition
    if predicate.attribute[0] not in archive:
        return False
    value = archive[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return ((value is None) == isinstance(predicate, datasource.IsNull)) == negated
    if type(predicate) not in _COMPARISONS:
        return False
    return (
        value is None
        or _COMPARISONS[type(predicate)](value, predicate.value) == negated
    )
