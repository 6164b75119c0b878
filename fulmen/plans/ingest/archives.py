"""Jobs that ingest landed zip archives. Corrupt archives and malformed lines are reported without failing the run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    concat,
    isnotnull,
    length,
    lit,
    sha2,
    try_add,
    when,
)

from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.functions.periods import DAY, HOUR, Period, TimeUnit, saved_name
from fulmen.operators.correction import RawTimes, correct_by_unit
from fulmen.operators.lookup import ShiftLookup
from fulmen.plans.correction.products import build_shift_lookup
from fulmen.sources import archives
from fulmen.sources.archive_source import read_archive_bodies
from fulmen.sources.bodies import (
    EVENT_BODY_SCHEMA,
    FLASH_AND_GROUP_BODY_SCHEMA,
    BodySchema,
    filter_valid_lines,
    malformed_lines,
    parse_bodies,
)
from fulmen.sources.registry import Registry
from fulmen.sources.store import DataSetStore, write_table
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import (
    require_path_exists,
    materialize,
    resolve_output_folder,
    tidied,
)

_SOURCE_COLUMNS = ["saved_name", "member_name", "line_no"]
_OBSERVATION_COLUMNS = ["time_ns", "latitude", "longitude", "radiance"]


def _unpack_archives(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    unpacked_df = materialize(
        archives.unpack(read_table(spark, data_dir, "zip_archives")), "unpacked"
    )
    write_table(archives.bad_archives(unpacked_df), output_dir, "bad_archives")
    return unpacked_df


def _parse_valid_lines(
    bodies_df: DataFrame,
    output_dir: str,
    schema: BodySchema = FLASH_AND_GROUP_BODY_SCHEMA,
) -> DataFrame:
    lines_df = materialize(parse_bodies(bodies_df, schema), "body-lines")
    write_table(malformed_lines(lines_df), output_dir, "malformed_lines")
    return filter_valid_lines(lines_df)


def _save_corrected(
    raw_df: DataFrame,
    data_dir: str,
    unit: TimeUnit,
    path: str,
    lookup: ShiftLookup | None,
) -> DataFrame:
    spark = raw_df.sparkSession
    lookup = lookup or build_shift_lookup(spark, data_dir)
    partition_name = saved_name(
        Registry.load(spark, data_dir).name_pattern_of("product"), unit.label("time_ns")
    )
    store = DataSetStore(spark, path, "saved_name")
    write_result = store.save(
        correct_by_unit(raw_df, lookup, unit),
        partition_name,
        RawTimes.of(raw_df).corrected_bounds(lookup),
    )
    return replace_nans_with_nulls(store.read_back(write_result))


def archive_unpack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the archives' data files to the `bodies` table and return a summary of each archive."""
    output_dir = resolve_output_folder(spark, out_dir)
    unpacked_df = _unpack_archives(spark, data_dir, output_dir)
    write_table(archives.bodies(unpacked_df), output_dir, "bodies")

    has_body = array_size("bodies") > 0
    content = aggregate("bodies.content", lit(b""), lambda acc, body: concat(acc, body))
    return unpacked_df.withColumn("content", content).select(
        "archive_id",
        when(isnotnull("error"), "bad_zip")
        .when(has_body, "ok")
        .otherwise("no_body")
        .alias("status"),
        "n_members",
        col("bodies.member_name").alias("body_names"),
        length("content").cast("long").alias("body_bytes"),
        when(has_body, sha2("content", 256)).alias("body_sha256"),
    )


@tidied
def unpack_period(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    products: Sequence[str] | None = None,
    period: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract the data files of the archives in `landing_dir` matching `products` and `period` to the `bodies` table.

    Other archives are not opened. Corrupt ones are recorded in `bad_archives`. Returns metadata for each body.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    registry = Registry.load(spark, data_dir)
    archive_filter = (
        lit(True)
        if period is None
        else Period.parse(period).overlaps("start_time", "end_time")
    )
    if products is not None:
        for product in products:
            registry.require(product)
        archive_filter &= col("product").isin(list(products))
    members_df = materialize(
        read_archive_bodies(
            spark, require_path_exists(spark, landing_dir), registry, archive_filter
        ),
        "members",
    )
    write_table(
        members_df.filter(isnotnull("error")).select("zip_path", "error"),
        output_dir,
        "bad_archives",
    )
    bodies_df = write_table(
        members_df.filter(isnotnull("member_name")).drop("error"), output_dir, "bodies"
    )
    metadata_columns = {
        "body_bytes": length("content").cast("long"),
        "body_sha256": sha2("content", 256),
    }
    return bodies_df.withColumns(metadata_columns).drop("content", "zip_name")


@tidied
def archive_body_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the archives' flash and group files into a common typed schema, regardless of their column layout."""
    output_dir = resolve_output_folder(spark, out_dir)
    return _parse_valid_lines(
        archives.bodies(_unpack_archives(spark, data_dir, output_dir)), output_dir
    )


@tidied
def archive_to_corrected(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct the flashes and groups in the latest version of each archived file and write daily partitions."""
    output_dir = resolve_output_folder(spark, out_dir)
    lines_df = _parse_valid_lines(
        archives.get_latest_bodies(_unpack_archives(spark, data_dir, output_dir)),
        output_dir,
    )
    saved_df = _save_corrected(
        lines_df, data_dir, DAY, f"{output_dir}/corrected", lookup
    )
    return saved_df.select(*_SOURCE_COLUMNS, *_OBSERVATION_COLUMNS)


@tidied
def archive_events_to_corrected(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct the events in the latest version of each archived file and write hourly partitions."""
    output_dir = resolve_output_folder(spark, out_dir)
    lines_df = _parse_valid_lines(
        archives.get_latest_bodies(_unpack_archives(spark, data_dir, output_dir)),
        output_dir,
        EVENT_BODY_SCHEMA,
    )
    events_df = lines_df.withColumn(
        "time_ns", try_add("epoch_time", "time_offset")
    ).drop("epoch_time", "time_offset")
    saved_df = _save_corrected(
        events_df, data_dir, HOUR, f"{output_dir}/corrected_events", lookup
    )
    return saved_df.select(*_SOURCE_COLUMNS, "sector", *_OBSERVATION_COLUMNS)
