"""From the remote catalogue to the map: fetched files become raw observations that every job can read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, contains, lit, when, xxhash64

from fulmen.functions import names
from fulmen.functions.numbers import floor_div
from fulmen.functions.periods import DAY, HOUR
from fulmen.functions.times import (
    SECOND_NS,
    merge_time_summary_aggs,
    time_summary_aggs,
    utc_timestamp,
)
from fulmen.operators.events import (
    UNKNOWN_SECTOR_LISTS,
    SPAN_DATE_COLUMNS,
    pack_event_chunks,
    assemble_events,
    with_time_span,
)
from fulmen.operators.lookup import ShiftLookup
from fulmen.plans.correction.products import CheckedSave, Selection, build_shift_lookup
from fulmen.plans.ingest.fetch import Products, incremental_fetch
from fulmen.plans.ingest.native import to_raw_schema
from fulmen.plans.maps.accumulation import data_set_maps
from fulmen.sources.bodies import (
    EVENT_BODY_SCHEMA,
    FLASH_AND_GROUP_BODY_SCHEMA,
    filter_valid_lines,
    malformed_lines,
    parse_bodies,
)
from fulmen.sources.file_index import IndexedTable
from fulmen.sources.registry import (
    EVENTS,
    FLASHES,
    GROUPS,
    OBSERVATION_TABLES,
    RAW_TABLES,
    Registry,
)
from fulmen.sources.schemas import FETCH_RUN, TABLE_SCHEMAS, to_ddl
from fulmen.sources.store import read_or_empty, overwrite_partitions, write_table
from fulmen.sources.tables import (
    Overlay,
    find_column_containing,
    read_table,
    table_path,
    union_by_name,
)
from fulmen.sources.workspace import (
    glob_paths,
    materialize,
    resolve_output_folder,
    read_text,
    tidied,
    write_text,
)

SAVE_UNIT_BY_PRODUCT = {FLASHES: DAY, GROUPS: HOUR, EVENTS: HOUR}


def overlay_fetched_data(spark: SparkSession, data_dir: str, raw_dir: str) -> Overlay:
    """The data folder together with the files and observations that `fetch_and_load` has put in `raw_dir`."""
    paths = {table: table_path(raw_dir, table) for table in RAW_TABLES.values()}
    populated_paths = {
        table: path
        for table, path in paths.items()
        if glob_paths(spark, f"{path}/{FETCH_RUN}=*")
    }
    return Overlay(
        data_dir,
        replaced={"local_files": f"{raw_dir}/inventory"},
        added=populated_paths,
    )


@tidied
def fetch_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: Products = None,
    period: str | None = None,
) -> DataFrame:
    """Fetch the missing products, add their observations to the raw tables in `out_dir`, and describe each file.

    Bad archives and malformed lines are set apart. The result covers all files ever fetched into that folder.
    """
    folder = resolve_output_folder(spark, out_dir)
    incremental_fetch(spark, data_dir, folder, product, period)
    registry = Registry.load(spark, data_dir)
    _load_new_files(spark, registry, folder)

    stored_names = spark.read.schema("member_name string").parquet(f"{folder}/files")
    inventory = read_table(
        spark, overlay_fetched_data(spark, data_dir, folder), "local_files"
    )
    files = inventory.join(
        stored_names.select(names.file_id("member_name").alias("file_id")),
        "file_id",
        "left_semi",
    )

    schemas = {
        table_path(folder, name): to_ddl(TABLE_SCHEMAS[name] | UNKNOWN_SECTOR_LISTS)
        for name in RAW_TABLES.values()
    }
    *raw_dfs, chunks = (
        read_or_empty(spark, [path], schema) for path, schema in schemas.items()
    )
    renamed_dfs = [
        df.withColumnRenamed(find_column_containing(df.columns, "time"), "time_ns")
        for df in raw_dfs
    ]
    observations = union_by_name(
        df.select("file_id", "time_ns")
        for df in [*renamed_dfs, assemble_events(chunks, values=[])]
    )
    # File start and end times are whole seconds, so pre-aggregating by second is exact.
    by_second = observations.groupBy("file_id", floor_div("time_ns", SECOND_NS)).agg(
        *time_summary_aggs()
    )
    obs_time = utc_timestamp("first_time_ns")
    in_range_count = when(
        (obs_time >= col("start_time")) & (obs_time < col("end_time")), col("n_obs")
    )
    n_obs, first_time, last_time = merge_time_summary_aggs()
    return (
        files.join(by_second, "file_id", "left")
        .groupBy(
            "file_name",
            "file_id",
            _product_from_file_name("file_name", registry).alias("product"),
            "start_time",
            "end_time",
        )
        .agg(n_obs, F.sum(in_range_count).alias("n_inside"), first_time, last_time)
        .fillna(0, ["n_obs", "n_inside"])
    )


@tidied
def fetch_to_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    products: Sequence[str] | None = None,
    period: str | None = None,
    strict: bool = False,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Fetch and load, correct and save held and new observations together, and map each saved data set.

    Fetched data go to `raw_dir`, by default `<out_dir>/raw`. Nothing is saved unless every product passes its
    checks: a `period` must have input and, if `strict`, the look-up table must have every month that is needed.
    """
    folder = resolve_output_folder(spark, out_dir)
    raw_dir = raw_dir or f"{folder}/raw"
    selections = [
        Selection(product, period, strict=strict)
        for product in dict.fromkeys(products or SAVE_UNIT_BY_PRODUCT)
    ]
    incremental_fetch(spark, data_dir, raw_dir, products or None, period)
    _load_new_files(spark, Registry.load(spark, data_dir), raw_dir)

    overlay = overlay_fetched_data(spark, data_dir, raw_dir)
    lookup = (
        lookup or build_shift_lookup(spark, data_dir, selections[0].span).materialized()
    )
    saves = [
        CheckedSave.of(
            spark,
            overlay,
            selection,
            SAVE_UNIT_BY_PRODUCT[selection.product],
            folder,
            lookup,
        )
        for selection in selections
    ]
    return data_set_maps(
        spark,
        [save.store.path_of(name) for save in saves for name in save.write().names],
    )


def _product_from_file_name(file_name_col: str, registry: Registry) -> Column:
    patterns = {
        product: lit(registry.name_patterns.get(product)) for product in RAW_TABLES
    }
    return coalesce(
        *[
            when(contains(file_name_col, pattern), product)
            for product, pattern in patterns.items()
        ]
    )


def _load_new_files(spark: SparkSession, registry: Registry, folder: str) -> None:
    """Load the files of all fetch runs after the `files.loaded_until` high-water mark.

    Observations are partitioned by fetch run, so retrying after a crash only overwrites the same partitions.
    """
    run_ids = [
        path.rpartition("=")[2]
        for path in glob_paths(spark, f"{folder}/files/{FETCH_RUN}=*")
    ]
    loaded_until = read_text(spark, f"{folder}/files.loaded_until")
    if max(run_ids, default="") <= loaded_until:
        return
    bodies = spark.read.parquet(f"{folder}/files").filter(col(FETCH_RUN) > loaded_until)
    is_event_file = _product_from_file_name("member_name", registry) == EVENTS
    passthrough_cols = ["landed_at", FETCH_RUN]
    lines = materialize(
        parse_bodies(bodies, FLASH_AND_GROUP_BODY_SCHEMA, passthrough_cols),
        "body-lines",
    )
    events = materialize(
        parse_bodies(bodies.filter(is_event_file), EVENT_BODY_SCHEMA, passthrough_cols),
        "event-lines",
    )
    write_table(
        malformed_lines(lines).union(malformed_lines(events)), folder, "malformed_lines"
    )

    renames = {"member_name": "file_name", "landed_at": "received_at"}
    lines, events = (
        filter_valid_lines(df).withColumnsRenamed(renames) for df in (lines, events)
    )
    for product, table in OBSERVATION_TABLES.items():
        # These files have no row ids, so derive a surrogate key from the file name and line number.
        time_col = find_column_containing(TABLE_SCHEMAS[table], "time")
        derived_cols = {
            next(iter(TABLE_SCHEMAS[table])): xxhash64("file_name", "line_no"),
            time_col: col("time_ns"),
        }
        df = to_raw_schema(
            lines.filter(col("product") == product).withColumns(derived_cols),
            table,
            FETCH_RUN,
        )
        overwrite_partitions(df, table_path(folder, table), FETCH_RUN)
        IndexedTable(spark, table_path(folder, table), col(time_col)).update()
    chunks = pack_event_chunks(events, ["file_name", FETCH_RUN], "line_no")
    chunks = to_raw_schema(chunks, RAW_TABLES[EVENTS], *UNKNOWN_SECTOR_LISTS, FETCH_RUN)
    overwrite_partitions(
        with_time_span(chunks),
        table_path(folder, RAW_TABLES[EVENTS]),
        FETCH_RUN,
        *SPAN_DATE_COLUMNS,
    )
    write_text(spark, f"{folder}/files.loaded_until", max(run_ids))
