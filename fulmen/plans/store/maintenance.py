"""Jobs that reprocess, sort, compact and export the store of corrected flashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_distinct, lit, when

from fulmen.functions.numbers import floor_div, replace_nans_with_nulls
from fulmen.functions.periods import DAY, saved_name
from fulmen.functions.times import DAY_NS, time_summary_aggs, utc_date
from fulmen.operators.batches import arrival_batch_filters
from fulmen.operators.correction import correct_by_unit
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.ordering import with_row_number_from_sort_key, write_sorted
from fulmen.plans.correction.products import (
    CheckedSave,
    Selection,
    load_corrected,
    build_shift_lookup,
)
from fulmen.sources.netcdf import (
    decode_files,
    decode_lookup_files,
    get_latest_export_path,
    read_netcdf,
    write_netcdf,
)
from fulmen.sources.registry import FLASHES, name_pattern
from fulmen.sources.schemas import TABLE_SCHEMAS
from fulmen.sources.store import DataSetStore
from fulmen.sources.tables import read_saved_flashes
from fulmen.sources.workspace import (
    materialize,
    resolve_output_folder,
    read_text,
    tidied,
    write_text,
)


def get_or_create_flash_store(
    spark: SparkSession, data_dir: str, folder: str
) -> DataSetStore:
    """Return the flash store at `<folder>/store`, seeding it from the `saved_flashes` table if it is new."""
    store = DataSetStore(spark, f"{folder}/store", "saved_file")
    if not read_text(spark, f"{store.path}.filled_from"):
        store.save(read_saved_flashes(spark, data_dir))
        write_text(spark, f"{store.path}.filled_from", str(data_dir))
    return store


def reprocess_daily_batches(
    spark: SparkSession, data_dir: str, num_batches: int, lookup: ShiftLookup | None
) -> list[DataFrame]:
    """Correct the raw flashes and return up to `num_batches` batches of whole days, in the flash store's schema."""
    corrected_df = load_corrected(spark, data_dir, Selection(FLASHES), lookup=lookup)
    with_file_names = corrected_df.withColumn(
        "saved_file", daily_file_name(spark, data_dir)
    )
    flashes = materialize(
        with_file_names.select(
            *TABLE_SCHEMAS["saved_flashes"], floor_div("time_ns", DAY_NS).alias("day")
        ),
        "flashes",
    )
    return [
        flashes.filter(batch_filter).drop("day")
        for batch_filter in arrival_batch_filters(flashes, "day", num_batches)
    ]


def saved_period_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Reprocess the raw flashes into `<out_dir>/store`, overwriting only the daily datasets they cover.

    A new store is first seeded from the `saved_flashes` table. The `origin` column gives each dataset's status
    relative to that table: 'kept', 'replaced' or 'added'.
    """
    existing_df = read_saved_flashes(spark, data_dir)
    store = get_or_create_flash_store(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    daily_save = CheckedSave.of(
        spark, data_dir, Selection(FLASHES), DAY, store.path, lookup
    )
    flashes = daily_save.corrected.select(existing_df.drop("saved_file").columns)
    save_result = store.save(
        flashes, daily_file_name(spark, data_dir), daily_save.time_bounds
    )

    existing_files = existing_df.select(
        "saved_file", lit(True).alias("known")
    ).distinct()
    origin = (
        when(~col("saved_file").isin(save_result.names), "kept")
        .when(col("known"), "replaced")
        .otherwise("added")
    )
    file_stats = (
        store.read(save_result.schema)
        .fillna("", "saved_file")
        .groupBy("saved_file")
        .agg(*time_summary_aggs())
    )
    return file_stats.join(existing_files, "saved_file", "left").select(
        "saved_file", origin.alias("origin"), *file_stats.columns[1:]
    )


def saved_time_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all saved files into the time-sorted `combined` table and assign row numbers starting at 1."""
    sort_cols = ["time_ns", "saved_file", "flash_id"]
    combined_df = write_sorted(
        read_saved_flashes(spark, data_dir),
        sort_cols,
        resolve_output_folder(spark, out_dir),
        "combined",
    )
    return with_row_number_from_sort_key(combined_df, "seq_no").select(
        "seq_no", *sort_cols
    )


def saved_store_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact overlapping day, hour and minute files into one deduplicated dataset per day."""
    flashes = read_saved_flashes(spark, data_dir)
    store = DataSetStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/compacted", "obs_date"
    )
    compacted_df = store.read_back(
        store.save(flashes.drop("saved_file").distinct(), utc_date("time_ns"))
    )

    input_counts = flashes.groupBy(utc_date("time_ns").alias("obs_date")).agg(
        count_distinct("saved_file").alias("n_source_files"),
        count("*").alias("n_rows_in"),
    )
    output_counts = compacted_df.groupBy("obs_date").agg(
        count("*").alias("n_rows_out"), count_distinct("flash_id").alias("n_flashes")
    )
    return input_counts.join(output_counts, "obs_date")


@tidied
def netcdf_read_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product_files: DataFrame | None = None,
    lookup_files: DataFrame | None = None,
) -> DataFrame:
    """Export each saved period to `<out_dir>/netcdf` for other tools, and return the rows read back from the export.

    Native flash files passed as `product_files` (file_name, content) are also corrected and exported by day. The
    correction uses the monthly `lookup_files` if provided, and falls back to the `lut_native` table.
    """
    folder = resolve_output_folder(spark, out_dir)
    flashes = read_saved_flashes(spark, data_dir)
    schema_ddl = flashes.drop("saved_file").schema.toDDL()
    if product_files is not None:
        if lookup_files is None:
            lookup = build_shift_lookup(spark, data_dir)
        else:
            lookup = ShiftLookup.prepare(
                materialize(decode_lookup_files(lookup_files), "native-lookup")
            )
        corrected_df = correct_by_unit(
            decode_files(product_files, schema_ddl), lookup, DAY
        )
        with_file_names = corrected_df.withColumn(
            "saved_file", daily_file_name(spark, data_dir)
        ).select(flashes.columns)
        flashes = flashes.union(materialize(with_file_names, "corrected-flashes"))
    exported_files = write_netcdf(flashes, folder, "saved_file")
    round_trip_df = read_netcdf(
        spark, get_latest_export_path(spark, folder), schema_ddl
    )
    return replace_nans_with_nulls(
        round_trip_df.join(exported_files, "file_name", "left").select(flashes.columns)
    )


def daily_file_name(spark: SparkSession, data_dir: str) -> Column:
    """Return an expression for the name of the daily saved file that a corrected flash belongs to."""
    return concat(
        saved_name(lit(name_pattern(spark, data_dir, FLASHES)), DAY.label("time_ns")),
        lit(".nc"),
    )
