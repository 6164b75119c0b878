"""Jobs that reconcile the remote catalogue with the local files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fulmen.operators import catalog
from fulmen.operators.intervals import find_coverage_gaps
from fulmen.sources.registry import Registry
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import materialize, resolve_output_folder, tidied


def _load_products_and_held_cycles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    listings_df = read_table(spark, data_dir, "remote_products").select(
        "product_name", "collection_code", "start_time"
    )
    products_df = materialize(
        catalog.parse_registered_products(listings_df, Registry.load(spark, data_dir)),
        "products",
    )
    return products_df, catalog.held_cycles(
        catalog.index_local_files(read_table(spark, data_dir, "local_files")),
        products_df,
    )


def product_name_fields(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse catalogue names into prefix, date and counter, or an error reason. If `strict`, malformed names raise."""
    names_df = (
        read_table(spark, data_dir, "remote_products").select("product_name").distinct()
    )
    parsed_df = catalog.with_name_fields(names_df, strict)
    return materialize(parsed_df, "name-fields") if strict else parsed_df


@tidied
def catalog_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write products with no local file to `work_list`, oldest first, and malformed names to `rejected_names`."""
    output_dir = resolve_output_folder(spark, out_dir)
    products_df, local_cycles_df = _load_products_and_held_cycles(spark, data_dir)
    write_table(catalog.rejected_names(products_df), output_dir, "rejected_names")
    return write_table(
        catalog.work_list(products_df, local_cycles_df), output_dir, "work_list"
    )


def catalog_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a download would skip, with the count and size of their matching local files."""
    present_df = catalog.find_present_products(
        *_load_products_and_held_cycles(spark, data_dir)
    )
    return present_df.select("product_name", "n_files", "local_kb")


def skip_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped products whose matching local files are from a different day or an older version."""
    return catalog.audit_skipped_products(
        *_load_products_and_held_cycles(spark, data_dir)
    )


def local_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the time coverage of local data files, per folder and product."""
    files_df = read_table(spark, data_dir, "local_files")
    valid_files_df = files_df.filter(
        col("file_name").endswith(".nc") & (col("start_time") < col("end_time"))
    )
    product_files_df = catalog.match_files_to_products(
        valid_files_df, Registry.load(spark, data_dir)
    )
    gaps_df = find_coverage_gaps(
        product_files_df, ["folder", "product"], ("start_time", "end_time")
    )
    return gaps_df.withColumn(
        "gap_seconds", (col("gap_end") - col("gap_start")).cast("long")
    )
