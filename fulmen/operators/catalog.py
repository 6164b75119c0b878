"""Reconcile the remote catalogue with local files.

Files are aggregated by cycle key before joining, and each key has one listing per product version, so no join needs
salting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    format_string,
    raise_error,
    when,
)

from fulmen.functions import names
from fulmen.functions.names import CYCLE_KEY
from fulmen.operators.ordering import with_row_number
from fulmen.sources.registry import Registry


def with_name_fields(products: DataFrame, strict: bool = False) -> DataFrame:
    """Add `base_name`, its `status` and, when the status is 'ok', the cycle key. `strict` raises on malformed names."""
    status = names.name_status("base_name")
    if strict:
        error_message = format_string(
            "Malformed product name (%s): %s", status, "product_name"
        )
        status = when(status == "ok", status).otherwise(raise_error(error_message))
    cycle_cols = {
        name: when(col("status") == "ok", value)
        for name, value in names.parse_cycle_key("base_name").items()
    }
    return (
        products.withColumn("base_name", names.base_name("product_name"))
        .withColumn("status", status)
        .withColumns(cycle_cols)
    )


def filter_registered_collections(listings: DataFrame, registry: Registry) -> DataFrame:
    """Return distinct listings from registered collections, with a `product` column."""
    return (
        listings.withColumn("product", registry.product_of("collection_code"))
        .dropna(subset="product")
        .distinct()
    )


def parse_registered_products(listings: DataFrame, registry: Registry) -> DataFrame:
    """Return distinct listings from registered collections, with `product` and the parsed name fields."""
    return with_name_fields(filter_registered_collections(listings, registry))


def filter_valid_names(products: DataFrame) -> DataFrame:
    return products.filter(col("status") == "ok").drop("status")


def rejected_names(products: DataFrame) -> DataFrame:
    return products.filter(col("status") != "ok").select(
        "product_name", col("status").alias("reason")
    )


def index_local_files(files: DataFrame) -> DataFrame:
    """Return each local file's size and the fields parsed from its name."""
    date_cols = {
        "data_date": names.data_date("file_name"),
        "created": names.extract_creation_timestamp("file_name"),
    }
    return (
        files.select("file_name", "size_kb")
        .withColumns(date_cols | names.file_cycles("file_name"))
        .drop("file_name")
    )


def held_cycles(files: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the output of `index_local_files` by cycle key, restricted to the dates in `products`.

    A file may match on its creation or end timestamp even if its data is from another day. `n_true` counts
    the files whose data does start on that date, and `newest_true` is their latest creation timestamp.
    """
    return _aggregate_by_cycle(
        _explode_dates(files).join(
            products.select("date_text").distinct(), "date_text", "left_semi"
        )
    )


def all_local_cycles(files: DataFrame) -> DataFrame:
    """Aggregate like `held_cycles` but over all dates, for when the products are not yet known."""
    return _aggregate_by_cycle(_explode_dates(files))


def _explode_dates(files: DataFrame) -> DataFrame:
    return files.withColumn("date_text", explode_outer("dates"))


def _aggregate_by_cycle(files: DataFrame) -> DataFrame:
    matches_data_date = col("data_date") == col("date_text")
    return files.groupBy(CYCLE_KEY).agg(
        count("*").alias("n_files"),
        F.sum("size_kb").alias("local_kb"),
        count_if(matches_data_date).alias("n_true"),
        F.max(when(matches_data_date, col("created").cast("long"))).alias(
            "newest_true"
        ),
    )


def find_missing_products(products: DataFrame, local_cycles: DataFrame) -> DataFrame:
    """Return products with valid names that have no matching local file."""
    return filter_valid_names(products).join(local_cycles, CYCLE_KEY, "left_anti")


def find_present_products(products: DataFrame, local_cycles: DataFrame) -> DataFrame:
    """Return products with valid names that have matching local files, along with those files' aggregates."""
    return filter_valid_names(products).join(local_cycles, CYCLE_KEY)


def work_list(products: DataFrame, local_cycles: DataFrame) -> DataFrame:
    """Return the missing products, numbered oldest first within each `product`."""
    missing = find_missing_products(products, local_cycles).select(
        "product_name", "product", "start_time"
    )
    return with_row_number(
        missing, "fetch_no", [asc_nulls_last("start_time"), "product_name"], ["product"]
    ).select(*missing.columns, "fetch_no")


def audit_skipped_products(products: DataFrame, local_cycles: DataFrame) -> DataFrame:
    """Classify each skipped product's local copy as current ('sound'), an older version, or another day's data."""
    verdict = (
        when(col("n_true") == 0, "wrong_day")
        .when(
            names.extract_creation_timestamp("base_name").cast("long")
            > col("newest_true"),
            "outdated",
        )
        .otherwise("sound")
    )
    return find_present_products(products, local_cycles).select(
        "product_name", "n_true", verdict.alias("verdict")
    )


def match_files_to_products(files: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per local file and each `product` whose name pattern appears in the file name."""
    return files.withColumn(
        "product", explode(registry.products_named_in("file_name"))
    ).dropna(subset="product")
