"""A persistent ledger of catalogue listings and locally available files, for incremental fetches.

Its tables are append-only and insert only missing rows. Batches are therefore idempotent and can be applied in any
order, and an interrupted batch is completed by reapplying it. All tables are bucketed, so joins shuffle only the
incoming batch, never the stored data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from fulmen.functions import names
from fulmen.functions.names import CYCLE_KEY
from fulmen.operators import catalog
from fulmen.sources.bucketed_table import BucketedTable
from fulmen.sources.registry import Registry
from fulmen.sources.tables import union_by_name
from fulmen.sources.workspace import materialize, read_text, tidy_scope, write_text

_CYCLE_SCHEMA = "prefix string, date_text string, counter string"


class FetchLedger:
    """The ledger stored in `folder`. `n_buckets` is fixed at creation and defaults to the shuffle partition count."""

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        if not read_text(spark, f"{folder}/n_buckets"):
            write_text(
                spark,
                f"{folder}/n_buckets",
                str(n_buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        n_buckets = int(read_text(spark, f"{folder}/n_buckets"))

        def open_table(name: str, keys: Sequence[str], schema: str) -> BucketedTable:
            return BucketedTable(spark, f"{folder}/{name}", schema, keys, n_buckets)

        self._file_names = open_table(
            "file_names",
            ["file_name"],
            "file_name string, prefix string, counter string, dates array<string>",
        )
        self._product_names = open_table(
            "product_names",
            ["product_name"],
            f"product_name string, base_name string, status string, {_CYCLE_SCHEMA}",
        )
        self._inventory = open_table(
            "inventory", CYCLE_KEY, f"{_CYCLE_SCHEMA}, held_at timestamp_ntz"
        )
        time_schema = "start_time timestamp_ntz, published_at timestamp_ntz"
        self._listings = open_table(
            "listings",
            CYCLE_KEY,
            f"{_CYCLE_SCHEMA}, product_name string, product string, {time_schema}",
        )
        self._days = open_table("days", ["as_of_date"], "as_of_date date")

    def add_files(self, files: DataFrame) -> None:
        """Record files (`file_name`, `landed_at`) as locally available. Only new names are parsed."""
        with tidy_scope(files.sparkSession):
            landed_files = materialize(
                files.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")),
                "landed-files",
            )
            parsed_files = _with_parsed_name_fields(
                landed_files,
                self._file_names,
                lambda df: df.withColumns(names.file_cycles("file_name")),
            )
            by_cycle = parsed_files.withColumn("date_text", explode("dates")).groupBy(
                CYCLE_KEY
            )
            self._inventory.insert_missing(
                by_cycle.agg(F.min("landed_at").alias("held_at"))
            )
            self._add_days(files, "landed_at")

    def add_listings(self, listings: DataFrame, registry: Registry) -> DataFrame:
        """Record catalogue rows and return them as `catalog.parse_registered_products` does, parsing only new names."""
        with tidy_scope(listings.sparkSession) as retain:
            registered_listings = materialize(
                catalog.filter_registered_collections(listings, registry), "listings"
            )
            products = retain(
                _with_parsed_name_fields(
                    registered_listings, self._product_names, catalog.with_name_fields
                ),
                "products",
            )
            self._listings.insert_missing(catalog.filter_valid_names(products))
            self._add_days(listings, "published_at")
            return products

    def with_held_at(self, products: DataFrame) -> DataFrame:
        """Return products with valid names, adding `held_at`: when the first matching file landed, or null if none."""
        return self._inventory.alike(catalog.filter_valid_names(products)).join(
            self._held_cycles(), CYCLE_KEY, "left"
        )

    def rejected_names(self) -> DataFrame:
        """Return all names ever listed that cannot be compared with local files, with the rejection reason."""
        return catalog.rejected_names(self._product_names.read())

    def backlog(self, products: Sequence[str]) -> DataFrame:
        """Return each product's end-of-day backlog for every day on which anything was published or landed.

        `n_cleared` counts names listed on earlier days that became local on this day, and `next_product` is the
        missing name with the earliest start time. Names are first aggregated by listing date and local availability
        date, so later steps scale with the number of dates rather than the number of names.
        """
        listed_on = col("published_at").cast("date")
        present_on = when(
            isnotnull("held_at"), greatest(listed_on, col("held_at").cast("date"))
        )
        sort_key = struct(
            isnull("start_time").alias("is_undated"), "start_time", "product_name"
        )
        joined_listings = self._listings.read().join(
            self._held_cycles(), CYCLE_KEY, "left"
        )
        wait_periods = joined_listings.groupBy(
            "product", listed_on.alias("listed_on"), present_on.alias("present_on")
        )
        wait_periods = materialize(
            wait_periods.agg(count("*").alias("n"), F.min(sort_key).alias("turn")),
            "waits",
        )

        late_arrivals = wait_periods.filter("listed_on < present_on")
        exploded_products = explode(lit(list(products)).cast("array<string>")).alias(
            "product"
        )
        changes = [
            self._days.read().select(
                "as_of_date", exploded_products, lit(True).alias("is_day")
            ),
            wait_periods.selectExpr(
                "listed_on AS as_of_date", "product", "n AS listed"
            ),
            wait_periods.filter("present_on IS NULL").selectExpr(
                "listed_on AS as_of_date", "product", "turn AS lasting"
            ),
            wait_periods.filter("present_on IS NOT NULL").selectExpr(
                "present_on AS as_of_date", "product", "n AS present"
            ),
            late_arrivals.selectExpr(
                "present_on AS as_of_date", "product", "n AS cleared"
            ),
            late_arrivals.selectExpr(
                "explode(sequence(listed_on, present_on - 1)) AS as_of_date",
                "product",
                "turn AS passing",
            ),
        ]
        daily_changes = (
            union_by_name(changes)
            .groupBy("as_of_date", "product")
            .agg(
                *[
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("listed", "present", "cleared")
                ],
                *[F.min(name).alias(name) for name in ("is_day", "lasting", "passing")],
            )
        )
        running_window = Window.partitionBy("product").orderBy("as_of_date")
        n_listed, n_present = (
            F.sum(name).over(running_window) for name in ("listed", "present")
        )
        backlog_cols = {
            "n_listed": n_listed,
            "n_present": n_present,
            "n_missing": n_listed - n_present,
            "n_cleared": col("cleared"),
            "next_product": least(
                F.min("lasting").over(running_window), "passing"
            ).product_name,
        }
        return (
            daily_changes.withColumns(backlog_cols)
            .filter("is_day")
            .select("as_of_date", "product", *backlog_cols)
        )

    def compact(self, most_files: int = 1) -> list[str]:
        """Compact the small files that batches leave in each bucket, and return the obsolete folders.

        Tables with at most `most_files` files per bucket are skipped. Must not run concurrently with a batch.
        """
        tables = (
            self._file_names,
            self._product_names,
            self._inventory,
            self._listings,
            self._days,
        )
        return [
            obsolete_folder
            for table in tables
            if (obsolete_folder := table.compact(most_files))
        ]

    def _held_cycles(self) -> DataFrame:
        return (
            self._inventory.read()
            .groupBy(CYCLE_KEY)
            .agg(F.min("held_at").alias("held_at"))
            .hint("merge")
        )

    def _add_days(self, df: DataFrame, time_col: str) -> None:
        self._days.insert_missing(
            df.select(col(time_col).cast("date").alias("as_of_date"))
            .dropna()
            .distinct()
        )


def _with_parsed_name_fields(
    df: DataFrame, name_cache: BucketedTable, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse and append the names missing from `name_cache`, then join the cached name fields to `df`."""
    name_cache.append(
        parse(name_cache.join(df.select(*name_cache.keys), "left_anti").distinct())
    )
    return name_cache.join(df, "inner")
