"""Incremental ingestion: download missing products, then extract and register their files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from fulmen.functions import names
from fulmen.functions.names import CYCLE_KEY
from fulmen.functions.periods import Period
from fulmen.operators import catalog
from fulmen.operators.ledger import FetchLedger
from fulmen.operators.ordering import last_per_key
from fulmen.sources import archives, remote
from fulmen.sources.archives import LANDING_ORDER
from fulmen.sources.registry import Registry
from fulmen.sources.schemas import FETCH_RUN, TABLE_SCHEMAS, to_ddl
from fulmen.sources.store import (
    append_rows,
    create_empty_df,
    read_with_schema_of,
    read_or_empty,
    write_table,
)
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import (
    require_path_exists,
    materialize,
    resolve_output_folder,
    generate_run_id,
    tidied,
)

log = logging.getLogger(__name__)

type Products = str | Sequence[str] | None


def _open_ledger(spark: SparkSession, ledger_dir: str | None) -> FetchLedger | None:
    """Open the ledger, if given. It must already exist, so that a mistyped path cannot trigger a full refetch."""
    return (
        FetchLedger(spark, require_path_exists(spark, ledger_dir))
        if ledger_dir
        else None
    )


def _load_catalog_products(
    spark: SparkSession,
    data_dir: str,
    product: Products,
    period: str | None,
    ledger: FetchLedger | None,
) -> DataFrame:
    """Load the registered catalogue products, optionally filtered by product and by overlap with `period`."""
    registry = Registry.load(spark, data_dir)
    listings = read_table(spark, data_dir, "remote_products").drop("size_kb")
    if product is not None:
        requested = [product] if isinstance(product, str) else product
        for name in requested:
            registry.require(name)
        listings = listings.filter(
            col("collection_code").isin(
                [registry.collections[name] for name in requested]
            )
        )
    if period is not None:
        listings = listings.filter(
            Period.parse(period).overlaps("start_time", "end_time")
        )
    if ledger:
        return ledger.add_listings(listings, registry)
    return materialize(
        catalog.parse_registered_products(listings.drop("published_at"), registry),
        "products",
    )


def _inventory(
    spark: SparkSession, data_dir: str, folder: str, ledger: FetchLedger | None
) -> tuple[DataFrame, DataFrame]:
    """Return the inventory written by earlier runs and the local files missing from it (none if a ledger is used)."""
    local_files = (
        create_empty_df(spark, to_ddl(TABLE_SCHEMAS["local_files"]))
        if ledger
        else read_table(spark, data_dir, "local_files")
    )
    inventory = read_or_empty(spark, [f"{folder}/inventory"], local_files.schema)
    return inventory, local_files.join(
        inventory, ["file_id", "file_name"], "left_anti"
    ).select(local_files.columns)


def _with_held_flag(
    products: DataFrame, inventory: DataFrame, ledger: FetchLedger | None
) -> DataFrame:
    """Return the products with valid names, flagged `held` if the ledger (or else the inventory) lists them as local."""
    if ledger:
        return ledger.with_held_at(products).withColumn("held", isnotnull("held_at"))
    local_cycles = catalog.held_cycles(catalog.index_local_files(inventory), products)
    return (
        catalog.filter_valid_names(products)
        .join(local_cycles, CYCLE_KEY, "left")
        .withColumn("held", isnotnull("n_files"))
    )


def _log_outcomes(report: DataFrame) -> DataFrame:
    log.info(
        "Products by outcome: %s", dict(report.groupBy("status").count().collect())
    )
    return report


@tidied
def remote_product_transfer(
    spark: SparkSession,
    data_dir: str,
    service: remote.RemoteService,
    out_dir: str | None = None,
    product: Products = None,
    period: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Download missing products to `<out_dir>/landing` and return the status of each transfer."""
    folder = resolve_output_folder(spark, out_dir)
    ledger = _open_ledger(spark, ledger_dir)
    products = _load_catalog_products(spark, data_dir, product, period, ledger)
    inventory = DataFrame.union(*_inventory(spark, data_dir, folder, ledger))
    missing = _with_held_flag(products, inventory, ledger).filter("NOT held")
    return _log_outcomes(
        write_table(
            remote.download_products(missing, service, f"{folder}/landing"),
            folder,
            "transfers",
        )
    )


@tidied
def incremental_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: Products = None,
    period: str | None = None,
    landed: DataFrame | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Store the data files of catalogue products that are not yet local, and return each product's status.

    Archives are read from `landed` (default: the `zip_archives` table), and only the required ones are extracted.
    Their body files are appended to `<out_dir>/files` and registered in `<out_dir>/inventory`, a copy of the local
    file list, so later runs skip them.

    If `ledger_dir` is given, its ledger (see `fetch_backlog_ledger`) replaces the local file list. In that case only
    new names are parsed, existing file records are not shuffled, and the fetched files are added to the ledger.
    """
    folder = resolve_output_folder(spark, out_dir)
    ledger = _open_ledger(spark, ledger_dir)
    landed = read_table(spark, data_dir, "zip_archives") if landed is None else landed
    products = _load_catalog_products(spark, data_dir, product, period, ledger)
    rejected = write_table(catalog.rejected_names(products), folder, "rejected_names")

    inventory, unlisted_files = _inventory(spark, data_dir, folder, ledger)
    fetch_plan = materialize(
        _plan_fetch(
            _with_held_flag(products, inventory.union(unlisted_files), ledger), landed
        ),
        "fetch-plan",
    )
    unpacked = materialize(
        archives.unpack(archives.bloom_filter_archives(landed, fetch_plan)), "unpacked"
    )
    archive_metadata = archives.drop_body_contents(unpacked).join(
        fetch_plan, "archive_id", "left_semi"
    )
    write_table(archives.bad_archives(archive_metadata), folder, "bad_archives")

    # Write the contents before the inventory, so an interrupted run never registers a missing file.
    stored_bodies = _append_new_bodies(
        unpacked, archives.get_latest_copies(archive_metadata), f"{folder}/files"
    )
    append_rows(
        unlisted_files.unionByName(
            _build_inventory_entries(stored_bodies, inventory, f"{folder}/files")
        ),
        f"{folder}/inventory",
    )
    if ledger:
        ledger.add_files(
            archives.get_latest_copies(archive_metadata).withColumnRenamed(
                "member_name", "file_name"
            )
        )

    report = _summarize_outcomes(fetch_plan, archive_metadata).union(
        rejected.select("product_name", lit("rejected"), lit(0))
    )
    return _log_outcomes(write_table(report, folder, "fetch_report"))


def _plan_fetch(products: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each product's `held` flag and, for missing products, the `archive_id` of the latest archive."""
    landed_archives = landed.select(
        names.safe_archive_name(names.base_name("zip_path")).alias("zip_name"),
        *LANDING_ORDER,
    )
    return (
        products.withColumn(
            "zip_name", names.safe_archive_name(concat("base_name", lit(".zip")))
        )
        .join(
            last_per_key(landed_archives, ["zip_name"], LANDING_ORDER),
            "zip_name",
            "left",
        )
        .select(
            "product_name",
            "held",
            when(~col("held"), col("archive_id")).alias("archive_id"),
        )
    )


def _append_new_bodies(unpacked: DataFrame, copies: DataFrame, path: str) -> DataFrame:
    """Append the `copies` whose `member_name` is not yet in the table at `path`, and return the full table."""
    metadata_cols = {
        "size_kb": ceil(length("content") / 1024),
        FETCH_RUN: lit(generate_run_id()),
    }
    template_df = archives.bodies(unpacked).withColumns(metadata_cols)
    new_copies = copies.join(
        read_or_empty(unpacked.sparkSession, [path], template_df.schema),
        "member_name",
        "left_anti",
    )
    append_rows(
        archives.select_bodies(unpacked, new_copies).withColumns(metadata_cols),
        path,
        FETCH_RUN,
    )
    return read_with_schema_of(template_df, path)


def _build_inventory_entries(
    bodies: DataFrame, inventory: DataFrame, folder: str
) -> DataFrame:
    """Build inventory rows for the body files that are not yet in `inventory`."""
    entries = bodies.select(
        col("member_name").alias("file_name"), "size_kb", "landed_at"
    ).withColumns(
        {
            "file_id": names.file_id("file_name"),
            "folder": lit(folder),
            **names.parse_time_coverage("file_name"),
        }
    )
    return entries.join(inventory, ["file_id", "file_name"], "left_anti")


def _summarize_outcomes(
    fetch_plan: DataFrame, archive_metadata: DataFrame
) -> DataFrame:
    file_counts = fetch_plan.join(
        archive_metadata.select("archive_id", array_size("names").alias("n")),
        "archive_id",
    )
    not_fetched = fetch_plan.filter(isnull("archive_id"))
    return file_counts.select(
        "product_name",
        when(isnull("n"), "bad_zip").otherwise("fetched").alias("status"),
        coalesce("n", lit(0)).alias("n_files"),
    ).union(
        not_fetched.select(
            "product_name",
            when(col("held"), "skipped").otherwise("unavailable"),
            lit(0),
        )
    )
