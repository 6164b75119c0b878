"""The command line: fetch a period, correct it, look at the result, or run any job by name."""

import argparse
import inspect
import logging
import os
import sys
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from fulmen.functions.geo import MAP_BBOX, Box
from fulmen.functions.periods import DAY, SAVABLE_UNITS
from fulmen.functions.times import time_summary_aggs, utc_timestamp
from fulmen.jobs import discover_jobs
from fulmen.operators import raster
from fulmen.operators.gridding import Grid
from fulmen.operators.ledger import FetchLedger
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.revisions import summarize_last_save_changes
from fulmen.operators.stored_map import StoredMap
from fulmen.plans.correction.products import Selection, load_corrected, save_corrected
from fulmen.plans.ingest.archives import unpack_period
from fulmen.plans.ingest.fetch import incremental_fetch, remote_product_transfer
from fulmen.plans.ingest.native import LOADABLE_TABLES, fetched_files, load_netcdf_files
from fulmen.plans.ingest.workflow import overlay_fetched_data
from fulmen.plans.maps.pictures import save_picture
from fulmen.plans.store.raw_files import (
    INDEXED_TABLES,
    open_indexed_table,
    overlay_file_index,
)
from fulmen.session import build_session
from fulmen.sources.archives import read_archive_folder
from fulmen.sources.netcdf import (
    get_latest_export_path,
    list_files,
    read_netcdf,
    write_netcdf,
)
from fulmen.sources.place_copy import PlaceCopy, load_box
from fulmen.sources.registry import NAME_PATTERNS
from fulmen.sources.remote import RemoteService
from fulmen.sources.schemas import SECTORS
from fulmen.sources.store import (
    DataSetStore,
    SaveConflictError,
    load_data_sets,
    write_table,
)
from fulmen.sources.workspace import require_path_exists, materialize, tidy_scope

# The environment variables that hold the remote service's key and secret.
CREDENTIALS = {"key": "FULMEN_SERVICE_KEY", "secret": "FULMEN_SERVICE_SECRET"}

_PERIOD_HELP = "UTC day, hour, minute or second as YYYYMMDD[HH[MM[SS]]], or START..END; default: everything"
_BBOX_ARG_OPTIONS = {
    "nargs": 4,
    "type": float,
    "metavar": ("NORTH", "SOUTH", "WEST", "EAST"),
}
_UNITS_BY_NAME = {unit.name: unit for unit in SAVABLE_UNITS}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fulmen").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with tidy_scope(spark):
            options.command(spark, options)
    except (ValueError, FileNotFoundError, FileExistsError, SaveConflictError) as error:
        print(f"fulmen: {error}", file=sys.stderr)
        return 1
    return 0


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the listed products that are not local yet."""
    wanted = {
        name: getattr(options, name)
        for name in ("out_dir", "product", "period", "ledger_dir")
    }
    landed = None
    if options.service:
        remote_product_transfer(
            spark, options.data_dir, _load_remote_service(options.service), **wanted
        )
        landed = read_archive_folder(spark, f"{options.out_dir}/landing")
    incremental_fetch(spark, options.data_dir, landed=landed, **wanted)


def _load_remote_service(path: str) -> RemoteService:
    if unset := [
        variable for variable in CREDENTIALS.values() if variable not in os.environ
    ]:
        raise ValueError(f"Set {' and '.join(unset)} to use the remote service")
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    return RemoteService(
        **settings,
        **{name: os.environ[variable] for name, variable in CREDENTIALS.items()},
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of a fetch ledger, and print the folders that it no longer needs."""
    require_path_exists(spark, f"{options.ledger_dir}/n_buckets")
    for folder in FetchLedger(spark, options.ledger_dir).compact(options.most_files):
        print(folder)


def _unpack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Unpack those zip files of a folder that hold a product and period."""
    products = options.product and [options.product]
    bodies = unpack_period(
        spark,
        options.data_dir,
        options.folder,
        products,
        options.period,
        options.out_dir,
    )
    print(f"{bodies.count()} data files unpacked")


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Note the times that the new files of the flash, group and detector tables cover."""
    for name in INDEXED_TABLES.values():
        open_indexed_table(spark, options.data_dir, name).update()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add netCDF product or look-up files to an input table."""
    read = fetched_files if options.fetched else list_files
    load_netcdf_files(
        read(spark, require_path_exists(spark, options.path)),
        options.data_dir,
        options.table,
    )


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct a product for parallax and light travel time, and preview or save it."""
    selection = Selection(
        options.product,
        options.period,
        options.box,
        options.sectors,
        options.pixel_box,
        options.keep_filter_values,
        options.keep_windows,
        strict=not options.allow_missing_months,
    )
    data_dir = (
        overlay_file_index(spark, options.data_dir, options.indexed)
        if options.indexed
        else options.data_dir
    )
    data_dir = (
        overlay_fetched_data(spark, data_dir, options.raw_dir)
        if options.raw_dir
        else data_dir
    )
    lookup = options.lookup_dir and ShiftLookup.load(spark, options.lookup_dir)
    if not (options.save or options.netcdf):
        _print_summary(
            materialize(
                load_corrected(spark, data_dir, selection, lookup=lookup), "preview"
            )
        )
        return
    saved = save_corrected(
        spark,
        data_dir,
        selection,
        _UNITS_BY_NAME[options.by],
        options.out_dir,
        lookup,
        options.by_origin,
    )
    if options.netcdf:
        named = saved.withColumn("saved_name", concat("saved_name", lit(".nc")))
        write_netcdf(named, options.out_dir, "saved_name")
        print(f"Exported to {get_latest_export_path(spark, options.out_dir)}")


def _changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count what the last save of a store added, removed and revised."""
    store = DataSetStore.at(spark, options.store)
    summarize_last_save_changes(store, options.ids).orderBy(store.key).show(
        len(store.last_saved()), truncate=False
    )


def _undo(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take back the last save of a store."""
    print(
        "Took back the last save of", *DataSetStore.at(spark, options.store).take_back()
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a store's copy by position up to date, so that a box reads little of the store."""
    store = DataSetStore.at(spark, options.store)
    PlaceCopy(store).update()
    if options.map_dir:
        StoredMap(store, options.map_dir).update()


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the columns, time range and first rows of saved data sets."""
    _print_summary(
        _load_saved_observations(
            spark, options.paths, options.box and Box(*options.box)
        )
    )


def _load_saved_observations(
    spark: SparkSession, paths: list[str], box: Box | None
) -> DataFrame:
    paths = [require_path_exists(spark, path) for path in paths]
    if all(path.endswith((".nc", ".gz")) for path in paths):
        rows = read_netcdf(
            spark,
            paths,
            "time_ns bigint, latitude double, longitude double, radiance double",
        )
        return rows.filter(box.holds()) if box else rows
    return load_box(spark, paths, box) if box else load_data_sets(spark, paths)


def _print_summary(observations: DataFrame) -> None:
    times = [utc_timestamp(name) for name in ("first_time_ns", "last_time_ns")]
    count, first, last = (
        observations.agg(*time_summary_aggs()).select("n_obs", *times).first()
    )
    print(
        f"{count} observations from {first} to {last} UTC"
        if count
        else "No observations"
    )
    observations.printSchema()
    observations.orderBy("time_ns").select(
        utc_timestamp("time_ns").alias("time"), "*"
    ).show(truncate=False)


def _draw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Draw saved data sets as points coloured by hour, or as counts per cell."""
    grid = Grid(
        Box(*options.area),
        options.resolution or (0.2 if options.kind == "hours" else 1.0),
    )
    observations = _load_saved_observations(spark, options.paths, grid.surroundings)
    outlines = spark.read.parquet(options.outlines) if options.outlines else None
    if options.kind == "hours":
        save_picture(
            raster.build_hour_layer(observations, grid),
            grid,
            outlines,
            options.out_dir,
            "hour_map",
        )
        return
    write_table(grid.totals(observations), options.out_dir, "accumulation_map_totals")
    layer = raster.build_accumulation_layer(observations, grid, options.full_scale)
    save_picture(layer, grid, outlines, options.out_dir, "accumulation_map")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job with its default settings and write its result as a table of the job's name."""
    job = discover_jobs()[options.job]
    accepted = inspect.signature(job).parameters
    settings = {"out_dir": options.out_dir} if "out_dir" in accepted else {}
    if options.lookup_dir and "lookup" in accepted:
        settings["lookup"] = ShiftLookup.load(spark, options.lookup_dir)
    write_table(
        job(spark, options.data_dir, **settings),
        f"{options.out_dir}/results",
        options.job,
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fulmen", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, reads_tables: bool = True, writes: bool = True, **layout
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **layout,
        )
        added.set_defaults(command=run)
        if reads_tables:
            added.add_argument(
                "--data-dir",
                default="data",
                help="folder of the input tables (default: data)",
            )
        if writes:
            added.add_argument(
                "--out-dir",
                default="output",
                help="folder to write to (default: output)",
            )
        return added

    fetch, unpack = command(_fetch), command(_unpack)
    unpack.add_argument("folder", help="a folder with zip files in or below it")
    for choosing in (fetch, unpack):
        choosing.add_argument(
            "product", nargs="?", help="a registered product; default: all"
        )
        choosing.add_argument("period", nargs="?", help=_PERIOD_HELP)
    fetch.add_argument(
        "--service",
        help="TOML file describing the remote service; default: use landed archives",
    )
    fetch.add_argument(
        "--ledger-dir",
        help="the ledger of fetch_backlog_ledger, in place of the local file list",
    )

    compact = command(_compact, reads_tables=False, writes=False)
    compact.add_argument(
        "ledger_dir",
        help="the ledger of fetch_backlog_ledger; no fetch may use it meanwhile",
    )
    compact.add_argument(
        "--most-files",
        type=int,
        default=1,
        help="files per bucket that are left alone (default: 1)",
    )

    command(_index, writes=False)

    load = command(_load, writes=False)
    load.add_argument("table", choices=LOADABLE_TABLES)
    load.add_argument("path", help="a file, a folder or a pattern")
    load.add_argument(
        "--fetched",
        action="store_true",
        help="the path is the output folder of the fetch command",
    )

    correct = command(_correct)
    correct.add_argument("product", choices=NAME_PATTERNS)
    correct.add_argument("period", nargs="?", help=_PERIOD_HELP)
    correct.add_argument(
        "--box", **_BBOX_ARG_OPTIONS, help="keep corrected positions inside this box"
    )
    correct.add_argument(
        "--sectors", nargs="+", choices=SECTORS, help="cameras to load (events only)"
    )
    correct.add_argument(
        "--pixel-box",
        nargs=4,
        type=int,
        metavar=("ROW0", "ROW1", "COL0", "COL1"),
        help="detector box (events only)",
    )
    correct.add_argument(
        "--keep-filter-values", action="store_true", help="detector events only"
    )
    correct.add_argument(
        "--keep-windows",
        action="store_true",
        help="detector events only; windows are never saved",
    )
    correct.add_argument(
        "-s", "--save", action="store_true", help="save instead of showing a preview"
    )
    correct.add_argument(
        "--by",
        choices=_UNITS_BY_NAME,
        default=DAY.name,
        help="longest period per saved data set",
    )
    correct.add_argument(
        "--by-origin",
        action="store_true",
        help="keep the saved rows of raw periods that are absent",
    )
    correct.add_argument(
        "--indexed",
        metavar="DIR",
        help="output folder of the job raw_file_index, to read from it",
    )
    correct.add_argument(
        "--netcdf",
        action="store_true",
        help="save, and export the data sets as netCDF too",
    )
    correct.add_argument(
        "--raw-dir",
        help="output folder of the job fetch_and_load, to correct its observations too",
    )
    correct.add_argument(
        "--allow-missing-months",
        action="store_true",
        help="leave dates uncorrected whose look-up month is absent",
    )

    changes, undo, follow = (
        command(run, reads_tables=False, writes=False)
        for run in (_changes, _undo, _follow)
    )
    for keeping in (changes, undo, follow):
        keeping.add_argument(
            "store", help="the folder of one product's saved data sets"
        )
    changes.add_argument(
        "--ids",
        nargs="+",
        default=["flash_id"],
        help="the columns that identify an observation",
    )
    follow.add_argument(
        "--map-dir",
        help="also keep the store's accumulation map current, in this folder",
    )

    show = command(_show, reads_tables=False, writes=False)
    show.add_argument(
        "paths", nargs="+", help="saved data sets or whole stores, or netCDF files"
    )
    show.add_argument(
        "--box", **_BBOX_ARG_OPTIONS, help="keep positions inside this box"
    )

    draw = command(_draw, reads_tables=False)
    draw.add_argument("kind", choices=("hours", "counts"))
    draw.add_argument(
        "paths", nargs="+", help="saved data sets or whole stores, or netCDF files"
    )
    draw.add_argument("--area", **_BBOX_ARG_OPTIONS, default=MAP_BBOX)
    draw.add_argument(
        "--resolution",
        type=float,
        help="degrees per pixel (default: 0.2 for hours, 1 for counts)",
    )
    draw.add_argument(
        "--full-scale",
        type=int,
        default=raster.FULL_SCALE,
        help="count that gets the last colour",
    )
    draw.add_argument(
        "--outlines", help="the camera_outlines table, to draw the fields of view"
    )

    jobs = discover_jobs()
    listing = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    run = command(
        _run,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=jobs, metavar="JOB")
    for correcting in (correct, run):
        correcting.add_argument(
            "--lookup-dir",
            help="output folder of lut_grid_build, to skip the regridding",
        )
    return parser
