"""Main correction pipeline: load, correct and filter a product, then write it partitioned by period."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fulmen.functions.geo import Box, PixelBox
from fulmen.functions.months import (
    MONTHS,
    required_months_for_range,
    required_months_for_dates,
)
from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.functions.periods import (
    DAY,
    HOUR,
    MINUTE,
    SAVED_SUFFIX,
    Period,
    TimeUnit,
    saved_name,
)
from fulmen.functions.times import utc_date
from fulmen.operators import detector
from fulmen.operators.correction import (
    RawTimes,
    correct_by_unit,
    correct_range,
    with_origin_period,
)
from fulmen.operators.events import (
    PIXEL_COLUMNS,
    assemble_events,
    prune_chunks_by_time,
    select_sectors,
)
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.ordering import salted_order_by
from fulmen.sources.registry import (
    ALL_DETECTOR_EVENTS,
    EVENTS,
    FILTERED_DETECTOR_EVENTS,
    FLASHES,
    GROUPS,
    NAME_PATTERNS,
    OBSERVATION_TABLES,
    name_pattern,
)
from fulmen.sources.schemas import FILTER_COLUMNS, ORIGIN_COLUMN, SECTORS
from fulmen.sources.store import DataSetStore, OverwriteScope, Saved
from fulmen.sources.tables import read_validated, read_observations, read_table
from fulmen.sources.workspace import resolve_output_folder, tidy_scope

_TIME_POSITION_COLUMNS = ["time_ns", "latitude", "longitude"]


class NoInputError(FileNotFoundError):
    """A requested period has no raw observations."""


@dataclass(frozen=True)
class Selection:
    """The product and filters to load. If `period` is None, all periods are loaded.

    `box` (north, south, west, east) filters on corrected positions. `sectors` and `pixel_box` (first row, last
    row, first column, last column) apply to events, and the two `keep_*` options to detector events.
    A date whose lookup month is missing is left unshifted with a warning, or raises an error if `strict` is set.
    """

    product: str
    period: str | None = None
    box: Sequence[float] | None = None
    sectors: Sequence[str] | None = None
    pixel_box: Sequence[int] | None = None
    keep_filter_values: bool = False
    keep_windows: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if self.product not in NAME_PATTERNS:
            raise ValueError(
                f"Product {self.product!r} is not one of {list(NAME_PATTERNS)}"
            )
        if any(
            box is not None and (len(box) != 4 or None in box)
            for box in (self.box, self.pixel_box)
        ):
            raise ValueError("A box needs exactly four values")
        if self.product in OBSERVATION_TABLES and (
            self.sectors is not None or self.pixel_box is not None
        ):
            raise ValueError("Sectors and a pixel box apply to events only")

    @property
    def span(self) -> Period | None:
        return None if self.period is None else Period.parse(self.period)

    @property
    def area(self) -> Box | None:
        return None if self.box is None else Box(*self.box)


def build_shift_lookup(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> ShiftLookup:
    """Build the lookup tables for all months or one period. Jobs call this unless given a materialized `lookup`."""
    months = (
        MONTHS
        if period is None
        else required_months_for_range(period.start_date, period.last_date)
    )
    return ShiftLookup.prepare(read_table(spark, data_dir, "lut_native"), months)


def load_raw(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    time_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Load one uncorrected row per observation, applying the filters that do not depend on the correction.

    If `time_range` is given, only rows within those inclusive nanosecond bounds are read.
    """
    df = _load_product(spark, data_dir, selection, time_range)
    return df if time_range is None else df.filter(col("time_ns").between(*time_range))


def _load_product(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    time_range: tuple[int, int] | None,
) -> DataFrame:
    if selection.product in OBSERVATION_TABLES:
        return read_observations(
            spark, data_dir, OBSERVATION_TABLES[selection.product], time_range
        )
    if selection.product == EVENTS:
        sectors = SECTORS if selection.sectors is None else selection.sectors
        chunks_df = read_validated(
            spark,
            data_dir,
            "raw_event_chunks",
            lambda df: prune_chunks_by_time(df, time_range, sectors),
        )
        events_df = assemble_events(chunks_df, sectors)
    else:
        events_df = detector.to_observations(
            select_sectors(
                read_validated(spark, data_dir, "detector_events", reach=time_range),
                selection.sectors,
            ),
            filtered=selection.product == FILTERED_DETECTOR_EVENTS,
            keep_filter_values=selection.keep_filter_values,
            keep_windows=selection.keep_windows,
        )
    return (
        events_df
        if selection.pixel_box is None
        else events_df.filter(PixelBox(*selection.pixel_box).holds())
    )


def load_corrected(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    unit: TimeUnit | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """The selected observations, corrected.

    With a `unit`, each day, hour or minute is corrected for its own date. Without one, the selection's period
    is corrected as a whole for its first date.
    """
    period = selection.span
    if period is None:
        raw_df = load_raw(spark, data_dir, selection)
        lookup = lookup or build_shift_lookup(spark, data_dir)
        if selection.strict:
            lookup.check_months(
                required_months_for_dates(RawTimes.of(raw_df).dates), strict=True
            )
        return correct_by_unit(raw_df, lookup, unit or DAY, box=selection.area)

    lookup = lookup or build_shift_lookup(spark, data_dir, period)
    last_date = period.last_date if unit else period.start_date
    lookup.check_months(
        required_months_for_range(period.start_date, last_date), selection.strict
    )
    raw_df = load_raw(spark, data_dir, selection, period.reach(lookup.time_margin_ns))
    if unit is None:
        return correct_range(raw_df, lookup, period, selection.area)
    return correct_by_unit(raw_df, lookup, unit, period, selection.area)


@dataclass(frozen=True)
class CheckedSave:
    """A validated write plan. Nothing is saved until `write` is called."""

    store: DataSetStore
    corrected: DataFrame
    name: Column
    time_bounds: list[int]
    replacement: OverwriteScope

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        selection: Selection,
        unit: TimeUnit,
        output_dir: str,
        lookup: ShiftLookup | None,
    ) -> "CheckedSave":
        period = selection.span
        if period is None:
            raw_df = load_raw(spark, data_dir, selection)
            raw_times = RawTimes.of(raw_df, unit)
            lookup = lookup or ShiftLookup.prepare(
                read_table(spark, data_dir, "lut_native"), raw_times.months or MONTHS
            )
            lookup.check_months(
                required_months_for_dates(raw_times.dates), selection.strict
            )
        else:
            unit = min(
                unit, period.savable_unit(), key=lambda candidate: candidate.length_ns
            )
            lookup = lookup or build_shift_lookup(spark, data_dir, period)
            lookup.check_months(
                required_months_for_range(period.start_date, period.last_date),
                selection.strict,
            )
            raw_df = load_raw(
                spark, data_dir, selection, period.reach(lookup.time_margin_ns)
            )
            raw_times = _require_raw_times(spark, data_dir, selection, unit, lookup)
        return cls.of_rows(
            raw_df,
            raw_times,
            selection,
            name_pattern(spark, data_dir, selection.product),
            output_dir,
            lookup,
        )

    @classmethod
    def of_rows(
        cls,
        raw_df: DataFrame,
        raw_times: RawTimes,
        selection: Selection,
        pattern: str,
        output_dir: str,
        lookup: ShiftLookup,
    ) -> "CheckedSave":
        """Build a plan that treats `raw_df` as the full input of every period in `raw_times`, even if filtered."""
        period, unit = selection.span, raw_times.unit

        def get_partition_names(period_numbers: set[int]) -> set[str]:
            requested_numbers = (
                period_numbers.intersection(period.numbers(unit))
                if period
                else period_numbers
            )
            return {
                pattern + unit.stamp(number) + SAVED_SUFFIX
                for number in requested_numbers
            }

        return cls(
            DataSetStore(
                raw_df.sparkSession, f"{output_dir}/{selection.product}", "saved_name"
            ),
            correct_by_unit(
                with_origin_period(raw_df, unit), lookup, unit, period, selection.area
            ),
            saved_name(lit(pattern), unit.label("time_ns")),
            raw_times.corrected_bounds(lookup),
            OverwriteScope(
                origins={number * unit.length_ns for number in raw_times.numbers},
                own=get_partition_names(raw_times.numbers),
                in_reach=get_partition_names(
                    raw_times.numbers | {number - 1 for number in raw_times.numbers}
                ),
            ),
        )

    def write(self, by_origin: bool = False) -> Saved:
        overwrite_scope = replace(self.replacement, keeps_others=by_origin)
        return self.store.save(
            self.corrected, self.name, self.time_bounds, overwrite_scope
        )


def _require_raw_times(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    unit: TimeUnit,
    lookup: ShiftLookup,
) -> RawTimes:
    """The times delivered around the period, unfiltered. Fails unless one lies in it or is corrected into it."""
    period = selection.span
    product = (
        ALL_DETECTOR_EVENTS
        if selection.product == FILTERED_DETECTOR_EVENTS
        else selection.product
    )
    unfiltered_df = load_raw(
        spark, data_dir, Selection(product), period.reach(lookup.time_margin_ns)
    )
    raw_times = RawTimes.of(unfiltered_df, unit)
    if (
        raw_times.numbers.isdisjoint(period.numbers(unit))
        and correct_by_unit(unfiltered_df, lookup, unit, period).isEmpty()
    ):
        raise NoInputError(
            f"{data_dir} holds no {selection.product} observations for {selection.period}"
        )
    return raw_times


def save_corrected(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    unit: TimeUnit,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
    by_origin: bool = False,
) -> DataFrame:
    """Write one corrected partition per `unit` to `<out_dir>/<product>`, and read those partitions back.

    A selected period shorter than `unit` is saved under its own name. Selected partitions with raw observations are
    overwritten even if the filters remove every row. In those without any, only the rows that originated from the
    raw periods being saved are replaced. `by_origin` applies this selective overwrite to all partitions, for raw
    periods that arrive incrementally.
    """
    with tidy_scope(spark):
        write_plan = CheckedSave.of(
            spark,
            data_dir,
            selection,
            unit,
            resolve_output_folder(spark, out_dir),
            lookup,
        )
        return write_plan.store.read_back(write_plan.write(by_origin)).drop(
            ORIGIN_COLUMN
        )


def _format_output(df: DataFrame, *columns: str) -> DataFrame:
    return replace_nans_with_nulls(
        df.withColumn("obs_date", utc_date("time_ns")).select(*columns)
    )


def correct_flashes_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    box: Sequence[float] | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct raw flashes and write one time-ordered partition per UTC day."""
    df = save_corrected(
        spark, data_dir, Selection(FLASHES, period, box), DAY, out_dir, lookup
    )
    return _format_output(
        df, "saved_name", "flash_id", "file_id", *_TIME_POSITION_COLUMNS, "radiance"
    )


def correct_groups_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    box: Sequence[float] | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct raw groups and write one time-ordered partition per UTC hour."""
    df = save_corrected(
        spark, data_dir, Selection(GROUPS, period, box), HOUR, out_dir, lookup
    )
    return _format_output(
        df,
        "saved_name",
        "group_id",
        "flash_id",
        "file_id",
        *_TIME_POSITION_COLUMNS,
        "radiance",
    )


def correct_events_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    box: Sequence[float] | None = None,
    sectors: Sequence[str] | None = None,
    pixel_box: Sequence[int] | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Flatten the per-camera event arrays into rows, correct them and write one partition per UTC hour."""
    selection = Selection(EVENTS, period, box, sectors, pixel_box)
    df = save_corrected(spark, data_dir, selection, HOUR, out_dir, lookup)
    return _format_output(
        df,
        "saved_name",
        "file_id",
        "sector",
        *_TIME_POSITION_COLUMNS,
        "radiance",
        *PIXEL_COLUMNS,
        "group_no",
    )


def correct_camera_window_minutely(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    sectors: Sequence[str] = ("east",),
    pixel_box: Sequence[int] = (0, 199, 0, 299),
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct the events in one region of a detector and write one partition per minute."""
    selection = Selection(EVENTS, period, sectors=sectors, pixel_box=pixel_box)
    df = save_corrected(spark, data_dir, selection, MINUTE, out_dir, lookup)
    return _format_output(
        df, "saved_name", "file_id", *_TIME_POSITION_COLUMNS, "radiance", *PIXEL_COLUMNS
    )


def correct_flashes_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    box: Sequence[float] = (10, -5, -10, 15),
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Write daily partitions of the flashes whose corrected position is within `box` (north, south, west, east)."""
    df = save_corrected(
        spark, data_dir, Selection(FLASHES, period, box), DAY, out_dir, lookup
    )
    return _format_output(
        df, "obs_date", "flash_id", "file_id", *_TIME_POSITION_COLUMNS, "radiance"
    )


def correct_range_preview(
    spark: SparkSession,
    data_dir: str,
    period: str = "202312311255..202401011205",
    save: bool = False,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """The corrected groups of any period, in time order. Only a whole day, hour or minute can be saved."""
    selection = Selection(GROUPS, period)
    if save:
        df = save_corrected(spark, data_dir, selection, DAY, out_dir, lookup)
    else:
        df = load_corrected(spark, data_dir, selection, lookup=lookup)
    return salted_order_by(
        _format_output(df, "group_id", "file_id", *_TIME_POSITION_COLUMNS),
        "time_ns",
        "group_id",
        "file_id",
    )


def correct_l1b_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct the detector events that pass all noise filters and write their central pixels to daily partitions."""
    df = save_corrected(
        spark,
        data_dir,
        Selection(FILTERED_DETECTOR_EVENTS, period),
        DAY,
        out_dir,
        lookup,
    )
    return _format_output(
        df,
        "event_id",
        "obs_date",
        "sector",
        *_TIME_POSITION_COLUMNS,
        *detector.WINDOW_COLUMNS,
    )


def correct_l0_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    keep_filter_values: bool = True,
    keep_windows: bool = True,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct all detector events, including noise, and save them by day. Pixel windows are returned but not saved."""
    selection = Selection(
        ALL_DETECTOR_EVENTS,
        period,
        keep_filter_values=keep_filter_values,
        keep_windows=keep_windows,
    )
    lookup = (
        lookup or build_shift_lookup(spark, data_dir, selection.span).materialized()
    )
    save_corrected(spark, data_dir, selection, DAY, out_dir, lookup)
    filter_columns = FILTER_COLUMNS.values() if keep_filter_values else ()
    df = load_corrected(spark, data_dir, selection, DAY, lookup)
    return _format_output(
        df,
        "event_id",
        "obs_date",
        "sector",
        *_TIME_POSITION_COLUMNS,
        *filter_columns,
        *detector.WINDOW_COLUMNS,
    )
