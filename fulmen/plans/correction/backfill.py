"""Batched, resumable backfill of corrected historical data."""

import itertools
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from fulmen.functions.numbers import is_not_null_or_nan
from fulmen.functions.periods import DAY, Period
from fulmen.functions.times import time_summary_aggs, utc_date
from fulmen.operators.correction import RawTimes, correct_by_unit
from fulmen.operators.lookup import ShiftLookup
from fulmen.plans.correction.products import Selection, load_raw, build_shift_lookup
from fulmen.sources.registry import FLASHES, GROUPS
from fulmen.sources.store import DataSetStore, append_rows, read_or_empty
from fulmen.sources.workspace import resolve_output_folder, tidied

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "product string, obs_date date"


class ProductDay(NamedTuple):
    product: str
    obs_date: date


class Backfill:
    """Writes one partition per product and day, and checkpoints completed days in the `finished` table.

    All state is stored in `out_dir`. A day that was written but not checkpointed is overwritten by the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        products: Sequence[str] = (FLASHES, GROUPS),
        days_per_step: int = 31,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._days_per_step = days_per_step
        self._ledger = f"{out_dir}/finished"
        self._raw = {
            product: load_raw(spark, data_dir, Selection(product))
            for product in products
        }
        self._stores = {
            product: DataSetStore(spark, f"{out_dir}/{product}_by_day", "obs_date")
            for product in products
        }

    def pending(self) -> list[ProductDay]:
        """Return the product days that have not been checkpointed."""
        finished = read_or_empty(self._spark, [self._ledger], _LEDGER_SCHEMA).collect()
        return sorted(self._due - set(map(tuple, finished)))

    def run(self, stop_after: int | None = None) -> list[ProductDay]:
        """Process the pending days and return them.

        `stop_after` simulates a failure between write and checkpoint: that many days are written, but the last
        one is not checkpointed.
        """
        days = self.pending()[:stop_after]
        uncommitted_days = [] if stop_after is None else days[-1:]
        for _, product_days in itertools.groupby(days, key=lambda day: day.product):
            for batch in itertools.batched(product_days, self._days_per_step):
                self._save(batch)
                self._list_as_finished(
                    [day for day in batch if day not in uncommitted_days]
                )
        log.info("The backfill saved %d product days", len(days))
        return days

    def summary(self) -> DataFrame:
        """Return row counts and the time range of each saved partition."""
        schema = "time_ns bigint, latitude double, longitude double, obs_date date"
        saved_dfs = [
            store.read(schema).withColumn("product", lit(product))
            for product, store in self._stores.items()
        ]
        n_obs, first_time, last_time = time_summary_aggs()
        n_unlocated = count_if(
            ~is_not_null_or_nan("latitude") | ~is_not_null_or_nan("longitude")
        ).alias("n_unlocated")
        return (
            reduce(DataFrame.union, saved_dfs)
            .groupBy("product", "obs_date")
            .agg(n_obs, n_unlocated, first_time, last_time)
        )

    @cached_property
    def _lookup(self) -> ShiftLookup:
        return build_shift_lookup(self._spark, self._data_dir)

    @cached_property
    def _stored_lookup(self) -> ShiftLookup:
        return self._lookup.materialized()

    @cached_property
    def _due(self) -> set[ProductDay]:
        """The days that raw observations lie in, or that the correction may move them back to."""
        earliest_time_expr = f"try_subtract(time_ns, {self._lookup.time_margin_ns})"
        date_dfs = [
            raw_df.select(
                lit(product), utc_date("time_ns"), utc_date(earliest_time_expr)
            ).toDF("product", "own", "earliest")
            for product, raw_df in self._raw.items()
        ]
        date_rows = reduce(DataFrame.union, date_dfs).distinct().collect()
        return {
            ProductDay(product, day)
            for product, *days in date_rows
            for day in days
            if day
        }

    def _save(self, batch: Sequence[ProductDay]) -> None:
        product = batch[0].product
        dates = [day.obs_date for day in batch]
        period = Period.parse(f"{dates[0]:%Y%m%d}..{dates[-1] + timedelta(1):%Y%m%d}")
        raw_df = load_raw(
            self._spark,
            self._data_dir,
            Selection(product),
            period.reach(self._lookup.time_margin_ns),
        )
        corrected_df = correct_by_unit(raw_df, self._stored_lookup, DAY, period).filter(
            utc_date("time_ns").isin(dates)
        )
        self._stores[product].save(
            corrected_df,
            utc_date("time_ns"),
            RawTimes.of(raw_df).corrected_bounds(self._lookup),
        )

    def _list_as_finished(self, days: Sequence[ProductDay]) -> None:
        if days:
            checkpoint_df = self._spark.createDataFrame(
                pa.Table.from_pylist([day._asdict() for day in days])
            )
            append_rows(checkpoint_df.coalesce(1), self._ledger)


@tidied
def backfill_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill flashes and groups, simulating a failure halfway to exercise recovery, and summarise the output."""
    backfill = Backfill(spark, data_dir, resolve_output_folder(spark, out_dir))
    backfill.run(stop_after=len(backfill.pending()) // 2)
    while backfill.run():
        pass
    return backfill.summary()
