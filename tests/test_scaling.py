"""Query plan properties that determine how jobs scale on large and skewed data."""

import itertools
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from fulmen.functions.periods import HOUR, Period
from fulmen.functions.times import MINUTE_NS, SECOND_NS, from_micros
from fulmen.operators.correction import RawTimes, correct_by_unit
from fulmen.operators.events import prune_chunks_by_time
from fulmen.operators.gridding import Grid
from fulmen.operators.impact import seen_positions
from fulmen.operators.intervals import overlap_join
from fulmen.operators.request_batch import join_with_zones
from fulmen.operators.skew import HotKeys
from fulmen.plans.correction.products import (
    Selection,
    correct_events_hourly,
    load_corrected,
)
from fulmen.plans.ingest import catalog
from fulmen.plans.ingest.archives import archive_to_corrected
from fulmen.plans.ingest.fetch import incremental_fetch
from fulmen.plans.lookup import tables
from fulmen.plans.maps import accumulation, climatology
from fulmen.plans.quality import instrument
from fulmen.plans.requests import queue
from fulmen.sources.keyed_table import KeyedTable
from fulmen.sources.store import repartition_by_bounds, repartition_by_range
from fulmen.sources.tables import read_observations, read_table
from fulmen.sources.workspace import materialize
from fulmen.streaming.ingest import stream_archive_ingest
from tests.samples import (
    NOON,
    SMALL_LUT,
    make_body_name,
    ns,
    product_name,
    rows_of,
    make_sector_lists,
    write_tables,
    make_zip,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df: DataFrame) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_correction_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_lookup, plan_of, many_tasks
):
    plan = plan_of(
        load_corrected(spark, sample_dir, Selection("l2lef"), HOUR, sample_lookup)
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange\b|Python|Arrow", plan)


@pytest.mark.parametrize("product", ["l2lef", "l0le"])
def test_codegen_method_size_stays_below_jit_limit(
    spark, sample_dir, sample_lookup, plan_of, set_for_test, product
):
    set_for_test("spark.sql.adaptive.enabled", "false")
    corrected_df = load_corrected(
        spark,
        sample_dir,
        Selection(product, "20240229", (10, -5, -10, 15)),
        HOUR,
        sample_lookup,
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(Grid().place(corrected_df), "codegen")
    )
    assert max(map(int, method_sizes)) < 8_000


def test_period_and_bounding_box_filters_are_pushed_down(
    spark, sample_dir, sample_lookup, plan_of
):
    selection = Selection("l2lgr", "2024022915", box=(10, -5, -10, 15))
    plan = plan_of(load_corrected(spark, sample_dir, selection, HOUR, sample_lookup))
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        f"GreaterThanOrEqual({name}," in pushed_filters
        for name in ("group_time", "latitude", "longitude")
    )


def test_unused_event_array_columns_are_pruned(spark, sample_dir, plan_of):
    read_schema = re.search(
        "ReadSchema: (.*)",
        plan_of(instrument.approx_radiance_quantiles(spark, sample_dir)),
    )[1]
    assert set(re.findall(r"(\w+)_[a-z]+_sector", read_schema)) == {
        "epoch_time",
        "time_offset",
        "radiance",
    }


def test_sampling_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan_of(accumulation.point_map_sample(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        accumulation.accumulation_map,
        accumulation.approx_busy_cells,
        catalog.catalog_present,
        catalog.local_coverage_gaps,
        climatology.lightning_hotspots,
        instrument.camera_coverage_counts,
        instrument.camera_overlap_pairs,
        queue.catalog_search,
        tables.lut_regrid_nearest,
    ],
)
def test_spatial_interval_and_pattern_matches_are_equi_joins(
    spark, sample_dir, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", plan_of(job(spark, sample_dir))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 40)
    left_df = spark.range(3000).withColumn("key", join_key)
    right_df = spark.range(50).select(
        (col("id") % 25).alias("key"), col("id").alias("partner")
    )
    salted_df = HotKeys.of(left_df, ["key"], rows_per_split=30).join(
        left_df, right_df, "id", how
    )
    assert rows_of(salted_df) == rows_of(left_df.join(right_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, many_tasks):
    skewed_df = spark.range(0, 20_000, numPartitions=16).withColumn(
        "key", (col("id") % 100 == 0).cast("long")
    )
    keys_df = spark.range(2).toDF("key")
    assert max_partition_fraction(skewed_df.join(keys_df, "key")) > 0.9
    assert (
        max_partition_fraction(
            HotKeys.of(skewed_df, ["key"], rows_per_split=200).join(
                skewed_df, keys_df, "id"
            )
        )
        < 0.25
    )
    assert max_partition_fraction(repartition_by_range(skewed_df, "key")) < 0.25


def test_save_corrects_once_and_prunes_chunks_before_explode(
    spark, tmp_path, small_lookup, plans_run
):
    chunks = [
        make_sector_lists(
            "east", epoch_time=[ns(NOON)], time_offset=[n * MINUTE_NS + SECOND_NS]
        )
        for n in range(50)
    ]
    data_dir = write_tables(tmp_path, raw_event_chunks=chunks)
    time_range = Period.parse("202403251207").reach(small_lookup.time_margin_ns)
    assert (
        prune_chunks_by_time(
            read_table(spark, data_dir, "raw_event_chunks"), time_range
        ).count()
        == 1
    )

    plans_run()
    saved_df = correct_events_hourly(
        spark, data_dir, period="202403251207", lookup=small_lookup
    )
    plans = plans_run()
    assert saved_df.count() == 1
    (correction_plan,) = (plan for plan in plans if "lookup-pixels" in plan)
    assert "rangepartitioning" not in correction_plan
    assert all(
        plan.index("array_min(") < plan.index("posexplode(")
        for plan in plans
        if "posexplode(" in plan
    )


def test_repartition_by_bounds_yields_balanced_ordered_partitions(spark):
    df = spark.range(20_000).toDF("time_ns")
    partitioned_df = repartition_by_bounds(df, "time_ns", RawTimes.of(df).quantiles)
    assert max_partition_fraction(partitioned_df) < 0.15
    ranges = rows_of(
        partitioned_df.groupBy(spark_partition_id()).agg(
            F.min("time_ns"), F.max("time_ns")
        )
    )
    assert all(
        previous[2] + 1 == current[1]
        for previous, current in itertools.pairwise(ranges)
    )


def test_large_lookup_table_adds_no_scan_or_shuffle(
    spark, sample_dir, small_lookup, plan_of, many_tasks
):
    n_pixels = 700_000
    template_row = small_lookup.tables["pixels"].drop("src_id").first().asDict()
    pixels_df = (
        spark.range(n_pixels)
        .toDF("src_id")
        .withColumns({name: lit(value) for name, value in template_row.items()})
    )
    large_tables = small_lookup.tables | {
        "pixels": materialize(pixels_df, "many-pixels")
    }
    lookup = replace(
        small_lookup,
        profile=replace(small_lookup.profile, n_pixels=n_pixels),
        tables=large_tables,
    )
    flashes_df = read_observations(spark, sample_dir, "raw_flashes")
    for result_df in (
        correct_by_unit(flashes_df, lookup, HOUR),
        seen_positions(flashes_df, lookup),
    ):
        plan = plan_of(result_df)
        assert plan.count("raw_flashes.parquet") == 1 and not re.search(
            r"\bExchange\b", plan
        )


@pytest.mark.parametrize(
    "job", [incremental_fetch, archive_to_corrected, stream_archive_ingest]
)
def test_file_contents_are_shuffled_at_most_once(
    spark, tmp_path, plans_run, many_tasks, job
):
    name = product_name()
    archive = {
        "zip_path": f"{name}.zip",
        "zip_bytes": make_zip((make_body_name(name), "time,latitude,longitude\n5,0,0")),
    }
    other_tables = {
        "remote_products": [{"product_name": name}],
        "local_files": [],
        "lut_native": SMALL_LUT,
    }
    job(spark, write_tables(tmp_path, zip_archives=[archive], **other_tables))
    # AQE lists each exchange in both the initial and the final plan; only the latter has a query stage.
    shuffles = [
        re.findall(r"ShuffleQueryStage\nOutput .*\b(?:content|zip_bytes|bodies)#", plan)
        for plan in plans_run()
    ]
    assert sum(map(len, shuffles)) == 1


def test_zone_join_spreads_hot_file_across_partitions(spark, many_tasks):
    hot_key_exprs = [
        "1L AS file_id",
        "'l2lfl' AS product",
        "DATE '2024-03-25' AS start_date",
    ]
    queries_df = spark.range(3_000).selectExpr(*hot_key_exprs, "id AS question")
    zones_df = spark.range(50).selectExpr(*hot_key_exprs, "id")
    pairs_df = join_with_zones(queries_df, zones_df, pairs_per_task=1_000)
    assert pairs_df.count() == 150_000 and max_partition_fraction(pairs_df) < 0.25


def test_insert_reads_only_stored_rows_in_batch_key_range(spark, out_dir, plan_of):
    keyed_table = KeyedTable(
        spark, out_dir, "t", "id long, part int", ["id"], "part", near="id"
    )
    for start_id in (0, 100, 105):
        keyed_table.insert_missing(
            spark.range(start_id, start_id + 10).withColumn("part", lit(0))
        )
    assert keyed_table.read().count() == 25
    assert "GreaterThanOrEqual(id,105)" in plan_of(
        keyed_table.around(spark.range(105, 115), [0])
    )


@pytest.mark.parametrize(
    ("n_periods", "n_files"), [(300, 300), (20_000, 2), (2, 20_000)]
)
def test_interval_join_spreads_hot_bucket_across_partitions(
    spark, many_tasks, n_periods, n_files
):
    def make_intervals(count: int, name: str, start_micros: int) -> DataFrame:
        bounds = {
            f"{name}_start": from_micros(f"{start_micros} + id"),
            f"{name}_end": from_micros("600000000 + id"),
        }
        return (
            spark.range(count)
            .withColumns(bounds | {"folder": lit("busy")})
            .withColumnRenamed("id", name)
        )

    periods_df = make_intervals(n_periods, "period", 0)
    files_df = make_intervals(n_files, "file", 5_000_000)
    interval_cols = ("period_start", "period_end"), ("file_start", "file_end")
    pairs_df = overlap_join(
        periods_df, files_df, ["folder"], *interval_cols, pairs_per_task=500
    )
    assert (
        pairs_df.agg(F.count("*"), count_distinct("period", "file")).first()
        == (n_periods * n_files,) * 2
    )
    assert max_partition_fraction(pairs_df) < 0.25
