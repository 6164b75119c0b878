"""Tests for loading saved datasets: schema merging, type widening and time-ordered merges."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from fulmen.plans.store.loading import (
    load_in_time_order,
    number_in_time_order,
    saved_run_merge,
)
from fulmen.sources.layouts import SchemaError, find_common_type
from fulmen.sources.store import DataSetStore, load_data_sets
from tests.samples import NAN, frame, rows_of, write_tables

INT_BEYOND_DOUBLE_PRECISION = 2**53 + 1


def data_sets(base_dir: Path, *tables: dict) -> list[str]:
    paths = [base_dir / f"saved_name={index}" for index in range(len(tables))]
    for path, columns in zip(paths, tables):
        path.mkdir(parents=True)
        pq.write_table(pa.table(columns), path / "rows.parquet")
    return list(map(str, paths))


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ("tinyint; int", "int"),
        ("int; bigint", "bigint"),
        ("smallint; float", "float"),
        ("int; float", "double"),
        ("float; double; void", "double"),
        ("bigint; decimal(5,2)", "decimal(21,2)"),
        ("array<array<float>>; array<array<int>>", "array<array<double>>"),
        ("struct<a:int>; struct<b:string,a:bigint>", "struct<a:bigint,b:string>"),
        ("bigint; double", None),
        ("decimal(38,0); decimal(5,2)", None),
        ("string; int", None),
        ("array<int>; int", None),
    ],
)
def test_find_common_type_widens_losslessly(spark, stored, expected):
    common_type = find_common_type(list(map(DataType.fromDDL, stored.split(";"))))
    assert (common_type and common_type.simpleString()) == expected


def test_schema_merge_preserves_values_in_any_path_order(spark, tmp_path, reports):
    narrow = {
        "time_ns": [2],
        "radiance": pa.array([0.1], pa.float32()),
        "n": pa.array([2**24 + 1], pa.int32()),
    }
    wide = {
        "n": pa.array([0.5], pa.float32()),
        "Radiance": [0.1],
        "time_ns": [INT_BEYOND_DOUBLE_PRECISION],
        "a.b": ["x"],
    }
    nested = [
        {"time_ns": pa.array([1], pa.int32()), "w": [[{"p": 1}]]},
        {"time_ns": [3], "w": [[{"q": "y", "p": 2}]]},
    ]
    paths = data_sets(tmp_path, narrow, wide, *nested)
    for input_paths in (paths, paths[::-1], [str(tmp_path)]):
        assert list(map(tuple, load_in_time_order(spark, input_paths).collect())) == [
            (1, None, None, "2", None, [(1, None)]),
            (2, 0.10000000149011612, 2**24 + 1, "0", None, None),
            (3, None, None, "3", None, [(2, "y")]),
            (INT_BEYOND_DOUBLE_PRECISION, 0.1, 0.5, "1", "x", None),
        ]
    assert (
        "Loaded 4 observations" in reports.text
        and "n: stored as float, int, loaded as double" in reports.text
    )


@pytest.mark.parametrize(
    ("whole", "fractional", "expected"),
    [
        (2**60, 0.5, "double"),
        (INT_BEYOND_DOUBLE_PRECISION, 7.0, "bigint"),
        (INT_BEYOND_DOUBLE_PRECISION, NAN, None),
        (2**63 - 1, 2.0**63, None),
    ],
)
def test_bigint_and_double_merge_only_if_cast_is_lossless(
    spark, tmp_path, whole, fractional, expected
):
    paths = data_sets(tmp_path, {"flash_id": [whole, None]}, {"flash_id": [fractional]})
    if expected is None:
        with pytest.raises(
            SchemaError, match="flash_id is stored as bigint and double"
        ):
            load_data_sets(spark, paths)
    else:
        loaded_df = load_data_sets(spark, paths)
        assert loaded_df.dtypes == [("flash_id", expected)] and rows_of(loaded_df) == [
            (None,),
            (fractional,),
            (whole,),
        ]


def test_rejects_mixed_string_and_numeric_types(spark, tmp_path):
    with pytest.raises(SchemaError, match="radiance is stored as double and string"):
        load_data_sets(
            spark, data_sets(tmp_path, {"radiance": [1.0]}, {"radiance": ["1.0"]})
        )


def test_handles_type_change_across_many_datasets(spark, tmp_path):
    data_sets(
        tmp_path,
        *[
            {"v": pa.array([n], pa.float32() if n < 3 else pa.float64())}
            for n in range(40)
        ],
    )
    assert rows_of(load_data_sets(spark, [str(tmp_path)])) == [
        (float(n),) for n in range(40)
    ]


def test_merge_of_overlapping_datasets_matches_global_sort(
    spark, out_dir, many_tasks, reports
):
    rng = random.Random(0)
    spans = {
        "first": (-(2**63), 50),
        "day": (100, 900),
        "hour+a b%": (300, 320),
        "b": (900, 950),
        "c": (951, 999),
    }
    rows = [(time, name, 0) for name, span in spans.items() for time in span] + [
        (None, "day", 1),
        (2**63 - 1, "z", 1),
    ]
    rows += [
        (rng.randint(*span), name, rng.randrange(3))
        for name, span in spans.items()
        for _ in range(300)
    ]
    DataSetStore(spark, out_dir, "name").save(
        frame(spark, "time_ns long, name string, flash_id long", rows)
    )

    actual = rows_of(
        number_in_time_order(spark, [out_dir], "name"),
        "seq_no",
        "time_ns",
        "name",
        "flash_id",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    assert actual == [(seq_no, *row) for seq_no, row in enumerate(sorted_rows, start=1)]
    n_sorted = int(
        next(line for line in reports.messages if "files overlap" in line).split()[0]
    )
    assert 302 < n_sorted < 350


def test_disjoint_days_are_numbered_without_shuffle(spark, out_dir, plans_run):
    df = spark.range(3_000).selectExpr(
        "2999 - id AS time_ns", "string(id DIV 1000) AS day"
    )
    DataSetStore(spark, out_dir, "day").save(df, time_bounds=[500, 1_700])
    merged_df = number_in_time_order(spark, [out_dir])
    assert not any("rangepartitioning" in plan for plan in plans_run())
    assert rows_of(merged_df, "seq_no", "time_ns") == [
        (time + 1, time) for time in range(3_000)
    ]
    assert not any("Exchange" in plan or "Sort" in plan for plan in plans_run())


def test_merge_plan_size_grows_at_most_linearly_with_file_count(
    spark, tmp_path, plans_run
):
    def measure_max_plan_length(n_files: int) -> int:
        # Every second file overlaps the one before it.
        times_by_file = [
            [10**18 + 100 * (n // 2) + n % 2 + offset for offset in (0, 10, 20)]
            for n in range(n_files)
        ]
        data_sets(
            tmp_path / str(n_files),
            *[{"time_ns": file_times} for file_times in times_by_file],
        )
        merged_df = number_in_time_order(spark, [str(tmp_path / str(n_files))])
        sorted_times = sorted(
            time for file_times in times_by_file for time in file_times
        )
        assert rows_of(merged_df, "seq_no", "time_ns") == list(
            enumerate(sorted_times, start=1)
        )
        return max(map(len, plans_run()))

    assert measure_max_plan_length(64) < 4 * measure_max_plan_length(16)


def test_empty_store_returns_no_rows(spark, tmp_path):
    assert (
        saved_run_merge(spark, write_tables(tmp_path, saved_flashes=[])).collect() == []
    )
