"""A copy of the sample tables with made-up damage: nulls, NaN, infinities, border values and repeated rows."""

import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fulmen.sources.schemas import TABLE_SCHEMAS
from fulmen.sources.tables import table_path

CORRUPTION_RATE = 0.02
FIXED_TABLES = {"lut_native", "product_registry", "camera_outlines"}
TABLES_WITH_DUPLICATES = {
    "raw_flashes",
    "raw_groups",
    "raw_event_chunks",
    "saved_flashes",
    "remote_products",
}
# Keys and other non-nullable columns.
INTACT_COLUMNS = {
    *(
        "flash_id",
        "group_id",
        "event_id",
        "file_id",
        "cycle_id",
        "archive_id",
        "request_id",
        "chunk_no",
        "group_no",
    ),
    *(
        "sector",
        "central_pixel_detector_row",
        "central_pixel_detector_column",
        "saved_file",
        "time_ns",
    ),
    *(
        "product_name",
        "collection_code",
        "folder",
        "file_name",
        "size_kb",
        "zip_path",
        "in_dir",
        "save_output",
    ),
    *("received_at", "published_at", "landed_at", "submitted_at"),
}
EDGE_CASE_DOUBLES = (
    math.nan,
    math.inf,
    -math.inf,
    1e300,
    -999.0,
    -0.0,
    -1.0,
    85.0,
    -85.0,
    90.0,
    -90.0,
    180.0,
    20.0,
    10.0,
)
HOUR_NS = 3_600 * 10**9


def make_corrupted_copy(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def corrupt(value: object) -> object:
        if isinstance(value, list) and value:
            index = rng.randrange(len(value))
            return rng.choice(
                (
                    None,
                    [],
                    value[:-1],
                    *[[*value[:index], corrupt(value[index]), *value[index + 1 :]]] * 3,
                )
            )
        if isinstance(value, float):
            return rng.choice((None, *EDGE_CASE_DOUBLES))
        if isinstance(value, datetime):
            return rng.choice(
                (None, value + timedelta(microseconds=1), value - timedelta(days=400))
            )
        if isinstance(value, int) and value > HOUR_NS:
            boundary = value - value % (HOUR_NS * rng.choice((1, 24)))
            return rng.choice(
                (None, boundary - 1, boundary, boundary + rng.randrange(150_000_000))
            )
        return rng.choice((None, 0, -1)) if isinstance(value, int) else None

    for name in TABLE_SCHEMAS:
        if name in FIXED_TABLES:
            shutil.copyfile(
                table_path(source_dir, name), table_path(str(target_dir), name)
            )
            continue
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        for row in rows:
            # Seed from the row content so that duplicate rows are corrupted identically and remain duplicates.
            rng.seed(f"{seed}{row}")
            for column, value in row.items():
                if column not in INTACT_COLUMNS and rng.random() < CORRUPTION_RATE:
                    row[column] = corrupt(value)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(str(target_dir), name)
        )
    return str(target_dir)
