"""Declared schemas of the input tables, as mappings from column name to Spark type."""

SECTORS = ("west", "north", "east", "south")
NOISE_FILTERS = (
    "preprocessing",
    "rts_noise",
    "ghost_noise",
    "hybrid",
    "jitter_noise",
    "stc",
)
FILTER_COLUMNS = {name: f"{name}_filter_probability" for name in NOISE_FILTERS}

# Sort order for deduplication: when a flash or group is delivered more than once, the last delivery is current.
DELIVERY_ORDER = ("received_at", "file_id")
# Column identifying the run that fetched a file or an observation.
FETCH_RUN = "fetch_run"
# Column identifying a saved row's origin: the start, in nanoseconds, of the raw day, hour or minute it came from.
ORIGIN_COLUMN = "raw_period_ns"

# Per-sector array columns of an event file, with one element per event or per frame.
EVENT_VARIABLES = {
    "epoch_time": "bigint",
    "time_offset": "bigint",
    "latitude": "double",
    "longitude": "double",
    "radiance": "double",
    "central_pixel_detector_row": "int",
    "central_pixel_detector_column": "int",
    "group_no": "int",
}
FRAME_VARIABLES = {"frame_temperature": "double"}


def sector_list(variable: str, sector: str) -> str:
    """Return the name of the array column that holds a variable for one camera sector."""
    return f"{variable}_{sector}_sector"


_POSITION_COLUMNS = {"latitude": "double", "longitude": "double"}
_COVERAGE_COLUMNS = {"start_time": "timestamp_ntz", "end_time": "timestamp_ntz"}
FLASH_MEASURES = {
    "radiance": "double",
    "flash_duration": "int",
    "flash_footprint": "int",
    "number_of_groups": "int",
    "number_of_events": "int",
}

TABLE_SCHEMAS = {
    "raw_flashes": {
        "flash_id": "bigint",
        "file_id": "bigint",
        "cycle_id": "bigint",
        "flash_time": "bigint",
        **_POSITION_COLUMNS,
        **FLASH_MEASURES,
        "received_at": "timestamp_ntz",
    },
    "raw_groups": {
        "group_id": "bigint",
        "flash_id": "bigint",
        "file_id": "bigint",
        "cycle_id": "bigint",
        "group_no": "int",
        "group_time": "bigint",
        **_POSITION_COLUMNS,
        "radiance": "double",
        "number_of_events": "int",
        "received_at": "timestamp_ntz",
    },
    "raw_event_chunks": {
        "file_id": "bigint",
        "chunk_no": "int",
        "cycle_id": "bigint",
        "crs": "string",
        **{
            sector_list(variable, sector): f"array<{element_type}>"
            for sector in SECTORS
            for variable, element_type in (EVENT_VARIABLES | FRAME_VARIABLES).items()
        },
    },
    "detector_events": {
        "event_id": "bigint",
        "file_id": "bigint",
        "cycle_id": "bigint",
        "sector": "string",
        "event_chunk_id": "int",
        "local_frame_index": "int",
        "integration_start_time": "bigint",
        "integration_frame_index": "int",
        **_POSITION_COLUMNS,
        "central_pixel_detector_row": "int",
        "central_pixel_detector_column": "int",
        **dict.fromkeys(FILTER_COLUMNS.values(), "int"),
        "pixel_radiance": "array<array<double>>",
        "pixel_background_radiance": "array<array<double>>",
    },
    "saved_flashes": {
        "flash_id": "bigint",
        "saved_file": "string",
        "time_ns": "bigint",
        **_POSITION_COLUMNS,
        **FLASH_MEASURES,
    },
    "lut_native": {
        "src_id": "bigint",
        "month_no": "int",
        "lon": "double",
        "lat": "double",
        "new_lon_ice": "double",
        "new_lat_ice": "double",
        "temporal_shift": "double",
    },
    "remote_products": {
        "product_name": "string",
        "collection_code": "string",
        **_COVERAGE_COLUMNS,
        "size_kb": "bigint",
        "published_at": "timestamp_ntz",
    },
    "local_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        **_COVERAGE_COLUMNS,
        "size_kb": "bigint",
        "landed_at": "timestamp_ntz",
    },
    "zip_archives": {
        "archive_id": "bigint",
        "zip_path": "string",
        "zip_bytes": "binary",
        "landed_at": "timestamp_ntz",
    },
    "run_requests": {
        "request_id": "bigint",
        "product": "string",
        "period_text": "string",
        "in_dir": "string",
        "ll_box": "array<double>",
        "rc_box": "array<int>",
        "sectors": "array<string>",
        "save_output": "boolean",
        "submitted_at": "timestamp_ntz",
    },
    "product_registry": {
        "product": "string",
        "collection_code": "string",
        "name_pattern": "string",
    },
    "camera_outlines": {
        "sector": "string",
        "vertices": "array<struct<lon:double,lat:double>>",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
