"""Parsing of product and file names.

Catalogue products are named `<prefix>--..._<created>_<start>_<end>_<counter>_0000`, with 14-digit timestamps
and a four-digit daily cycle counter. Their data files end in `<counter>_<chunk>.nc` instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    substring,
    substring_index,
    when,
    xxhash64,
)

from fulmen.functions.periods import parse_timestamp

# Patterns for name components. `\z` is used because `$` would also match before a trailing newline.
TIMESTAMP_PATTERN = r"[0-9]{14}"
PREFIX_PATTERN = r"(?s)\A(.*?--)"
PRODUCT_COUNTER_PATTERN = r"_([0-9]{4})_0000\z"
FILE_SUFFIX_PATTERN = r"(?s)\A([0-9]{4})_.{4}\.nc\z"
FILE_SUFFIX_LENGTH = 12
DATE_CANDIDATE_PATTERN = r"(?=([0-9]{8}))"
SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9+,=._~-]{0,250}\z"

# Composite key for one cycle of one station's product, both in the catalogue and on disk.
CYCLE_KEY = ["prefix", "date_text", "counter"]


def base_name(path: str) -> Column:
    return substring_index(path, "/", -1)


def _extract_timestamp(name: str, index: int) -> Column:
    return get(regexp_extract_all(name, lit(TIMESTAMP_PATTERN), 0), index)


def extract_creation_timestamp(name: str) -> Column:
    return _extract_timestamp(name, 0)


def data_date(name: str) -> Column:
    """Extract the YYYYMMDD part of the data start timestamp, or null if that timestamp is missing."""
    return substring(_extract_timestamp(name, 1), 1, 8)


def parse_time_coverage(name: str) -> dict[str, Column]:
    """Parse `start_time` and `end_time` from a name's second and third timestamps; null if missing or invalid."""
    return {
        "start_time": parse_timestamp(_extract_timestamp(name, 1)),
        "end_time": parse_timestamp(_extract_timestamp(name, 2)),
    }


def file_id(file_name: str) -> Column:
    """Return a fetched or loaded file's id: stable across runs and jobs, and negative, unlike sequential ids."""
    return xxhash64(file_name).bitwiseOR(-(2**63))


def cycle_id(file_name: str) -> Column:
    """Return an id shared by all fetched or loaded files of one station's cycle, regardless of product."""
    cycle_fields = file_cycles(file_name)
    # The part of the prefix before '+' identifies the station; the rest differs between a cycle's products.
    return xxhash64(
        substring_index(cycle_fields["prefix"], "+", 1),
        data_date(file_name),
        cycle_fields["counter"],
    )


def safe_archive_name(zip_name: Column) -> Column:
    """Return an archive's on-disk name: the original if it is portable across file systems, otherwise its hash."""
    return when(zip_name.rlike(SAFE_FILE_NAME_PATTERN), zip_name).otherwise(
        concat(sha2(zip_name, 256), lit(".zip"))
    )


def name_status(name: str) -> Column:
    """Validate a product's base name, returning 'ok' or the first reason it cannot be matched to local files."""
    return (
        when(data_date(name).isNull(), "few_stamps")
        .when(~col(name).rlike(PRODUCT_COUNTER_PATTERN), "no_counter")
        .when(~col(name).contains("--"), "no_prefix")
        .otherwise("ok")
    )


def parse_cycle_key(name: str) -> dict[str, Column]:
    """Parse the cycle key columns from a well-formed product base name."""
    return {
        "prefix": regexp_extract(name, PREFIX_PATTERN, 1),
        "date_text": data_date(name),
        "counter": regexp_extract(name, PRODUCT_COUNTER_PATTERN, 1),
    }


def file_cycles(file_name: str) -> dict[str, Column]:
    """Extract `prefix`, `counter` and all candidate `dates` from a file name; `dates` is null for non-data files.

    The date can appear anywhere between the prefix and the counter. Listing every eight-digit substring there turns
    that wildcard match into an equi-join.
    """
    name = col(file_name)
    counter = regexp_extract(
        right(name, lit(FILE_SUFFIX_LENGTH)), FILE_SUFFIX_PATTERN, 1
    )
    prefix_length = instr(name, "--") + 1
    infix = name.substr(
        prefix_length + 1, length(name) - prefix_length - FILE_SUFFIX_LENGTH
    )
    candidate_dates = array_distinct(
        regexp_extract_all(infix, lit(DATE_CANDIDATE_PATTERN), 1)
    )
    return {
        "prefix": left(name, prefix_length),
        "counter": counter,
        "dates": when(name.contains("--") & (counter != ""), candidate_dates),
    }
