"""UTC time arithmetic on column names or SQL expressions.

Observation times are BIGINT nanoseconds since the Unix epoch, because Spark timestamps only have microsecond precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fulmen.functions.sql import floor_div_sql

MICROSECOND_NS = 1_000
MILLISECOND_NS = 1_000_000
SECOND_NS = 1_000_000_000
MINUTE_NS = 60 * SECOND_NS
HOUR_NS = 60 * MINUTE_NS
DAY_NS = 24 * HOUR_NS

SECOND_US = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(time_ns: str) -> Column:
    return expr(f"date_from_unix_date(int({floor_div_sql(time_ns, DAY_NS)}))")


def hour_of_day(time_ns: str) -> Column:
    return expr(f"int(pmod({time_ns}, {DAY_NS}) div {HOUR_NS})")


def from_micros(micros: str | int) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ."""
    return expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * ({micros})")


def to_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return expr(f"bigint(CAST({timestamp} - {_EPOCH} AS DECIMAL(19, 6)) * {SECOND_US})")


def utc_timestamp(time_ns: str) -> Column:
    """Convert epoch nanoseconds to TIMESTAMP_NTZ, rounding down to the microsecond."""
    return from_micros(floor_div_sql(time_ns, MICROSECOND_NS))


def slot_start(slot_index: str, width_ns: int) -> Column:
    """Return the TIMESTAMP_NTZ start of the time slot with index `floor_div(time_ns, width_ns)`."""
    return from_micros(f"{slot_index} * {width_ns // MICROSECOND_NS}")


def time_summary_aggs() -> list[Column]:
    """Aggregates: the number of observations and their first and last `time_ns`."""
    return [
        count("*").alias("n_obs"),
        F.min("time_ns").alias("first_time_ns"),
        F.max("time_ns").alias("last_time_ns"),
    ]


def merge_time_summary_aggs() -> list[Column]:
    """Return aggregates that merge partial results of `time_summary_aggs`."""
    return [
        F.sum("n_obs").alias("n_obs"),
        F.min("first_time_ns").alias("first_time_ns"),
        F.max("last_time_ns").alias("last_time_ns"),
    ]
