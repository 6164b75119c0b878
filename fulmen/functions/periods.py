"""Periods as users type them: `YYYYMMDD[HH[MM[SS]]]`, or two such stamps joined by `..`.

`Period` reads one argument; `period_fields` applies the same rules to a column of texts.
"""

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

from fulmen.functions.sql import floor_div_sql
from fulmen.functions.times import (
    DAY_NS,
    HOUR_NS,
    MICROSECOND_NS,
    MINUTE_NS,
    SECOND_NS,
    from_micros,
)

_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{8}(?:(?:[01][0-9]|2[0-3])(?:[0-5][0-9]){0,2})?"
_PERIOD_PATTERN = rf"({_TIMESTAMP_PATTERN})(?:\.\.({_TIMESTAMP_PATTERN}))?"
_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
_EPOCH = datetime(1970, 1, 1)
_MAX_NS = 2**63 - 1

SAVED_SUFFIX = "_corrected"


@dataclass(frozen=True)
class TimeUnit:
    """A calendar unit, the number of digits that name one, and its length."""

    name: str
    digits: int
    length_ns: int

    def label(self, time_ns: str) -> Column:
        """The stamp of the unit that holds the time. It is computed, as formatting would apply a time zone."""
        day = f"date_from_unix_date(int({floor_div_sql(time_ns, DAY_NS)}))"
        second = f"(pmod({time_ns}, {DAY_NS}) div {SECOND_NS})"
        date_digits = f"year({day}) * 10000L + month({day}) * 100 + day({day})"
        clock_digits = (
            f"{second} div 3600 * 10000 + {second} div 60 % 60 * 100 + {second} % 60"
        )
        return expr(
            f"left(string(({date_digits}) * 1000000 + {clock_digits}), {self.digits})"
        )

    def stamp(self, number: int) -> str:
        """The stamp of the unit that so many units since 1970 precede."""
        return _ns_to_datetime(number * self.length_ns).strftime(_TIMESTAMP_FORMAT)[
            : self.digits
        ]


DAY = TimeUnit("day", 8, DAY_NS)
HOUR = TimeUnit("hour", 10, HOUR_NS)
MINUTE = TimeUnit("minute", 12, MINUTE_NS)
SECOND = TimeUnit("second", 14, SECOND_NS)
TIME_UNITS = (DAY, HOUR, MINUTE, SECOND)
SAVABLE_UNITS = (DAY, HOUR, MINUTE)


@dataclass(frozen=True)
class Period:
    """A UTC period, start included and end excluded. `unit` is None for a free range."""

    text: str
    start_ns: int
    end_ns: int
    unit: TimeUnit | None

    @classmethod
    def parse(cls, text: str) -> "Period":
        match = re.fullmatch(_PERIOD_PATTERN, text)
        if not match:
            raise ValueError(
                f"Period {text!r} is neither YYYYMMDD[HH[MM[SS]]] nor two of these joined by '..'"
            )
        first, last = match.groups()
        start_ns = _parse_timestamp_ns(first)
        if last:
            return cls(text, start_ns, _parse_timestamp_ns(last), None)
        unit = next(unit for unit in TIME_UNITS if unit.digits == len(first))
        return cls(text, start_ns, start_ns + unit.length_ns, unit)

    @property
    def start_date(self) -> date:
        return _ns_to_datetime(self.start_ns).date()

    @property
    def last_date(self) -> date:
        return _ns_to_datetime(max(self.start_ns, self.end_ns - 1)).date()

    def savable_unit(self) -> TimeUnit:
        """The period's unit; a range or a single second has no data set name and is refused."""
        if self.unit not in SAVABLE_UNITS:
            raise ValueError(
                f"Only a whole day, hour or minute can be saved, not {self.text!r}"
            )
        return self.unit

    def numbers(self, unit: TimeUnit) -> range:
        """The units that make up the period, counted from 1970."""
        return range(self.start_ns // unit.length_ns, self.end_ns // unit.length_ns)

    def reach(self, margin_ns: int = 0) -> tuple[int, int]:
        """The first and the last nanosecond of the period, widened by `margin_ns` at both ends."""
        ends = self.start_ns - margin_ns, self.end_ns + margin_ns - 1
        return tuple(max(-_MAX_NS, min(end, _MAX_NS)) for end in ends)

    def holds(self, time_ns: str, margin_ns: int = 0) -> Column:
        """Whether the time lies within `reach`."""
        return col(time_ns).between(*self.reach(margin_ns))

    def overlaps(self, start_time: str, end_time: str) -> Column:
        """Whether the time between two timestamps without zone shares more than an instant with the period."""
        start, end = (
            from_micros(bound // MICROSECOND_NS)
            for bound in (self.start_ns, self.end_ns)
        )
        return (col(start_time) < end) & (col(end_time) > start)


def _parse_timestamp_ns(stamp: str) -> int:
    try:
        moment = datetime.fromisoformat(f"{stamp[:8]}T{stamp[8:]:0<6}")
    except ValueError as error:
        raise ValueError(f"{stamp!r} is not a real date") from error
    return (moment - _EPOCH) // timedelta(seconds=1) * SECOND_NS


def _ns_to_datetime(time_ns: int) -> datetime:
    return _EPOCH + timedelta(seconds=time_ns // SECOND_NS)


def parse_timestamp(stamp: Column) -> Column:
    """The time that a well-formed stamp names; null for an empty text or a date that does not exist."""
    padded = rpad(stamp, SECOND.digits, "0")
    iso = regexp_replace(padded, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    return iso.try_cast("timestamp_ntz")


def parse_period_columns(text: str) -> dict[str, Column]:
    """`kind` (a unit's name, 'range' or 'invalid'), `period_start` and `period_end` of period texts."""
    first, last = (
        regexp_extract(text, rf"\A{_PERIOD_PATTERN}\z", group) for group in (1, 2)
    )
    start = parse_timestamp(first)
    kind = when(last != "", "range")
    end = when(last != "", parse_timestamp(last))
    for unit in TIME_UNITS:
        is_unit = length(text) == unit.digits
        kind = kind.when(is_unit, unit.name)
        end = end.when(is_unit, start + expr(f"INTERVAL 1 {unit.name}"))
    valid = start.isNotNull() & end.isNotNull()
    return {
        "kind": when(valid, kind).otherwise("invalid"),
        "period_start": when(valid, start),
        "period_end": when(valid, end),
    }


def is_savable(kind: str) -> Column:
    return col(kind).isin([unit.name for unit in SAVABLE_UNITS])


def saved_name(name_pattern: Column, stamp: Column) -> Column:
    """The name of the data set that holds one product's corrected period."""
    return concat(name_pattern, stamp, lit(SAVED_SUFFIX))
