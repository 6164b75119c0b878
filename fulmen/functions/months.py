"""Linear interpolation between monthly tables, each anchored on the 15th of its month."""

from collections.abc import Iterable
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONTHS = tuple(range(1, 13))
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


class YearWrapMode(Enum):
    """How dates between December 15 and January 15 are weighted."""

    # Both anchors are taken from the date's own year, which extrapolates slightly. Existing stores use this.
    SAME_YEAR = "same_year"
    # The anchors are the 15ths before and after the date, 31 days apart.
    CALENDAR = "calendar"


def required_months_for_range(start_date: date, end_date: date) -> list[int]:
    """Return the months needed to interpolate every date from `start_date` to `end_date`, inclusive."""
    return required_months_for_dates(
        start_date + timedelta(offset)
        for offset in range(min(max((end_date - start_date).days, 0), 366) + 1)
    )


def required_months_for_dates(dates: Iterable[date]) -> list[int]:
    """Return the months needed to interpolate the given dates."""
    unwrapped_months = {
        day.month + offset
        for day in dates
        for offset in (-(day.day < 15), day.day > 15)
    }
    return sorted({(month - 1) % 12 + 1 for month in unwrapped_months})


def month_interpolation_columns(
    date_col: str, year_wrap: YearWrapMode = YearWrapMode.SAME_YEAR
) -> dict[str, Column]:
    """Return a date's enclosing months, the days `elapsed` since `month_a`'s 15th and the `span` to `month_b`'s.

    On the 15th, both months equal the date's month, `elapsed` is 0 and `span` is set to 1.
    """
    mid_month = f"date_add({date_col}, 15 - day({date_col}))"
    anchor_a, anchor_b = (
        f"add_months({mid_month}, -int(day({date_col}) < 15))",
        f"add_months({mid_month}, int(day({date_col}) > 15))",
    )
    if year_wrap is YearWrapMode.SAME_YEAR:
        anchor_a, anchor_b = (
            f"make_date(year({date_col}), month({anchor}), 15)"
            for anchor in (anchor_a, anchor_b)
        )
    return {
        "month_a": expr(f"month({anchor_a})"),
        "month_b": expr(f"month({anchor_b})"),
        "elapsed": expr(f"datediff({date_col}, {anchor_a})"),
        "span": expr(f"IF(day({date_col}) = 15, 1, datediff({anchor_b}, {anchor_a}))"),
    }


def interpolate_monthly(value_a: str, value_b: str) -> Column:
    """Interpolate between two monthly values using `elapsed` and `span` from `month_interpolation_columns`."""
    return expr(f"({value_b} - {value_a}) / span * elapsed + {value_a}")


def calendar_day(date_col: str) -> Column:
    """Return the day of year, plus 1,000 in leap years. Dates with the same key have the same interpolation weights."""
    year = f"year({date_col})"
    return expr(
        f"dayofyear({date_col}) + IF({year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0), 1000, 0)"
    )
