"""Numeric helpers. Spark orders NaN above every number, so measurements need explicit NaN handling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, when
from pyspark.sql.types import ArrayType, DataType, DoubleType

from fulmen.functions.sql import floor_div_sql


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_not_null_or_nan(value: str) -> Column:
    """Test whether a value is neither null nor NaN."""
    return F.expr(f"{value} IS NOT NULL AND NOT isnan({value})")


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < math.inf


def is_measure(name: str) -> Column:
    """Test whether a measurement is finite and non-negative. The instrument encodes missing values as NaN or -1."""
    return (col(name) >= 0) & is_finite(name)


def sum_valid_measures(name: str) -> Column:
    """Sum the valid measurements in a group, returning 0 if none are valid."""
    return F.sum(when(is_measure(name), col(name)).otherwise(0.0))


def floor_div(value: str, divisor: int) -> Column:
    """Apply integer floor division, which stays exact for 64-bit values that a double cannot represent."""
    return F.expr(floor_div_sql(value, divisor))


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, including inside (nested) arrays."""

    def nan_to_null_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            return f"transform({expr}, element -> {nan_to_null_sql('element', data_type.elementType)})"
        return f"nanvl({expr}, NULL)" if isinstance(data_type, DoubleType) else expr

    return df.selectExpr(
        *[
            f"{nan_to_null_sql(f'`{field.name}`', field.dataType)} AS `{field.name}`"
            for field in df.schema
        ]
    )
