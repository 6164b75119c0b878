"""Helpers for adding columns defined by large expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def with_columns_no_inline(df: DataFrame, expressions: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression once instead of inlining it downstream.

    Spark would otherwise inline the expressions into every later filter, and whole-stage codegen would fuse all steps
    into one method. The JVM does not JIT-compile methods over 8,000 bytes, which makes them about 40 times slower.
    Unpivoting a single column prevents both, while still allowing column pruning and pushdown of other predicates.
    """
    packed = df.withColumn(
        "_packed", struct(*[expr.alias(name) for name, expr in expressions.items()])
    )
    output_columns = dict.fromkeys([*df.columns, *expressions])
    unpivoted = packed.unpivot("*", "_packed", "_label", "_settled")
    return unpivoted.selectExpr(
        *[
            f"_settled.`{name}`" if name in expressions else f"`{name}`"
            for name in output_columns
        ]
    )
