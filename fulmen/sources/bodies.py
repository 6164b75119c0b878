"""Data files in text form: a header line and comma-separated observations, in a layout of their own."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    posexplode_outer,
    replace,
    split,
    when,
)

from fulmen.functions.sql import struct_sql
from fulmen.sources.registry import EVENTS, FLASHES, GROUPS, NAME_PATTERNS
from fulmen.sources.schemas import SECTORS

_NULL_VALUES = ("", "nan")
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LINE_KEY = ["archive_id", "member_name", "line_no"]


class Field(NamedTuple):
    """A field parsed from the first column whose name matches the SQL LIKE pattern `header`."""

    header: str
    pattern: str = _DECIMAL_PATTERN
    data_type: str = "double"
    required: bool = True


class BodySchema(NamedTuple):
    """The fields shared by these products' bodies. A body belongs to the first product whose name pattern matches."""

    products: Sequence[str]
    fields: dict[str, Field]


_MEASURE_FIELDS = {
    "latitude": Field("%latitude%"),
    "longitude": Field("%longitude%"),
    "radiance": Field("radiance", required=False),
}
FLASH_AND_GROUP_BODY_SCHEMA = BodySchema(
    (FLASHES, GROUPS),
    {"time_ns": Field("%time%", _INTEGER_PATTERN, "bigint"), **_MEASURE_FIELDS},
)
EVENT_BODY_SCHEMA = BodySchema(
    (EVENTS,),
    {
        "sector": Field("sector", "|".join(SECTORS), "string"),
        "epoch_time": Field("epoch_time", _INTEGER_PATTERN, "bigint"),
        "time_offset": Field("time_offset", _INTEGER_PATTERN, "bigint"),
        **_MEASURE_FIELDS,
    },
)


def parse_bodies(
    bodies: DataFrame, schema: BodySchema, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the bodies of the schema's products into one row per line; `malformed` holds any unparseable line.

    Columns are resolved from each body's own header. A body that is missing a required column yields no rows.
    The `extra_cols` of a body are passed through to each of its rows.
    """
    values = {}
    is_malformed = array_size("texts") != col("layout.width")
    for name, field in schema.fields.items():
        text = expr(f"coalesce(get(texts, layout.{name}), '')")
        values[name] = when(
            text.rlike(rf"\A(?:{field.pattern})\z"), text.try_cast(field.data_type)
        )
        is_malformed |= isnull(name) & ~text.isin(*_NULL_VALUES)
    parsed = (
        _explode_lines(bodies, schema, extra_cols)
        .withColumn("texts", split("line", ","))
        .withColumns(values)
    )
    return parsed.select(
        *_LINE_KEY,
        *extra_cols,
        "product",
        *values,
        when(is_malformed, col("line")).alias("malformed"),
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnull("malformed")).drop("malformed")


def malformed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnotnull("malformed")).select(
        *_LINE_KEY, col("malformed").alias("line")
    )


def _explode_lines(
    bodies: DataFrame, schema: BodySchema, extra_cols: Sequence[str]
) -> DataFrame:
    """Return one row per data `line`, with a `layout` of the column count and each field's index (-1 if missing)."""
    matches = [
        when(col("member_name").contains(NAME_PATTERNS[product]), product)
        for product in schema.products
    ]
    text = replace(
        make_valid_utf8(col("content").cast("string")), lit("\r\n"), lit("\n")
    )
    field_indexes = {
        name: f"int(array_position(transform(header, title -> title LIKE '{field.header}'), true) - 1)"
        for name, field in schema.fields.items()
    }
    has_required_cols = " AND ".join(
        f"layout.{name} >= 0" for name, field in schema.fields.items() if field.required
    )
    data_lines = (
        "slice(lines, 2, array_size(lines) - 1 - int(element_at(lines, -1) = ''))"
    )
    body_cols = ["archive_id", "member_name", *extra_cols, "product", "layout"]
    return (
        bodies.withColumns({"product": coalesce(*matches), "lines": split(text, "\n")})
        .filter(isnotnull("product"))
        .withColumn("header", expr("split(lines[0], ',')"))
        .withColumn(
            "layout", expr(struct_sql(field_indexes | {"width": "array_size(header)"}))
        )
        .withColumn("lines", expr(f"IF({has_required_cols}, {data_lines}, NULL)"))
        .select(*body_cols, posexplode_outer("lines").alias("place", "line"))
        .filter(isnotnull("line"))
        .withColumn("line_no", col("place") + 1)
    )
