"""Helpers for composing array expressions using only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, flatten, transform, when


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    return flatten(transform(items, func))


def find_positions(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the elements that satisfy `predicate`."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item), index + 1))
    )
