"""Bin packing of document pieces into training sequences, without splitting any piece further.

Spark computes a histogram of piece lengths, and `plan_sequences` turns it into packing patterns. Spark then numbers
the pieces of each length, and the row number determines each piece's slot. The whole corpus is therefore packed as
a single problem, while each task only processes its own partition.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct, when

from fulmen.llm.packing_plan import Pattern, plan_sequences
from fulmen.operators.ordering import with_row_number
from fulmen.sources.workspace import drop_materialized, materialize

_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first", "last", "first_sequence", "each", "first_offset"],
        pa.int64(),
    )
)


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_fraction: float = 1 / 4
) -> DataFrame:
    """Assign a `sequence_id` and a contiguous `offset` within that sequence to each (`doc_id`, `piece`, `length`) row.

    Pieces up to `small_fraction` of the capacity are treated as small. Increasing `groups` reduces rounding waste but
    slows planning. Other columns pass through; existing `sequence_id` and `offset` columns are replaced. Pieces of equal
    length are placed in (`doc_id`, `piece`) order. Duplicate rows each get a slot, and null ids are treated like any other.
    Raises ValueError if a length is null or outside 1 to `capacity`. Empty input produces empty output.
    """
    rows = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        rows.select(col("length").cast("long"), struct("*").alias("row")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    patterns = plan_sequences(
        histogram, capacity, groups, int(capacity * small_fraction)
    )
    # Safe to broadcast: there are only a few patterns per length and group, regardless of the number of pieces.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(_generate_slots(patterns)), _SLOT_SCHEMA)
        )
    )
    numbered = with_row_number(
        materialized, "number", ["row.doc_id", "row.piece"], ["length"]
    )
    drop_materialized(materialized)
    return (
        numbered.join(slots, "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) DIV each AS sequence_id",
            "first_offset + (number - first) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training sequences: `sequence_id`, concatenated token `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[dict[str, int]]:
    """Yield one slot per pattern run: its row number range, starting position, and pieces per sequence (`each`)."""
    assigned_counts, first_sequence = Counter(), 0
    for count, runs in patterns:
        offset = 0
        for length, per_sequence in runs:
            first = assigned_counts[length] + 1
            last = assigned_counts[length] + count * per_sequence
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (length, first, last, first_sequence, per_sequence, offset),
                )
            )
            assigned_counts[length], offset = last, offset + per_sequence * length
        first_sequence += count
