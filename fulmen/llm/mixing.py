"""Mix sources to target weights using balanced sampling with the cube method.

All documents in a source have the same expected number of copies. Each gets the integer part of that number, and the
fractional part is its inclusion probability for one extra copy. The flight phase moves these probabilities in a random
walk that preserves their expectations and the source's word and document totals, with each step rounding one of them
to 0 or 1. Tasks run the flight phase on blocks of a source independently. The few undecided documents from each block
are then pooled and the process repeats, until few enough remain per source for the landing phase. See Deville and
Tille, "Efficient Balanced Sampling: The Cube Method" (2004).
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sha2,
    struct,
    substring,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from fulmen.llm.words import WORD_PATTERN
from fulmen.operators.ordering import with_row_number
from fulmen.operators.skew import HotKeys
from fulmen.sources.workspace import materialize, tidy_scope

# The flight phase leaves this many documents undecided per block, or up to two fewer. The landing phase enumerates
# all their outcomes.
LANDING_SIZE = 10
# Landing phase cost of each extra or missing document, as a fraction of the mean document size in words.
DOCUMENT_PENALTY = 0.1
# A source's final block is resampled until the relative error in its word count is within this tolerance, for at most
# MAX_FLIGHT_ROUNDS attempts.
LANDING_TOLERANCE = 0.01
MAX_FLIGHT_ROUNDS = 8


@dataclass(frozen=True)
class MixConfig:
    """Allocates `share` of the total word count to sources by weight, capping each at `max_epochs` times its size.

    The excess from capped sources is redistributed by weight among the others. `weights` is either a DataFrame
    (source, weight), in which unlisted sources have weight 0, or a sequence of weights assigned round-robin to the
    sources in code point order, nulls last.

    A source's last undecided documents are rounded to minimize the deviation from its target. This biases their
    inclusion probabilities, especially when one document is much larger than the rest. With `keep_probabilities`, all
    inclusion probabilities are preserved exactly, and a source may miss its target by up to one of its documents.
    """

    weights: DataFrame | Sequence[float]
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    block_size: int = 1_000
    keep_probabilities: bool = False


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size` in words, `source_size`, the source's `target`, `taken`, `copies` and `source` per row.

    Each source's sampled word count (`taken`) and, secondarily, its document count are as close to their targets as
    the landing phase allows. Inclusion probabilities are biased only in a source's final block, and only to meet those
    targets. The result depends only on the rows and the seed, not on row order or partitioning.

    Documents are never split, so one that is larger than the rest of its source can cause an error of up to half its
    size. A null source is treated as a separate source. Null or empty text has size 0. Exact duplicate rows are all
    counted, and their copies are distributed evenly among them. Other columns are used only to identify duplicates.
    Empty input produces empty output.
    """
    expanded_df = _sample_documents(documents, config).withColumn(
        "place", explode(expr("sequence(0, n_rows - 1)"))
    )
    plan_df = expanded_df.withColumn("copies", expr("(copies + place) DIV n_rows"))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with each input row unchanged and repeated as many times as `plan_mix` specifies."""
    sampled_df = _sample_documents(documents, config)
    keyed_df = documents.select(_unit().alias("unit"), struct("*").alias("row"))
    if not sampled_df.filter("n_rows > 1").isEmpty():
        keyed_df = keyed_df.dropDuplicates(["unit"])
    selected_df = keyed_df.join(
        sampled_df.filter("copies > 0").select("unit", "copies"), "unit"
    )
    return selected_df.select("row", explode(expr("sequence(1, copies)"))).select(
        "row.*"
    )


def fly(
    chances: np.ndarray,
    sizes: np.ndarray,
    random: np.random.Generator,
    until: int = LANDING_SIZE,
) -> np.ndarray:
    """Run the flight phase, rounding all but at most `until` inclusion probabilities to 0 or 1.

    Preserves their expectations, their sum and their size-weighted sum. Each step targets the largest undecided
    document, so that small ones are left for the landing phase.
    """
    chances = chances.copy()
    undecided = np.argsort(-sizes, kind="stable")
    while len(undecided := undecided[_is_open(chances[undecided])]) > until:
        chances[undecided] = _step(
            chances[undecided],
            _null_space_direction(chances[undecided], sizes[undecided]),
            random,
        )
    return chances


def run_landing_phase(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities to the outcome closest to the expected word and document counts."""
    chances, undecided = chances.copy(), np.flatnonzero(_is_open(chances))
    outcomes = (
        random.permutation(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
        & 1
    )
    deviations = outcomes - chances[undecided]
    doc_count_errors = np.floor(np.abs(deviations.sum(axis=1)) + 1e-6)
    costs = (
        np.abs(deviations @ sizes[undecided])
        + DOCUMENT_PENALTY * sizes.mean() * doc_count_errors
    )
    chances[undecided] = outcomes[costs.round(6).argmin()]
    return chances


def fly_and_land(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round all probabilities by running the flight and landing phases, and return the best attempt.

    Retries while the word count error exceeds the tolerance, which can happen when one document dominates.
    """
    attempts = []
    while len(attempts) < MAX_FLIGHT_ROUNDS:
        outcome = run_landing_phase(fly(chances, sizes, random), sizes, random)
        attempts.append((abs((outcome - chances) @ sizes), outcome))
        if attempts[-1][0] <= LANDING_TOLERANCE * (chances @ sizes):
            break
    return min(attempts, key=lambda attempt: attempt[0])[1]


def fly_to_the_end(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round all probabilities without bias, relaxing the document count constraint first and then the word count."""
    chances = fly(chances, sizes, random, until=2)
    while len(undecided := np.flatnonzero(_is_open(chances))):
        can_balance_words = len(undecided) == 2 and sizes[undecided].all()
        indices, direction = (
            (undecided, sizes[undecided[::-1]] * [1, -1])
            if can_balance_words
            else (undecided[:1], np.ones(1))
        )
        chances[indices] = _step(chances[indices], direction, random)
    return chances


def _step(
    chances: np.ndarray, direction: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Take a random step along or against `direction` to a face of the unit cube, preserving the expectation."""
    forward = _max_step_size(chances, direction)
    backward = _max_step_size(chances, -direction)
    updated = chances + direction * (
        forward if random.random() * (forward + backward) < backward else -backward
    )
    return np.where(np.abs(updated - updated.round()) < 1e-9, updated.round(), updated)


def _is_open(chances: np.ndarray) -> np.ndarray:
    return (chances > 0) & (chances < 1)


def _null_space_direction(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that preserves both the sum and the size-weighted sum of the probabilities.

    In the general case, the first component is 1 and the others offset it, weighted by their variance.
    """
    if sizes[1] == sizes[-1]:
        return np.pad([1.0, -1.0], (len(sizes) - 2, 0))
    weights = chances[1:] * (1 - chances[1:])
    weights /= weights.sum()
    deviations = sizes - weights @ sizes[1:]
    return np.append(
        1,
        -weights
        * (1 + deviations[0] * deviations[1:] / (weights @ deviations[1:] ** 2)),
    )


def _max_step_size(chances: np.ndarray, direction: np.ndarray) -> float:
    """Return the largest step along `direction` that keeps the probabilities within the unit cube."""
    return 1 / max((direction / (1 - chances)).max(), (-direction / chances).max())


def _unit() -> Column:
    """Return the sampling unit key, a hash of the whole row, so that identical rows are sampled together."""
    return unhex(substring(sha2(to_json(struct("*")), 256), 1, 32))


def _stratum_key() -> Column:
    """Encode the source as a non-null key that sorts null sources last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "stratum"
    )


def _sample_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct input row (`unit`), with the total `copies` sampled for its `n_rows` occurrences."""
    if config.block_size < 4 * LANDING_SIZE:
        raise ValueError(f"A block must hold at least {4 * LANDING_SIZE} documents")
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    keyed_df = documents.select(
        _unit().alias("unit"),
        _stratum_key(),
        "doc_id",
        "source",
        word_count.alias("size"),
    )
    with tidy_scope(documents.sparkSession) as keep:
        units_df = materialize(
            keyed_df.groupBy(keyed_df.columns).agg(count("*").alias("n_rows")),
            "mix-units",
        )
        source_aggs = count("*").alias("n"), F.sum(col("size") * col("n_rows")).alias(
            "source_size"
        )
        sources_df = _with_targets(
            materialize(units_df.groupBy("stratum").agg(*source_aggs), "sources"),
            config,
        )

        expected_copies = col("n_rows") * coalesce(
            try_divide("target", "source_size"), lit(0.0)
        )
        undecided_df = HotKeys.among(sources_df, ["stratum"]).join(
            units_df, sources_df, "unit"
        )
        undecided_df = undecided_df.withColumns(
            {
                "copies": floor(expected_copies),
                "chance": expected_copies - floor(expected_copies),
            }
        )

        decided_dfs = []
        max_source_units = sources_df.agg(F.max("n")).first()[0] or 0
        for level in itertools.count():
            # Number of a source's original sampling units that one block represents at this level.
            units_per_block = (
                config.block_size * (config.block_size // LANDING_SIZE) ** level
            )
            block_id = pmod(
                xxhash64("unit", lit(config.seed), lit(level)),
                ceil(col("n") / units_per_block),
            )
            blocks_df = undecided_df.withColumn("block", block_id)
            rounded_df = materialize(
                _run_flight_phase(blocks_df, units_per_block, config, level), "flight"
            )
            decided_dfs.append(rounded_df.filter("chance IN (0, 1)"))
            undecided_df = rounded_df.filter("chance NOT IN (0, 1)")
            if max_source_units <= units_per_block:
                break
        sampled_df = reduce(DataFrame.union, decided_dfs).withColumn(
            "copies", expr("copies + CAST(chance AS BIGINT)")
        )
        return keep(sampled_df, "mix")


def _run_flight_phase(
    blocks_df: DataFrame, units_per_block: int, config: MixConfig, level: int
) -> DataFrame:
    """Run the flight phase on each block, and also the landing phase on blocks that represent their entire source."""
    seed = (config.seed, level)
    final_sampler = fly_to_the_end if config.keep_probabilities else fly_and_land

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("unit")
        random = np.random.default_rng([*seed, *block["unit"][0].as_py()])
        sampler = final_sampler if block["n"][0].as_py() <= units_per_block else fly
        chances = sampler(block["chance"].to_numpy(), block["size"].to_numpy(), random)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(chances)
        )

    return blocks_df.groupBy("stratum", "block").applyInArrow(
        sample_block, blocks_df.schema
    )


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the shortfall of the capped ones.
    """
    sources_df = materialize(
        _with_weights(sources_df, config.weights), "weighted-sources"
    )
    cap = (col("source_size") * config.max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        required_per_weight = (
            (config.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else -math.inf
        )
        if required_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = required_per_weight


def _with_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = (
            weights.filter("weight > 0")
            .groupBy(_stratum_key())
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        return sources_df.join(weights_df, "stratum", "left").fillna(0.0, ["weight"])
    weight_array = array(*[lit(float(weight)) for weight in weights])
    numbered_df = with_row_number(sources_df, "place", ["stratum"])
    return numbered_df.withColumn(
        "weight", weight_array[((col("place") - 1) % len(weights)).cast("int")]
    ).drop("place")
