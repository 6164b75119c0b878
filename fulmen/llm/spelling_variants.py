"""Group spelling variants using a permuterm index of the vocabulary.

Each word is terminated with an end marker and expanded into all its rotations. The rotation that ends in a given
character starts with the rest of the word, called the `stem`. Once the rotations are sorted, words that differ only in
that character form a contiguous range with the same stem, and the word that lacks the character comes first in the
range, with a rotation equal to the stem. A single scan of the ranges therefore finds all words at edit distance 1. See
Garfield, "The Permuterm Subject Index" (1976), and Manning et al., "Introduction to Information Retrieval" (2008),
chapter 3.

A range contains at most one word per character of the alphabet, and produces one row per word rather than per pair.
"""

import hashlib
import itertools
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fulmen.llm.words import sanitize_text
from fulmen.operators.ordering import with_sort_key
from fulmen.operators.skew import salted_join
from fulmen.sources.workspace import materialize, tidy_scope

LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Both markers are whitespace, so they cannot occur in a word.
_END, _ABBREVIATED = " ", "\t"
# Longer prefixes and suffixes are replaced by a 128-bit digest, so that a word's rotations take linear space.
_MAX_AFFIX_LENGTH = 64
_ROTATION_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "stem": pa.string(),
        "last": pa.string(),
        "doubled": pa.bool_(),
    }
)
_ROTATION_BATCH_SIZE = 50_000

# For each word in a range, compute its neighbour count within the range and the lowest neighbour rank. Deleting either
# character of a doubled pair yields the same word, so only the first deletion is counted.
_NEIGHBOURS_SQL = """inline(concat(
    transform(longer, (word, place) -> struct(
        word.rank AS rank,
        size(longer) - 1 + int(shorter IS NOT NULL AND NOT word.doubled) AS n_near,
        least(shorter, get(longer, int(place = 0)).rank) AS nearest
    )),
    IF(shorter IS NULL, array(), array(struct(
        shorter AS rank, size(filter(longer, word -> NOT word.doubled)) AS n_near, longer[0].rank AS nearest
    )))
))"""


def extract_word_occurrences(
    documents: DataFrame, pattern: str = LETTERS_PATTERN
) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern`, with A-Z lowercased.

    Null or empty texts yield no rows, and long texts are not truncated. Duplicate rows and rows with a null id are
    processed like any other. Other columns are ignored.
    """
    words = documents.select(
        "doc_id",
        explode(regexp_extract_all(sanitize_text(), lit(pattern), 0)).alias("word"),
    )
    ascii_lowered = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII-only words, `lower` is equivalent and several times faster.
    is_ascii = octet_length("word") == length("word")
    return words.withColumn(
        "word", when(is_ascii, lower("word")).otherwise(ascii_lowered)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    word_counts = occurrences.groupBy("word").agg(
        count_if(length("word") >= min_length).alias("n")
    )
    return word_counts.where(col("n") >= max(min_count, 1))


def group_variants(vocabulary: DataFrame, ratio: float = 2) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each row from `count_words`.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. A word's `form` is
    its most frequent neighbour (ties broken by code point order), provided it is at least `ratio` times as frequent;
    otherwise `form` and `form_n` are null. Following `form` transitively gives the `root`, which identifies the group.

    Words may be any length but must not contain whitespace. Empty input yields empty output.
    """
    if ratio <= 1:
        raise ValueError("A form must be more frequent than its variants")
    with tidy_scope(vocabulary.sparkSession) as materialize_result:
        ranked = with_sort_key(
            vocabulary.select("word", "n").where("n > 0"), [desc("n"), "word"]
        )
        words = materialize(ranked.withColumnRenamed("sort_key", "rank"), "vocabulary")
        neighbours = materialize(
            _find_neighbours(build_permuterm_index(words)), "near-words"
        )

        candidates = neighbours.join(
            words.selectExpr("rank AS nearest", "word AS form", "n AS form_n"),
            "nearest",
        )
        forms = candidates.join(words, "rank").where(col("form_n") >= ratio * col("n"))
        roots = _with_roots(forms.select("rank", "word", "form", "form_n")).drop("word")

        variants = words.join(neighbours, "rank", "left").join(roots, "rank", "left")
        output_cols = (
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )
        return materialize_result(
            variants.selectExpr(*output_cols), "spelling-variants"
        )


def build_permuterm_index(words: DataFrame) -> DataFrame:
    """Return the sorted rotations of words with a `rank`, each split into its `stem` and `last` character.

    Each rotation belongs to two ranges and is emitted for both: unsplit (with an empty `last`) as the first entry of
    its own range, and as a member of its stem's range. `doubled` is true if the last character repeats the one before.
    """
    rotations = words.select("rank", "word").mapInArrow(
        _generate_rotation_batches, from_arrow_schema(_ROTATION_SCHEMA)
    )
    return rotations.repartitionByRange("stem").sortWithinPartitions("stem", "last")


def _generate_rotation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rotations = itertools.chain.from_iterable(
        itertools.starmap(_generate_rotations, rows)
    )
    for chunk in itertools.batched(rotations, _ROTATION_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), _ROTATION_SCHEMA)


def _generate_rotations(rank: int, word: str) -> Iterator[tuple[int, str, str, bool]]:
    prefixes = itertools.accumulate(
        word, lambda prefix, char: _hash_if_too_long(prefix + char), initial=""
    )
    suffixes = list(
        itertools.accumulate(
            reversed(word),
            lambda suffix, char: _hash_if_too_long(char + suffix),
            initial="",
        )
    )
    for i, prefix in enumerate(prefixes):
        yield rank, suffixes.pop() + _END + prefix, "", False
        if suffixes:
            yield rank, suffixes[-1] + _END + prefix, word[i], i > 0 and word[
                i
            ] == word[i - 1]


def _hash_if_too_long(affix: str) -> str:
    if len(affix) <= _MAX_AFFIX_LENGTH:
        return affix
    return _ABBREVIATED + hashlib.blake2b(affix.encode(), digest_size=16).hexdigest()


def _find_neighbours(index: DataFrame) -> DataFrame:
    """Return the neighbour count `n_near` and lowest neighbour rank `nearest` for each `rank` that has neighbours."""
    shared_stems = index.withColumn(
        "size", count("*").over(Window.partitionBy("stem"))
    ).where("size > 1")
    is_full_rotation = col("last") == ""
    ranges = shared_stems.groupBy("stem").agg(
        F.min(when(is_full_rotation, col("rank"))).alias("shorter"),
        sort_array(
            collect_list(when(~is_full_rotation, struct("rank", "doubled")))
        ).alias("longer"),
    )
    aggregations = F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    return ranges.selectExpr(_NEIGHBOURS_SQL).groupBy("rank").agg(*aggregations)


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add each word's `root` by following `form` links with pointer jumping.

    Frequencies grow geometrically along a path and each iteration doubles the step, so a few iterations suffice.
    """
    paths = materialize(
        forms.selectExpr("*", "form AS root", "true AS open"), "form-paths"
    )
    while not paths.where("open").isEmpty():
        next_hops = paths.selectExpr(
            "word AS root", "root AS further", "open AS goes_on"
        )
        advanced = salted_join(paths.where("open"), next_hops, ["root"], "rank", "left")
        advanced = advanced.selectExpr(
            *forms.columns, "coalesce(further, root) AS root", "goes_on IS TRUE AS open"
        )
        paths = materialize(advanced.union(paths.where("NOT open")), "form-paths")
    return paths.drop("open")
