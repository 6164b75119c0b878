"""Small synthetic test corpora. All texts are generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row size copies unit stratum kept digest node label spans parts bytes rest text_key length offset piece score "
    "n n_words good weight host rule verdict targets matches vector block statistics a.b"
).split()
_SYLLABLES = "ka lo mi ne ru sa te vo wi ba do fé gü ha ji".split()


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with random tokens."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def inject_symbols(text: str, fraction: float) -> str:
    """Simulate low-quality text by appending symbols to a random fraction of the words."""
    rng = random.Random(text)
    return " ".join(
        word + "###" * (rng.random() < fraction) for word in text.split(" ")
    )


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples and add `CONFLICTING_COLUMNS`."""
    full_rows = [
        (*row[:2], *(row[2:] or ("en", "web")), row[1] and len(row[1]) or None)
        for row in rows
    ]
    return with_conflicting_columns(spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extended_df = df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
    return df.sparkSession.createDataFrame(extended_df.toArrow())
