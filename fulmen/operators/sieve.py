"""Bloom filter pre-filtering for semi and anti joins against a key list, to avoid shuffling wide rows that cannot match.

Keys are stored in a size-bounded blocked Bloom filter, with all bits for a key in one 64-bit word. Only rows that
pass the filter reach the exact join. Exceeding its capacity raises the false positive rate but does not affect results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from fulmen.sources.workspace import materialize

# Gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
# Caps the broadcast filter at about 80 MB.
MAX_WORDS = 2**21


class BloomFilter:
    """Bloom filter over the `key` column of `keys_df`, which is read several times and should be materialized."""

    def __init__(self, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS):
        self._listed, self._key = keys_df.select(key), key
        self._n_words = min(self._listed.count() // KEYS_PER_WORD + 1, max_words)
        word_index, mask = self._place()
        words = self._listed.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = materialize(words, "sieve")

    def probably_listed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the key list, plus possible false positives, without a shuffle."""
        return self._sift(df, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is null or not in the key list."""
        false_positives = self.probably_listed(df).join(
            self._listed, self._key, "left_anti"
        )
        return self._sift(df, "left_anti").unionByName(false_positives)

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place()
        might_contain = (word_index == self._words["_word"]) & (
            self._words["_bits"].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._words), might_contain, how)

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index and a mask of its four bits, derived from different parts of a single hash."""
        hash_sql = f"xxhash64(TRY_CAST(`{self._key}` AS {self._listed.dtypes[0][1]}))"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(4)
        )
        return expr(f"shiftrightunsigned({hash_sql}, 24) % {self._n_words}"), expr(
            " | ".join(bit_exprs)
        )
