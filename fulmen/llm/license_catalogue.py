"""License templates encoded as literals for constant-time lookup in Spark expressions."""

import itertools
import json
import math
import zlib
from collections import Counter
from collections.abc import Sequence

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    crc32,
    from_json,
    get,
    getbit,
    lit,
    size,
    transform,
    try_element_at,
    xxhash64,
)

from fulmen.llm.array_steps import flat_map, let
from fulmen.llm.license_templates import NEGATION_WORDS, RESTRICTION_WORDS

WORD_PATTERN = r"[\p{L}\p{N}]+"
# Spelling variants that the SPDX matching guidelines treat as equivalent.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}
# Words too common to be selective as prefilter keywords.
_STOP_WORDS = frozenset(
    "a and any as at by for in is it of on or that the this to was with you".split()
)
_CLAUSE_NUMBER_PATTERN = r"(?<=[:.] )\d\. "
_TEMPLATE_TYPE = (
    "struct<license: string, bigrams: array<bigint>, bits: array<bigint>, length: int, needed: int, "
    "versions: array<bigint>, restrictions: array<string>, negates: boolean>"
)
# Bigrams per bigint in a template's `bits` bitmap; 63 leaves the sign bit unused.
_BITS_PER_MASK = 63

type Bigram = tuple[str, str]


def tokenize_template(text: str) -> list[str]:
    """Split a text into lowercase words with canonical spellings."""
    return [
        CANONICAL_SPELLINGS.get(word, word)
        for word in regex.findall(WORD_PATTERN, text.lower())
    ]


def template_bigrams(text: str) -> set[Bigram]:
    """Return the distinct word bigrams of a text after normalization."""
    return set(itertools.pairwise(tokenize_template(text)))


class LicenseCatalogue:
    """An index of (license, text) templates, with each bigram assigned a 0-based ID.

    The Dice coefficient 2 |A & B| / (|A| + |B|) can reach t only if the shared bigrams make up at least
    `least_share` = t / (2 - t) of each set.

    Each template struct holds its `license`, its bigram IDs (`bigrams`), its bigram count including duplicates
    (`length`), the minimum overlap for a match (`needed`), its version-number bigrams (`versions`), its restriction
    words (`restrictions`), and whether it contains a negation (`negates`).
    """

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.threshold = threshold
        # Lowered slightly so that rounding never prunes a match that lies exactly on the threshold.
        self.least_share = threshold / (2 - threshold) * (1 - 1e-9)
        self._templates = [
            (name, text, bigrams)
            for name, text in templates
            if (bigrams := template_bigrams(text))
        ]
        self._uses = Counter(
            bigram for *_, bigrams in self._templates for bigram in sorted(bigrams)
        )
        self._numbers = {
            bigram: bigram_id
            for bigram_id, (bigram, _) in enumerate(self._uses.most_common())
        }

    def is_keyword(self, word: Column) -> Column:
        """Check whether a word is a prefilter keyword. Every matching text contains at least one."""
        keywords = {
            word for *_, bigrams in self._templates for word in self._keywords(bigrams)
        }
        return word.isin(
            sorted(
                keywords
                | {
                    variant
                    for variant, canonical in CANONICAL_SPELLINGS.items()
                    if canonical in keywords
                }
            )
        )

    def numbers_of(self, bigrams: Column) -> Column:
        """Map space-joined bigrams to their IDs, or to a negative hash if they appear in no template.

        Spark map lookups are linear scans, so the IDs are bucketed by CRC32 into many small maps.
        """
        buckets = [{} for _ in range(2 * len(self._numbers) + 1)]
        for pair, bigram_id in self._numbers.items():
            buckets[zlib.crc32(" ".join(pair).encode()) % len(buckets)][
                " ".join(pair)
            ] = bigram_id

        def lookup_id(bigram: Column, hash_table: Column) -> Column:
            bucket = get(hash_table, (crc32(bigram) % len(buckets)).cast("int"))
            return coalesce(
                try_element_at(bucket, bigram), xxhash64(bigram).bitwiseOR(-(2**63))
            )

        hash_table = _array_literal(buckets, "map<string, bigint>")
        return let(
            hash_table,
            lambda table: transform(bigrams, lambda bigram: lookup_id(bigram, table)),
        )

    def possible(self, bigram_ids: Column) -> Column:
        """Return the candidate templates that overlap enough with `bigram_ids`, which must be distinct and known.

        Uses prefix filtering: each template is indexed under its rarest bigrams, one more than a match can be
        missing, and is checked only if one of them is present.
        """
        inverted_index = [[] for _ in self._numbers]
        for template_id, (*_, bigrams) in enumerate(self._templates):
            rarest_first = sorted(
                bigrams, key=lambda bigram: (self._uses[bigram], bigram)
            )
            for bigram in rarest_first[: len(bigrams) - self._needed(bigrams) + 1]:
                inverted_index[self._numbers[bigram]].append(template_id)

        def find_candidate_ids(posting_lists: Column) -> Column:
            return array_distinct(
                flat_map(
                    bigram_ids,
                    lambda bigram_id: get(posting_lists, bigram_id.cast("int")),
                )
            )

        def select_candidates(templates: Column) -> Column:
            return transform(
                let(_array_literal(inverted_index, "array<int>"), find_candidate_ids),
                lambda template_id: get(templates, template_id),
            )

        candidates = let(
            _array_literal(list(map(self._entry, self._templates)), _TEMPLATE_TYPE),
            select_candidates,
        )
        return F.filter(
            candidates,
            lambda template: size(array_intersect(bigram_ids, template.bigrams))
            >= template.needed,
        )

    @staticmethod
    def holds(template: Column, bigram_id: Column) -> Column:
        """Check whether a template contains the known bigram with the given ID."""
        bitmask = get(template.bits, (bigram_id / _BITS_PER_MASK).cast("int"))
        return getbit(bitmask, (bigram_id % _BITS_PER_MASK).cast("int")).cast("boolean")

    def _needed(self, bigrams: set[Bigram]) -> int:
        return math.ceil(self.least_share * len(bigrams))

    def _keywords(self, bigrams: set[Bigram]) -> list[str]:
        """Select distinctive words from a template until the bigrams containing none of them are too few to match."""
        keywords, remaining = [], bigrams
        for word in sorted(
            set(itertools.chain(*bigrams)),
            key=lambda word: (word in _STOP_WORDS, -len(word), word),
        ):
            if len(remaining) < self._needed(bigrams):
                break
            keywords.append(word)
            remaining = {bigram for bigram in remaining if word not in bigram}
        return keywords

    def _entry(self, template: tuple[str, str, set[Bigram]]) -> dict:
        name, text, bigrams = template
        words = tokenize_template(text)
        bigram_ids = sorted(self._numbers[bigram] for bigram in bigrams)
        bitmap = [0] * (bigram_ids[-1] // _BITS_PER_MASK + 1)
        for bigram_id in bigram_ids:
            bitmap[bigram_id // _BITS_PER_MASK] |= 1 << bigram_id % _BITS_PER_MASK
        clause_bigrams = set().union(
            *map(template_bigrams, regex.split(_CLAUSE_NUMBER_PATTERN, text))
        )
        return {
            "license": name,
            "bigrams": bigram_ids,
            "bits": bitmap,
            "length": len(words) - 1,
            "needed": self._needed(bigrams),
            "versions": sorted(
                self._numbers[bigram]
                for bigram in clause_bigrams
                if bigram[1].isdigit()
            ),
            "restrictions": [word for word in RESTRICTION_WORDS if word in words],
            "negates": not set(NEGATION_WORDS).isdisjoint(words),
        }


def _array_literal(items: list, item_type: str) -> Column:
    return from_json(lit(json.dumps(items)), f"array<{item_type}>")
