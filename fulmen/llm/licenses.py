"""License notice detection using the Dice coefficient between the word bigrams of passages and templates.

The Dice threshold bounds the size ratio of two matching sets (see `license_catalogue`), which prunes the search to a
few candidate templates per text and a few passages per template. A sliding-window count of each candidate's bigrams
then locates the densest windows of the template's length, and sets are compared only there. The scan runs in a single
pass, uses only built-in functions and needs no shuffle.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    exists,
    get,
    greatest,
    least,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fulmen.llm.array_steps import flat_map, let, find_positions
from fulmen.llm.license_catalogue import (
    CANONICAL_SPELLINGS,
    WORD_PATTERN,
    LicenseCatalogue,
)
from fulmen.llm.license_templates import (
    NEGATION_WORDS,
    RESTRICTION_WORDS,
    RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
)

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s"
# A line that is blank or contains only comment markers.
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#*/;%-]*+\n"
# A negation applies to a notice that starts within this many words after it, as in "no longer released under".
_NEGATION_WINDOW = 3
# The field order sorts matches strongest first. `first` and `last` are bigram positions in the text.
_MATCHES_TYPE = "array<struct<weakness: int, order: double, license: string, first: int, last: int, exact: boolean>>"
_DETECTED_LICENSES_TYPE = "array<struct<license: string, exact: boolean>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the best `license`, its `dice` score, all detected `licenses` and `exact` for each input row.

    `templates` are (license, text) pairs. Each template is compared with every line, sentence and paragraph, with the
    whole text, and with the template-length windows where the count of its bigrams peaks. A span matches if its Dice
    score is at least `threshold`. Related licenses share most of their words, so only the strongest of overlapping
    matches is kept. Strength is the number of template bigrams present minus the number missing, with ties broken by
    Dice score and then by license identifier. The best license is the detected one with the highest Dice score. "All
    rights reserved" also precedes many license grants, so it is the best only if nothing else is detected.

    A single word can change a license, so `exact` is false if any retained match differs from its template in a version
    or restriction, or has a negation inside it or just before it in the same sentence. Such texts need manual review.

    Matching ignores case and punctuation. A text with no match, including a null or empty one, gets null `license`,
    `dice` and `exact` and an empty `licenses` array. Long texts are not truncated. Duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    catalogue = LicenseCatalogue(templates, threshold)
    text = lower(coalesce(col("text").cast("string"), lit("")))

    def match_words(raw_words: Column) -> Column:
        matches = let(
            _normalize_spelling(raw_words),
            lambda words: _find_matches(text, words, catalogue),
        )
        return when(exists(raw_words, catalogue.is_keyword), matches).otherwise(array())

    matches_df = documents.select(
        "doc_id", let(split(text, _SEPARATOR_PATTERN), match_words).alias("matches")
    )
    resolved_df = matches_df.withColumn(
        "found", _resolve_overlapping_matches(col("matches"))
    )
    eligible_matches = F.filter(
        "matches", lambda match: array_contains("found.license", match.license)
    )
    ranked_matches = transform(
        eligible_matches,
        lambda match: match.withField("weakness", match.license == RIGHTS_RESERVED),
    )
    best_match = array_min(ranked_matches)
    return resolved_df.select(
        "doc_id",
        best_match.license.alias("license"),
        (-best_match.order).alias("dice"),
        sort_array(array_distinct("found.license")).alias("licenses"),
        array_min("found.exact").alias("exact"),
    )


def _find_matches(text: Column, words: Column, catalogue: LicenseCatalogue) -> Column:
    """Return all template matches in a text, including overlapping ones."""

    def match_known_bigrams(bigrams: Column, known_positions: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            matches = let(
                split(text, WORD_PATTERN),
                lambda gaps: _TokenizedText(
                    words, gaps, bigrams, known_positions, catalogue
                ).matches(candidates),
            )
            return when(size(candidates) > 0, matches).otherwise(array())

        known_bigrams = array_distinct(
            transform(known_positions, lambda pos: element_at(bigrams, pos))
        )
        return let(let(known_bigrams, catalogue.possible), match_candidates)

    def match_bigrams(bigrams: Column) -> Column:
        return let(
            find_positions(bigrams, lambda bigram_id: bigram_id >= 0),
            lambda known_positions: match_known_bigrams(bigrams, known_positions),
        )

    word_pairs = zip_with(
        array_prepend(words, None),
        words,
        lambda left, right: concat(left, lit(" "), right),
    )
    return let(catalogue.numbers_of(array_compact(word_pairs)), match_bigrams)


class _TokenizedText:
    """A text's `words`, separators (`gaps`), bigram IDs (`bigrams`) and positions of catalogue bigrams (`known`).

    All positions are 1-based. Bigram k starts at word k, and gap k precedes that word.
    """

    def __init__(
        self,
        words: Column,
        gaps: Column,
        bigrams: Column,
        known_positions: Column,
        catalogue: LicenseCatalogue,
    ):
        self.words = words
        self.gaps = gaps
        self.bigrams = bigrams
        self.known = known_positions
        self.catalogue = catalogue

    def matches(self, candidates: Column) -> Column:
        def find_window_spans(template: Column) -> Column:
            hits = F.filter(
                self.known,
                lambda pos: LicenseCatalogue.holds(
                    template, element_at(self.bigrams, pos)
                ),
            )
            starts = let(
                hits, lambda hit_positions: _find_peak_windows(hit_positions, template)
            )
            last_start = size(self.bigrams) - template.length + 1
            window_candidates = array(template)
            windows = transform(
                starts,
                lambda start: _candidate_span(
                    least(start, last_start), template.length, window_candidates
                ),
            )
            return when(last_start > 0, windows).otherwise(array())

        return flat_map(
            concat(self._passages(candidates), flat_map(candidates, find_window_spans)),
            self._compare,
        )

    def _passages(self, candidates: Column) -> Column:
        """Return the spans of the whole text and of its lines, sentences and paragraphs."""

        def build_spans(boundaries: Column) -> Column:
            starts = array_prepend(boundaries, 1)
            ends = array_append(boundaries, size(self.gaps))
            return zip_with(
                starts,
                ends,
                lambda start, end: _candidate_span(start, end - start - 1, candidates),
            )

        def split_passages(gap_positions: Column) -> Column:
            def find_boundaries(pattern: str) -> Column:
                return F.filter(
                    gap_positions, lambda pos: element_at(self.gaps, pos).rlike(pattern)
                )

            return flat_map(
                array(
                    array(),
                    *map(
                        find_boundaries,
                        (r"\n", rf"\n|{_SENTENCE_END_PATTERN}", _PARAGRAPH_END_PATTERN),
                    ),
                ),
                build_spans,
            )

        spans = let(find_positions(self.gaps, lambda gap: gap != " "), split_passages)
        return let(
            array_min(candidates.needed),
            lambda min_length: F.filter(spans, lambda span: span.length >= min_length),
        )

    def _compare(self, span: Column) -> Column:
        """Compare a span with its candidate templates and return the matches."""
        min_ratio = self.catalogue.least_share

        def match_candidates(passage: Column, distinct_bigrams: Column) -> Column:
            def passes_size_filter(template: Column) -> Column:
                sizes = size(distinct_bigrams), size(template.bigrams)
                return least(*sizes) >= min_ratio * greatest(*sizes)

            def score_template(template: Column, shared_bigrams: Column) -> Column:
                def build_match(bounds: Column) -> Column:
                    weakness = size(template.bigrams) - 2 * size(shared_bigrams)
                    is_exact = self._is_exact(
                        template, shared_bigrams, bounds[0], bounds[1]
                    )
                    return array(
                        struct(
                            weakness,
                            -dice,
                            template.license,
                            bounds[0],
                            bounds[1],
                            is_exact,
                        )
                    ).cast(_MATCHES_TYPE)

                dice = (
                    2
                    * size(shared_bigrams)
                    / (size(distinct_bigrams) + size(template.bigrams))
                )
                positions = [
                    span.start
                    - 1
                    + array_position(passage, element_at(shared_bigrams, index))
                    for index in (1, -1)
                ]
                matches = let(array(*positions).cast("array<int>"), build_match)
                return when(dice >= self.catalogue.threshold, matches).otherwise(
                    array()
                )

            def match_template(template: Column) -> Column:
                return let(
                    array_intersect(distinct_bigrams, template.bigrams),
                    lambda shared_bigrams: score_template(template, shared_bigrams),
                )

            has_enough_known = size(
                F.filter(distinct_bigrams, lambda bigram_id: bigram_id >= 0)
            ) >= min_ratio * size(distinct_bigrams)
            return when(
                has_enough_known,
                flat_map(F.filter(span.rivals, passes_size_filter), match_template),
            ).otherwise(array())

        return let(
            F.slice(self.bigrams, span.start, span.length),
            lambda passage: let(
                array_distinct(passage),
                lambda distinct_bigrams: match_candidates(passage, distinct_bigrams),
            ),
        )

    def _is_exact(
        self, template: Column, shared_bigrams: Column, first: Column, last: Column
    ) -> Column:
        """Check that bigrams `first` to `last` have the template's version and restrictions and are not negated."""

        def has_extra_version_digit(pos: Column) -> Column:
            """Check whether the version continues with a digit that the template lacks, such as 2.1 instead of 2."""
            is_digit = try_element_at(self.words, pos + 2).rlike(r"^[1-9]\z")
            is_dot_separated = element_at(self.gaps, pos + 2) == "."
            return (
                is_digit
                & is_dot_separated
                & ~array_contains(shared_bigrams, try_element_at(self.bigrams, pos + 1))
            )

        def version_differs(version: Column) -> Column:
            offset = array_position(
                F.slice(self.bigrams, first, last - first + 1), version
            ).cast("int")
            return (offset == 0) | has_extra_version_digit(
                first - 1 + offset
            ).eqNullSafe(True)

        # Include the word after the match, because an extra restriction word would have ended the match just before it.
        restrictions = array_intersect(
            lit(RESTRICTION_WORDS), F.slice(self.words, first, last - first + 3)
        )
        is_negated = lit(False)
        for lookback in range(_NEGATION_WINDOW, 0, -1):
            same_sentence = ~get(self.gaps, first - lookback).rlike(
                f"{_SENTENCE_END_PATTERN}|{_PARAGRAPH_END_PATTERN}"
            )
            is_negated = (
                (first > lookback)
                & same_sentence
                & (
                    get(self.words, first - lookback - 1).isin(NEGATION_WORDS)
                    | is_negated
                )
            )
        is_negated |= ~template.negates & arrays_overlap(
            lit(NEGATION_WORDS), F.slice(self.words, first, last - first + 2)
        )
        return (
            ~exists(template.versions, version_differs)
            & (restrictions == template.restrictions)
            & ~is_negated
        )


def _normalize_spelling(raw_words: Column) -> Column:
    spelling_map = create_map(*map(lit, itertools.chain(*CANONICAL_SPELLINGS.items())))
    return transform(
        array_remove(raw_words, ""),
        lambda word: coalesce(try_element_at(spelling_map, word), word),
    )


def _candidate_span(start: Column, length: Column, candidates: Column) -> Column:
    """Build a struct of a bigram range and the candidate templates to compare it with."""
    return struct(
        start.alias("start"), length.alias("length"), candidates.alias("rivals")
    )


def _find_peak_windows(hits: Column, template: Column) -> Column:
    """Return the start positions of windows whose hit count is a local maximum and meets the template's minimum.

    `hits` holds the positions of the template's bigrams in ascending order, and each one starts a window. Merging the
    hits with the window ends in sorted order gives the number of hits before each end.
    """
    start_events = transform(hits, lambda hit: 2 * hit + 1)
    end_events = transform(hits, lambda hit: 2 * (hit + template.length))
    end_positions = find_positions(
        sort_array(concat(start_events, end_events)), lambda event: event % 2 == 0
    )

    def filter_peaks(counts: Column) -> Column:
        def is_peak(_: Column, index: Column) -> Column:
            prev_count, count, next_count = (
                get(counts, index + offset) for offset in (-1, 0, 1)
            )
            return (
                (count >= template.needed)
                & (count > coalesce(prev_count, lit(0)))
                & (count >= coalesce(next_count, count))
            )

        return F.filter(hits, is_peak)

    return let(
        transform(end_positions, lambda pos, index: pos - 1 - 2 * index), filter_peaks
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches, strongest first, and return their distinct (license, exact) pairs.

    A single sweep in text order is enough: once it passes the end of the strongest pending match, no later match can
    affect which pending matches are selected. The strongest match is kept at the head of the pending array.
    """
    empty_matches = array().cast(_MATCHES_TYPE)

    def append_if_disjoint(selected: Column, match: Column) -> Column:
        overlaps = exists(
            selected,
            lambda other: (other.first <= match.last) & (match.first <= other.last),
        )
        return when(overlaps, selected).otherwise(array_append(selected, match))

    def flush_pending(state: Column) -> Column:
        selected = aggregate(
            sort_array(state.pending), empty_matches, append_if_disjoint
        )
        licenses = transform(selected, lambda match: struct(match.license, match.exact))
        return array_union(state.found, licenses.cast(_DETECTED_LICENSES_TYPE))

    def build_state(detected: Column, pending: Column) -> Column:
        return struct(detected.alias("found"), pending.alias("pending"))

    def update_state(state: Column, match: Column) -> Column:
        strongest = get(state.pending, 0)
        return (
            when(
                strongest.last < match.first,
                build_state(flush_pending(state), array(match)),
            )
            .when(
                strongest < match,
                build_state(state.found, concat(state.pending, array(match))),
            )
            .otherwise(build_state(state.found, concat(array(match), state.pending)))
        )

    matches_by_start = sort_array(
        transform(matches, lambda match: struct(match.first, match.alias("match")))
    ).match
    return aggregate(
        matches_by_start,
        build_state(array().cast(_DETECTED_LICENSES_TYPE), empty_matches),
        update_state,
        flush_pending,
    )
