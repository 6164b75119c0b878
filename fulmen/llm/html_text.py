"""Extract the main text of web pages as the contiguous run of tags and words with the highest total score.

Words score positive and tags negative, based on how often each feature is main text on labelled pages, and a single
linear scan finds the best run. See Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation" (2009).

Each token's score is scaled by its context weight: the minimum weight of its enclosing boxes (see `html_boxes`) and
its CSS class. An advert therefore neither attracts the run nor splits it. Whether a token lies in the labelled region
is not used as a feature.
"""

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit, make_valid_utf8

from fulmen.llm.html_boxes import Box, is_likely_boilerplate
from fulmen.llm.html_tokens import LINK, MAIN_CONTENT_TAGS, ParsedPage, Token
from fulmen.llm.words import sanitize_text

WORD = "word"
TAG = "tag"
BOX = "box"
STYLE = "style"

# A tag's cost, in words, is the odds against it being inside main text, clamped to these bounds.
LEAST_TAG_COST, MOST_TAG_COST = 0.001, 200.0
# Weight of a feature's prior, as a pseudo-count of labelled pages.
PRIOR_STRENGTH = 5
# Unseen sites may put text where no labelled page does, so a word's score is floored at this fraction of its prior.
MIN_PRIOR_FRACTION = 0.75
# Words in the best run with a context weight below this threshold are dropped as boilerplate.
MIN_VISIBLE_WEIGHT = 0.25
# Prior probabilities of being main text, for the tags and words that differ from the high default.
_TAG_PRIORS = {"div": 0.8} | dict.fromkeys(MAIN_CONTENT_TAGS, 0.005)
_WORD_PRIORS = {LINK: 0.05}


class Feature(NamedTuple):
    """A feature key: a word's enclosing element, a tag's name, a box's cue and shape, or a CSS class hash."""

    kind: str
    name: str
    shape: str = ""


@dataclass(frozen=True)
class TokenWeights:
    """Training statistics per feature: the sum of its per-page main-text fractions, and its page count."""

    votes: Mapping[Feature, tuple[float, int]] = field(default_factory=dict)

    @classmethod
    def learn(cls, pages: DataFrame, main_text: str | None = None) -> "TokenWeights":
        """Fit weights on all labelled pages. Features come from fixed lists and a hash, so cardinality is bounded.

        A page is labelled by its expected text in the `main_text` column. If that is missing, labels are inferred
        from an `<article>` or `<main>` element that contains most of the page's prose, if there is one.
        """
        expected_text = make_valid_utf8(
            col(main_text) if main_text else lit(None).cast("string")
        )
        schema = "kind string, name string, shape string, share double, n bigint"
        votes_df = pages.select(
            sanitize_text("html").alias("html"), expected_text.alias("expected")
        ).mapInArrow(_compute_feature_votes, schema)
        totals = votes_df.groupBy(*Feature._fields).sum("share", "n").collect()
        return cls(
            {
                Feature(*feature): (round(fraction_sum, 6), n)
                for *feature, fraction_sum, n in totals
            }
        )

    def of(self, feature: Feature) -> float:
        """Return the score of a word or tag, or the weight (0 to 1) of a box or CSS class."""
        votes, n_pages = self.votes.get(feature, (0, 0))
        prior = _prior_probability(feature)
        probability = (votes + PRIOR_STRENGTH * prior) / (n_pages + PRIOR_STRENGTH)
        if feature.kind == TAG:
            return -min(
                max((1 - probability) / probability, LEAST_TAG_COST), MOST_TAG_COST
            )
        return (
            max(probability, MIN_PRIOR_FRACTION * prior)
            if feature.kind == WORD
            else probability
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main text of each (`page_id`, `url`, `html`) row.

    Returns `page_id`, `url`, the main `text`, and its length in code points as `n_chars`.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces. Menus, adverts,
    forms and comments inside the best region are also removed. Null HTML, or a page without main text, yields an
    empty string. Long pages are processed in full, in linear time. Ties go to the first region. Duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _TokenScorer(weights)
        for batch in batches:
            yield pa.array(
                [scorer.main_text(ParsedPage(html.as_py())) for html in batch],
                pa.string(),
            )

    extracted_df = pages.select(
        "page_id", "url", extract_text_udf(sanitize_text("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the highest sum, or an empty slice if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_sum:
            best, best_sum = slice(start, end), total
    return best


class _TokenScorer:
    def __init__(self, weights: TokenWeights):
        self._weight = cache(lambda *feature: weights.of(Feature(*feature)))

    def main_text(self, page: ParsedPage) -> str:
        tokens = page.tokens
        context_weights = self.surroundings(page)
        base_scores = (
            self._weight(WORD if token.is_word else TAG, token.name) * token.size
            for token in tokens
        )
        region = _expand_to_block_boundaries(
            tokens,
            find_max_subarray(
                score * weight for score, weight in zip(base_scores, context_weights)
            ),
        )
        weighted_tokens = zip(tokens[region], context_weights[region])
        visible_texts = (
            token.text
            for token, weight in weighted_tokens
            if weight >= MIN_VISIBLE_WEIGHT or not token.is_word
        )
        return " ".join("".join(visible_texts).split())

    def surroundings(self, page: ParsedPage) -> list[float]:
        """Return each token's context weight: the minimum weight of its enclosing boxes and CSS class."""
        box_weights: dict[Box, float] = {}
        for box in page.boxes:
            box_weights[box] = min(
                box_weights.get(box.parent, 1.0), self._weight(BOX, box.cue, box.shape)
            )
        elements = (token.within for token in page.tokens)
        return [
            min(box_weights.get(element.box, 1.0), self._weight(STYLE, element.style))
            for element in elements
        ]


def _expand_to_block_boundaries(tokens: list[Token], region: slice) -> slice:
    """Expand the region so that it neither starts nor ends inside a block."""
    boundaries = [
        index for index, token in enumerate(tokens) if token.text and not token.is_word
    ]
    start = max((index for index in boundaries if index < region.start), default=0)
    return (
        slice(
            start,
            min(
                (index for index in boundaries if index >= region.stop),
                default=len(tokens),
            ),
        )
        if region.stop
        else region
    )


def _prior_probability(feature: Feature) -> float:
    """Return the prior probability that a feature belongs to the main text."""
    if feature.kind == TAG:
        return _TAG_PRIORS.get(feature.name, 0.9)
    if feature.kind == BOX:
        return 0.01 if is_likely_boilerplate(feature.name, feature.shape) else 1.0
    return _WORD_PRIORS.get(feature.name, 1.0)


def _compute_feature_votes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate feature votes for a partition. Each labelled page gets one vote per feature, so long pages don't dominate."""
    prior_scorer = _TokenScorer(TokenWeights())
    fraction_sums = Counter()
    n_pages = Counter()
    for html, expected_text in itertools.chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        page = ParsedPage(html.as_py())
        is_visible = [
            weight >= MIN_VISIBLE_WEIGHT for weight in prior_scorer.surroundings(page)
        ]
        labels = (
            _label_by_expected_text(page.tokens, expected_text.as_py())
            if expected_text.is_valid
            else _label_by_content_tags(page.tokens, is_visible)
        )
        n_main, n_total = Counter(), Counter()
        for feature, size, is_main in _extract_labeled_features(
            page.tokens, is_visible, labels
        ):
            n_total[feature] += size
            n_main[feature] += size * is_main
        for feature, size in n_total.items():
            fraction_sums[feature] += n_main[feature] / size
            n_pages[feature] += 1
    if rows := [
        Feature(*feature)._asdict() | {"share": fraction_sums[feature], "n": n}
        for feature, n in n_pages.items()
    ]:
        yield pa.RecordBatch.from_pylist(rows)


def _label_by_expected_text(tokens: list[Token], expected_text: str) -> dict[int, bool]:
    """Map each text token's index to whether it matches the next part of the expected text."""
    target = "".join(expected_text.split())
    position = 0
    labels = {}
    for index, token in enumerate(tokens):
        if token.is_word and token.size:
            fragment = "".join(token.text.split())
            labels[index] = target.startswith(fragment, position)
            position += len(fragment) * labels[index]
    return labels


def _label_by_content_tags(
    tokens: list[Token], is_visible: list[bool]
) -> dict[int, bool]:
    """Map each text token's index to whether it is inside the dominant `<article>` or `<main>` element.

    Likely boilerplate inside that element is left unlabelled, since the markup says nothing about it.
    """
    text_tokens = {
        index: token
        for index, token in enumerate(tokens)
        if token.is_word and token.size
    }
    for level in range(len(MAIN_CONTENT_TAGS)):
        word_counts = Counter()
        for index, token in text_tokens.items():
            word_counts[token.within.marks[level]] += token.size * (
                is_visible[index] and token.name != LINK
            )
        for element_id, n_words in word_counts.items():
            if element_id and 2 * n_words > word_counts.total():
                labels = {
                    index: token.within.marks[level] == element_id
                    for index, token in text_tokens.items()
                }
                return {
                    index: is_inside
                    for index, is_inside in labels.items()
                    if is_visible[index] or not is_inside
                }
    return {}


def _extract_labeled_features(
    tokens: list[Token], is_visible: list[bool], labels: dict[int, bool]
) -> Iterator[tuple[tuple, int, bool]]:
    """Yield (feature, size, label) tuples. A tag counts only between two text tokens, and is main text if both are."""
    prev_index = None
    for index, is_main in labels.items():
        _, enclosing_tag, size, _, element = tokens[index]
        if element.box.cue:
            yield (BOX, element.box.cue, element.box.shape), size, is_main
        if not (is_visible[index] or is_main):
            continue
        yield (WORD, enclosing_tag), size, is_main
        if element.style:
            yield (STYLE, element.style), size, is_main
        for tag_index in range(index if prev_index is None else prev_index, index):
            if is_visible[tag_index] and not tokens[tag_index].is_word:
                yield (TAG, tokens[tag_index].name), 1, is_main and labels[prev_index]
        prev_index = index
