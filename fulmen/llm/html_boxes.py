"""Detect HTML elements whose names suggest boilerplate rather than main content.

A name is only a cue: `content-sidebar-wrap` may wrap the whole page, and `related-work` may be part of the article.
Each box is therefore described by both its cue and its shape, and each (cue, shape) pair has its own weight.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

# Tags, and keywords in a class, id or role, that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Cues that are also everyday words. When they do mark boilerplate, it consists of links or only a few words.
_AMBIGUOUS_KEYWORDS = frozenset(
    "alert menu navigation pagination related share social".split()
)
# Generic container words that leave an accompanying cue unambiguous.
_CONTAINER_WORDS = frozenset(
    "area articles bar block bottom box buttons container item items links list media panel posts reader section site "
    "slot stories thread top user".split()
)
# Class names such as `has-sidebar` or `tag-social` describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Minimum number of non-link words for text to count as prose.
_MIN_PROSE_WORDS = 20

# Box shapes: FRAME wraps the main content, PROSE holds other prose, and INSET is clearly named boilerplate, short
# or link-heavy.
FRAME, PROSE, INSET = "frame", "prose", "inset"


@dataclass(eq=False, slots=True)
class Box:
    """An element with a boilerplate `cue`, or the page root, with word counts that exclude nested boxes.

    `plain` is true if its names unambiguously indicate boilerplate. `prose_before` is the number of prose words in
    the page root that precede it.
    """

    cue: str = ""
    plain: bool = False
    parent: "Box | None" = None
    prose_before: int = 0
    n_prose: int = 0
    n_linked: int = 0
    n_pieces: int = 0
    has_headline: bool = False
    is_frame: bool = False

    @property
    def shape(self) -> str:
        if self.is_frame:
            return FRAME
        return (
            PROSE
            if not self.plain
            and self.n_prose >= max(_MIN_PROSE_WORDS, 5 * self.n_linked)
            else INSET
        )


def find_boilerplate_cue(tag: str, names: str) -> tuple[str, bool] | None:
    """Return (cue, is_unambiguous) for an element's tag and its class, id and role `names`, or None if it has no cue."""
    words = [
        word.lower()
        for word in _NAME_PART_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    ]
    cue = next((word for word in words if word in _BOILERPLATE_KEYWORDS), None)
    if tag in _BOILERPLATE_TAGS:
        # Some frameworks wrap the whole page in a form.
        return tag, tag != "form" or cue is not None
    return cue and (
        cue,
        all(
            word in _BOILERPLATE_KEYWORDS or word in _CONTAINER_WORDS for word in words
        ),
    )


def is_likely_boilerplate(cue: str, shape: str) -> bool:
    """Return whether a box is presumed to be boilerplate. This is a prior that labelled pages can override."""
    return shape == INSET or (shape == PROSE and cue not in _AMBIGUOUS_KEYWORDS)


def mark_content_wrappers(root: Box, boxes: Sequence[Box]) -> None:
    """Set `is_frame` on the boxes that wrap the page's main content. `boxes` must be in document order."""
    subtree_stats = {
        box: [box.has_headline, box.n_prose, box.n_pieces]
        for box in boxes
        if not box.plain
    }
    for box in reversed(subtree_stats):
        if box.parent in subtree_stats:
            subtree_stats[box.parent] = [
                outer + inner
                for outer, inner in zip(subtree_stats[box.parent], subtree_stats[box])
            ]

    root.is_frame, has_headline, n_prose = True, root.has_headline, root.n_prose
    for box in sorted(
        subtree_stats,
        key=lambda box: (not subtree_stats[box][0], -subtree_stats[box][1]),
    ):
        box_headlines, box_prose, box_text_nodes = subtree_stats[box]
        is_substantial = box_prose >= _MIN_PROSE_WORDS or box_text_nodes > 2
        comes_first = not has_headline and box.prose_before < _MIN_PROSE_WORDS
        is_dominant = (
            box_prose > n_prose
            if box_headlines
            else is_substantial and comes_first and box_prose >= 3 * n_prose
        )
        if box.parent.is_frame and is_dominant:
            box.is_frame, has_headline, n_prose = (
                True,
                has_headline or box.has_headline,
                n_prose + box.n_prose,
            )
