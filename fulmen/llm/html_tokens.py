"""Tokenize HTML into tags and runs of words, each with the minimal context needed for scoring."""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from fulmen.llm.html_boxes import Box, find_boilerplate_cue, mark_content_wrappers

# Elements that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
LINK, HEADLINE = "a", "h1"
# Semantic elements that mark a page's main content.
MAIN_CONTENT_TAGS = ("article", "main")
# Canonical tag names for scoring. Inline formatting tags share one name, and all unlisted tags share another.
_CANONICAL_TAGS = {name: name for name in (*BLOCK_TAGS, LINK)} | dict.fromkeys(
    "abbr b cite code em font i mark q s small span strong sub sup time u".split(),
    "formatting",
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by the next start tag of the same name.
_AUTO_CLOSING_TAGS = frozenset("a p li dd dt td th tr".split())
# Number of hash buckets for class names, which bounds the number of weights.
_STYLE_BUCKETS = 2**18

# Unterminated markup extends to the end of the page, as in a browser, which keeps matching linear on any input.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    r"""|(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Numeric references this long are outside the Unicode range, and Python refuses to parse very long integers.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


class Element(NamedTuple):
    """An open element and the context it inherits from its ancestors.

    `holder` is the link or block tag enclosing its text, and `style` is the class hash of the innermost block with a
    class. `marks` holds the IDs of the outermost enclosing article and main elements, which are used only for
    labelling and never for scoring.
    """

    name: str
    holder: str
    box: Box
    style: str = ""
    marks: tuple[int, int] = (0, 0)


class Token(NamedTuple):
    """A tag or a run of `size` words, scored under `name`. `text` is its contribution to the page's plain text."""

    is_word: bool
    name: str
    size: int
    text: str
    within: Element


class ParsedPage:
    """A page's `tokens` in document order, and its `boxes` with parents before children.

    Comments, scripts and styles produce no tokens, and unclosed elements are tolerated.
    """

    def __init__(self, html: str):
        self._whole, self.boxes = Box(), []
        self.tokens = list(self._walk(_OVERSIZED_CHAR_REF_PATTERN.sub("�", html)))
        mark_content_wrappers(self._whole, self.boxes)

    def _walk(self, html: str) -> Iterator[Token]:
        stack = [Element("", "body", self._whole)]
        n_open = Counter()
        position = 0

        def close_element(name: str) -> Element:
            while True:
                closed = stack.pop()
                n_open[closed.name] -= 1
                if closed.name == name:
                    return closed

        for match in _MARKUP_PATTERN.finditer(f"{html}<!>"):
            if match.start() > position:
                yield _words(unescape(html[position : match.start()]), stack[-1])
            position = match.end()
            if not match["name"]:
                continue
            name, attributes = match["name"].lower(), match["attributes"]
            if match["slash"]:
                element = close_element(name) if n_open[name] else stack[-1]
            else:
                if name in _AUTO_CLOSING_TAGS and stack[-1].holder == name:
                    close_element(name)
                element = self._opened(name, attributes, stack[-1], position)
                if name not in _VOID_TAGS and not (
                    attributes.endswith("/") and name not in BLOCK_TAGS and name != LINK
                ):
                    stack.append(element)
                    n_open[name] += 1
            yield Token(
                False,
                _CANONICAL_TAGS.get(name, "other"),
                1,
                " " * (name in BLOCK_TAGS),
                element,
            )

    def _opened(
        self, name: str, attribute_text: str, parent: Element, element_id: int
    ) -> Element:
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        names = " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        )
        box, style, (article_id, main_id) = parent.box, parent.style, parent.marks

        cue = None if name in ("html", "body") else find_boilerplate_cue(name, names)
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            cue = "hidden", name not in ("html", "body")
        elif name == "article" and article_id:
            cue = cue or ("inner article", False)
        if cue:
            box = Box(*cue, parent=box, prose_before=self._whole.n_prose)
            self.boxes.append(box)
        elif name in BLOCK_TAGS and "class" in attributes:
            style = str(zlib.crc32(attributes["class"].encode()) % _STYLE_BUCKETS)

        is_main = name == "main" or attributes.get("role") == "main"
        content_ids = (
            article_id or element_id * (name == "article"),
            main_id or element_id * is_main,
        )
        is_text_container = name in BLOCK_TAGS or (
            name == LINK and parent.holder != HEADLINE
        )
        return Element(
            name, name if is_text_container else parent.holder, box, style, content_ids
        )


def _words(text: str, element: Element) -> Token:
    n_words, box = len(text.split()), element.box
    if element.holder == LINK:
        box.n_linked += n_words
    elif n_words:
        box.n_prose += n_words
        box.n_pieces += 1
        box.has_headline |= element.holder == HEADLINE
    return Token(True, element.holder, n_words, text, element)
