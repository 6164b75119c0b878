"""Tests for main-text extraction on synthetic pages and on sample pages with their `<article>` tags masked."""

import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from fulmen.llm.html_text import (
    BOX,
    TAG,
    WORD,
    Feature,
    TokenWeights,
    find_max_subarray,
    extract_main_text,
)
from fulmen.llm.queries import page_texts, read_corpus_table
from tests.llm.corpus import prose, with_conflicting_columns
from tests.samples import frame, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<ul>" + '<li><a href="/x">Some link</a>' * 8 + "</ul>"


def extract_texts(
    spark, pages: list[str | None], weights: TokenWeights | None = None
) -> list[str]:
    pages_df = with_conflicting_columns(
        frame(
            spark,
            PAGES_SCHEMA,
            [(page_id, None, page) for page_id, page in enumerate(pages)],
        )
    )
    rows = rows_of(extract_main_text(pages_df, weights or TokenWeights.learn(pages_df)))
    assert all(n_chars == len(text) for _, _, text, n_chars in rows)
    return [text for _, _, text, _ in rows]


def get_article_text(page: str) -> str:
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for start, end in itertools.combinations_with_replacement(
            range(len(scores) + 1), 2
        )
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_breaks_ties_by_first_and_shortest():
    assert find_max_subarray([0, 2, -5, 1, 1, -5, 2]) == slice(
        1, 2
    ) and find_max_subarray([1, -1, 3, -1, 1]) == slice(2, 3)


@pytest.mark.parametrize("title", ["", "Title "])
def test_extracts_article_despite_misleading_attributes_and_tags(
    spark, tmp_path, title
):
    first = prose(1, 70)
    second = prose(2, 50)
    comment = prose(3, 400)
    headline = f"<h1><a href=/>{title}</a></h1>" * bool(title)
    content = f"{headline}<div><p>{first}</p><p>{second}</p></div>"
    bodies = [
        f'<div class="content-sidebar-wrap"><article>{content}</article><aside><p>{comment}</aside></div>',
        f'<article class="post comments-open">{content}</article><div id="comments"><p>{comment}</div>',
        f'<form id="page"><div class="layout-sidebar-left"><article>{content}</article></div></form>',
        f'<article>{headline}<p>{first}</p><section id="related-work"><p>{second}</p></section></article>',
        f"<main>{content}</main><article><h2>Read next</h2><p>{prose(4, 25)}</p></article>",
        f"<div>{content}</div><article><p>Nice post thanks</p></article>",
        f'<div>{content}</div><div class="post-comments"><p>{comment}</div><div class="related-reading">{MENU_HTML}</div>',
        f'<article>{headline}<p>{first}<div class="ad">{"<div><p>Buy</div>" * 50}</div><p>{second}</article>',
    ]
    pages = [
        (n, None, f"<nav>{MENU_HTML}</nav>{body}<footer>{prose(5, 30)}</footer>")
        for n, body in enumerate(bodies)
    ]
    frame(spark, PAGES_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows_of(page_texts(spark, str(tmp_path)), "text") == [
        (f"{title}{first} {second}",)
    ] * len(bodies)


def test_job_removes_site_specific_boilerplate_that_untrained_weights_keep(
    spark, tmp_path
):
    def make_page(page_id: int, tag: str) -> tuple:
        return (
            page_id,
            None,
            f'<{tag}><p>{prose(page_id, 80)}</p></{tag}><p class="werbung">{prose(-page_id, 30)}</p>',
        )

    pages = frame(
        spark,
        PAGES_SCHEMA,
        [
            make_page(1, "section"),
            *[make_page(page_id, "article") for page_id in range(2, 40)],
        ],
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert rows_of(page_texts(spark, str(tmp_path)), "page_id", "text")[0] == (
        1,
        prose(1, 80),
    )
    assert (
        prose(-1, 30)
        in extract_main_text(pages, TokenWeights()).filter("page_id = 1").first().text
    )


def test_training_on_expected_text_overrides_boilerplate_heuristic(spark):
    rows = [
        (
            n,
            None,
            f'<div class="notice"><p>{prose(n, 40)}</div><div>Home</div>',
            prose(n, 40),
        )
        for n in range(9)
    ]
    pages = frame(spark, f"{PAGES_SCHEMA}, expected string", rows)
    weights = TokenWeights.learn(pages.filter("page_id > 0"), main_text="expected")
    assert (
        extract_texts(spark, [rows[0][2]], weights)
        == [prose(0, 40)]
        != extract_texts(spark, [rows[0][2]], TokenWeights())
    )


@pytest.mark.parametrize(
    "weights", [None, TokenWeights()], ids=["learned", "untrained"]
)
def test_extracts_full_article_without_boilerplate(spark, weights):
    first = prose(1, 60)
    second = prose(2, 60)
    noise = prose(3, 200)
    noisy_page = f"""<title>T</title><script>if (a<b) x = "</p>{noise}"</script><body class="has-sidebar">
        <header><h1>Site</h1>{MENU_HTML}</header><div id="cookieNotice"><p>{noise}</div>
        <BOX><h1>Title</h1><p>{first}<div class="ad-slot"><p>Buy now</div><!-- <p>{noise} --><p>{second}</p><p>End.</p>
        </BOX><section id="comments"><article><p>{noise}</article></section><aside><p>{noise}</aside>
        <form><p>{noise}</form><footer>{noise}</footer>"""
    cases = {
        **{
            noisy_page.replace("BOX", tag): f"Title {first} {second} End."
            for tag in ("article", "main", "div")
        },
        f"<div>{MENU_HTML}</div><div><p>{first}<p>{second}</div><div>{MENU_HTML}<div>Imprint</div></div>": f"{first} {second}",
        "<article>a<b>b</b>&nbsp;&lt;c&gt;&amp;amp;<br>&#x1F600;\n\t<img alt='>'>1 < 2": "ab <c>&amp; 😀 1 < 2",
        "<form><main><ul><li>one<li>two</ul><table><td>3<td>4</table><p hidden>no</main></form>": "one two 3 4",
        f"<article>{f'<p>{first}' * 5_000}": " ".join([first] * 5_000),
        "<div>" * 50_000 + "deep &#" + "9" * 5_000 + "<a href='" * 50_000: "deep �",
        f"{MENU_HTML}<p><a href=/>Linked</a> {first} <a href=/>end</a>.</p>": f"Linked {first} end.",
        f"<article><p>{first}<article><p>{noise}</article></article>": first,
        "plain text": "plain text",
        f"<nav>{MENU_HTML}</nav>": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, [*cases, None], weights) == [*cases.values(), ""]


def test_weights_learned_from_labelled_pages_generalize_to_unlabelled_pages(spark):
    template = (
        "<div><p>Intro</p></div><BOX>" + "<ul><li>one item</li></ul>" * 20 + "</BOX>"
    )
    unlabelled_page = template.replace("BOX", "div")
    expected = " ".join(["one item"] * 20)
    assert extract_texts(spark, [unlabelled_page]) != [expected]
    assert (
        extract_texts(
            spark, [unlabelled_page] + [template.replace("BOX", "article")] * 20
        )[0]
        == expected
    )


def test_extracts_sample_exactly_including_held_out_pages_without_article_tags(
    spark, sample_dir
):
    pages = read_corpus_table(spark, sample_dir, "pages")
    expected = {page_id: get_article_text(page) for page_id, _, page in pages.collect()}
    assert dict(rows_of(page_texts(spark, sample_dir), "page_id", "text")) == expected

    weights = TokenWeights.learn(pages.filter("page_id % 2 = 0"))
    assert (
        weights.of(Feature(WORD, "p")) > 0.9
        and -0.01 < weights.of(Feature(TAG, "p")) < 0
    )
    assert 0 < weights.of(Feature(BOX, "ad", "inset")) < 0.001
    held_out_pages = pages.filter("page_id % 2 = 1").withColumn(
        "html", regexp_replace("html", "article>", "div>")
    )
    assert (
        dict(
            rows_of(extract_main_text(held_out_pages, weights), "page_id", "text")
        ).items()
        <= expected.items()
    )
