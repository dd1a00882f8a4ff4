"""Tests for main-text extraction on hand-written pages with synthetic text and held-out pages."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.examples.pages import generate_labelled_pages
from pitwall.llm.html_blocks import Page
from pitwall.llm.html_extraction import (
    default_block_classifier,
    extract_main_text,
    fit_block_classifier,
    main_texts,
)
from pitwall.llm.queries import page_texts
from tests.llm.corpus import make_df, generate_text, read_rows
from tests.support import assert_rows_equal, get_final_plan

FIRST, SECOND, COMMENT, BLURB = (
    f"{generate_text(n, 45).capitalize()}." for n in range(4)
)
STORY = f"<h1>The title</h1><p>{FIRST}<h2>More</h2><p>Yes.<ul><li>One<li>Two</ul><p>{SECOND}</p>"
MAIN_TEXT = "\n\n".join(["The title", FIRST, "More", "Yes.", "One", "Two", SECOND])
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
LAYOUTS = {
    "semantic tags": (
        f"<header><h1>The site</h1><p>{BLURB}</p></header><nav>{LINKS}</nav><main><article>{STORY}"
        f"<footer>Filed under things</footer></article><aside><p>{BLURB}</p></aside></main>"
        f"<footer><p>{BLURB}</p></footer>"
    ),
    "class names": (
        f'<div id="cookieBanner">{BLURB}</div><div class="top-nav">{LINKS}</div>'
        f'<div class="post tag-social">{STORY}</div><div class="comments"><h3>Talk</h3>'
        f'<article><div class="content"><p>{COMMENT}</p><p>{COMMENT}</p><p>{COMMENT}</p></div>'
        "</article></div>"
    ),
    "furniture inside the article": (
        f'<article><div class="share">Pass it on</div>{STORY}<div class="ad">{BLURB}</div>'
        f"<form><p>{BLURB}</p><input></form><section id=comments><p>{COMMENT}</p></section>"
        "</article>"
    ),
    "a header inside the article": "<article>{}</article>".format(
        STORY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")
    ),
    "a form around everything": f'<form><div class="content-sidebar-wrap">{STORY}</div></form>',
    "no hints": (
        f"<div>{LINKS}</div><div>We use cookies. {BLURB[:60]}</div><div>{STORY}</div>"
        f"<div><h3>2 Comments</h3><p>{COMMENT}</p></div><div>{LINKS}<p>© Somebody</p></div>"
    ),
    "a table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>© Somebody</table>",
    "unmarked comments that outweigh it": (
        f"<div><div>{LINKS}</div><div>{STORY}</div><div>"
        + f"<div><b>Somebody</b> <a href=#>reply</a><p>{COMMENT}</p></div>" * 6
    ),
    "unmarked links inside it": f"<article>{STORY}<div><h3>Also</h3>{LINKS}</div></article>",
    "paragraphs as divisions": "<div>{}</div><div>{}</div>".format(
        LINKS, STORY.replace(f"<p>{FIRST}", f"<div>{FIRST}</div>")
    ),
    "nothing but the story": STORY,
    "a flat body": f"<body><nav>{LINKS}</nav>{STORY}<footer>{LINKS}</footer></body>",
}
BLOCKS = {
    "<p>a <b>b</b>c\n\t d&nbsp;</p><p> </p>e": ["a bc d", "e"],
    "&lt;p&gt; &amp;amp; &#233;&#x1F600;&copy &unknown;": ["<p> &amp; é😀© &unknown;"],
    "<script>var a = '</p><p>x';</SCRIPT >b<style>p {}</style><!-- <p>c</p> -->d": [
        "bd"
    ],
    '<a title="a > b" href=x>c</a> 1 < 2': ["c 1 < 2"],
    "a<br>b<br/> <br>c<hr>d": ["a b", "c", "d"],
    "<p hidden>a<p style='display: none'>b<p>c<select><option>d</select><svg><text>e</svg>": [
        "c"
    ],
    "<title>a</title></div></span><![CDATA[b]]><?c?>d<div class='never closed": ["d"],
    "a<!-- never closed <p>b": ["a"],
    f"&#{'9' * 5_000};": ["\N{REPLACEMENT CHARACTER}"],
}


def extract_main_texts(*pages):
    return main_texts(
        default_block_classifier(), pa.array(pages, pa.string())
    ).to_pylist()


@pytest.mark.parametrize(("markup", "blocks"), BLOCKS.items(), ids=range(len(BLOCKS)))
def test_splits_markup_into_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_main_text_from_each_layout(page):
    assert extract_main_texts(page) == [MAIN_TEXT]


@pytest.mark.parametrize("above", ["By Jane", BLURB], ids=["a byline", "a lead"])
@pytest.mark.parametrize("tag", ["div", "p", "h4"])
def test_comment_count_above_body_does_not_truncate_article(tag, above):
    header = f"<h1>T</h1><p>{above}</p>"
    body = f"<{tag}>12 comments</{tag}><p>{FIRST}<p>{SECOND}"
    layouts = [
        header + body,
        f"<header>{header}</header>{body}",
        f"{header}<div>{body}</div>",
    ]
    pages = (f"<article>{layout}</article>" for layout in layouts)
    assert extract_main_texts(*pages) == [
        "\n\n".join(["T", above, FIRST, SECOND])
    ] * len(layouts)


@pytest.mark.parametrize("name", ["Responses", "Replies", "Comments", "User comments"])
@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_mid_article_section_with_comment_like_heading(tag, name):
    sections = {"Events": FIRST, name: SECOND, "Aftermath": BLURB}
    body = "".join(
        f"<{tag}><h2>{heading}</h2><p>{text}</p></{tag}>"
        for heading, text in sections.items()
    )
    expected_blocks = ["T", "Events", FIRST, name, SECOND, "Aftermath", BLURB]
    assert extract_main_texts(f"<article><h1>T</h1>{body}</article>") == [
        "\n\n".join(expected_blocks)
    ]


def test_keeps_trailing_responses_section():
    page = (
        f"<article>{STORY}<section><h2>Responses</h2><p>{BLURB}</p></section></article>"
    )
    assert extract_main_texts(page) == [f"{MAIN_TEXT}\n\nResponses\n\n{BLURB}"]


@pytest.mark.parametrize(
    ("rest", "kept"),
    [
        (f"<div><h2>2 comments</h2><p>{COMMENT}</p></div><p>{BLURB}", [BLURB]),
        (
            f"<h2>2 replies</h2><h3>Kim</h3><p>{COMMENT}<h2>Update</h2><p>{BLURB}",
            ["Update", BLURB],
        ),
        (f"<div><h2>Comments</h2><p>{COMMENT}</p></div>", []),
        (f"<h2>Leave a reply</h2><p>{COMMENT}</p>", []),
    ],
    ids=["its container", "the next heading", "the article", "a flat article"],
)
def test_drops_comment_thread_up_to_section_boundary(rest, kept):
    assert extract_main_texts(f"<article>{STORY}{rest}</article>") == [
        "\n\n".join([MAIN_TEXT, *kept])
    ]


def test_classifies_held_out_blocks_accurately():
    pages, expected_texts = zip(*generate_labelled_pages(150, seed=1), strict=True)
    pairs = [
        (set(a.split("\n\n")), set(b.split("\n\n")))
        for a, b in zip(extract_main_texts(*pages), expected_texts)
    ]
    assert (
        np.mean(
            [
                len(actual & expected) / len(actual | expected)
                for actual, expected in pairs
            ]
        )
        > 0.95
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> p li a h1 nav br script !-- = ' \" &# x".split() + [" "]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    (text,) = extract_main_texts("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<div>x", "<b></p>", "<!--", "<li><b>", "&"]
)
def test_pathological_markup_takes_linear_time(unit):
    default_block_classifier()
    start_time = time.process_time()
    extract_main_texts(unit * 40_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_without_shuffle(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (None, "", "u"),
        (2, "<nav>x</nav>"),
        (3, f"<p>{long_text} 😀"),
        *[(4, STORY)] * 2,
    ]
    texts_df = extract_main_text(make_df(spark, "pages", rows))
    assert "Exchange" not in get_final_plan(texts_df)
    assert_rows_equal(
        texts_df,
        [
            (1, None, "", 0),
            (None, "u", "", 0),
            (2, None, "", 0),
            (3, None, f"{long_text} 😀", len(long_text) + 2),
        ]
        + [(4, None, MAIN_TEXT, len(MAIN_TEXT))] * 2,
    )


def test_classifier_learns_main_content_from_custom_labels(spark):
    rows = [
        (f"<p>{generate_text(n)}</p><p><a href=x>link {n}</a></p>", f"link {n}")
        for n in range(20)
    ]
    classifier = fit_block_classifier(
        spark.createDataFrame([*rows, (None, None)], ["html", "main_text"])
    )
    assert main_texts(
        classifier, pa.array([f"<p>{FIRST}<p><a href=y>new</a>"])
    ).to_pylist() == ["new"]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_rows(sample_dir, "pages", "page_id", "html")
    ]
    assert_rows_equal(page_texts(spark, sample_dir).select("page_id", "text"), expected)
