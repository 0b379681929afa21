"""Tests for main-text extraction on the sample pages and on synthetic pages with other layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
)
from tallyhouse.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_sentence(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, line_words=num_words)


BLOCKS = [
    make_sentence(1, 60),
    "Yes.",
    make_sentence(2, 90),
    make_sentence(3, 40),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
STORY = f"<h1>Title</h1>{PARAGRAPHS}"
LINKS = "".join(
    f'<li><a href="/{n}">{make_sentence(n, 4)}</a></li>' for n in range(10, 16)
)
NOTICE = make_sentence(20, 35)
REMARK = make_sentence(21, 45)
COMMENTS = (
    f'<div><div><a href="/u">reader</a> <span>today</span></div><p>{REMARK}</p></div>'
    * 8
)

PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>Title</h1><p>By someone</p></header>{PARAGRAPHS}
        <aside>{NOTICE}</aside><footer>Tags</footer></article>
        <section id="comments"><article><p>{REMARK * 9}</p></article></section></main><footer>{NOTICE}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{NOTICE * 9}</p></div><div class="wrap">
        <div class="post tag-social">{STORY}<div class="ad-slot2">{NOTICE}</div><div class="share">Share</div></div>
        <div class="sidebar"><p>{NOTICE}</p></div><div class="comment-list">{COMMENTS}</div></div>""",
    "nameless boxes": f"""<body><div class="x1"><ul>{LINKS}</ul></div>
        <div class="x2"><p>{NOTICE}</p></div><div class="x3">
        <div class="k3ad9f">{STORY}<ul>{LINKS}</ul></div><div class="x5"><h3>Readers</h3>{COMMENTS}</div></div>
        <div class="x6">{NOTICE}</div>""",
    "bare boxes": "".join(
        f"<div>{part}</div>"
        for part in (f"<ul>{LINKS}</ul>", NOTICE, STORY, COMMENTS, NOTICE)
    ),
    "boxes as paragraphs": f"""<div><ul>{LINKS}</ul></div>
        <div class="a"><h1>Title</h1>{PARAGRAPHS.replace("p>", "div>")}</div>""",
    "table layout": f"""<table><tr><td colspan=2>Welcome
        <tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{"<br><br>".join(BLOCKS)}
        <tr><td>{NOTICE}</table>""",
    "no box of its own": f"""<body><ul>{LINKS}</ul><div>{NOTICE}</div>{STORY}<div>{COMMENTS}</div><div>{NOTICE}</div>""",
    "nameless advert inside": "<div>"
    + STORY.replace("<p>Yes", "<div>Buy all of it <a href=/>now</a></div><p>Yes"),
    "outweighed by a remark": f'<div class="a">{STORY}</div><div class="b"><p>reader</p><p>{REMARK * 9}</p></div>',
    "wrapped paragraphs": f'<div class="n"><p>{NOTICE}</p></div><div class="h"><h1>Title</h1></div>'
    + "".join(f'<div class="p"><p>{block}</p></div>' for block in BLOCKS)
    + f'<div class="f"><p>{NOTICE}</p></div>',
    "all in a form": f"<form><nav>{LINKS}</nav><div>{STORY}</div><input name=q><button>Go</button></form>",
    "menu left open": f"<nav><ul>{LINKS}</ul><article>{STORY}</article><footer>{NOTICE}</footer>",
    "wrapper named after its sidebar": f"""<div class="sidebar-right"><main><h2>Title</h2>{PARAGRAPHS}</main>
        <aside>{NOTICE}</aside></div>""",
    "site name as headline": f"""<div class="x1"><h1>Site</h1><p>Our motto</p></div><ul>{LINKS}</ul>
        <div class="x2"><p>{NOTICE}</p></div><div class="x3"><h2>Title</h2>{PARAGRAPHS}</div>""",
    "remarks as inner articles": f"""<article>{STORY}<section><h3>Two readers say</h3>
        <article><p>{REMARK * 9}</p></article><article><p>{REMARK}</p></article></section></article>""",
    "body as inner article": f"""<article><h1>Title</h1><p>{BLOCKS[0]}</p>
        <article>{"".join(f"<p>{block}" for block in BLOCKS[1:])}</article></article>""",
    "headline apart": f'<nav>{LINKS}</nav><div><h1>Title</h1><div class="text">{PARAGRAPHS}</div></div>',
    "sections around an advert": f"""<div><div class="s"><h1>Title</h1><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div>
        <div class="ad">{NOTICE}</div><div class="s">{"".join(f"<p>{block}" for block in BLOCKS[2:])}</div></div>""",
    "unseen parts": f"""<title>Tab</title><style>p {{}}</style><article>{STORY}<script>a = "</article><p>x"</script>
        <!-- <p>old</p> --><p hidden>x<div style="display: none"><div>y</div>z</div><noscript><p>Enable</p></noscript>
        <svg><text>1</text></svg><form><label>Name</label></form>""",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_full_article_without_boilerplate(style):
    assert extract_article_text(PAGES[style]) == " ".join(["Title", *BLOCKS])


LONG_BLOCKS = [
    make_sentence(30 + n, num_words) for n, num_words in enumerate([45, 50, 90, 70, 40])
]
SPLIT_PAGES = {
    "unlike classes": "<main>{title}<div class=intro>{0}{1}</div><div class=text>{2}{3}{4}</div></main>",
    "separate wrappers": """<div id=content>{title}<div><section>{0}{1}</section></div>
        <div><div><section>{2}{3}</section></div></div><section>{4}</section></div>""",
    "nameless box with the headline": "<div>{title}<div class=a>{0}{1}{2}{3}</div><div class=b>{4}</div></div>",
    "paragraphs beside the headline": "<div>{title}{0}{1}{2}<section>{3}</section><div class=b>{4}</div></div>",
    "headline in the first box": "<main><div class=post>{title}{0}{1}{2}</div><div class=b>{3}{4}</div></main>",
    "one box named as content": "<main>{title}<div class=a>{0}{1}</div><div class=entry>{2}{3}</div>{4}</main>",
    "lead outside the article": "<main>{title}<div class=lead>{0}</div><article>{1}{2}{3}{4}</article></main>",
    "lead outside the main element": "<div class=top>{title}{0}</div><main>{1}{2}{3}{4}</main>",
    "no common box": "{title}<div class=a>{0}</div><div class=b>{1}{2}</div><section>{3}{4}</section>",
    "two nameless boxes": "<div class=a>{title}{0}{1}</div><div class=b>{2}{3}{4}</div>",
    "furniture in between": """<main>{title}<div class=a>{0}{1}</div><div class=ad>{notice}</div><ul>{links}</ul>
        <div class=b>{2}{3}{4}</div><div class=c><h3>Readers</h3>{remarks}</div></main>""",
}


@pytest.mark.parametrize(
    "around",
    ["", f"<ul>{LINKS}</ul><div class=x><p>{NOTICE}</p></div>"],
    ids=["bare", "framed"],
)
@pytest.mark.parametrize("style", SPLIT_PAGES)
def test_extracts_article_split_across_different_containers(style, around):
    parts = {
        "title": "<h1>Title</h1>",
        "notice": NOTICE,
        "links": LINKS,
        "remarks": COMMENTS,
    }
    page = SPLIT_PAGES[style].format(
        *[f"<p>{block}</p>" for block in LONG_BLOCKS], **parts
    )
    assert extract_article_text(f"<body>{around}{page}{around}</body>") == " ".join(
        ["Title", *LONG_BLOCKS]
    )


def test_uses_text_density_when_class_names_are_uninformative():
    page = f"<div class=a>{STORY}</div><div class=b><p>{{}}<p>{{}}</div>"
    assert extract_article_text(page.format(*LONG_BLOCKS[:2])) == " ".join(
        ["Title", *BLOCKS, *LONG_BLOCKS[:2]]
    )
    tag_heavy_blocks = [
        re.sub(r"\S+", r"<b>\g<0></b>", block) for block in LONG_BLOCKS[:2]
    ]
    assert extract_article_text(page.format(*tag_heavy_blocks)) == " ".join(
        ["Title", *BLOCKS]
    )


def test_keeps_short_lines_and_lead_paragraph_with_link():
    page = f"""<main><h1>Title</h1><div class=lead><p>{LONG_BLOCKS[0]} <a href=/>source</a></p></div>
        <h2>First</h2><div class=a><p>{LONG_BLOCKS[1]}<p>{LONG_BLOCKS[2]}</div><h2>Second</h2>
        <div class=b><p>{LONG_BLOCKS[3]}<ul><li>one<li>two</ul></div></main>"""
    assert (
        extract_article_text(page)
        == f"Title {LONG_BLOCKS[0]} source First {LONG_BLOCKS[1]} {LONG_BLOCKS[2]} Second {LONG_BLOCKS[3]} one two"
    )


def test_keeps_trailing_section_of_short_lines_in_main_element():
    page = f"<main><h1>Title</h1><div class=a>{PARAGRAPHS}</div><section><h2>Needed</h2><ul><li>eggs<li>flour</main>"
    assert extract_article_text(page) == " ".join(
        ["Title", *BLOCKS, "Needed eggs flour"]
    )


@pytest.mark.parametrize("opening", ["", "<div>", "<main>"])
def test_keeps_paragraphs_in_unclosed_divs(opening):
    page = f"{opening}<h1>Title</h1>" + "".join(f"<div>{block}" for block in BLOCKS)
    assert extract_article_text(page) == " ".join(["Title", *BLOCKS])


def test_decodes_entities_and_normalizes_whitespace_like_a_browser():
    page = """<article><h2>\n A&amp;B &lt;i&gt; &#x1F600;\t&eacute;</h2>
        <p>un<b>bro</b>ken<br>line&nbsp;end <a href=/>a link</a><p><a href=/>Only a link</a>
        <ul><li>one<li>two</ul><table><tr><td>1<td>2</table><pre>x\n  y</pre><![odd]></div>"""
    assert (
        extract_article_text(page)
        == "A&B <i> 😀 é unbroken line end a link Only a link one two 1 2 x y"
    )


TAGS = "div p article header h1 h2 ul li table td nav main section a span form body".split()
HTML_FRAGMENTS = [
    *(
        f"<{tag}{attribute}>"
        for tag in TAGS
        for attribute in ("", " class=header", " class=post", " href=/")
    ),
    *(f"</{tag}>" for tag in TAGS),
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.sampled_from(HTML_FRAGMENTS), st.booleans()), max_size=40))
def test_malformed_html_yields_page_words_in_order_without_duplicates(parts):
    page = "".join(
        f"{tag} {i} " if has_word else tag for i, (tag, has_word) in enumerate(parts)
    )
    extracted = [int(word) for word in extract_article_text(page).split()]
    assert extracted == [
        i for i, (_, has_word) in enumerate(parts) if has_word and i in extracted
    ]


def test_smoothing_and_clustering():
    smoothed = gaussian_smooth(np.array([0.0, 0, 0, 10, 0, 0, 0]), 1.0)
    assert smoothed.sum() == pytest.approx(10) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([1.0, 40, 3, 55, 2, 47])) == 40


def test_extracted_text_matches_article_element_on_sample_pages(spark, sample_dir):
    def get_expected_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = read_table(spark, sample_dir, "pages")
    expected = [
        (
            row.page_id,
            row.url,
            get_expected_text(row.html),
            len(get_expected_text(row.html)),
        )
        for row in pages.collect()
    ]
    assert_same_rows(extract_main_text(pages), expected)


def test_handles_null_empty_duplicate_tied_and_large_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("&#" + "9" * 5000, "\ufffd"),
        (f"<nav>{LINKS}</nav><article></article><footer>{NOTICE}</footer>", ""),
        ("just 😀 text", "just 😀 text"),
        ("just 😀 text", "just 😀 text"),
        ("<article><p>one</p></article><article><p>two</p></article>", "one"),
        ("<div>" * 20_000 + "<p>word</p>" * 20_000, " ".join(["word"] * 20_000)),
        ("<blockquote>word" * 20_000, " ".join(["word"] * 20_000)),
    ]
    pages = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], [(None, None, page) for page, _ in cases]),
        "text",
    )
    assert_same_rows(
        extract_main_text(pages), [(None, None, text, len(text)) for _, text in cases]
    )
