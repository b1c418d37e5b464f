"""Tests for HTML main-text extraction. All pages, notices and user comments here are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm import queries
from quotemart.llm.html_text import content_threshold, extract_main_text, smooth
from tests.builders import to_sorted_tuples
from tests.llm.corpus import prose

RNG = random.Random(16)
PARAGRAPHS = [prose(RNG, 6), "Yes.", prose(RNG, 1), prose(RNG, 9), "The end."]
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
TITLED_BODY = f"<h1>Title</h1>{BODY}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
USER_COMMENTS = "".join(
    f"<div><b>user{n}</b> <i>now</i><p>{prose(RNG, 8)}</p></div>" for n in range(9)
)
LEGAL_FOOTER = "<div><span>Imprint</span> | <span>Terms</span></div>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1>Title</h1><p>By someone</p></header>{BODY}<footer>Tags</footer></article>
        <section id="comments">{USER_COMMENTS}</section></main><aside>{prose(RNG, 30)}</aside>""",
    "classes": f"""<div class="cookie-notice">{prose(RNG, 5)}</div><div class="page has-sidebar">
        <div class="post">{TITLED_BODY}<div class="adSlot">Buy</div><form>Mail <input></form></div>
        <div id="sidebar">{prose(RNG, 2)}</div></div>""",
    "unmarked": f"""<div><ul>{LINKS}</ul></div><div><div>{TITLED_BODY}<ul>{LINKS}</ul></div>
        <div>{USER_COMMENTS}</div></div>{LEGAL_FOOTER}""",
    "untitled": f"<div>{LINKS}</div><div><h2>Title</h2>{BODY}</div>{LEGAL_FOOTER * 4}",
    "sections": f"""<div><h1>Title</h1><section><p>{"<p>".join(PARAGRAPHS[:2])}</section>
        <section><p>{"<p>".join(PARAGRAPHS[2:])}</section></div>{LEGAL_FOOTER}""",
    "table": f"<form><table><tr><td><ul>{LINKS}</ul><td>{TITLED_BODY}<tr><td>Imprint</table></form>",
    "flat": f"{LEGAL_FOOTER * 4}<ul>{LINKS}</ul>{TITLED_BODY}<ul>{LINKS}</ul>{LEGAL_FOOTER * 4}",
    "teasers": f"<div>{TITLED_BODY}</div>"
    + f"<article><h3>More</h3>{prose(RNG, 1)}</article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Site</title><style>p{}</style><script>x = "<p>no</p>"</script></head>'
    assert (
        extract_main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h1>T</h1>{lead}</section><section>{rest}{last}</section></main>",
        "<div><div><div><h1>T</h1>{lead}</div></div><aside>Buy</aside>{rest}{last}</div>{print}",
        "<section><h1>T</h1>{lead}</section><div>{rest}</div><div>{last}</div>{print}",
        "<div><div><h2>T</h2>{lead}</div><div>{rest}</div><div>{last}</div></div>{print}",
        "<div><div><h1>T</h1>{lead}</div><div>{rest}{last}</div><div>{chatter}</div>{print}</div>",
    ],
)
def test_extracts_article_split_across_containers(layout):
    rng = random.Random(19)
    paragraphs = [*(prose(rng, 10) for _ in range(42)), "The end."]
    lead, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    parts = {"lead": lead, "rest": "".join(rest[:-2]), "last": "".join(rest[-2:])}
    page = layout.format(**parts, chatter=USER_COMMENTS, print=LEGAL_FOOTER)
    assert extract_main_text(page).splitlines() == ["T", *paragraphs]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("wrapper", ["main", "div"])
def test_prefers_main_article_over_titled_teaser(wrapper, tag):
    teaser = (
        f"<article><h1>Elsewhere</h1><p>{prose(random.Random(20), 3)}</p></article>"
    )
    assert (
        extract_main_text(
            f"<{wrapper}>{teaser}<{tag}>{TITLED_BODY}</{tag}></{wrapper}>"
        )
        == ARTICLE
    )


def test_includes_continuation_after_article_element_but_not_comments():
    opening = f"<article><h1>Title</h1><p>{PARAGRAPHS[0]}</p></article>"
    rest = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS[1:])
    assert extract_main_text(f"{opening}<div>{rest}</div>") == ARTICLE
    assert (
        extract_main_text(f"<article>{TITLED_BODY}</article><div>{USER_COMMENTS}</div>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#x1D538;&nbsp;&eacute; </p>", "a bc &lt; 𝔸 é"),
        (
            "<article><p><b>a<br><p>b <a href=x>c</a><!-- d --><p><a href=x>e</a>",
            "a\nb c\ne",
        ),
        (
            "<article><ul><li>a<li>b</ul><p hidden>c<p>d<button>e</button></article>f",
            "a\nb\nd",
        ),
        ("<nav>Home</nav><article></article><div>Imprint</div>", ""),
        ("<p>a<![odd[ b ]]>c &#" + "9" * 5000 + ";", "ac �"),
        ("no markup at all", "no markup at all"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert extract_main_text(page) == text


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + [*"x <&\n"])
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_lines(parts):
    text = extract_main_text("".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_smoothed_threshold_keeps_short_content_line_and_drops_boilerplate():
    ratios = smooth(
        np.array([2, 1, 2, 1, 0, 0, 90, 120, 3, 100, 80, 0, 0, 1, 2, 1]), 1.0
    )
    content_indices = np.flatnonzero(ratios >= content_threshold(ratios))
    assert set(range(6, 11)) <= set(content_indices) <= set(range(5, 12))


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    expected = []
    for page_id, url, page in to_sorted_tuples(
        queries.read_table(spark, input_dir, "pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(queries.html_extraction(spark, input_dir)) == expected
