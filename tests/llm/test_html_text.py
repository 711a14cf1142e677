"""Tests for main text extraction from synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.html_text import extract_main_text, main_text
from tests.llm.support import assert_input_columns_preserved, with_conflicting_columns
from tests.support import make_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Boats, some old, came out."
SECOND_PARAGRAPH = "By noon, the council had met twice. Nobody could say, even roughly, when the water would fall."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_TEXT = (
    "Well, I never, said one reader, and went on, at length, about drains, dams, and taxes. "
    * 5
)
LINKS = "".join(f"<li><a href='/{n}'>Another story, number {n}.</a>" for n in range(30))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><article><header><h1>Flood</h1>
        </header><div class=body>{ARTICLE_HTML}</div><div class="ad-slot">Buy, buy, buy.</div></article>
        <aside><p>{COMMENT_TEXT}</aside><section id=comments><article><p>{COMMENT_TEXT}</article></section>
        <form><p>Sign up, please.</p></form><footer>{COMMENT_TEXT}</footer>""",
    "unnamed divisions": f"""<div class=a><ul>{LINKS}</ul></div><div class=b>We use biscuits.</div>
        <div class=c><h1>Flood</h1><div class=d>{ARTICLE_HTML}</div></div>
        <div class=e><p>Call us<p>Visit us</div>""",
    "table": f"""<table><tr><td class=l><ul>{LINKS}</ul>Weather
        <td class=m><h2>Flood</h2>{ARTICLE_HTML}</table>Imprint""",
    "wrapped": f"""<form><div class='page has-sidebar'><main><h1>Flood</h1>{ARTICLE_HTML}</main>
        <p>Log in</div></form>""",
    "article in a form": f"""<form><article><h1>Flood</h1>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer></form>
        <form id=ask><p>{COMMENT_TEXT}</form>""",
    "divisions in a form": f"""<form id=page><nav><ul>{LINKS}</ul></nav><div class=c><h1>Flood</h1>{ARTICLE_HTML}
        </div><div class=comments><p>{COMMENT_TEXT}</div></form>""",
    "unclosed": f"""<title>T</title><script>var t='</p><p>x';</script>
        <article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<a hr""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert (
        main_text(LAYOUTS[layout])
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_short_blocks_share_score_of_surrounding_paragraphs():
    short_blocks = "<h2>Needs</h2><ul><li>sand<li>bags</ul><table><tr><td>3 m</table><blockquote>Go</blockquote>"
    text = main_text(
        f"<div class=x>Hello</div><div class=y>{ARTICLE_HTML}{short_blocks}<ol>{LINKS}</ol></div>"
    )
    assert text.split("\n\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Needs",
        "sand",
        "bags",
        "3 m",
        "Go",
    ]


def test_strips_markup_and_decodes_entities():
    html = """<p> A &amp; B\n\t<i>caf</i>&eacute; &#x41;&lt;b&gt; <a href=x>see</a><br>more<!-- no -->
        <span hidden>no <span>no</span> no</span><style>p{}</style><svg><text>no</text></svg><![x]>.</p>"""
    assert main_text(html) == "A & B café A<b> see more ."


def test_prefers_one_word_article_over_long_footer():
    assert (
        main_text(
            f"<div class=ad>{COMMENT_TEXT}</div><article><p>Yes</article><footer>{COMMENT_TEXT}"
        )
        == "Yes"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- <? & &# ; p div li td a svg \" ' = x \0".split() + [" "]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_handles_edge_cases_and_duplicates(spark):
    expected = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<nav>Home</nav><footer>Bye.</footer>", ""),
        ("just text &", "just text &"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    pages_df = make_df(
        spark,
        [(None, None, html) for html, _ in expected],
        "page_id bigint, url string, html string",
    )
    result_rows = extract_main_text(
        with_conflicting_columns(pages_df, "text")
    ).collect()
    assert [(row.html, row.text) for row in result_rows] == expected
    assert_input_columns_preserved(result_rows)
