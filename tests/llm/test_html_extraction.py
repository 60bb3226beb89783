"""Test main-text extraction on synthetic pages, including malformed HTML."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, sort_rows, generate_words, table
from tests.support import LARGE_DATA_CONF
from tillhouse import session
from tillhouse.llm.html_blocks import Page
from tillhouse.llm.html_extraction import extract_main_text, select_content_paths

SCHEMA = "page_id long, url string, html string"

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_words("menu", 6)
)
NOISE = " ".join(generate_words("noise", 30))
TEMPLATES = [
    f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><!-- <p>gone</p> -->
    <main><article class="post-{{n}}">{{body}}<div class="ad">{NOISE}</div></article>
    <section id="comments"><article><p>{NOISE * 9}</p></article></section></main>
    <aside>{NOISE}</aside><footer>&copy; {NOISE}</footer>""",
    f"""<div id="cookieNotice">{NOISE}</div><div class="wrap has-sidebar"><div class="x">{{body}}
    <form><label>{NOISE}</label><input></form></div><div class="sidebar">{NOISE}</div></div>""",
    f"""<TABLE><TR><TD><ul>{MENU}</ul><TD>{{body}}<TD>Short teaser</TABLE>""",
    f"""<form id="all"><div class="topbar">{NOISE}</div><main>{{body}}</main></form>""",
    f"""<main><div class="q"><p><a>x</a> | <a>home page</a> | <a>about us</a></p>{{body}}</div>
    <div class="z"><div><p>Nice</p></div><div><p>Agreed</p></div></div></main>""",
]


def extract_full_text(markup):
    page = Page(markup)
    return page.text_under(page.elements[0].path_key)


def test_extracts_exact_article_text_from_every_template(spark):
    rows, expected = [], {}
    for n in range(40):
        lines = [
            " ".join(generate_words(f"{n}.{line}", 5 + n)) + ' <é> & "😀"'
            for line in range(1 + n % 4)
        ]
        lines *= 3_000 if n == 0 else 1
        body = "".join(
            f"<p>{html.escape(line)}".replace(" ", " \n\t") for line in lines
        )
        rows.append(
            (n, f"http://h{n % 5}.test/{n}", TEMPLATES[n % 5].format(n=n, body=body))
        )
        expected[n] = "\n".join(lines)
    actual = collect_by_id(extract_main_text(table(spark, rows, SCHEMA)), "page_id")
    assert {page_id: row.text for page_id, row in actual.items()} == expected


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_host_content_path_takes_precedence_over_longer_teaser(spark, changes):
    def make_page(n_words):
        return f'<div class="b a n{n_words}"><p>{"word " * n_words}</div><div class="c">{NOISE}</div>'

    rows = [(n, "http://big.test/", make_page(900 + n)) for n in range(8)]
    pages = table(
        spark,
        [*rows, (8, "http://BIG.test/", make_page(1)), (9, None, make_page(1))],
        SCHEMA,
    )
    assert select_content_paths(pages).collect() == [
        ("big.test", [("body>div.a.b", 8)])
    ]
    with session.settings(spark, changes):
        actual = collect_by_id(extract_main_text(pages), "page_id")
    assert (actual[8].text, actual[9].text) == ("word", NOISE)


def test_extracts_rare_template_articles_when_host_path_is_teaser_or_empty(spark):
    def make_page(css_class, teaser):
        return (
            f"<div class=usual><p>{teaser}</div><div class={css_class}><p>{NOISE}</div>"
        )

    markups = [f"<div class=usual><p>{NOISE}</div>"] * 200
    markups += [
        make_page(css_class, "Read our other stories") for css_class in "abcdef" * 2
    ]
    markups += [make_page("lone", ""), make_page("single", "&nbsp;")]
    pages = table(
        spark,
        [(n, "http://a.test/", markup) for n, markup in enumerate(markups)],
        SCHEMA,
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [NOISE] * len(
        markups
    )


def test_ignores_coincidental_positional_path_match(spark):
    rows = [(n, "http://a.test/", f"<div><p>{NOISE}</div>") for n in range(9)]
    rows += [(9, "http://a.test/", f"<div>Closed today</div><div><p>{NOISE}</div>")]
    assert {
        row.text for row in extract_main_text(table(spark, rows, SCHEMA)).collect()
    } == {NOISE}


def test_extracts_full_article_regardless_of_nesting_and_wrappers(spark):
    body = " ".join(generate_words("long", 200))
    thread = f"<div><p>{NOISE}</div>" * 3
    expected = {
        f"<article><h1>T</h1><div class=a><div class=content><p>{body}</article>": f"T\n{body}",
        f"<div id=content><div>{body}</div><div>End</div></div>": f"{body}\nEnd",
        f"<div class=x><p>Lead<table><tr><td>{body}</table></div>": f"Lead\n{body}",
        f"<div class='post comments-open'><p>Hi</div><div class=comments>{NOISE}</div>": "Hi",
        f"<form><div id=content><p>Hi</div></form><footer>{NOISE}</footer>": "Hi",
        f"<main hidden><p>{NOISE}</main><form><main><p>Hi</main></form>": "Hi",
        f"<article><p>Hi</article><div class=z><h3>3 Comments</h3>{thread}</div>": "Hi",
        f"<article><p>Hi<section><h2>Kommentare</h2>{thread}</section></article>": "Hi",
        "<article><section><h2>Comments</h2><p>Use #.</section></article>": "Comments\nUse #.",
        "<article><pre>x = 1 <span class=comment># one</span></pre></article>": "x = 1 # one",
    }
    rows = [(n, f"http://h{n}.test/", markup) for n, markup in enumerate(expected)]
    actual = collect_by_id(extract_main_text(table(spark, rows, SCHEMA)), "page_id")
    assert [actual[n].text for n in range(len(rows))] == list(expected.values())


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a<b>b<br><p>c</b> d</i></p>e", "ab\nc d\ne"),
        ("1 < 2 &lt;b&gt; &amp;amp; &#x41;&nbsp;&eacute;", "1 < 2 <b> &amp; A é"),
        ('<p title="a>b">x<span class="ad"><span>no</span>no</span>y</p>', "xy"),
        (
            "<article><header><h1>Title</h1>By us</header><ul><li>a<li>b</ul>",
            "Title\na\nb",
        ),
        (
            '<p hidden>no</p><p style="display: none">no</p><svg><title/></svg>yes',
            "yes",
        ),
        ("kept<script>never closed<p>", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("x" + '<a href="' * 20_000, "x"),
        ("&#" + "9" * 5_000 + ";", "\ufffd"),
    ],
    ids=range(9),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_full_text(markup) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / = \" ' <p <td </p> </div> <li> <tr> <a> <!-- & x".split()
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert "\n\n" not in extract_full_text("".join(fragments))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "x://h", None),
        (1, "x://h", ""),
        (2, "", "<nav>a</nav>"),
        *[(None, None, "b")] * 2,
    ]
    actual = (
        extract_main_text(table(spark, rows, SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert sort_rows(actual) == [(1, ""), (1, ""), (2, ""), (None, "b"), (None, "b")]
    assert extract_main_text(table(spark, [], SCHEMA)).isEmpty()
