"""Tests that page differencing removes boilerplate and preserves article text. Pages and hosts are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm.alignment import longest_common_subsequence
from clickloom.llm.page_differencing import RUN_PAGES, extract_main_text
from clickloom.llm.page_lines import extract_page_lines
from clickloom.llm.queries import page_main_texts
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpus import read_sample_rows, with_colliding_columns
from tests.tables import make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_unstructured_html(*lines):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages, **options):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        text
        for _, text in sorted(
            tuples(extract_main_text(pages_df, **options).select("page_id", "text"))
        )
    ]


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in remaining for position in positions)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a\n <b>b</b>c&amp;&#233;&lt;p&gt;<p> d <br>e", ["a bc&é<p>", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><![odd]>a<p hidden>b',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="cookieBar">c</div><div class="has-sidebar">a</div><ul id="comments"><li>c<li>d</ul>',
            ["a"],
        ),
        (
            "<p>x<article><header><h1>t</h1>by</header><p>a</div>b<p class=ad>c<p>d</article>y",
            ["t", "a", "b", "d"],
        ),
        ("<form><h1>t</h1><main><p>a</main></form>", ["a"]),
        (
            "<div><a>Home</a> | <a>Shop</a></div><p>see <a>this</a> page",
            ["see this page"],
        ),
        (
            "<ul><li class=promo>x<li>a</ul><table><tr><td class=menu>m<td>b</table>",
            ["a", "b"],
        ),
        (
            '<div class="content-sidebar-wrap"><article><h1>t</h1>a</article>s</div>',
            ["t", "a"],
        ),
        ('<div class="comments"><article>c</article></div>', []),
        (f"a &#{'9' * 5000}; 1 < 2<div class=", ["a \ufffd 1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<P title='1 > 0' CLASS=lead>a<button>b</button> c<svg/> d<BR/>e<!--> f<!-- cut <p>g",
            ["a c d", "e f"],
        ),
        (
            "<SCRIPT>if (a<b) x='<p>'</Script >a<textarea><p></textarea><?php b ?><style>cut",
            ["a"],
        ),
        ("a" + "<i x='" * 50_001, ["a"]),
    ],
    ids=range(15),
)
def test_extracts_content_lines_from_markup(page, lines):
    assert [
        line.text for line in extract_page_lines(page) if not line.is_furniture
    ] == lines


@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cc", "Cs", "Cn", "Z"]), min_size=1),
        max_size=5,
    )
)
def test_escaped_paragraphs_round_trip(paragraphs):
    page = "".join(
        f'<p title="{html.escape(text)}">{html.escape(text)}' for text in paragraphs
    )
    assert [line.text for line in extract_page_lines(page)] == paragraphs


def test_differencing_alone_removes_section_templates_on_large_host(strained):
    pages, expected = [], []
    for n in range(3 * RUN_PAGES):
        section = ("news", "shop", "wiki")[n % 3]
        content = [f"title {n}", f"body {n}", *[f"{section} menu"] * (n % 50 == 0)]
        pages.append(
            (
                f"https://Big.example/{section}/{n}",
                make_unstructured_html(
                    f"{section} menu", "ad", *content, f"{section} end"
                ),
            )
        )
        expected.append("\n".join(content))
    assert extract_texts(strained, pages, use_markup=False) == expected


def test_distinguishes_alternating_templates_under_same_path_by_links(spark):
    def make_page(n, link, template):
        return f"http://a.example/{n:02}", make_unstructured_html(
            f"<a href=/{link}>menu {template}</a>", n, f"end {template}"
        )

    alternating_pages = [make_page(n, n % 8, n % 8) for n in range(24)]
    unique_link_pages = [make_page(n, n, "other") for n in range(24, 30)]
    assert extract_texts(
        spark, alternating_pages + unique_link_pages, use_markup=False
    ) == [str(n) for n in range(30)]


def test_markup_rules_remove_only_boilerplate_missed_by_differencing(spark):
    def make_page(page_id, body):
        return (
            page_id,
            f"http://a.example/{page_id}",
            f"<nav>menu</nav>{make_unstructured_html(body)}<p class=comment>reply {page_id}",
        )

    result_df = extract_main_text(
        make_df(
            spark,
            PAGES_SCHEMA,
            [
                make_page(0, "one"),
                make_page(1, "one"),
                make_page(2, "one"),
                make_page(3, "two"),
            ],
        )
    )
    assert_same_rows(
        tuples(result_df.drop("page_id", "url")), [("one", 1, 1)] * 3 + [("two", 1, 1)]
    )


def test_isolates_hosts_and_preserves_content_of_duplicate_pages(spark):
    pages = [
        ("http://a.example/1", make_unstructured_html("menu", "one")),
        ("http://a.example/1?print", make_unstructured_html("menu", "one")),
        ("https://user@A.example/2#top", make_unstructured_html("menu", "two")),
        ("http://b.example/1", make_unstructured_html("menu", "one")),
    ]
    assert extract_texts(spark, pages) == ["one", "one", "two", "menu\none"]


@pytest.mark.parametrize(
    ("copy_link", "other_link"),
    [("home", "home"), ("story", "other{}"), ("copy{}", "other{}")],
    ids=["same links", "copies share their links", "own links"],
)
def test_removes_unmarked_menu_from_hundreds_of_duplicates(
    any_session, copy_link, other_link
):
    def make_page(link, n, body):
        ads = f"<p class=ad>offer {n}</p>" * (1 + n % 3)
        return ads + make_unstructured_html(
            f"Menu of the site <a href=/{link.format(n)}>go</a>", body, "end"
        )

    duplicates = [
        (f"http://a.example/3?utm_source={n}", make_page(copy_link, n, "copied"))
        for n in range(3 * RUN_PAGES)
    ]
    distinct_pages = [
        (f"http://a.example/{n}", make_page(other_link, n, f"story {n}"))
        for n in range(8)
    ]
    assert extract_texts(any_session, duplicates + distinct_pages) == ["copied"] * len(
        duplicates
    ) + [f"story {n}" for n in range(8)]


def test_page_between_duplicate_groups_is_compared_with_more_distant_pages(spark):
    def make_duplicates(path, *lines):
        return [
            (
                f"http://{path}?page={n}",
                f"{make_unstructured_html(*lines)}<p class=comment>reply {n}",
            )
            for n in range(20)
        ]

    middle_page = [
        ("http://a.example/2", make_unstructured_html("menu", "two", "saying"))
    ]
    adjacent_pages = make_duplicates(
        "a.example/1", "menu", "one", "saying"
    ) + make_duplicates("a.example/3", "menu", "three", "saying")
    distant_pages = [
        (f"http://a.example/{n}", make_unstructured_html("menu", n))
        for n in range(4, 8)
    ]
    other_host_pages = make_duplicates("b.example/1", "menu", "one")
    expected = [
        "two\nsaying",
        *["one\nsaying"] * 20,
        *["three\nsaying"] * 20,
        *"4567",
        *["menu\none"] * 20,
    ]
    assert (
        extract_texts(
            spark, middle_page + adjacent_pages + distant_pages + other_host_pages
        )
        == expected
    )


def test_removes_article_prose_only_if_shared_by_all_compared_pages(spark):
    def make_article(n):
        return f"<article><h1>t{n}</h1><p>b{n}<p>c{n}<p>saying {n % 2}<p>Sign up!</article>"

    pages = [(f"http://a.example/{n}", make_article(n)) for n in range(8)]
    expected = [f"t{n}\nb{n}\nc{n}\nsaying {n % 2}" for n in range(8)]
    assert extract_texts(spark, pages) == expected
    assert extract_texts(spark, pages, keep_prose=True) == [
        f"{text}\nSign up!" for text in expected
    ]


def test_returns_text_for_every_edge_case_row(spark):
    long_lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (None, None, None, ""),
        (1, "http://a.example/", "", ""),
        (2, None, make_unstructured_html("same", "x"), "same\nx"),
        (2, "no host", make_unstructured_html("same", "y"), "same\ny"),
        (
            3,
            "http://a.example/long",
            make_unstructured_html("menu", *long_lines),
            "\n".join(long_lines),
        ),
        *[(4, "http://a.example/long", make_unstructured_html("menu", "😀"), "😀")] * 2,
    ]
    result_df = extract_main_text(
        with_colliding_columns(make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows]))
    )
    assert_same_rows(
        tuples(result_df.select("page_id", "url", "text")),
        [(*row[:2], row[3]) for row in rows],
    )
    assert extract_texts(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, page in read_sample_rows(sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    assert_same_rows(
        tuples(page_main_texts(spark, sample_dir).select("page_id", "text", "n_chars")),
        expected,
    )
