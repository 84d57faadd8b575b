import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import reports
from postflow.llm.alignment import find_lcs_positions
from postflow.llm.main_text import extract_main_text
from postflow.llm.page_lines import page_lines
from tests.llm.support import sort_rows, table
from tests.support import rows, count_rows_per_task, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_plain_page(section, *paragraphs):
    """Build a page with no semantic markup to separate the article from the boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>All about {section}</div><div>{body}</div><div>Made by the {section} desk</div>"


def extract_page_texts(spark, pages, **options):
    data = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(table(spark, data, PAGES_SCHEMA), **options)
    return [text for _, text in collect_tuples(result_df, "page_id", "text")]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    dp_row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, dp_row = dp_row, [0]
        for i, right_item in enumerate(right):
            dp_row.append(
                max(
                    dp_row[-1], prev_row[i + 1], prev_row[i] + (left_item == right_item)
                )
            )
    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == dp_row[-1]
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("source", "wanted"),
    [
        ("<P>a \n <B>b</b>c<br/>d<li>e<li>f", ["a bc", "d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy 1 < 2", ["<p> &amp; éé © 1 < 2"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no -->a<title>no</title>',
            ["a"],
        ),
        (
            '<p title="a > b">c</p><p hidden>no<p style="display: none">no<p>d',
            ["c", "d"],
        ),
        ("</div></b><svg/>a<svg><text>no</text></svg><p>b<a href='cut off", ["a", "b"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_html_into_lines(source, wanted):
    assert [line.text for line in page_lines(source)] == wanted


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x</i>", "<a b='", "<", "<!--", "<script>"]
)
def test_parses_malformed_html_in_linear_time(unit):
    page_lines(unit * 100_000)


def test_page_comparison_removes_section_templates_without_markup(spark, monkeypatch):
    monkeypatch.setattr("postflow.llm.main_text.PAGES_PER_STRETCH", 3)
    sections = [f"s{i % 20}" for i in range(40)]
    pages = [
        (
            f"https://Example.org:80/{section}/{i}#top",
            make_plain_page(section, f"Story {i}"),
        )
        for i, section in enumerate(sections)
    ]
    pages += [
        ("http://example.org/z", pages[0][1]),
        ("http://example.net/s0/1", pages[0][1]),
    ]
    unpaired_text = "All about s0\nStory 0\nMade by the s0 desk"
    expected = [*(f"Story {i}" for i in range(40)), "Story 0", unpaired_text]
    assert extract_page_texts(spark, pages, use_markup=False) == expected


def test_distinguishes_templates_interleaved_in_path_order(spark):
    pages = [
        (f"http://example.org/{i}", make_plain_page(i % 3, f"Story {i}"))
        for i in range(9)
    ]
    assert extract_page_texts(spark, pages, use_markup=False) == [
        f"Story {i}" for i in range(9)
    ]


def test_pages_with_unique_first_line_are_paired_by_path(spark):
    pages = [
        (f"http://a/{i % 4}/{i}", f"<p>Story {i}<p>Desk {i % 4}") for i in range(8)
    ]
    assert extract_page_texts(spark, pages, use_markup=False) == [
        f"Story {i}" for i in range(8)
    ]


def test_markup_corrects_page_comparison(spark):
    def make_semantic_page(number, story):
        return f"""<body class="has-sidebar"><header><h1>Site</h1></header>
            <div id="cookie-bar">Visit {number}</div>
            <aside><article>Teaser {number}</article></aside>
            <article><header><h1>Title {story}</h1></header><p>Common opening of all stories</p>
            <div>Tell a friend</div><p>Story {story}</p><form>Your name</form>
            <section class="comments"><p>Comment {number}</p></section></article>
            <footer>Page {number}</footer>"""

    pages = [(f"http://a.example/{i}", make_semantic_page(i, i)) for i in range(3)]
    pages += [
        (f"http://b.example/{i}", make_plain_page("b", i, "Quoted", -i)) for i in (1, 2)
    ]
    stories = [f"Title {i}\nCommon opening of all stories\nStory {i}" for i in range(3)]
    assert extract_page_texts(spark, pages) == [
        *stories,
        "1\nQuoted\n-1",
        "2\nQuoted\n-2",
    ]


def test_unpaired_pages_fall_back_to_markup(spark):
    pages = [
        '<div class="site-header">Site</div><div><p>Story</div><div id="footer">End</div>',
        '<div>Welcome</div><div class="post-body"><p>Story<span class="ad"> Buy</span></div>',
        "<form><div>Log in</div><article><p>Story</article></form>",
        '<div class="sidebar-layout"><main><p>Story</p><div><a>Home</a></div></main></div>',
    ]
    assert extract_page_texts(spark, [(None, page) for page in pages]) == [
        "Story"
    ] * len(pages)


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(50_000)]
    data = [(1, "http://a/1", None), (2, "http://a/2", ""), (3, None, "<p>x")]
    data += [
        (4, "", "<p>x<p>y"),
        *[(None, "http://a/3", make_plain_page("a", "twice"))] * 2,
    ]
    data += [
        (5, "http://a/3", make_plain_page("a", *many_lines)),
        (6, "://", "<nav>menu</nav>"),
    ]
    expected = ["", "", "x", "x\ny", "twice", "twice", "\n".join(many_lines), ""]
    actual = collect_tuples(
        extract_main_text(table(spark, data, PAGES_SCHEMA)), "page_id", "url", "text"
    )
    assert actual == sort_rows((*row[:2], text) for row, text in zip(data, expected))
    assert rows(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []


def test_heavily_duplicated_page_does_not_skew_partitions(unaided):
    pages_df = unaided.range(4000, numPartitions=16).selectExpr(
        "id AS page_id",
        "concat('http://a.example/', id) AS url",
        "concat('<p>Site<p>', if(id % 2 = 0, 'Not found', string(id))) AS html",
    )
    result_df = extract_main_text(pages_df)
    assert max(count_rows_per_task(result_df)) < 4000 / 3
    expected = [(i, str(i) if i % 2 else "Not found") for i in range(4000)]
    assert collect_tuples(result_df, "page_id", "text") == expected


def test_report_contains_every_article(sample, corpus):
    expected = []
    for page in corpus("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        num_removed_lines = len(page_lines(page["html"])) - len(text.splitlines())
        expected.append(
            (page["page_id"], page["url"], text, len(text), num_removed_lines)
        )
    actual = collect_tuples(reports.main_text_report(sample.spark, sample.path))
    assert [(*row[:4], sum(row[4:])) for row in actual] == sort_rows(expected)
