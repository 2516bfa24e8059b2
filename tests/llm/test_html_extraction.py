"""HTML extraction tests. All pages and reader comments in this file are synthetic."""

import itertools

import numpy as np
import pytest

from barloom.llm.html_blocks import FURNITURE, Page
from barloom.llm.html_extraction import extract_main_text
from barloom.llm.suffix_array import build_suffix_array
from tests.llm.corpora import collect_by_id, generate_text, with_text_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, rows, **options):
    pages_df = spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], PAGES_SCHEMA
    )
    results = collect_by_id(extract_main_text(pages_df, **options))
    return [results[page_id].text for page_id in range(len(rows))]


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_suffix_array_is_sorted_up_to_depth(depth):
    tokens = np.random.default_rng(depth).integers(1, 3, 400).astype(np.uint64)
    order, intervals = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert prefixes == sorted(prefixes) and sorted(order) == list(range(400))
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>f &amp;amp; &#233;&nbsp;&lt;p&gt;",
            ["a bc d", "e", "f &amp; é <p>"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<p title="a > b">1 < 2</p><img alt=don\'t>x', ["1 < 2", "x"]),
        ("<nav><ul><li>a<li>b</nav>c<aside>d</aside><footer>e", ["c"]),
        (
            '<div class="side cookieBanner">a</div><div class="has-sidebar">b</div><p hidden>c<p>d',
            ["b", "d"],
        ),
        ('<p>a <span class="ad">b <span>c</span> d</span> e</p>', ["a e"]),
        (
            '<div id="comments"><article>a</article></div><form>b<article>c</article></form>',
            ["c"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>title</h1>by me</header>text",
            ["title", "text"],
        ),
        (
            '<p><a href="/">Home</a> <a href="/x">Our team</a></p><p>see <a href="/">this</a> page',
            ["see this page"],
        ),
        ('<div id="site-header">a</div><div class="entry-header">b</div>', ["b"]),
        ('<div class="sidebar-wrap">a<div role="main">b</div></div>', ["b"]),
        ("<div>" * 50_000 + "deep" + "</x>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=itertools.count(),
)
def test_parses_non_boilerplate_blocks(source, expected):
    assert [
        block.text for block in Page(source).blocks if block.zone != FURNITURE
    ] == expected


@pytest.mark.parametrize("shard_bytes", [1, 100_000, 1 << 22])
def test_removes_unmarked_boilerplate_regardless_of_shard_size(spark, shard_bytes):
    rows, expected = [], []
    for i in range(400):
        is_host_b = i % 4 == 0
        quotes = [generate_text("quoted", 12)] * (i % 9 == 0)
        body = [
            generate_text(i, 30),
            *quotes,
            generate_text(f"top of {not is_host_b}", 10) if i < 2 else f"Short{i}.",
        ]
        blocks = [
            generate_text(f"top of {is_host_b}", 10),
            "Home",
            *body,
            generate_text(f"offer {i % 3}", 9),
            "Thanks for reading",
        ]
        rows.append(
            (
                f"https://{'ab'[is_host_b]}.test/{i}",
                "".join(f"<div>{block}</div>" for block in blocks),
            )
        )
        expected.append(" ".join(body))
    assert extract_page_texts(spark, rows, shard_bytes=shard_bytes) == expected


def test_removes_article_text_only_when_shared_by_nearly_all_pages(spark):
    bodies = [
        [generate_text(i, 60), *[generate_text("popular", 12)] * (i % 2)]
        for i in range(10)
    ]
    pages = [
        f"<p>outside</p><article><p>{'<p>'.join(body)}<p>{generate_text('notice', 10)}"
        for body in bodies
    ]
    pages = [
        f"{page}<article>Reply {i}</article></article>" for i, page in enumerate(pages)
    ]
    assert extract_page_texts(spark, [("http://a.test/", page) for page in pages]) == [
        " ".join(body) for body in bodies
    ]


def test_removes_unique_text_outside_main_content(spark):
    main_content = f"<div><h1>Title</h1><div><p>{generate_text(1)}<p>{generate_text(2)}</div></div>"
    page = f"<div>{generate_text(3, 5)}</div>{main_content}<div><p>Nice post.<p>{generate_text(4, 9)}</div>"
    assert extract_page_texts(spark, [("a.test", page)]) == [
        f"Title {generate_text(1)} {generate_text(2)}"
    ]


def test_preserves_text_of_duplicate_pages(spark):
    exact_duplicates = [("http://mirror.test/", f"<p>{generate_text(1)}")] * 80
    near_duplicates = [
        ("http://near.test/", f"<article><p>{generate_text(2)}<p>{i}</article>")
        for i in range(8)
    ]
    expected = [generate_text(1)] * 80 + [f"{generate_text(2)} {i}" for i in range(8)]
    assert (
        extract_page_texts(spark, exact_duplicates + near_duplicates, shard_bytes=1000)
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 300_000)
    shared_text = generate_text(1)
    cases = [
        *(
            (0, "http://a.test/", None, ""),
            (1, "", "", ""),
            (2, "http://a.test/", "<nav>menu</nav>", ""),
        ),
        *(
            (3, None, f"{shared_text}<p>a", f"{shared_text} a"),
            (4, None, f"{shared_text}<p>b", f"{shared_text} b"),
        ),
        *(
            (5, "://", "😀", "😀"),
            (5, "://", "😀", "😀"),
            (None, "http://b.test/", long_text, long_text),
        ),
    ]
    pages_df = with_text_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA),
        "text",
        "host",
        "shard",
    )
    actual = sorted(
        map(tuple, extract_main_text(pages_df, shard_bytes=1 << 19).collect()), key=str
    )
    assert actual == sorted(
        ((page_id, url, text, len(text)) for page_id, url, _, text in cases), key=str
    )
