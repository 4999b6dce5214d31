from __future__ import annotations

import html
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_multiset, create_df, generate_text, write_tables
from tidebook.llm import queries
from tidebook.llm.arrays import lengths_to_offsets
from tidebook.llm.main_text import extract_main_text
from tidebook.llm.passages import list_passages
from tidebook.llm.suffix_array import count_sharing_streams
from tidebook.llm.words import SPLIT_ON_WHITESPACE, split_words


def extract_texts(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in extract_main_text(create_df(spark, rows, "pages"), **options)
        .orderBy("page_id")
        .collect()
    ]


def article_of(page):
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    )
    return "\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_extracts_exact_articles_from_sample(spark, data_root, scale):
    pages = pq.read_table(data_root / scale / "pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(pages, map(article_of, pages))
    ]
    result = queries.page_main_texts(spark, str(data_root / scale))
    assert to_multiset(
        result.select("page_id", "url", "text", "n_chars")
    ) == to_multiset(expected)


@pytest.mark.parametrize("group_pages", [256, 4])
def test_extracts_sample_articles_without_semantic_markup(spark, sample, group_pages):
    def strip_semantic_markup(page):
        return re.sub(
            r"<(/?)(nav|article|footer|div)\b[^>]*>", r"<\1div>", page
        ).replace("h1>", "p>")

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    texts = extract_texts(
        spark,
        [(page["url"], strip_semantic_markup(page["html"])) for page in pages],
        group_pages=group_pages,
    )
    assert texts == list(map(article_of, pages))


FULL_ARTICLE_TEMPLATES = [
    '<article class="post category-social-media"><p>{}<p>{}</article>',
    '<article class="post comments-open"><p>{}<p>{}</article>',
    '<article class="sponsored"><p>{}<p>{}</article>',
    '<article><p>{}<section id="related-work"><p>{}</section></article>',
    '<article><p>{}<section id="discussion"><p>{}</section><div class=related><a href=/>{}</a></div></article>',
    '<main><div class="intro">{}</div><div class="conclusion">{}</div><div class=sidebar>{}</div></main>',
    "<main><p>{}</p><table><tr><td>{}</table></main>",
    '<div class="widget"><article><p>{}<p>{}</article></div>',
    '<div class="layout has-sidebar"><p>{}</p><table><tr><td>{}</table></div>',
    '<div class="intro">{}</div><div class="conclusion">{}</div><div class="comment-list">{}</div>',
]


def test_keeps_unique_article_text_despite_misleading_attributes_or_split_layout(spark):
    pages, articles = [], []
    for host, layout in enumerate(FULL_ARTICLE_TEMPLATES):
        for i in range(12):
            parts = [
                generate_text(100 * part + i, length)
                for part, length in enumerate([60, 40, 30], 1)
            ]
            pages.append(
                (
                    f"//{host}.example",
                    f"<div>{generate_text(1, 9)}</div>{layout.format(*parts)}<div>{generate_text(2, 30)}",
                )
            )
            articles.append("\n".join(parts[:2]))
    assert extract_texts(spark, pages) == articles


def test_each_page_is_parsed_and_shuffled_once(spark, sample):
    result = extract_main_text(
        queries.read_corpus_table(spark, sample, "pages"), group_pages=4
    )
    result.collect()
    plans = [result._jdf.queryExecution().executedPlan().executedPlan()]
    parser_node_ids = set()
    while plans:
        plan = plans.pop()
        children = plan.children()
        plans += (
            [plan.plan()]
            if plan.nodeName().endswith("Stage")
            else map(children.apply, range(children.size()))
        )
        parser_node_ids |= {plan.id()} if plan.nodeName() == "MapInArrow" else set()
    assert len(parser_node_ids) == 1


def unmarked_page(number):
    """Return a page without semantic markup and its article text, identifiable only by comparing the host's pages.

    Every tenth article quotes the same passage, and a few are shorter than a comment.
    """
    title, paragraphs = generate_text(number, 4), [
        generate_text(1000 + number, 60),
        "Yes.",
        generate_text(2000 + number % 10, 55),
    ]
    paragraphs = (
        paragraphs[: 1 + 2 * (number % 2)]
        if number % 20
        else [generate_text(1000 + number, 3)]
    )
    menu = "".join(f"<div>{item}</div>" for item in ("Home", "News", "Sport", "About"))
    advert = generate_text(1 + number % 3, 12)
    terms = generate_text(9, 90)
    body = "<p>Advertisement</p>" * bool(number % 20) + "".join(
        f"<p>{block}</p>" for block in paragraphs
    )
    comments = "".join(
        f"<div class=x7><p>{generate_text(3000 * (1 + i) + number, 25)}</div>"
        for i in range(4)
    )
    page = f"{menu}<div>{advert}</div><div><h1>{title}</h1><div>{body}</div>{comments}</div><div>{terms}</div>"
    return page, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("group_pages", [256, 40])
def test_removes_unmarked_boilerplate_repeated_within_host(spark, group_pages):
    pages, articles = zip(*map(unmarked_page, range(100, 220)))
    urls = [f"https://user@HOT.example:{port}/x" for port in range(120)]
    unrelated_pages = [
        ("http://other.example/", pages[0]),
        (None, pages[2]),
        (None, pages[4]),
    ]
    texts = extract_texts(
        spark, [*zip(urls, pages), *unrelated_pages], group_pages=group_pages
    )
    assert tuple(texts[:120]) == articles
    assert all(generate_text(9, 90) in text for text in texts[120:])


@pytest.mark.parametrize(
    ("session", "group_pages"),
    [("spark", 256), ("spark", 2), ("without_broadcasts", 2)],
)
def test_detects_text_shared_by_two_pages_regardless_of_host_partitioning(
    request, session, group_pages
):
    def generate_notice(number):
        """Generate a notice shared by two pages. Half of the notices are long and have a page-specific suffix."""
        return (
            generate_text(number // 2, 9)
            if number < 20
            else f"{generate_text(number // 2, 250)} {generate_text(500 + number, 5)}"
        )

    articles = [generate_text(100 + i, 300) for i in range(40)]
    pages = [
        f"<div class=x1>{generate_notice(i)}</div><div><p>{text}</div>"
        for i, text in enumerate(articles)
    ]
    intro = generate_text(900, 20)
    duplicates = [
        f"<div class=x1>{intro}</div><div><p>{generate_text(901, 300)}</div>"
    ] * 6
    rows = [("//a.example", page) for page in (*pages, *duplicates, None, "")] + [
        ("//b.example", f"<p>{intro}")
    ] * 3
    expected = [
        *articles,
        *[f"{intro}\n{generate_text(901, 300)}"] * 6,
        "",
        "",
        *[intro] * 3,
    ]
    assert (
        extract_texts(request.getfixturevalue(session), rows, group_pages=group_pages)
        == expected
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abcdefgh", min_size=1, max_size=120), max_size=4),
    st.integers(1, 7),
)
def test_passages_start_at_every_token_and_are_fingerprinted_by_content(streams, width):
    streams = streams * 2
    words = split_words(
        pa.array(map(" ".join, streams), pa.string()), SPLIT_ON_WHITESPACE
    )
    fingerprints, starts, offsets = list_passages(words.hashes(), words.offsets, width)
    passages = ["".join(streams)[start : start + width] for start in starts]
    expected = [
        [stream[start : start + width] for start in range(len(stream) - width + 1)]
        for stream in streams
    ]
    assert [passages[start:stop] for start, stop in pairwise(offsets)] == expected
    assert (
        len(set(passages))
        == len(set(fingerprints))
        == len(set(zip(passages, fingerprints)))
    )


@pytest.mark.parametrize(("n_pages", "group_pages"), [(40, 2), (40, 256), (300, 256)])
def test_removes_notice_with_unique_prefix_and_suffix_for_any_host_size(
    spark, n_pages, group_pages
):
    articles = [generate_text(1000 + i, 300) for i in range(n_pages)]
    notices = [
        f"{generate_text(2000 + i, 8)} {generate_text(i // 2, 60)} {generate_text(3000 + i, 8)}"
        for i in range(n_pages)
    ]
    pages = [
        f"<div class=x1>{notice}</div><div><p>{text}</div>"
        for notice, text in zip(notices, articles)
    ]
    assert (
        extract_texts(
            spark, [("//a.example", page) for page in pages], group_pages=group_pages
        )
        == articles
    )


def test_removes_only_host_wide_boilerplate_from_articles(spark):
    boilerplate = f"<p>{generate_text(1, 12)}</p>"
    quote = generate_text(2, 60)
    articles = [
        f"{generate_text(10 + i, 50)}\n{quote}" if i < 3 else generate_text(10 + i, 50)
        for i in range(9)
    ]
    articles += [articles[4]] * 20
    versions = [f"{generate_text(3, 80)}\nversion {i}" for i in range(9)]
    pages = [
        (
            "//a.example",
            f"<article>{text.replace(chr(10), '<p>')}{boilerplate}</article>",
        )
        for text in articles
    ]
    pages += [
        ("//b.example", f"<article>{text.replace(chr(10), '<p>')}</article>")
        for text in versions
    ]
    assert extract_texts(spark, pages) == articles + versions


def test_large_scripts_do_not_affect_template_detection(spark):
    script = f"<script>{'x' * 2**20}</script>"
    boilerplate = f"<p>{generate_text(1, 12)}</p>"
    articles = [generate_text(10 + i, 50) for i in range(9)]
    pages = [
        ("//a.example", f"{script}<article>{text}{boilerplate}</article>")
        for text in articles
    ]
    assert extract_texts(spark, pages) == articles


@pytest.mark.parametrize("group_pages", [2, 256])
def test_infers_template_and_article_location_from_all_host_pages(spark, group_pages):
    cases, boilerplate = [], generate_text(1, 12)
    hosts = [
        (20, 14, False),
        (20, 13, True),
        (5, 5, False),
        (4, 4, False),
        (3, 3, True),
        (1, 1, True),
    ]
    for n_pages, n_boilerplate_pages, is_retained in hosts:
        for i in [*range(n_pages), *[0] * 10]:
            blocks = [generate_text(10 + i, 50), boilerplate][
                : 1 + (i < n_boilerplate_pages)
            ]
            page = f"<article>{'<p>'.join(blocks)}</article><!-- {len(cases)} -->"
            cases.append(
                (
                    f"//{n_boilerplate_pages}.example",
                    page,
                    "\n".join(blocks[: 1 + is_retained]),
                )
            )
    for i in range(20):
        article = generate_text(100 + i, 10 if i % 4 else 400)
        comment = generate_text(200 + i, 40)
        cases.append(
            (
                "//b.example",
                f"<div class=x1><p>{article}</div><div class=x2><p>{comment}</div>",
                article,
            )
        )
    assert extract_texts(
        spark, [case[:2] for case in cases], group_pages=group_pages
    ) == [case[2] for case in cases]


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "<nav>only a menu</nav>": "",
    "just  text, 1 < 2 &amp; 3 &gt; 2&nbsp;&#x1F600;&#65;&bogus;": "just text, 1 < 2 & 3 > 2 😀A&bogus;",
    "<P title='a>b'>in<B>line</b>\r\n\ttext<br>next<p>last</i></div>": "inline text\nnext\nlast",
    "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><p>x<script>never closed": "x",
    "<header>h</header><main><p>m</p><form>f</form></main><aside>a</aside><footer>f</footer>": "m",
    "<div>far</div><article><header><h1>T</h1></header><p>body<div id=userComments><article>c</article>": "T\nbody",
    "<p>a <span class='ad'>buy</span>b<p hidden>c<p style='display: none'>d<div class='cookie-bar'>e</div>": "a b",
    "<form><div class='with-sidebar'><article>all inside a form</article>side</div></form>": "all inside a form",
    "<div><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></div><div>See <a href=/b>this</a> here</div>": (
        "See this here"
    ),
    "<div>" * 20_000
    + "deep &#"
    + "9" * 5_000
    + "; "
    + "</span>" * 20_000
    + "<a b='": "deep \ufffd",
    f"<article>{'<p>again and again' * 30_000}": "\n".join(
        ["again and again"] * 30_000
    ),
}


@pytest.mark.parametrize("cases", [SINGLE_PAGE_CASES, {}], ids=["odd rows", "no rows"])
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, cases):
    pages = [
        (i % 5 or None, f"http://{i}.example" if i else None, page)
        for i, page in enumerate(cases)
    ]
    result = queries.page_main_texts(spark, write_tables(tmp_path, pages=pages * 2))
    assert to_multiset(result.select("page_id", "url", "text")) == to_multiset(
        [(*row[:2], cases[row[2]]) for row in pages] * 2
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("012", max_size=25), min_size=1, max_size=6), st.integers(1, 7))
def test_suffix_array_matches_brute_force_substring_search(streams, length):
    def count_matching_streams(stream, position):
        starts = range(
            max(position - length + 1, 0), min(position, len(stream) - length) + 1
        )
        return max(
            (
                sum(stream[start : start + length] in other for other in streams)
                for start in starts
            ),
            default=1,
        )

    tokens = np.array(list("".join(streams)), int)
    offsets = lengths_to_offsets(list(map(len, streams)))
    expected = [
        count_matching_streams(stream, position)
        for stream in streams
        for position in range(len(stream))
    ]
    assert count_sharing_streams(tokens, offsets, length).tolist() == expected
