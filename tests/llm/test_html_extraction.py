import random
import re
from collections import defaultdict
from functools import cache

import pytest

from rigline.llm import html_extraction
from rigline.llm.dom import parse_page
from rigline.llm.html_extraction import extract_main_text
from rigline.llm.template_evidence import ANY_TEXT, fingerprint
from rigline.llm.wrappers import Slot, extract_main_texts, match_trees
from tests.llm.corpus import bag, random_text, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic layouts. Only the first identifies its sections with semantic markup.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="ad-slot">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="shareBar">{noise}</div>
        </article><section id="comments">{comments}</section></main><footer>{noise}</footer>""",
    "opaque classes": """<div class="q1">{menu}</div><div class="q2"><div class="q3 p{n}">
        <h1>{title}</h1>{body}<p>Follow us for more.</p><ul><li>{menu}</ul></div>
        <div class="q4">{comments}</div></div>
        <div class="q5">{noise}</div><div class="q6">{legal}</div>""",
    "bare boxes": """<div>{menu}</div><div><h1>{title}</h1></div><div>{body}</div>
        <div><p>{legal}<p>{noise}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>{legal}</table>""",
    "boxes in the article": """<article><h1>{title}</h1><div><p>Advertisement<p>{noise}</div>{body}
        <div class="q1"><h3>Read next</h3><ul><li>{menu}</ul></div>
        <div class="q2"><h3>Replies</h3>{comments}</div></article>""",
    "nested articles": """<article><h1>{title}</h1>{body}
        <section><article><p>{noise}</article></section></article>""",
}


def page(layout, n):
    """Return a page's HTML and main text. Every fourth article is shorter than its boilerplate."""
    blocks = [random_text(f"{n} {i}", 60 if n % 4 else 2) for i in range(2 + n % 5)]
    comments = (
        f"<div class='c'><p>{random_text(k, 1)}<p>{random_text(f'{n}c{k}', 30)}</div>"
        for k in range(n)
    )
    html = LAYOUTS[layout].format(
        n=n,
        title=random_text(f"title {n}", 4),
        body="".join(f"<p>{block}</p>" for block in blocks),
        menu="".join(
            f"<a href='/'>{word}</a> " for word in random_text(f"menu {n}", 20).split()
        ),
        noise=random_text(f"noise {n}", 12),
        comments="".join(comments),
        legal=random_text("legal", 400),
    )
    return html, "\n".join([random_text(f"title {n}", 4), *blocks])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_pages_with_shared_layout(layout):
    pages, articles = zip(*(page(layout, n) for n in range(12)))
    assert extract_main_texts([parse_page(html) for html in pages]) == list(articles)


def test_detects_inline_comments_by_reply_links():
    def make_page(n):
        blocks = [random_text(f"{n} {i}", 50) for i in range(3)]
        comment = f"<div class='q'><p>{random_text(n, 1)}<p>{random_text(n, 30)}<p><a href=#>Answer</a></div>"
        return "<h1>{}</h1><p>{}<p>{}".format(*blocks) + comment * (n % 4), "\n".join(
            blocks
        )

    pages, articles = zip(*map(make_page, range(16)))
    assert extract_main_texts([*map(parse_page, pages)]) == list(articles)


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><div class='q1'><p>{}</div><div class='q2'><p>{}<p>{}</div></div>",
        "<div><h1>{}</h1><p>{}</p><article><p>{}<p>{}</article></div>",
        "<article><h1>{}</h1><p>{}<div><p>Advertisement</p><div><p>{}<p>{}</div></div></article>",
        "<article><h1>{}</h1><p>{}<div><h2>{}</h2><p>{}<div><a href=#>Top</a></article>",
    ],
    ids=[
        "lead in a box",
        "lead before the article",
        "label on the body",
        "link to the top",
    ],
)
def test_preserves_article_split_across_containers(layout):
    articles = [[random_text(f"{n} {i}", 30) for i in range(4)] for n in range(8)]
    pages = [parse_page(layout.format(*blocks)) for blocks in articles]
    assert extract_main_texts(pages) == ["\n".join(blocks) for blocks in articles]


def test_handles_malformed_html_without_duplicating_blocks():
    rng = random.Random(0)
    tags = "a href=#,article,b,div,div class=q,h1,h2,li,nav,p,section,svg,td,ul".split(
        ","
    )

    def random_fragment(word_id):
        return rng.choice(
            [f"<{rng.choice(tags)}>", f"</{rng.choice(tags)}>", f" w{word_id} "]
        )

    for _ in range(300):
        pages = [
            "".join(random_fragment(100 * n + i) for i in range(60)) for n in range(5)
        ]
        for text in extract_main_texts([*map(parse_page, pages)]):
            word_ids = [int(word[1:]) for word in text.split()]
            assert word_ids == sorted(set(word_ids))


@pytest.mark.parametrize("n_others", [0, 1, 4])
def test_article_versions_are_not_treated_as_boilerplate(n_others):
    html, article = page("semantic", 1)
    word = article.split()[-1]
    versions = [
        (html.replace(word, f"v{n}"), article.replace(word, f"v{n}")) for n in range(30)
    ]
    pages, articles = zip(
        *versions, *(page("semantic", 2 + n) for n in range(n_others))
    )
    assert extract_main_texts([parse_page(html) for html in pages]) == list(articles)


def test_text_unique_to_one_page_is_not_boilerplate():
    headlines = ["Daily report"] * 11 + ["Special report"]
    pages = [
        f"<div><h1>{line}</h1><p>{random_text(n, 40)}</div>"
        for n, line in enumerate(headlines)
    ]
    assert (
        extract_main_texts([*map(parse_page, pages)])[-1]
        == f"Special report\n{random_text(11, 40)}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&#33; &lt;p&gt;\n\t c<b>d</b> <i>e</i>", "a & b! <p> cd e"),
        (
            "<p><b>one<br>two<br><p>three<ul><li>four<li>five</ul>six",
            "one\ntwo\nthree\nfour\nfive\nsix",
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>seen",
            "seen",
        ),
        (
            "<p>a<span hidden>b</span><span style='display: none'>c</span>d<form>e</form>",
            "ad",
        ),
        ("<form><div class='with-sidebar'><h1>a</h1><p>b</p></div></form>", "a\nb"),
        (
            "<div class='cookie-banner'><h2>Cookies</h2><p>We use some.</div><div><p>a",
            "a",
        ),
        ("<![odd]>a</div></p>", "a"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>" * 99 + "<p><div><p>a<p>b", "a\nb"),
        ("", ""),
    ],
    ids=range(10),
)
def test_single_page_extraction_relies_on_markup(html, text):
    assert extract_main_texts([parse_page(html)]) == [text]


def test_sparse_tree_matching_equals_full_dynamic_programming():
    rng = random.Random(0)

    def random_tree(depth):
        children = [
            random_tree(depth - 1) for _ in range(rng.randint(0, 6) if depth else 0)
        ]
        return Slot((rng.choice("abc"),), children, [], {}, set())

    @cache
    def best_score(a, b, i, j):
        if not i or not j:
            return 1
        x, y = a.children[i - 1], b.children[j - 1]
        pair_score = (
            best_score(x, y, len(x.children), len(y.children))
            if x.label == y.label
            else 0
        )
        return max(
            best_score(a, b, i - 1, j),
            best_score(a, b, i, j - 1),
            best_score(a, b, i - 1, j - 1) + pair_score,
        )

    for a, b in ((random_tree(3), random_tree(3)) for _ in range(200)):
        assert match_trees(a, b)[0] == best_score(
            a, b, len(a.children), len(b.children)
        )


def test_handles_multiple_hosts_cohorts_duplicates_and_edge_cases(spark):
    long_text = "\n".join(random_text(n, 20) for n in range(5000))
    cases = [
        (f"https://BIG.example:80/{n}", *page("opaque classes", n)) for n in range(40)
    ]
    cases += [
        (f"http://copies.example/{n}", "<h1>a</h1><p>b", "a\nb") for n in range(5)
    ]
    cases += [
        (None, *page("semantic", 1)),
        ("::", None, ""),
        ("http://a.example", "", ""),
    ]
    cases += [
        ("long.example/x", "<p>" + long_text.replace("\n", "<p>"), long_text),
        ("", "😀", "😀"),
    ]
    ids = [*range(len(cases) - 1), None, 0]
    cases.append(cases[0])
    rows = [(page_id, url, html) for page_id, (url, html, _) in zip(ids, cases)]
    expected = [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in zip(ids, cases)
    ]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), cohort_pages=16)
    assert bag(result_df.collect()) == bag(expected)


def make_article_page(snippet, n, classes=""):
    """Return HTML with `snippet` between its paragraphs, and the article's three text blocks."""
    title, first, last = blocks = [random_text(f"{n} {i}", 20) for i in range(3)]
    body = f"<h1>{title}</h1><p>{first}</p>{snippet}<p>{last}</p>"
    return f"<article class='post-{n} {classes}'>{body}</article>", blocks


def find_mismatched_pages(spark, cases, **options):
    """Return indices of the (host, html, blocks) cases whose output differs from `blocks`."""
    rows = [(n, f"http://{host}/{n}", html) for n, (host, html, _) in enumerate(cases)]
    actual = extract_main_text(table(spark, rows, PAGES_SCHEMA), **options).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(cases)))
    return [
        row.page_id for row in actual if row.text.split("\n") != cases[row.page_id][2]
    ]


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    snippets = {
        0: "<div class='q7'><p>Printed with kind permission.</div>",
        1: "<ul class='q8'><li><a href=/>Story {n}</a></ul>",
    }
    pages = (
        make_article_page(snippets.get(n % 50, "").format(n=n), n) for n in range(6400)
    )
    assert (
        len(find_mismatched_pages(spark, [("big.example", *case) for case in pages]))
        == 0
    )


def test_removes_rotating_boilerplate(spark):
    pages = (
        make_article_page(f"<div class='q7'>{random_text(n % 40, 8)}</div>", n)
        for n in range(640)
    )
    assert (
        len(find_mismatched_pages(spark, [("big.example", *case) for case in pages]))
        == 0
    )


def test_removes_constant_text_regardless_of_container_class(spark):
    pages = (
        make_article_page("<p>Follow us for more.</p>", n, f"topic-{n // 2}")
        for n in range(40)
    )
    assert (
        find_mismatched_pages(
            spark, [("a.example", *case) for case in pages], cohort_pages=4
        )
        == []
    )


def test_template_evidence_ignores_cross_cohort_versions_and_other_hosts(spark):
    def make_quote_case(host, n, version=0):
        html, (title, first, last) = make_article_page(
            f"<div class='q7'>Quote</div><p>{n} {version}", n
        )
        return host, html, [title, first, "Quote", f"{n} {version}", last]

    cases = [
        make_quote_case("a.example", n, version)
        for n in range(2)
        for version in range(20)
    ]
    cases += [
        make_quote_case(host, n) for n in range(2, 8) for host in (f"{n}.example", "")
    ]
    assert find_mismatched_pages(spark, cases, cohort_pages=4) == []


# Synthetic articles in which all text is main content.
FULL_ARTICLE_TEMPLATES = {
    "recurring items": """<article><h1>{title}</h1><p>{a}<h2>Ingredients</h2>
        <ul><li>{count} eggs<li>salt</ul><h2>Method</h2><h3>First</h3><p>{b}</article>""",
    "recurring cells": """<div><h1>{title}</h1><p>{a}<div><h2>Facts</h2>
        <table><tr><th>Doors<td>{count}</table></div><div><h2>Method</h2><p>{b}</div></div>""",
    "anchors": """<article><h1>{title}</h1><p>{a}<section id="related-work"><h2>Related work</h2>
        <p>{b}</section><h2 id="market-share">Market share</h2><p>{c}</article>""",
    "in a form": "<form><div><h2>{title}</h2><p>{a}<p>{b}</div></form>",
    "in a sidebar": "<div class='sidebar-left'><h2>{title}</h2><p>{a}<p>{b}</div>",
    "lead in the header": "<article><header><h1>{title}</h1><p>{a}</header><p>{b}</article>",
    "one body": "<article><h1>{title}</h1><p>{same}<p>{same}!</article>",
    "one body apart": "<div><h1>{title}</h1></div><div><p>{same}<p>{same}!</div>",
    "fetched again": "<div><p>{fetched}<p>{fetched}!<p>Fetched at {n}</div>",
    "only story": "<div><h1>Title</h1><p>{same}<p>{same}!<p>Fetched at {n}</div>",
}


def make_full_article_page(name, n):
    texts = {field: random_text(f"{field} {n}", 25) for field in "abc"}
    texts |= {
        "title": random_text(n, 4),
        "same": random_text("same", 40),
        "fetched": random_text(n // 8, 40),
    }
    article_html = FULL_ARTICLE_TEMPLATES[name].format(n=n, count=n % 5, **texts)
    blocks = [
        block.strip() for block in re.split("<[^>]*>", article_html) if block.strip()
    ]
    return (
        f"<nav><a href=/>Home</a></nav>{article_html}<div class='q9'>Imprint</div>",
        blocks,
    )


def test_preserves_full_article_for_any_host_size(spark):
    hosts = [
        (name, size)
        for name in FULL_ARTICLE_TEMPLATES
        for size in (1, 2, 3, 39, 40, 400)
    ]
    hosts += [("recurring items", 6400), ("fetched again", 6400)]
    cases = [
        (f"{size}.{name.replace(' ', '-')}.example", *make_full_article_page(name, n))
        for name, size in hosts
        for n in range(size)
    ]
    assert {cases[i][0] for i in find_mismatched_pages(spark, cases)} == set()


def test_removes_boilerplate_identified_by_tag_or_class():
    snippets = """<div class="newsletter-signup"><h3>Sign up</h3><p>Once a week.</div>
        <div class="related-posts"><h3>More</h3><ul><li><a href=/>{noise}</a></ul></div>
        <section class="user-comments"><h2>Said</h2><p>{noise}</section>
        <p class="ad-text">{noise}</p><section class="ad-slot"><p>{noise}</section>
        <form><h2>Write to us</h2><p>{noise}</form><aside><h2>Also</h2><p>{noise}</aside>"""
    pages, articles = zip(
        *(
            make_article_page(snippets.format(noise=random_text(n, 9)), n)
            for n in range(5)
        )
    )
    assert extract_main_texts([*map(parse_page, pages)]) == [*map("\n".join, articles)]


def test_recrawled_short_article_is_not_reduced_to_timestamp():
    blocks = ["Title", random_text(1, 8), random_text(2, 8)]
    html = "<div class='c'><h2>{}</h2><p>{}<p>{}</div><div class='s'>at {}</div>"
    pages = [parse_page(html.format(*blocks, n)) for n in range(3)]
    assert extract_main_texts(pages) == ["\n".join(blocks)] * 3


def test_host_counts_match_reference(spark, monkeypatch):
    def spy_host_counts(cohorts):
        captured_rows.extend((counts_df := original_host_counts(cohorts)).collect())
        return counts_df

    original_host_counts = html_extraction._host_counts
    captured_rows = []
    monkeypatch.setattr(html_extraction, "_host_counts", spy_host_counts)
    rng = random.Random(0)
    titles_by_hash = defaultdict(set)
    rows = []
    for n in range(200):
        title, text = f"title {rng.randrange(60)}", f"text {rng.randrange(40)}"
        rows.append(
            (n, "http://a.example", f"<article><h1>{title}</h1><p>{text}</article>")
        )
        titles_by_hash[fingerprint(text)].add(title)
    extract_main_text(table(spark, rows, PAGES_SCHEMA), cohort_pages=8)
    actual = {
        (row.text, row.stories, row.n_texts)
        for row in captured_rows
        if row.text != ANY_TEXT
    }
    shared_counts = {
        text: len(titles) for text, titles in titles_by_hash.items() if len(titles) > 1
    }
    assert actual == {(*item, len(titles_by_hash)) for item in shared_counts.items()}


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
