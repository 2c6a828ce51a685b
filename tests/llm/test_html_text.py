"""All sites and pages in these tests are synthetic."""

import html
import re
import time
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starcast.llm import queries
from starcast.llm.dataset import read_table
from starcast.llm.html_text import count_subtrees, extract_main_text, site_templates
from starcast.llm.html_text.article import main_text
from starcast.llm.html_text.tree import BLOCK_TAGS, parse
from tests.llm.support import (
    conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "url string, html string")
    return add_conflicting_columns(df).withColumns(
        {"host": lit("mine"), "text": lit("replaced")}
    )


def make_unstructured_page(article):
    """Build a page whose markup does not distinguish the site boilerplate from the article."""
    return f"<body><div><p>Welcome to our site</p></div><div><p>{article}</p><p>Tell your friends!</p></div></body>"


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>a  \n b<b>c</b> &amp;lt; &#x41;&eacute;</p><p> </p><P>d<br>e",
            "a bc &lt; Aé\nd\ne",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c --><p>kept<!-- open",
            "kept",
        ),
        ('<p title="a > b">one<p><b>two<p>three</b> four</i>', "one\ntwo\nthree four"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>site</header><nav>menu</nav><p>story</p><aside>more</aside><form>go</form><footer>c",
            "story",
        ),
        (
            "<div class='cookieNotice'>ok</div><p hidden>x</p><p class=shadow>story</p><div id=comments>hi",
            "story",
        ),
        (
            "<p>teaser<article><header><h1>Title</h1></header><div class='ad'>buy</div><p>story",
            "Title\nstory",
        ),
        (
            "<form><div class='with-sidebar'><h1>Title</h1><p>story</p><div class=sidebar>x",
            "Title\nstory",
        ),
        (
            "<nav>a menu longer than the rest</nav><div class=no-ads><article><h1>Title</h1><p>story",
            "Title\nstory",
        ),
        (
            "<h1>Title</h1><div><h2>History</h2><p>story</div><div> <h2>2 Comments</h2><p>nice",
            "Title\nHistory\nstory",
        ),
        (
            "<div><a href=/a>Home</a> | <a href=/b>News</a></div><div><p>see <a href=/c>it</a> there",
            "see it there",
        ),
        (
            "<div><p>a kicker</div><div><h1>Title</h1><p>the story</div>",
            "a kicker\nTitle\nthe story",
        ),
        (
            "<article>part one</article><p>tip</p><article>part two</article>",
            "part one\npart two",
        ),
        (
            "<body class=has-sidebar><h2>Title</h2><p>story<div class=sidebar><h2>More</h2>x",
            "Title\nstory",
        ),
        (
            "<body class=sidebar-left><div class='page sidebar'><h2>Title</h2><p>story</div>x",
            "Title\nstory\nx",
        ),
        (
            "<article class='post tag-cookies'><h2>Title</h2><p>story</article><article class=comment>x",
            "Title\nstory",
        ),
        (
            "<article><p>story<section><h2>Related work</h2><p>others",
            "story\nRelated work\nothers",
        ),
        ("<article><p>story<section id=discussion><p>thus", "story\nthus"),
        (
            "<p>story<div id=cookies><h2>Cookies</h2><p>bake</div><div id=cookies>accept",
            "story\nCookies\nbake",
        ),
        (
            "<article><p>story<ol><li><a href=/a>A paper</a><li><a href=/b>A book</a>",
            "story\nA paper\nA book",
        ),
        (
            "<h1>Title</h1><p>the whole story<h2>Sources</h2><ul><li><a href=/a>A",
            "Title\nthe whole story\nSources\nA",
        ),
        ("<p>hello<main><h1>Title</h1><article><p>the story", "Title\nthe story"),
        (
            "<div><h1>Title</h1><p>the story</div><article>teaser</article>",
            "Title\nthe story\nteaser",
        ),
    ],
)
def test_extracts_article_from_malformed_html(markup, text):
    assert main_text(parse(markup)) == text


@pytest.mark.parametrize("lead", [5, 25, 35, 60, 95])
def test_extraction_is_independent_of_lead_length(lead):
    markup = f"<div><h1>Title</h1><p>{'a' * lead}</p></div><div><p>{'b' * (100 - lead)}</p></div>"
    assert main_text(parse(markup)) == f"Title\n{'a' * lead}\n{'b' * (100 - lead)}"


def test_decodes_character_references_of_any_length():
    assert (
        main_text(parse(f"<p>&#{'0' * 5000}65; &#{'7' * 5000}; &#x{'f' * 5000};"))
        == "A \ufffd \ufffd"
    )


def test_parses_deeply_nested_unmatched_end_tags_in_linear_time():
    start_time = time.process_time()
    assert main_text(parse("<b><p>" + "<i>" * 100_000 + "x" + "</b>" * 100_000)) == "x"
    assert time.process_time() - start_time < 20


def test_parses_deeply_nested_and_malformed_html_without_losing_text():
    assert main_text(parse("<div><span>" * 20_000 + "deep" + "</i>" * 20_000)) == "deep"
    assert main_text(parse("<p>text" + "<a b='" * 50_001)) == "text"


@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, 0], ids=["broadcast", "shuffled in lots"]
)
def test_removes_only_blocks_repeated_across_distinct_articles_per_host(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(site_templates, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(site_templates, "_PAGES_PER_LOT", 2)
    with_boilerplate = "Welcome to our site\n{}\nTell your friends!".format
    long_text = generate_text(0, 100_000).replace("\n", " ")
    cases = [
        *(
            (
                f"https://user@BIG.example:80/{i}",
                make_unstructured_page(f"story {i}"),
                f"story {i}",
            )
            for i in range(3)
        ),
        *[("http://big.example/long", make_unstructured_page(long_text), long_text)]
        * 2,
        *(
            (
                f"http://mirror.example/{i}",
                make_unstructured_page("the same"),
                with_boilerplate("the same"),
            )
            for i in range(9)
        ),
        *(
            (
                f"http://quotes.example/{i}",
                f"<article><p>a quote<p>view {i}",
                f"a quote\nview {i}",
            )
            for i in range(4)
        ),
        *(
            (
                f"http://plugs.example/{i}",
                f"<article><p>view {i}<p>Subscribe now",
                f"view {i}",
            )
            for i in range(6)
        ),
        *(
            (url, make_unstructured_page(f"at {url}"), with_boilerplate(f"at {url}"))
            for url in (None, "no", "host", "here")
        ),
        ("http://big.example/null", None, ""),
        (None, "", ""),
    ]
    actual = extract_main_text(pages(spark, [case[:2] for case in cases])).collect()
    assert Counter((row.url, row.html, row.text) for row in actual) == Counter(cases)
    assert {row.n_template_blocks for row in actual if row.text == long_text} == {2}
    assert conflicting_columns_preserved(actual) and {row.host for row in actual} == {
        "mine"
    }


def words(seed, n):
    return generate_text(seed, n).replace("\n", " ")


def make_dynamic_boilerplate_page(page_number):
    """Return an article's text and HTML, with boilerplate that varies by page and has no identifying tag or class."""
    blocks = [
        words(f"title {page_number}", 4),
        words(f"lead {page_number}", 15),
        *(words(f"{page_number} {n}", 80) for n in range(3)),
    ]
    menu = "".join(
        f"<li>{words(f'menu {page_number} {n}', 1)}" for n in range(3 + page_number % 4)
    )
    body = "".join(f"<p>{paragraph}" for paragraph in blocks[2:])
    return "\n".join(blocks), (
        f"<body class=page-{page_number}><div class=a><ul>{menu}</ul></div><div class=b>{words(f'ad {page_number}', 9)}</div>"
        f"<div class=c><div class=d><h2>{blocks[0]}</h2><p>{blocks[1]}</div><div class=e>{body}</div></div>"
        f"<div class=f><h3>{words(f'side {page_number}', 2)}</h3><p>{words(f'tip {page_number}', 12)}</div>"
    )


def test_removes_dynamic_boilerplate_by_dom_structure(spark):
    cases = {
        f"http://news.example/{page_number}": make_dynamic_boilerplate_page(page_number)
        for page_number in range(8)
    }
    cases["http://news.example/other-layout"] = (
        "a note\nand its end",
        "<body><div class=b>a note</div>and its end",
    )
    result_df = extract_main_text(
        pages(spark, [(url, page) for url, (_, page) in cases.items()]),
        markup_rules=False,
    )
    assert {row.url: row.text for row in result_df.collect()} == {
        url: article for url, (article, _) in cases.items()
    }


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_content_shared_by_all_recipes_on_a_host(spark, tag):
    recipes = [
        [
            f"Dish {n}",
            "Ingredients",
            "salt",
            words(n, 5),
            "Method",
            "Heat it.",
            words(-n, 40),
        ]
        for n in range(6)
    ]
    template = (
        f"<{tag}>"
        + "<h1>{}</h1><h2>{}</h2><ul><li>{}<li>{}</ul><div><h2>{}</h2></div><p>{}<div>Buy pans</div><p>{}"
    )
    result_df = extract_main_text(
        pages(
            spark,
            [("http://food.example", template.format(*recipe)) for recipe in recipes],
        )
    )
    assert sorted(row.text.split("\n") for row in result_df.collect()) == sorted(
        recipes
    )


def reference_block_signatures(element, tag_path=(), selector_path=()):
    """Return the content and structure signatures of an element and all its blocks, or None if it has no text."""
    class_match = (
        re.search(r"class=[\"']?([a-z]+)", element.attributes)
        if element.tag != "body"
        else None
    )
    tag_path, selector_path = (*tag_path, element.tag), (
        *selector_path,
        element.tag,
        class_match and class_match[1],
    )
    parts = [
        (
            child.strip()
            if isinstance(child, str)
            else reference_block_signatures(child, tag_path, selector_path)
        )
        for child in element.children
    ]
    if not (parts := list(filter(None, parts))):
        return None
    child_signatures = [part for part in parts if not isinstance(part, str)]
    content = tag_path, tuple(
        part if isinstance(part, str) else part[0] for part in parts
    )
    structure = selector_path, frozenset(part[1] for part in child_signatures)
    block_signatures = [(content, structure)] * (
        element.tag in BLOCK_TAGS or not element.tag
    )
    return (
        content,
        structure,
        block_signatures + [block for part in child_signatures for block in part[2]],
    )


def test_subtree_counts_match_reference(spark, data_dir):
    rows = read_table_rows(data_dir, "pages", ["url", "html"])
    rows += [
        (
            f"http://news.example/{page_number}",
            make_dynamic_boilerplate_page(page_number % 6)[1],
        )
        for page_number in range(9)
    ]
    distinct_pages = {
        (url.split("/")[2].lower(), main_text(parse(page))): (url, page)
        for url, page in rows
        if url and page
    }
    content_counts = Counter()
    structure_counts = Counter()
    for (host, _), (_, page) in distinct_pages.items():
        page_contents, page_structures = zip(
            *reference_block_signatures(parse(page)[0])[2]
        )
        content_counts.update({(host, content) for content in page_contents})
        structure_counts.update({(host, structure) for structure in page_structures})
    count_dfs = count_subtrees(pages(spark, 2 * list(distinct_pages.values())))
    for actual_df, expected in zip(
        count_dfs,
        (Counter(host for host, _ in distinct_pages), structure_counts, content_counts),
    ):
        assert Counter(row.n_pages for row in actual_df.collect()) == Counter(
            expected.values()
        )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def load_expected_articles(data_dir):
    expected = {}
    for page_id, url, page in read_table_rows(
        data_dir, "pages", ["page_id", "url", "html"]
    ):
        blocks = re.split(
            r"<[^>]*>",
            "".join(re.findall(r"<article>(.*)</article>", page or "", re.DOTALL)),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id] = url, text, len(text)
    return expected


def test_query_returns_article_for_every_page(spark, data_dir):
    actual = {
        row.page_id: row[1:4] for row in queries.page_texts(spark, data_dir).collect()
    }
    assert actual == load_expected_articles(data_dir)


def test_template_removal_alone_extracts_articles_on_hosts_with_at_least_ten_pages(
    spark, data_dir
):
    actual = extract_main_text(
        read_table(spark, data_dir, "pages"), markup_rules=False
    ).collect()
    expected = load_expected_articles(data_dir)
    pages_per_host = Counter(row.url.split("/")[2].lower() for row in actual)
    large_host_rows = [
        row for row in actual if pages_per_host[row.url.split("/")[2].lower()] >= 10
    ]
    assert large_host_rows
    assert all(
        (row.text, row.n_template_blocks) == (expected[row.page_id][1], 3)
        for row in large_host_rows
    )
    assert all(expected[row.page_id][1] in row.text for row in actual)
