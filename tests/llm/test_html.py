"""Tests for template inference on synthetic sites without semantic markup, and text extraction from messy HTML."""

import html
import re

import pytest

from eventloom.llm.html_templates import infer_templates, extract_main_text
from eventloom.llm.queries import page_texts
from tests.llm.support import make_pages_df, prose
from tests.support import LARGE_DATA_CONF, records, settings, read_table_records, values

COOKIE_NOTICE = "This site stores small files on your machine. " * 20


def make_paragraphs(seed, n_words=150):
    return [f"Title {seed}", *prose(seed, n_words).split("\n")]


def make_page_without_semantic_markup(seed, blocks):
    """Build a page whose notice, teaser and boilerplate can only be detected by comparison with other pages."""
    title, *paragraphs = blocks
    offer = "<center>Only today: two for one</center>" if seed % 3 == 0 else ""
    return (
        f"<body><div><a href=/>Home</a> <a href=/{seed}>{prose(-seed, 3)}</a></div><div>{COOKIE_NOTICE}</div>"
        f"<div><h1>{title}</h1><div><p>{'<p>'.join(paragraphs)}</p>{offer}<p>Send this to a friend</div></div>"
        f"<div>{prose(-seed, 20)}</div>"
    )


@pytest.mark.parametrize("planned", [{}, LARGE_DATA_CONF], ids=["small", "as_if_huge"])
def test_removes_only_template_boilerplate(spark, planned):
    articles = [
        make_paragraphs(seed) + ["A line that many articles have."] * (seed % 2)
        for seed in range(40)
    ]
    articles += [
        make_paragraphs(40, 1),
        make_paragraphs(41) + ["Twice.", "Twice."],
        *[make_paragraphs(42)] * 20,
    ]
    urls = ["http://Plain.example/", "https://reader@plain.example:8080/a?b"]
    pages = [
        (n, urls[n % 2], make_page_without_semantic_markup(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    listing = "<div><p>Copied everywhere</p><ul><li>one<li>two</ul></div>"
    pages += [(100, "http://copies.example/", listing)] * 8 + [
        (101, "http://mixed.example/", listing)
    ] * 8
    pages += [
        (102 + n, "http://mixed.example/", f"<div><p>Page {n}</p></div>")
        for n in range(8)
    ]
    with settings(spark, planned):
        actual = values(
            extract_main_text(make_pages_df(spark, pages).repartition(3)),
            "page_id",
            "text",
        )
    assert actual == [
        *enumerate(map("\n".join, articles)),
        *(
            (page_id, "Copied everywhere\none\ntwo")
            for page_id in (100, 101)
            for _ in range(8)
        ),
        *((102 + n, f"Page {n}") for n in range(8)),
    ]


@pytest.mark.parametrize("names", ["per host", "per page", "no host"])
def test_extracts_article_from_page_dominated_by_unmarked_comments_and_teasers(
    spark, names
):
    def make_page(seed):
        prefix = chr(ord("a") + seed) if names == "per page" else "x"
        comments = "".join(
            f"<div class={prefix}r><p>{prose(seed + 100 * i, 20)}</div>"
            for i in (1, 2, 3)
        )
        links = f"<ul><li><a href=/a>{prose(seed, 4)}</a><li><a href=/b>{prose(-seed, 4)}</a></ul>"
        return (
            f"<body><div class={prefix}w><div class={prefix}s>{prose(-seed, 60)}</div>"
            f"<div class={prefix}b><p>{'<p>'.join(make_paragraphs(seed, 120))}{links}</div>"
            f"<div class={prefix}c>{comments}</div></div><div class={prefix}f>{prose(seed + 50, 30)}</div>"
        )

    pages_df = make_pages_df(
        spark,
        [
            (n, None if names == "no host" else "http://a.example", make_page(n))
            for n in range(9)
        ],
    )
    assert values(extract_main_text(pages_df), "page_id", "text") == [
        (n, "\n".join(make_paragraphs(n, 120))) for n in range(9)
    ]


def test_keeps_all_article_sections(spark):
    def make_sections(seed):
        return [
            prose(10 * seed + n, 10 + 90 * (n == seed % 3)).replace("\n", " ")
            for n in range(2 + seed % 2)
        ]

    layout = "<div id=story><section>{}</section></div><div id=other>Page {}</div>"
    pages = [
        (
            n,
            "http://a.example",
            layout.format("</section><section>".join(make_sections(n)), n),
        )
        for n in range(30)
    ]
    actual = values(extract_main_text(make_pages_df(spark, pages)), "page_id", "text")
    assert actual == [(n, "\n".join(make_sections(n))) for n in range(30)]


@pytest.mark.parametrize("host_pages", [1, 8])
def test_keeps_short_sections_adjacent_to_long_section(spark, host_pages):
    layouts = [
        "<div class=lead>{}</div><div class=body>{}</div><div class=conclusion>{}</div>",
        "<div id=w><section>{}</section><section><div>{}</div></section><section>{}</section></div>",
        "<div id=w><div class=x><p>{}</div><div class=y><p>{}</div><p>{}</div>",
        "<div id=w><h1>{}</h1><div class=y>{}</div><div class=z>{}</div><div class=ad>buy</div></div>",
    ]
    articles = [
        [
            prose(3 * n + k, size).replace("\n", " ")
            for k, size in enumerate((10, 100, 10))
        ]
        for n in range(32)
    ]
    articles = articles[: len(layouts) * host_pages]
    pages = [
        (
            n,
            f"http://host{n % 4}.example",
            layouts[n % 4].format(*article) + f"<div id=other>Page {n}</div>",
        )
        for n, article in enumerate(articles)
    ]
    actual = values(extract_main_text(make_pages_df(spark, pages)), "page_id", "text")
    assert actual == list(enumerate(map("\n".join, articles)))


def test_long_outlier_page_does_not_skew_host_template(spark):
    layout = "<div class=x>{}</div><div class=y>{}</div>"
    pages = [
        (
            n,
            "http://a.example",
            layout.format(prose(n), prose(50 + n, 5 if n else 20_000)),
        )
        for n in range(9)
    ]
    actual = values(extract_main_text(make_pages_df(spark, pages)), "page_id", "text")
    assert actual[1:] == [(n, prose(n).replace("\n", " ")) for n in range(1, 9)]


def test_templates_exclude_reordered_blocks_and_apply_to_unseen_pages(spark):
    def make_page(seed):
        reordered = ["Heads", "Tails"][:: 1 if seed % 2 else -1]
        return f"<div><p>{prose(seed, 10)}<ul><li>{'<li>'.join(reordered)}</ul><ol><li>First<li>Second</ol></div>"

    templates = infer_templates(
        make_pages_df(spark, [(n, "http://a.example", make_page(n)) for n in range(10)])
    )
    extracted_df = extract_main_text(
        make_pages_df(spark, [(77, "http://a.example", make_page(77))]), templates
    )
    assert values(extracted_df, "text") == [f"{prose(77, 10)}\nHeads\nTails"]


def test_extracts_text_from_standalone_and_malformed_pages(spark):
    cases = {
        None: "",
        "": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<P>a &amp;amp; b &#x1F600; &eacute;\n\t <B>bo</B>ld<br>next<p>open <i>": "a &amp; b 😀 é bold\nnext\nopen",
        '<title>t</title><script>x="</p><p>"</script><!-- <p>c --><p title="a>b">kept</p><style>p{}': "kept",
        "<nav>m</nav><main><p>text<span hidden>h</span><form>f</form><div id=comments><p>c</div></main>": "text",
        "<header>site</header><article><header><h1>T</h1></header><div>body</div><aside>s</aside></article>": "T\nbody",
        "<div class='has-sidebar'><table><tr><td>a<td>b<tr><td>c</table><p class=ad-slot>buy</div>": "a\nb\nc",
        "<footer>only furniture</footer>": "",
        "<FORM id=all><nav>m</nav><article><p>story</article></FORM><form>Sign in</form>": "story",
        "<form><input type=hidden name=__VIEWSTATE><div id=menu>m</div><div><p>story</div></form>": "story",
        "<div><form>Search</form><p>story</div><nav>m</nav>": "story",
        "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";" + "</b>" * 20_000: "deep �",
        "<p>long " * 50_000: "\n".join(["long"] * 50_000),
    }
    pages_df = make_pages_df(
        spark, [(page_id, None, page) for page_id, page in enumerate(cases)]
    )
    expected = [
        (page_id, text, len(text)) for page_id, text in enumerate(cases.values())
    ]
    assert values(extract_main_text(pages_df), "page_id", "text", "n_chars") == expected


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_table_records(sample_dir, "pages")
    }
    assert {
        row["page_id"]: row["text"] for row in records(page_texts(spark, sample_dir))
    } == expected
