"""Tests for main text extraction. The pages defined here, including the malformed ones, are synthetic."""

import html
import re

from tests.builders import collect_sorted_rows
from tests.llm.builders import pages, random_text
from tickloom.llm import queries
from tickloom.llm.style_tree import extract_main_text


def extract_texts(spark, rows):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    ]


def make_non_semantic_page(page_id):
    """Build a page with no semantic markup to distinguish main content from boilerplate."""
    return (
        f"<div>{random_text('top', 30)}</div><div><div><h2>{random_text(-page_id, 4)}</h2><p>{random_text(page_id, 20)}<p>The end.</div>"
        f"<div><p>{random_text('side', 90)}</p><p>Seen {page_id} times</p></div></div><div>{random_text('bottom', 30)}</div>"
    )


def test_detects_host_template_from_entropy_alone(spark, no_broadcasts):
    rows = [
        (
            n,
            f"https://{'Site' if n % 2 else 'site'}.example/{n}",
            make_non_semantic_page(n),
        )
        for n in range(1, 21)
    ]
    *texts, other_host_text = extract_texts(
        spark, [*rows, (99, "https://other.example/", make_non_semantic_page(99))]
    )
    assert texts == [
        f"{random_text(-n, 4)} {random_text(n, 20)} The end." for n in range(1, 21)
    ]
    assert random_text("top", 30) in other_host_text


def test_removes_semantically_marked_boilerplate_even_when_content_varies(spark):
    def make_page(n):
        return f"""<html><head><title>t</title><style>p {{}}</style><script>x = "</p>{n}"</script></head>
        <body><header><h1>Site</h1></header><nav><a href=/>{n}</a></nav><div class="cookieNotice">{n}</div>
        <div class="page sidebar-left"><article><header><h1>Title {n}</h1></header><p title="a>b">{random_text(n, 200)}</p>
        <div class="ad">{random_text(-n)}</div><div class="x">Follow us</div><p hidden>{n}</p><form>{n}<input></form>
        <p>All rights reserved.</p></article><aside>{random_text(n + 50, 9)}</aside><div class="z{n}">{random_text(n + 70, 9)}</div>
        <section id="comments"><article>{random_text(n + 90)}</article></section></div><footer>{n}</footer>"""

    expected = [
        f"Title {n} {random_text(n, 200)} All rights reserved." for n in range(1, 13)
    ]
    assert (
        extract_texts(
            spark, [(n, "http://news.example/", make_page(n)) for n in range(1, 13)]
        )
        == expected
    )


def test_handles_malformed_html_entities_and_whitespace(spark):
    cases = {
        "<article><p>a &amp;lt;&#x41;&nbsp;\n b<b>c</b>d<br>e<p><i>f<ul><li>g<li>h</ul>": "a &lt;A bcd e f g h",
        "<main>1 < 2 <!-- <p>no</p> --></div>ok</main><script>cut off": "1 < 2 ok",
        "<form><div><h1>In</h1>a form</div></form>": "In a form",
        "<p>un<button>x</button> <svg/>done <a href='cut": "un done",
        f"&#{'9' * 5000}; \U0001f71b": "� \U0001f71b",
        "<article><h1>Title</h1><div class='text has-ads'>body</div></article>": "Title body",
        "<nav>only a menu</nav>": "",
        "<div>" * 3000 + "deep": "deep",
        "<article>" + "<p>long</p>" * 50_000: " ".join(["long"] * 50_000),
    }
    assert extract_texts(
        spark, [(n, None, markup) for n, markup in enumerate(cases)]
    ) == list(cases.values())


def test_handles_nulls_duplicates_and_empty_input(spark):
    duplicate_row = (
        7,
        "http://copies.example/",
        "<nav>menu</nav><article><div class=body><p>é same</p></div></article>",
    )
    pages_df = pages(
        spark, [(None, None, None), (1, "no url", ""), *[duplicate_row] * 30]
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, None, "", 0),
        (1, "no url", "", 0),
        *[(*duplicate_row[:2], "é same", 6)] * 30,
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article_text(markup):
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", markup)[0])
            ).split()
        )

    sf_dir = f"{data_root}/sf0.01"
    page_rows = collect_sorted_rows(
        queries.read_table(spark, sf_dir, "pages"), "page_id", "html"
    )
    assert collect_sorted_rows(
        queries.main_texts(spark, sf_dir), "page_id", "text"
    ) == [(n, extract_article_text(page)) for n, page in page_rows]


def test_preserves_comments_in_syntax_highlighted_code_blocks(spark):
    code_block = '<pre><code>x = <span class="token number">1</span> <span class="token comment"># one</span></code></pre>'
    markup = f'<article><p>{random_text(1)}</p>{code_block}<span class="comment">Nice post</span></article>'
    extracted_df = extract_main_text(
        pages(spark, [(1, "https://code.example/1", markup)])
    )
    assert extracted_df.first().text == f"{random_text(1)} x = 1 # one"
