"""Tests for main-text extraction on sample pages and synthetic HTML templates."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from rooktally.llm import queries
from rooktally.llm.extraction import extract_main_text, learn_host_templates
from rooktally.llm.html_layout import PageLayout
from tests.helpers import run_and_get_plan
from tests.llm.awkward_corpus import prose, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"

TEMPLATES = {
    "semantic": """
        <header><h1>Site</h1><p>{noise}</p></header><main><article><header><h1>{title}</h1></header>
        {body}<aside>{noise}</aside><section id="comments"><article><p>{noise} {noise}</article>
        </section></article></main><footer>{noise}</footer>""",
    "named": """
        <body class="has-sidebar"><div id=cookie-notice>{noise}</div><div class="page with-nav">
        <div class="post post-{number}"><h1>{title}</h1><div class=text>{body}<p class=ad>{noise}
        </div><form><label>{noise}</label></form></div><div class=sidebar><p>{noise}</div></div>""",
    "tables": """
        <table><tr><td class=l><a href=1>{noise}</a><td class=m><h2>{title}</h2>{body}
        <ul><li><a>Next</a><li><a>Back</a></ul><tr><td class=b>Small print</table>""",
    "in a form": "<form><div class=menu>{noise}</div><main><h1>{title}</h1>{body}</main></form>",
}


def generate_page(rng, template, page_id, paragraph_words=(40, 30, 50)):
    blocks = [prose(rng, 4), *(prose(rng, num_words) for num_words in paragraph_words)]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    page = template.format(
        title=blocks[0], body=body, noise=prose(rng, 80), number=page_id
    )
    return page, "\n".join(blocks)


def test_extracts_article_text_from_sample_pages(spark, small_data):
    result_df = queries.page_texts(spark, small_data)
    texts = {row.page_id: row.text for row in result_df.collect()}
    for page_id, page in read_rows(small_data, "pages", "page_id", "html"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>?", article)
        )
        assert texts[page_id] == "\n".join(filter(None, blocks))
    assert "ShuffleQueryStage" not in run_and_get_plan(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_returns_one_row_per_edge_case_page(spark, awkward_corpus, empty_corpus):
    pages = dict(read_rows(awkward_corpus, "pages", "page_id", "html"))
    rows = queries.page_texts(spark, awkward_corpus).collect()
    assert sorted(row.page_id for row in rows) == sorted(pages)
    for row in rows:
        blocks = re.split("<[^>]*>?", (pages[row.page_id] or "").replace("Home", ""))
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
    assert queries.page_texts(spark, empty_corpus).collect() == []


def test_removes_boilerplate_for_every_template(spark):
    rng = random.Random(0)
    hosts = [name for name in TEMPLATES for _ in range(5)]
    cases = [
        generate_page(rng, TEMPLATES[name], page_id)
        for page_id, name in enumerate(hosts)
    ]
    rows = [
        (i, f"https://{hosts[i][-4:]}.example/{i}", page)
        for i, (page, _) in enumerate(cases)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).orderBy(
        "page_id"
    )
    assert [row.text for row in result_df.collect()] == [
        article for _, article in cases
    ]


def test_host_template_overrides_per_page_heuristic(spark):
    rng = random.Random(1)
    template = "<div class='k9 item-{number}'><h2>{title}</h2>{body}</div><div class=zz>{noise}"
    short_page, article = generate_page(rng, template, 0, paragraph_words=[5])
    pages = [
        short_page,
        *(generate_page(rng, template, page_id)[0] for page_id in range(1, 9)),
    ]
    urls = ["http://WWW.news.example:8080/x", *["https://news.example/y"] * 8]
    df = spark.createDataFrame(
        [*zip(range(9), urls, pages), (9, None, short_page)], PAGES_SCHEMA
    )
    assert learn_host_templates(df).collect() == [("news.example", ["body>div.item.k"])]
    texts = {row.page_id: row.text for row in extract_main_text(df).collect()}
    assert texts[0] == article != texts[9]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b&#33; &lt;p&gt;&nbsp;😀</p>", "a & b! <p> 😀"),
        (
            "<p> one\n\t t<b>w</b>o <script>'</p>'</script>three<p>four",
            "one two three\nfour",
        ),
        ("<article>a<!-- b -->c<br>d</article><p>e", "ac\nd"),
        ("<b><div>inside</b> too</div>", "inside too"),
        ("<article><p>cut off at AT&T", "cut off at AT&T"),
        ("<article><p>cut off</", "cut off"),
        ("<article><p hidden>no<p>yes<![if x]></article>", "yes"),
        ("<title>t</title><nav>n</nav><footer><div>f</div></footer>", ""),
    ],
)
def test_decodes_and_normalizes_text_blocks(page, text):
    assert PageLayout(page).main_text()[0] == text


@pytest.mark.parametrize(
    "template",
    [
        "<form><div class=menu>{noise}</div><div class=text><h1>{title}</h1>{body}</div></form>",
        "<article class='post comments-open'><h1>{title}</h1>{body}<form>{noise}</form></article>",
        "<div class=sidebar-layout><main><h2>{title}</h2>{body}</main></div><div class=z>{noise}",
        "<div role=main class=beside-sidebar><h2>{title}</h2>{body}</div><aside>{noise}</aside>",
        "<main hidden>{noise} {noise}</main><main><h2>{title}</h2>{body}</main>",
    ],
)
def test_finds_article_inside_boilerplate_like_wrapper(template):
    page, article = generate_page(random.Random(2), template, 0)
    assert PageLayout(page).main_text()[0] == article


@pytest.mark.parametrize("furniture", ["<header>", "<aside><form>", "<form hidden>"])
def test_boilerplate_with_heading_is_not_extracted(furniture):
    assert PageLayout(f"{furniture}<div><h1>Site</h1><p>Motto").main_text() == (
        "",
        None,
    )


def test_keeps_short_sections_of_multi_container_article():
    page = f"<div class=part>{'long ' * 50}end</div><div>x</div><div class=part>short</div>"
    assert PageLayout(page).main_text()[0].endswith("end\nshort")


HTML_FRAGMENTS = '< > </ <! <![ <? --> <!-- & &# ; = " / a p div li td script article class x'.split()


@hypothesis_settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"]), max_size=40))
def test_malformed_html_yields_normalized_lines(fragments):
    text, _ = PageLayout("".join(fragments)).main_text()
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())
