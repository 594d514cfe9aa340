"""Tests for main text extraction and URL filtering. All pages and hosts are synthetic."""

import re
from html import unescape
from random import Random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayloom.llm.boosting import fit_boosted_trees
from dayloom.llm.html_blocks import Page
from dayloom.llm.html_extraction import extract_main_text
from dayloom.llm.queries import URL_RULES, page_texts
from dayloom.llm.urls import fit_url_model, judge_urls
from dayloom.session import unless_configured
from tests.llm.corpora import WORDS, generate_text, add_conflicting_columns
from tests.support import make_df, collect_sorted_rows

TITLE = "<h1>Title</h1>"
BODY = (
    "<p>One  &amp;\n<a href='x>y'>t</a>wo<p><b>Three&#33;<br>4 < 5</p><ul><li>Six</ul>"
)
ARTICLE_HTML = TITLE + BODY
ARTICLE_TEXT = "Title\nOne & two\nThree!\n4 < 5\nSix"
COMMENTS_HTML = "<p>" + "Nice post. " * 30 + "</p>"
LAYOUTS = [
    ARTICLE_HTML,
    f"<title>T</title><script>a = '</p>'</script><nav>Home</nav><!-- <p>x -->{ARTICLE_HTML}",
    f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<form>Join</form></main><aside>{COMMENTS_HTML}</aside>",
    f"<div class=has-sidebar><div id=a7>{ARTICLE_HTML}</div><div class=sideBar>{COMMENTS_HTML}</div></div>",
    f"<article>{ARTICLE_HTML}<section id=comments><article>{COMMENTS_HTML}</article></section></article>",
    f"<form><div class=cookie-notice>Hi</div><div>{ARTICLE_HTML}<p hidden>x</div></form>",
    f"<table><tr><td><a href=a>Home page</a><a href=b>All news</a><td>{ARTICLE_HTML}</table><footer>c",
    f"<article><header>{TITLE}</header><div>{BODY}</div><div class=ad>Buy</div></article>",
    f"<div>We use cookies.</div><div>{ARTICLE_HTML}<ul><li><a>More</a><li><a>Next</a></ul></div>",
    f"<div class=part>{TITLE}</div><div class=part>{BODY}</div>",
]
FRAGMENTS = [*re.findall("<[^<>]*>|.", "".join(LAYOUTS)), "</body>", "<!", "&#"]


def own_text(html):
    page = Page(html)
    return page.text_at(page.best_paths()[0]) if page.best_paths() else ""


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(html):
    assert own_text(html) == ARTICLE_TEXT


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, database=None)
def test_malformed_html_does_not_raise(fragments):
    assert "\n\n" not in own_text("".join(fragments))


def test_extracts_all_text_from_long_deeply_nested_page():
    html = "<div><span>" * 20_000 + "<p><b>word</i>" * 20_000
    assert own_text(html) == "\n".join(["word"] * 20_000)


def test_host_consensus_overrides_page_path_for_short_article(spark):
    def make_html(article, sidebar):
        return f"<div class='c{len(article)} left'><p>{article}</div><div class=right><p>{sidebar}</div>"

    rows = [
        (n, f"http://A.example/{n}", make_html(generate_text(n, 50), "Brief."))
        for n in range(5)
    ]
    rows += [(5, "http://a.example/5", make_html("Short.", generate_text(5, 50)))]
    rows += [
        (6, None, make_html("Short.", generate_text(6, 50))),
        (7, "http://a.example/7", ARTICLE_HTML),
    ]
    rows += [*[(8, "http://a.example", None)] * 2, (None, "x", "")]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "by_consensus"
    ) == [
        (None, "", False),
        *[(n, generate_text(n, 50), True) for n in range(5)],
        (5, "Short.", True),
        (6, generate_text(6, 50), False),
        (7, ARTICLE_TEXT, False),
        *[(8, "", False)] * 2,
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_uses_all_consensus_paths_for_large_host(spark, broadcast_bytes):
    def make_html(class_id, article, sidebar):
        return f"<div class='c{class_id} left'><p>{article}</div><div class=right><p>{sidebar}</div>"

    html_pages = [make_html(n // 3, generate_text(n, 50), "Brief.") for n in range(120)]
    html_pages += [
        make_html(class_id, "Short.", generate_text(class_id, 50))
        for class_id in (39, 40)
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(html_pages)]
    rows += [
        (None, "http://a.example/", html_pages[121]),
        (121, "http://b.example/", html_pages[121]),
    ]
    with unless_configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        result_df = extract_main_text(make_pages_df(spark, rows))
        assert collect_sorted_rows(
            result_df, "page_id", "path", "text", "by_consensus"
        ) == [
            (None, "body div.#.left", "Short.", True),
            *[
                (n, f"body div.c{n // 3}.left", generate_text(n, 50), True)
                for n in range(120)
            ],
            (120, "body div.c39.left", "Short.", True),
            (121, "body div.#.left", "Short.", True),
            (121, "body div.right", generate_text(40, 50), False),
        ]


def test_extracts_articles_from_sample_pages(spark, sample_data):
    def extract_article_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages_pdf = pd.read_parquet(f"{sample_data}/pages.parquet")
    expected = sorted(
        zip(pages_pdf.page_id, map(extract_article_text, pages_pdf.html), strict=True)
    )
    assert (
        collect_sorted_rows(page_texts(spark, sample_data), "page_id", "text")
        == expected
    )


def test_longest_matching_url_rule_takes_precedence(spark):
    long_path = "/de/" + "é9" * 50_000
    expected_by_url = {
        "https://WWW.Example.ORG/en/2?x=/es/": (
            "www.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://x.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/": ("É.com", "/de/", "com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "com/de/",
            "block",
        ),
        **dict.fromkeys(["example.com/de/", "", None], ("", "", None, "allow")),
    }
    untrained_model = fit_url_model(
        make_df(spark, "url string, blocked boolean", [("a", None)])
    )
    rows = [(page_id, url, None) for page_id, url in enumerate(expected_by_url)]
    verdicts = collect_sorted_rows(
        judge_urls(make_pages_df(spark, [*rows, rows[-1]]), untrained_model, URL_RULES)
    )
    assert [row[1:5] for row in verdicts] == [
        *expected_by_url.values(),
        expected_by_url[None],
    ]


def test_url_model_generalizes_to_held_out_hosts(spark):
    rng = Random(0)

    def generate_url(pattern_index):
        name = "".join(rng.choices(WORDS, k=3))
        page = rng.choice(WORDS)
        return [
            f"https://{name}.example/{page}.html",
            f"https://{name}{rng.getrandbits(40)}.example/{page}.html",
            f"https://www.{name}.example/{page}/{rng.randrange(99)}?page=2",
            f"https://{name}.example/{page}.html?" + "&".join(rng.choices(WORDS, k=5)),
            f"https://{name}.test/",
            f"https://{name}.invalid/{page}.exe",
        ][pattern_index]

    train_rows = [(generate_url(n % 6), n % 2 == 1) for n in range(600)]
    train_df = make_df(spark, "url string, blocked boolean", train_rows)
    test_df = make_pages_df(spark, [(n, generate_url(n % 6), None) for n in range(300)])
    verdicts = collect_sorted_rows(
        judge_urls(test_df, fit_url_model(train_df, trees=3)), "page_id", "verdict"
    )
    assert sum((verdict == "block") == (n % 2 == 1) for n, verdict in verdicts) >= 294


def test_boosting_corrects_errors_of_earlier_trees(spark):
    train_df = spark.range(900).selectExpr(
        "id % 30 AS a", "id div 30 AS b", "a > 19 OR b > 19 label"
    )
    model = fit_boosted_trees(train_df, ["a", "b"], "label", trees=4, depth=1)
    assert model.predict(train_df, "p").where("(p > 0.5) != label").count() == 0
