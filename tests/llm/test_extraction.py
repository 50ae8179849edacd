"""Test main text extraction on synthetic sites, malformed HTML and the sample pages."""

import html
import re

from daybook.llm.extraction import extract_main_text
from daybook.llm.queries import page_texts
from tests.helpers import sort_rows
from tests.llm.corpora import collect_by_id, read_sample_rows, with_conflicting_columns

BOILERPLATE_NOTICE = (
    "We have served this town since long ago and thank every one of our readers for it."
)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text < 3": "just text < 3",
    "<p>a&amp;b &#233;&eacute;<b>x</b>y<br>z<p>\n next <!-- <p>no --></i>": "a&b ééxy z next",
    "<title>t</title><script>'</p>'</script><style>p{}</style><P title='a>b'>shown<svg/> on": (
        "shown on"
    ),
    "<nav>menu</nav><div class='ad'>buy</div><article></article><footer>end</footer>": "",
    "<header>site</header><article><header><h1>Title</h1></header><ul><li>one<li>two</ul>"
    "<table><tr><td>3<td>4</table><span hidden>no</span><form>ask</form></article>"
    f"<aside>more</aside><div id='comments'><article>{BOILERPLATE_NOTICE}</article></div>": "Title one two 3 4",
    "<form><div><a href=/>Home</a> <a href=/a>About</a></div><h1>Wrapped</h1><p>in a form": (
        "Wrapped in a form"
    ),
    "<div>" * 20_000 + "deep " * 100_000 + "<a href='": ("deep " * 100_000).strip(),
}


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return with_conflicting_columns(df)


def make_page_without_markup_hints(page_number):
    """Build a page whose boilerplate is detectable only by comparing pages from the same site."""
    boilerplate = f"<div>{BOILERPLATE_NOTICE}<div>Day {page_number}</div></div>"
    return f"{boilerplate}<div><h2>News</h2><p>Story {page_number} is short.</p></div><div>Goodbye</div>"


def test_removes_boilerplate_and_handles_edge_cases(spark):
    cases = [
        (
            i,
            f"https://A.example:80/{i}",
            make_page_without_markup_hints(i),
            f"News Story {i} is short.",
        )
        for i in range(120)
    ]
    full_text = f"{BOILERPLATE_NOTICE} Day 0 News Story 0 is short. Goodbye"
    cases += [
        (None, url, make_page_without_markup_hints(0), full_text)
        for url in (None, "no host", "//b.example")
    ]
    cases += [
        (0, "http://copies.example/", "<nav>menu</nav><p>Same text", "Same text")
    ] * 5
    cases += [
        (i, None, markup, text)
        for i, (markup, text) in enumerate(SINGLE_PAGE_CASES.items())
    ]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases])).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_page_texts_extracts_sample_articles(spark, cohort):
    actual = collect_by_id(page_texts(spark, cohort))
    for row in read_sample_rows(cohort, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[row["page_id"]] == (row["page_id"], row["url"], text, len(text))
