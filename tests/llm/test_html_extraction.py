"""Tests for HTML article extraction. All sites, notices and malformed markup here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from flightlake.llm import queries
from flightlake.llm.html_extraction import extract_main_text, host_of
from flightlake.llm.tree_matching import Outline, matching_score
from flightlake.llm.wrappers import extract_main_texts
from tests.comparison import assert_expression_results, assert_rows_equal
from tests.llm.corpus import generate_text, words
from tests.made_up import create_df

PAGES_SCHEMA = (
    "page_id long, url string, html string, host string, key string, text string"
)
MARKUP_FRAGMENTS = "< > </ <! <![ <!-- --> <? & &# ; = ' a p <p> </p> <li> <td> </div> <div> <script> <h1>"


def site_page(number: int) -> tuple[str, str]:
    """Return a page with no semantic layout hints in its markup, and its expected article text."""
    title = generate_text(("title", number), 5)
    paragraphs = [generate_text((number, n), 25) for n in range(1 + number % 4)]
    links = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in words(("menu", number), 9)
    )
    comments = "".join(
        f"<div><div>reader{n}</div><p>{generate_text(('comment', number, n), 20)}</p></div>"
        for n in range(number % 6)
    )
    ad = (
        f'<div class="k">{generate_text(("offer", number), 12)}</div>'
        if number % 2
        else ""
    )
    page = (
        f'<div class="x"><ul>{links}</ul></div>{ad}<div class="y"><h1>{title}</h1>'
        f'<div class="z"><p>{"</p><p>".join(paragraphs)}</p><p>Tell a friend about us.</p></div>'
        f'<div class="w">{comments}</div></div><div class="v"><p>{generate_text("terms", 300)}</p></div>'
    )
    return page, " ".join([title, *paragraphs])


def test_tree_matching_respects_depth_and_sibling_order():
    def make_tree(tag: str, *children: Outline | str) -> Outline:
        return Outline(
            tag,
            (),
            tuple(c if isinstance(c, Outline) else make_tree(c) for c in children),
        )

    base_tree = make_tree("r", make_tree("a", "x", "y"), "b", make_tree("c", "z"))
    assert matching_score(base_tree, base_tree, {}) == 7
    assert (
        matching_score(
            base_tree,
            make_tree("r", make_tree("c", "z"), make_tree("a", "x", "q", "y")),
            {},
        )
        == 4
    )
    assert (
        matching_score(
            base_tree, make_tree("r", make_tree("b", make_tree("a", "x", "y"))), {}
        )
        == 2
    )


def test_tree_matching_does_not_truncate_long_child_lists():
    divs = tuple(Outline("div", (word,)) for word in words("boxes", 300))
    full_tree = Outline("body", (), divs)
    padding = (Outline("p"),)
    assert matching_score(full_tree, Outline("body", (), divs[-2:]), {}) == 1 + 3 * 2
    shifted_tree = Outline("body", (), padding + divs[100:290] + padding)
    assert matching_score(full_tree, shifted_tree, {}) == 1 + 3 * 190


def test_removes_template_text_and_extracts_variable_content():
    pages, articles = zip(*map(site_page, range(12)))
    assert extract_main_texts(list(pages)) == list(articles)
    assert generate_text("terms", 300) in extract_main_texts([pages[0]])[0]


def test_prefers_wrapped_paragraphs_near_title_over_longer_comments():
    def wrap_in_divs(css_class: str, texts: list[str]) -> str:
        return "".join(
            f'<div class="{css_class}"><p>{text}</p></div>' for text in texts
        )

    articles = [
        [generate_text((page_id, n), 20) for n in range(4)] for page_id in range(6)
    ]
    pages = [
        f"<div><h1>{article[0]}</h1>{wrap_in_divs('x', article[1:])}</div>"
        f"<div>{wrap_in_divs('y', [generate_text(text, 28) for text in article])}</div>"
        for article in articles
    ]
    assert extract_main_texts(pages) == list(map(" ".join, articles))


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    def make_page(ending: str) -> str:
        return f"<div><h1>Title</h1><p>{generate_text('story', 60)}</p><p>{ending}</p></div>"

    endings = ["one", "one", "two", "three", "four"]
    expected = [f"Title {generate_text('story', 60)} {ending}" for ending in endings]
    assert extract_main_texts(list(map(make_page, endings))) == expected


@pytest.mark.parametrize("versions", [2, 3, 5])
def test_keeps_sections_shared_only_by_versions_of_one_article(versions):
    pages, articles = map(list, zip(*map(site_page, range(12))))
    page, article = site_page(15)
    quote = generate_text("quote", 12)
    share_prompt = "<p>Tell a friend"
    for version in range(versions):
        extra_html = (
            f"<h2>Reactions</h2><blockquote>{quote}</blockquote><p>Update {version}</p>"
        )
        pages.append(page.replace(share_prompt, extra_html + share_prompt))
        articles.append(f"{article} Reactions {quote} Update {version}")
    assert extract_main_texts(pages) == articles


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b&#33; &lt;p&gt; &eacute;\n\t c</p>", "a & b! <p> é c"),
        (
            "<P>un<b>bro</b>ken<br>next<p><i>open<ul><li>1<li>2</ul>",
            "unbroken next open 1 2",
        ),
        (
            '<title>no</title><script>x="</p>"</script><!-- no --><style>p{}</style>yes',
            "yes",
        ),
        ('<p>yes<span hidden>no</span><p style="display: none">no<p>too', "yes too"),
        (
            "<header>no</header><main><article><header><h1>Title</h1></header><p>Story</p>"
            '<div class="adBanner">no</div><aside>no</aside><form><label>no</label>no</form>'
            '<table><tr><td>1<td>2</table><section id="comments"><p>no no no no no no</section>'
            "</article></main><footer>no</footer>",
            "Title Story 1 2",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>Story</div></form>',
            "Title Story",
        ),
        ('<nav>no</nav><a href="/">no</a><footer>no</footer>', ""),
        ("<![if IE]>a<![>b&#" + "9" * 5_000, "ab\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_main_texts([page]) == [text]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS.split()), max_size=25).map("".join),
        max_size=4,
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(pages):
    assert all(text == " ".join(text.split()) for text in extract_main_texts(pages))


def test_extracts_host_from_url(spark):
    cases = {
        "HTTP://u@A.Example:80/a": "a.example",
        "//a.b?q": "a.b",
        "x": "",
        None: "",
    }
    assert_expression_results(spark, "string", host_of("value"), cases)


def test_handles_large_host_split_into_cohorts_and_edge_case_rows(large_spark):
    long_text = generate_text("long", 100_000)
    rows = [(n, f"https://site.example/{n}", *site_page(n)) for n in range(150)]
    rows += [
        rows[0],
        (None, None, f"<p>{long_text}", long_text),
        (0, "nowhere", None, ""),
    ]
    rows += [(200, "https://site.example/", "", "")]
    pages_df = create_df(large_spark, PAGES_SCHEMA, [row[:3] for row in rows])
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert_rows_equal(extract_main_text(pages_df, cohort_pages=30), expected)
    assert_rows_equal(extract_main_text(create_df(large_spark, PAGES_SCHEMA)), [])


def test_groups_pages_with_rare_layout_together_on_large_host(any_spark):
    pages = [site_page(n) for n in range(600)]
    for layout in words("layouts", 10):
        for n in range(4):
            article = generate_text((layout, n), 30)
            terms = generate_text((layout, "terms"), 200)
            table_html = f'<table><tr><td id="{layout}-{n}"><p>{article}</table>'
            pages.append((f'{table_html}<section class="{layout}"><p>{terms}', article))
    rows = [(n, f"https://site.example/{n}", page) for n, (page, _) in enumerate(pages)]
    result_df = extract_main_text(
        create_df(any_spark, PAGES_SCHEMA, rows), cohort_pages=30
    )
    assert_rows_equal(
        result_df.select("page_id", "text"), enumerate(text for _, text in pages)
    )


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages_df = queries.read_table(spark, sample_dir, "pages")
    expected = {row.page_id: extract_article(row.html) for row in pages_df.collect()}
    texts_df = queries.page_texts(spark, sample_dir).drop("url")
    assert_rows_equal(
        texts_df, [(page_id, text, len(text)) for page_id, text in expected.items()]
    )

    non_semantic_html = regexp_replace(
        "html", '<(/?)(article|nav|footer|div class="ad")>', "<$1div>"
    )
    actual_rows = extract_main_text(
        pages_df.withColumn("html", non_semantic_html)
    ).collect()
    assert sum(row.text == expected[row.page_id] for row in actual_rows) >= 0.97 * len(
        expected
    )
