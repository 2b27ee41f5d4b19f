"""Tests for main-text extraction, using synthetic pages, malformed markup and comments."""

import random
from os.path import commonprefix

import pytest

from fieldmetrics.llm import extraction
from fieldmetrics.llm.extraction import extract_main_text
from fieldmetrics.llm.markup import FURNITURE, extract_text_lines
from tests.llm.rows import table
from tests.support import values

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [
        f"Welcome to {site}",
        "Home",
        *paragraphs,
        "Home",
        "Printed on recycled electrons",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages, **options) -> list[str]:
    pages_df = table(
        spark, PAGE_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return values(extract_main_text(pages_df, **options).orderBy("page_id"), "text")


@pytest.mark.parametrize(
    ("html", "kept"),
    [
        (
            "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>no --><P>yes",
            ["yes"],
        ),
        (
            "<p>a<b>b</b> &amp;\n c&#233;&lt;i&gt;<br>d < e<p title='>'>f &#00000000065;",
            ["ab & cé<i>", "d < e", "f A"],
        ),
        (
            "<header>Site</header><nav><ul><li>a<li>b</nav><p>text<form><p>Mail</form><footer>c",
            ["text"],
        ),
        (
            "<div class='top-ad'>Buy</div><div id=cookie_notice>OK</div><div class=road>text<i hidden>x</i>",
            ["text"],
        ),
        (
            "<p>teaser<article><header><h1>T</h1></header><p><b>a<p>b<aside>c</aside></article><p>more",
            ["T", "a", "b"],
        ),
        (
            "<body class=sidebar-left><p>text</p><div class=comments><article>Nice post</article></div>",
            ["text"],
        ),
        (
            "<article class='post tag-ads'>text</article><article class=comment>Nice post</article>",
            ["text"],
        ),
        (
            "<div><a href=/a>One</a> <a href=/b>Two</a></div></span><p>See <a href=/c>this</a>.<a href='",
            ["See this."],
        ),
    ],
)
def test_parses_html_like_a_browser(html, kept):
    assert [
        text for text, line_type in extract_text_lines(html) if line_type != FURNITURE
    ] == kept


@pytest.mark.usefixtures("either_join")
def test_removes_lines_shared_with_nearest_urls_on_same_host(spark):
    pages, expected = [], []
    for i in range(24):
        site = ("a.org", "b.org")[i % 2]
        section = ("news", "shop")[i // 12]
        pages.append(
            (
                f"http://{site}/{section}/{i}",
                make_non_semantic_page(site, f"All {section}", f"Story {i}", "Home"),
            )
        )
        expected.append(f"Story {i}")
    pages[6] = (
        pages[6][0],
        make_non_semantic_page(
            "a.org", "All news", "Story 6", "Home", "Welcome to a.org"
        ),
    )
    expected[6] = "Story 6 Welcome to a.org"
    assert extract_texts(spark, pages, block_rows=3) == expected


@pytest.mark.usefixtures("either_join")
def test_removes_template_from_long_runs_of_duplicates_and_near_duplicates(spark):
    body = " ".join(["A long story."] * 40)
    articles = [
        ["First"],
        *[["Copied"]] * 50,
        ["Between"],
        *([body, f"Visit {i}"] for i in range(50)),
        ["Last"],
    ]
    pages = [
        (f"http://a.org/page?{i:03}", make_non_semantic_page("a.org", *lines))
        for i, lines in enumerate(articles)
    ]
    assert extract_texts(spark, pages, block_rows=7) == [
        " ".join(lines) for lines in articles
    ]


def test_neighbour_selection_skips_empty_pages_and_longer_versions_of_same_page(spark):
    versions = [
        make_non_semantic_page("a.org", "Story", f"A remark by visitor number {i}")
        for i in range(4)
    ]
    htmls = [
        make_non_semantic_page("a.org", "Story"),
        *versions,
        None,
        "",
        make_non_semantic_page("a.org", "Another story"),
    ]
    assert (
        extract_texts(
            spark, [(f"http://a.org/{i}", html) for i, html in enumerate(htmls)]
        )[0]
        == "Story"
    )


def test_keeps_shared_article_paragraphs_but_removes_shared_non_semantic_lines(spark):
    pages = [
        (
            f"http://a.org/{i}",
            f"<nav>Menu {i}</nav><article><p>Own {i}<p>A quote</p><div>Print this</div></article>",
        )
        for i in range(3)
    ]
    assert extract_texts(spark, pages) == [f"Own {i} A quote" for i in range(3)]
    assert extract_texts(spark, pages, trust_markup=False) == [
        f"Menu {i} Own {i}" for i in range(3)
    ]


def test_handles_duplicates_nulls_single_page_hosts_and_long_pages(spark):
    long_page_lines = [f"Line {i}" for i in range(20_000)]
    rows = [(1, "http://a.org/x", make_non_semantic_page("a", "Twice"))] * 2 + [
        (2, "http://a.org/y", make_non_semantic_page("a", *long_page_lines))
    ]
    rows += [
        (3, "http://a.org/z", None),
        (4, None, "<p>No host"),
        (5, "nowhere", "<p>No host<p>More"),
    ]
    rows += [(None, "http://b.org", "c")]
    actual = values(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)).orderBy("page_id"), "text"
    )
    assert actual == [
        "c",
        "Twice",
        "Twice",
        " ".join(long_page_lines),
        "",
        "No host",
        "No host More",
    ]
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    ("wrapper", "kept"),
    [
        ("form", ["Story."]),
        ('div class="sidebar-left"', ["Story."]),
        ("div hidden", []),
        ("template", []),
    ],
)
def test_page_wrapper_excludes_main_content_only_when_hidden(wrapper, kept):
    page = f"<{wrapper}><p>Sign in</p><main><p>Story.</p><form>Search</form></main><p>Imprint</p>"
    assert [
        text for text, line_type in extract_text_lines(page) if line_type != FURNITURE
    ] == kept


ARTICLE_TEXT = " ".join(["The rains came early this year."] * 5)


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=content-sidebar-wrap><article><p>{ARTICLE_TEXT}</article><div class=sidebar>Links</div></div>",
        f"<article class='post comments-open'><p>{ARTICLE_TEXT}<div class=comment-list>Nice post</div></article>",
        f"<p>Welcome<form><article><p>{ARTICLE_TEXT}</article><p>Search</form>",
        f"<form><nav>Home</nav><div>{ARTICLE_TEXT}</div></form>",
        f"<article><section id=social-history><p>{ARTICLE_TEXT}</section><div class=social-links>Follow us</div></article>",
        f"<article class=teaser><p>Read this next</article><div><p>{ARTICLE_TEXT}</div>",
        f"<div class=sidebar><article>Read this next</article></div><article>{ARTICLE_TEXT}</article>",
        f"<div class=sidebar-right><article>{ARTICLE_TEXT}</article></div><aside><article>{ARTICLE_TEXT} {ARTICLE_TEXT}</article></aside>",
    ],
)
def test_keeps_content_inside_boilerplate_like_wrappers(page):
    assert [
        text for text, line_type in extract_text_lines(page) if line_type != FURNITURE
    ] == [ARTICLE_TEXT]


def test_keeps_longer_content_outside_short_article_and_treats_bare_form_as_boilerplate():
    assert (ARTICLE_TEXT, FURNITURE) not in extract_text_lines(
        f"<article>Read this next</article><div>{ARTICLE_TEXT}</div>"
    )
    assert extract_text_lines("<form><p>Your name</form>") == [("Your name", FURNITURE)]


def test_removes_shared_notices_in_main_element_and_boilerplate_like_classes(spark):
    notice_in_main = (
        "<main><p>Story {}<p>Subscribe to our letter.<p>Copyright Acme</main>"
    )
    notice_in_div = "<article><p>Story {}</p><div class=subscribe-today><p>Subscribe to our letter.</div></article>"
    pages = [
        (f"http://{host}/{i}", page.format(i))
        for host, page in enumerate([notice_in_main, notice_in_div])
        for i in range(6)
    ]
    assert extract_texts(spark, pages) == [f"Story {i}" for i in range(6)] * 2


def test_removes_long_template_from_short_articles_with_bounded_neighbour_count(
    spark, monkeypatch
):
    def spy_with_neighbours(*args, original=extraction._with_neighbours):
        paired_df = original(*args)
        alignment_counts.update(
            values(
                paired_df.selectExpr("host", "size(neighbours) AS n")
                .groupBy("host")
                .sum()
            )
        )
        return paired_df

    menu = [f"Entry number {i} of a very long menu" for i in range(80)]
    alignment_counts = {}
    monkeypatch.setattr(extraction, "_with_neighbours", spy_with_neighbours)
    hosts = {
        "short": (50, [], ""),
        "mixed": (100, ["Terms and conditions apply. " * 80], f" {ARTICLE_TEXT}"),
    }
    articles = [
        (host, i, notices, f"Story {i}{suffix * (i % 2)}")
        for host, (num_pages, notices, suffix) in hosts.items()
        for i in range(num_pages)
    ]
    pages = [
        (f"http://{host}/{i:03}", make_non_semantic_page(host, *menu, body, *notices))
        for host, i, notices, body in articles
    ]
    assert extract_texts(spark, pages) == [body for *_, body in articles]
    assert alignment_counts == {"short": 4 * 50 - 6, "mixed": 4 * 100 - 6}


def test_keeps_content_when_host_has_only_near_duplicates(spark):
    pages = [
        (f"http://a.org/{i}", make_non_semantic_page("a.org", ARTICLE_TEXT, str(i)))
        for i in range(4)
    ]
    assert all(ARTICLE_TEXT in text for text in extract_texts(spark, pages))


def reference_lcs(left: list, right: list) -> set:
    """Return the set of lines in a longest common subsequence, using standard dynamic programming."""
    dp = [[set()] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_line in enumerate(left):
        for j, right_line in enumerate(right):
            longer = max(dp[i][j + 1], dp[i + 1][j], key=len)
            dp[i + 1][j + 1] = (
                dp[i][j] | {left_line} if left_line == right_line else longer
            )
    return dp[-1][-1]


def test_matches_reference_implementation_on_random_templates(spark):
    rng, sites = random.Random(5), {}
    for page_id in range(200):
        host, section = rng.choice("aabc"), rng.choice(["news", "new", "shop"])
        slots = (
            rng.choices([host, section, page_id, None], [6, 4, 2, 1])[0]
            for _ in range(rng.randrange(1, 14))
        )
        lines = [
            f"Slot {slot} of {scope}"
            for slot, scope in enumerate(slots)
            if scope is not None
        ]
        sites.setdefault(host, {})[f"/{section}/{page_id}"] = [
            *lines,
            f"Story {page_id}",
        ]
    pages, expected = [], []
    for host, site in sites.items():
        paths = sorted(site)
        for i, path in enumerate(paths):
            neighbours = [
                j
                for j in range(len(paths))
                if 0 < abs(j - i) <= 2 and {*site[path]} & {*site[paths[j]]}
            ]
            neighbours.sort(
                key=lambda j: (-len(commonprefix([path, paths[j]])), abs(j - i), j)
            )
            shared_lines = [
                reference_lcs(site[path], site[paths[j]]) for j in neighbours[:2]
            ] or [set()]
            expected.append(
                " ".join(
                    line
                    for line in site[path]
                    if line not in set.intersection(*shared_lines)
                )
            )
            pages.append((f"http://{host}{path}", "<br>".join(site[path])))
    assert extract_texts(spark, pages, block_rows=5) == expected
