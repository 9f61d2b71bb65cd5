"""Tests for main text extraction from web pages. All pages are synthetic."""

import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from followgraph.llm import page_differencing
from followgraph.llm.article import article_text
from followgraph.llm.html_lines import read_lines
from followgraph.llm.page_differencing import common_subsequence, extract_main_text
from followgraph.llm.tables import SCHEMAS
from followgraph.sources.tables import create_local_df
from tests.builders import collect_dict
from tests.llm import brute_force
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)

# Within a layout, {noise} varies by page; all other boilerplate is identical across pages.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{noise}</nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{noise}</aside><footer>{noise}</footer></article><section id=comments><article>{noise}</article>
        </section></main><form>{noise}<button>Send</button></form>""",
    "named": """<div class="page has-sidebar"><div class=cookieNotice>{noise}</div><div class=post><h1>{title}</h1>
        <div class='ad-slot'>{noise}</div>{body}</div><div class="sidebar"><p>{noise}</p></div></div>""",
    "obscure": """<div class=a1><a href=/>{noise}</a></div><div class=b2><h1>{title}</h1>{body}<div>Tell a friend.</div>
        </div><div class=c3><div class=d4><p>{noise}</p></div><div class=d4><p>{noise}!</p></div></div>""",
    "table": "<table><tr><td><a href=/>Home</a><br>{noise}<td><h1>{title}</h1>{body}<tr><td>Imprint</table>",
    "in_a_form": "<form><div>Welcome</div><div><h1>{title}</h1></div><div>{body}</div><div>Goodbye</div></form>",
    "lesser_headline": """<div><h1>Site</h1></div><div class=story><header><h2>{title}</h2></header>{body}
        <div class=adBox>{noise}</div></div><div><p>{noise}<p>{noise}<p>{noise}</div>""",
    "wrapped_paragraphs": """<div><h1>Site</h1><br>Hello</div><div class=c7ad91><h3>{title}</h3>{wrapped}</div>
        <div><b>Elsewhere</b><p>{noise}</div>""",
    "flat": "<p>Welcome to the site.</p><h1>{title}</h1>{body}<p>Write to us.</p>",
    "notice_in_article": "<article><h1>{title}</h1><p>This story is free to read.</p>{body}</article>",
    "doubtful_name": """<article class="post comments-open"><h1>{title}</h1><div class="share-enabled">{body}</div>
        <div class="promo-carousel"><h4>Read on</h4><p>{noise}</p></div></article>""",
    "bare_links": "<ul><li><a href=/>{noise}</a></ul><h1>{title}</h1>{body}",
}


def page_table(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["pages"])


def page(layout, seed, extra_paragraphs=()):
    """Return a synthetic page's HTML and expected main text."""
    title = prose(f"title{seed}", 4)
    paragraphs = [*(prose(f"{seed}/{i}", 20) for i in range(3)), *extra_paragraphs]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    wrapped = "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    html = LAYOUTS[layout].format(
        title=title, body=body, wrapped=wrapped, noise=prose(f"noise{seed}", 50)
    )
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        " ".join([title, *paragraphs]),
    )


def assert_extracts(spark, pages):
    pages_df = page_table(
        spark, [(id_, url, html) for id_, (url, (html, _)) in enumerate(pages)]
    )
    actual = collect_dict(extract_main_text(pages_df).select("page_id", "text"))
    assert actual == {id_: text for id_, (_, (_, text)) in enumerate(pages)}


def test_common_subsequence_is_longest():
    rng = random.Random(1)
    for _ in range(300):
        left, right = (rng.choices(range(5), k=rng.randrange(14)) for _ in range(2))
        indexes, right_iter = common_subsequence(left, right), iter(right)
        assert indexes == sorted(set(indexes))
        assert all(left[index] in right_iter for index in indexes)
        assert len(indexes) == brute_force.common_subsequence_length(left, right)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a <b>b</b>c\n\td<p><i>e<br>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &#" + "9" * 5000 + "; 1 < 2",
            ["<p> &amp; éé � 1 < 2"],
        ),
        (
            '<script>"</p><p>x"</SCRIPT><style>p{}</style><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><span hidden>d</span>e<!-- open",
            ["a", "b", "c", "e"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["blocks", "references", "no_text", "implied_ends", "deep"],
)
def test_parses_html_into_lines(html, lines):
    assert [line.text for line in read_lines(html)[1]] == lines


@pytest.mark.parametrize(
    "around", ["<article>{}</article>", "<main>{}</main>", "<div class=post>{}</div>"]
)
@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<section id="binary-search"><p>Halve it.</p></section><h2 id="related-work">Others</h2>',
            "Halve it. Others",
        ),
        (
            '<h2 id="search">Search</h2><div class="search-algorithm"><p>Look.</p></div>',
            "Search Look.",
        ),
        (
            '<p>It rose by <span class="share-price">5%</span> today.</p>',
            "It rose by 5% today.",
        ),
        (
            "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><table><td><a href=/c>Six</a></table>",
            "One Two Six",
        ),
        ("<svg><title/><style/></svg><p>After an icon.</p>", "After an icon."),
        (
            '<div class="share-buttons">Like</div><div id=comment-12>Wow</div><p>End.<span class=ad>Buy</span>',
            "End.",
        ),
    ],
    ids=["ids", "anchor_and_class", "inline", "links", "self_closing", "whole_names"],
)
def test_removes_article_elements_only_for_boilerplate_ids_and_classes(
    around, html, text
):
    article = around.format(f"<h1>Title</h1><p>{prose(1)}</p>{html}")
    actual, _ = article_text(
        f"<svg><title/></svg><div class=cookie-law>Agree</div>{article}"
    )
    assert actual == f"Title {prose(1)} {text}"


def test_keeps_article_with_boilerplate_keyword_in_class():
    assert article_text(
        '<h1>T</h1><article class="post comments-open"><p>Text.</p></article>'
    ) == ("T Text.", 0)


def test_extraction_is_consistent_across_host_sizes(spark):
    sizes = [size for size in (1, 2, 4, 5, 12) for _ in range(size)]
    pages = [page("notice_in_article", id_) for id_ in range(len(sizes))]
    pages_df = page_table(
        spark,
        [
            (id_, f"https://{size}.test/{id_}", pages[id_][0])
            for id_, size in enumerate(sizes)
        ],
    )
    actual = collect_dict(extract_main_text(pages_df).drop("url"))
    assert "free to read" in actual[0][0]
    assert actual == {id_: (text, 1) for id_, (_, text) in enumerate(pages)} | {
        0: (actual[0][0], 0)
    }


def test_extracts_article_from_every_layout(spark, monkeypatch):
    monkeypatch.setattr(page_differencing, "TILE_PAGES", 4)
    assert_extracts(
        spark,
        [
            (f"https://{name}.test/{seed}", page(name, seed))
            for name in LAYOUTS
            for seed in range(7)
        ],
    )


def test_compares_pages_within_same_site_section(spark):
    sections = {"news": "flat", "shop": "notice_in_article"}
    hosts = ["http://site.test", "https://SITE.test:8080"]
    pages = [
        (f"{hosts[n % 2]}/{path}/{n}#top", page(name, n))
        for path, name in sections.items()
        for n in range(9)
    ]
    assert_extracts(spark, pages)


def test_compares_only_distinct_pages_on_same_host(spark):
    html, text = page("flat", 1)
    unfiltered = (html, f"Welcome to the site. {text} Write to us.")
    others = [(f"https://b.test/{seed}", page("flat", seed)) for seed in (2, 3)]
    assert_extracts(
        spark,
        [
            ("https://a.test/1", unfiltered),
            ("https://a.test/1?print", unfiltered),
            (None, unfiltered),
            *others,
        ],
    )


def test_keeps_sentence_shared_by_only_some_articles(spark):
    pages = [
        (f"https://a.test/{n}", page("semantic", n, ["A saying."] if n % 3 else []))
        for n in range(9)
    ]
    assert_extracts(spark, pages)


def test_handles_heavily_duplicated_page(spark, large_scale_plans):
    assert_extracts(
        spark, [(f"https://a.test/{n}", page("flat", min(n, 5))) for n in range(40)]
    )


def page_versions(url, seed, count, ad_template):
    """Return versions of a page that differ only in an ad outside the article."""
    html, text = page("flat", seed)
    html = html.replace("<body>", "<body><div>").replace(
        "</body>", f"</div>{ad_template}</body>"
    )
    return [(f"{url}?session={n:03d}", (html.format(n), text)) for n in range(count)]


@pytest.mark.parametrize(
    "advert",
    ["<aside>Offer {}</aside>", "<div><p>Offer {}</p></div>"],
    ids=["named", "unnamed"],
)
def test_compares_near_duplicate_versions_with_other_pages(spark, either_plan, advert):
    others = [(f"https://a.test/{name}", page("flat", name)) for name in "bcd"]
    assert_extracts(spark, page_versions("https://a.test/a", 1, 70, advert) + others)


def test_neighbor_search_stops_only_at_host_boundary(spark):
    # Each long page contains the entire short page, so it can't be used to separate that page's template from its text.
    supersets = [
        (f"https://a.test/{n:02d}", page("flat", 1, [prose(n, 60)])[0])
        for n in range(1, 40)
    ]
    html, text = page("flat", 1)
    versions = [
        (url, html)
        for url, (html, _) in page_versions(
            "https://b.test/", 1, 20, "<div><p>Offer {}</p></div>"
        )
    ]
    rows = [
        ("https://a.test/00", html),
        *supersets,
        ("https://a.test/99", page("flat", 2)[0]),
        *versions,
    ]
    actual = collect_dict(
        extract_main_text(page_table(spark, [(0, *row) for row in rows])).select(
            "url", "text"
        )
    )
    assert actual["https://a.test/00"] == text
    assert {actual[url] for url, _ in versions} == {
        f"Welcome to the site. {text} Write to us."
    }


def flat_page(title, lines):
    return f"<title>{title}</title>" + "".join(f"<p>{line}</p>" for line in lines)


@pytest.mark.parametrize("title", ["Page {}", "One title for all"])
def test_comparisons_scale_linearly_with_page_count(spark, monkeypatch, title):
    comparisons = spark.sparkContext.accumulator(0)
    template = [f"Menu entry {n}" for n in range(10)]
    counts = []

    def common_subsequence_spy(left, right):
        comparisons.add(1)
        return common_subsequence(left, right)

    def build_lines(page_id):
        """Return a page's lines. Odd-numbered pages mimic photo pages: no main text, and only their menus differ."""
        menu_subset = [line for bit, line in enumerate(template) if page_id >> bit & 1]
        return menu_subset if page_id % 2 else [*template, prose(page_id)]

    monkeypatch.setattr(page_differencing, "common_subsequence", common_subsequence_spy)
    for size in (200, 400):
        rows = [
            (n, f"https://a.test/{n:03d}", flat_page(title.format(n), build_lines(n)))
            for n in range(size)
        ]
        actual = collect_dict(
            extract_main_text(page_table(spark, rows)).select("page_id", "text")
        )
        assert all(actual[n].endswith(prose(n)) for n in range(0, size, 2))
        counts.append(comparisons.value - sum(counts))
    assert 0 < counts[1] < min(2.2 * counts[0], 50 * 400)


def test_template_only_page_yields_empty_text(spark):
    template = ["Welcome to the site.", "Write to us."]
    quoted = prose("quoted")
    pages = [("a", f"Photo {n}", template, "") for n in range(30)]
    pages += [("a", f"Story {n}", [*template, prose(n)], prose(n)) for n in range(3)]
    pages += [
        ("b", "Story", [quoted], quoted),
        ("b", "Story, to print", [quoted], quoted),
    ]
    pages += [("b", "Index", [quoted, "More."], "More.")]
    urls = (f"https://{host}.test/{title}" for host, title, _, _ in pages)
    assert_extracts(
        spark,
        [
            (url, (flat_page(*row[1:3]), row[3]))
            for url, row in zip(urls, pages, strict=True)
        ],
    )


def expected_texts(pages, neighbors):
    """Yield the expected text for a host's distinct ``(path, title, lines)`` pages, assuming a common line order."""

    def is_version(other, current):
        return other[1] == current[1] and 4 * len(
            "".join(set(current[2]) - set(other[2]))
        ) < len("".join(current[2]))

    run_start_flags = [
        [
            True,
            *(
                not (is_version(prev, current) and is_version(current, prev))
                for prev, current in pairwise(pages)
            ),
        ],
        [True, *(prev[1] != current[1] for prev, current in pairwise(pages))],
    ]
    for index, current in enumerate(pages):

        def find_nearest(candidates, index=index, current=current):
            ranked = sorted(
                (
                    -len(os.path.commonprefix([current[0], pages[n][0]])),
                    abs(n - index),
                    n,
                )
                for n in candidates
            )
            return [
                pages[n] for _, _, n in ranked if not is_version(pages[n], current)
            ][:neighbors]

        nearest = find_nearest(
            n for n in range(len(pages)) if abs(n - index) <= neighbors
        )
        if len(nearest) < neighbors <= max(index, len(pages) - 1 - index):
            runs = [(flags, list(accumulate(flags))) for flags in run_start_flags]
            run_starts = (
                (n, run_ids[n] - run_ids[index])
                for flags, run_ids in runs
                for n in range(len(pages))
                if flags[n]
            )
            nearest = find_nearest(
                {n for n, run_offset in run_starts if 0 < abs(run_offset) <= neighbors}
            )
        supersets = [other for other in nearest if set(current[2]) <= set(other[2])]
        if len({title for _, title, _ in supersets}) < 2 or 2 * len(supersets) <= len(
            nearest
        ):
            nearest = [other for other in nearest if other not in supersets]
        yield " ".join(
            line
            for line in current[2]
            if not (nearest and all(line in other[2] for other in nearest))
        )


def test_random_sites_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(page_differencing, "TILE_PAGES", 8)
    rng, pages = random.Random(3), []
    for host in range(30):
        site = {}
        for story in range(rng.randint(1, 12)):
            section, title = rng.choice("abc"), rng.choice(["Site", f"Story {story}"])
            shared_lines = [
                line
                for line in ("Menu", f"Section {section}", "A saying.")
                if rng.random() < 0.85
            ]
            for version in range(rng.choice([1, 1, 2, 9, 20])):
                content_lines = [
                    prose(story % 9, 12),
                    prose(f"{story}/{version}", rng.choice([1, 1, 1, 12])),
                ]
                lines = (
                    "Welcome",
                    *shared_lines,
                    *content_lines[: rng.choice([0, 1, 2, 2, 2, 2, 2])],
                )
                site[lines] = (f"/{section}/{story}?v={version}", title, lines)
        site = sorted(site.values())
        for (path, title, lines), text in zip(
            site, expected_texts(site, 3), strict=True
        ):
            pages.append((f"https://{host}.test{path}", flat_page(title, lines), text))
    result_df = extract_main_text(
        page_table(spark, [(0, url, html) for url, html, _ in pages]), neighbors=3
    )
    assert collect_dict(result_df.select("url", "text")) == {
        url: text for url, _, text in pages
    }


def test_handles_edge_case_pages(spark):
    many_lines, (html, text) = [prose(line, 5) for line in range(20_000)], page(
        "semantic", 1
    )
    rows = [
        (1, "https://a.test/", None),
        (2, "", ""),
        (None, None, html),
        *[(3, "https://a.test/", html)] * 2,
    ]
    rows += [
        (3, "https://a.test/", "<nav>Home</nav>"),
        (4, "https://a.test/", "<p>".join(many_lines)),
    ]
    actual = extract_main_text(
        with_conflicting_columns(page_table(spark, rows))
    ).collect()
    expected = [
        (1, ""),
        (2, ""),
        (None, text),
        (3, text),
        (3, text),
        (3, ""),
        (4, " ".join(many_lines)),
    ]
    assert Counter((row.page_id, row.text) for row in actual) == Counter(expected)
    assert_conflicting_columns_preserved(actual)
