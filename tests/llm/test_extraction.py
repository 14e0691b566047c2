"""Tests for article extraction. All sites are synthetic."""

import html
import random
import re
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import VOCABULARY, table, with_conflicting_columns
from tests.support import assert_same_rows, values
from tidemark.llm.extraction import MAX_TERMS, extract_articles, infer_wrappers
from tidemark.llm.kernels.articles import read_article, derive_rules
from tidemark.llm.kernels.markup import parse_html
from tidemark.llm.kernels.wrappers import WrapperNode, token_stream
from tidemark.plans.joins import BROADCAST_BYTES_CONF_KEY

HEAD = "<!DOCTYPE html><head><script>a = '<p>' < 1</script><style>p {}</style><!-- <p>x -->"

# Each layout is a tuple of (page, paragraph, reader comment) templates.
NAMED_LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<div class='share-bar'>Share this</div></article><section id=comments>{comments}</section></main>"
        "<aside><p>{teaser}</aside><form><label>Mail</label><input></form><footer>{notice}</footer>",
        "<p>{}</p>",
        "<article><b>{name}</b><p>{text}</p></article>",
    ),
    "classes": (
        "<form id=page><div class=cookieNotice>{notice}</div><div class='wrap has-sidebar'><ul class=menu>{menu}</ul>"
        "<div class='post post-{number}'><h1>{title}</h1><div class=entry>{first}<div class=ad>{advert}</div>{rest}"
        "</div></div><div class=sidebar><p>{teaser}</div><ol class=comment-list>{comments}</ol></div></form>",
        "<p>{}",
        "<li><p>{text}",
    ),
}
UNNAMED_LAYOUTS = {
    "scrambled": (
        "<div class=k1>{menu}</div>{sometimes}<div class=k2><div class=k3><h1>{title}</h1>{first}"
        "<div class=k4>{advert}</div>{rest}<p>Thank you for reading.</p><ul>{menu}</ul></div>"
        "<div class=k5>{comments}</div></div><div class=k6><p>{teaser}</p></div><div class=k7>{notice}</div>",
        "<p>{}</p>",
        "<div class=k8><span>{name}</span><p>{text}</p></div>",
    ),
    "tables": (
        "<table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}</table><center>{advert}</center>",
        "{}<br><br>",
        "",
    ),
    "bare": (
        "<div>{menu}</div>{sometimes}<div><h1>{title}</h1>{body}</div><div>{comments}</div><div>{notice}</div>",
        "<div>{}</div>",
        "<div><a href=/u>{name}</a><p>{text}</p></div>",
    ),
    "sections": (
        "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{first}<div class=c>{advert}</div>{rest}</div>"
        "<div class=d><p>{teaser}</div>",
        "<section class=e><p>{}</p></section>",
        "",
    ),
}


def make_site_pages(layout, n_pages, seed=0):
    """Yield ``(page HTML, expected article text)`` pairs for the given layout."""
    rng, (page_template, paragraph_template, comment_template) = (
        random.Random(seed),
        (NAMED_LAYOUTS | UNNAMED_LAYOUTS)[layout],
    )

    def sample_words(min_words, max_words):
        return " ".join(rng.choices(VOCABULARY, k=rng.randint(min_words, max_words)))

    def render_paragraph(block):
        return paragraph_template.format(
            re.sub(r" (\w+) ", r"\n <a href=x>\1</a>  ", html.escape(block), count=1)
        )

    notice = sample_words(60, 60)
    adverts = [sample_words(20, 30) for _ in range(3)]
    for page_index in range(n_pages):
        title = sample_words(3, 8)
        blocks = [
            f"{sample_words(5, 90)} <&> {sample_words(1, 3)}"
            for _ in range(rng.randint(1, 9))
        ]
        first = render_paragraph(blocks[0])
        rest = "".join(map(render_paragraph, blocks[1:]))
        comments = [
            comment_template.format(name=sample_words(1, 2), text=sample_words(5, 90))
            for _ in range(rng.randrange(9))
        ]
        boilerplate = {
            "menu": "".join(
                f"<li><a href='/?a>b'>{sample_words(1, 2)}</a>"
                for _ in range(rng.randint(3, 7))
            ),
            "comments": "".join(comments),
            "sometimes": rng.choice(["", "<div>We are closed on Monday.</div>"]),
            "advert": rng.choice(adverts),
            "teaser": sample_words(10, 40),
            "notice": notice,
        }
        body = page_template.format(
            number=page_index,
            title=title,
            first=first,
            rest=rest,
            body=first + rest,
            **boilerplate,
        )
        yield f"{HEAD}<title>{title}</title>{body}", "\n".join([title, *blocks])


def random_slug(*seed):
    return "".join(random.Random(repr(seed)).choices(ascii_lowercase, k=12))


def with_anchors(pages, sharing=1):
    """Add eight headings to each article, with anchor ids unique to each group of ``sharing`` pages."""
    for page_index, (page, article) in enumerate(pages):
        headings = {
            random_slug(page_index // sharing, i): random_slug("heading", page_index, i)
            for i in range(8)
        }
        markup = "".join(
            f"<h2 id={anchor}>{heading}</h2>" for anchor, heading in headings.items()
        )
        title, body = article.split("\n", 1)
        yield page.replace(f"{title}</h1>", f"{title}</h1>{markup}"), "\n".join(
            [title, *headings.values(), body]
        )


def assert_extracts_articles(spark, sites, **options):
    pages = [
        (f"https://{host}.example/{i}", *page)
        for host, host_pages in sites.items()
        for i, page in enumerate(host_pages)
    ]
    pages_df = table(
        spark, "pages", [(i, url, page) for i, (url, page, _) in enumerate(pages)]
    ).repartition(4)
    wrappers = infer_wrappers(pages_df, **options)
    actual = values(extract_articles(pages_df, wrappers).orderBy("page_id"))
    assert actual == [
        (i, url, article, len(article)) for i, (url, _, article) in enumerate(pages)
    ]
    return wrappers


def count_pattern_terms(pattern):
    return pattern.count("</>") + pattern.count("#text")


def extract_single_page(page):
    tree = parse_html(page)
    return read_article(tree, derive_rules(WrapperNode.of([tree])))


@pytest.mark.parametrize("layout", NAMED_LAYOUTS | UNNAMED_LAYOUTS)
def test_wrapper_extracts_article_from_every_page(spark, layout):
    assert_extracts_articles(
        spark, {f"site{seed}": make_site_pages(layout, 40, seed) for seed in range(3)}
    )


def test_handles_host_with_two_layouts_and_duplicate_pages(spark, setting):
    setting(BROADCAST_BYTES_CONF_KEY, 200)
    pages = [*make_site_pages("semantic", 20), *make_site_pages("classes", 20)]
    assert_extracts_articles(
        spark, {"mixed": pages + pages[:1] * 200, "copies": pages[-1:] * 5}
    )


def test_falls_back_to_page_markup_without_shared_wrapper(spark):
    assert_extracts_articles(
        spark,
        {
            f"{layout}{seed}": make_site_pages(layout, 1, seed)
            for layout in NAMED_LAYOUTS
            for seed in range(10)
        },
    )
    assert_extracts_articles(
        spark,
        {layout: make_site_pages(layout, 10) for layout in NAMED_LAYOUTS},
        max_terms=5,
    )


def test_large_and_small_hosts_with_heading_anchors_extract_same_text(spark):
    pages = list(with_anchors(make_site_pages("scrambled", 400)))
    wrappers = assert_extracts_articles(
        spark,
        {
            "large": [
                *pages,
                *make_site_pages("sections", 20),
                *make_site_pages("classes", 1),
            ],
            "small": pages[:40],
        },
    )
    large, small = values(wrappers.orderBy("host"), "pages", "pattern")
    assert (large[0], small[0]) == (421, 40) and count_pattern_terms(
        large[1]
    ) < count_pattern_terms(small[1]) < MAX_TERMS


def test_per_page_class_names_align_like_bare_tags(spark):
    def add_random_classes(page_index, page):
        return re.sub(
            "<div>",
            lambda match: f"<div class={random_slug(page_index, match.start())}>",
            page,
        )

    assert_extracts_articles(
        spark,
        {
            "hashed": [
                (add_random_classes(i, page), article)
                for i, (page, article) in enumerate(make_site_pages("bare", 300))
            ]
        },
    )


@pytest.mark.parametrize("max_terms", [5, 100])
def test_wrapper_compaction_preserves_template_even_above_max_terms(spark, max_terms):
    wrappers = assert_extracts_articles(
        spark,
        {"host": with_anchors(make_site_pages("scrambled", 60), sharing=3)},
        max_terms=max_terms,
    )
    [(n_pages, pattern)] = values(wrappers, "pages", "pattern")
    assert n_pages == 60 and count_pattern_terms(pattern) <= 100


def test_unnamed_boilerplate_element_can_contain_article_or_headline():
    page = "<div class=page-sidebar-x><article><div class=header-y><h1>a</h1></div><p>b<div class=ad-z>c"
    tree = parse_html(page, names=())
    assert (
        read_article(tree, derive_rules(WrapperNode.of([tree])))
        == extract_single_page(page)
        == ["a", "b"]
    )


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><dl><dt>b<dd>c</dl><p>d",
        "<h1>e</h1><h2>f</h2><dl><dt>g<dd>h<dt>i<dd>j</dl><p>k<p>l",
    ]
    wrapper, other = (WrapperNode.of([parse_html(page)]) for page in pages)
    wrapper.absorb(other)
    expected = "<body><h1>#text</>(<h2>#text</>)?<dl>((<dt>#text</>)?(<dd>#text</>)?)+</>(<p>#text</>)+</>"
    assert (
        wrapper.pattern() == expected
        and WrapperNode.from_json(wrapper.to_json()) == wrapper
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <ul> <li> <h1> <td> <br> <nav> <article> <svg> </svg> <a~href> <!-- --> < x y".split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_wrapper_is_union_free_and_matches_all_pages_including_malformed(pages):
    trees = [parse_html(page.replace("~", " ")) for page in pages]
    wrapper = WrapperNode.of(trees[:1])
    for tree in trees[1:]:
        wrapper.absorb(WrapperNode.of([tree]))
    assert "|" not in wrapper.pattern()
    for tree in trees:
        assert re.fullmatch(wrapper.pattern(), token_stream(tree))
        assert all(
            block == " ".join(block.split()) != ""
            for block in read_article(tree, derive_rules(wrapper))
        )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("just text, 1 < 2", ["just text, 1 < 2"]),
        (
            "<P>caf&eacute; &#x1F642;&nbsp;&amp;lt; <B>un</B>broken",
            ["café 🙂 &lt; unbroken"],
        ),
        (
            "<p>a <button>Buy</button><span hidden>b</span><span class=ad>c</span> d<p style='display: none'>e",
            ["a d"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f</pre>",
            ["a", "b", "c", "d", "e f"],
        ),
        (
            "<article>"
            + "<section><h2><a href=#a>a</a></h2><ul><li>b</ul></section>" * 2,
            ["a", "b"] * 2,
        ),
        ("<nav>menu</nav><article></article><footer>small print</footer>", []),
        ("<p>a<script>never closed <p>b", ["a"]),
        ("<article>" + "<blockquote>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks_from_markup(page, blocks):
    assert extract_single_page(page) == blocks


def test_handles_null_duplicate_and_very_long_pages(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, "http://a.example/", None),
        (2, "http://a.example/", ""),
        (None, None, "<p>a"),
        (None, None, "<p>a"),
    ]
    pages_df = table(
        spark,
        "pages",
        [*rows, (3, "not a url", "<p>" + long_text.replace("\n", "<p>"))],
    )
    articles_df = extract_articles(
        with_conflicting_columns(pages_df).selectExpr("*", "1 AS text")
    )
    assert_same_rows(
        articles_df.select("page_id", "text"),
        [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, long_text)],
    )
    assert values(extract_articles(pages_df.limit(0))) == []
