"""Tests for wrapper inference and main-text extraction on synthetic sites with known articles."""

import random
import re
from collections import Counter
from functools import reduce
from html import unescape
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.articles import extract_article_text
from tallyard.llm.extraction import extract_main_text, infer_wrappers
from tallyard.llm.markup import TEXT_LABEL, parse_page
from tallyard.llm.reports import main_text_report
from tallyard.llm.wrappers import expression_of, from_json, generalise
from tallyard.sources.files import literal_table
from tests.llm.corpus import generate_text, sample_rows

TEMPLATES = {
    "semantic": """<header><h1>Daily</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<footer>{short}</footer></article><section id=comments>
        {comments}</section></main><aside><p>{long}</aside><footer>{short}</footer>""",
    "named": """<form><div class="page has-sidebar"><div class=topMenu>{menu}</div>{notice}
        <div id=post-{number} class=post><h1>{title}</h1><div class=ad-slot>{long}</div>{body}
        <form><p>{short}<input></form></div><div class=sidebar><p>{long}</p></div></div></form>""",
    "nameless": """<div class=x1>{menu}</div><div class=x2>{legal}</div><div class=x3>{short}</div>
        <div class=x4><div class=x5><h1>{title}</h1>{body}<div class=x6>Tell your friends</div>
        </div><div class=x7><h3>Latest</h3>{menu}</div></div><div class=x8>{comments}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1></div><div>{body}</div><div>{short}</div>
        <div><p>{legal}</p></div>""",
    "flat": """{menu}<div>{short}</div><h1>{title}</h1>{body}<h3>Responses</h3>{comments}""",
    "tables": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<div>{comments}</div>
        <td>{short}</table><p>{legal}""",
}

MISLEADING_TEMPLATES = {
    "headline in a header": """<header class=site-header><h1>Daily</h1></header><div class=post>
        <header class=entry-header><h1>{title}</h1></header><div class=text>{body}</div></div>""",
    "layout named after its sidebar": """<div class="layout sidebar-left"><div class=sidebar>
        <h2>{short}</h2><p>{long}</div><div class=text><h2>{title}</h2>{body}</div></div>""",
    "article named after its comments": """<div class=content-sidebar-wrap><article
        class=comments-open><h1>{title}</h1>{body}<div class=ad>{long}</div></article></div>""",
    "form around the page": "<form><div>{menu}</div><div><h2>{title}</h2>{body}</div></form>",
}


def make_page(template, seed):
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    blocks, body = [random_text(3, 8)], ""
    block_templates = [
        "<p>{}</p>",
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<ul><li>{}<li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    for block_template in [
        "<p>{}</p>",
        *rng.choices(block_templates, k=rng.randrange(8)),
    ]:
        texts = [random_text(10, 50) for _ in range(block_template.count("{}"))]
        blocks += texts
        body += block_template.format(
            *(re.sub(r" (\w+) ", r"\n <a href=x>\1</a> ", t, count=1) for t in texts)
        )
    comment = "<div class=y1><div class=y2>{}</div><p>{}</p></div>"
    html = template.format(
        title=blocks[0],
        body=body,
        number=1000 + seed,
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(1, 6)}</a>" for _ in range(5))
        + "</ul>",
        comments="".join(
            comment.format(random_text(1, 2), random_text(5, 70))
            for _ in range(rng.randrange(6))
        ),
        notice=rng.choice(["", "<div class=cookie-bar>We use cookies</div>"]),
        legal=generate_text(0, 200),
        short=random_text(4, 12),
        long=random_text(30, 60),
    )
    return f"<html><head><script>'</p>'</script></head><body>{html}", "\n".join(blocks)


def pages(spark, rows, num_partitions=3):
    return literal_table(spark, rows, "url string, html string").repartition(
        num_partitions
    )


def induce_wrapper(*html_pages):
    return reduce(
        generalise, (expression_of(parse_page(html).root) for html in html_pages)
    )


def matches(part, element):
    parts = part.match(element)
    pairs = zip(parts or (), element.children)
    return parts is not None and all(
        c.label == TEXT_LABEL or matches(p, c) for p, c in pairs
    )


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>a</h1><ul><li>x</ul><p>same",
        "<h1>b</h1><h2>c</h2><ul><li>y<li>z</ul><p>same",
    )
    assert str(wrapper) == "page[h1[#text] h2[#text]? ul[(li[#text])+] p[#text]]"
    assert wrapper.parts[0].parts[0].slot.digest is None
    assert wrapper.parts[-1].parts[0].slot.digest is not None
    assert not matches(wrapper, parse_page("<ul><li>x</ul><h1>a</h1>").root)
    assert (
        str(induce_wrapper("<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"))
        == "page[(dt[#text] dd[#text])+]"
    )


def test_many_records_with_unique_classes_merge_into_one_group():
    class_names = list(dict.fromkeys(generate_text(1, 40_000).split()))[:5000]
    html = "".join(
        f"<div class=row><p class={name}>text</p></div>" for name in class_names
    )
    wrapper = induce_wrapper(html)
    assert len(wrapper.parts) == 1 and matches(wrapper, parse_page(html).root)


TAG_SOUP = st.lists(
    st.sampled_from("<div> </div> </div> <p> </p> <h2> </h2> <td> </td> <br> x".split())
)


@settings(max_examples=400, deadline=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=6))
def test_inferred_wrapper_matches_all_source_pages(html_pages):
    wrapper = from_json(
        generalise(
            induce_wrapper(*html_pages[:3]), induce_wrapper(*html_pages[-3:])
        ).to_json()
    )
    assert all(matches(wrapper, parse_page(html).root) for html in html_pages)


def test_extracts_exact_article_text_for_each_template(spark, as_if_large):
    pages_by_url = {
        f"https://{host}.example/{seed}": make_page(template, seed)
        for host, template in TEMPLATES.items()
        for seed in range(25)
    }
    rows = [(url, html) for url, (html, _) in pages_by_url.items()]
    actual = {
        row.url: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert [url for url in pages_by_url if actual[url] != pages_by_url[url][1]] == []
    assert sorted(infer_wrappers(pages(spark, rows, 1)).collect()) == sorted(
        infer_wrappers(pages(spark, rows[::-1], 5)).collect()
    )


@pytest.mark.parametrize(
    "seeds", [[0], [1, 1], range(10)], ids=["one", "copies", "many"]
)
@pytest.mark.parametrize("layout", MISLEADING_TEMPLATES)
def test_extracts_article_despite_misleading_tags_and_classes(layout, seeds):
    template = (
        MISLEADING_TEMPLATES[layout]
        + "<div id=comments>{comments}{comments}{legal}</div>"
    )
    generated_pages = [make_page(template, seed) for seed in seeds]
    wrapper = induce_wrapper(*(html for html, _ in generated_pages))
    for html, text in generated_pages:
        assert extract_article_text(parse_page(html).root, wrapper) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        (
            "<p>a &amp; b&#33; &lt;i&gt; 1 < 2<p> c<b>d</b>\n e <br>f",
            "a & b! <i> 1 < 2\ncd e\nf",
        ),
        ('<P title="a>b">x<!-- <p>y --><STYLE>p{}</STYLE>z', "xz"),
        ("<nav>menu</nav><script>never closed", ""),
        ("<div class=sidebar><h2>About</h2><p>no article here", ""),
        ("<p hidden>no</p><p>yes", "yes"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>a" + "&#" + "9" * 5000 + ";" + "<" * 50_000, "a�" + "<" * 50_000),
    ],
    ids=range(8),
)
def test_handles_malformed_html(html, text):
    assert extract_article_text(parse_page(html).root) == text


@pytest.mark.parametrize("depth", [0, *range(59, 66), 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    html = """<nav><ul><li>Menu</ul></nav><article><header><h1>Title</h1></header><p>First</p>
        <div class=ad><div><p>Buy this</p></div>now</div>Second<div hidden><p>Unseen</p></div>
        <ul><li>Third</ul></article><div id=comments><p>Nice</p></div><footer><p>Imprint"""
    assert (
        extract_article_text(parse_page("<div>" * depth + html).root)
        == "Title\nFirst\nSecond\nThird"
    )


@pytest.mark.parametrize("layout", [*TEMPLATES, *MISLEADING_TEMPLATES])
def test_extracts_exact_article_text_inside_unclosed_tags(layout):
    template = "<div>" * 100 + (TEMPLATES | MISLEADING_TEMPLATES)[layout]
    generated_pages = [make_page(template, seed) for seed in range(10)]
    wrapper = induce_wrapper(*(html for html, _ in generated_pages))
    for html, text in generated_pages:
        assert extract_article_text(parse_page(html).root, wrapper) == text


@pytest.mark.parametrize("tag", ["nav", "section class=ad", "section hidden"])
def test_removes_boilerplate_between_deeply_nested_tags(tag):
    open_divs = "<div>" * 100
    html = f"{open_divs}<form><h1>Title</h1>First<{tag}>No{open_divs}<p>Never</{tag.split()[0]}><p>The second"
    assert extract_article_text(parse_page(html).root) == "Title\nFirst\nThe second"


def test_handles_edge_case_rows_and_pages_too_varied_for_a_wrapper(spark):
    class_names = list(dict.fromkeys(generate_text(1, 40_000).split()))[:3000]
    varied_html = "".join(f"<p class={name}>{name}</p>" for name in class_names)
    url = "http://a.example/"
    long_text = generate_text(2, 300_000)
    expected = [
        (None, "<p>no url", "no url"),
        ("nonsense", "<p>no host", "no host"),
        (url, None, ""),
        (url, "", ""),
        (url, varied_html, "\n".join(class_names)),
        (url, f"<p>{long_text}", long_text),
        *[("http://copies.example/", "<h1>Same</h1><p>each time", "Same\neach time")]
        * 4,
    ]
    actual = extract_main_text(pages(spark, [row[:2] for row in expected])).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def make_anchored_page(seed, headings=5, box="post"):
    """Return (html, article text) for a page with unique heading ids and unlabelled boilerplate."""
    rng = random.Random(seed)
    slugs = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(headings)]
    sections = [
        (slug, f"What there is to say about {slug}, at some length.") for slug in slugs
    ]
    body = "".join(f"<h2 id={slug}>{slug}</h2><p>{text}</p>" for slug, text in sections)
    notice = "<section><p>All rights are reserved.</p></section>"
    html = f"<div class={box}><h1>Story {seed}</h1>{body}{notice}</div>"
    return html, "\n".join([f"Story {seed}", *map("\n".join, sections)])


def test_removes_static_notice_on_small_and_large_varied_hosts(spark):
    page_counts = {"small.example": 20, "large.example": 5000}
    pages_by_url = {
        f"http://{host}/{n}": make_anchored_page(n)
        for host in page_counts
        for n in range(page_counts[host])
    }
    pages_df = pages(spark, [(url, html) for url, (html, _) in pages_by_url.items()])
    wrappers_df = infer_wrappers(pages_df)
    actual = {
        row.url: row.text for row in extract_main_text(pages_df, wrappers_df).collect()
    }
    assert sum(actual[url] != text for url, (_, text) in pages_by_url.items()) == 0
    wrappers_by_host = {
        row.host: from_json(row.wrapper) for row in wrappers_df.collect()
    }
    assert {
        host: w.parts[0].parts[0].parts[0].slot.pages
        for host, w in wrappers_by_host.items()
    } == page_counts
    assert wrappers_by_host["large.example"].size < 20


def test_wrapper_inference_includes_large_pages(spark):
    expected = dict(make_anchored_page(seed, headings=2000) for seed in range(3))
    result_df = extract_main_text(
        pages(spark, [("http://a.example/", html) for html in expected])
    )
    assert [row.text == expected[row.html] for row in result_df.collect()] == [True] * 3


def test_rare_labels_do_not_affect_classless_divs_or_small_site_sections(spark):
    container_classes = enumerate(["post"] * 300 + ["recipe"] * 2)
    html_pages = [
        f"<div>a</div><div>b</div>{make_anchored_page(seed, box=name)[0]}"
        for seed, name in container_classes
    ]
    html_pages[0] += "<div class=once>c</div><own-tag>d</own-tag>"
    row = infer_wrappers(
        pages(spark, [("http://a.example/", html) for html in html_pages])
    ).first()
    labels = sorted(part.label for part in from_json(row.wrapper).parts)
    assert labels == ["*", "div", "div", "div.*", "div.post", "div.recipe"]


def test_main_text_report_matches_article_elements_on_sample_data(spark, larger_dir):
    expected = []
    for page_id, url, html in sample_rows(
        larger_dir, "pages", ["page_id", "url", "html"]
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(main_text_report(spark, larger_dir).collect()) == sorted(expected)
