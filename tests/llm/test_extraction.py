import html
import re

import pytest

from kerbline.llm.extraction.articles import extract_article_text, extract_articles
from kerbline.llm.extraction.markup import parse_pages
from kerbline.llm.extraction.templates import infer_templates
from kerbline.llm.queries import page_articles
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_without_template(markup):
    return extract_article_text(next(parse_pages([markup])), {})


def make_non_semantic_page(page_id):
    """Return a synthetic page with non-semantic markup and its expected article text."""
    title, paragraphs = random_text((page_id, "title"), 4), [
        random_text((page_id, i), 60) for i in range(1 + page_id % 4)
    ]
    if page_id == 0:
        paragraphs = ["Short."]
    menu = "".join(
        f'<li><a href="/{item}">{random_text((page_id, item), 2)}</a>'
        for item in range(3 + page_id % 2)
    )
    comments = "".join(
        f'<div class="k"><h5>{random_text((page_id, i, "by"), 2)}</h5><p>{random_text((page_id, i, "says"), 25)}</p></div>'
        for i in range(page_id % 3)
    )
    markup = f"""<html><body><div class="a"><ul>{menu}</ul></div><div class="b"><p>{random_text("terms", 300)}</p></div>
        <div class="c"><h1>{title}</h1><address>By {random_text((page_id, "author"), 2)}</address>
        {"".join(f"<p>{text}</p>" for text in paragraphs)}<p>Thanks for reading.</p>
        {comments}</div><div class="d"><p>{random_text((page_id, "offer"), 30)}</p></div>
        <div class="e">Published {random_text((page_id, "imprint"), 200)}</div></body></html>"""
    return markup, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (None, ""),
        ("<nav>only a menu</nav>", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        ("<p>a &amp;lt; b&nbsp;&#233;\n\t<b>c</b>d<br>e<p>f", "a &lt; b é cd e\n\nf"),
        (
            '<title>t</title><script>x = "</p><p>no"</script><!-- <p>no --><p title="a > b">yes</p><style>p{}',
            "yes",
        ),
        (
            "<article><header><h1>T</h1><p>By me</p></header><p>x</p><footer>tags</footer></article>",
            "T\n\nx",
        ),
        (
            "<h1>T</h1><div><p>one long paragraph</p><ul><li>a<li>b</ul></div>",
            "T\n\none long paragraph\n\na\n\nb",
        ),
        (
            "<main><p>x<span hidden>y</span><button>z</button></p><form>w</form><div class=adSlot>v</div></main>",
            "x",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>text</p><aside>s</aside></div></form>',
            "T\n\ntext",
        ),
        (
            '<article><p>x</p><section id="comments"><article><p>a longer reply</p></article></section></article>',
            "x",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><p><a href=x>link</a></article>",
            "a\n\nb\n\nc\n\nlink",
        ),
        (
            "</div></p><p>x&#" + "9" * 5000 + ";</p><a href='",
            "x\N{REPLACEMENT CHARACTER}",
        ),
        (
            "<div><header><h1>T</h1></header><div class=b>one<br>line<br> <br>two</div></div>",
            "T\n\none line\n\ntwo",
        ),
        ("<header><h1>Site</h1></header><div><p>text</p></div>", "text"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: repr(value)[:30],
)
def test_extracts_single_page_without_template(markup, expected):
    assert extract_without_template(markup) == expected


def test_template_extracts_articles_from_non_semantic_markup(spark):
    pages = [make_non_semantic_page(page_id) for page_id in range(12)]
    assert all(extract_without_template(markup) != article for markup, article in pages)
    urls = ("https://Site.example/a", "http://user@site.example:80?x")
    rows = [
        (page_id, urls[page_id % 2], markup)
        for page_id, (markup, _) in enumerate(pages)
    ]
    articles_df = extract_articles(documents(spark, rows, PAGES_SCHEMA))
    assert dict(collect_sorted_rows(articles_df, "page_id", "text")) == {
        page_id: article for page_id, (_, article) in enumerate(pages)
    }


def test_unlabeled_layout_columns_are_not_merged_into_article(spark):
    def make_page(page_id):
        ads = f"<div><p>{random_text((page_id, 'offer'), 20)}</p></div>" * (page_id % 3)
        return (
            page_id,
            "http://h/",
            f"<body>{ads}<div><h1>T{page_id}</h1><p>{random_text(page_id, 50)}</p></div></body>",
        )

    articles_df = extract_articles(
        documents(spark, map(make_page, range(6)), PAGES_SCHEMA)
    )
    assert collect_sorted_rows(articles_df, "text") == [
        (f"T{page_id}\n\n{random_text(page_id, 50)}",) for page_id in range(6)
    ]


def test_infers_nested_classes_and_rejects_inconsistently_ordered_classes(spark):
    def make_page(page_id):
        entries = "".join(
            f"<li><h3>Name</h3><p>{random_text((page_id, i), 1)}</p></li>"
            for i in range(1 + page_id)
        )
        divs = (
            ["<div class=x></div>", "<div class=y></div>"][:: 1 if page_id % 2 else -1]
            if page_id
            else []
        )
        return page_id, "http://h/", f"<body><ul>{entries}</ul>{''.join(divs)}</body>"

    templates_df = infer_templates(
        documents(spark, map(make_page, range(5)), PAGES_SCHEMA)
    )
    classes = (
        templates_df.groupBy("class_id", "parent_class", "varies", "fields")
        .count()
        .collect()
    )
    root_class, entry_class = sorted(classes, key=lambda row: row.varies)
    assert (root_class.parent_class, root_class.fields, root_class["count"]) == (
        None,
        0,
        3,
    )
    # The count covers three elements plus the constant heading twice: as full text and as a first word.
    assert (
        entry_class.parent_class,
        entry_class.varies,
        entry_class.fields,
        entry_class["count"],
    ) == (root_class.class_id, True, 2, 5)


def test_preserves_text_of_edge_case_rows_and_duplicate_pages(spark):
    long_text = random_text(1, 300_000)
    shared_line = "A line that many articles quote."
    shared_line_rows = [
        (
            10 + n,
            "http://q/",
            f"<p>{random_text(n, 9)}</p>" + f"<p>{shared_line}</p>" * (n < 4),
        )
        for n in range(6)
    ]
    rows = [
        (1, None, "<p>x"),
        (2, "no address", None),
        (None, "http://a/", ""),
        (3, "http://a/", f"<p>{long_text}"),
    ]
    rows += [(4, "http://copies/", "<h1>T</h1><p>same</p>")] * 5 + shared_line_rows
    articles_df = extract_articles(
        with_conflicting_columns(documents(spark, rows, PAGES_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    expected = [(1, "x"), (2, ""), (None, ""), (3, long_text), *[(4, "T\n\nsame")] * 5]
    expected += [
        (10 + n, random_text(n, 9) + f"\n\n{shared_line}" * (n < 4)) for n in range(6)
    ]
    assert collect_sorted_rows(articles_df, "page_id", "text") == sorted(
        expected, key=repr
    )
    assert_conflicting_columns_preserved(articles_df)


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracted_text_matches_article_element_blocks(spark, medium_data):
    expected = []
    for page in read_table_rows(medium_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_articles(spark, medium_data)) == sorted(
        expected, key=repr
    )
