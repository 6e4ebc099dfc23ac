"""Extract article text from the variable slots of a host's template.

The template identifies static text, slots that contain prose or only links on this host, and elements
that are repeated records. Not every slot is article content, since adverts and comments also vary. The
container whose slots have the most prose is therefore selected as the article, and markup that labels an
element as a menu, advert or other boilerplate is trusted. Pages without a host template are scored by
their own text lengths.
"""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import split_batches
from kerbline.llm.extraction.markup import Block, Element, Page, parse_pages
from kerbline.llm.extraction.templates import infer_templates, extract_host
from kerbline.llm.storage import materialize, unique_column_name

# Elements that structure a text, as opposed to containing one.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption p pre".split()
)
GROUPING_TAGS = frozenset("dl figure hgroup ol table tbody tfoot thead tr ul".split())

# Per-character weights for scoring containers: static text, text after a static label such as "Posted by",
# and text in a container that is marked up as the article or contains the title.
_FIXED_WEIGHT = 0.001
_LABELLED_WEIGHT = 0.1
_DECLARED_WEIGHT = 4.0
_MENU_LINK_DENSITY = 0.8


class Slot(NamedTuple):
    """Equivalence class and text statistics for one template token."""

    class_id: int
    plain_chars: float
    link_share: float
    varies: bool
    fields: int


Template = dict[int, Slot]


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add or replace `text` with the article from the full `html`, as blocks in page order separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Templates are inferred from
    `pages` unless `templates` from an earlier crawl are provided. All rows and columns are preserved. Null HTML
    or a page without an article yields an empty string. Pages without a host are processed without a template.
    """
    templates = infer_templates(pages) if templates is None else templates
    template_col = unique_column_name(pages, "template")
    slots = F.to_json(F.collect_list(F.struct("token", *Slot._fields))).alias("slots")
    host_templates = materialize(
        templates.groupBy("host").agg(slots).select(F.struct("*").alias(template_col))
    )
    article_text = F.arrow_udf(_extract_article_texts, "string")(
        F.make_valid_utf8("html"), F.col(template_col)["slots"]
    )
    return (
        pages.join(
            host_templates, extract_host("url") == F.col(template_col)["host"], "left"
        )
        .withColumn("text", article_text)
        .drop(template_col)
    )


def _extract_article_texts(markups: pa.Array, slots: pa.Array) -> pa.Array:
    texts = []
    for batch in split_batches(
        [pa.record_batch({"html": markups, "slots": slots})], "html", "slots"
    ):
        templates = {
            slots_json: _parse_template(slots_json)
            for slots_json in batch["slots"].unique().to_pylist()
        }
        pairs = zip(parse_pages(batch["html"].to_pylist()), batch["slots"].to_pylist())
        texts.append(
            pa.array(
                [
                    extract_article_text(page, templates[slots_json])
                    for page, slots_json in pairs
                ],
                pa.string(),
            )
        )
    return pa.concat_arrays(texts)


def _parse_template(slots_json: str | None) -> Template:
    return {slot.pop("token"): Slot(**slot) for slot in json.loads(slots_json or "[]")}


def extract_article_text(page: Page, template: Template) -> str:
    boilerplate = _find_boilerplate(page)
    containers = _map_containers(page)
    body = _find_body(page, template, boilerplate, containers)
    if body is None:
        return ""
    region = _find_article_region(page, body, template)
    # Exclude repeated records, such as comments and teasers, that follow the body's last paragraph.
    body_blocks = [
        (index, block)
        for index, block in enumerate(page.blocks)
        if containers[block.element] is body
    ]
    last_body_index = max(
        (index for index, block in body_blocks if block.token not in template),
        default=body.end,
    )
    for element in page.elements:
        if element.parent in boilerplate or (
            element.first > last_body_index and _is_record(element, body, template)
        ):
            boilerplate.add(element)

    region_blocks = page.blocks[region.first : region.end]
    prose_blocks = [
        block
        for block in region_blocks
        if block.element not in boilerplate and not _is_menu(block, template)
    ]
    # If all the prose is in the template, the host's pages are duplicates of one article, so keep it.
    blocks = [
        block for block in prose_blocks if block.token not in template
    ] or prose_blocks
    non_field_blocks = [
        block for block in blocks if not _is_template_field(block, template)
    ]
    if any(
        block.element.tag not in HEADING_TAGS and block.token not in template
        for block in non_field_blocks
    ):
        blocks = non_field_blocks
    if blocks and not any(block.element.tag == "h1" for block in blocks):
        blocks = (
            _find_title(
                page, page.blocks.index(blocks[0]), region, template, boilerplate
            )
            + blocks
        )
    return "\n\n".join(block.text for block in blocks)


def _elements_containing(page: Page, tag: str) -> set[Element]:
    """Return the elements that have a descendant with the given tag."""
    ancestors = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _find_boilerplate(page: Page) -> set[Element]:
    """Return marked elements and their descendants, except article wrappers such as `class="with-sidebar"`."""
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    main_ancestors = _elements_containing(page, "main")
    title_ancestors = _elements_containing(page, "h1")
    boilerplate = set()
    for element in page.elements:
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
            and element.tag != "header"
        )
        is_wrapper = element in main_ancestors or (
            element in title_ancestors and has_most_text
        )
        if element.parent in boilerplate or (element.marked and not is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _map_containers(page: Page) -> dict[Element, Element]:
    """Map each element to the container its text belongs to, which may be the element itself."""
    sibling_counts = Counter(
        (element.parent, element.token) for element in page.elements
    )
    containers = {}
    for element in page.elements:
        is_repeated_leaf = element.leaf and (
            element.tag == "li" or sibling_counts[element.parent, element.token] > 1
        )
        belongs_to_parent = (
            element.tag in PROSE_TAGS
            or element.tag in GROUPING_TAGS
            or is_repeated_leaf
        )
        containers[element] = (
            containers[element.parent] if belongs_to_parent else element
        )
    return containers


def _find_body(
    page: Page, template: Template, boilerplate: set[Element], containers: dict
) -> Element | None:
    """Return the container whose own blocks score highest. Slots are scored by mean text length across the host."""
    article_elements = set()
    for element in page.elements:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
    article_elements.update(
        containers[element] for element in page.elements if element.tag == "h1"
    )

    scores = Counter()
    for block in page.blocks:
        element, slot = block.element, template.get(block.element.token)
        if element not in boilerplate and not _is_menu(block, template):
            score = (
                slot.plain_chars * len(block.text) / element.chars
                if slot
                else len(block.text) - block.link_chars
            )
            score *= (
                _FIXED_WEIGHT
                if block.token in template
                else _LABELLED_WEIGHT if block.lead in template else 1
            )
            scores[containers[element]] += score * (
                _DECLARED_WEIGHT if containers[element] in article_elements else 1
            )
    return max(scores, key=scores.get, default=None)


def _find_article_region(page: Page, body: Element, template: Template) -> Element:
    """Return the enclosing `<article>`, or else the element that spans the body and any sibling sections."""
    for element in body.lineage():
        if element.tag == "article":
            return element
    region = body
    title_ancestors = _elements_containing(page, "h1")
    while (
        region.parent
        and region not in title_ancestors
        and (region.tag == "li" or _is_section(region, template))
    ):
        region = region.parent
        while region.tag in GROUPING_TAGS:
            region = region.parent
    return region


def _is_section(element: Element, template: Template) -> bool:
    slot = template.get(element.token)
    return (
        slot.varies
        if slot
        else element.tag == "section" and element.parent.tag != "body"
    )


def _is_record(element: Element, body: Element, template: Template) -> bool:
    slot = template.get(element.token)
    is_repeated = (
        slot is not None
        and slot.varies
        and slot.fields > 1
        and element.tag in ("article", "div", "li")
    )
    return is_repeated and all(
        element.token != ancestor.token for ancestor in body.lineage()
    )


def _is_template_field(block: Block, template: Template) -> bool:
    """Return whether a block is a template field, such as a byline, with a fixed position and first word."""
    slot = template.get(block.element.token)
    label = template.get(block.lead)
    has_static_label = (
        slot is not None and label is not None and slot.class_id == label.class_id
    )
    return (
        has_static_label and not slot.varies and block.element.tag not in HEADING_TAGS
    )


def _is_menu(block: Block, template: Template) -> bool:
    slot = template.get(block.element.token)
    link_density = slot.link_share if slot else block.link_chars / len(block.text)
    return (
        link_density > _MENU_LINK_DENSITY
        and block.link_chars > 0
        and block.element.tag not in PROSE_TAGS
    )


def _find_title(
    page: Page,
    start_index: int,
    region: Element,
    template: Template,
    boilerplate: set[Element],
) -> list[Block]:
    """Return the nearest `<h1>` block before `start_index`, if any, ignoring the site's own heading.

    A heading in a header qualifies if that header belongs to the article, or if the template shows its text varies.
    """
    scope = (
        region.parent
        if region.parent and region.parent.tag not in ("html", "body")
        else region
    )
    titles = [
        block
        for index, block in enumerate(page.blocks[:start_index])
        if block.element.tag == "h1"
        and block.token not in template
        and not block.link_chars
        if index >= scope.first
        or block.element not in boilerplate
        or block.element.token in template
    ]
    return titles[-1:]
