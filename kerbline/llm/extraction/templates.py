"""Infer each host's template from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of the host. Tokens that a template emits together
have equal vectors, so they form one class. A frequent class is valid if its tokens appear in the same order
in every instance on every page, and if it is nested within a single other class. The hierarchy of valid
classes forms the template, and any remaining text fills its slots.

Occurrence vectors are never collected. Each is fingerprinted by two random linear sums, so every step is an
aggregation that Spark combines map-side before the shuffle, and hosts of any size are counted without sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import split_batches
from kerbline.llm.extraction.markup import Element, Page, parse_pages
from kerbline.llm.storage import materialize

_TOKEN_ARROW_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "kind": pa.string(),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
        "first": pa.bool_(),
    }
)
_TOKENS_SQL_TYPE = "array<struct<token: long, parent: long, kind: string, chars: long, link_chars: long, first: boolean>>"


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum number and fraction of a host's pages on which a class must occur to be part of its template.

    `min_share` also bounds template size, to at most 1 / min_share times the host's mean token count per page.
    """

    min_pages: int = 3
    min_share: float = 0.2

    def __post_init__(self) -> None:
        if self.min_pages < 2 or not 0 < self.min_share <= 1:
            raise ValueError(
                f"A template needs at least two pages and a share in (0, 1]: {self}"
            )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def infer_templates(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Return the tokens in each host's valid classes, inferred from all pages whose `url` has a host.

    `kind` is element, text, or lead (the first word of a text block). `class_id` and `parent_class` define the
    hierarchy. A class `varies` if its instance count differs between pages, and `fields` counts its elements
    with text. `plain_chars` is an element's mean non-link text length, and `link_share` is its link density.
    """
    pages_with_host = pages.select(
        extract_host("url").alias("host"), F.make_valid_utf8("html").alias("html")
    ).dropna()
    token_lists = pages_with_host.mapInArrow(
        _tokenize, f"host string, tokens {_TOKENS_SQL_TYPE}"
    )
    tokenized = materialize(
        token_lists.withColumn("page", F.monotonically_increasing_id())
    )
    occurrences = tokenized.select("host", "page", F.posexplode("tokens")).select(
        "host", "page", "pos", "col.*"
    )

    fingerprint_sums = [
        F.sum(F.shiftright(F.xxhash64("page", F.lit(salt)), 36)) for salt in range(2)
    ]
    page_counts = materialize(
        tokenized.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    frequent_tokens = materialize(
        occurrences.groupBy("host", "token", "parent", "kind")
        .agg(
            F.xxhash64(*fingerprint_sums, F.count("*")).alias("vector"),
            F.count_if("first").alias("pages"),
            F.expr("avg(chars - link_chars) AS plain_chars"),
            F.expr(
                "coalesce(try_divide(sum(link_chars), sum(chars)), 0) AS link_share"
            ),
        )
        .filter(F.col("pages") >= support.min_pages)
        .join(page_counts, "host")
        .filter(F.col("pages") >= support.min_share * F.col("host_pages"))
    )
    classes = _nested_classes(frequent_tokens)
    parent_classes = classes.selectExpr(
        "host", "vector AS parent_vector", "class_id AS parent_class"
    )
    valid_classes = classes.filter("nested").join(
        _ordered_classes(occurrences, frequent_tokens), ["host", "vector"]
    )
    return frequent_tokens.join(
        valid_classes.join(parent_classes, ["host", "parent_vector"], "left"),
        ["host", "vector"],
    ).select(
        "host",
        "class_id",
        "parent_class",
        "pages",
        "varies",
        "fields",
        "token",
        "kind",
        "plain_chars",
        "link_share",
    )


def _nested_classes(frequent_tokens: DataFrame) -> DataFrame:
    """Group tokens into classes, flagging as `nested` those with elements whose external parents share one class.

    Requiring an element excludes text blocks that merely co-occur, such as those of a duplicated article.
    """
    parents = frequent_tokens.selectExpr(
        "host", "token AS parent", "vector AS parent_vector"
    )
    external_parent_expr = (
        "if(kind = 'element' AND parent_vector != vector, parent_vector, NULL)"
    )
    return (
        frequent_tokens.join(parents, ["host", "parent"], "left")
        .groupBy("host", "vector")
        .agg(
            F.min("token").alias("class_id"),
            F.expr(f"min({external_parent_expr}) AS parent_vector"),
            F.expr(
                f"any(kind = 'element') AND min({external_parent_expr}) <=> max({external_parent_expr}) AS nested"
            ),
            F.expr("count_if(plain_chars > 0 OR link_share > 0) AS fields"),
        )
    )


def _ordered_classes(occurrences: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return the classes whose tokens occur as repetitions of the same sequence on every page."""
    page_sequences = (
        occurrences.join(
            frequent_tokens.select("host", "token", "vector"), ["host", "token"]
        )
        .groupBy("page", "host", "vector")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "token")))["token"].alias(
                "tokens"
            )
        )
        .withColumn("instance", F.array_distinct("tokens"))
        .withColumn("instances", F.expr("int(size(tokens) div size(instance))"))
    )
    return (
        page_sequences.groupBy("host", "vector")
        .agg(
            F.expr(
                "every(tokens = flatten(array_repeat(instance, instances))) AS repeating"
            ),
            F.expr("min(xxhash64(instance)) = max(xxhash64(instance)) AS agreeing"),
            F.expr("min(instances) < max(instances) AS varies"),
        )
        .filter("repeating AND agreeing")
    )


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        tokens = [_page_tokens(page) for page in parse_pages(batch["html"].to_pylist())]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "tokens": pa.array(tokens, pa.list_(_TOKEN_ARROW_TYPE)),
            }
        )


def _page_tokens(page: Page) -> list[tuple]:
    tokens, seen = [], set()

    def add_token(
        token: int,
        parent: Element | None,
        kind: str,
        chars: int = 0,
        link_chars: int = 0,
    ) -> None:
        tokens.append(
            (token, parent and parent.token, kind, chars, link_chars, token not in seen)
        )
        seen.add(token)

    for part in page.parts:
        if isinstance(part, Element):
            add_token(part.token, part.parent, "element", part.chars, part.link_chars)
        else:
            add_token(part.lead, part.element, "lead")
            add_token(part.token, part.element, "text")
    return tokens
