"""Cross-document passage deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for each window of `min_words` words: the
n-gram of `anchor_words` words with the lowest hash. Identical windows share an anchor, so no match is missed.

1. Join each occurrence of an anchor to its first occurrence only, avoiding an all-pairs join.
2. Extend each seed word by word in both directions, across the windows that selected the anchor,
   and keep matches of at least `min_words` words.
3. Reseed the unmatched windows using the whole window as the anchor, since they may still have
   duplicates among the anchor's later occurrences.
4. Merge overlapping and adjacent matches into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    lengths_to_offsets,
    owners,
    split_batches,
    concat_ranges,
    runs,
)
from kerbline.llm.storage import materialize, unique_column_name
from kerbline.llm.words import WORD_PATTERN, Words, rolling_hashes, word_count
from kerbline.operators.membership import build_bloom_filter
from kerbline.operators.reshape import union_all

# The text hash distinguishes rows that have the same id but different texts.
_DOC_KEY = ["doc_id", "text_hash"]
_OCCURRENCE_SCHEMA = "doc_id long, text_hash int, anchor long, position int, before int"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class WinnowingConfig:
    """Minimum repeat length and anchor length, both in words."""

    min_words: int = 50
    anchor_words: int = 25

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError(
                f"An anchor needs at least one word and fewer than a repeat: {self}"
            )

    @property
    def flank_words(self) -> int:
        """Number of words in a window outside its anchor."""
        return self.min_words - self.anchor_words


def find_repeats(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur in a document with a smaller `doc_id`.

    Returns `doc_id`, the word offsets `start` (zero-based) and `end` (exclusive), and the first occurrence of
    the span's first window as `source_id` and `source_start`. Words are split on whitespace and compared by
    64-bit hash without normalisation. Null texts have no words, rows with a null id are skipped, rows with
    the same id are not matched against each other, and other columns are ignored.
    """
    return _repeats(docs, winnowing).drop("text_hash")


def remove_repeats(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Remove repeated spans and their trailing whitespace from `text`, preserving all rows and columns.

    Adds or replaces `n_words` (counted before removal) and `n_removed`. Null texts stay null.
    """
    repeats_col = unique_column_name(docs, "repeats")
    bounds = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    ]
    spans_by_doc = (
        _repeats(docs, winnowing)
        .groupBy(_DOC_KEY)
        .agg(*bounds, F.expr("sum(end - start) AS n_removed"))
    )
    repeats = materialize(spans_by_doc.select(F.struct("*").alias(repeats_col)))
    spans = F.col(repeats_col)
    join_condition = [
        key == spans[name] for key, name in zip(_doc_key_columns(), _DOC_KEY)
    ]
    # Prefilter with a Bloom filter so the join only shuffles documents that may contain a repeat.
    may_have_repeats = build_bloom_filter(repeats.select(f"{repeats_col}.doc_id"))
    df = union_all(
        [
            docs.filter(may_have_repeats).join(repeats, join_condition, "left"),
            docs.filter(~may_have_repeats),
        ]
    )
    output_columns = {
        "text": F.when(spans.isNull(), F.col("text")).otherwise(
            _remove_spans(F.col("text"), spans["starts"], spans["ends"])
        ),
        "n_words": word_count("text"),
        "n_removed": F.coalesce(spans["n_removed"], F.lit(0)),
    }
    return df.withColumns(output_columns).drop(repeats_col)


def _doc_key_columns() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.hash("text")]


def _repeats(docs: DataFrame, winnowing: WinnowingConfig) -> DataFrame:
    texts = (
        docs.select(*_doc_key_columns(), "text")
        .toDF(*_DOC_KEY, "text")
        .filter("doc_id IS NOT NULL")
    )
    extended = materialize(
        _find_seeds(texts, winnowing).mapInArrow(
            partial(_extend_seeds, winnowing=winnowing),
            "doc_id long, text_hash int, anchor long, source_id long, source_start int, start int, end int, "
            "unmatched array<struct<start: int, window: long>>",
        )
    )
    matches = extended.filter(
        f"doc_id > source_id AND end - start >= {winnowing.min_words}"
    ).drop("anchor", "unmatched")

    unmatched = extended.select(*_DOC_KEY, "anchor", F.inline("unmatched"))
    first_seen = materialize(
        unmatched.groupBy("anchor", "window")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("first.doc_id < last_id")
        .selectExpr(
            "anchor",
            "window",
            "first.doc_id AS source_id",
            "first.start AS source_start",
        )
    )
    reseeded = (
        unmatched.join(first_seen, ["anchor", "window"])
        .filter("doc_id > source_id")
        .drop("anchor", "window")
    )
    return _merge_overlapping_matches(
        matches.unionByName(
            reseeded.withColumn("end", F.col("start") + winnowing.min_words)
        )
    )


def _find_seeds(texts: DataFrame, winnowing: WinnowingConfig) -> DataFrame:
    """Pair each occurrence of an anchor shared across documents with its first occurrence, with context for both.

    Aggregates are materialized before being joined back, as Spark only splits a skewed join between two plain shuffles.
    """
    anchors = materialize(
        texts.mapInArrow(
            partial(_winnow, winnowing=winnowing), f"{_OCCURRENCE_SCHEMA}, after int"
        )
    )
    id_ranges = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    sorted_anchors = F.sort_array(
        F.collect_set(F.struct("position", "anchor", "before", "after", "source_id"))
    )
    occurrences = anchors.join(
        materialize(id_ranges.filter("source_id < last_id").drop("last_id")), "anchor"
    )
    anchors_by_doc = materialize(
        occurrences.groupBy(_DOC_KEY).agg(sorted_anchors.alias("wanted"))
    )
    with_context = materialize(
        texts.filter(build_bloom_filter(anchors_by_doc.select("doc_id")))
        .join(anchors_by_doc, _DOC_KEY)
        .mapInArrow(
            partial(_with_anchor_context, winnowing=winnowing),
            f"{_OCCURRENCE_SCHEMA}, source_id long, flanks string",
        )
    )
    first_occurrence = F.min(F.struct("position", "before", "flanks")).alias("first")
    first_seen = materialize(
        with_context.filter("doc_id = source_id")
        .groupBy("anchor")
        .agg(first_occurrence)
    )
    return (
        with_context.join(first_seen, "anchor")
        .filter("doc_id > source_id OR struct(position, before, flanks) != first")
        .withColumns(
            {
                f"first_{name}": F.col("first")[name]
                for name in ("position", "before", "flanks")
            }
        )
        .drop("first")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(_DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens",
            F.when(
                prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
            ),
        )
        .withColumn("run", F.max("opens").over(doc_window))
        .groupBy(*_DOC_KEY, "run")
        .agg(
            F.max("end").alias("end"),
            F.min(F.struct("start", "source_id", "source_start")).alias("first"),
        )
        .select(
            *_DOC_KEY, "first.start", "end", "first.source_id", "first.source_start"
        )
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], winnowing: WinnowingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with its word offset and the number of words its windows cover `before` and `after` it."""
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        hashes = min_hashes = rolling_hashes(words.hashes(), winnowing.anchor_words)
        min_idx = np.arange(len(hashes), dtype=np.int32)
        lookahead = 0
        while lookahead < winnowing.flank_words:
            step = min(lookahead + 1, winnowing.flank_words - lookahead)
            min_idx = np.where(
                min_hashes[step:] < min_hashes[:-step], min_idx[step:], min_idx[:-step]
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            lookahead = lookahead + step

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - winnowing.min_words + 1, 0)
        )
        run_starts, run_lengths = runs(min_idx[window_starts])
        anchor_idx = min_idx[window_starts[run_starts]]
        row_idx = np.searchsorted(words.offsets, anchor_idx, side="right") - 1
        before = anchor_idx - window_starts[run_starts]
        yield _append_columns(
            batch.select(_DOC_KEY).take(row_idx),
            anchor=pa.array(hashes[anchor_idx].view(np.int64)),
            position=_to_int32_array(anchor_idx - words.offsets[row_idx]),
            before=_to_int32_array(before),
            after=_to_int32_array(winnowing.flank_words - before + run_lengths - 1),
        )


def _with_anchor_context(
    batches: Iterator[pa.RecordBatch], winnowing: WinnowingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor in `wanted`, with the words before and after it concatenated as `flanks`."""
    for batch in split_batches(batches, "text"):
        words, anchors = Words.of(batch["text"]), batch["wanted"].flatten()
        row_idx = owners(pc.list_value_length(batch["wanted"]).to_numpy())
        position, before, after = (
            anchors.field(name).to_numpy() for name in ("position", "before", "after")
        )
        anchor_idx = words.offsets[row_idx] + position
        starts = np.column_stack(
            [anchor_idx - before, anchor_idx + winnowing.anchor_words]
        )
        flanks = words.joined(
            concat_ranges(starts.ravel(), np.column_stack([before, after]).ravel()),
            before + after,
        )
        anchor_columns = {
            name: anchors.field(name)
            for name in ("anchor", "position", "before", "source_id")
        }
        yield _append_columns(
            batch.select(_DOC_KEY).take(row_idx), **anchor_columns, flanks=flanks
        )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], winnowing: WinnowingConfig
) -> Iterator[pa.RecordBatch]:
    """Extend each seed against its anchor's first occurrence, yielding the matched span and unmatched windows."""
    flank_words = winnowing.flank_words
    for batch in split_batches(batches, "flanks", "first_flanks"):
        current = Words.of(batch["flanks"])
        first = Words.of(batch["first_flanks"])
        before, first_before, position = (
            batch[name].to_numpy() for name in ("before", "first_before", "position")
        )
        hashes = current.hashes(), first.hashes()
        split = current.offsets[:-1] + before
        first_split = first.offsets[:-1] + first_before
        left = _match_lengths(
            *hashes, split - 1, first_split - 1, np.minimum(before, first_before), -1
        )
        right = _match_lengths(
            *hashes,
            split,
            first_split,
            np.minimum(current.counts - before, first.counts - first_before),
            1,
        )

        window_counts = current.counts - flank_words + 1
        seed_idx = owners(window_counts)
        window_idx = concat_ranges(0, window_counts)
        prefix_len = before[seed_idx] - window_idx
        is_unmatched = (prefix_len > left[seed_idx]) | (
            flank_words - prefix_len > right[seed_idx]
        )
        seed_idx = seed_idx[is_unmatched]
        window_idx = window_idx[is_unmatched]
        prefix_len = prefix_len[is_unmatched]
        window_hashes = (
            rolling_hashes(hashes[0], flank_words)[
                current.offsets[seed_idx] + window_idx
            ].view(np.int64)
            ^ prefix_len
        )
        unmatched = pa.StructArray.from_arrays(
            [_to_int32_array(position[seed_idx] - prefix_len), pa.array(window_hashes)],
            ["start", "window"],
        )
        yield _append_columns(
            batch.select([*_DOC_KEY, "anchor", "source_id"]),
            source_start=_to_int32_array(batch["first_position"].to_numpy() - left),
            start=_to_int32_array(position - left),
            end=_to_int32_array(position + winnowing.anchor_words + right),
            unmatched=pa.ListArray.from_arrays(
                _to_int32_array(
                    lengths_to_offsets(np.bincount(seed_idx, minlength=len(batch)))
                ),
                unmatched,
            ),
        )


def _match_lengths(
    a: np.ndarray,
    b: np.ndarray,
    a_starts: np.ndarray,
    b_starts: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of start offsets in `direction`, up to `max_lengths`."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths)
    step = 0
    while len(active):
        active = active[
            a[a_starts[active] + direction * step]
            == b[b_starts[active] + direction * step]
        ]
        step += 1
        lengths[active] = step
        active = active[max_lengths[active] > step]
    return lengths


def _remove_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Remove the word spans [start, end) from `text`. Spans must be in ascending order.

    This is evaluated when the caller reads the result, outside the Arrow batch size limit set by `materialize`.
    A Python UDF would hold several copies of thousands of texts off-heap; a native expression holds one text.
    """
    # Latin-1 maps every byte to a character, so invalid UTF-8 bytes are preserved.
    raw = F.decode(text.cast("binary"), "ISO-8859-1")

    def drop_spans(words: Column) -> Column:
        gaps = F.array_prepend(ends, 0), F.array_append(starts, F.size(words))
        return F.array_join(
            F.flatten(
                F.zip_with(
                    *gaps, lambda start, end: F.slice(words, start + 1, end - start)
                )
            ),
            "",
        )

    # Bind the words to a lambda argument so the text is tokenised once rather than once per gap.
    remaining = F.transform(
        F.array(
            F.regexp_extract_all(raw, F.lit(WORD_PATTERN + _WHITESPACE_PATTERN), 0)
        ),
        drop_spans,
    )[0]
    return F.encode(
        F.concat(F.regexp_extract(raw, f"^{_WHITESPACE_PATTERN}", 0), remaining),
        "ISO-8859-1",
    ).cast("string")


def _to_int32_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int32))


def _append_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.column_names, *columns]
    )
