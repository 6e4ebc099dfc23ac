from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    expand_copies,
    source_targets,
)
from kerbline.llm.queries import source_mix, standard_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = documents(
        spark, zip(["b", None, "😀", "B", "￿", "", "b"]), "source string"
    )
    assert dict(assign_cyclic_weights(sources_df, (1, 2, 3)).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "￿": 1,
        "😀": 2,
        None: 3,
    }


def test_redistributes_excess_from_capped_sources(spark):
    rows = [
        ("a", 10, 3.0),
        ("b", 100, 2.0),
        ("c", 390, 1.0),
        ("d", 500, 1.0),
        ("e", 0, 1.0),
    ]
    sources_df = documents(
        spark, rows, "source string, source_size long, weight double"
    )
    # b's initial allocation is 250. It exceeds its cap of 300 only after the excess from a and e is redistributed.
    assert dict(
        collect_sorted_rows(source_targets(sources_df), "source", "target")
    ) == {"a": 30, "b": 300, "c": 335, "d": 335, "e": 0}
    assert (
        collect_sorted_rows(
            source_targets(sources_df, share=5), "target - 3 * source_size"
        )
        == [(0,)] * 5
    )


def test_each_source_is_within_half_a_document_of_target(spark, medium_data):
    mixed_rows = source_mix(spark, medium_data).collect()
    rows_by_source = defaultdict(list)
    doc_sizes = {
        row["doc_id"]: len(words_of(row["text"]))
        for row in read_table_rows(medium_data, "documents")
    }
    assert sorted((row.doc_id, row.size) for row in mixed_rows) == sorted(
        doc_sizes.items()
    )
    for row in mixed_rows:
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        sum(doc_sizes.values())
    )
    for (_, source_size, target), rows in rows_by_source.items():
        assert sum(row.size for row in rows) == source_size
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert {row.copies for row in rows} <= {
            target // source_size,
            min(target // source_size + 1, 3),
        }


def test_sampling_is_weighted_by_preference_and_deterministic(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'hot' AS source"
    )
    weights_df = documents(spark, [("hot", 1.0)], WEIGHTS_SCHEMA)
    preference = F.lit([1, 3, 8])[F.expr("int(doc_id % 3)")]
    mixed_df = mix_sources(docs_df, weights_df, share=1.4, preference=preference)
    assert collect_sorted_rows(mixed_df, "sum(copies)") == [(16_800,)]
    mean_copies = collect_sorted_rows(
        mixed_df.groupBy(F.expr("doc_id % 3")).avg("copies")
    )
    assert [mean for _, mean in mean_copies] == pytest.approx([1.1, 1.3, 1.8], abs=0.02)
    assert collect_sorted_rows(
        mix_sources(
            docs_df.repartition(5), weights_df, share=1.4, preference=preference
        )
    ) == collect_sorted_rows(mixed_df)


def test_edge_case_rows_get_expected_copy_counts_and_preserve_columns(spark):
    rows = [
        (1, None, None),
        (2, " ", None),
        (None, "a b", None),
        (3, "c", None),
        (3, "c", None),
    ]
    rows += [(4, random_text(4, 200_000), "unweighted"), (5, "", "empty")]
    weights_df = documents(
        spark, [(None, 1.0), ("empty", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows, DOCS_SCHEMA)).selectExpr(
            "*", "'own' AS size"
        ),
        weights_df,
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "size", "target", "copies") == [
        (1, 0, 12, 0),
        (2, 0, 12, 0),
        (3, 1, 12, 3),
        (3, 1, 12, 3),
        (4, 200_000, 0, 0),
        (5, 0, 0, 0),
        (None, 2, 12, 3),
    ]
    assert (
        collect_sorted_rows(expand_copies(mixed_df), "doc_id")
        == [(3,)] * 6 + [(None,)] * 3
    )
    assert_conflicting_columns_preserved(expand_copies(mixed_df))


def test_empty_input_returns_empty_mix(spark):
    assert standard_mix(documents(spark, [], DOCS_SCHEMA)).collect() == []
