import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.llm.queries import shuffled_shards
from kerbline.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    positions = Permutation(size, seed=7).positions(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert Permutation(size, seed=7).row_numbers(positions).tolist() == list(
        range(size)
    )


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**15)
    row_numbers = np.array([0, 1, 10**15 - 1])
    assert (
        permutation.row_numbers(permutation.positions(row_numbers)).tolist()
        == row_numbers.tolist()
    )
    with pytest.raises(ValueError, match="can be permuted"):
        permutation.positions(np.array([-1]))


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds():
    row_numbers = np.arange(20_000)
    positions_a, positions_b = (
        Permutation(len(row_numbers), seed).positions(row_numbers) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [
            row_numbers,
            positions_a,
            np.roll(positions_a, 1),
            positions_b,
            positions_a % 16,
            np.roll(positions_a % 16, 1),
        ]
    )
    assert np.abs(correlations - np.eye(6)).max() < 0.03


def test_shard_and_slot_match_permuted_row_number(spark, medium_data):
    docs = sorted(
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(medium_data, "documents")
    )
    expected = [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            position % 16,
            position // 16,
            None,
        )
        for (doc_id, text), position in zip(
            docs, Permutation(len(docs)).positions(np.arange(len(docs))).tolist()
        )
    ]
    assert sorted(map(tuple, shuffled_shards(spark, medium_data).collect())) == expected


def test_edge_case_and_duplicate_rows_get_unique_positions_regardless_of_partitioning(
    spark,
):
    rows = [
        (1, None),
        (1, ""),
        (None, "a"),
        (None, None),
        (-4, random_text(1, 200_000)),
        *[(7, "copy")] * 20,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'own' AS shard", "map(1, 2) AS extras"
    )
    sharded_df = assign_shards(docs_df, shards=4)
    assert sorted(collect_sorted_rows(sharded_df, "slot * 4 + shard")) == list(
        zip(range(25))
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sorted(rows, key=repr)
    assert collect_sorted_rows(
        assign_shards(docs_df.coalesce(1), shards=4)
    ) == collect_sorted_rows(sharded_df)
    assert_conflicting_columns_preserved(sharded_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(1001).selectExpr("id AS doc_id"), str(tmp_path / "shards"), shards=2
    )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(501))


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []
