import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.operators.merge import upsert
from kerbline.operators.percentiles import exact_percentiles
from kerbline.operators.ranking import top_n_per_group
from kerbline.operators.reshape import create_small_table
from kerbline.operators.sequences import (
    CHUNK_ROWS_SETTING,
    BoundedWindow,
    RunningAggregates,
    Sequences,
    with_row_numbers,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

STEPS = (
    BoundedWindow(
        lambda window: {
            "back": F.lag("value", 5).over(window),
            "ahead": F.lead("value", 4).over(window),
            "around": F.sum("value").over(window.rowsBetween(-5, 4)),
        },
        before=5,
        after=4,
    ),
    RunningAggregates(
        {agg_name: (agg_name, "value") for agg_name in ("sum", "max", "first", "last")}
    ),
    RunningAggregates({"earlier_peak": ("max", "sum")}, inclusive=False),
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed DataFrame: one hot key holds half the rows, some keys are null, and a third of values are null."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 2 + ["é", "z"]
    rows = [
        (
            rng.choice([*keys, f"rare{row_id}"]),
            rng.randrange(9),
            row_id,
            rng.choice([None, -row_id, row_id]),
        )
        for row_id in range(400)
    ]
    return create_small_table(spark, rows, "key string, time int, id int, value int")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("piece_rows", [2, 40])
def test_chunked_groups_match_unchunked_results(
    spark, skewed, tiny_pieces, keys, piece_rows
):
    spark.conf.set(CHUNK_ROWS_SETTING, piece_rows)
    chunked = Sequences.of(skewed, keys, ["time", "id"])
    assert chunked.piece is not None
    # Filtering after the chunk boundaries are chosen leaves some chunks undersized and others empty.
    filtered_df = skewed.filter("time != 4 AND id % 7 != 0")
    unchunked = Sequences(keys, ["time", "id"])
    assert_same_rows(
        chunked.compute(filtered_df, *STEPS).toArrow(),
        unchunked.compute(filtered_df, *STEPS).toArrow(),
    )


def test_only_large_groups_are_chunked_and_chunks_are_balanced(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 300) AS key", "0 AS time", "id"
    )
    counts_df = df.groupBy(
        "key", Sequences.of(df, ["key"], ["time", "id"]).piece.alias("piece")
    ).count()
    chunk_sizes = counts_df.filter("piece IS NOT NULL").collect()
    assert {row.key for row in chunk_sizes} == {-1}
    assert max(row["count"] for row in chunk_sizes) < 900_000 / 8


def test_row_numbers_follow_code_point_order(spark, tiny_pieces):
    names = [f"{char}{i}" for char in "aZé\U0001f3c1Ａ" for i in range(6)]
    numbered_df = with_row_numbers(
        create_small_table(spark, [(name,) for name in names], "name string"), ["name"]
    )
    assert [row.name for row in numbered_df.orderBy("row_no").collect()] == sorted(
        names
    )


def test_percentiles_are_exact_with_ties_and_single_values(spark, tiny_pieces):
    rng = random.Random(2)
    groups = {
        "tied": [rng.choice([0.0, rng.random()]) for _ in range(101)],
        "one": [3.0],
        "two": [-1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("unasked", 1.0)]
    quantiles = {"low": 0, "p33": 0.33, "median": 0.5, "p99": 0.99, "high": 1}
    actual_df = exact_percentiles(
        create_small_table(spark, rows, "name string, value double"),
        "name",
        list(groups),
        quantiles,
    )
    expected = {
        name: pytest.approx(list(np.quantile(values, list(quantiles.values()))))
        for name, values in groups.items()
    }
    assert {name: values for name, *values in actual_df.collect()} == expected


@pytest.mark.parametrize("keep", [2, 150])
def test_top_n_per_group(spark, keep):
    df = spark.range(0, 1000, numPartitions=5).selectExpr("id", "id = 999 AS alone")
    top_df = top_n_per_group(df, ["alone"], [F.desc("id")], keep, rank="rank")
    assert dict(collect_sorted_rows(top_df, "id", "rank")) == {
        999: 1,
        **{999 - rank: rank for rank in range(1, keep + 1)},
    }


def test_top_n_per_group_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="positive"):
        top_n_per_group(spark.range(1), [], ["id"], keep=0)


def test_upsert_replaces_whole_rows(spark):
    target_df = create_small_table(
        spark, [(1, "old"), (2, "old")], "key int, text string"
    )
    source_df = create_small_table(
        spark, [(2, None), (3, "new")], "key int, text string"
    )
    assert collect_sorted_rows(upsert(target_df, source_df, ["key"])) == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, "new", "inserted"),
    ]
