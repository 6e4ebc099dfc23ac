from dataclasses import replace

import numpy as np
import pytest

from kerbline.llm.neighbours import BinaryEncoder, SubstringTables, build_index
from kerbline.llm.queries import embedding_neighbours
from tests.llm.support import documents, read_table_rows, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.samples import INF, NAN

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_approximates_exact_knn(results, vectors, query_ids):
    """Assert that each query returns ten ranked rows with exact distances, and that mean recall@10 is at least 0.9."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: np.linalg.norm(vector - vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [rank for rank, _, _ in neighbours] == list(
            range(1, 11)
        ) and neighbours == sorted(neighbours, key=lambda row: row[1:])
        assert [score for _, score, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, _, vec_id in neighbours], rel=1e-12
        )
        hits += len(
            {vec_id for _, _, vec_id in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert len(results) == 10 * len(query_ids) and hits >= 9 * len(query_ids)


@pytest.mark.parametrize("substring_bits", [8, 16])
def test_probing_returns_exactly_the_codes_within_hamming_radius(substring_bits):
    rng = np.random.default_rng(1)
    query_bits = rng.random(64) < 0.5
    bits = query_bits ^ (rng.random((4000, 64)) < rng.random((4000, 1)))
    codes, (query_code,) = np.packbits(bits).view(np.uint64), np.packbits(
        query_bits
    ).view(np.uint64)
    for radius in range(65):
        expected = np.flatnonzero((bits != query_bits).sum(axis=1) <= radius)
        assert (
            SubstringTables(codes, radius, substring_bits)(query_code).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize("dimension", [8, 64, 100])
def test_learned_rotation_reduces_quantization_error(dimension):
    sample = (
        np.random.default_rng(2).normal(size=(600, dimension))
        * np.linspace(1, 4, dimension)
        + 7
    )
    random_encoder, trained_encoder = (
        BinaryEncoder.fit(sample, iterations=iterations) for iterations in (0, 30)
    )
    mean_margins = [
        np.abs((sample - encoder.centre) @ encoder.projection).mean()
        for encoder in (random_encoder, trained_encoder)
    ]
    assert mean_margins[1] > mean_margins[0]
    assert np.linalg.svd(trained_encoder.projection, compute_uv=False) == pytest.approx(
        1
    )


def test_recall_on_unequal_variance_clusters_is_independent_of_index_partitioning(
    spark,
):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24)) * 4 + 100
    std_devs = rng.uniform(0.1, 3, 12)
    vectors = {
        vec_id: centres[vec_id % 12] + std_devs[vec_id % 12] * rng.normal(size=24)
        for vec_id in range(1500)
    }
    vectors_df = documents(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        VECTORS_SCHEMA,
    )
    index = build_index(vectors_df, sample_rows=500)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    results = index.search(queries_df).collect()

    assert index.radius < 32 and index.recall(queries_df) >= 0.9
    assert_approximates_exact_knn(results, vectors, range(0, 1500, 25))
    assert sorted(
        replace(index, components_per_task=64 * 250).search(queries_df).collect()
    ) == sorted(results)


def test_recall_on_embeddings_table(spark, medium_data):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(medium_data, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert_approximates_exact_knn(
        embedding_neighbours(spark, medium_data).collect(), vectors, query_ids
    )


def test_search_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (2, [-2.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = with_conflicting_columns(
        documents(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    neighbours_df = replace(build_index(vectors_df), radius=30).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 5, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 2.0),
        (0, 4, 2, 5.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(documents(spark, [], VECTORS_SCHEMA))
        .search(documents(spark, [(1, [1.0])], VECTORS_SCHEMA))
        .collect()
        == []
    )
