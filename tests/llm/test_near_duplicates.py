import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from kerbline.llm.bag_minhash import ShingleBags
from kerbline.llm.components import connected_components
from kerbline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kerbline.llm.queries import near_duplicate_documents
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    lowercase_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def shingle_counts(text, width=5):
    words = lowercase_words(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def smallest_connected(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    """Cluster documents by comparing every pair that shares at least one shingle."""
    bags = {doc_id: shingle_counts(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return smallest_connected(
        bags, [pair for pair in pairs if weighted_jaccard(*map(bags.get, pair)) >= 0.8]
    )


@pytest.mark.parametrize(
    "weights",
    [
        ({"a": 1, "b": 1, "c": 1}, {"b": 1, "c": 1, "d": 1}),
        ({"a": 3}, {"a": 4}),
        ({"a": 1, "b": 700}, {"a": 90, "b": 600}),
        ({"a": 5, "b": 2, "c": 33}, {"a": 6, "b": 17, "d": 1}),
        (dict.fromkeys(range(3000), 2), dict.fromkeys(range(1000, 3500), 3)),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(weights):
    texts = [" ".join(map(str, Counter(counts).elements())) for counts in weights]
    expected = weighted_jaccard(*map(Counter, weights))
    num_hashes = 20_000
    left, right = ShingleBags.of(pa.array(texts), 1).signatures(num_hashes, seed=3)
    assert (left == right).mean() == pytest.approx(
        expected, abs=4 * (expected * (1 - expected) / num_hashes) ** 0.5
    )
    assert (
        ShingleBags.of(pa.array(texts), 1)
        .similarities(ShingleBags.of(pa.array(texts[::-1]), 1))
        .tolist()
        == [expected] * 2
    )


def test_signature_is_independent_of_other_texts_in_batch():
    text = random_text(1, 40) + " again and again" * 9
    single = ShingleBags.of(pa.array([text]), 5).signatures(160, 0)
    batched = ShingleBags.of(
        pa.array([random_text(2, 90_000), None, text]), 5
    ).signatures(160, 0)
    assert single[0].tolist() == batched[2].tolist()


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 150)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[60:110]),
    ]
    edges += [tuple(rng.sample(nodes[110:], 2)) for _ in range(25)]
    components_df = connected_components(
        documents(spark, edges * 2, "a long, b long"), links_per_task=25
    )
    expected = smallest_connected(nodes, edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_clusters_match_brute_force_with_tiled_buckets(spark):
    base = random_text("base", 200)
    passage = random_text("passage", 60)
    long_text = random_text("long", 200_000)
    texts = [replace_random_words(base, seed, 1 + seed % 6) for seed in range(80)]
    texts += [f"{passage} {random_text(seed, 3 + seed % 12)}" for seed in range(60)]
    chain = [random_text("chain", 150)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 2))
    # The repeated texts share the same shingles, but with very different frequencies.
    texts += [*chain, "a b c d e " * 10, "a b c d e " * 11, "a b c d e " * 40]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two others",
        long_text,
        replace_random_words(long_text, 0, 100),
        *[base] * 30,
    ]
    random.Random(2).shuffle(texts)
    rows = list(enumerate(texts, -20))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_texts=8)
    )
    assert sorted(map(tuple, clusters_df.collect())) == sorted(
        brute_force_clusters(rows).items()
    )


def test_corpus_clusters_match_brute_force(spark, medium_data):
    expected = brute_force_clusters(
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    )
    assert len(set(expected.values())) < len(expected)
    assert dict(near_duplicate_documents(spark, medium_data).collect()) == expected


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (7, None),
        (9, ""),
        (None, text),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (7,), (None,), (None,)]
        and deduplicated_df.columns == docs_df.columns
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
