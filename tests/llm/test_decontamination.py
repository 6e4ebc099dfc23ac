import re
import string

import pytest

from kerbline.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from kerbline.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    run_reference_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_containment(docs, items):
    doc_sets, item_sets = (
        [(key, shingle_set(text)) for key, text in rows] for rows in (docs, items)
    )
    scores = {
        (doc_id, item_id, len(doc_set & item_set) / len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
        if item_set
    }
    return sorted((row for row in scores if row[2] >= 0.8), key=repr)


@pytest.mark.parametrize(
    "block_bytes", [6000, 1 << 23], ids=["several blocks", "one block"]
)
def test_find_contamination_matches_brute_force_across_item_sizes(spark, block_bytes):
    items = [
        (size, random_text(f"item {size}", size))
        for size in (5, 6, 9, 14, 20, 21, 36, 37, 59, 104, 1000)
    ]
    texts = [None, "", "yes or no", "the answer: yes or no", "ÄÖÜ, ΑΒΓ; and SO on!"]
    for size, text in items:
        words, min_words = text.split(), -(-4 * (size - 4) // 5) + 4
        scattered_shingles = " ".join(
            f"{' '.join(words[start : start + 5])} {random_text(start, 70)}"
            for start in range(min_words - 4)
        )
        for excerpt in (
            text.upper().replace(" ", ", "),
            " ".join(words[:min_words]),
            " ".join(words[: min_words - 1]),
        ):
            texts.append(
                f"{random_text(len(texts), 3 * len(texts))} {excerpt} {random_text(size, 50)}"
            )
        texts.append(scattered_shingles)
    texts.append(f"{random_text('long', 300_000)} {items[0][1]}\n{items[3][1]}")
    items += [
        (1, None),
        (2, " ?! "),
        (3, "Yes, or no?"),
        (None, "äöü αβγ and so on"),
        items[0],
    ]
    docs = [*enumerate(texts), (None, items[4][1]), (5, texts[5])]

    config = ContainmentConfig(block_bytes=block_bytes)
    matches_df = find_contamination(
        documents(spark, docs),
        with_conflicting_columns(documents(spark, items, ITEMS_SCHEMA)),
        config,
    )
    assert collect_sorted_rows(matches_df) == brute_force_containment(docs, items)
    assert matches_df.count() == 3 * 11 + 5


def test_corpus_contamination_matches_exact_containment(spark, medium_data):
    expected = run_reference_sql("benchmark_contamination", medium_data)
    assert expected.num_rows
    assert_same_rows(benchmark_contamination(spark, medium_data).toArrow(), expected)


def test_drops_only_contaminated_rows(spark):
    benchmark_text = random_text("leak", 20)
    rows = [
        (1, benchmark_text),
        (1, "clean"),
        (2, None),
        (2, None),
        (None, f"see {benchmark_text}"),
        (None, "fine"),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)),
        documents(spark, [(1, benchmark_text)], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "fine"),
    ]
    assert_conflicting_columns_preserved(clean_df)


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, "")], [(1, None)])],
)
def test_empty_inputs_return_no_matches(spark, docs, items):
    assert (
        find_contamination(
            documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_config_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="too few"):
        ContainmentConfig(hashes=16)
