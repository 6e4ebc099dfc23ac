import random
import re

import pytest

from kerbline.llm.queries import documents_without_repeats
from kerbline.llm.repeats import WinnowingConfig, find_repeats, remove_repeats
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    run_reference_sql,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def brute_force_deduplicate(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words_of(text)):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = words_of(text)
        removed_indices = {
            start + offset
            for start, ngram in enumerate_ngrams(words)
            if min_doc_ids[ngram] < doc_id
            for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [
                    word
                    for index, word in enumerate(words)
                    if index not in removed_indices
                ],
            )
        )
    return sorted(results)


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "vocabulary"), [(12, 3, 2), (8, 7, 3), (6, 1, 4)]
)
def test_remove_repeats_matches_brute_force_on_small_vocabulary(
    spark, min_words, anchor_words, vocabulary
):
    rng = random.Random(min_words)
    rows = [
        (rng.randrange(-20, 60), random_text(seed, rng.randrange(150), vocabulary))
        for seed in range(60)
    ]
    rows += [
        (70, "w0 " * 40),
        (71, "w0 " * 90),
        (72, "w0 w1 " * 30),
        (73, "w1 w0 " * 9),
        rows[0],
    ]
    actual = remove_repeats(
        documents(spark, rows), WinnowingConfig(min_words, anchor_words)
    ).collect()
    expected = brute_force_deduplicate(rows, min_words)
    assert (
        sorted(
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in actual
        )
        == expected
    )
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)


def test_find_repeats_returns_maximal_spans_with_their_source(spark):
    passage = random_text("passage", 120).split()
    middle = random_text("middle", 40)
    padded_middle = f"{random_text('left', 6)} {middle} {random_text('right', 6)}"
    rows = [
        (1, f"{random_text(1, 10)} {' '.join(passage)} {middle}"),
        (2, f"{random_text(2, 7)} {' '.join(passage[5:])} {random_text(-2, 9)}"),
        (
            3,
            f"{' '.join(passage[:49])} {random_text(3, 11)} {' '.join(passage[60:110])}",
        ),
        (4, f"{padded_middle} {padded_middle}"),
        (5, f"{random_text(5, 3)} {padded_middle}"),
    ]
    assert collect_sorted_rows(find_repeats(documents(spark, rows))) == [
        (2, 7, 122, 1, 15),
        (3, 60, 110, 1, 70),
        (5, 3, 55, 4, 0),
    ]


def test_preserves_remaining_text_and_input_columns(spark):
    passage = random_text("passage", 50)
    long_text = random_text("long", 250_000)
    rows = [
        (1, f"{long_text} {passage}"),
        (2, f" É\n\n{passage.replace(' ', '\t ')}\n😀  b "),
        (3, passage.upper()),
    ]
    rows += [(4, None), (5, ""), (None, passage), (6, f"x {long_text}")]
    deduplicated_df = remove_repeats(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (*rows[0], 0),
        (2, " É\n\n😀  b ", 50),
        (*rows[2], 0),
        (4, None, 0),
        (5, "", 0),
        (6, "x ", 250_000),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_removed") == [
        *expected,
        (None, passage, 0),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_result_plan_has_no_python_udfs(spark, capsys):
    passage = random_text("passage", 50)
    deduplicated_df = remove_repeats(
        documents(spark, [(1, passage), (2, f"a {passage} b"), (3, None)])
    )
    deduplicated_df.explain()
    assert not re.search("EvalPython|InArrow|InPandas", capsys.readouterr().out)
    assert collect_sorted_rows(deduplicated_df) == [
        (1, passage, 50, 0),
        (2, "a b", 52, 50),
        (3, None, 0, 0),
    ]
    assert deduplicated_df.dtypes[1:] == [
        ("text", "string"),
        ("n_words", "bigint"),
        ("n_removed", "bigint"),
    ]


def test_preserves_bytes_between_removed_spans(spark):
    # Synthetic input: invalid UTF-8, plus non-ASCII spaces and line breaks, which are not word delimiters.
    special_bytes = b"\xff\xc3 \x00\xe2\x82\x0b" + "a\u00a0b\u0085c\u2028d\r\n".encode()
    passage = random_text("passage", 50).encode() + b"\t "
    rows = [
        (1, passage + special_bytes),
        (
            2,
            b"\n "
            + passage
            + b"x "
            + special_bytes
            + passage
            + b"y "
            + special_bytes
            + passage,
        ),
        (3, passage),
    ]
    docs_df = documents(spark, rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    deduplicated_df = remove_repeats(docs_df).selectExpr(
        "doc_id", "binary(text)", "n_words", "n_removed"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*rows[0], 53, 0),
        (2, b"\n x " + special_bytes + b"y " + special_bytes, 158, 150),
        (3, b"", 50, 50),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_deduplicated_corpus_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql("documents_without_repeats", medium_data)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(documents_without_repeats(spark, medium_data).toArrow(), expected)
