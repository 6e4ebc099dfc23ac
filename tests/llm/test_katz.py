import math
import random
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from kerbline.llm.katz import KatzModel, fit_katz, good_turing_discounts
from kerbline.llm.queries import language_model_scores
from tests.llm.support import (
    run_reference_sql,
    documents,
    lowercase_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

END, UNSEEN = " ", "never-seen"


def skewed_texts(seed, num_texts):
    """Generate texts with Zipf-distributed words and one bigram whose first word has no other continuation."""
    rng = random.Random(seed)
    words = [*(f"W{rank}" for rank in range(400)), "pit lane"]
    weights = [*(1 / (rank + 1) ** 1.2 for rank in range(400)), 0.05]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(40)))
        for _ in range(num_texts)
    ]


def reference_katz_model(texts, order):
    """Build a reference model of P(word | history), computing backoff weights by summing over the full vocabulary."""
    counts = Counter()
    for tokens in ([END, *lowercase_words(text), END] for text in texts):
        for end in range(1, len(tokens)):
            counts.update(
                tuple(tokens[start : end + 1])
                for start in range(max(end - order + 1, 0), end + 1)
            )
    counts_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    discounts = {
        n: good_turing_discounts([counts_of_counts[n, count] for count in range(1, 7)])
        for n in range(1, order + 1)
    }
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1] + [UNSEEN]

    @cache
    def get_distribution(history):
        factors = dict(enumerate(discounts[len(history) + 1], 1))
        seen_counts = {
            word: counts[*history, word]
            for word in vocabulary
            if counts[*history, word]
        }
        total = sum(seen_counts.values()) + all(
            factors.get(count, 1) == 1 for count in seen_counts.values()
        )
        discounted_probs = {
            word: count * factors.get(count, 1) / total
            for word, count in seen_counts.items()
        }
        backoff_probs = get_distribution(history[1:]) if history else {UNSEEN: 1}
        backoff_weight = (1 - sum(discounted_probs.values())) / sum(
            prob for word, prob in backoff_probs.items() if word not in discounted_probs
        )
        return {
            word: prob * backoff_weight for word, prob in backoff_probs.items()
        } | discounted_probs

    def score(text):
        tokens = [
            END,
            *(word if counts[word,] else UNSEEN for word in lowercase_words(text)),
            END,
        ]
        histories = (
            tuple(tokens[max(index - order + 1, 0) : index])
            for index in range(1, len(tokens))
        )
        return sum(
            math.log10(get_distribution(history)[word])
            for history, word in zip(histories, tokens[1:])
        )

    return score, vocabulary


def test_good_turing_discounts_match_hand_computed_values():
    # The Katz cutoff term is 3 * 10 / 100 = 0.3, giving (2 * 30 / 100 - 0.3) / 0.7 and (3 * 10 / 60 - 0.3) / 0.7.
    factors = good_turing_discounts([100, 30, 10])
    assert factors == pytest.approx([3 / 7, 2 / 7])
    assert (1 - factors[0]) * 100 + (1 - factors[1]) * 2 * 30 == pytest.approx(100)
    assert good_turing_discounts([100, 30, 10, 90]) == factors
    assert good_turing_discounts([100, 30, 40]) == [0.6]
    assert good_turing_discounts([0, 5, 0]) == good_turing_discounts([7, 0, 0]) == []


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force_reference_model(spark, tmp_path, order):
    train_texts = [*skewed_texts(1, 150), None, "", "pit lane"]
    texts = [
        *train_texts[:20],
        *skewed_texts(2, 30),
        None,
        " ",
        "pit stop",
        "É é w0\tW1\nw0",
        "w0 w1 " * 600_000,
    ]
    rows = [*enumerate(texts), (None, "w0"), (0, texts[0])]
    fit_katz(
        documents(spark, enumerate(train_texts)), str(tmp_path), order, unseen_words=1
    )
    scored_df = KatzModel.load(spark, str(tmp_path)).score(
        with_conflicting_columns(documents(spark, rows))
    )

    reference_score, _ = reference_katz_model(train_texts, order)
    expected = [
        (
            doc_id,
            len(lowercase_words(text)) + 1,
            pytest.approx(reference_score(text), rel=1e-9),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(scored_df, "doc_id", "n_tokens", "score") == sorted(
        expected, key=repr
    )


def test_stored_tables_contain_all_ngram_counts(spark, tmp_path):
    model = fit_katz(
        documents(spark, [(1, "a b a b"), (2, "A c")]), str(tmp_path), order=2
    )
    assert collect_sorted_rows(model.table("counts", 1).entries(), "count") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert (
        collect_sorted_rows(model.table("counts", 2).entries(), "size(words)", "count")
        == [(2, 1)] * 4 + [(2, 2)] * 2
    )


def test_fit_and_score_handle_empty_input(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path), unseen_words=1000)
    assert collect_sorted_rows(
        model.score(documents(spark, [(1, random_text(1, 4))]))
    ) == [(1, 5, 0, 0.0, pytest.approx(-15))]
    assert model.score(documents(spark, [])).collect() == []


def test_corpus_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, medium_data
):
    scores = language_model_scores(spark, medium_data).toArrow()
    doc_ids = [row["doc_id"] for row in read_table_rows(medium_data, "documents")]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
            ],
        }
    )
    assert_same_rows(
        scores.drop_columns("score"),
        run_reference_sql("word_frequency_scores", medium_data, folds=folds),
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.3
