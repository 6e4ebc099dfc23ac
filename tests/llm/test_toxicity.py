import random
import zlib

import numpy as np
import pytest

from kerbline.llm.queries import toxicity_scores
from kerbline.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_from_labels,
    fit_toxicity,
    risk_gradient,
    score_toxicity,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grumbleweed", "snarfle", "blörk", "muckwit")


def make_sample_text(doc_id, num_words=80):
    """Generate random text, appending toxic words when the ID is a multiple of five."""
    toxic_words = random.Random(doc_id).choices(
        TOXIC_WORDS, k=max(3, num_words // 40) if doc_id % 5 == 0 else 0
    )
    return " ".join([random_text(doc_id, num_words, vocabulary=300), *toxic_words])


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(doc_id, make_sample_text(doc_id)) for doc_id in range(1000)]
    return documents(
        spark, [*rows, rows[0], (None, make_sample_text(0)), (1000, None), (1001, "")]
    )


@pytest.fixture(scope="module")
def confirmed(spark):
    """Return the IDs of the labelled positives, which cover only a third of the toxic documents."""
    return documents(
        spark, [*zip(range(0, 1000, 15)), (0,), (None,), (-5,)], "doc_id long"
    )


@pytest.fixture(scope="module")
def model(corpus, confirmed):
    return fit_toxicity(
        with_conflicting_columns(corpus),
        confirmed,
        0.2,
        TrainingConfig(max_unlabelled=600),
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rows = [
        (doc_id, make_sample_text(doc_id, num_words))
        for doc_id, num_words in zip(range(2000, 2100), [5, 60, 700] * 34)
    ]
    rows += [
        (3000, make_sample_text(3000, 300_000)),
        (3001, make_sample_text(3001, 300_000)),
        (3005, "BLÖRK, you MuckWit!"),
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert {row.doc_id: row.predicted for row in scored} == {
        doc_id: int(doc_id % 5 == 0) for doc_id, _ in rows
    }
    assert all(0 <= row.score <= 1 for row in scored)


def test_model_is_independent_of_partitioning_and_can_be_reloaded(
    spark, corpus, confirmed, model, tmp_path
):
    fit_toxicity(
        corpus.coalesce(1), confirmed, 0.2, TrainingConfig(max_unlabelled=600)
    ).save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model


def test_keeps_non_toxic_rows_and_preserves_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, make_sample_text(1)),
        (3, make_sample_text(3)),
        (3, make_sample_text(3)),
        (5, make_sample_text(5)),
    ]
    non_toxic_df = drop_toxic(with_conflicting_columns(documents(spark, rows)), model)
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (None,),
    ]
    assert_conflicting_columns_preserved(non_toxic_df)


def test_risk_gradient_matches_finite_differences_with_non_negative_correction():
    is_positive = np.array([True, True, False, False, False])

    def compute_risks(margins):
        probabilities = 1 / (1 + np.exp(-margins))
        return (
            0.4 * (1 - probabilities[:2]).mean(),
            probabilities[2:].mean() - 0.4 * probabilities[:2].mean(),
        )

    for margins, objective in (
        ([1, 0, 2, -1, 0], sum),
        ([3, 2, -3, -2, -4], lambda risks: -risks[1]),
    ):
        deltas = [
            objective(compute_risks(margins + step))
            - objective(compute_risks(margins - step))
            for step in np.eye(5) / 1e6
        ]
        numerical_gradient = np.array(deltas) / 2e-6
        assert risk_gradient(
            np.array(margins), is_positive, ~is_positive, 0.4
        ) == pytest.approx(numerical_gradient, abs=1e-8)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], []),
        ([(1, "a")], [(1, 0), (2, None)]),
        ([(1, None), (2, "")], [(1, 1), *[(2, 0)] * 9]),
    ],
)
def test_predicts_non_toxic_without_usable_training_data(spark, rows, labels):
    model = fit_from_labels(
        documents(spark, rows), documents(spark, labels, "doc_id long, toxic int")
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "a"), (2, None)]), model), "predicted"
    ) == [(0,), (0,)]


def test_false_positive_rate_and_recall_on_held_out_documents(spark, medium_data):
    scores = {row.doc_id: row for row in toxicity_scores(spark, medium_data).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = [
        row
        for row in read_table_rows(medium_data, "labels")
        if scores[row["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [scores[row["doc_id"]].predicted for row in labels if row["toxic"] == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6
