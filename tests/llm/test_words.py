import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import arrays
from kerbline.llm.gram_tables import pack_columns, unpack_columns
from kerbline.llm.storage import materialize
from kerbline.llm.words import LOWERED, Words, shingles
from tests.llm.support import lowercase_words, words_of

TEXTS = st.lists(
    st.none()
    | st.text("aAbÉ😀\0\xa0 \t\n\v\f\r", max_size=30)
    | st.text("ab", min_size=7, max_size=40)
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["left out", *texts], pa.string())[1:], LOWERED)
    words = [word for text in texts for word in lowercase_words(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes(), strict=True)))
        == len(set(words))
        == len(set(tokenized.hashes()))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    hashes, counts = shingles(Words.of(pa.array(texts, pa.string())), width)
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        ]
        for words in map(words_of, texts)
    ]
    all_shingles = sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_shingles, hashes, strict=True)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**64 - 1),
            st.integers(2**24 - 3, 2**24 + 1),
            st.floats(allow_nan=False),
        )
    )
)
def test_packed_columns_round_trip(rows):
    columns = [
        np.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(("u8", "i8", "f8"))
    ]
    for restored, column in zip(
        unpack_columns(pack_columns(columns)), columns, strict=True
    ):
        np.testing.assert_array_equal(restored, column, strict=True)


def test_split_batches_limits_chunk_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(arrays, "PIECE_BYTES", 10)
    batch = pa.record_batch({"text": ["aaaa", None, "bbbbbb", "c", "d" * 25, ""]})
    chunks = [
        chunk["text"].to_pylist() for chunk in arrays.split_batches([batch], "text")
    ]
    assert chunks == [["aaaa", None, "bbbbbb"], ["c"], ["d" * 25], [""]]


def test_binomial_lower_bound_matches_known_values():
    # For X ~ Binomial(3, 0.5), P(X = 0) = 1/8 and P(X <= 1) = 1/2.
    assert [
        arrays.binomial_lower_bound(3, 0.5, alpha) for alpha in (0.1, 0.125, 0.5)
    ] == [0, 1, 2]
    assert arrays.binomial_lower_bound(3, 1.0, 1e-9) == 3


def test_materialize_preserves_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "9m")
    original_conf = session.conf.getAll
    assert materialize(session.range(3)).count() == 3
    assert session.conf.getAll == original_conf
