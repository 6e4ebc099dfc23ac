from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbline.llm.storage import read_corpus_table, materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

CLEAN = range(200)
TOXIC = range(200, 230)
COPIES = range(230, 240)
LEAKS = range(240, 245)
BLANK = range(245, 247)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus with every defect the pipeline removes. The toxic words and benchmark items are synthetic."""
    benchmark_items = [random_text(("item", item_id), 25) for item_id in range(5)]
    texts = [random_text(doc_id, 100) for doc_id in CLEAN]
    texts += [f"{random_text(doc_id, 100)} snarfle muckwit snarfle" for doc_id in TOXIC]
    texts += [
        replace_random_words(texts[doc_id % 3], doc_id, doc_id % 2) for doc_id in COPIES
    ]
    texts += [
        f"{random_text(doc_id, 50)}\n{item}\n{random_text(-doc_id, 50)}"
        for doc_id, item in zip(LEAKS, benchmark_items)
    ]
    texts += [None, ""]
    ids = list(range(len(texts)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": [("a", "a", "b", None)[doc_id % 4] for doc_id in ids],
        },
        "labels": {
            "doc_id": ids[::2],
            "toxic": [int(doc_id in TOXIC) for doc_id in ids[::2]],
        },
        "benchmark": {"item_id": list(range(5)), "text": benchmark_items},
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, planted):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, planted, "documents")
    ).selectExpr("*", "'own' AS size")
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, planted))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )

    assert ids_by_stage["toxicity"] == Counter([*CLEAN, *COPIES, *LEAKS, *BLANK])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN, *LEAKS, BLANK[0]])
    assert ids_by_stage["decontamination"] == Counter([*CLEAN, BLANK[0]])
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and set(
        ids_by_stage["mixing"]
    ) < set(CLEAN)
    assert collect_sorted_rows(docs_df.groupBy("source").count()) == [
        ("a", 33),
        ("b", 67),
        (None, 100),
    ]
    assert sorted(collect_sorted_rows(docs_df, "slot * 16 + shard")) == list(
        zip(range(200))
    )
    assert_conflicting_columns_preserved(docs_df)


def test_pipeline_handles_empty_corpus(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{planted}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    shards_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        shards_df.columns == ["doc_id", "text", "source", "shard", "slot"]
        and shards_df.isEmpty()
    )
