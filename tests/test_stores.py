from kerbline.operators.reshape import create_small_table
from kerbline.stores.ingest import KeyedStore, Stores
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_before_writing
from tests.support.samples import event, make_dataframe, line_rows


def collect_store_rows(stores):
    return [
        collect_sorted_rows(store.read().drop("merge_action"))
        for store in (stores.events, stores.sessions, stores.anomalies)
    ]


def test_ingest_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    anomalous_event = event(
        11,
        anomaly_flag=True,
        active_anomalies=[{"type": "HOT"}, {"type": "HOT", "severity": "LOW"}],
    )
    invalid_events = [event(number, throttle=-1) for number in range(20, 27)]
    lines_df = make_dataframe(
        spark,
        "landing_lines",
        line_rows(
            [event(2), event(1), event(2), anomalous_event, "restart", *invalid_events]
        ),
    )
    stores = Stores(spark, str(tmp_path))
    stores.events.adopt(
        make_dataframe(
            spark, "store_events", [{"doc_id": 50}, {"doc_id": 70, "event_id": "e0001"}]
        )
    )

    with stopped_before_writing("sessions/rows"):
        stores.ingest(lines_df)
    stores.ingest(lines_df)
    rows_after_retry = collect_store_rows(stores)
    report = stores.ingest(lines_df).first()

    assert collect_store_rows(stores) == rows_after_retry
    assert tuple(report) == (1, 11, 4, 7, 0, 4, 1, 2)
    assert collect_sorted_rows(stores.events.read(), "doc_id", "event_id") == [
        (50, None),
        (70, "e0001"),
        (71, "e0002"),
        (74, "e0011"),
    ]
    assert collect_sorted_rows(
        stores.sessions.read(), "session_id", "laps_completed", "scenario"
    ) == [("S1", 2, "RACE_DRY")]
    assert collect_sorted_rows(
        stores.anomalies.read(), "event_id", "anomaly_type", "severity"
    ) == [("e0011", "HOT", "LOW")]
    rejected_sample_df = spark.read.parquet(str(tmp_path / "first_rejected"))
    assert collect_sorted_rows(rejected_sample_df, "event_id", "errors.rule") == [
        (f"e{number:04d}", ["minimum"]) for number in range(20, 25)
    ]


def test_small_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = KeyedStore(
        spark, str(tmp_path), "key bigint, value string", ["key"], part_rows=50
    )
    store.adopt(spark.range(1000).selectExpr("id AS key", "'old' AS value"))
    for keys in ((7, 5000), (8,)):
        store.merge(
            create_small_table(
                spark, [(key, "new") for key in keys], "key bigint, value string"
            )
        )

    assert spark.read.parquet(str(tmp_path / "rows" / "batch_id=1")).count() < 100
    assert store.read().count() == 1001
    changed_rows = collect_sorted_rows(
        store.read().filter("value = 'new' OR merge_action != 'kept'")
    )
    assert changed_rows == [
        (5000, "new", "kept"),
        (7, "new", "kept"),
        (8, "new", "updated"),
    ]
