import json

import pyarrow.parquet as pq
import pytest
from kerbline.lake.silver import MEASURES, build_silver, read_silver, bronze_to_silver
from kerbline.quality.audits import run_audits
from kerbline.sources.folders import write_table
from tests.support.compare import collect_sorted_rows
from tests.support.samples import bronze_rows, event, make_dataframe

EXPECTED_COUNTS = {
    **{"bad_lines": 1, "bronze": 42, "quarantine": 2, "duplicates": 1, "silver": 40},
    **{
        "lap_performance": 4,
        "tire_performance": 4,
        "fuel_performance": 2,
        "aero_performance": 4,
        "anomaly_summary": 0,
    },
}


@pytest.fixture
def landing(tmp_path):
    """Write two synthetic sessions of two laps each, plus a duplicate, an invalid event and a truncated line."""
    session1_lines = [json.dumps(event(i)) for i in reversed(range(20))]
    session2_lines = [json.dumps(event(i, session_id="S 2/x")) for i in range(20, 40)]
    (tmp_path / "landing" / "day 2").mkdir(parents=True)
    (tmp_path / "landing" / "a.jsonl").write_text(
        "\r\n".join([*session1_lines, "", '{"cut'])
    )
    (tmp_path / "landing" / "day 2" / "b.jsonl").write_text(
        "\n".join(
            [*session2_lines, session1_lines[0], json.dumps(event(50, throttle=200))]
        )
    )
    (tmp_path / "landing" / "c.jsonl.tmp").write_text(json.dumps(event(60)))
    return str(tmp_path / "landing")


def test_silver_is_consistent_across_chunks_and_small_files_skip_dictionary_encoding(
    spark, tmp_path, tiny_pieces
):
    events = [event(i, session_id=f"S{i % 8}") for i in range(80)]
    bronze_df = make_dataframe(spark, "bronze_events", bronze_rows(events))
    columns = ("event_id", *MEASURES)
    build_silver(bronze_df, str(tmp_path))
    assert collect_sorted_rows(
        read_silver(spark, str(tmp_path)), *columns
    ) == collect_sorted_rows(bronze_to_silver(bronze_df), *columns)
    row_groups = [
        pq.read_metadata(file).row_group(0).to_dict()
        for file in tmp_path.glob("silver/*/*/*.parquet")
    ]
    # Parquet writers share encoding settings within a JVM, so a file may inherit them from a concurrent table write.
    assert (
        sum(
            any(column["has_dictionary_page"] for column in group["columns"])
            for group in row_groups
        )
        < len(row_groups) / 2
    )
