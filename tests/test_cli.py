import json
from pathlib import Path

import pytest

from kerbline.cli import main
from kerbline.ml.regression import TREE_SETTINGS
from tests.support.samples import append_input_file, event, message_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command with paths relative to tmp_path and parses its JSON report."""

    def run_command(command, source, output, *options):
        main([command, str(tmp_path / source), str(tmp_path / output), *options])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_commands_run_end_to_end(run, tmp_path, monkeypatch):
    monkeypatch.setitem(TREE_SETTINGS, "random_forest", {"numTrees": 2})
    monkeypatch.delitem(TREE_SETTINGS, "gradient_boosting")
    (tmp_path / "upload.jsonl").write_text(
        "\n".join(json.dumps(event(i)) for i in range(40))
    )
    append_input_file(
        tmp_path / "feed", "topic_messages", message_rows([event(i) for i in range(5)])
    )

    assert run("batch", "upload.jsonl", "lake", "--layer", "bronze") == {
        "bad_lines": 0,
        "bronze": 40,
    }
    assert run("batch", "upload.jsonl", "lake", "--layer", "silver")["silver"] == 40
    assert run("audit", "lake", "audits")[0]["schema_compliance_pct"] == 100
    assert sorted(
        split["row_count"] for split in run("features", "lake", "dataset")["splits"]
    ) == [6, 6, 28]
    assert (
        sum(
            split["total_records"] for split in run("anomalies", "dataset", "detection")
        )
        == 40
    )
    assert run("stream", "feed", "detection", "--job", "anomalies") == {"last_batch": 0}
    assert (
        len(run("wear-model", "lake", "wear", "--horizon", "5", "--forest-depth", "2"))
        == 9
    )
    assert run("rebuild", "lake", "copy")["lap_performance"] == 4
    assert run("forecast", "copy", "forecasts", "--model", str(tmp_path / "wear")) == {
        "forecasts": 40
    }


def test_plan_commands_report_counts_by_outcome(run, awkward_data):
    limited_report = run(
        "search", Path(awkward_data), "search", "--keep", "1", "--limit", "100000"
    )
    assert limited_report == {"searched": 6, "over_limit": 1, "unusable": 9}
    rule_options = (
        "--no-dry-rule",
        "--base-lap",
        "75",
        "--compounds",
        "dry",
        "hard",
        "--compounds",
        "mixed",
        "wet",
    )
    assert run("search", Path(awkward_data), "search", *rule_options) == {
        "searched": 7,
        "unusable": 9,
    }
    assert set(run("verdicts", Path(awkward_data), "verdicts")) == {
        "NONE",
        "WARNING",
        "CRITICAL_VIOLATION",
    }
    assert run("rank", "verdicts", "ranking", "--keep", "3")["leaderboard"] >= 3
