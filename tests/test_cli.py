"""End-to-end tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from holdshelf.cli import main
from holdshelf.streaming.arrivals import alerts_table
from tests.support.compare import assert_matches_definition, values
from tests.support.library import NOW, display_key_of

AS_OF_ARGS = ["--as-of", NOW.isoformat()]


def test_writes_report_and_removes_only_its_own_checkpoints(spark, awkward, tmp_path):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    other_run_dir = checkpoint_root / "holdshelf-of-another-run"
    other_run_dir.mkdir()
    output = str(tmp_path / "queues")
    main(["hold_queue_positions", "--source", awkward, "--output", output, *AS_OF_ARGS])
    assert_matches_definition(
        spark.read.parquet(output), awkward, "hold_queue_positions"
    )
    assert list(checkpoint_root.glob("holdshelf-*")) == [other_run_dir]


def test_prints_report_using_policy_file(spark, library, written, tmp_path, capsys):
    title = library.title(copies=1, holds=2)
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("default_threshold = 1")
    main(["bib_ratio_report", "--source", written(), "--policy", str(policy_path)])
    assert display_key_of(title) in capsys.readouterr().out


def test_as_of_defaults_to_current_time(spark, library, written, capsys):
    title = library.title(holds=1)
    main(["unfilled_holds", "--source", written()])
    assert display_key_of(title) in capsys.readouterr().out


def test_looks_up_titles_by_key(spark, library, written, tmp_path):
    key = display_key_of(library.title(holds=2))
    output = str(tmp_path / "counts")
    main(
        [
            "lookup_bib_counts",
            "--source",
            written(),
            "--output",
            output,
            "--keys",
            key,
            "junk",
        ]
    )
    counts = values(
        spark.read.parquet(output), "typed_key", "found", "count_active_holds"
    )
    assert sorted(counts) == [(key, True, 2), ("junk", False, None)]


def test_stream_processes_available_inbox_files(spark, awkward, tmp_path):
    inbox = tmp_path / "hold_request"
    target = str(tmp_path / "alerts")
    inbox.mkdir()
    shutil.copy(f"{awkward}/hold_request.parquet", inbox)
    path_args = ["--source", awkward, "--inbox", str(tmp_path), "--target", target]
    main(["track_ratio_alerts", *path_args, *AS_OF_ARGS])
    assert_matches_definition(
        alerts_table(spark, target).read(), awkward, "ratio_alerts"
    )


def test_unreadable_source_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Table hold_request cannot be read"):
        main(["duplicate_patron_holds", "--source", str(tmp_path)])


def test_invalid_policy_file_exits_with_usage_error(tmp_path, capsys):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("treshold = 1")
    with pytest.raises(SystemExit):
        main(
            [
                "bib_ratio_report",
                "--source",
                str(tmp_path),
                "--policy",
                str(policy_path),
            ]
        )
    assert "treshold" in capsys.readouterr().err
