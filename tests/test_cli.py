"""Tests for the command-line interface."""

import pytest

from rigline.cli import main


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "machine_batch" in help_text and "stream_run_progress" in help_text


def test_passes_options_to_job_and_saves_result(spark, fleet_dir, tmp_path):
    output_path = str(tmp_path / "wide")
    main(["pivot_one_machine", fleet_dir, "--machine", "007", "--save-as", output_path])
    time_column, *sensors = spark.read.parquet(output_path).columns
    assert time_column == "ts" and "Sensor_7" in sensors and sensors == sorted(sensors)


def test_stream_options(spark, fleet_dir, tmp_path, capsys):
    options = ["--output-root", str(tmp_path), "--period", "day", "--buckets", "1"]
    main(["stream_recording_sessions", fleet_dir, *options])
    assert "peak_kw" in capsys.readouterr().out
    assert (tmp_path / "stream_recording_sessions/sessions/part=202503300000").is_dir()
