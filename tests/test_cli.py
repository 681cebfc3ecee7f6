"""Tests for the command-line interface."""

import pytest

from gridtally import cli
from tests.builders import values


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out


def test_passes_typed_options_to_job(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "top")
    cli.main(
        [
            "top_peak_contributors",
            "--data-dir",
            awkward_dir,
            "--places",
            "2",
            "--save",
            output_path,
        ]
    )
    assert values(
        spark.read.parquet(output_path).select("place").distinct(), "place"
    ) == [(1,), (2,)]


def test_prints_result_when_save_is_omitted(spark, awkward_dir, capsys):
    cli.main(
        [
            "region_profile_series",
            "--data-dir",
            awkward_dir,
            "--regions",
            "Brunmarsh",
            "Ab",
        ]
    )
    assert "|hour|brunmarsh|" in capsys.readouterr().out
