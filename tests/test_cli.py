"""Tests for running jobs from the command line."""

import pytest

from chartlake import cli, schemas
from chartlake.plans import gate
from tests.tables import (
    group_by_source,
    make_observation,
    make_valid_observations,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_every_group_has_jobs_with_help(capsys):
    parser = cli.build_parser()
    for group, module in cli.GROUPS.items():
        assert cli.discover_jobs(module)
        for job in cli.discover_jobs(module):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([group, job, "--help"])
            assert "--output" in capsys.readouterr().out


def test_parameters_without_defaults_are_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["gold", "refresh-regions", "--data-dir", "tables"])
    assert "--lake, --regions" in capsys.readouterr().err


def test_exit_code_reflects_quality_gate_result(lake, tables):
    path_args = [
        "--data-dir",
        tables(**group_by_source(make_valid_observations(6))),
        "--lake",
        lake.root,
    ]
    assert cli.main(["gate", "gate-verdict", *path_args]) == cli.GATE_FAILED_EXIT_CODE
    assert cli.main(["gate", "gate-verdict", *path_args, "--min-rows", "6"]) == 0
    assert (
        cli.main(["gate", "strict-gate", *path_args, "--alerts-folder", ""])
        == cli.GATE_FAILED_EXIT_CODE
    )
    assert gate.alert_history(lake).count() == 2


def test_output_writes_full_result_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    command = [
        "rankings",
        "channels-by-views",
        "--data-dir",
        sample_dir,
        "--limit",
        "70",
    ]
    assert cli.main([*command, "--output", output_path]) == 0
    with pytest.raises(Exception, match="already exists"):
        cli.main([*command, "--output", output_path])
    assert spark.read.parquet(output_path).count() == 70


def test_streaming_job_processes_all_available_data(lake, tmp_path, capsys):
    write_table(
        tmp_path / "feed/rows.parquet",
        schemas.DATED_TABLE,
        [make_observation(view_count=4321)],
    )
    path_args = ["--lake", lake.root, "--feed", str(tmp_path / "feed")]
    command = [
        "stream-totals",
        "update-gold",
        *path_args,
        "--gold-table",
        "trending_analytics",
    ]
    assert cli.main(command) == 0
    stdout = capsys.readouterr().out
    assert "max_views" in stdout and "4321" in stdout
