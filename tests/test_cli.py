"""Test the command-line interface."""

from dataclasses import replace

import pytest

from txnlab.cli import build_parser, get_job_arguments, discover_jobs


def parse_job_arguments(command):
    return get_job_arguments(build_parser().parse_args(command.split()))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_options_match_job_parameters():
    assert parse_job_arguments("shuffled_folds in --seed 7") == {"seed": 7}
    assert parse_job_arguments(
        "update_column_profile in --out-dir out --batch-no 3"
    ) == {"out_dir": "out", "batch_no": 3}
    with pytest.raises(SystemExit):
        parse_job_arguments("follow_enrichment in")
