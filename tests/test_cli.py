"""Test that the CLI exposes every job and forwards options to it."""

import functools
import re
from pathlib import Path

import pytest

from tests.support import query
from titlemill import cli
from titlemill.jobs import JOBS
from titlemill.models.forest import ForestSettings
from titlemill.streaming.batches import MicroBatchConfig


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    ("command", "name", "value"),
    [
        ("load_warehouse --recreate", "recreate", True),
        (
            "compare_models --seed 5",
            "forest",
            ForestSettings(trees=400, min_leaf_rows=2, seed=5),
        ),
        (
            "stream_titles --files-per-batch 2",
            "pace",
            MicroBatchConfig(files_per_batch=2),
        ),
    ],
)
def test_forwards_options_to_job(spark, monkeypatch, command, name, value):
    job, *options = command.split()
    captured_kwargs = {}

    @functools.wraps(JOBS[job])
    def fake_job(session, **kwargs):
        captured_kwargs.update(kwargs)
        return session.range(1)

    monkeypatch.setitem(JOBS, job, fake_job)
    cli.main([job, "--source", "exports", *options])
    assert (captured_kwargs["source"], captured_kwargs[name]) == ("exports", value)


def test_first_readme_example_runs(spark, awkward, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(
        example.replace('"exports"', repr(awkward)).replace(
            '"warehouse"', repr(str(tmp_path))
        ),
        {},
    )
    assert "va_bucket" in capsys.readouterr().out
