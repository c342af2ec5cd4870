"""Tests for the CLI and the README's job list."""

from pathlib import Path

import pandas as pd
import pytest

from cardsieve.catalog import discover_jobs
from cardsieve.cli import main


@pytest.mark.parametrize("name", ["", *discover_jobs()])
def test_every_job_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([*name.split(), "--help"])
    assert capsys.readouterr().out.startswith(f"usage: cardsieve {name}")


def test_cli_writes_and_prints_job_result(spark, small, out, capsys):
    main(["top_separating_features", small, "--limit", "3", "--result", out])
    result = pd.read_parquet(out)
    stdout = capsys.readouterr().out
    assert sorted(result["rank"]) == [1, 2, 3]
    assert all(name in stdout for name in result.feature)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
