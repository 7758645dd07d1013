from datetime import date
from pathlib import Path

import pytest

from navledger import cli
from navledger.plans.rankings import top_returns
from tests.support import collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, store_dir):
    options = ["--as-of", "2023-06-30", "--lookback-days", "365", "--count", "3"]
    cli.main(["top_returns", awkward_dir, *options, "--save", store_dir])
    expected_df = top_returns(spark, awkward_dir, date(2023, 6, 30), 365, 3)
    assert collect_rows(spark.read.parquet(store_dir)) == collect_rows(expected_df)


def test_parses_list_option_and_prints_result(awkward_dir, capsys):
    cli.main(
        ["trailing_returns", awkward_dir, "--lookbacks", "777", "888", "--show", "99"]
    )
    rows = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert {row[2].strip() for row in rows} == {"lookback_days", "777", "888"}


def test_exits_when_required_option_is_missing(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh_from_service", "anywhere"])
    assert "--service-url" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
