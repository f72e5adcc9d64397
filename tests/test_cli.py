import pytest

from gaugebook import cli
from gaugebook.jobs import JOBS
from tests.builders import write_files
from tests.comparing import rows_of


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    data_dir = write_files(
        tmp_path / "in",
        {f"daily/{year}.csv.gz": [f"AA{year}"] for year in (2019, 2020, 2021)},
    )
    cli.main(
        [
            "daily_csv_load",
            data_dir,
            "--years",
            "2019",
            "2021",
            "--vertical",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert "| AA2021" in capsys.readouterr().out
    assert rows_of(spark.read.parquet(str(tmp_path / "out")).select("station_id")) == [
        ("AA2019",),
        ("AA2021",),
    ]
