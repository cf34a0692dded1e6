import pandas as pd
import pytest

from hearthmart.cli import find_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == find_jobs().keys()
    assert "returns_report" in listed_jobs and "read_houses" not in listed_jobs


def test_job_runs_with_options(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "holdout_split",
            small_dir,
            "percents=[50]",
            "--result",
            str(tmp_path / "out"),
        ]
    )
    assert set(pd.read_parquet(tmp_path / "out").test_percent) == {50}


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["holdout_split", ".", "colour=red"]]
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
