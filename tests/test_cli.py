"""Tests for the CLI and the job catalogue."""

from pathlib import Path

import pytest

from comarca.catalog import all_jobs
from comarca.cli import main


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


def test_describe_prints_full_description(capsys):
    main(["describe", "large_centres"])
    assert "unknown capacity" in " ".join(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_run_writes_and_prints_result(spark, awkward_dir, tmp_path, capsys):
    main(["run", "build_provinces", "--data", awkward_dir, "--out", str(tmp_path)])
    assert "Santa Irmelda" in capsys.readouterr().out
    result_df = spark.read.parquet(f"{tmp_path}/results/build_provinces")
    assert (17, "Santa Irmelda") in result_df.collect()


def test_sql_file_can_reference_earlier_file_by_name(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "third.sql").write_text("SELECT * FROM levels WHERE level_id = 3;")
    (tmp_path / "loud.sql").write_text("SELECT upper(level) FROM third;")
    main(
        [
            "sql",
            str(tmp_path / "third.sql"),
            str(tmp_path / "loud.sql"),
            "--data",
            awkward_dir,
        ]
    )
    assert "PRIMARIO" in capsys.readouterr().out


def test_resume_is_rejected_for_non_resumable_job(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "build_provinces", "--data", awkward_dir, "--resume"])
    assert "does not take --resume" in capsys.readouterr().err
