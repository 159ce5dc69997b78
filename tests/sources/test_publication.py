"""Tests that outputs are published atomically and only overwrite previous outputs."""

import shutil

import pytest
from pyspark.errors import PySparkException

from comarca.cli import main
from comarca.folders import Folder
from comarca.sources.publication import (
    BACKUP_FOLDER,
    claim_folder,
    resolve_readable_path,
    repair_outputs,
)
from comarca.sources.sinks import read_csv_output, sink_csv, sink_parquet
from tests.support.files import read_folder_contents
from tests.support.plans import count_gateway_calls

SINKS = {
    "csv": (sink_csv, lambda spark, path: read_csv_output(spark, path, "id bigint")),
    "parquet": (sink_parquet, lambda spark, path: spark.read.parquet(path)),
}


@pytest.fixture(params=SINKS)
def output(request, spark, tmp_path):
    """Return a writer for the output folder and an ID reader that defaults to that folder."""
    sink, source = SINKS[request.param]

    def read(path=tmp_path / "out"):
        return sorted(row.id for row in source(spark, str(path)).collect())

    return lambda df: sink(df, str(tmp_path / "out")), read


def test_refuses_to_overwrite_table_from_another_application(spark, tmp_path, output):
    write, _ = output
    spark.range(3).write.parquet(str(tmp_path / "out"))
    before = read_folder_contents(tmp_path)
    with pytest.raises(FileExistsError):
        write(spark.range(1))
    assert read_folder_contents(tmp_path) == before


def test_failed_write_preserves_previous_output_and_cleans_up(spark, tmp_path, output):
    write, read = output
    write(spark.range(3))
    before = read_folder_contents(tmp_path)
    with pytest.raises(PySparkException, match="lost"):
        write(
            spark.range(0, 9, 1, 1).selectExpr(
                "if(id < 8, id, raise_error('lost')) AS id"
            )
        )
    assert read_folder_contents(tmp_path) == before
    assert read() == [0, 1, 2]


def test_failed_move_rolls_back_to_previous_output(spark, output, monkeypatch):
    def fail_staging_move(folder, target, move=Folder.move_to):
        if "_staging" in folder.path:
            raise OSError("power cut")
        move(folder, target)

    write, read = output
    write(spark.range(3))
    monkeypatch.setattr(Folder, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="power cut"):
        write(spark.range(5))
    assert read() == [0, 1, 2]


@pytest.fixture
def killed_dir(spark, tmp_path):
    """Return a folder simulating a crash between the two moves that replace ``tables/out``."""

    def snapshot_before_move(folder, target, move=Folder.move_to):
        if "_staging" in folder.path:
            shutil.copytree(tmp_path / "running", tmp_path / "killed")
        move(folder, target)

    path = str(tmp_path / "running/tables/out")
    sink_csv(spark.range(1), path)
    sink_csv(spark.range(3), path)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", snapshot_before_move)
        sink_csv(spark.range(5), path)
    assert not (tmp_path / "killed/tables/out").exists()
    return tmp_path / "killed"


def read_stored_ids(spark, path):
    """Read the IDs with the plain Spark CSV reader, as an external consumer would."""
    return sorted(
        row.id for row in spark.read.csv(str(path), "id bigint", header=True).collect()
    )


def test_read_after_crash_returns_previous_output_without_side_effects(
    spark, killed_dir
):
    before = read_folder_contents(killed_dir)
    assert (
        read_csv_output(spark, str(killed_dir / "tables/out"), "id bigint").count() == 3
    )
    assert read_folder_contents(killed_dir) == before


def test_repair_restores_previous_output_and_is_idempotent(spark, killed_dir, capsys):
    main(["repair", "--out", str(killed_dir)])
    assert capsys.readouterr().out == "Put back tables/out\n"
    assert read_stored_ids(spark, killed_dir / "tables/out") == [0, 1, 2]
    assert repair_outputs(spark, str(killed_dir)) == []


def test_write_after_crash_can_read_previous_output(spark, killed_dir):
    path = str(killed_dir / "tables/out")
    sink_csv(read_csv_output(spark, path, "id bigint").selectExpr("id + 5 AS id"), path)
    assert read_stored_ids(spark, path) == [5, 6, 7]
    backups = sorted((killed_dir / "tables" / BACKUP_FOLDER / "out").iterdir())
    assert [read_stored_ids(spark, backup) for backup in backups] == [[0], [0, 1, 2]]


def test_failed_write_after_crash_restores_previous_output(spark, killed_dir):
    failing_df = spark.range(1).selectExpr("string(raise_error('lost')) AS id")
    with pytest.raises(PySparkException, match="lost"):
        sink_csv(failing_df, str(killed_dir / "tables/out"))
    assert read_stored_ids(spark, killed_dir / "tables/out") == [0, 1, 2]


def test_repair_skips_path_reused_by_another_application(spark, killed_dir):
    spark.range(2).write.parquet(str(killed_dir / "tables/out"))
    before = read_folder_contents(killed_dir)
    assert repair_outputs(spark, str(killed_dir)) == []
    assert read_folder_contents(killed_dir) == before


def test_manually_moved_output_is_not_restored(spark, tmp_path):
    path = str(tmp_path / "out")
    for num_rows in (1, 2):
        sink_csv(spark.range(num_rows), path)
    (tmp_path / "out").rename(tmp_path / "archived")
    assert (
        resolve_readable_path(spark, path),
        repair_outputs(spark, str(tmp_path)),
    ) == (path, [])


def test_overwritten_output_is_backed_up(spark, tmp_path, output):
    write, read = output
    write(spark.range(3))
    write(spark.range(7, 9))
    (backup,) = (tmp_path / BACKUP_FOLDER / "out").iterdir()
    assert (read(), read(backup)) == ([7, 8], [0, 1, 2])


def test_write_can_read_from_output_it_overwrites(spark, tmp_path):
    path = str(tmp_path / "out")
    sink_parquet(spark.range(2), path)
    sink_parquet(spark.read.parquet(path).selectExpr("id + 5 AS id"), path)
    assert sorted(spark.read.parquet(path).collect()) == [(5,), (6,)]


def test_gateway_calls_do_not_scale_with_partition_count(spark, tmp_path):
    def count_calls(num_partitions):
        df = spark.range(0, 500, 1, num_partitions).selectExpr("id", "'a,b' AS text")
        return count_gateway_calls(
            spark, lambda: sink_csv(df, str(tmp_path / str(num_partitions)))
        )

    assert count_calls(2) + 20 > count_calls(100)
    assert len(list(tmp_path.glob("100/part-*.csv"))) == 100


def test_claim_folder_rejects_different_store_type(spark, tmp_path):
    claim_folder(spark, str(tmp_path), "_ONE").write("data")
    claim_folder(spark, str(tmp_path), "_ONE")
    with pytest.raises(FileExistsError):
        claim_folder(spark, str(tmp_path), "_OTHER")
