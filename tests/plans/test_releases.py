"""Tests that readers see one complete, accepted release even if candidates fail or are rejected."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from comarca.cli import main
from comarca.plans.model.models import MODEL_SCHEMAS, StoredModel
from comarca.plans.releases import audit
from comarca.plans.releases.folder import ReleaseFolder
from comarca.plans.releases.jobs import publish_checked_release
from comarca.plans.runs.attempt import MODEL_TABLES, REPORTS
from comarca.sources.tables import create_literal_df
from tests.support.files import read_folder_contents, read_csv_folder


def make_model(spark, num_schools):
    """Build a synthetic two-department model with ``num_schools`` schools in the second."""
    rows = {
        "provinces": [(1, "Norte")],
        "departments": [(1, "Abra", 1), (2, "Yermo", 1)],
        "schools": [(school_id, "Escuela", 2) for school_id in range(num_schools)],
        "population": [(1, 7, 100)],
    }
    return StoredModel(
        spark, lambda n: create_literal_df(spark, rows.get(n, []), MODEL_SCHEMAS[n])
    )


def test_failed_audits_and_writes_preserve_live_release(spark, tmp_path):
    releases = ReleaseFolder(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.read("schools")
    assert releases.offer(make_model(spark, 10)) == 1
    first_model = releases.model()
    first_files = read_folder_contents(tmp_path / "releases" / "1")
    assert all(
        read_csv_folder(tmp_path / "releases/1" / name)
        for name in MODEL_TABLES + REPORTS
    )
    _, summary = read_csv_folder(tmp_path / "releases/1/department_summary")
    assert [row[:2] for row in summary] == [["1", "2"], ["2", "1"]]

    assert releases.offer(make_model(spark, 7)) == 2
    assert not (tmp_path / "releases" / "2").exists()
    valid_model = make_model(spark, 11)
    failing_df = valid_model.provinces.withColumn(
        "province", raise_error("power cut").cast("string")
    )
    with pytest.raises(PySparkException, match="power cut"):
        releases.offer(valid_model.replacing(provinces=failing_df))
    for unpublished_attempt in (2, 3):
        with pytest.raises(LookupError):
            releases.make_live(unpublished_attempt)
    assert (releases.live_attempt(), releases.read("schools").count()) == (1, 10)

    assert releases.offer(make_model(spark, 7), {"lost_schools": 0.3}) == 4
    assert (releases.read("schools").count(), first_model.schools.count()) == (7, 10)
    main(["restore", "1", "--out", str(tmp_path)])
    assert releases.live_attempt() == 1
    assert read_folder_contents(tmp_path / "releases" / "1") == first_files
    assert sorted(
        releases.audits().where("rule = 'lost_schools'").drop("rule").collect()
    ) == [
        (1, 0, 0, 0.1, True),
        (2, 3, 10, 0.1, False),
        (3, 0, 10, 0.1, True),
        (4, 3, 10, 0.3, True),
    ]


def test_publish_leaves_folder_with_unrelated_data_untouched(
    spark, awkward_dir, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "releases"))
    before = read_folder_contents(tmp_path)
    with pytest.raises(FileExistsError):
        publish_checked_release(spark, awkward_dir, str(tmp_path))
    assert read_folder_contents(tmp_path) == before


@pytest.mark.parametrize("limits", [{"lost_scools": 0.1}, {"lost_people": 5}])
def test_rejects_invalid_thresholds(limits):
    with pytest.raises(ValueError):
        audit.resolve_thresholds(limits)
