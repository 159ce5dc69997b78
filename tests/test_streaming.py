"""Streaming results match batch results regardless of arrival order or restarts."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from comarca.conventions import Territory
from comarca.session import CLUSTER_SPARK_CONF
from comarca.streaming import census, centres, jobs, updates
from tests.support.files import make_arrow_table, workbook_bytes, write_tables
from tests.support.frames import (
    assert_same_records,
    records,
    run_sql_spec,
    read_input_records,
)

# Maps each stream to its source table and a builder taking (input, model, output directory).
STREAMS = {
    "stream_conform_updates": ("school_updates", updates.conformed_updates),
    "stream_latest_school_state": (
        "school_updates",
        lambda df, _, out_dir: updates.latest_school_states(df, out_dir),
    ),
    "stream_daily_update_counts": (
        "school_updates",
        lambda df, _, out_dir: updates.daily_update_counts(df, out_dir),
    ),
    "stream_top_email_providers": ("centre_rows", centres.top_email_providers),
    "stream_census_workbooks": (
        "workbook_files",
        lambda files_df, _, out_dir: census.area_populations(
            files_df, Territory(), out_dir
        ),
    ),
}


def area_populations(data_dir):
    age_bands = {
        "population": range(1000),
        "kindergarten_population": range(3, 6),
        "primary_population": range(6, 13),
        "secondary_population": range(13, 19),
    }
    rows_by_area = defaultdict(list)
    for row in run_sql_spec("flatten_census", data_dir):
        rows_by_area[row["province_code"], row["department_code"]].append(row)
    return [
        {"province_code": province, "department_code": department}
        | {
            name: sum(row["population"] for row in rows if row["age"] in ages)
            for name, ages in age_bands.items()
        }
        for (province, department), rows in rows_by_area.items()
    ]


def test_backfill_is_idempotent_and_quarantines_invalid_files(
    spark, awkward_dir, delivered_dir, tmp_path
):
    jobs.stream_census_workbooks(spark, awkward_dir, str(tmp_path))
    rerun_df = jobs.stream_census_workbooks(spark, awkward_dir, str(tmp_path))
    assert_same_records(records(rerun_df), area_populations(delivered_dir))
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/quarantine/census_files"
    ).collect()
    assert [row.source_file for row in quarantined_rows] == ["census-cut.dat"]


@pytest.mark.parametrize(
    "name", ["stream_latest_school_state", "stream_census_workbooks"]
)
def test_resumes_from_landing_directory_after_backfill(
    spark, awkward_dir, delivered_dir, tmp_path, name
):
    source = STREAMS[name][0]
    job = getattr(jobs, name)
    rows = [
        row
        for row in read_input_records(awkward_dir, source)
        if row.get("file_kind") != "schools"
    ]
    archive_dir = write_tables(tmp_path / "archive", **{source: rows[: len(rows) // 2]})
    job(spark, archive_dir, str(tmp_path / "out"))

    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    if source == "workbook_files":
        expected = area_populations(delivered_dir)
        for file in rows[1:]:
            (landing_dir / file["file_name"]).write_bytes(file["content"])
    else:
        expected = run_sql_spec(name, awkward_dir)
        pq.write_table(
            make_arrow_table(source, rows[1:]), landing_dir / "later.parquet"
        )
    assert_same_records(
        records(job(spark, archive_dir, str(tmp_path / "out"), str(landing_dir))),
        expected,
    )


def test_ingests_workbooks_from_landing_directory(
    spark, awkward_dir, delivered_dir, tmp_path
):
    session = spark.newSession()
    for key, value in CLUSTER_SPARK_CONF.items():
        session.conf.set(key, value)
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    files = [
        f
        for f in read_input_records(awkward_dir, "workbook_files")
        if f["file_kind"] == "census"
    ]
    for batch in (files[:2], files[2:]):
        for file in batch:
            (landing_dir / file["file_name"]).write_bytes(file["content"])
        areas_df = jobs.stream_census_workbooks(
            session, awkward_dir, str(tmp_path), str(landing_dir)
        )
    assert_same_records(records(areas_df), area_populations(delivered_dir))


def test_ingests_same_named_files_in_subdirectories_and_quarantines_empty_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "arrivals"
    for region, code in (("north", "06001"), ("south", "06002")):
        workbook = workbook_bytes(
            {14: [None, f"AREA # {code}", region], 15: [None, "3", "40", "1"]}
        )
        (landing_dir / region).mkdir(parents=True)
        (landing_dir / region / "census.xlsx").write_bytes(workbook)
    (landing_dir / "nothing.xlsx").touch()
    areas_df = jobs.stream_census_workbooks(
        spark, "unused", str(tmp_path / "out"), str(landing_dir)
    )
    assert sorted(areas_df.collect()) == [
        ("06", "001", 40, 40, 0, 0),
        ("06", "002", 40, 40, 0, 0),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/census_files")
    assert [row.source_file for row in quarantined_df.collect()] == ["nothing.xlsx"]


def test_deduplicates_workbooks_within_batch(spark, tmp_path):
    workbook = workbook_bytes(
        {14: [None, "AREA # 06001", "Abra"], 15: [None, "30", "7", "1"]}
    )
    file = {"file_name": "a.xlsx", "file_kind": "census", "content": workbook}
    areas_df = jobs.stream_census_workbooks(
        spark, write_tables(tmp_path, workbook_files=[file, file])
    )
    assert areas_df.collect() == [("06", "001", 7, 0, 0, 0)]
