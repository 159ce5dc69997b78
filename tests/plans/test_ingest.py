"""Tests that ingesting source files reproduces the rows they were generated from."""

import csv
import io
from contextlib import suppress
from itertools import zip_longest

import pytest

from comarca.plans.cleaning.jobs import flatten_census
from comarca.plans.ingest import jobs
from comarca.sources import delivered
from comarca.sources.csv_files import NULL_TOKENS
from comarca.sources.schemas import CENTRE_HEADERS
from tests.support.files import add_row_ids, workbook_bytes, write_tables
from tests.support.frames import assert_same_records, records, read_input_records
from tests.support.plans import count_gateway_calls

SOURCES = {
    "centre": (jobs.ingest_centre_csv, "latin1.dat"),
    "school": (jobs.ingest_school_workbooks, "schools-cut.dat"),
    "census": (jobs.ingest_census_workbooks, "census-cut.dat"),
}


@pytest.mark.parametrize("source", SOURCES)
def test_ingest_round_trips_rows_and_quarantines_corrupt_file(
    spark, awkward_dir, delivered_dir, tmp_path, source
):
    job, corrupt_file = SOURCES[source]
    rows = job(spark, awkward_dir, str(tmp_path))
    assert_same_records(
        records(rows), read_input_records(delivered_dir, f"{source}_rows")
    )

    (rejected,) = spark.read.parquet(f"{tmp_path}/quarantine/{source}_files").collect()
    assert rejected.source_file == corrupt_file
    assert rejected.reason


def test_sample_csv_parsing_matches_standard_library(spark, sample_dir):
    expected = []
    for file in read_input_records(sample_dir, "centre_files"):
        with suppress(UnicodeDecodeError, csv.Error):
            text = io.StringIO(file["content"].decode("utf-8-sig"), newline="")
            header, *rows = filter(None, csv.reader(text, strict=True))
            for row_no, row in enumerate(rows, 1):
                first_by_header = dict(reversed(list(zip_longest(header, row))))
                cells = {
                    column: first_by_header.get(name)
                    for column, name in CENTRE_HEADERS.items()
                }
                record = {
                    c: None if cell in NULL_TOKENS else cell
                    for c, cell in cells.items()
                }
                if len(row) <= len(header):
                    expected.append(
                        {"source_file": file["file_name"], "row_no": row_no, **record}
                    )
    assert expected
    assert_same_records(records(jobs.ingest_centre_csv(spark, sample_dir)), expected)


def test_unparseable_age_rows_are_quarantined(spark, tmp_path):
    cells = [
        ("x", "1", "0.1"),
        ("AREA # 06001", "Abra", None),
        ("Edad", "Casos", "%"),
        ("3", "40", "0.4"),
        ("100 y más", "2", "0.1"),
        ("4", "n/c", "0.1"),
        ("5", "7", None),
        ("Total", "42", "1"),
    ]
    rows = add_row_ids(
        "a.xlsx", (dict(zip(("age", "population", "pct"), row)) for row in cells)
    )
    flat = flatten_census(
        spark, write_tables(tmp_path / "in", census_rows=rows), str(tmp_path)
    )
    assert flat.collect() == [("06", "001", "abra", 3, 40)]

    rejected = spark.read.parquet(f"{tmp_path}/quarantine/census_rows").select(
        "row_no", "reason"
    )
    assert sorted(rejected.collect()) == [
        (5, "age is no year of age"),
        (6, "population is no count"),
    ]


def test_manifest_lists_empty_corrupt_and_duplicate_files(spark, tmp_path):
    # The corrupt inputs are synthetic.
    csv_with_extra_cell = b"Nombre\na\nb,c\nd\n"
    centres = {
        "b": csv_with_extra_cell,
        "a": csv_with_extra_cell,
        "c": b"Nombre\n",
        "d": b"\xff",
    }
    sheet = workbook_bytes({14: [None, "3", "40"]})
    data_dir = write_tables(
        tmp_path,
        centre_files=[
            {"file_name": name, "content": data} for name, data in centres.items()
        ],
        workbook_files=[{"file_name": "e", "file_kind": "census", "content": sheet}],
    )
    assert sorted(jobs.delivery_manifest(spark, data_dir).collect()) == [
        ("census", "e", len(sheet), 1, 0, None, None),
        ("centres", "a", 15, 2, 1, "more cells than the header", None),
        ("centres", "b", 15, 2, 1, "more cells than the header", "a"),
        ("centres", "c", 7, 0, 0, None, None),
        ("centres", "d", 1, 0, 0, "not valid UTF-8", None),
    ]


def test_ingests_mix_of_large_and_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delivered, "LARGE_CSV_BYTES", 9)
    (tmp_path / "centres").mkdir()
    (tmp_path / "centres" / "small").write_bytes(b"Nombre\na\n")
    (tmp_path / "centres" / "large").write_bytes(b'Nombre\n"b\nc"\nd\n')
    data_dir = write_tables(tmp_path)

    rows = jobs.ingest_centre_csv(spark, data_dir).select(
        "source_file", "row_no", "centre_name"
    )
    assert sorted(rows.collect()) == [
        ("large", 1, "b\nc"),
        ("large", 2, "d"),
        ("small", 1, "a"),
    ]
    assert sorted(jobs.delivery_manifest(spark, data_dir).collect()) == [
        ("centres", "large", 15, 2, 0, None, None),
        ("centres", "small", 9, 1, 0, None, None),
    ]


def write_unpacked_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return write_tables(folder)


@pytest.mark.parametrize("large_above", [5, 500])
def test_detects_duplicate_files_regardless_of_size(
    spark, tmp_path, monkeypatch, large_above
):
    monkeypatch.setattr(delivered, "LARGE_CSV_BYTES", large_above)
    contents = {
        "a": b"Nombre\nx\ny\n",
        "sub dir/a": b"Nombre\nx\ny\n",
        "b": b"Nombre\ny\nx\n",
    }
    data_dir = write_unpacked_files(
        tmp_path, {f"centres/{name}": data for name, data in contents.items()}
    )
    manifest = jobs.delivery_manifest(spark, data_dir).select(
        "file_name", "rows_read", "copy_of"
    )
    assert sorted(manifest.collect()) == [
        ("a", 2, None),
        ("b", 2, None),
        ("sub dir/a", 2, "a"),
    ]


def test_every_unpacked_file_is_ingested_or_quarantined(spark, tmp_path):
    sheet = workbook_bytes({14: [None, "3", "40"]})
    ingested = ["north/census.xlsx", "south/census.xlsx"]
    skipped = {
        "_c.xlsx": delivered.HIDDEN_FILE,
        ".old/d.xlsx": delivered.HIDDEN_FILE,
        "north/nothing.xlsx": delivered.EMPTY_FILE,
    }
    files = {
        f"census/{name}": b"" if "nothing" in name else sheet
        for name in [*ingested, *skipped]
    }
    data_dir = write_unpacked_files(tmp_path / "in", files)

    rows = jobs.ingest_census_workbooks(spark, data_dir, str(tmp_path / "out"))
    assert sorted(row.source_file for row in rows.collect()) == ingested
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine/census_files")
    assert dict(rejected.select("source_file", "reason").collect()) == skipped
    manifest = jobs.delivery_manifest(spark, data_dir)
    assert (
        dict(manifest.select("file_name", "reason").collect())
        == dict.fromkeys(ingested) | skipped
    )


def test_listing_hidden_files_avoids_per_file_gateway_calls(spark, tmp_path):
    hidden_file = "7/.a b%; isDirectory=false; length=9;"
    write_unpacked_files(
        tmp_path, {f"census/{n % 20}/{n}": b"x" for n in range(20_000)}
    )
    (tmp_path / "census" / hidden_file).write_bytes(b"abc")

    def list_skipped_files():
        skipped = delivered.SourceFiles(spark, str(tmp_path), "census").unread
        assert skipped.collect() == [(hidden_file, 3, delivered.HIDDEN_FILE)]

    assert 0 < count_gateway_calls(spark, list_skipped_files) < 1000
