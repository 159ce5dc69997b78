"""Tests against results computed by hand from each job's specification, for a minimal country."""

import pytest

from comarca.catalog import all_jobs
from comarca.cli import main
from comarca.conventions import LEVEL_LABELS
from tests.support.country import MAIN_PROVINCE, make_country_tables
from tests.support.files import add_row_ids, read_csv_folder, write_tables

JOBS = all_jobs()
CITY = "ciudad autonoma de belmaran"
ABRA, YERMO, WARD, LEJOS = (
    f"AREA # {code}" for code in ("06001", "06002", "02001", "09001")
)

ROLES = {
    (None, None): "preamble",
    (ABRA, "Abra"): "header column_header detail detail detail total blank",
    (YERMO, "Yermo"): "header detail detail detail total",
    (WARD, "Comuna 1"): "header detail other total",
    (LEJOS, "Lejos"): "header detail",
}
LABELS = [(role, *area) for area, roles in ROLES.items() for role in roles.split()]
LABELS += [("summary", None, None)] * 2


@pytest.fixture(scope="module")
def country_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("country"), **make_country_tables())


def test_flags_emails_missed_or_truncated_by_extraction(spark, tmp_path):
    # The email addresses are synthetic.
    problems = {
        "mun\u0303oz@uno.example": "foreign_letter",
        "ana@correo.españa.example": "foreign_letter",
        "o'neil@uno.example": "cut_short",
        "ana@uno.example2": "cut_short",
        "ana @uno.example": "space_at_sign",
        "ana@uno": "incomplete_address",
        "no tiene": "no_address",
    }
    valid_emails = [
        "'ana@uno.example'",
        "Señora <ana@uno.example>.",
        "a@uno.example/b@dos.example.",
    ]
    rows = add_row_ids(
        "a", ({"email_text": text} for text in [*problems, *valid_emails])
    )
    malformed = JOBS["malformed_email_cells"](
        spark, write_tables(tmp_path, centre_rows=rows)
    )
    assert dict(malformed.select("email_text", "problem").collect()) == problems


def test_all_levels_are_written_with_bridge_table(spark, country_dir, tmp_path):
    JOBS["build_school_levels"](spark, country_dir, str(tmp_path))
    levels = [[str(level_id), label] for level_id, label in enumerate(LEVEL_LABELS, 1)]
    assert read_csv_folder(tmp_path / "levels") == (["level_id", "level"], levels)


def test_stream_quarantines_invalid_updates(spark, country_dir, tmp_path):
    JOBS["stream_conform_updates"](spark, country_dir, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/quarantine/school_updates")
    assert sorted(rejected.select("update_id", "reason").collect()) == [
        (3, "no time of change"),
        (4, "unknown kind of change"),
    ]


def test_recovered_rows_appear_in_sorted_outputs_and_reports(
    spark, country_dir, tmp_path
):
    JOBS["recover_unmatched_rows"](spark, country_dir, str(tmp_path))
    _, centres = read_csv_folder(tmp_path / "centres")
    assert [(name, department) for _, name, _, department in centres] == list(
        zip(["Luna", "Mar", "Mar", "Río", "Sol"], "12241")
    )
    _, summary = read_csv_folder(tmp_path / "department_summary")
    assert summary[0] == ["1", "1", MAIN_PROVINCE, "Abra", "2", "2", "1000"]
    assert summary[2] == ["3", "4", MAIN_PROVINCE, "Yermo", "1", "1", "500"]
    _, review_rows = read_csv_folder(tmp_path / "rows_to_review")
    assert sorted(row[-1] for row in review_rows) == [
        "",
        "code=4 spelling=4 location=1",
    ]


def test_cli_accepts_scenarios_and_report_parameters(spark, country_dir, tmp_path):
    def run(job, *flags):
        main(["run", job, "--data", country_dir, "--out", str(tmp_path), *flags])

    run("compare_planning_scenarios", "--scenario", "own:0-6,6-40,100-110:0")
    run("level_coverage", "--age-bands", "0-6,6-40,100-110")
    run("large_centres", "--capacity-limit", "0")
    first_rows = {
        "level_coverage": [
            "1",
            "1",
            MAIN_PROVINCE,
            "Abra",
            "1",
            "400",
            "1",
            "900",
            "0",
            "0",
        ],
        "large_centres": ["1", MAIN_PROVINCE, "Abra", "2"],
    }
    for report, first_row in first_rows.items():
        assert read_csv_folder(tmp_path / report) == read_csv_folder(
            tmp_path / "own" / report
        )
        assert read_csv_folder(tmp_path / report)[1][0] == first_row
