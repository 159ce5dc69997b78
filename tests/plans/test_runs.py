"""End-to-end pipeline tests, including interrupted and resumed runs. Contacts are synthetic."""

from functools import partial

import pytest

from comarca.plans.cleaning.registers import Registers
from comarca.plans.reports.jobs import department_summary
from comarca.plans.runs.attempt import RunAttempt
from comarca.plans.runs.jobs import export_model, full_run_from_files
from comarca.sources.schemas import SCHOOL_HEADERS
from comarca.sources.sinks import sink_table
from tests.support.files import csv_bytes, read_csv_folder, workbook_bytes
from tests.support.frames import assert_same_records, records, run_sql_spec

CAPITAL = "Ciudad Autónoma de Belmarán"


def make_fail_on_read_registers(spark):
    return Registers(spark, lambda name: pytest.fail(f"{name} was read"))


def make_small_country_files():
    """Build source files for three departments, small enough to compute every output by hand."""
    centres = [
        ["ID_PROV", "Provincia", "Departamento", "Nombre", "Mail ", "Capacidad"],
        ["02", CAPITAL, CAPITAL, "Sol", "a@uno.example b@UNO.com.example", "101"],
        ["02", CAPITAL, CAPITAL, "Luna", "c@dos.example", "100"],
        ["6", "Belmarán", "Grl. Paz", "Mar", "d@uno.example", "2020"],
        ["6", "Belmarán", "Perdido", "Río", "e@dos.example", "500"],
    ]
    levels = ["level_1", "level_2", "level_3"]
    columns = ["province", "department", "school_code", "mainstream", *levels]
    schools = [
        [SCHOOL_HEADERS[column] for column in columns],
        ["Ciudad de Belmarán", "Comuna 1", "1", "1", "1", "1", " "],
        ["Belmarán", "GENERAL PAZ", "2", "1", " ", " ", "1"],
        ["Belmarán", "GENERAL PAZ", "3", "1", " ", " ", "1"],
        ["Belmarán", "GENERAL PAZ", "4", " ", " ", " ", "1"],
    ]
    census = [
        [None, "AREA # 02001", "Comuna 1"],
        [None, "3", "300", "1"],
        [None, "AREA # 02002", "Comuna 2"],
        [None, "3", "200", "1"],
        [None, "AREA # 06001", "General Paz"],
        [None, "12", "50", "0.2"],
        [None, "19", "200", "0.8"],
        [None, "Total", "250", "1"],
        [None, "RESUMEN"],
        [None, "3", "500", "1"],
    ]
    alias_header = ["spelling", "replacement", "used_for"]
    return {
        "centres/a.csv": csv_bytes(centres),
        "schools/a.xlsX": workbook_bytes(dict(enumerate(schools, 7))),
        "census/a.xlsx": workbook_bytes(dict(enumerate(census, 14))),
        "centre_patches.csv": csv_bytes(
            [
                ["patch_id", "centre_name", "field_name", "new_value"],
                [1, "Mar", "capacity", ""],
            ]
        ),
        "department_aliases.csv": csv_bytes(
            [alias_header, ["grl. paz", "general paz", "centres"]]
        ),
        "province_aliases.csv": csv_bytes(
            [
                alias_header,
                ["Ciudad de Belmarán", CAPITAL, "schools"],
                [CAPITAL, "CADB", "charts"],
            ]
        ),
        "extra_departments.csv": csv_bytes(
            [["extra_id", "province_code", "department"], [1, 6, "abra"]]
        ),
    }


def test_full_run_matches_hand_computed_outputs(spark, tmp_path):
    for name, content in make_small_country_files().items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    full_run_from_files(spark, str(tmp_path), str(tmp_path / "out"))

    city = f"{CAPITAL},Ciudad Autonoma De Belmaran"
    paz = "Belmarán,General Paz"
    expected = {
        "provinces": [f"2,{CAPITAL}", "6,Belmarán"],
        "departments": [
            "1,Ciudad Autonoma De Belmaran,2",
            "2,General Paz,6",
            "3,Abra,6",
        ],
        "population": ["1,3,500", "2,12,50", "2,19,200"],
        "centres": ["0,Sol,101,1", "1,Luna,100,1", "2,Mar,,2", "3,Río,500,"],
        "schools": ["1,s/d,1", "2,s/d,2", "3,s/d,2"],
        "school_levels": ["1,1", "1,2", "2,3", "3,3"],
        "level_coverage": [f"1,2,{paz},0,0,2,50,0,0", f"2,1,{city},2,500,0,0,0,0"],
        "large_centres": ["1,Belmarán,Abra,0", f"2,{paz},0", f"3,{city},1"],
        "department_summary": [
            f"1,2,{paz},2,1,250",
            f"2,1,{city},1,2,500",
            "3,3,Belmarán,Abra,0,0,0",
        ],
        "top_email_providers": [f"1,2,{paz},uno", f"2,1,{city},dos", f"3,1,{city},uno"],
        "dominant_provider": [f"uno,2,{200 / 3},66.67%"],
        "level_flag_blank_ratio": [f"28,23,{23 / 28},82.14%"],
        "centres_per_province": ["1,CADB,2", "2,Belmarán,1"],
        "school_distribution": ["1,Belmarán,1,2.0,2.0,2.0,2.0,2.0,0"],
        "per_capita_rates": [
            f"1,capital,{city},2.0,4.0",
            f"2,main_province,{paz},8.0,4.0",
            "3,main_province,Belmarán,Abra,,",
        ],
        "supply_vs_population": [
            *("1,Jardines,500,2", "1,Primarias,0,0", "1,Secundarios,0,0"),
            *("2,Jardines,0,0", "2,Primarias,50,2", "2,Secundarios,0,0"),
        ],
    }
    actual = {name: read_csv_folder(tmp_path / "out" / name)[1] for name in expected}
    assert {
        name: sorted(map(",".join, rows)) for name, rows in actual.items()
    } == expected


def test_rerun_overwrites_previous_outputs(spark, awkward_dir, delivered_dir, tmp_path):
    export_model(spark, awkward_dir, str(tmp_path))
    summary = export_model(spark, delivered_dir, str(tmp_path))
    assert_same_records(records(summary), run_sql_spec("export_model", delivered_dir))


def test_fresh_run_invalidates_previous_ledger_entries(spark, tmp_path):
    make_attempt = partial(
        RunAttempt, make_fail_on_read_registers(spark), str(tmp_path)
    )
    make_attempt().ledger.record("provinces")
    make_attempt().ledger.record("levels")
    assert make_attempt(resume=True).ledger.finished() == {"levels": 2}


def test_outputs_never_overwrite_unmanaged_files(spark, awkward_dir, tmp_path):
    source_file = tmp_path / "levels" / "a.xlsx"
    source_file.parent.mkdir()
    source_file.write_text("kept")
    with pytest.raises(FileExistsError):
        RunAttempt(make_fail_on_read_registers(spark), str(tmp_path)).write("levels")
    with pytest.raises(FileExistsError):
        sink_table(spark.range(1), str(source_file))
    with pytest.raises(ValueError, match="own folder"):
        full_run_from_files(spark, awkward_dir, f"{awkward_dir}/")
    assert source_file.read_text() == "kept"


def test_report_preserves_sort_order_across_part_files(
    split_spark, awkward_dir, tmp_path
):
    report = department_summary(split_spark, awkward_dir, str(tmp_path))
    header, rows = read_csv_folder(tmp_path / "department_summary")
    assert len(list(tmp_path.glob("department_summary/part-*"))) > 1
    assert header == report.columns
    assert [int(row[0]) for row in rows] == list(range(1, report.count() + 1))
