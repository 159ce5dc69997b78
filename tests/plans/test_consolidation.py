"""Tests for merging duplicate centre records. All names, typos and contacts are synthetic."""

from pyspark.sql.functions import col, expr, lit

from comarca.plans.consolidation.jobs import consolidate_centres
from comarca.plans.consolidation.masters import assign_master_ids
from tests.support.country import MAIN_PROVINCE, make_country_tables, table
from tests.support.files import add_row_ids, read_csv_folder, write_tables
from tests.support.frames import assert_same_records, records, run_sql_spec
from tests.support.plans import count_shuffled_rows

CENTRES = table(
    "centre_name address phone capacity email_text department",
    ("Tetro Sol", "Mitre 1", "-", "150", "a@uno.example"),
    ("Teatro Sol", "MITRÉ 1", "555", "200", None),
    ("Teatro Sol", None, "555", None, "a@uno.example b@dos.example"),
    ("Teatro Solar", "Otra 2", "555", "0"),
    ("Teatro Luna", "Mitre 1", "555", "500"),
    ("Teatro Sol", "Mitre 1 ", " 555"),
    ("Teatro Sol", "Mitre 1", "555", None, None, "Yermo"),
    ("Casa", " ", "0"),
    ("Casa", " ", "0"),
    ("-", "Paz 3"),
    (None, "Paz 3"),
    ("Sala 🎭", "Paz 4", None, None, None, "Perdido"),
    ("Sala", "sin número", None, None, None, "Perdido"),
)


def test_transitive_matches_merge_into_master_records(spark, tmp_path):
    location = {"province_code": "06", "province": MAIN_PROVINCE, "department": "Abra"}
    tables = make_country_tables() | {
        "centre_rows": add_row_ids("a.csv", (location | centre for centre in CENTRES))[
            ::-1
        ],
        "centre_patches": table(
            "patch_id centre_name field_name new_value", (1, "Sala", "address", "Paz 4")
        ),
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    result = records(consolidate_centres(spark, data_dir, str(tmp_path / "out")))
    assert_same_records(result, run_sql_spec("consolidate_centres", data_dir))

    def read_output(name):
        return read_csv_folder(tmp_path / "out" / name)[1]

    mapping = {
        int(centre): int(master) for centre, master in read_output("centre_masters")
    }
    master_ids = [mapping[centre] for centre in range(len(CENTRES))]
    assert master_ids == [0, 0, 0, 0, 4, 5, 6, 7, 8, 9, 10, 11, 11]
    assert sorted(int(row[0]) for row in read_output("centres")) == sorted(
        set(master_ids)
    )
    assert ["0", "Teatro Sol", "200", "1"] in read_output("centres")
    assert sorted(read_output("centre_emails")) == sorted(
        [
            ["0", "a@uno.example"],
            ["0", "b@dos.example"],
            *([str(n), ""] for n in range(4, 12)),
        ]
    )
    assert ["1", MAIN_PROVINCE, "Abra", "2"] in read_output("large_centres")


def test_shuffle_size_is_linear_for_heavily_duplicated_centre(split_spark):
    name = expr("if(id % 50 = 0, 'sala ' || id % 7, 'sala')")
    constant_columns = dict.fromkeys(
        ["province_id", "department", "address", "phone"], lit("1")
    )
    df = split_spark.range(6000).select(
        col("id").alias("centre_id"), name.alias("name")
    )

    def consolidate():
        groups = (
            assign_master_ids(df.withColumns(constant_columns))
            .groupBy("master_id")
            .count()
        )
        assert groups.collect() == [(0, 6000)]

    assert count_shuffled_rows(split_spark, consolidate) < 60 * 6000
