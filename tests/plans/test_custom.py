"""Tests for user-supplied SQL, UDFs and territory configuration."""

from comarca.plans.cleaning.jobs import clean_schools, flatten_census
from comarca.plans.custom.jobs import apply_user_function, sql_over_model
from tests.support.files import add_row_ids, write_tables


def test_sql_statements_can_query_model_and_earlier_results(spark, awkward_dir):
    statements = {
        "short": "SELECT * FROM LEVELS WHERE level RLIKE '^[A-Z]{3}' -- braces are no placeholders",
        "levels": "WITH ids AS (SELECT level_id FROM short) SELECT level_id * 10 AS n FROM ids;",
        "last": "SELECT n FROM levels ORDER BY n DESC",
    }
    assert sql_over_model(spark, awkward_dir, statements).collect() == [(70,), (60,)]
    assert spark.catalog.listTables() == []


def test_udfs_normalise_and_tokenise_names(spark, tmp_path):
    names = ["JARDÍN Nº 1 Straße-Sur ", "123", None]
    rows = add_row_ids("a", ({"school_name": name} for name in names))
    data_dir = write_tables(tmp_path, school_rows=rows)
    assert [
        row[2:] for row in sorted(apply_user_function(spark, data_dir).collect())
    ] == [
        ("jardín no 1 strasse-sur ", ["jardín", "no", "strasse", "sur"]),
        ("123", []),
        (None, None),
    ]
    custom_df = apply_user_function(
        spark, data_dir, normalise=lambda name: name[::-1], split=list
    )
    assert sorted(custom_df.collect())[1][2:] == ("321", ["3", "2", "1"])


def test_session_config_overrides_capital(spark, tmp_path):
    session = spark.newSession()
    territory = {
        "ward_prefix": "Barrio",
        "capital_department": "sede",
        "capital_province_code": "09",
    }
    for field, value in territory.items():
        session.conf.set(f"spark.comarca.{field}", value)
    census = [
        {"age": "AREA # 09007", "population": "Norte"},
        {"age": "3", "population": "4", "pct": "1"},
    ]
    data_dir = write_tables(
        tmp_path,
        school_rows=add_row_ids("a", [{"mainstream": "1", "department": "BARRIO 7"}]),
        census_rows=add_row_ids("a", census),
    )
    assert clean_schools(session, data_dir).first().department == "sede"
    assert flatten_census(session, data_dir).collect() == [("09", "000", "sede", 3, 4)]


def test_udfs_support_custom_return_types(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, school_rows=add_row_ids("a", [{"address": "Sol 12"}])
    )
    return_types = ["bigint", "array<double>"]
    result = apply_user_function(
        spark, data_dir, len, lambda n: [n / 2], return_types, "address"
    )
    assert result.collect() == [("a", 1, 6, [3.0])]
