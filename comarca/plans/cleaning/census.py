"""Flatten the census report, which has one section of age rows per area.

``header_columns`` arguments are expressions evaluated on a section's header row and then
forward-filled to every row of that section.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    substring,
    when,
)

from comarca.conventions import Territory
from comarca.functions.cells import as_integer
from comarca.functions.text import collapse_prefix, fold_accents
from comarca.operators.aggregates import merge_subunits
from comarca.operators.sections import forward_fill
from comarca.sources.schemas import CENSUS_CELLS, ROW_ID
from comarca.sources.sinks import quarantine
from comarca.storage import materialize

# Values of the age column that identify the report's structural rows.
AREA_MARKER = "AREA #"
SUMMARY_MARKER = "RESUMEN"
TOTAL_MARKER = "Total"
COLUMN_HEADER_MARKER = "Edad"

PLACE_COLUMNS = ("province_code", "department_code", "department")


def flatten(raw_df: DataFrame, territory: Territory, quarantine_dir: str) -> DataFrame:
    """Return ``population`` by place and ``age``, summing the capital's wards for each age.

    Rows that look like age rows but cannot be parsed are quarantined.
    """
    is_malformed = (col("role") == "other") & isnotnull("unread")
    has_age = col("years") >= 0
    reason = when(has_age, "population is no count").otherwise("age is no year of age")
    validated_df = label_row_roles(raw_df, _place_heading_columns(territory)).select(
        *PLACE_COLUMNS,
        *_age_population_columns(),
        "role",
        "unread",
        when(is_malformed, reason).alias("reason")
    )
    valid_df = quarantine(materialize(validated_df), quarantine_dir, ["unread.*"])
    details_df = valid_df.where(col("role") == "detail").drop("role", "unread")
    in_capital = col("province_code") == territory.capital_province_code
    return merge_subunits(details_df, in_capital, ["population"])


def extract_department_ages(raw_df: DataFrame, territory: Territory) -> DataFrame:
    """Extract the census age rows with their department, without aggregating the wards."""
    return _extract_age_rows(raw_df, _place_heading_columns(territory))


def extract_area_ages(raw_df: DataFrame) -> DataFrame:
    """Extract the census age rows with their raw ``area`` label, keeping the wards separate."""
    return _extract_age_rows(raw_df, [col("age").alias("area")])


def extract_area_ages_with_department(
    raw_df: DataFrame, territory: Territory
) -> DataFrame:
    """Combine :func:`extract_area_ages` and :func:`extract_department_ages` in a single pass."""
    return _extract_age_rows(
        raw_df, [col("age").alias("area"), *_place_heading_columns(territory)]
    )


def area_codes(area: Column, territory: Territory) -> list[Column]:
    """Parse an area's ``province_code`` and ``department_code``. Wards get the capital's codes."""
    # An area label is "AREA # ", then a two-digit province code, then the department code.
    province_code = substring(area, 8, 2)
    raw_department_code = substr(area, lit(10))
    in_capital = province_code == territory.capital_province_code
    department_code = when(in_capital, territory.capital_department_code).otherwise(
        raw_department_code
    )
    return [
        province_code.alias("province_code"),
        department_code.alias("department_code"),
    ]


def label_row_roles(
    raw_df: DataFrame, header_columns: Sequence[Column] = ()
) -> DataFrame:
    """Add each raw row's ``role`` and parse its age and population into ``years`` and ``people``.

    ``header_columns`` defaults to the header's ``header_row_no``, ``area`` and ``area_name``. Rows
    with a percentage but an invalid age or population get a copy of their raw values in ``unread``.
    """
    age = col("age")
    role = col("role")
    has_figures = col("has_figures")
    role_by_content = (
        when(has_figures, "detail")
        .when(age.contains(AREA_MARKER), "header")
        .when(age == TOTAL_MARKER, "total")
        .when(age == COLUMN_HEADER_MARKER, "column_header")
        .when(coalesce(*CENSUS_CELLS).isNull(), "blank")
        .otherwise("other")
    )
    role_by_position = (
        when(col("in_summary"), "summary")
        .when(isnull("heading") & (role != "blank"), "preamble")
        .otherwise(role)
    )
    unparsed_row = when(isnotnull("pct") & ~has_figures, struct(*ROW_ID, *CENSUS_CELLS))
    parsed_df = _parse_numeric_cells(raw_df).withColumns(
        {"role": role_by_content, "unread": unparsed_row}
    )
    section_header = when(isnull("in_summary"), col("heading"))
    return (
        _assign_sections(parsed_df, header_columns or _raw_heading_columns())
        .withColumns({"role": role_by_position, "heading": section_header})
        .select(*raw_df.columns, "role", "years", "people", "unread", "heading.*")
    )


def _extract_age_rows(raw_df: DataFrame, header_columns: Sequence[Column]) -> DataFrame:
    return (
        _assign_sections(_parse_numeric_cells(raw_df), header_columns)
        .where(col("has_figures") & isnotnull("heading") & isnull("in_summary"))
        .select("heading.*", *_age_population_columns())
    )


def _parse_numeric_cells(raw_df: DataFrame) -> DataFrame:
    numeric_columns = {
        "years": as_integer(col("age")),
        "people": as_integer(col("population")),
    }
    is_valid = isnotnull("pct") & (col("years") >= 0) & (col("people") >= 0)
    return raw_df.withColumns(numeric_columns).withColumn(
        "has_figures", is_valid.eqNullSafe(True)
    )


def _age_population_columns() -> list[Column]:
    return [col("years").alias("age"), col("people").alias("population")]


def _assign_sections(df: DataFrame, header_columns: Sequence[Column]) -> DataFrame:
    """Add forward-filled ``heading`` and ``in_summary``; the latter is null before the summary."""
    section_markers = {
        "heading": when(col("age").contains(AREA_MARKER), struct(*header_columns)),
        "in_summary": when(col("age") == SUMMARY_MARKER, True),
    }
    return forward_fill(df.withColumns(section_markers), list(section_markers))


def _raw_heading_columns() -> list[Column]:
    renames = {"row_no": "header_row_no", "age": "area", "population": "area_name"}
    return [col(column).alias(new_name) for column, new_name in renames.items()]


def _place_heading_columns(territory: Territory) -> list[Column]:
    """Return a header row's codes and accent-folded name, mapping all wards to the capital."""
    province_code, department_code = area_codes(col("age"), territory)
    name = collapse_prefix(
        col("population"), territory.ward_prefix, territory.capital_department
    )
    in_capital = province_code == territory.capital_province_code
    department = when(in_capital, territory.capital_department).otherwise(
        fold_accents(name)
    )
    return [province_code, department_code, department.alias("department")]
