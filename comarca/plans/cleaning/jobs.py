"""Cleaning jobs for the individual sources."""

from pyspark.sql import DataFrame, SparkSession

from comarca.conventions import Territory
from comarca.plans.cleaning import census, centres, schools
from comarca.plans.cleaning.registers import Registers
from comarca.sources.schemas import ROW_ID
from comarca.sources.tables import read_table
from comarca.storage import resolve_output_folder


def clean_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign centre ids, normalise missing values, apply patches and standardise departments.

    The source has no id, so ``centre_id`` is the record's zero-based position in file order. Null,
    empty, ``0`` and ``-`` become ``s/d``. Patches are then joined by name. Finally, the department
    is accent-folded and mapped once to its alias, so that it can be joined to the census.
    """
    return Registers.from_folder(spark, data_dir).centres


def patched_centre_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell of the centre register that a manual patch overwrites.

    A patch applies to every record with a matching name, even unrelated centres, so use this to
    audit its effect. If several patches target a cell, the highest ``patch_id`` is shown.
    """
    return centres.list_patched_cells(
        read_table(spark, data_dir, "centre_rows"),
        read_table(spark, data_dir, "centre_patches"),
    )


def clean_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to mainstream schools, normalise missing values and standardise place names.

    Department names are accent-folded and the capital's wards are merged into one department.
    Department and province are then each mapped once to their alias, and level flags are parsed as
    booleans. Duplicate rows are kept, and text is not trimmed.
    """
    return Registers.from_folder(spark, data_dir).schools


def dedupe_school_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest entry for each school id and flag ids with conflicting entries.

    Schools are re-entered when they change, so the last cleaned row in file order is the current
    one. Rows whose code is not a positive integer are dropped. The result is the baseline for
    corrections.
    """
    return Registers.from_folder(spark, data_dir).school_register


def level_flag_blank_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of blank cells in the raw school register's level columns.

    A blank level can mean either "not offered" or "unknown"; the single result row reports how
    many cells are affected. All rows are counted, including non-mainstream schools.
    """
    return schools.level_flag_blank_ratio(read_table(spark, data_dir, "school_rows"))


def school_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mainstream schools with the contact details that the model omits.

    All missing-value placeholders are normalised to ``s/d`` and counted in ``missing_cells``, to
    show which schools are hard to contact.
    """
    return schools.build_contact_directory(read_table(spark, data_dir, "school_rows"))


def census_row_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw census row with its role and section, to help trace dropped rows.

    In order of precedence, the roles are ``summary``, ``blank``, ``header``, ``preamble``,
    ``total``, ``column_header``, ``detail`` and ``other``. Only detail rows are loaded into the
    model.
    """
    labelled_df = census.label_row_roles(read_table(spark, data_dir, "census_rows"))
    return labelled_df.select(*ROW_ID, "role", "area", "area_name")


def flatten_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the census report into rows of area, age and population, with the wards merged.

    Each row belongs to the nearest preceding area header in its file. Totals, the summary and
    everything after it are dropped to avoid double counting. Age rows that cannot be parsed are
    written to ``quarantine/census_rows`` in the output folder.
    """
    out_dir = resolve_output_folder(spark, out_dir, "flatten_census")
    raw_df = read_table(spark, data_dir, "census_rows")
    return census.flatten(
        raw_df, Territory.from_session(spark), f"{out_dir}/quarantine/census_rows"
    )
