"""Clean the school register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, max_by, struct, when

from comarca.conventions import LEVEL_FLAGS, NO_DATA, Territory
from comarca.functions.cells import (
    as_positive_integer,
    blank_to_null,
    is_set,
    mark_missing,
)
from comarca.functions.text import collapse_prefix, fold_accents
from comarca.operators.aggregates import null_cell_ratio
from comarca.operators.joins import remap_values
from comarca.sources.schemas import ROW_ID

MODEL_CELLS = ("province", "school_code", "school_name", "department", *LEVEL_FLAGS)

# The attributes of a school in the cleaned register.
SCHOOL_STATE_COLUMNS = ("school_name", "province", "department", "levels")

CONTACT_COLUMNS = (
    "school_code",
    "school_name",
    "sector",
    "setting",
    "address",
    "postcode",
    "phone_area",
    "phone",
    "locality_code",
    "locality",
    "email_text",
)


def filter_mainstream(df: DataFrame) -> DataFrame:
    """Filter to mainstream schools, the only ones included in the model."""
    return df.where(is_set(col("mainstream")))


def school_id() -> Column:
    """Return the school id, or null if the school code is not a positive integer."""
    return as_positive_integer(col("school_code")).alias("school_id")


def parse_level_flags(df: DataFrame) -> DataFrame:
    """Parse the level flag columns as booleans."""
    return df.withColumns({flag: is_set(col(flag)) for flag in LEVEL_FLAGS})


def format_level_list() -> Column:
    """Format the levels whose parsed flag is true as a comma-separated string, such as ``2,3``."""
    levels = (when(col(flag), str(level)) for flag, level in LEVEL_FLAGS.items())
    return concat_ws(",", *levels).alias("levels")


def normalise_department_names(df: DataFrame, territory: Territory) -> DataFrame:
    """Accent-fold department names, merge the capital's wards and normalise missing names."""
    department = col("department")
    merged_department = collapse_prefix(
        mark_missing(department),
        territory.ward_prefix.lower(),
        territory.capital_department,
    )
    return df.withColumn("department", fold_accents(department)).withColumn(
        "department", merged_department
    )


def standardise_places(
    df: DataFrame,
    department_aliases: DataFrame,
    province_aliases: DataFrame,
    territory: Territory,
) -> DataFrame:
    """Map ``province`` and ``department`` to their standard names using the school aliases."""
    normalised_df = normalise_department_names(df, territory)
    marked_df = normalised_df.withColumn("province", mark_missing(col("province")))
    remapped_df = remap_values(marked_df, "department", department_aliases)
    return remap_values(remapped_df, "province", province_aliases)


def standardise_cells(df: DataFrame) -> DataFrame:
    """Normalise missing school codes and names, and parse the level flags as booleans."""
    normalised_columns = {
        column: mark_missing(col(column)) for column in ("school_code", "school_name")
    }
    return parse_level_flags(df.withColumns(normalised_columns))


def get_latest_entries(cleaned_df: DataFrame) -> DataFrame:
    """Return each school's last entry in file order, with an entry count and a conflict flag."""
    state = struct("school_name", "province", "department", format_level_list())
    return (
        cleaned_df.select(school_id(), *ROW_ID, state.alias("state"))
        .dropna(subset="school_id")
        .groupBy("school_id")
        .agg(
            max_by("state", struct(*ROW_ID)).alias("last"),
            count("*").alias("entries"),
            (F.min("state") != F.max("state")).alias("conflicting"),
        )
        .select("school_id", "last.*", "entries", "conflicting")
    )


def level_flag_blank_ratio(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the count and ratio of blank level flags across all raw rows."""
    flags_df = raw_df.select(
        *(blank_to_null(col(flag)).alias(flag) for flag in LEVEL_FLAGS)
    )
    return null_cell_ratio(flags_df, flags_df.columns).withColumnRenamed(
        "null_cells", "blank_cells"
    )


def build_contact_directory(raw_df: DataFrame) -> DataFrame:
    """Return mainstream schools' contact columns, with missing values normalised and counted."""
    contacts_df = filter_mainstream(raw_df).select(
        *ROW_ID,
        *(mark_missing(col(column)).alias(column) for column in CONTACT_COLUMNS)
    )
    missing_count = sum(
        (col(column) == NO_DATA).cast("bigint") for column in CONTACT_COLUMNS
    )
    return contacts_df.withColumn("missing_cells", missing_count)
