"""Build the school and centre tables of the data model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    explode_outer,
    isnotnull,
    nullifzero,
)

from comarca.conventions import LEVEL_FLAGS, EducationStage
from comarca.functions.cells import as_rounded_integer
from comarca.functions.emails import extract_emails
from comarca.operators.reshape import flags_to_bridge
from comarca.plans.cleaning.schools import (
    filter_mainstream,
    parse_level_flags,
    school_id,
)
from comarca.plans.model.geography import SCHOOL_PLACE_KEY, province_id


def capacity() -> Column:
    """Parse a centre's capacity as a rounded integer. Zero and non-numeric values become null."""
    return nullifzero(as_rounded_integer(col("capacity"))).alias("capacity")


def build_centres(placed: DataFrame) -> DataFrame:
    """Return one row per centre, including centres with no matching department."""
    name = col("centre_name").alias("name")
    return placed.select("centre_id", name, capacity(), "department_id")


def build_centre_facts(cleaned: DataFrame) -> DataFrame:
    """Select ``province_id``, ``department``, ``capacity`` and an ``emails`` array per centre."""
    emails = extract_emails(col("email_text")).alias("emails")
    return cleaned.select(province_id(), "department", capacity(), emails)


def build_centre_emails(centres: DataFrame) -> DataFrame:
    """Explode each centre's email addresses into rows, with one null row if it has none."""
    emails = explode_outer(extract_emails(col("email_text")))
    return centres.select("centre_id", emails.alias("email"))


def build_schools(cleaned: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Deduplicate schools, keeping every distinct combination of id, name and place."""
    name = col("school_name").alias("name")
    return cleaned.select(school_id(), name, *place_cols).distinct()


def build_school_levels(school_rows: DataFrame) -> DataFrame:
    """Build a bridge table from each mainstream school to the levels in any of its raw rows."""
    flags = parse_level_flags(filter_mainstream(school_rows)).select(
        school_id(), *LEVEL_FLAGS
    )
    return flags_to_bridge(flags, "school_id", LEVEL_FLAGS, "level_id")


def entries_with_levels(cleaned: DataFrame) -> DataFrame:
    """Count schools table ``entries`` per id and place, and add the id's ``level_bits`` bitmask.

    Bit N represents level N. Rows are aggregated first, so each window partition holds only one row
    per place even when ids are skewed.
    """
    mask = sum(
        col(flag).cast("int") * (1 << level) for flag, level in LEVEL_FLAGS.items()
    )
    return (
        cleaned.groupBy(school_id(), *SCHOOL_PLACE_KEY)
        .agg(
            count_distinct("school_name").alias("entries"),
            bit_or(mask).alias("level_bits"),
        )
        .where(isnotnull("school_id"))
        .withColumn(
            "level_bits", bit_or("level_bits").over(Window.partitionBy("school_id"))
        )
    )


def count_offerings(
    entries: DataFrame, place_cols: Sequence[str], stages: Sequence[EducationStage]
) -> DataFrame:
    """Count (school, level) pairs per place and stage from ``entries`` and ``level_bits``."""
    masks = {s.offerings_column: sum(1 << level for level in s.levels) for s in stages}
    offering_counts = (
        F.sum(col("entries") * bit_count(col("level_bits").bitwiseAND(mask))).alias(
            name
        )
        for name, mask in masks.items()
    )
    return entries.groupBy(*place_cols).agg(*offering_counts)
