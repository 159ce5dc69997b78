"""Detect likely duplicate schools and centres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, regexp_replace

from comarca.conventions import NO_DATA
from comarca.functions.text import fold_accents
from comarca.operators.joins import fan_out_join, lookup_join
from comarca.operators.similarity import close_text_pairs
from comarca.plans.cleaning.centres import content_hash, assign_centre_ids
from comarca.sources.schemas import ROW_ID
from comarca.storage import materialize

# Schools No. 12 and No. 13 are different schools, so the digits in both names must match.
_BLOCKING_KEY = ["province", "department", "digits"]


def find_near_duplicate_schools(
    register: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return pairs of schools in a department whose folded names are within ``max_distance`` edits.

    Fuzzy matching runs on distinct names, and ids are joined back only for names that match.
    Pairs for a name shared by many schools are distributed across tasks to limit skew.
    """
    is_complete = ~lit(NO_DATA).isin(
        col("school_name"), col("province"), col("department")
    )
    schools = materialize(
        register.where(is_complete).select(
            "school_id",
            "province",
            "department",
            regexp_replace("school_name", "[^0-9]+", "").alias("digits"),
            fold_accents(col("school_name")).alias("text"),
        )
    )
    duplicate_names = (
        schools.groupBy(*_BLOCKING_KEY, "text")
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    name_pairs = close_text_pairs(schools, _BLOCKING_KEY, max_distance).unionByName(
        duplicate_names.withColumns({"other_text": col("text"), "distance": lit(0)})
    )
    matched_schools = fan_out_join(schools, name_pairs, [*_BLOCKING_KEY, "text"]).drop(
        "text"
    )
    other_schools = schools.withColumnsRenamed(
        {"school_id": "other_id", "text": "other_text"}
    )
    return (
        fan_out_join(other_schools, matched_schools, [*_BLOCKING_KEY, "other_text"])
        .where((col("distance") > 0) | (col("school_id") < col("other_id")))
        .select(
            least("school_id", "other_id").alias("school_id_a"),
            greatest("school_id", "other_id").alias("school_id_b"),
            "distance",
        )
    )


def find_duplicate_centres(centre_rows: DataFrame) -> DataFrame:
    """Return centres whose raw values duplicate an earlier record, treating missing values as equal."""
    hashes = centre_rows.select(*ROW_ID, content_hash().alias("digest"))
    centres = materialize(assign_centre_ids(hashes, centre_rows))
    duplicate_groups = (
        centres.groupBy("digest")
        .agg(F.min("centre_id").alias("original_id"), count("*").alias("records"))
        .where(col("records") > 1)
    )
    return (
        lookup_join(centres, duplicate_groups, ["digest"], "inner")
        .where(col("centre_id") > col("original_id"))
        .select("centre_id", "original_id", "records")
    )
