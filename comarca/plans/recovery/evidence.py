"""Fallback strategies for inferring the department of rows that fail the place name join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from comarca.conventions import NO_DATA
from comarca.operators.joins import lookup_join, lookup_dimension_id
from comarca.operators.ordering import add_row_ordinal
from comarca.operators.spatial import k_nearest_neighbours
from comarca.plans.analysis.facilities import select_valid_coordinates
from comarca.plans.cleaning.centres import MODEL_COLUMNS, standardise_departments
from comarca.plans.model.geography import (
    CENTRE_PLACE_KEY,
    SCHOOL_PLACE_KEY,
    build_department_lookup,
    resolve_centre_departments,
)
from comarca.plans.model.models import DerivedModel
from comarca.plans.quality.places import (
    find_closest_departments,
    resolve_alias_chains,
    with_department_id_by_code,
)
from comarca.sources.schemas import ROW_ID
from comarca.storage import materialize

NUM_NEIGHBOURS = 5
UNMATCHED_ROW_KEY = ["register", *ROW_ID]


def centres_with_coordinates(model: DerivedModel) -> DataFrame:
    """Materialize the cleaned centres with their centre id, department, row id and coordinates."""

    def clean_and_assign_ids(model: DerivedModel) -> DataFrame:
        repaired = model.registers.repaired_centres(
            [*MODEL_COLUMNS, "latitude", "longitude"]
        )
        cleaned = standardise_departments(repaired, model.registers.centre_aliases)
        return add_row_ordinal(
            cleaned, "centre_id", model.registers.table("centre_rows")
        )

    return materialize(
        resolve_centre_departments(
            *model.compute(clean_and_assign_ids, lambda m: m.department_keys)
        )
    )


def vote_by_nearest_neighbours(centres: DataFrame) -> DataFrame:
    """Assign each unmatched centre the most common department among its nearest matched centres.

    Ties go to the department with the nearest neighbour.
    """
    is_unmatched = isnull("department_id")
    unmatched = centres.where(is_unmatched)
    matched = centres.where(~is_unmatched)
    query_points, reference_points = (
        select_valid_coordinates(df, col("centre_id")) for df in (unmatched, matched)
    )
    neighbour_departments = matched.selectExpr(
        "centre_id AS nearest_id", "department_id", "province_id"
    )
    vote_counts = (
        lookup_join(
            k_nearest_neighbours(query_points, reference_points, NUM_NEIGHBOURS),
            neighbour_departments,
            ["nearest_id"],
        )
        .groupBy(col("id").alias("centre_id"), "department_id", "province_id")
        .agg(
            count("*").alias("votes"),
            F.min(struct("rank", "distance_km")).alias("first"),
        )
    )
    ranking_key = struct("votes", -col("first.rank"))
    top_departments = vote_counts.groupBy("centre_id").agg(
        F.sum("votes").alias("neighbours"),
        max_by(struct("*"), ranking_key).alias("best"),
    )
    return (
        unmatched.select("centre_id", "province_id")
        .join(top_departments, "centre_id", "left")
        .select(
            "centre_id",
            "best.department_id",
            zeroifnull("neighbours").alias("neighbours"),
            zeroifnull("best.votes").alias("votes"),
            "best.first.distance_km",
            expr("best.province_id != province_id")
            .eqNullSafe(True)
            .alias("other_province"),
        )
    )


def by_alias_chain(lost: DataFrame, model: DerivedModel) -> DataFrame:
    """Infer the department by resolving aliases transitively; cleaning resolves only one hop."""
    chains = resolve_alias_chains(model.registers.table("department_aliases"))
    final_names = chains.selectExpr(
        "used_for AS register", "spelling AS department", "final_name"
    )
    renamed = lookup_join(
        lost, final_names, ["register", "department"], "inner"
    ).withColumn("department", col("final_name"))
    schools, centres = (
        lookup_join(
            renamed.where(col("register") == register),
            build_department_lookup(model.places, join_key),
            join_key,
        ).select(*UNMATCHED_ROW_KEY, "department_id")
        for register, join_key in (
            ("schools", SCHOOL_PLACE_KEY),
            ("centres", CENTRE_PLACE_KEY),
        )
    )
    return schools.union(centres)


def by_area_code(lost: DataFrame, model: DerivedModel) -> DataFrame:
    """Infer the department from the area code in a centre's source record."""
    matched_by_code = with_department_id_by_code(lost, model.department_keys)
    return matched_by_code.select(
        *UNMATCHED_ROW_KEY, col("id_by_code").alias("department_id")
    )


def by_spelling(lost: DataFrame, model: DerivedModel) -> DataFrame:
    """Fuzzy-match the department name within the row's province, rejecting ties for best match."""
    named_rows = lost.where(col("department") != NO_DATA).withColumnRenamed(
        "department", "text"
    )
    is_school = col("register") == "schools"
    schools = named_rows.where(is_school).drop("province_id")
    spellings = lookup_dimension_id(
        schools, model.provinces, ["province"], "province_id"
    ).unionByName(
        lookup_join(
            named_rows.where(~is_school), model.provinces, ["province_id"], "semi"
        )
    )
    unique_matches = (
        find_closest_departments(spellings, model.department_keys)
        .groupBy("province_id", "text")
        .agg(when(count("*") == 1, F.min("department_id")).alias("department_id"))
    )
    return lookup_join(spellings, unique_matches, ["province_id", "text"]).select(
        *UNMATCHED_ROW_KEY, "department_id"
    )


def infer_department_by_location(centres: DataFrame) -> DataFrame:
    """Infer a centre's department by nearest-neighbour vote, rejecting cross-province matches."""
    votes = vote_by_nearest_neighbours(centres).where(~col("other_province"))
    row_keys = centres.select(lit("centres").alias("register"), *ROW_ID, "centre_id")
    return votes.join(row_keys, "centre_id").select(*UNMATCHED_ROW_KEY, "department_id")
