"""Find place names that match no department and suggest aliases to resolve them."""

from operator import attrgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from comarca.conventions import NO_DATA
from comarca.functions.cells import as_integer, as_positive_integer
from comarca.functions.text import fold_accents, title_case
from comarca.operators.aggregates import count_by, most_frequent
from comarca.operators.graphs import resolve_chains
from comarca.operators.joins import lookup_join, lookup_dimension_id
from comarca.operators.similarity import closest_texts
from comarca.plans.cleaning.schools import filter_mainstream, normalise_department_names
from comarca.plans.model.geography import (
    AREA_KEY_COLUMNS,
    resolve_centre_departments,
    resolve_school_departments,
)
from comarca.plans.model.models import DerivedModel
from comarca.sources.schemas import ROW_ID
from comarca.storage import materialize


def list_name_variants(school_rows: DataFrame, centre_rows: DataFrame) -> DataFrame:
    """Return each raw department spelling with its normalised forms, row counts and variant count."""
    spelling = col("department").alias("spelling")
    occurrences = school_rows.select(
        spelling, lit(True).alias("is_school")
    ).unionByName(centre_rows.select(spelling, lit(False).alias("is_school")))
    spelling_counts = (
        occurrences.where(isnotnull("spelling"))
        .groupBy("spelling")
        .agg(
            count_if("is_school").alias("in_schools"),
            count_if(~col("is_school")).alias("in_centres"),
        )
        .withColumn("folded", fold_accents(col("spelling")))
    )
    # Each window partition holds only a name's distinct spellings, however many rows use them.
    return spelling_counts.select(
        "spelling",
        "folded",
        title_case(col("folded")).alias("display"),
        "in_schools",
        "in_centres",
        count("*").over(Window.partitionBy("folded")).alias("variants"),
    )


def find_unmatched_places(model: DerivedModel) -> DataFrame:
    """Return cleaned place names that match no department, with the number of rows affected."""
    reason = when(isnull("province_id"), "unknown_province").otherwise(
        "unknown_department"
    )
    return (
        _count_unmatched_rows(model)
        .groupBy("register", "province", "department", reason.alias("reason"))
        .agg(F.sum("count").alias("lost_rows"))
    )


def suggest_aliases(model: DerivedModel, max_distance: int = 3) -> DataFrame:
    """Match each unmatched spelling to the closest department names in its province, keeping ties."""
    group_keys = ["register", "province_id", "text"]
    spellings = materialize(
        _count_unmatched_rows(model)
        .where(isnotnull("province_id") & (col("department") != NO_DATA))
        .withColumnRenamed("department", "text")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("lost_rows"))
    )
    return (
        find_closest_departments(spellings, model.department_keys, max_distance)
        .join(spellings, ["province_id", "text"])
        .select(*group_keys, "department_id", "other_text", "distance", "lost_rows")
        .withColumnsRenamed({"text": "spelling", "other_text": "replacement"})
    )


def infer_department_by_locality(model: DerivedModel) -> DataFrame:
    """Return each unmatched school row with the most frequent department in its locality."""
    registers = model.registers
    cleaned = registers.standardise_schools(
        filter_mainstream(registers.table("school_rows"))
    )
    locality_id = as_positive_integer(col("locality_code")).alias("locality_id")
    unmatched_fields = when(
        isnull("department_id"), struct(*ROW_ID, "province", "department")
    )
    resolved = resolve_school_departments(cleaned, model.places)
    schools = materialize(
        resolved.select(
            locality_id, "department_id", unmatched_fields.alias("unplaced")
        )
    )
    top_departments = (
        schools.where(isnotnull("department_id"))
        .groupBy("locality_id", "department_id")
        .count()
        .groupBy("locality_id")
        .agg(
            most_frequent("department_id", "count"),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("agreement"),
        )
    )
    unmatched = schools.where(isnull("department_id")).select(
        "unplaced.*", "locality_id"
    )
    return lookup_join(unmatched, top_departments, ["locality_id"]).select(
        *unmatched.columns, *top_departments.columns[1:]
    )


def alias_usage(model: DerivedModel) -> DataFrame:
    """Count the rows each department alias rewrites and check whether its target exists."""
    registers = model.registers
    mainstream = filter_mainstream(registers.table("school_rows"))
    schools = normalise_department_names(mainstream, registers.territory)
    centres = registers.repaired_centres(["department"])
    usage_counts = (
        schools.select(lit("schools"), "department")
        .union(centres.select(lit("centres"), fold_accents(col("department"))))
        .toDF("used_for", "spelling")
        .groupBy("used_for", "spelling")
        .count()
    )
    department_names = model.department_keys.select(
        col("match_name").alias("replacement")
    )
    aliases = registers.table("department_aliases").join(
        usage_counts, ["used_for", "spelling"], "left"
    )
    target_counts = count_by(department_names, ["replacement"], "targets")
    return lookup_join(aliases, target_counts, ["replacement"]).select(
        "used_for",
        "spelling",
        "replacement",
        zeroifnull("count").alias("rewritten_rows"),
        isnotnull("targets").alias("target_known"),
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to its final name, flagging chains that run into a cycle as ``endless``."""
    chains = resolve_chains(aliases, ["used_for"], "spelling", "replacement")
    return chains.withColumn("endless", isnull("hops")).withColumnRenamed(
        "end", "final_name"
    )


def find_source_code_conflicts(model: DerivedModel) -> DataFrame:
    """Return centres whose source area code and place name resolve to different departments."""
    centres = model.placed_centres.withColumnRenamed("department_id", "id_by_name")
    status = when(isnull("id_by_name"), "code_only").otherwise("conflict")
    return (
        with_department_id_by_code(centres, model.department_keys)
        .where(isnotnull("id_by_code") & ~equal_null("id_by_code", "id_by_name"))
        .select("centre_id", "id_by_name", "id_by_code", status.alias("status"))
    )


def with_department_id_by_code(
    centres: DataFrame, department_keys: DataFrame
) -> DataFrame:
    """Add ``id_by_code``, the id of the first department matching the centre's source area code."""
    area_lookup = department_keys.select(
        as_integer(concat(*AREA_KEY_COLUMNS)).alias("area_number"),
        col("department_id").alias("id_by_code"),
    )
    keyed_centres = centres.withColumn(
        "area_number", as_integer(col("department_code"))
    )
    return lookup_dimension_id(
        keyed_centres, area_lookup, ["area_number"], "id_by_code"
    ).drop("area_number")


def find_closest_departments(
    spellings: DataFrame, department_keys: DataFrame, max_distance: int = 3
) -> DataFrame:
    """For each ``province_id`` and ``text``, find that province's departments with the closest name."""
    department_names = department_keys.selectExpr(
        "province_id", "match_name AS text", "department_id"
    )
    closest = closest_texts(spellings, department_names, ["province_id"], max_distance)
    candidates = department_names.withColumnRenamed("text", "other_text")
    return closest.join(candidates, ["province_id", "other_text"])


def _count_unmatched_rows(model: DerivedModel) -> DataFrame:
    """Count rows with no matching department; ``province_id`` is null if the province is unknown."""
    schools, centres, places = model.compute(
        _count_school_places, _count_centre_places, attrgetter("places")
    )
    provinces = model.provinces
    is_unmatched = isnull("department_id")
    schools = resolve_school_departments(schools, places).where(is_unmatched)
    schools = lookup_dimension_id(schools, provinces, ["province"], "province_id")

    centres = resolve_centre_departments(centres, model.department_keys).where(
        is_unmatched
    )
    known_ids = provinces.select(col("province_id").alias("claimed_id"), "province_id")
    keyed_centres = centres.withColumnRenamed("province_id", "claimed_id")
    centres = lookup_join(keyed_centres, known_ids, ["claimed_id"])
    return schools.unionByName(centres.select(*schools.columns))


def _count_school_places(model: DerivedModel) -> DataFrame:
    register = lit("schools").alias("register")
    return materialize(
        model.registers.schools.groupBy(register, "province", "department").count()
    )


def _count_centre_places(model: DerivedModel) -> DataFrame:
    group_keys = [
        lit("centres").alias("register"),
        "province_code",
        "province",
        "department",
    ]
    return materialize(model.registers.centre_records.groupBy(*group_keys).count())
