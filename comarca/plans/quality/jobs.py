"""Data quality jobs for the sources, the manually maintained tables and the model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comarca.plans.cleaning.census import extract_area_ages, label_row_roles
from comarca.plans.cleaning.registers import Registers
from comarca.plans.model.models import DerivedModel
from comarca.plans.quality import (
    census,
    contacts,
    duplicates,
    integrity,
    places,
    profile,
    shifted,
)
from comarca.plans.quality.dependencies import (
    FUNCTIONAL_DEPENDENCIES,
    check_functional_dependencies,
)
from comarca.sources.tables import read_table


def place_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every department spelling in the registers, with its folded and display forms.

    Matching uses the folded form, which ignores accents and case. ``variants`` counts the
    spellings with the same folded form, showing how many are merged before aliases are applied.
    """
    return places.list_name_variants(
        read_table(spark, data_dir, "school_rows"),
        read_table(spark, data_dir, "centre_rows"),
    )


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List place names that match no department, whose rows are excluded from all reports.

    ``reason`` indicates whether the province or only the department is unknown. ``lost_rows`` is
    the number of rows an alias would recover.
    """
    return places.find_unmatched_places(DerivedModel.from_folder(spark, data_dir))


def suggest_department_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest names in the same province for each unmatched department spelling.

    Candidates have an edit distance of at most three. Ties are kept for manual review.
    """
    return places.suggest_aliases(DerivedModel.from_folder(spark, data_dir))


def place_schools_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the department of unmatched school rows from other schools in the same locality.

    This covers cases an alias cannot fix, such as a missing department name. ``votes`` counts the
    matched rows supporting the result and ``agreement`` is their share. The inferred columns are
    null if the locality has no matched rows.
    """
    return places.infer_department_by_locality(
        DerivedModel.from_folder(spark, data_dir)
    )


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each department alias rewrites and whether its target exists.

    Unused aliases can be removed. If the target is not a known department, the rewritten rows
    remain unmatched.
    """
    return places.alias_usage(DerivedModel.from_folder(spark, data_dir))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each department alias to its final name and flag chains that run into a cycle.

    Cleaning applies aliases only once, so an entry with more than one hop is not fully resolved
    and should point directly to ``final_name``.
    """
    return places.resolve_alias_chains(
        read_table(spark, data_dir, "department_aliases")
    )


def source_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find centres whose area code and place name resolve to different departments.

    The model matches by name. ``conflict`` means that match may be wrong, while ``code_only``
    marks an unmatched centre that could be matched by its code.
    """
    return places.find_source_code_conflicts(DerivedModel.from_folder(spark, data_dir))


def census_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the age rows of each census section against its stated total.

    ``status`` is ``ok``, ``mismatch`` or ``no_total``. Each occurrence of a repeated area is
    checked separately, and wards are not merged.
    """
    return census.compute_section_totals(
        label_row_roles(read_table(spark, data_dir, "census_rows"))
    )


def diagnose_census_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose failed census total checks as missing rows, duplicate rows or a bad total.

    The stated shares of a complete section sum to one regardless of its total, and also give an
    ``implied_total``. Errors within the shares' rounding tolerance are attributed to the total.
    """
    return census.diagnose_sections(
        label_row_roles(read_table(spark, data_dir, "census_rows"))
    )


def population_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each census area's population after deduplicating rows and sections.

    This takes the maximum value per age whereas the model sums all values, so ``excess`` is the
    number of people the model may double-count.
    """
    return census.deduplicate_population(
        extract_area_ages(read_table(spark, data_dir, "census_rows"))
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three sources' row counts by outcome: dropped, merged, unmatched or modelled.

    The result always has nine rows, and each source's counts sum to its raw table's row count.
    """
    return integrity.reconcile_row_counts(
        DerivedModel.from_folder(spark, data_dir, by_age=True)
    )


def model_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids that violate key or referential constraints; a valid model returns no rows.

    The rules cover duplicate school ids, schools without a level, departments that are duplicated
    or lack a name, province or population, and centres with duplicate email addresses.
    """
    return integrity.find_key_violations(DerivedModel.from_folder(spark, data_dir))


def functional_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependency violations among the codes and names in the raw registers.

    This shows which columns can serve as keys: a department name does not determine its province,
    and a centre name, the join key for patches, may have several addresses. Each pair is checked
    on both raw and cleaned values to distinguish real conflicts from spelling differences.
    """
    checks = (
        check_functional_dependencies(read_table(spark, data_dir, name), pairs).select(
            lit(name).alias("table_name"), "*"
        )
        for name, pairs in FUNCTIONAL_DEPENDENCIES.items()
    )
    return reduce(DataFrame.unionByName, checks)


def malformed_email_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contact values whose email addresses are dropped or truncated during extraction.

    Extraction never raises, so a space next to the ``@``, a host without a top-level domain,
    an ``ñ`` on either side or the apostrophe in ``o'neil`` would otherwise go unnoticed.
    """
    return contacts.find_malformed_contacts(
        read_table(spark, data_dir, "school_rows"),
        read_table(spark, data_dir, "centre_rows"),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by type and frequency for each column of the two raw registers.

    Nulls, blanks and placeholders (``0``, ``-`` and ``s/d``) are counted separately because they
    reflect different data entry conventions. The distinct count of non-missing values is exact.
    """
    table_names = ("school_rows", "centre_rows")
    return profile.profile_missing_values(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct schools and email addresses in one scan of the raw register.

    Estimates are given per province and overall, are accurate to within a few percent, and do not
    require shuffling the raw rows.
    """
    return profile.approx_distinct_contacts(read_table(spark, data_dir, "school_rows"))


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of centre capacity in each province.

    The raw register is scanned once and only positive capacities are used. Each estimate is a
    value observed in that province.
    """
    return profile.approx_capacity_quantiles(read_table(spark, data_dir, "centre_rows"))


def frequent_email_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent hosts among school email addresses.

    Hosts with at least 0.2% of the addresses are always included, and those under 0.1% never are.
    Counts are approximate.
    """
    return profile.frequent_email_hosts(read_table(spark, data_dir, "school_rows"))


def school_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample of school rows, stratified by province and sector, for review.

    Each stratum's sample size is rounded up so that even the smallest is represented. The weights
    sum to the register's row count and can be used to extrapolate findings.
    """
    return profile.draw_audit_sample(read_table(spark, data_dir, "school_rows"))


def detect_shifted_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find centre records with values in the wrong columns, and flag those that have a patch.

    Coordinates, years and location type each have a recognisable format. One invalid value is
    treated as a typo; two or more indicate a shifted record.
    """
    return shifted.detect_shifted_records(
        read_table(spark, data_dir, "centre_rows"),
        read_table(spark, data_dir, "centre_patches"),
    )


def propose_centre_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate patches that realign the values of shifted centre records.

    The output includes the columns of ``centre_patches``, and rows can be appended to it where
    ``name_is_safe`` is true. They never override a manual patch, whose value is shown in
    ``hand_value``. Records that a single shift cannot fix are listed without a patch, for manual
    repair.
    """
    return shifted.propose_patches(
        read_table(spark, data_dir, "centre_rows"),
        read_table(spark, data_dir, "centre_patches"),
    )


def near_duplicate_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools in the same department with different ids but nearly identical names.

    Ignoring case and accents, names may differ by up to two edits but must have the same digits.
    Each pair is probably one school that the reports double-count. The search is exhaustive.
    """
    return duplicates.find_near_duplicate_schools(
        Registers.from_folder(spark, data_dir).school_register
    )


def repeated_centre_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List centre records that are exact duplicates of an earlier record.

    Centre ids are based on row position, so every report counts each duplicate as another centre.
    """
    return duplicates.find_duplicate_centres(read_table(spark, data_dir, "centre_rows"))
