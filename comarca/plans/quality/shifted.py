"""Detect and repair centre records where an extra cell shifts later values one column right."""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from comarca.functions.cells import as_integer, as_number, missing_to_null
from comarca.functions.literals import array_literal
from comarca.operators.aggregates import count_by, has_distinct_values
from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_surrogate_key
from comarca.operators.patches import resolve_patch_conflicts
from comarca.plans.cleaning.centres import normalise_missing_cell
from comarca.sources.schemas import CENTRE_HEADERS, ROW_ID
from comarca.storage import materialize

# Patches join on the centre name, so only the columns after it can be realigned.
_ALL_COLUMNS = list(CENTRE_HEADERS)
_MOVABLE_COLUMNS = _ALL_COLUMNS[_ALL_COLUMNS.index("centre_name") + 1 :]

# Formats used to classify non-missing values; the first matching pattern takes precedence.
_FORMAT_PATTERNS = {
    "email": "@",
    "link": r"\A(https?:|www\.)",
    "coordinate": r"\A-?\d+[.,]\d{3,}\z",
    "year": r"\A(1[5-9]|20)\d\d\z",
    "digit": r"\A\d\z",
    "number": r"\A *[\d.,]+ *\z",
    "phone": r"\A[\d ()+-]+\z",
    "code": r"\A\p{L}\d+\p{L}*\z",
    "text with a number": r"\d",
    "word": r"\A\S+\z",
    "text": "",
}


def detect_shifted_records(centre_rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Return records with two or more invalid values, flagging those whose name matches a patch."""
    shifted = _with_failed_columns(centre_rows).where("is_shifted")
    patched_names = count_by(patches, ["centre_name"], "patches")
    return lookup_join(shifted, patched_names, ["centre_name"]).select(
        *ROW_ID,
        "centre_name",
        "failed_columns",
        isnotnull("patches").alias("has_patch"),
    )


def propose_patches(centre_rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Propose one patch per misaligned cell for shifted records that realignment can repair.

    Each column's format distribution is learned from the unshifted records. The extra cell is the
    one whose removal gives the best fit to those distributions. The last column's value was lost
    in the shift, so its patch is an empty string.

    ``centre_name`` is the patch join key, with missing names replaced by a marker. ``hand_value``
    is the value an existing patch writes to the cell. ``name_is_safe`` is false if the patch would
    also overwrite a record with the same name that needs a different repair or none. Each
    ``patch_id`` is negative and lower than all existing ids, so manual patches take precedence.

    An unrepairable record yields a single row with no patch and ``name_is_safe`` set to false.
    """
    centre_rows = centre_rows.withColumn(
        "centre_name", normalise_missing_cell("centre_name")
    )
    checked = _with_failed_columns(centre_rows).select(
        *ROW_ID, "centre_name", "is_shifted", array(*_MOVABLE_COLUMNS).alias("cells")
    )
    shifted = checked.where("is_shifted").drop("is_shifted")
    located = _locate_extra_cell(
        shifted, _learn_format_scores(checked.where("NOT is_shifted"))
    )
    repaired = located.where("NOT is_shifted")
    unrepaired = located.where("is_shifted").select(
        *ROW_ID, "centre_name", lit(False).alias("name_is_safe")
    )

    index = col("index")
    cells_to_patch = (
        lookup_join(repaired, _flag_safe_names(repaired, centre_rows), ["centre_name"])
        .select("*", posexplode(lit(_MOVABLE_COLUMNS)).alias("index", "field_name"))
        .where(index >= col("stray"))
    )
    manual_patches = resolve_patch_conflicts(patches, "centre_name", _MOVABLE_COLUMNS)
    candidates = lookup_join(
        cells_to_patch, manual_patches, ["centre_name", "field_name"]
    ).select(
        *ROW_ID,
        "centre_name",
        "field_name",
        get("cells", index).alias("old_value"),
        coalesce(get("cells", index + 1), lit("")).alias("new_value"),
        col("new_value").alias("hand_value"),
        col("is_safe").eqNullSafe(True).alias("name_is_safe"),
    )
    min_patch_id = patches.agg(least(F.min("patch_id"), lit(0))).first()[0]
    numbered = add_surrogate_key(candidates, [*ROW_ID, "field_name"], "patch_id")
    proposed_patches = numbered.withColumn("patch_id", min_patch_id - col("patch_id"))
    return proposed_patches.unionByName(unrepaired, allowMissingColumns=True)


def _with_failed_columns(df: DataFrame) -> DataFrame:
    """Validate each record, adding ``failed_columns`` and the ``is_shifted`` flag."""
    rules = {
        "latitude": as_number(col("latitude")).between(-90, 90),
        "longitude": as_number(col("longitude")).between(-180, 180),
        "location_type": as_number(col("location_type")).isNull(),
        "start_year": as_integer(col("start_year")).between(1500, 2100),
        "updated_year": as_integer(col("updated_year")).between(1500, 2100),
    }
    failures = (
        when(
            missing_to_null(col(column)).isNotNull() & ~is_valid.eqNullSafe(True),
            column,
        )
        for column, is_valid in rules.items()
    )
    checked = df.withColumn("failed_columns", concat_ws(",", *failures))
    return checked.withColumn("is_shifted", col("failed_columns").contains(","))


def _flag_safe_names(repaired: DataFrame, centre_rows: DataFrame) -> DataFrame:
    """Flag each repaired name as ``is_safe`` if all records with that name need the same repair."""
    row_hash = xxhash64(to_json("cells"))
    repair_counts = repaired.groupBy("centre_name").agg(
        when(~has_distinct_values(row_hash), F.count("*")).alias("equal_repairs")
    )
    return (
        lookup_join(
            centre_rows.select("centre_name"), repair_counts, ["centre_name"], "inner"
        )
        .groupBy("centre_name")
        .agg((F.count("*") == F.max("equal_repairs")).alias("is_safe"))
    )


def _classify_format(cell: Column) -> Column:
    format_id = when(missing_to_null(cell).isNull(), 0)
    for index, pattern in enumerate(_FORMAT_PATTERNS.values()):
        format_id = format_id.when(cell.rlike(pattern), index + 1)
    return format_id


def _learn_format_scores(unshifted: DataFrame) -> list[list[float]]:
    """Score each format for each column as the log of its smoothed count."""
    counts_df = (
        unshifted.select(posexplode("cells"))
        .groupBy("pos", _classify_format(col("col")))
        .count()
    )
    counts = Counter(
        {(pos, format_id): count for pos, format_id, count in counts_df.collect()}
    )
    return [
        [
            math.log(counts[pos, format_id] + 0.1)
            for format_id in range(len(_FORMAT_PATTERNS) + 1)
        ]
        for pos in range(len(_MOVABLE_COLUMNS))
    ]


def _locate_extra_cell(
    shifted: DataFrame, format_scores: list[list[float]]
) -> DataFrame:
    """Add ``stray``, the extra cell's index, and recompute ``is_shifted`` with that cell removed."""
    last_index = len(_MOVABLE_COLUMNS) - 1
    score_matrix = array_literal(format_scores, "array<array<double>>")
    formats = col("shapes")

    def score_removal(extra_index: Column) -> Column:
        def add_column_score(acc: Column, pos: Column) -> Column:
            return (
                acc + score_matrix[pos][formats[pos + (pos >= extra_index).cast("int")]]
            )

        score = aggregate(
            sequence(lit(0), lit(last_index - 1)), lit(0.0), add_column_score
        )
        return struct(score.alias("fit"), extra_index.alias("stray"))

    # Break ties by the highest index, which moves the fewest cells.
    best_fit = array_max(transform(sequence(lit(0), lit(last_index)), score_removal))
    classified = shifted.withColumn("shapes", transform("cells", _classify_format))
    # Materialize ``shapes`` too, so Spark does not recompute it inside the higher-order functions.
    located = materialize(classified.withColumn("stray", best_fit["stray"]))
    realign_exprs = (
        f"get(cells, {index} + int({index} >= stray)) AS {column}"
        for index, column in enumerate(_MOVABLE_COLUMNS)
    )
    rechecked = _with_failed_columns(located.selectExpr("*", *realign_exprs))
    return rechecked.select(*located.columns, "is_shifted")
