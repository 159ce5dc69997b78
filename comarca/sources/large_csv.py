"""Parse source CSV files that are too large for a single task.

Spark cannot split a multiline CSV file, because a task cannot tell whether its first line starts
inside quotes. This module reads the file as lines across any number of tasks. Each line either
preserves the quote state, toggles it, or resets it to a fixed value regardless of the prior state.
The actual state is therefore derived from the most recent reset and the number of toggles since.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    is_valid_utf8,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_running_totals
from comarca.operators.sections import forward_fill
from comarca.sources import csv_files
from comarca.storage import materialize

# Two distant stray quotes would merge all lines between them into a record too large for one task.
MAX_RECORD_BYTES = 256 * 2**20
OVERSIZED_RECORD = "a quoted cell runs on for hundreds of megabytes"

_RECORD_KEY = ["file_name", "row_no"]


def decode_csv_lines(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse CSV lines (``line``, ``source_file``, ``position``) like ``decode_csv_files``.

    A record larger than ``MAX_RECORD_BYTES`` is never assembled. It keeps its ``row_no`` and
    produces a row with a rejection ``reason``. The rest of the file is still parsed, unless the
    oversized record is the header.
    """
    numbered_lines = _number_records(_mark_open_quotes(lines))
    bad_files, bad_records = _find_unreadable_files_and_records(numbered_lines)
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    valid_file_lines = lookup_join(numbered_lines, bad_files, ["file_name"], "anti")
    records = materialize(
        lookup_join(valid_file_lines, bad_records, _RECORD_KEY, "anti")
        .groupBy(*_RECORD_KEY)
        .agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("record"))
    )
    header_records = records.where(col("row_no") == 0)
    layouts = csv_files.add_header_layout(header_records, col("record"), headers)
    data_records = lookup_join(
        records.where("row_no > 0"), layouts.drop("row_no", "record"), ["file_name"]
    )
    rejected_df = bad_files.unionByName(bad_records, allowMissingColumns=True)
    return csv_files.parse_records(
        data_records.unionByName(rejected_df, allowMissingColumns=True), headers
    )


def _find_unreadable_files_and_records(
    numbered_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return unreadable files and the oversized records in other files, each with a ``reason``."""
    invalid_records = materialize(
        numbered_lines.groupBy(*_RECORD_KEY)
        .agg(
            bool_and("is_utf8").alias("is_utf8"),
            bool_or("is_unclosed").alias("is_unclosed"),
            (F.sum(octet_length("line") + 1) > MAX_RECORD_BYTES).alias("is_runaway"),
        )
        .where("NOT is_utf8 OR is_unclosed OR is_runaway")
    )
    reason = (
        when(~bool_and("is_utf8"), csv_files.NOT_UTF8)
        .when(bool_or("is_unclosed"), csv_files.UNCLOSED_QUOTE)
        .when(F.min("row_no") == 0, OVERSIZED_RECORD)
    )
    bad_files = materialize(
        invalid_records.groupBy("file_name").agg(reason.alias("reason")).dropna()
    )
    bad_records = lookup_join(invalid_records, bad_files, ["file_name"], "anti")
    return bad_files, bad_records.select(
        *_RECORD_KEY, lit(OVERSIZED_RECORD).alias("reason")
    )


def _mark_open_quotes(lines: DataFrame) -> DataFrame:
    """Add the line number (``row_no``) and whether the line ends inside quotes (``ends_open``)."""
    line_variants = {"opens": col("line"), "stays_open": concat(lit('"'), "line")}
    opens, stays_open = map(col, line_variants)
    transitions_df = lines.withColumns(
        {
            flag: ~text.rlike(csv_files.FULL_RECORD_PATTERN)
            for flag, text in line_variants.items()
        }
    ).withColumns({"lines": lit(1), "flips": (opens & ~stays_open).cast("int")})
    totals_df = add_running_totals(
        transitions_df, ["source_file"], ["position"], ["lines", "flips"]
    )

    # Forward-fill each reset state plus the toggle count so far, so earlier toggles cancel mod 2.
    toggle_count = col("flips_before") + col("flips")
    reset_state = when(opens == stays_open, opens.cast("int") + toggle_count)
    state_df = totals_df.withColumns(
        {"row_no": col("lines_before"), "settled": reset_state}
    )
    ends_open = (zeroifnull("settled") + toggle_count) % 2 == 1
    return forward_fill(state_df, ["settled"]).select(
        "source_file", "row_no", "line", ends_open.alias("ends_open")
    )


def _number_records(marked: DataFrame) -> DataFrame:
    """Assign each line its record's ``row_no`` (0 for the header) and drop empty records."""
    record_lines = marked.where(col("ends_open") | ~col("line").isin("", "\r"))
    with_end_flag = record_lines.withColumn("records", (~col("ends_open")).cast("int"))
    return add_running_totals(
        with_end_flag, ["source_file"], ["row_no"], ["records"]
    ).select(
        col("source_file").alias("file_name"),
        col("row_no").alias("line_no"),
        col("records_before").alias("row_no"),
        "line",
        is_valid_utf8("line").alias("is_utf8"),
        (col("records_before") == col("records_total")).alias("is_unclosed"),
    )
