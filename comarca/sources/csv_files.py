"""CSV readers: Spark's built-in reader for well-formed files and a parser for untrusted input."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

# Placeholders that export tools write for missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Reasons for rejecting an entire file.
NOT_UTF8 = "not valid UTF-8"
UNCLOSED_QUOTE = "ends inside quotes"

_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_RECORD_OR_REMAINDER_PATTERN = rf"(?s){_RECORD_PATTERN}\n|.+"
FULL_RECORD_PATTERN = rf"\A{_RECORD_PATTERN}\z"


def scan_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options
) -> DataFrame:
    """Read UTF-8 CSV files that share the same header, failing on malformed records.

    Without a schema, all columns are strings. ``options`` are passed to Spark's CSV reader.
    """
    default_options = {
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(
        path, schema=schema, header=True, **{**default_options, **options}
    )


def decode_csv_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse source CSV files (``file_name``, ``content``) into numbered rows of string columns.

    Spark's reader cannot number records or handle a different column order per file, so parsing
    uses column expressions. ``headers`` maps each output column to its source header. An
    unreadable file, or a record with too many cells, produces a row with a rejection ``reason``.
    """
    records = (
        add_header_layout(_split_records(files), get("records", 0), headers)
        .select("*", posexplode_outer("records").alias("row_no", "record"))
        .where((col("row_no") > 0) | isnotnull("reason"))
        .drop("records")
    )
    # Cell parsing dominates the cost, so rebalance first to spread large files across partitions.
    return parse_records(records.hint("rebalance", "file_name", "row_no"), headers)


def add_header_layout(
    df: DataFrame, header_record: Column, headers: Mapping[str, str]
) -> DataFrame:
    """Add the header's column count (``width``) and the ``positions`` of ``headers`` (-1 if absent)."""
    positions = transform(
        lit(list(headers.values())),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    return (
        df.withColumn("header", _split_cells(header_record))
        .withColumns({"positions": positions, "width": size("header")})
        .drop("header")
    )


def parse_records(records: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse each numbered ``record`` into a raw row using its file's header layout."""
    cells = transform(
        _split_cells(col("record")), lambda cell: when(~cell.isin(*NULL_TOKENS), cell)
    )
    extra_cells_reason = when(
        size("cells") > col("width"), "more cells than the header"
    )
    return records.withColumn("cells", cells).select(
        col("file_name").alias("source_file"),
        col("row_no").cast("bigint"),
        *(
            expr(f"get(cells, positions[{i}]) AS `{name}`")
            for i, name in enumerate(headers)
        ),
        coalesce("reason", extra_cells_reason).alias("reason"),
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Split each file into non-empty ``records``, or set a ``reason`` if it is unreadable."""
    text = regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"\A\x{FEFF}", ""
    )
    # Append a blank line as a sentinel: it matches as a separate record unless a quote is unclosed.
    lines = regexp_extract_all(
        concat(text, lit("\n\n")), lit(_RECORD_OR_REMAINDER_PATTERN), 0
    )
    has_unclosed_quote = try_element_at("lines", lit(-1)) != "\n"
    reason = when(isnull("lines"), NOT_UTF8).when(has_unclosed_quote, UNCLOSED_QUOTE)
    records = when(reason.isNull(), array_remove(array_remove("lines", "\n"), "\r\n"))
    return files.withColumn("lines", lines).select(
        "file_name", reason.alias("reason"), records.alias("records")
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = regexp_replace(substr(cell, lit(2)), '"("?)', "$1")
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    line = regexp_replace(record, r"\r?\n\z", "")
    cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )
